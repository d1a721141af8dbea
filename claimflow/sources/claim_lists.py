"""Reading lists of raw claims in which any entry may be odd.

Spark reads a whole list as NULL when one of its entries does not have the
expected type.  Such a list is read again entry by entry, so that a number or
a text among the claims costs only itself.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimflow.schemas import RAW_CLAIM_TYPE


def claim_texts(json_text: Column, field: str = "claims") -> Column:
    """The entries of an object's list as JSON texts, NULL for a JSON null; NULL where there is no list."""
    return F.from_json(json_text, f"`{field}` array<string>")[field]


def read_claim(text: Column) -> Column:
    """One entry as a claim: without any field if it is no object, NULL for a JSON null."""
    return F.when(text.isNotNull(), F.from_json(F.when(text.startswith("{"), text).otherwise("{}"), RAW_CLAIM_TYPE))


def with_odd_entries(claims: Column, texts: Column) -> Column:
    """``claims`` where Spark could read the list at once, else its entries read one by one."""
    return F.coalesce(claims, F.transform(texts, read_claim))
