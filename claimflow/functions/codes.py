"""Pipe-delimited ICD-10 and CPT code lists."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The pipe as a literal character class; a bare '|' is regex alternation.
_PIPE = r"[|]"


def split_codes(codes: Column) -> Column:
    """Split a code list at every pipe, keeping empty pieces; NULL stays NULL.

    ``''`` gives one empty piece; pieces are not trimmed.
    """
    return F.split(codes, _PIPE, -1)


def short_code_count(codes: Column, min_length: int = 3) -> Column:
    """How many pieces of a code list are shorter than ``min_length`` characters.

    0 for a NULL list; empty pieces count as short.
    """
    pieces = split_codes(codes)
    return F.coalesce(
        F.size(F.filter(pieces, lambda p: F.length(p) < min_length)),
        F.lit(0),
    ).cast("int")
