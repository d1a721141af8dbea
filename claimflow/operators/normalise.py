"""Normalisation: raw claim elements to the fourteen typed staging columns.

One ``select`` and one ``where`` over the exploded claims, so the whole
step fuses into the scan's stage with no shuffle.
"""

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.fields import (
    cast_amount,
    first_present,
    parse_service_date,
    source_attribution,
    standardise_claim_type,
    standardise_network_status,
)
from claimflow.schemas import CLAIM_COLUMNS, FETCHED_AT, KEY


def timestamp_literal(value) -> Column:
    """A run stamp as a timestamp literal; naive datetimes and text are UTC."""
    if isinstance(value, Column):
        return value.cast("timestamp")
    if isinstance(value, _dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=_dt.timezone.utc)
        return F.lit(value.isoformat()).cast("timestamp")
    text = str(value)
    return F.when(F.lit(text).rlike(r"(Z|[+-][0-9]{2}:?[0-9]{2})$"), F.lit(text)).otherwise(
        F.lit(text + "Z")
    ).cast("timestamp")


def raw_claim_type() -> Column:
    return first_present(F.col("claim.claim_type"), F.col("claim.ClaimType"))


def raw_service_date() -> Column:
    return first_present(F.col("claim.date_of_service"), F.col("claim.DateOfService"))


def raw_amount() -> Column:
    """The resolved billed amount as text, spelled as it was sent."""
    return first_present(F.col("claim.total_billed_amount_usd"), F.col("claim.BilledAmount"))


def resolved_id() -> Column:
    return first_present(F.col("claim.claim_submission_id"), F.col("claim.ClaimID"))


def keyable(claims: DataFrame) -> DataFrame:
    """Claim elements that are not JSON null and carry an id under either spelling."""
    return claims.where(F.col("claim").isNotNull() & resolved_id().isNotNull())


def normalise_claims(claims: DataFrame, run_ts=None, keep_lineage: bool = False, keep: tuple = ()) -> DataFrame:
    """Normalise exploded claims to the staging columns.

    ``claims`` is the output of ``explode_claims``.  ``run_ts`` stamps every
    row as both ``date_submitted`` and ``_ingested_at`` (the current time when
    omitted).  With ``keep_lineage`` the envelope's fetch time is kept as
    ``_fetched_at``; the ``keep`` columns come first, unchanged.  JSON null entries and claims without an id are dropped;
    duplicates are kept.
    """
    stamp = F.current_timestamp() if run_ts is None else timestamp_literal(run_ts)
    def c(name):
        return F.col(f"claim.{name}")

    cols = [
        resolved_id().alias(KEY),
        standardise_claim_type(raw_claim_type()).alias("claim_type"),
        c("provider_npi").alias("provider_npi"),
        c("member_id").alias("member_id"),
        c("policy_number").alias("policy_number"),
        parse_service_date(raw_service_date()).alias("date_of_service"),
        stamp.alias("date_submitted"),
        cast_amount(raw_amount()).alias("total_billed_amount_usd"),
        c("diagnosis_codes").alias("diagnosis_codes"),
        c("procedure_codes").alias("procedure_codes"),
        c("place_of_service_code").alias("place_of_service_code"),
        standardise_network_status(c("network_status")).alias("network_status"),
        source_attribution(F.col("provider"), F.col("hospital")).alias("source_system"),
        stamp.alias("_ingested_at"),
    ]
    if keep_lineage:
        cols.append(F.col("fetched_at").alias(FETCHED_AT))
    out = keyable(claims).select(*keep, *cols)
    return out.select(*keep, *(CLAIM_COLUMNS + ([FETCHED_AT] if keep_lineage else [])))
