"""Column expressions: every function takes and returns a ``Column``."""

from claimflow.functions.fields import (
    cast_amount,
    first_present,
    parse_service_date,
    quote_amounts,
    source_attribution,
    standardise_claim_type,
    standardise_network_status,
    utc_timestamp,
)
from claimflow.functions.codes import short_code_count, split_codes

__all__ = [
    "cast_amount",
    "first_present",
    "parse_service_date",
    "quote_amounts",
    "short_code_count",
    "source_attribution",
    "split_codes",
    "standardise_claim_type",
    "standardise_network_status",
    "utc_timestamp",
]
