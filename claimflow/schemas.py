"""Column layouts shared by every job.

The staging tables carry fourteen typed columns plus the ``_fetched_at``
lineage column; the current-claims table adds ``rn``.
"""

from pyspark.sql import types as T

KEY = "claim_submission_id"
INGESTED_AT = "_ingested_at"
FETCHED_AT = "_fetched_at"

# The fourteen normalised columns, in table order.
CLAIM_FIELDS = [
    (KEY, T.StringType()),
    ("claim_type", T.StringType()),
    ("provider_npi", T.StringType()),
    ("member_id", T.StringType()),
    ("policy_number", T.StringType()),
    ("date_of_service", T.DateType()),
    ("date_submitted", T.TimestampType()),
    ("total_billed_amount_usd", T.DecimalType(12, 2)),
    ("diagnosis_codes", T.StringType()),
    ("procedure_codes", T.StringType()),
    ("place_of_service_code", T.StringType()),
    ("network_status", T.StringType()),
    ("source_system", T.StringType()),
    (INGESTED_AT, T.TimestampType()),
]
CLAIM_COLUMNS = [name for name, _ in CLAIM_FIELDS]

# Staging rows: the fourteen columns plus the page fetch time as lineage.
STAGING_FIELDS = CLAIM_FIELDS + [(FETCHED_AT, T.TimestampType())]
STAGING_COLUMNS = [name for name, _ in STAGING_FIELDS]

# Current claims: staging columns plus the row number of the chosen version.
CURRENT_COLUMNS = STAGING_COLUMNS + ["rn"]

CLAIM_SCHEMA = T.StructType([T.StructField(n, t, n != KEY) for n, t in CLAIM_FIELDS])
STAGING_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in STAGING_FIELDS])
CURRENT_SCHEMA = T.StructType(
    list(STAGING_SCHEMA.fields) + [T.StructField("rn", T.IntegerType(), True)]
)

# Claim types kept as they are; every other value becomes UNKNOWN.
VALID_CLAIM_TYPES = ["MEDICAL", "DENTAL", "VISION", "PHARMACY"]
# Network statuses the intake declares valid but never enforces.
VALID_NETWORK_STATUSES = ["IN_NETWORK", "OUT_OF_NETWORK", "UNKNOWN"]

# Every field a raw JSON claim may carry, read as text.  The four aliased
# fields also arrive in PascalCase from one clearinghouse.
RAW_CLAIM_FIELDS = [
    "claim_submission_id", "ClaimID",
    "claim_type", "ClaimType",
    "provider_npi", "member_id", "policy_number",
    "date_of_service", "DateOfService",
    "total_billed_amount_usd", "BilledAmount",
    "diagnosis_codes", "procedure_codes", "place_of_service_code",
    "network_status", "submitted_at", "status", "source_system",
    "_source_format",
]
RAW_CLAIM_TYPE = T.StructType([T.StructField(f, T.StringType(), True) for f in RAW_CLAIM_FIELDS])

CORRUPT = "_corrupt_record"

# A landed envelope file: clearinghouse pages carry provider/page/record_count,
# hospital pages hospital/api_version.  Scalars are read as text so a badly
# typed field never invalidates the rest of the file.
ENVELOPE_TYPE = T.StructType([
    T.StructField("provider", T.StringType(), True),
    T.StructField("hospital", T.StringType(), True),
    T.StructField("api_version", T.StringType(), True),
    T.StructField("fetched_at", T.StringType(), True),
    T.StructField("page", T.StringType(), True),
    T.StructField("record_count", T.StringType(), True),
    T.StructField("claims", T.ArrayType(RAW_CLAIM_TYPE, True), True),
    T.StructField(CORRUPT, T.StringType(), True),
])

# The landed-files table: one row per raw file of the raw zone.
LANDED_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("feed", T.StringType(), False),
    T.StructField("source_name", T.StringType(), False),
    T.StructField("landed_date", T.DateType(), False),
    T.StructField("landed_at", T.TimestampType(), False),
    T.StructField("content", T.StringType(), False),
])

# Captured API responses, one row per JSON page or XML document.
RESPONSE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType(), False),
    T.StructField("source_name", T.StringType(), False),
    T.StructField("fetch_id", T.StringType(), False),
    T.StructField("page", T.LongType(), False),
    T.StructField("fetched_at", T.TimestampType(), False),
    T.StructField("body", T.StringType(), True),
    T.StructField("error", T.StringType(), True),
])

SOURCE_SCHEMA = T.StructType([
    T.StructField("source_name", T.StringType(), False),
    T.StructField("feed", T.StringType(), False),
    T.StructField("api_version", T.StringType(), True),
])
