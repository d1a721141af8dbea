"""Legacy hospital XML documents: one ``<Claims>`` document per response.

Spark's XML reader cannot find ``Claim`` elements at any depth in document
order, nor tell a truncated document from a good one inside a string
column, so each document is parsed by a vectorised (Arrow-batched) pandas
UDF with the standard library's ElementTree.  The UDF only extracts text;
defaults, casts and the failure rules are Spark expressions.
"""

import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Elements read from every Claim, in landed order, with their landed names.
XML_FIELDS = [
    ("ClaimID", "claim_submission_id"),
    ("ClaimType", "claim_type"),
    ("ProviderNPI", "provider_npi"),
    ("MemberID", "member_id"),
    ("PolicyNumber", "policy_number"),
    ("DateOfService", "date_of_service"),
    ("BilledAmount", "billed_amount"),
    ("DiagnosisCodes", "diagnosis_codes"),
    ("ProcedureCodes", "procedure_codes"),
    ("NetworkStatus", "network_status"),
    ("SubmittedDate", "submitted_date"),
]

XML_CLAIM_TYPE = T.StructType([T.StructField(name, T.StringType(), True) for _, name in XML_FIELDS])
XML_DOCUMENT_TYPE = T.StructType([
    T.StructField("well_formed", T.BooleanType(), False),
    T.StructField("claims", T.ArrayType(XML_CLAIM_TYPE, False), True),
])


def _first_child_text(element, tag):
    child = element.find(tag)
    if child is None:
        return None
    return child.text if child.text is not None else ""


def parse_document(body: str) -> dict:
    """Every Claim element below the root, in document order, as raw texts.

    A missing element gives None, an empty one ''; text is not trimmed and
    the first of repeated children wins.
    """
    try:
        root = ET.fromstring(body)
    except ET.ParseError:
        return {"well_formed": False, "claims": None}
    claims = [
        {name: _first_child_text(el, tag) for tag, name in XML_FIELDS}
        for el in root.iter("Claim")
        if el is not root
    ]
    return {"well_formed": True, "claims": claims}


@F.pandas_udf(XML_DOCUMENT_TYPE)
def _parse_documents(bodies: pd.Series) -> pd.DataFrame:
    parsed = [parse_document(b) if b is not None else {"well_formed": False, "claims": None} for b in bodies]
    return pd.DataFrame({
        "well_formed": [p["well_formed"] for p in parsed],
        "claims": [p["claims"] for p in parsed],
    })


def parse_xml(body: Column) -> Column:
    """Parse XML document text to ``struct<well_formed, claims>``."""
    # Spark repeats a deterministic parser below joins to filter early.
    return _parse_documents.asNondeterministic()(body)
