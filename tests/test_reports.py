"""Queries over responses and landed files, with expected rows written out by hand.

All responses, files and claims here are made up for the test.
"""

import datetime as dt
import json

import pytest

from claimflow.plans import jobs, raw_zone, responses
from claimflow.schemas import LANDED_FILE_SCHEMA, RESPONSE_SCHEMA, SOURCE_SCHEMA

TEN = dt.datetime(2026, 3, 1, 10)
NORTH = [
    {"claim_submission_id": "A", "status": "SUBMITTED", "submitted_at": "2026-03-01T09:00:00"},
    None,
    {"ClaimID": "B", "status": "submitted", "submitted_at": "2026-03-01T05:00:00"},
]
CITY = [{"ClaimID": "C", "submitted_at": "2026-03-01T10:00:00"}]
XML = (
    "<Claims><Claim><ClaimID>X</ClaimID><SubmittedDate>2026-03-01</SubmittedDate></Claim>"
    "<Claim><ClaimID>Y</ClaimID><SubmittedDate>2026-02-28</SubmittedDate></Claim></Claims>"
)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    rows = [
        (1, "NORTH", "f1", 1, TEN, json.dumps({"claims": NORTH, "hasMore": False}), None),
        (2, "CITY", "f2", 1, TEN, json.dumps({"claims": CITY}), None),
        (3, "OLDMED", "f3", 1, TEN, XML, None),
    ]
    spark.createDataFrame(rows, RESPONSE_SCHEMA).write.parquet(f"{folder}/api_responses.parquet")
    sources = [("NORTH", "provider", None), ("CITY", "hospital", "v2"), ("OLDMED", "hospital", "v1")]
    spark.createDataFrame(sources, SOURCE_SCHEMA).write.parquet(f"{folder}/claim_sources.parquet")

    first = {"provider": "P", "page": 2, "claims": [
        {"ClaimID": "1", "claim_type": "rx", "date_of_service": "soon", "BilledAmount": "x"},
        {"ClaimID": "2", "claim_type": "dental"}, {"claim_type": "rx"},
    ]}
    second = {"hospital": "H", "api_version": "v2", "fetched_at": "2026-03-02T01:00:00", "claims": [{"ClaimID": "3"}]}
    files = [
        (name, "any", "any", dt.date(2026, 3, day), dt.datetime(2026, 3, day, 2), text)
        for name, day, text in (("a", 1, json.dumps(first)), ("b", 2, json.dumps(second)), ("c", 2, "{"))
    ]
    spark.createDataFrame(files, LANDED_FILE_SCHEMA).write.parquet(f"{folder}/landed_files.parquet")
    return str(folder)


EXPECTED = [
    # The latest capture was at ten, so claims count from six; XML compares days.
    (responses.lookback_filter, {(1, 1), (2, 1), (3, 1)}),
    (responses.submitted_status_filter, {(1, 1), (2, 1)}),
    (responses.combine_feeds, {
        (1, 1, "provider", None, "A", None), (1, 3, "provider", None, "B", None), (2, 1, "hospital", "v2", "C", None),
        (3, 1, "hospital", "v1", "X", "xml_v1"), (3, 2, "hospital", "v1", "Y", "xml_v1"),
    }),
    (responses.intake_freshness_sla, {("NORTH", 2, 1, 18000), ("CITY", 1, 1, 0)}),
    (responses.landing_paths, {
        (1, "provider/NORTH/2026/03/01/NORTH_claims_page1_100000.json"),
        (2, "hospital/CITY/2026/03/01/claims_page1.json"), (3, "hospital/OLDMED/2026/03/01/claims_v1.json"),
    }),
    (raw_zone.scan_raw_envelopes, {("b", None, "H", "v2", dt.datetime(2026, 3, 2, 1), None, None, 1)}),
    (raw_zone.claim_type_unknown_audit, {("rx", 1), (None, 1)}),
    (raw_zone.normalisation_quality_by_source, {("P", 2, 1, 1, 1), ("H", 1, 0, 0, 1)}),
]


@pytest.mark.parametrize("query, rows", EXPECTED, ids=[q.__name__ for q, _ in EXPECTED])
def test_rows(spark, root, query, rows):
    got = [tuple(r) for r in query(spark, root).collect()]
    assert set(got) == rows and len(got) == len(rows)


def test_envelopes_hold_the_claims_as_sent(spark, root):
    got = {r.response_id: json.loads(r.envelope) for r in responses.serialise_envelopes(spark, root).collect()}
    assert got[1] == {"provider": "NORTH", "fetched_at": "2026-03-01T10:00:00", "page": 1, "record_count": 3, "claims": NORTH}
    assert got[2] == {"hospital": "CITY", "api_version": "v2", "fetched_at": "2026-03-01T10:00:00", "claims": CITY}
    assert [c["claim_submission_id"] for c in got[3]["claims"]] == ["X", "Y"]


def test_backfill_stamps_each_date_by_itself(spark, root):
    rows = jobs.backfill_source_dates(spark, root).collect()
    stamps = {r.claim_submission_id: r._ingested_at for r in rows}
    assert len(rows) == 3 and stamps["1"] == stamps["2"] < stamps["3"]
    assert [r.claim_submission_id for r in jobs.backfill_source_dates(spark, root, "2026-03-02").collect()] == ["3"]
