"""Passing on repeated pages once, however the files fall into micro-batches.  All pages are made up for the test."""

import datetime as dt
import random

import pytest

from claimflow.schemas import LANDED_FILE_SCHEMA
from claimflow.streaming.intake import landed_file_stream
from claimflow.streaming.unique_pages import PAGE, run_unique_pages

START = dt.datetime(2026, 3, 1)
TEXTS = ['{"claims": [null, 5, {"ClaimID": "1"}]}', '{"claims": [null,5, {"ClaimID": "1"}]}', "{", "", '{"claims": {}}']
COUNTS = dict(zip(TEXTS, (3, 3, None, None, None)))


@pytest.fixture(scope="module")
def files():
    r = random.Random(6)
    made = [(f"p{r.randrange(10**6)}-{i}", "any", "S", START.date(), START + dt.timedelta(minutes=30 * r.randrange(60)), r.choice(TEXTS)) for i in range(80)]
    return sorted(made, key=lambda f: (f[4], f[0].encode()))


@pytest.mark.parametrize("cuts", [[], [20, 21, 55]])
def test_pages_pass_once_within_the_time(spark, tmp_path, files, cuts):
    last, want = {}, []
    for path, _, source, day, landed, text in files:
        if text and (text not in last or landed - last[text] > dt.timedelta(hours=4)):
            last[text] = landed
            want.append((path, source, day, landed, COUNTS[text]))
    arrivals = f"{tmp_path}/arrivals"
    for low, high in zip([0, *cuts], [*cuts, len(files)]):
        spark.createDataFrame(files[low:high], LANDED_FILE_SCHEMA).coalesce(1).write.mode("append").parquet(arrivals)
        run_unique_pages(landed_file_stream(spark, arrivals), f"{tmp_path}/pages", f"{tmp_path}/checkpoint")
    got = [tuple(r) for r in spark.read.schema(PAGE).parquet(f"{tmp_path}/pages").orderBy("landed_at", "path").collect()]
    assert got == want
