"""Mixing sources: targets against plain redealing, words taken against the targets."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from claimflow.llm.source_mix import mix_sources

SCHEMA = "doc_id long, text string, source string, size string, target string, step string"


def plain_targets(sizes):
    """Deal by weight; whoever is above its limit stops there, and the rest is dealt again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    wanted, targets, full = 1.5 * sum(sizes.values()), {}, set()
    while True:
        free = [s for s in names if s not in full]
        left = wanted - sum(2 * sizes[s] for s in full)
        dealt = {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
        above = {s for s in free if dealt[s] > 2 * sizes[s]}
        targets = {**{s: 2 * sizes[s] for s in full}, **dealt}
        if not above:
            return targets
        full |= above


@pytest.fixture(scope="module")
def documents():
    r = random.Random(3)
    rows = []
    for i in range(4000):
        source = r.choice(["a", "a", "a", "a", "b", "c", "d", "é", None])
        rows.append((i, "w \t" * r.choice([0, 1, 5, 30, 200]), source))
    rows += [(5000, None, "a"), (5001, "", "only empty"), (5001, "", "only empty"), (5002, "x y", "tiny"), (5003, "p " * 9000, "b")]
    return rows + [(i, "same words here", "copies") for i in (6000, 6000, 6000, None, None)]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, s, "x", "y", "z") for i, t, s in rows], SCHEMA)


def test_sources_take_their_targets(spark, documents):
    got = mix_sources(frame(spark, documents)).collect()
    assert len(got) == len(documents)
    sizes, largest, source_of = defaultdict(int), defaultdict(int), {}
    for i, text, source in documents:
        n = len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        sizes[source] += n
        largest[source] = max(largest[source], n)
        source_of[i if i is not None else "none"] = source
    targets, taken = plain_targets(sizes), defaultdict(int)
    for r in got:
        source = source_of[r["doc_id"] if r["doc_id"] is not None else "none"]
        assert r["source_size"] == sizes[source] and r["target"] == pytest.approx(targets[source])
        assert r["taken"] in (0, r["size"], 2 * r["size"])
        taken[source] += r["taken"]
    for source, target in targets.items():
        assert abs(taken[source] - target) <= largest[source] / 2 + 1e-6
    again = mix_sources(frame(spark, documents[::-1]).repartition(7)).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))


def test_preferred_documents_are_taken_more_often(spark):
    """Of two kinds of one source, one wanted three times as much; together half of the words are taken."""
    rows = [(i, "one" if i % 2 else "one two", "a") for i in range(6000)]
    mixed = mix_sources(frame(spark, rows), share=0.5, preference=lambda size: F.when(size == 1, 3.0).otherwise(1.0))
    share = {r["size"]: r["share"] for r in mixed.groupBy("size").agg((F.sum("taken") / F.sum("size")).alias("share")).collect()}
    # copies c for long and 3c for short ones: (2c + 3c) / 3 words is a half
    assert share[1] == pytest.approx(0.9, abs=0.03) and share[2] == pytest.approx(0.3, abs=0.03)


def test_no_documents(spark):
    assert mix_sources(frame(spark, [])).count() == 0
