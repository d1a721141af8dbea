"""Removing long passages that an earlier document already holds.

Every text is cut into non-overlapping reference blocks of 25 words, and every
rolling 25-word window probes the blocks of the other documents: two texts
that share 50 words in a row always share such a block.  Documents with a hit
are then compared by all their 50-word windows; runs of shared windows are
the maximal exact repeats, of which the first document keeps its copy.

Hashes travel packed by hash range, a few bytes a word, and a task holds one
range at a time.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimflow.llm.tables import written
from claimflow.llm.text_arrays import text_slices, window_hashes, word_hashes, words
from claimflow.sources.tables import broadcast_if_small

REPEAT_WORDS = 50
BLOCK_WORDS = 25
# Text per hash range; a range's hashes take about twice as much memory.
RANGE_BYTES = 16_000_000
_SLICE = 1 << 24
# Ids of rows with hits that each executor may hold, a few dozen megabytes.
BROADCAST_ROWS = 1_000_000

_PACKED = "range int, hashes binary, places binary, keys binary, rows binary, counts binary"


def _pack(width: int, ranges: int, hash_type: type, with_places: bool):
    """Hashes of all ``width``-word windows, by hash range, with the rows that hold them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, rows = batch["key"].to_numpy(), batch["row"].to_numpy()
            for first, data, offsets in text_slices(batch["text"], _SLICE):
                starts, ends, of = words(data, offsets)
                hashes = window_hashes(word_hashes(data, starts, ends), width)
                owner = np.repeat(np.arange(len(of) - 1), np.diff(of))
                place = (np.arange(len(owner)) - of[owner]).astype(np.uint32)
                whole = np.flatnonzero(owner[width - 1 :] == owner[: len(hashes)]) if len(hashes) else np.empty(0, np.int64)
                hashes, owner, place = hashes[whole], owner[whole], place[whole]
                part = ((hashes >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
                order = np.argsort(part, kind="stable")
                cuts = np.searchsorted(part[order], np.arange(ranges + 1))
                out = []
                for r in np.flatnonzero(np.diff(cuts)).tolist():
                    own = order[cuts[r] : cuts[r + 1]]
                    docs, counts = np.unique(owner[own], return_counts=True)
                    # Without places, one bit tells the blocks from the other windows.
                    where = place[own] if with_places else np.packbits(place[own] % BLOCK_WORDS == 0)
                    out.append((
                        r, hashes[own].astype(hash_type).tobytes(), where.tobytes(), keys[first + docs].tobytes(),
                        rows[first + docs].tobytes(), counts.astype(np.uint32).tobytes(),
                    ))
                if out:
                    kinds = [pa.int32()] + [pa.binary()] * 5
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)],
                        names=["range", "hashes", "places", "keys", "rows", "counts"],
                    )

    return run


def _by_range(batches: Iterator[pa.RecordBatch], hash_type: type) -> Iterator[tuple]:
    """Hashes, raw places per pack, keys and rows of one range after the other."""
    packs = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
    for _, group in groupby(packs, key=lambda p: p[0]):
        hashes, places, keys, rows = [], [], [], []
        for _, h, w, k, r, c in group:
            counts = np.frombuffer(c, np.uint32)
            hashes.append(np.frombuffer(h, hash_type))
            places.append(w)
            keys.append(np.repeat(np.frombuffer(k, np.int64), counts))
            rows.append(np.repeat(np.frombuffer(r, np.int64), counts))
        yield hashes, places, np.concatenate(keys), np.concatenate(rows)


def _rows_with_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows that share a block with a row of another key, on either side."""
    for hashes, places, keys, rows in _by_range(batches, np.uint32):
        block = np.concatenate([
            np.unpackbits(np.frombuffer(w, np.uint8), count=len(h)) for h, w in zip(hashes, places, strict=True)
        ]).astype(bool)
        hashes = np.concatenate(hashes)
        known = np.unique(hashes[block])
        if not len(known):
            continue
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        probe = known[at] == hashes
        low, high = np.full(len(known), np.iinfo(np.int64).max), np.full(len(known), np.iinfo(np.int64).min)
        np.minimum.at(low, at[probe], keys[probe])
        np.maximum.at(high, at[probe], keys[probe])
        yield pa.RecordBatch.from_arrays([pa.array(np.unique(rows[probe & (low[at] < high[at])]))], names=["row"])


def _repeated_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """First words of windows that start in a row with a smaller key as well."""
    for hashes, places, keys, rows in _by_range(batches, np.uint64):
        _, at = np.unique(np.concatenate(hashes), return_inverse=True)
        low = np.full(at.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(low, at, keys)
        later = np.flatnonzero(low[at] < keys)
        later = later[np.argsort(rows[later], kind="stable")]
        places = np.frombuffer(b"".join(places), np.uint32)[later]
        names, first = np.unique(rows[later], return_index=True)
        parts = [p.tobytes() for p in np.split(places, first[1:])] if len(names) else []
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(parts, pa.binary())], names=["row", "places"])


_KEPT = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("text", T.StringType()),
])


def _kept_words(with_text: bool):
    """Words left of each text once the 50-word windows at ``places`` are gone; text or its hash."""

    @F.arrow_udf(_KEPT)
    def kept(texts: pa.Array, places: pa.Array) -> pa.Array:
        out = []
        for text, parts in zip(texts, places, strict=True):
            own = (text.as_py() or "").encode().translate(_ONE_SPACE).split()
            left = own
            if parts.is_valid:
                edge = np.zeros(len(own) + 1, np.int64)
                starts = np.frombuffer(b"".join(parts.as_py()), np.uint32).astype(np.int64)
                np.add.at(edge, starts, 1)
                np.add.at(edge, starts + REPEAT_WORDS, -1)
                left = [own[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]
            body = b" ".join(left)
            value = body.decode() if with_text else hashlib.sha256(body).hexdigest()
            out.append({"n_words": len(own), "n_removed": len(own) - len(left), "text": value})
        return pa.array(out, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())]))

    return kept.asNondeterministic()


_ONE_SPACE = bytes(32 if i in (9, 10, 11, 12, 13) else i for i in range(256))


def remove_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text", with_text: bool = True) -> DataFrame:
    """``key``, ``n_words``, ``n_removed`` and what is left of every document.

    A word goes if it is inside a 50-word window that also starts in a
    document with a smaller ``key``, an integer.  The rest is ``kept_text``,
    joined by single spaces, or with ``with_text`` off its SHA-256
    ``kept_sha256``.  Rows with a NULL key, and rows that share a key, are not
    compared with one another; a NULL text has no words.
    """
    rows = documents.select(
        F.col(key).cast("long").alias("key"), F.xxhash64(F.col(key), F.col(text)).alias("row"), F.col(text).alias("text")
    )
    usable = rows.where("key IS NOT NULL AND text IS NOT NULL")

    def ranges(frame: DataFrame) -> int:
        size = frame.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        return size // RANGE_BYTES + 1

    def in_ranges(frame: DataFrame, width: int, hash_type: type, with_places: bool) -> DataFrame:
        n = ranges(frame)
        packed = frame.mapInArrow(_pack(width, n, hash_type, with_places), _PACKED)
        return packed.repartitionById(n, F.col("range")).sortWithinPartitions("range")

    hits = in_ranges(usable, BLOCK_WORDS, np.uint32, False).mapInArrow(_rows_with_hits, "row long").distinct()
    # With few hits, the texts without any stay where they are.
    shared = written(usable.join(broadcast_if_small(written(hits, "hits"), BROADCAST_ROWS), "row", "left_semi"), "shared")
    repeats = in_ranges(shared, REPEAT_WORDS, np.uint64, True).mapInArrow(_repeated_places, "row long, places binary")
    cut = repeats.groupBy("row").agg(F.collect_list("places").alias("places"))
    name = "kept_text" if with_text else "kept_sha256"

    def finished(frame: DataFrame, places) -> DataFrame:
        done = frame.select("key", "row", _kept_words(with_text)(F.col("text"), places).alias("k"))
        return done.select("key", "row", "k.n_words", "k.n_removed", F.col("k.text").alias(name))

    changed = written(finished(shared.join(cut, "row"), F.col("places")).distinct(), "changed").drop("key")
    whole = finished(rows, F.lit(None).cast("array<binary>"))
    both = whole.join(changed.toDF("row", "n", "removed", "left"), "row", "left")
    return both.select(
        F.col("key").alias(key), "n_words", F.coalesce("removed", "n_removed").alias("n_removed"),
        F.coalesce("left", name).alias(name),
    )
