"""Linking near-duplicate documents by an exact Jaccard join over PartEnum signatures.

A document is its set of distinct five-word shingles; two documents link when
their sets overlap by ``THRESHOLD`` percent of the union.  Such sets differ in
at most a seventh of their summed sizes.  The hashed shingle domain is split
into a few more parts than that, so linked sets of one size band agree on
whole parts: for small sets on a pair of parts, for larger ones on single
parts.  What a set holds in a part, or pair of parts, is a signature.

Sets that share a signature are candidates.  A bit sketch of each set holds
the parity of its shingles per slot; two sketches never differ in more bits
than the sets differ in shingles, so it rules out most pairs without loss, and
what remains is compared in full.  At first each set is compared with one
leader per signature only.  Then the sketches tell which sets may still link
with one of another component; only these are compared in full, under the
signature, and every step passes on at most as many rows as it reads.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimflow.llm.components import connected_components
from claimflow.llm.tables import KEY, join_by_key, text_key, written
from claimflow.llm.text_arrays import mix, text_slices, window_hashes, word_hashes, words

SHINGLE_WORDS = 5
THRESHOLD = 75
# Parts that give signatures.  Larger sets have more parts, of which these are
# a sample: a linked pair agrees on none of them once in a billion pairs.
MAX_PARTS = 48
# Up to this many differences, pairs of parts give the signatures.
PAIRS_UP_TO = 7
# A small set often leaves two parts empty.  It is then split anew, up to so many times in all.
SPLITS = 5
# The lowest bits of a signature name its band.
BAND_BITS = np.uint64(127)
# So many of a set's smallest signatures tell whether two sets already meet under another one.
LOWEST = 8
# Sketches compared at a time.
BLOCK = 1 << 16
# At most so many numbers are broadcast to single out the texts to compare.
HASH_SLOTS = 1 << 21


def _bands() -> list[int]:
    """Lower size bounds: sets that can link are in one band or in neighbouring ones."""
    bounds = [1]
    while bounds[-1] < 1 << 40:
        bounds.append(-(-bounds[-1] * 4 // 3))
    return bounds


BANDS = _bands()


class Parts:
    """How the shingle domain is split for two neighbouring size bands."""

    def __init__(self, band: int):
        self.band = np.uint64(band)
        differences = 2 * (BANDS[band + 1] - 1) // 7
        self.pairs = differences <= PAIRS_UP_TO
        self.parts = differences + 2 if self.pairs else max(differences + 1, min(2 * differences, MAX_PARTS))
        self.used = min(self.parts, MAX_PARTS)
        self.empty = differences == 0
        self.sketch_bits = max(64, 1 << (8 * differences - 1).bit_length()) if differences else 64
        self.edges = np.array([i * (1 << 64) // self.parts for i in range(self.used)], np.uint64)
        self.end = None if self.used == self.parts else np.uint64(self.used * (1 << 64) // self.parts)
        self.first, self.second = np.triu_indices(self.used, 1)
        count = len(self.first) if self.pairs else self.used
        self.names = mix(np.arange(count, dtype=np.uint64) + np.uint64(band << 20))

    def _contents(self, shingles: np.ndarray, mixed: np.ndarray) -> np.ndarray:
        """A hash of what a sorted set holds in each part; 0 for nothing."""
        cuts = np.searchsorted(shingles, self.edges)
        end = len(shingles) if self.end is None else np.searchsorted(shingles, self.end)
        sums = np.zeros(end + 1, np.uint64)
        np.cumsum(mixed[:end], out=sums[1:])
        ends = np.append(cuts[1:], end)
        return np.where(ends > cuts, mix(sums[ends] - sums[cuts]) | np.uint64(1), np.uint64(0))

    def signatures(self, shingles: np.ndarray, mixed: np.ndarray) -> np.ndarray:
        """A sorted set's signatures; the band is in their lowest bits."""
        if self.empty:
            return np.empty(0, np.uint64)
        content = self._contents(shingles, mixed)
        if not self.pairs:
            found = mix(content + self.names)[content > 0]
            return found & ~BAND_BITS | self.band
        found = []
        for split in range(SPLITS):
            names = self.names + np.uint64(split)
            filled = (content[self.first] | content[self.second]) > 0
            last = filled.all() or split == SPLITS - 1
            signatures = mix(mix(content[self.first] + np.uint64(1)) + content[self.second] + names)
            found.append(signatures if last else signatures[filled])
            if last:
                break
            # Two sets that agree on a pair of empty parts both come here, and agree on a pair of the next split.
            shingles = np.sort(mix(shingles + np.uint64(1)))
            content = self._contents(shingles, mix(shingles))
        return np.concatenate(found) & ~BAND_BITS | self.band

    def sketch(self, mixed: np.ndarray) -> bytes:
        """The parity of the set's shingles in each of ``sketch_bits`` slots."""
        slots = (mixed >> np.uint64(65 - self.sketch_bits.bit_length())).astype(np.int64)
        return np.packbits((np.bincount(slots, minlength=self.sketch_bits) & 1).astype(np.uint8)).tobytes()


_parts: dict[int, Parts] = {}


def parts_of(band: int) -> Parts:
    if band not in _parts:
        _parts[band] = Parts(band)
    return _parts[band]


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; A-Z count as a-z.

    A text with fewer words than a shingle is one shingle, one without words none.
    """
    for _, data, offsets in text_slices(texts):
        starts, ends, first = words(data, offsets)
        hashes = word_hashes(data, starts, ends, lower=True)
        for a, b in zip(first[:-1], first[1:], strict=True):
            yield np.unique(window_hashes(hashes[a:b], min(SHINGLE_WORDS, max(1, b - a))) + np.uint64(min(SHINGLE_WORDS, b - a)))


def _band_of(shingles: np.ndarray) -> int:
    return int(np.searchsorted(BANDS, max(1, len(shingles)), "right")) - 1


def _set_id(mixed: np.ndarray) -> int:
    """A 64-bit name that equal sets share."""
    return int(mix(np.array([mixed.sum(dtype=np.uint64)]) + np.uint64(len(mixed))).view(np.int64)[0])


@F.arrow_udf(T.StructType().add("n_shingles", T.LongType()).add("set_id", T.LongType()))
def _measure(texts: pa.Array) -> pa.Array:
    sets = [(len(shingles), _set_id(mix(shingles))) for shingles in shingle_sets(texts)]
    return pa.StructArray.from_arrays(
        [pa.array([s[i] for s in sets], pa.int64()) for i in (0, 1)], names=["n_shingles", "set_id"]
    )


@F.arrow_udf(T.StructType().add("band", T.IntegerType()).add("own", T.BinaryType()).add("next", T.BinaryType()))
def _sketches(texts: pa.Array) -> pa.Array:
    """Each set's band and its sketches for this band and the next one."""
    rows = []
    for shingles in shingle_sets(texts):
        band, mixed = _band_of(shingles), mix(shingles)
        rows.append((band, parts_of(band).sketch(mixed), parts_of(band + 1).sketch(mixed)))
    kinds = [pa.int32(), pa.binary(), pa.binary()]
    return pa.StructArray.from_arrays(
        [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names=["band", "own", "next"]
    )


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The signatures of every set, once per task however many texts share it."""
    seen = set()
    for batch in batches:
        ids, found = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
        for shingles in shingle_sets(batch["text"]):
            mixed = mix(shingles)
            name = _set_id(mixed)
            if len(shingles) and name not in seen:
                seen.add(name)
                band = _band_of(shingles)
                found += [parts_of(level).signatures(shingles, mixed) for level in (band, band + 1)]
                ids.append(np.full(len(found[-1]) + len(found[-2]), name))
        columns = [pa.array(np.concatenate(found).view(np.int64)), pa.array(np.concatenate(ids))]
        yield pa.RecordBatch.from_arrays(columns, names=["signature", "set_id"])


@F.arrow_udf(T.BinaryType())
def _shingle_bytes(texts: pa.Array) -> pa.Array:
    return pa.array([s.tobytes() for s in shingle_sets(texts)], pa.binary())


def _linked(one: np.ndarray, other: np.ndarray) -> bool:
    if len(one) < len(other):
        one, other = other, one
    if 100 * len(other) < THRESHOLD * len(one):
        return False
    at = np.minimum(np.searchsorted(one, other), len(one) - 1)
    common = int((one[at] == other).sum())
    return 100 * common >= THRESHOLD * (len(one) + len(other) - common)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each leader with the members that follow it."""
    leader, shingles = None, None
    for batch in batches:
        a, b = [], []
        for group, member, body in zip(*(batch[c].to_pylist() for c in ("a", "b", "shingles")), strict=True):
            own = np.frombuffer(body, np.uint64)
            if member is None:
                leader, shingles = group, own
            elif group == leader and _linked(shingles, own):
                a.append(group)
                b.append(member)
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def verify(edges: DataFrame, sets: DataFrame) -> DataFrame:
    """The edges whose two sets overlap enough.

    A leader's set is sent once to each of up to 64 groups of its members,
    and a task holds one leader at a time.
    """
    dealt = edges.withColumn("deal", F.pmod(F.xxhash64("b"), F.lit(64)))
    leaders = dealt.select("a", "deal").distinct().join(sets, F.col("a") == F.col("set_id"))
    members = dealt.join(sets, F.col("b") == F.col("set_id")).select("a", "deal", "b", "shingles")
    rows = leaders.select("a", "deal", F.lit(None).cast("long").alias("b"), "shingles").unionByName(members)
    ordered = rows.repartition("a", "deal").sortWithinPartitions("a", "deal", F.col("b").asc_nulls_first())
    return ordered.select("a", "b", "shingles").mapInArrow(_compare, "a long, b long")


@F.arrow_udf(T.BooleanType())
def _near(one: pa.Array, other: pa.Array, size: pa.Array, other_size: pa.Array) -> pa.Array:
    """Whether two sets can link, by size and parity sketch."""
    return pa.array([
        100 * min(n, m) >= THRESHOLD * max(n, m)
        and (int.from_bytes(a) ^ int.from_bytes(b)).bit_count() <= (n + m) // 7
        for a, b, n, m in zip(*(x.to_pylist() for x in (one, other, size, other_size)), strict=True)
    ], pa.bool_())


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of one signature after the other, from rows sorted by it."""
    held, last = [], None
    for batch in batches:
        signatures = batch["signature"].to_numpy()
        starts = np.flatnonzero(np.diff(signatures, prepend=signatures[:1])).tolist()
        for a, b in zip([0, *starts], [*starts, len(signatures)], strict=True):
            if a == b:
                continue
            if held and signatures[a] != last:
                yield held[0] if len(held) == 1 else pa.concat_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = signatures[a]
    if held:
        yield held[0] if len(held) == 1 else pa.concat_batches(held)


def _candidates(group: pa.RecordBatch, components: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Rows of one signature, each with the rows of other components that it can link with.

    Every such pair comes once, but for those that meet under a smaller
    signature.  ``components`` is read anew for each row, so the caller may
    merge some on the way.
    """
    _, names, counts = np.unique(components, return_inverse=True, return_counts=True)
    if len(counts) < 2:
        return
    # The largest component comes first; its rows need no look at each other.
    order = np.lexsort((names, -counts[names]))
    sizes = group["n_shingles"].to_numpy()[order]
    sketches = np.frombuffer(b"".join(group["sketch"].to_pylist()), np.uint64).reshape(len(order), -1)[order]
    lowest = group["lowest"].flatten().to_numpy().reshape(len(order), -1)[order]
    signature = group["signature"][0].as_py()
    for i in range(counts.max(), len(order)):
        smaller = lowest[i][lowest[i] < signature]
        for at in range(0, i, BLOCK):
            to = min(i, at + BLOCK)
            differ = np.bitwise_count(sketches[at:to] ^ sketches[i]).sum(axis=1, dtype=np.int64)
            near = (differ <= (sizes[at:to] + sizes[i]) // 7) & (components[order[at:to]] != components[order[i]])
            found = at + np.flatnonzero(near)
            if len(found) and len(smaller):
                found = found[~np.isin(lowest[found], smaller).any(axis=1)]
            if len(found):
                yield order[i], order[found]


def _undecided(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows that, by size and sketch, can link with one of another component under their signature."""
    for group in _groups(batches):
        wanted = np.zeros(group.num_rows, bool)
        for one, others in _candidates(group, group["component"].to_numpy()):
            wanted[one] = wanted[others] = True
        if wanted.any():
            yield group.filter(pa.array(wanted))


def _join_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between components under each signature: one for each two that it joins."""
    for group in _groups(batches):
        ids, components = group["set_id"].to_numpy(), group["component"].to_numpy().copy()
        sets, a, b = group["shingles"], [], []
        for one, others in _candidates(group, components):
            own = np.frombuffer(sets[one].as_buffer(), np.uint64)
            for other in others:
                if components[one] != components[other] and _linked(own, np.frombuffer(sets[other].as_buffer(), np.uint64)):
                    a.append(ids[one])
                    b.append(ids[other])
                    components[components == components[one]] = components[other]
        if a:
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def similar_sets(described: DataFrame, documents: DataFrame, key: str, text: str) -> DataFrame:
    """``node`` and ``component`` of every distinct set that links with another one."""
    first = F.min(F.struct(*KEY, "n_shingles")).alias("s")
    sets = written(described.where("n_shingles > 0").groupBy("set_id").agg(first).select("set_id", "s.*"), "sets")
    signed = documents.select(F.col(text).alias("text")).mapInArrow(_sign, "signature long, set_id long")
    same = Window.partitionBy("signature")
    shared = signed.withColumns({"a": F.min("set_id").over(same), "z": F.max("set_id").over(same)}).where("a <> z")
    groups = written(shared.drop("z").distinct(), "signatures")

    # Only sets that share a signature need a sketch; it is far smaller than the text.
    wanted = written(sets.join(groups.select("set_id").distinct(), "set_id"), "wanted")
    bodies = _texts_of(wanted, documents, key, text).select(*KEY, _sketches("_text").alias("s")).dropDuplicates(KEY)
    sketched = written(join_by_key(bodies.select(*KEY, "s.*"), wanted, "inner").drop(*KEY), "sketches")
    levels = F.explode(F.array(
        F.struct("band", F.col("own").alias("sketch")), F.struct((F.col("band") + 1).alias("band"), F.col("next").alias("sketch"))
    )).alias("level")
    sketches = sketched.select("set_id", "n_shingles", levels).select("set_id", "n_shingles", "level.*")

    band = F.col("signature").bitwiseAND(F.lit(int(BAND_BITS))).cast("int")
    edges = groups.where("a <> set_id").groupBy("a", F.col("set_id").alias("b")).agg(F.max(band).alias("band"))
    for end in ("a", "b"):
        edges = edges.join(sketches.toDF(end, f"size_{end}", "band", f"sketch_{end}"), [end, "band"])
    edges = written(edges.where(_near("sketch_a", "sketch_b", "size_a", "size_b")).select("a", "b"), "pairs")
    links = _verified(edges, sets, documents, key, text)
    components = written(connected_components(links), "components")
    new = _links_between(components, groups.drop("a").withColumn("band", band), sketches, sets, documents, key, text)
    return components if new.isEmpty() else connected_components(links.unionByName(new))


def _links_between(
    components: DataFrame, groups: DataFrame, sketches: DataFrame, sets: DataFrame, documents: DataFrame, key: str, text: str
) -> DataFrame:
    """Links that join all components whose sets link under some signature."""
    placed = groups.join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
    placed = placed.withColumn("component", F.coalesce("component", "set_id"))
    open_groups = (
        placed.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low <> high").select("signature")
    )
    signed = placed.join(open_groups, "signature").groupBy("set_id", "component", "band")
    signed = signed.agg(F.sort_array(F.collect_set("signature")).alias("all"))
    lowest = F.transform(F.sequence(F.lit(0), F.lit(LOWEST - 1)), lambda k: F.get("all", F.least(k, F.size("all") - 1)))
    rows = signed.join(sketches, ["set_id", "band"]).withColumn("lowest", lowest)
    rows = rows.select(F.explode("all").alias("signature"), "set_id", "component", "n_shingles", "sketch", "lowest")
    undecided = written(_by_signature(rows).mapInArrow(_undecided, rows.schema), "undecided")
    shingles = _shingles_of(undecided.select("set_id").distinct(), sets, documents, key, text).dropDuplicates(["set_id"])
    return written(_by_signature(undecided.join(shingles, "set_id")).mapInArrow(_join_components, "a long, b long"), "links")


def _by_signature(rows: DataFrame) -> DataFrame:
    return rows.repartition("signature").sortWithinPartitions("signature", "set_id")


def _texts_of(wanted: DataFrame, documents: DataFrame, key: str, text: str) -> DataFrame:
    """The ``text_key`` columns and ``_text`` of the wanted rows and of a few others.

    A bounded number of hash slots is broadcast to keep most other texts out.
    """
    slot = F.pmod("_hash", F.lit(HASH_SLOTS)).alias("slot")
    bodies = documents.select(*text_key(key, text), F.col(text).alias("_text")).withColumn("slot", slot)
    return bodies.join(F.broadcast(wanted.select(slot).distinct()), "slot", "left_semi").drop("slot")


def _shingles_of(ids: DataFrame, sets: DataFrame, documents: DataFrame, key: str, text: str) -> DataFrame:
    """``set_id`` and ``shingles`` of the sets named, made anew from the texts."""
    wanted = written(sets.join(ids, "set_id").select("set_id", *KEY), "wanted")
    bodies = join_by_key(_texts_of(wanted, documents, key, text), wanted, "inner")
    return written(bodies.select("set_id", _shingle_bytes("_text").alias("shingles")), "shingles")


def _verified(edges: DataFrame, sets: DataFrame, documents: DataFrame, key: str, text: str) -> DataFrame:
    """The edges that hold in full."""
    ends = edges.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    return written(verify(edges, _shingles_of(ends, sets, documents, key, text)), "links")


def near_duplicate_groups(documents: DataFrame, key: str, text: str) -> DataFrame:
    """The ``text_key`` columns, ``n_shingles`` and ``component`` of every document.

    Documents with equal sets share a component.  One without words has none.
    """
    rows = documents.select(*text_key(key, text), _measure(F.col(text)).alias("set"))
    described = written(rows.select(*KEY, "set.*"), "documents")
    components = similar_sets(described, documents, key, text)
    placed = described.join(components, F.col("set_id") == F.col("node"), "left")
    return placed.select(
        *KEY, "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_id")).alias("component")
    )


def link_near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of every document.

    ``component_id`` is the smallest key that links lead to.  A document
    without words links with nothing; a NULL text has none.  Rows with a NULL
    key link as well, but name no component.
    """
    placed = near_duplicate_groups(documents, key, text)
    names = placed.groupBy("component").agg(F.min("_key").alias("component_id"))
    named = placed.join(names.where("component IS NOT NULL"), "component", "left")
    return named.select(F.col("_key").alias(key), "n_shingles", F.coalesce("component_id", "_key").alias("component_id"))


def keep_one_of_each_group(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` without near-duplicates: of each group the row with the smallest key stays.

    Rows without words all stay, but for full repeats of a key and text.
    """
    placed = near_duplicate_groups(documents, key, text)
    first = F.min(F.struct(F.col("_key").isNull().alias("unnamed"), *KEY)).alias("first")
    kept = placed.where("component IS NOT NULL").groupBy("component").agg(first).select("first._key", "first._hash", "first._length")
    kept = kept.unionByName(placed.where("component IS NULL").select(*KEY).distinct())
    rows = documents.select("*", *text_key(key, text))
    return join_by_key(rows, written(kept, "kept"), "left_semi").dropDuplicates(KEY).drop(*KEY)
