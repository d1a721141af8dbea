"""Aligning the tokens that two tokenizers make of the same texts.

Both tokenizers cut a text into runs of bytes.  As sparse matrices of tokens
by bytes, their product A·Bᵀ tells which tokens share how many bytes.  Where
both end a token at one byte, a group of tokens ends; the product of the two
matrices of tokens by groups links every pair of tokens within a group.
Matrices are compressed rows in numpy, and products are made row by row after
Gustavson: a row of A picks and adds up rows of Bᵀ.
"""

import hashlib
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.tables import written

# How a byte-level vocabulary cuts texts before it merges bytes.
CUTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
MARK = "▁"  # stands for a space in pieces
PRODUCT_BYTES = 1 << 20
BATCH_CHARACTERS = 1 << 21


def byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies spell bytes as printable characters: themselves, or the next free one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokenizer:
    """Token ids by a byte-level vocabulary in which earlier ids merge first."""

    def __init__(self, definition: str):
        import tiktoken

        model = json.loads(definition)
        special = {t["id"] for t in model["added_tokens"]}
        spelled = byte_of_character()
        tokens = {bytes(spelled[c] for c in t): i for t, i in model["model"]["vocab"].items() if i not in special}
        self.encoding = tiktoken.Encoding("bytes", pat_str=CUTS, mergeable_ranks=tokens, special_tokens={})
        self.lengths = np.zeros(max(tokens.values()) + 1, np.int64)
        self.lengths[list(tokens.values())] = [len(t) for t in tokens]

    def ids(self, text: str) -> np.ndarray:
        return np.array(self.encoding.encode_ordinary(" " + text), np.int64)


class PieceTokenizer:
    """Token ids by a piece model, which puts a space before the text.

    No piece goes on over the start of a run of spaces or over a line end, so
    the words between them are encoded once and then looked up.
    """

    MAX_WORDS = 300_000

    def __init__(self, model: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.bytes = [
            bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace(MARK, " ").encode() for i, p in enumerate(pieces)
        ]
        self.lengths = np.array([len(b) for b in self.bytes])
        apart = not any(re.search(f"[^{MARK}]{MARK}|\n", p) for p in pieces)
        self.words = re.compile(r" +[^ \n]*|\n[^ \n]*" if apart else r"(?s).+")
        self.known: dict[str, bytes | None] = {}

    def _spells(self, ids: list[int], text: str) -> bool:
        return b"".join([self.bytes[i] for i in ids]) == text.encode()

    def _learn(self, words: list[str]) -> None:
        # The space that the model adds stands for a word's own first one.
        texts = [w[1:] if w[0] == " " else w for w in words]
        for word, ids in zip(words, self.model.encode(texts, num_threads=1)):
            ids = ids if word[0] == " " else ids[1:]
            self.known[word] = np.array(ids, np.int32).tobytes() if self._spells(ids, word) else None

    def ids(self, text: str) -> np.ndarray | None:
        """The ids, or None where they do not spell the text."""
        words = self.words.findall(" " + text)
        new = set(words).difference(self.known)
        if new:
            if len(self.known) > self.MAX_WORDS:
                self.known, new = {}, set(words)
            self._learn(list(new))
        try:
            return np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32).astype(np.int64)
        except TypeError:
            ids = self.model.encode(text, num_threads=1)
            return np.array(ids, np.int64) if self._spells(ids, " " + text) else None


def row_products(a: tuple, b: tuple) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, columns and values of the product of two matrices of ones.

    Each is given by its rows' offsets and its columns.  For every row of
    ``a``, the rows of ``b`` that its columns name are put one after another,
    and equal columns are added up.
    """
    (a_offsets, a_columns), (b_offsets, b_columns) = a, b
    sizes = np.diff(b_offsets)[a_columns]
    ends = np.cumsum(sizes)
    picked = b_columns[np.repeat(b_offsets[a_columns] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]
    rows = np.repeat(np.repeat(np.arange(len(a_offsets) - 1), np.diff(a_offsets)), sizes)
    if len(rows) and np.any((rows[1:] == rows[:-1]) & (picked[1:] < picked[:-1])):
        order = np.lexsort((picked, rows))
        rows, picked = rows[order], picked[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (picked[1:] != picked[:-1])
    first = np.flatnonzero(new)
    return rows[first], picked[first], np.diff(np.append(first, len(rows)))


def overlap_links(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of tokens that share bytes, and how many, given where the tokens end."""
    found, first = [], 0
    while first < len(ends_a):
        low = ends_a[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends_a, low + PRODUCT_BYTES, "right")))
        high = ends_a[last - 1]
        offsets = np.concatenate([[0], ends_a[first:last] - low])
        # Each byte belongs to one token of B.
        b_first, b_last = np.searchsorted(ends_b, [low, high - 1], "right")
        covered = np.minimum(ends_b[b_first : b_last + 1], high)
        owners = np.repeat(np.arange(b_first, b_last + 1), np.diff(np.concatenate([[low], covered])))
        rows, columns, shared = row_products((offsets, np.arange(high - low)), (np.arange(high - low + 1), owners))
        found.append((rows + first, columns, shared))
        first = last
    return tuple(np.concatenate(part) for part in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def group_links(groups_a: np.ndarray, groups_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of tokens in one group, given each token's group in order."""
    count = int(groups_a[-1]) + 1 if len(groups_a) else 0
    members = np.searchsorted(groups_b, np.arange(count + 1))
    rows, columns, _ = row_products((np.arange(len(groups_a) + 1), groups_a), (members, np.arange(len(groups_b))))
    return rows, columns


class Alignment:
    """The aligned tokens of one text."""

    def __init__(self, a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray):
        self.a, self.b = a, b
        self.overlaps = overlap_links(ends_a, ends_b)
        rows, columns, _ = self.overlaps
        together = ends_a[rows] == ends_b[columns]
        self.ending = rows[together], columns[together]
        self.groups_a = np.searchsorted(self.ending[0], np.arange(len(a)))
        self.groups_b = np.searchsorted(self.ending[1], np.arange(len(b)))

    def spelled_groups(self, spellings: list[bytes]) -> bytes:
        """``a1,a2|b1;a3|b2,b3``: the ids of each group, those of A first."""
        count = len(self.ending[0])
        merged = np.empty(len(self.a) + len(self.b), np.int64)
        merged[np.arange(len(self.a)) + np.searchsorted(self.groups_b, self.groups_a)] = _followed(self.a, self.groups_a, 1)
        merged[np.arange(len(self.b)) + np.searchsorted(self.groups_a, self.groups_b, "right")] = _followed(self.b, self.groups_b, 2)
        return b"".join(map(spellings.__getitem__, merged.tolist()))[:-1] if count else b""


def _followed(ids: np.ndarray, groups: np.ndarray, mark: int) -> np.ndarray:
    """Places of the ids' spellings: with a comma, or with ``mark`` at the end of a group."""
    last = np.append(groups[1:] != groups[:-1], True)
    return ids * 3 + last * mark


class Aligner:
    """Both tokenizers of one worker."""

    def __init__(self, byte_definition: str, piece_model: bytes):
        self.a, self.b = ByteTokenizer(byte_definition), PieceTokenizer(piece_model)
        size = max(len(self.a.lengths), len(self.b.lengths))
        self.spellings = [b"%d%c" % (i, mark) for i in range(size) for mark in b",|;"]

    def align(self, text: str | None) -> Alignment | None:
        """None without a text, or where the tokens do not spell it."""
        if not text:
            return None
        b = self.b.ids(text)
        if b is None:
            return None
        a = self.a.ids(text)
        return Alignment(a, b, np.cumsum(self.a.lengths[a]), np.cumsum(self.b.lengths[b]))


_aligners: dict[int, Aligner] = {}


def _aligner(byte_definition: str, piece_model: bytes) -> Aligner:
    """One pair of tokenizers per worker process, kept between tasks."""
    key = hash((byte_definition, piece_model))
    if key not in _aligners:
        _aligners[key] = Aligner(byte_definition, piece_model)
    return _aligners[key]


def _files(byte_tokenizer_file: str, piece_model_file: str) -> tuple[str, bytes]:
    with open(byte_tokenizer_file, encoding="utf-8") as file, open(piece_model_file, "rb") as model:
        return file.read(), model.read()


def _lists(parts: list[np.ndarray]) -> tuple[pa.Array, np.ndarray]:
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts], dtype=np.int64)])
    return pa.array(offsets.astype(np.int32)), np.concatenate(parts) if parts else np.zeros(0, np.int64)


def _few(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose texts together are not much longer than a slice."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(sizes):
        before = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, before + BATCH_CHARACTERS)))
        yield batch.slice(first, last - first)
        first = last


def align_tokens(documents: DataFrame, byte_tokenizer_file: str, piece_model_file: str, key: str = "doc_id") -> DataFrame:
    """How the tokens of both tokenizers lie over each text.

    Returns the key, the ids ``a_ids`` and ``b_ids``, ``overlaps`` (places of
    two tokens that share ``bytes``) and ``grouped`` (places of two tokens of
    one group).  The byte-level tokenizer reads the text after a space, as the
    piece model does by itself; strings of special tokens are plain text.
    Arrays are empty where the text is NULL or empty, or where the piece
    model's tokens do not spell it.
    """
    files = _files(byte_tokenizer_file, piece_model_file)

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, none = _aligner(*files), np.zeros(0, np.int64)
        for batch in (part for whole in batches for part in _few(whole)):
            found = [aligner.align(text) for text in batch.column("text").to_pylist()]
            columns = [batch.column("key")]
            for ids in ([x.a if x else none for x in found], [x.b if x else none for x in found]):
                offsets, values = _lists(ids)
                columns.append(pa.ListArray.from_arrays(offsets, pa.array(values, pa.int32())))
            links = [x.overlaps if x else (none,) * 3 for x in found], [group_links(x.groups_a, x.groups_b) if x else (none,) * 2 for x in found]
            for each, names in zip(links, (("a", "b", "bytes"), ("a", "b"))):
                parts = [_lists([link[k] for link in each]) for k in range(len(names))]
                rows = pa.StructArray.from_arrays([pa.array(values, pa.int32()) for _, values in parts], names)
                columns.append(pa.ListArray.from_arrays(parts[0][0], rows))
            yield pa.record_batch(columns, names=["key", "a_ids", "b_ids", "overlaps", "grouped"])

    kind = documents.schema[key].dataType.simpleString()
    schema = (
        f"key {kind}, a_ids array<int>, b_ids array<int>, overlaps array<struct<a:int,b:int,bytes:int>>, "
        "grouped array<struct<a:int,b:int>>"
    )
    rows = documents.select(F.col(key).alias("key"), "text").mapInArrow(aligned, schema)
    return rows.withColumnRenamed("key", key)


# Pairs of ids that each executor may hold with their counts, a few dozen megabytes.
FREQUENT_PAIRS = 500_000


def with_pair_counts(aligned: DataFrame) -> DataFrame:
    """Add ``count_sum`` and ``n_best`` to rows with a unique ``row`` and the ``pairs`` of their links.

    A pair's count is the number of its links in all rows; a link is best if
    no other pair with its B id has a higher count.  Frequent pairs, which
    hold most links, are sent to every executor.  The others are joined by a
    shuffle, where none of them holds more than a sliver of all rows.
    """
    links = aligned.select("row", F.explode("pairs").alias("pair"))
    counts = written(links.groupBy("pair").agg(F.count(F.lit(1)).alias("n")), "pair-counts")
    second = F.col("pair").bitwiseAND((1 << 32) - 1)
    highest = counts.groupBy(second.alias("b")).agg(F.max("n").alias("most"))
    counts = written(
        counts.join(highest, second == F.col("b")).select("pair", "n", (F.col("n") == F.col("most")).cast("int").alias("best")),
        "pair-counts",
    )
    # Pairs by the power of two that their count reaches: at most 63 rows.
    power, room = F.floor(F.log2("n")).cast("int"), FREQUENT_PAIRS
    least = 63
    for level, pairs in sorted(counts.groupBy(power.alias("level")).agg(F.count(F.lit(1))).collect(), reverse=True):
        room -= pairs
        if room < 0:
            break
        least = level
    frequent = counts.where(power >= least).select("pair", "n", "best")
    rare = counts.where(power < least)
    looked_up = links.join(F.broadcast(frequent), "pair", "left")
    sums = [F.sum("n").alias("n"), F.sum("best").alias("best")]
    per_row = looked_up.groupBy("row").agg(*sums)
    if least > 0:
        others = looked_up.where("n is null").select("row", "pair").join(rare, "pair").groupBy("row").agg(*sums)
        per_row = per_row.unionByName(others).groupBy("row").agg(*sums)
    return aligned.drop("pairs").join(per_row, "row", "left").select(
        *[c for c in aligned.columns if c not in ("row", "pairs")],
        F.coalesce("best", F.lit(0)).cast("long").alias("n_best"), F.coalesce("n", F.lit(0)).cast("long").alias("count_sum"),
    )


def summarise_alignment(documents: DataFrame, byte_tokenizer_file: str, piece_model_file: str, key: str = "doc_id") -> DataFrame:
    """Per text: numbers of tokens, groups and links, and how common its links are in all texts.

    Links are the overlapping tokens that end at the same byte.  Returns the
    key, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``, ``count_sum``
    and ``groups_sha256``, a digest of the groups' ids.  Texts without tokens
    have zeros and an empty digest.  Repeated rows count each; an empty table
    gives no rows.
    """
    files = _files(byte_tokenizer_file, piece_model_file)

    def summarised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files)
        for batch in (part for whole in batches for part in _few(whole)):
            numbers, digests, pairs = [], [], []
            for text in batch.column("text").to_pylist():
                x = aligner.align(text)
                if x is None:
                    numbers.append((0, 0, 0, 0))
                    digests.append("")
                    pairs.append(np.zeros(0, np.int64))
                    continue
                rows, columns = x.ending
                groups = len(np.unique(x.groups_a))
                numbers.append((len(x.a), len(x.b), groups, len(rows)))
                digests.append(hashlib.sha256(x.spelled_groups(aligner.spellings)).hexdigest())
                pairs.append((x.a[rows] << 32) + x.b[columns])
            offsets, values = _lists(pairs)
            columns = [batch.column("key"), *[pa.array(c, pa.int64()) for c in zip(*numbers)], pa.array(digests, pa.string())]
            columns.append(pa.ListArray.from_arrays(offsets, pa.array(values, pa.int64())))
            yield pa.record_batch(columns, names=["key", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs"])

    kind = documents.schema[key].dataType.simpleString()
    schema = f"key {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>"
    rows = documents.select(F.col(key).alias("key"), "text").mapInArrow(summarised, schema)
    aligned = written(rows.withColumn("row", F.monotonically_increasing_id()), "token-alignment", "zstd")
    return with_pair_counts(aligned).select(
        F.col("key").alias(key), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
