"""Packing tokenized documents into fixed-length sequences.

All pieces are packed best-fit, largest first.  Such a packing depends only on
how many pieces there are of each length, so it is planned from these few
counts.  The plan says where the first, second, ... piece of a length goes, and
every piece finds its place there by its number among those of its length.
"""

import os
import re
import string
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimflow.llm.tables import written
from claimflow.llm.text_arrays import text_slices
from claimflow.sources.tables import broadcast_if_small

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
# The number of pieces before each task's, by length, is broadcast up to so many rows.
COUNTS_BROADCAST = 1_000_000

PIECE = [
    ("piece", T.IntegerType()), ("start", T.LongType()), ("length", T.LongType()),
    ("ids_crc32", T.LongType()), ("ids", T.ArrayType(T.IntegerType())),
]
PIECES = T.ArrayType(T.StructType([T.StructField(n, t) for n, t in PIECE]))


class WordTokenizer:
    """Token ids of texts by a tokenizer that never joins words across white space.

    Such a tokenizer gives a word the same ids wherever it stands, so each
    worker encodes a word once and then looks it up.  Where the tokenizer
    ignores case, or parts letters from the mark behind them, so do the words
    looked up.  When a worker remembers too many, it forgets those looked up least.
    """

    # Words of one run of letters and one of marks, whose end tokens can be counted.
    SIMPLE = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+([.,;:!?|#*$%&]*)")
    MARKS = b".,;:!?|#*$%&"
    MAX_WORDS = 250_000
    KEPT_WORDS = 125_000
    BATCH = 20_000

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        size = self.tokenizer.get_vocab_size()
        self.ends_word = np.array([(self.tokenizer.id_to_token(i) or "").endswith("</w>") for i in range(size)])
        letters, marks = string.ascii_uppercase, self.MARKS.decode()
        normal, cut = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.ignores_case = bool(normal) and normal.normalize_str(letters) == normal.normalize_str(letters.lower())
        self.parts_marks = bool(cut) and all(len(cut.pre_tokenize_str(f"a{m}")) == 2 for m in marks)
        self.letter, self.mark = np.zeros(256, bool), np.zeros(256, bool)
        self.letter[list(string.ascii_letters.encode())] = True
        self.mark[list(self.MARKS)] = True
        self.known = _Numbered()
        self.first = np.zeros(0, np.int64)
        self.count = np.zeros(0, np.int64)
        self.uses = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _forget(self) -> None:
        """Keep the words looked up most; older look-ups count half each time."""
        kept = np.argsort(-self.uses, kind="stable")[: self.KEPT_WORDS]
        words = list(self.known)
        self.known = _Numbered(words[i] for i in kept)
        self.ids, ends = self._ids_of(kept)
        self.count, self.uses = self.count[kept], self.uses[kept] // 2
        self.first = ends - self.count

    def _ids_of(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of these words in a row, and where each word's ids end."""
        counts = self.count[numbers]
        ends = np.cumsum(counts)
        return self.ids[np.repeat(self.first[numbers] - ends + counts, counts) + np.arange(counts.sum())], ends

    def _encode(self, words: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _learn(self, words: list[bytes]) -> None:
        """Encode new words: simple ones as one text cut at its end-of-word tokens."""
        texts = [w.decode() for w in words]
        parts = [self.SIMPLE.fullmatch(t) for t in texts]
        first, count, ids = np.full(len(words), -1), np.zeros(len(words), np.int64), [self.ids]
        at = len(self.ids)
        simple = np.array([i for i, m in enumerate(parts) if m], np.int64)
        for some in (simple[k : k + self.BATCH] for k in range(0, len(simple), self.BATCH)):
            found = self._encode([" ".join([texts[i] for i in some])])[0]
            ends = np.flatnonzero(self.ends_word[found]) + 1
            runs = np.cumsum([2 if parts[i][1] else 1 for i in some])
            if runs[-1] != len(ends):
                continue
            cuts = np.concatenate([[0], ends[runs - 1]])
            first[some], count[some] = at + cuts[:-1], np.diff(cuts)
            ids.append(found)
            at += len(found)
        rest = np.flatnonzero(first < 0)
        for i, found in zip(rest, self._encode([texts[i] for i in rest]), strict=True):
            first[i], count[i] = at, len(found)
            ids.append(found)
            at += len(found)
        self.first, self.count = np.concatenate([self.first, first]), np.concatenate([self.count, count])
        self.ids = np.concatenate(ids)

    def _split(self, data: np.ndarray, offsets: np.ndarray) -> list[list[bytes]]:
        """The words of each text to look up."""
        if self.parts_marks:
            behind = np.flatnonzero(self.letter[data[:-1]] & self.mark[data[1:]]) + 1
            data, offsets = np.insert(data, behind, ord(" ")), offsets + np.searchsorted(behind, offsets)
        body = data.tobytes()
        if self.ignores_case:
            body = body.lower()
        return [body[a:b].split() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """The ids of each text, given the bytes of all and where each begins."""
        if len(self.known) > self.MAX_WORDS:
            self._forget()
        split = self._split(data, offsets)
        words = [w for one in split for w in one]
        numbers = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        if self.known.new:
            self._learn(self.known.new)
            self.known.new = []
        uses = np.bincount(numbers, minlength=len(self.known))
        uses[: len(self.uses)] += self.uses
        self.uses = uses
        ids, ends = self._ids_of(numbers)
        bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum([len(s) for s in split], dtype=np.int64)])]
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            yield ids[a:b]


class _Numbered(dict):
    """Numbers words in the order of their first look-up and lists the new ones."""

    def __init__(self, words: Iterable[bytes] = ()):
        super().__init__((word, number) for number, word in enumerate(words))
        self.new = []

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number


_tokenizers: dict[int, WordTokenizer] = {}


def _tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer per worker process, kept between tasks."""
    key = hash(definition)
    if key not in _tokenizers:
        _tokenizers[key] = WordTokenizer(definition)
    return _tokenizers[key]


def pieces_column(documents: DataFrame, text: Column, tokenizer_file: str, size: int, with_ids: bool) -> Column:
    """The pieces of each text: its ids and an end id, cut only where longer than ``size``.

    The tokenizer file is read where this is called and sent to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = documents.sparkSession.sparkContext.broadcast(f.read())

    @F.arrow_udf(PIECES)
    def pieces(texts: pa.Array) -> pa.Array:
        tokenizer = _tokenizer(definition.value)
        ends, facts, bodies = [0], [], [np.empty(0, np.int32)]
        for _, data, offsets in text_slices(texts):
            for ids in tokenizer.encode(data, offsets):
                ids = np.append(ids, np.uint32(END_OF_DOCUMENT)).astype("<u4")
                for k, at in enumerate(range(0, len(ids), size)):
                    part = ids[at : at + size]
                    facts.append((k, at, len(part), zlib.crc32(part)))
                ends.append(len(facts))
                if with_ids:
                    bodies.append(ids.view(np.int32))
        number, start, length, crc = np.array(facts, np.int64).reshape(-1, 4).T
        if with_ids:
            cuts = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
            tokens = pa.ListArray.from_arrays(pa.array(cuts), pa.array(np.concatenate(bodies)))
        else:
            tokens = pa.nulls(len(facts), pa.list_(pa.int32()))
        columns = [pa.array(number, pa.int32()), pa.array(start), pa.array(length), pa.array(crc), tokens]
        rows = pa.StructArray.from_arrays(columns, names=[name for name, _ in PIECE])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)

    return pieces.asNondeterministic()(text)


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go, given how many there are of each.

    A piece goes to the sequence with the least room that holds it, largest
    pieces first.  Each run ``(length, first, end, sequence, each, offset)``
    puts the pieces numbered from ``first`` to before ``end`` into sequences
    from ``sequence`` on, ``each`` into one, starting at ``offset``.
    """
    runs, sequences = [], 0
    with_room = defaultdict(list)
    rooms = 0
    for length, count in sorted(counts.items(), reverse=True):
        first = 0
        while first < count:
            left, fitting = count - first, rooms >> length
            if fitting:
                room = length + (fitting & -fitting).bit_length() - 1
                start, alike = with_room[room].pop()
            else:
                room = capacity
                start, alike = sequences, -(-left // (room // length if length else left))
                sequences += alike
            each = min(left, room // length if length else left)
            taken = min(alike, left // each)
            runs.append((length, first, first + taken * each, start, each, capacity - room))
            first += taken * each
            with_room[room - each * length].append((start, taken))
            if alike > taken:
                with_room[room].append((start + taken, alike - taken))
            for changed in (room, room - each * length):
                rooms = rooms | 1 << changed if with_room[changed] else rooms & ~(1 << changed)
    return runs


def _number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number a task's rows of each length in ``offset``."""
    seen = np.zeros(0, np.int64)
    for batch in batches:
        lengths = batch["length"].to_numpy()
        counts = np.bincount(lengths, minlength=len(seen))
        seen = np.pad(seen, (0, len(counts) - len(seen)))
        order = np.argsort(lengths, kind="stable")
        numbers = np.empty(len(lengths), np.int64)
        numbers[order] = np.arange(len(lengths)) + (seen - np.cumsum(counts) + counts)[lengths[order]]
        seen += counts
        yield batch.set_column(batch.schema.get_field_index("offset"), "offset", pa.array(numbers))


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of at most ``capacity``.

    Input columns of these names are replaced.
    """
    columns = [f"`{c}`" for c in pieces.columns if c not in ("sequence_id", "offset")]
    # Until they are placed, pieces carry their task and their number there.
    named = pieces.select(
        *columns, F.spark_partition_id().cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    numbered = written(named.mapInArrow(_number, named.schema), "packing")
    counts = written(numbered.groupBy("length", "sequence_id").agg(F.count("*").alias("n")), "lengths")
    earlier = Window.partitionBy("length").orderBy("sequence_id").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(F.struct("length", "sequence_id", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n")).alias("_before"))
    # One row for each length, so never more than a sequence has places.
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = pieces.sparkSession.createDataFrame(
        best_fit(totals, capacity), "length long, first long, end long, sequence long, each long, offset long"
    ).select(F.struct("*").alias("_run"))

    task = (F.col("length") == F.col("_before.length")) & (F.col("sequence_id") == F.col("_before.sequence_id"))
    number = F.col("offset") + F.col("_before.n")
    run = (F.col("length") == F.col("_run.length")) & (number >= F.col("_run.first")) & (number < F.col("_run.end"))
    placed = numbered.join(broadcast_if_small(before, COUNTS_BROADCAST), task).join(F.broadcast(runs), run)
    at = number - F.col("_run.first")
    return placed.select(
        *columns, (F.col("_run.sequence") + F.expr("(offset + _before.n - _run.first) DIV _run.each")).alias("sequence_id"),
        (F.col("_run.offset") + at % F.col("_run.each") * F.col("length")).alias("offset"),
    )


def pack_documents(
    documents: DataFrame, tokenizer_file: str, text: str = "text", capacity: int = SEQUENCE_TOKENS,
    with_ids: bool = True,
) -> DataFrame:
    """One row per piece of every document: where it stands in which sequence.

    Columns: those of ``documents`` but the text, then ``piece``, ``start``,
    ``length``, ``ids_crc32``, ``ids`` (only with ``with_ids``),
    ``sequence_id`` and ``offset``; input columns of these names, or named
    ``piece_number``, are replaced.  A NULL or empty text is one
    piece that holds the end id alone.
    """
    added = [n for n, _ in PIECE] + ["sequence_id", "offset", "piece_number", text]
    kept = [f"`{c}`" for c in documents.columns if c not in added]
    pieces = documents.select(
        *kept, F.inline(pieces_column(documents, F.col(text), tokenizer_file, capacity, with_ids))
    )
    if not with_ids:
        return pack_pieces(pieces.drop("ids"), capacity)
    # Tasks pack lengths alone; the ids wait in a table and never fill a task's memory.
    tokens = written(pieces.withColumn("piece_number", F.monotonically_increasing_id()), "tokens")
    places = pack_pieces(tokens.select("piece_number", "length"), capacity).drop("length")
    return tokens.join(places, "piece_number").drop("piece_number")
