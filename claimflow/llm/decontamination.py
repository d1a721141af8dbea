"""Finding benchmark passages in documents by a prefix-filtered set join.

A benchmark item gives one window for every ten consecutive words; a shorter
item is one window.  A document can only contain a window if it contains
every word of it, so the window's rarest word over all documents is the one
necessary prefix token.  Document words are joined with these tokens, the
window's length and the token's place in it bound where it can lie, and the
words there are compared exactly.  Only built-in expressions run.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.llm.tables import KEY, join_by_key, text_key, written

WINDOW_WORDS = 10
# Benchmark windows sent to every executor at once; more are joined in blocks.
WINDOWS_PER_BLOCK = 50_000

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Everything but digits, ASCII letters and characters beyond ASCII parts words.
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    """Words in their own case; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _BETWEEN_WORDS), "")


def _plain(words: Column) -> Column:
    """Words joined by spaces with A-Z in lower case."""
    return F.translate(F.array_join(words, " "), _UPPER, _UPPER.lower())


def benchmark_windows(benchmark: DataFrame, item: str, text: str, width: int) -> DataFrame:
    """Distinct windows: ``window`` text, its ``size`` in words and the ``items`` that hold it."""
    words = benchmark.select(F.col(item).alias("item"), F.split(_plain(_words(F.col(text))), " ").alias("words"))
    words = words.where((F.col("words")[0] != "") & F.col("item").isNotNull())
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - width + 1))
    windows = words.select("item", "words", F.explode(starts).alias("start"))
    return (
        windows.select("item", F.slice("words", F.col("start"), width).alias("words"))
        .groupBy(F.array_join("words", " ").alias("window"), F.size("words").alias("size"))
        .agg(F.collect_set("item").alias("items"))
    )


def with_rarest_word(windows: DataFrame, documents: DataFrame, text: str) -> DataFrame:
    """Add each window's word that is rarest over all documents, and its first place."""
    parts = windows.select("window", F.posexplode(F.split("window", " ")).alias("place", "word"))
    parts = parts.withColumn("word", F.lower("word"))
    vocabulary = parts.select("word").distinct()
    if vocabulary.count() <= 10 * WINDOWS_PER_BLOCK:
        vocabulary = F.broadcast(vocabulary)
    seen = documents.select(F.explode(_words(F.col(text))).alias("word")).select(F.lower("word").alias("word"))
    counts = seen.join(vocabulary, "word").groupBy("word").count()
    rarest = (
        parts.join(counts, "word", "left")
        .groupBy("window")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "word", "place")).alias("rarest"))
    )
    # A window with a word that no document has cannot occur.
    return windows.join(rarest.where("rarest.n > 0"), "window").select(
        "window", "size", "items", F.col("rarest.word").alias("token"), F.col("rarest.place").alias("place")
    )


def benchmark_hits(
    documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
    item: str = "item_id", item_text: str = "text", width: int = WINDOW_WORDS,
) -> DataFrame:
    """One row per document that holds a benchmark window.

    Columns: those of ``text_key``, ``n_hit`` (words inside any occurrence)
    and ``items`` (sorted ids of the items found).  Texts that are NULL or
    without words, and items without an id, match nothing.
    """
    windows = written(
        with_rarest_word(benchmark_windows(benchmark, item, item_text, width), documents, text), "benchmark-windows"
    )
    blocks = -(-windows.count() // WINDOWS_PER_BLOCK) or 1
    source = documents.select(*text_key(key, text), _words(F.col(text)).alias("words"))
    tokens = source.select("*", F.posexplode("words").alias("at", "word"))
    found = None
    for block in range(blocks):
        part = windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block)
        start = F.col("at") - F.col("place")
        hits = (
            tokens.join(F.broadcast(part), F.lower("word") == F.col("token"))
            .where((start >= 0) & (start + F.col("size") <= F.size("words")))
            .where(_plain(F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("size"))) == F.col("window"))
            .select(*KEY, start.alias("start"), "size", "items")
        )
        found = hits if found is None else found.unionByName(hits)
    covered = F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["size"] - 1)))
    return (
        found.groupBy(*KEY)
        .agg(F.collect_set(F.struct("start", "size")).alias("spans"), F.collect_set("items").alias("items"))
        .select(
            *KEY,
            F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
            F.sort_array(F.array_distinct(F.flatten("items"))).alias("items"),
        )
    )


def mark_contaminated(
    documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", **names,
) -> DataFrame:
    """All columns of ``documents`` plus ``n_words``, ``n_hit``, ``items`` and ``contaminated``.

    Columns of these names that the input already has are replaced.  An empty
    benchmark leaves every document clean.
    """
    added = ["n_words", "n_hit", "items", "contaminated"]
    kept = [f"`{c}`" for c in documents.columns if c not in added]
    rows = documents.select(*kept, *text_key(key, text), F.size(_words(F.col(text))).cast("long").alias("n_words"))
    marked = join_by_key(rows, benchmark_hits(documents, benchmark, key, text, **names))
    return marked.select(
        *kept,
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast(marked.schema["items"].dataType)).alias("items"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )
