"""Quality rules for documents, with a check for lines that a host repeats.

Menus, notices and templates show as lines that many documents of one host
share.  Lines are normalised and hashed, the documents of a host that hold
each line are counted, and a line above the limit is removed from all of them
but the first, so that no text is lost altogether.  A document that loses
more than half of its words is depleted and not kept.  Only built-in
expressions run.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.llm.tables import KEY, join_by_key, text_key

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A line in more documents of one host than this is removed.
MAX_DOCUMENTS_PER_LINE = 20
MIN_SHARE_LEFT = 0.5

_SPACE = r"[\x20\x09-\x0D]+"
_WORD = r"[^\x20\x09-\x0D]"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, _SPACE), "")


def _with_words(lines: Column) -> Column:
    """Lines that hold a word, as they are."""
    return F.filter(lines, lambda line: line.rlike(_WORD))


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.lower(F.array_join(_words(line), " ")))


def text_measures(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    ``n_repeat_words`` counts the words inside three-word windows that occur
    twice or more in the text.  A NULL text has no words.
    """
    columns = [f"`{c}`" for c in documents.columns]
    body = F.coalesce(F.col(text), F.lit(""))
    df = documents.withColumns({"_words": _words(body), "_lines": _with_words(F.split(body, "\n"))})

    # The hash of each window with its first word's place; equal windows sort together.
    def window(word: Column, i: Column) -> Column:
        return F.struct(F.xxhash64(word, F.get("_words", i + 1), F.get("_words", i + 2)).alias("hash"), i.alias("at"))

    windows = F.slice(F.transform("_words", window), F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0)))
    df = df.withColumn("_windows", F.sort_array(windows))

    def repeated(w: Column, i: Column) -> Column:
        return w["hash"].eqNullSafe(F.get("_windows", i - 1)["hash"]) | w["hash"].eqNullSafe(F.get("_windows", i + 1)["hash"])

    covered = F.flatten(F.transform(
        F.filter("_windows", repeated), lambda w: F.array(w["at"], w["at"] + 1, w["at"] + 2)
    ))
    symbols = F.length(F.regexp_replace(body, "[^#*$%&|<>]+", ""))
    return df.select(
        *columns,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        symbols.cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.array_distinct(covered)).cast("long").alias("n_repeat_words"),
    )


def frequent_lines(documents: DataFrame, key: str, text: str, host: str, limit: int) -> DataFrame:
    """Lines above the limit per document: ``text_key`` columns and ``lines``, each with its place and number of words."""
    body = F.coalesce(F.col(text), F.lit(""))
    rows = documents.select(*text_key(key, text, host), F.col(host).alias("host"), F.split(body, "\n").alias("lines"))
    held = rows.select(*KEY, "host", F.explode(F.array_distinct(F.transform(_with_words(F.col("lines")), _line_hash))).alias("line"))
    frequent = (
        held.groupBy("host", "line")
        .agg(F.count_distinct(F.struct(*KEY)).alias("n"), F.min(F.struct(*KEY)).alias("first"))
        .where(F.col("n") > limit)
        .select(F.col("host").alias("frequent_host"), F.col("line").alias("frequent_line"), "first")
    )
    places = rows.select(*KEY, "host", F.posexplode("lines").alias("at", "text")).where(F.col("text").rlike(_WORD)).select(
        *KEY, "host", "at", _line_hash(F.col("text")).alias("line"), F.size(_words(F.col("text"))).alias("words")
    )
    removed = places.join(
        frequent, (F.col("line") == F.col("frequent_line")) & F.col("host").eqNullSafe(F.col("frequent_host"))
    ).where(~F.struct(*KEY).eqNullSafe(F.col("first")))
    return removed.groupBy(*KEY).agg(F.collect_set(F.struct("at", "words")).alias("lines"))


def removed_line_words(documents: DataFrame, key: str, text: str, host: str, limit: int) -> DataFrame:
    """Words per document in lines above the limit: ``text_key`` columns and ``n_removed``."""
    n_removed = F.aggregate("lines", F.lit(0), lambda n, line: n + line["words"]).cast("long")
    return frequent_lines(documents, key, text, host, limit).select(*KEY, n_removed.alias("n_removed"))


def without_frequent_lines(
    documents: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source",
    limit: int = MAX_DOCUMENTS_PER_LINE,
) -> DataFrame:
    """``documents`` with each text less the lines that its host repeats above the limit."""
    rows = documents.select("*", *text_key(key, text, host))
    joined = join_by_key(rows, frequent_lines(documents, key, text, host, limit).withColumnRenamed("lines", "_frequent"))
    # A column of its own, so that a text is split once and not for each line.
    joined = joined.withColumn("_lines", F.split(F.col(text), "\n"))
    left = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_frequent.at"))
    clean = F.when(F.col("_frequent").isNull(), F.col(text)).otherwise(
        F.array_join(F.transform(left, lambda at: F.get("_lines", at)), "\n")
    )
    return joined.select(*[clean.alias(text) if c == text else f"`{c}`" for c in documents.columns])


def judge_quality(
    documents: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source",
    limit: int = MAX_DOCUMENTS_PER_LINE,
) -> DataFrame:
    """The key and measures of every document, with ``n_removed``, ``base_failed`` and ``kept``.

    Documents without a host count as one host's.  Rows repeated in full count
    as one document of their host and get the same verdict.
    """
    rows = documents.select(F.col(key), F.col(text).alias("_text"), *text_key(key, text, host))
    measured = text_measures(rows, "_text").drop("_text")
    joined = join_by_key(measured, removed_line_words(documents, key, text, host, limit))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    removed = F.coalesce("n_removed", F.lit(0))
    return joined.select(
        key, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        removed.alias("n_removed"), failed.alias("base_failed"),
        (~failed & (F.col("n_words") - removed >= MIN_SHARE_LEFT * F.col("n_words"))).alias("kept"),
    )
