"""Blocking and allowing URLs by given rules and by rules mined from labels.

A given rule names a host, which stands for its subdomains too, and the start
of a path; the longest rule that fits decides.  Where none fits, combinations
of URL words decide that frequent-pattern mining finds to go with bad pages.
A mined rule is looked up by its rarest word and then checked in full.
"""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_SUPPORT = 0.002
MIN_CONFIDENCE = 0.7
MIN_LIFT = 1.5
_BAD = "label=bad"


def url_host(url: Column) -> Column:
    """What follows the first ``://``, A-Z in lower case; empty without one."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to a query or fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def given_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (host and path to verdict) that fits, else NULL."""
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, start = rule.partition("/")
        match = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        fits = F.when(match, F.lit(rule)).otherwise(fits)
    return fits


def url_words(host: Column, path: Column) -> Column:
    """Distinct words of a URL; host words and path words differ."""
    def words(part: Column, mark: str) -> Column:
        return F.transform(F.array_remove(F.split(F.lower(part), "[^a-z0-9]+"), ""), lambda w: F.concat(F.lit(mark), w))

    return F.array_distinct(F.concat(words(host, "host="), words(path, "path=")))


def mine_bad_words(labelled: DataFrame, support: float = MIN_SUPPORT, confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """``antecedent`` word sets that go with bad pages, from columns ``words`` and ``bad``."""
    baskets = labelled.select(F.when(F.col("bad"), F.concat("words", F.array(F.lit(_BAD)))).otherwise(F.col("words")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets)
    rules = model.associationRules
    return rules.where((F.col("consequent")[0] == _BAD) & (F.col("lift") >= MIN_LIFT)).select("antecedent", "confidence")


def judge_urls(
    pages: DataFrame, labels: DataFrame, rules: dict[str, str], key: str = "page_id", url: str = "url",
    labelled_by: str | None = None,
) -> DataFrame:
    """``key``, ``host``, ``path``, the given ``rule`` that fits and the ``verdict`` of every page.

    ``labels`` has a boolean ``bad`` and the column ``labelled_by`` of
    ``pages``, which is ``key`` by default; pages without a label teach
    nothing.  A NULL URL has neither host nor path and is allowed.
    """
    subject = F.col(labelled_by or key).alias("_subject")
    parsed = pages.select(F.col(key), subject, url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    parsed = parsed.withColumns({"rule": given_rule(F.col("host"), F.col("path"), rules), "words": url_words(F.col("host"), F.col("path"))})
    labelled = parsed.join(labels.where("bad IS NOT NULL").select(subject, "bad"), "_subject").select("words", "bad")
    mined = mine_bad_words(labelled).withColumn("id", F.xxhash64(F.array_sort("antecedent")))
    frequency = labelled.select(F.explode("words").alias("word")).groupBy("word").count()
    index = (
        mined.select("id", "antecedent", F.explode("antecedent").alias("word")).join(frequency, "word")
        .groupBy("id").agg(F.first("antecedent").alias("antecedent"), F.min(F.struct("count", "word")).alias("rarest"))
        .select("antecedent", F.col("rarest.word").alias("word"))
    )
    kinds = parsed.where("rule IS NULL").select("words").distinct()
    bad = (
        kinds.select("words", F.explode("words").alias("word")).join(index, "word")
        .where(F.size(F.array_except("antecedent", "words")) == 0).select("words").distinct()
    )
    judged = parsed.join(bad.withColumn("mined", F.lit(True)), "words", "left")
    verdict = F.when(F.col("mined"), F.lit("block")).otherwise(F.lit("allow"))
    for rule, given in rules.items():
        verdict = F.when(F.col("rule") == rule, F.lit(given)).otherwise(verdict)
    return judged.select(key, "host", "path", "rule", verdict.alias("verdict"))
