"""The corpus operators applied to whole tables with production settings.

Every function takes a session and the folder that holds the tables.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow import storage
from claimflow.llm import (
    decontamination,
    html_text,
    jaccard_join,
    language_id,
    line_frequency,
    packing,
    secret_scan,
    source_mix,
    substring_dedup,
    token_alignment,
    url_rules,
    warc,
)
from claimflow.sources.tables import read_table


def held_out() -> Column:
    """True for the quarter of the documents that no language model learns from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from the labelled ones not held out."""
    documents = read_table(spark, tables, "documents").select("doc_id", "text", "lang")
    model = language_id.train_language_model(documents.where(~held_out()))
    return language_id.identify_languages(
        documents.select("doc_id", held_out().alias("held_out"), "text"), model
    ).drop("text")


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents hold passages of which benchmark items, and how many words of them."""
    marked = decontamination.mark_contaminated(
        read_table(spark, tables, "documents").select("doc_id", "text"), read_table(spark, tables, "benchmark")
    )
    items = F.array_join(F.sort_array(F.transform("items", lambda i: i.cast("string"))), ",")
    return marked.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"), "contaminated",
    )


def secrets_in_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The credentials in every document, by kind and place."""
    found = secret_scan.find_secrets(read_table(spark, tables, "documents").select("doc_id", "text"))

    def count(kind: str):
        index = secret_scan.KINDS.index(kind)
        return F.size(F.filter("secrets", lambda s: s["kind"] == index)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(secret_scan.span_list(F.col("secrets")), 256).alias("base_sha256"),
        secret_scan.span_list(F.concat("secrets", "linked_secrets")).alias("spans"),
        F.size("linked_secrets").cast("long").alias("n_linked"),
    )


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document a mix of all sources by weight takes."""
    return source_mix.mix_sources(read_table(spark, tables, "documents").select("doc_id", "text", "source"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Measures of every document and whether its quality is good enough to keep it."""
    return line_frequency.judge_quality(read_table(spark, tables, "documents").select("doc_id", "text", "source"))


def packed_sequences(spark: SparkSession, tables: str, tokenizer_file: str | None = None) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens.

    The tokenizer defaults to ``word_bpe_49k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    documents = read_table(spark, tables, "documents").select("doc_id", "text")
    return packing.pack_documents(documents, tokenizer_file, with_ids=False)


def aligned_tokens(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """How a byte-level and a piece tokenizer cut every document, and how common their links are.

    ``tokenizers`` is the folder that holds both files, by default the one
    that the environment variable TOKENIZER_DIR names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return token_alignment.summarise_alignment(
        read_table(spark, tables, "documents").select("doc_id", "text"),
        os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"),
    )


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return jaccard_join.link_near_duplicates(read_table(spark, tables, "documents").select("doc_id", "text"))


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without long passages that earlier ones hold."""
    documents = read_table(spark, tables, "documents").select("doc_id", "text")
    return substring_dedup.remove_repeats(documents, with_text=False)


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page."""
    pages = html_text.extract_main_text(read_table(spark, tables, "pages").select("page_id", "url", "html"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Every page as the web archives hold it, after writing and reading them."""
    folder = f"{storage.new_work_dir(spark, 'archives')}/warc"
    warc.write_archives(read_table(spark, tables, "pages"), folder)
    captures = warc.assemble_captures(warc.read_records(spark, folder, with_content=False))
    facts = F.col("metadata.content").cast("string")
    return captures.select(
        F.regexp_extract(facts, r"page: (-?\d+)", 1).try_cast("long").alias("page_id"),
        F.regexp_extract(facts, r"payload-bytes: (\d+)", 1).cast("long").alias("payload_bytes"),
        F.when(F.col("response.type") == "response", F.col("response.payload_digest"))
        .otherwise(F.substring_index("response.declared_digest", ":", -1)).alias("payload_digest"),
        F.col("response.type").alias("record_type"),
        F.regexp_extract("response.refers_to", r"page:(-?\d+)", 1).try_cast("long").alias("refers_to"),
    )


# Host and start of path; the longest rule that fits decides.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def page_document(url: Column) -> Column:
    """The id of the document that a page shows: the number that ends its URL's path, else NULL."""
    return F.regexp_extract(url_rules.url_path(url), r"/(\d+)(?:\.\w+)?/?$", 1).try_cast("long")


def page_url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Which pages to block or allow by their URL, learned from the labels of the documents they show."""
    labels = read_table(spark, tables, "labels").select(
        "doc_id", ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("bad")
    )
    pages = read_table(spark, tables, "pages").select("page_id", "url", page_document(F.col("url")).alias("doc_id"))
    return url_rules.judge_urls(pages, labels, URL_RULES, labelled_by="doc_id")
