"""Queries that run each operator on the tables in a data directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    try_element_at,
)

from aislewise.llm.bpe import compile_lexicon, encode
from aislewise.llm.decontamination import find_contamination
from aislewise.llm.line_dedup import dedup_lines
from aislewise.llm.main_text import extract_main_text, fit_block_labeller
from aislewise.llm.quality_classifier import fit_quality, score_quality
from aislewise.llm.quality_rules import judge_quality
from aislewise.llm.simhash import near_duplicate_groups
from aislewise.llm.substring_dedup import remove_repeated_passages
from aislewise.llm.tables import read_corpus_table, tokenizer_file
from aislewise.llm.toxicity import fit_toxicity, score_toxicity
from aislewise.llm.url_filter import RULE_SCHEMA, classify_urls
from aislewise.llm.url_templates import fit_templates, host_and_path
from aislewise.rows import join_skewed_to_summary
from aislewise.sources.readers import create_small_df

# Static allow/block rules for the crawl: (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

QUALITY_FOLDS = 5
QUALITY_THRESHOLD = 0.3


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, using the static rules or its path template.

    Pages are joined to quality labels using the last number in the URL path as the `doc_id`.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    labels = read_corpus_table(spark, data_dir, "labels")
    _, path = host_and_path(col("url"))
    numbers = regexp_extract_all(path, lit("[0-9]+"), 0)
    doc_id = try_element_at(numbers, lit(-1)).try_cast("long").alias("doc_id")
    quality = labels.groupBy("doc_id").agg(avg("quality").alias("good"))
    tree = fit_templates(
        join_skewed_to_summary(pages.select("url", doc_id), quality, "doc_id", "inner")
    )
    return classify_urls(pages, create_small_df(spark, URL_RULES, RULE_SCHEMA), tree)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark passages, and which items match."""
    contamination = find_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _sha256(concat_ws(",", item_ids)).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a block labeller trained on a sample of the same pages."""
    pages = read_corpus_table(spark, data_dir, "pages")
    texts = extract_main_text(pages, fit_block_labeller(pages))
    return texts.withColumn("n_chars", length("text").cast("long"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and whether it passes the calibrated quality rules."""
    verdicts = judge_quality(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "labels"),
    )
    return verdicts.rows.drop("n_lines", "n_capitals", "n_stutters")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line from each document."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    deduped = dedup_lines(docs, removed_column="removed")
    return deduped.select(
        "doc_id", "text", size("removed").cast("long").alias("n_removed")
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 100-byte substrings that have an earlier occurrence."""
    return remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        _sha256(col("kept")).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity (0 to 3) and whether it is toxic."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_toxicity(
        docs, fit_toxicity(docs, read_corpus_table(spark, data_dir, "labels"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality using a model trained with one of five folds held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels")
    held_out = (crc32(col("doc_id").cast("string")) % QUALITY_FOLDS).eqNullSafe(0)
    model = fit_quality(
        docs.filter(~held_out), labels.filter(~held_out & (col("quality") == 1))
    )
    return score_quality(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    encoded = encode(docs, compile_lexicon(docs, tokenizer_file()), with_decoded=True)
    return encoded.select("doc_id", *token_checksum_columns())


def token_checksum_columns() -> list[Column]:
    """Return the token count and checksum columns used to compare two encodings of a text."""
    return [
        size("ids").cast("long").alias("n_tokens"),
        _sha256(concat_ws(" ", col("ids").cast("array<string>"))).alias("ids_sha256"),
        _sha256(col("decoded")).alias("decoded_sha256"),
    ]


def _sha256(value: Column) -> Column:
    return sha2(value, 256)
