"""Filter, deduplicate, decontaminate and encode raw documents into token ids.

Each stage reads the previous stage's output. Results are materialized to shared storage, so
executor loss never causes an earlier stage to be recomputed. When run as a script, the pipeline
saves every stage's result to an output folder and resumes after the last completed stage.

Every stage processes texts without truncation, accepts nulls in any column, and returns empty
output for empty input. All but the last pass extra columns through, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from aislewise.llm.bpe import compile_lexicon, encode
from aislewise.llm.cli import run_stages
from aislewise.llm.decontamination import drop_contaminated
from aislewise.llm.line_dedup import drop_repeated_lines
from aislewise.llm.quality_rules import drop_low_quality
from aislewise.llm.queries import token_checksum_columns
from aislewise.llm.simhash import SimHashSettings, drop_near_duplicates
from aislewise.llm.tables import read_corpus_table, tokenizer_file
from aislewise.sources.scratch import Scratch, scratch_scope


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    Duplicate rows are all kept or all dropped. A signal exactly at its threshold passes.
    """
    return drop_low_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicates of earlier lines, and drop documents that have no lines left.

    Null and empty texts are kept, duplicate rows get the same result, and `n_chars` is recomputed.
    """
    return drop_repeated_lines(docs).withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the document with the lowest id.

    Null ids sort last. Null and empty texts form a single cluster.
    """
    return drop_near_duplicates(docs, SimHashSettings(shingle_words=3, max_distance=3))


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    Null and empty texts are kept. Duplicate rows are all kept or all dropped.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def apply_bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token `ids`, with checksums of the ids and the decoded text.

    Null and empty texts produce no ids. Duplicate rows are each encoded.
    """
    encoded_df = encode(
        docs, compile_lexicon(docs, tokenizer_file()), with_decoded=True
    )
    return encoded_df.select("doc_id", *token_checksum_columns(), "ids")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate_documents),
    ("bpe_encoding", apply_bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Empty input produces empty output.

    Once a stage is written, its intermediate tables and the previous stage's output are deleted.
    """
    source_df = docs = read_corpus_table(spark, sf_dir, "documents")
    scratch = Scratch(spark)
    for _, stage_fn in STAGES:
        with scratch_scope(spark):
            previous_df, docs = docs, scratch.stage(stage_fn(spark, docs, sf_dir))
        if previous_df is not source_df:
            scratch.release(previous_df)
    return docs


if __name__ == "__main__":
    run_stages(STAGES)
