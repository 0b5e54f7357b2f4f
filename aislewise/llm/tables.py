"""Inputs for the corpus queries: a folder of Parquet tables and a tokenizer file."""

import os

from pyspark.sql import DataFrame, SparkSession

from aislewise.sources.readers import get_table_path


def read_corpus_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the `documents`, `pages`, `labels` or `benchmark` table, including any extra columns."""
    return spark.read.parquet(get_table_path(folder, table))


def tokenizer_file(folder: str | None = None) -> str:
    """Return the path to the end-of-word BPE vocabulary in `folder` (default: `$TOKENIZER_DIR`)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
