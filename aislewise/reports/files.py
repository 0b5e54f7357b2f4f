"""Read and write reports as text files stored alongside the tables they describe."""

from collections.abc import Iterator
from datetime import datetime
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode, regexp_replace, split

from aislewise.sources.files import SharedPath
from aislewise.sources.store import Draft, Version

_LINES_PER_WRITE = 10_000


def write_report(
    draft: Draft, name: str, lines: Iterator[str], written_at: datetime
) -> None:
    """Stream lines in chunks to a file in the draft with a timestamped name."""

    def encode_next_chunk() -> bytes:
        return "".join(f"{line}\n" for line in islice(lines, _LINES_PER_WRITE)).encode()

    path = f"{draft.attach(name)}/{name}_{written_at:%Y%m%d_%H%M%S}.txt"
    SharedPath(draft.spark, path).create(iter(encode_next_chunk, b""))


def read_report_text(version: Version, name: str) -> str:
    """Read a published report as a single string for display."""
    [report_dir] = version.paths(name)
    filename = SharedPath(version.spark, report_dir).last_name("*.txt")
    return SharedPath(version.spark, f"{report_dir}/{filename}").read_text()


def read_report(version: Version, name: str) -> DataFrame:
    """Read a published report as one row per line, numbered from 1."""
    text_df = version.spark.read.text(version.paths(name), wholetext=True)
    lines = split(regexp_replace("value", r"\n\z", ""), "\n")
    numbered_df = text_df.select(posexplode(lines).alias("line_no", "line"))
    return numbered_df.withColumn("line_no", col("line_no") + 1)
