"""Apply each micro-batch of a stream to published tables exactly once.

Listings can arrive arbitrarily late and must still be counted, so no watermark can bound Spark's
state store. The jobs keep their state in tables instead, partitioned by date and by product id
bucket. A batch reads only the relevant partitions and rewrites those that change. Its changes and
its batch id are committed atomically, so a batch that Spark retries after a failure either had no
visible effect or is skipped.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from aislewise.sources.files import SharedPath
from aislewise.sources.store import Draft, Run, Version, open_latest_version

BatchStep = Callable[[DataFrame, Draft], None]


def start_stream(
    source: DataFrame,
    step: BatchStep,
    location: str,
    name: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that applies `step` to each batch and a draft of the tables at `location`.

    With a trigger such as `interval="5 minutes"` the query keeps running; otherwise it stops after
    processing all available data. Restarting with the same `name` resumes from the checkpoint.
    """
    checkpoint = f"{location}/checkpoints/{name}"
    _require_checkpoint_in_sync(
        open_latest_version(source.sparkSession, location), name, checkpoint
    )

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        version = open_latest_version(batch_df.sparkSession, location)
        version.advance(partial(step, batch_df), Run(name, batch_id))

    return (
        source.writeStream.foreachBatch(publish_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        .start()
    )


def process_available_data(
    source: DataFrame, step: BatchStep, location: str, name: str
) -> Version:
    """Process all available data and return the latest published version."""
    start_stream(source, step, location, name).awaitTermination()
    return open_latest_version(source.sparkSession, location)


def _require_checkpoint_in_sync(version: Version, name: str, checkpoint: str) -> None:
    """Raise if only the checkpoint or only the tables were reset, as rows would be skipped."""

    def has_log_entries(log_dir: str) -> bool:
        return (
            SharedPath(version.spark, f"{checkpoint}/{log_dir}").last_name("[0-9]*")
            is not None
        )

    has_published = version.has_finished(Run(name))
    if has_published and not has_log_entries("offsets"):
        raise ValueError(f"{checkpoint} is gone, but the stream has published batches")
    if has_log_entries("commits") and not has_published:
        raise ValueError(
            f"the tables were reset; remove {checkpoint} to stream into them again"
        )
