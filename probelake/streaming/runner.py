"""Run a checkpointed Structured Streaming query in micro-batches."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_stream(
    stream_df: DataFrame,
    handle_batch: Callable[[DataFrame], None],
    checkpoint_dir: str,
    trigger_interval: timedelta | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that resumes from the checkpoint and calls ``handle_batch`` per micro-batch.

    Delivery is at-least-once, so the handler may receive the same batch twice. The query polls
    for input every ``trigger_interval``. If no interval is given, it processes the available
    data and stops, which suits scheduled jobs.
    """
    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": f"{trigger_interval.total_seconds()} seconds"}
    )
    return (
        stream_df.writeStream.foreachBatch(lambda batch_df, _: handle_batch(batch_df))
        .outputMode(output_mode)
        .option("checkpointLocation", str(checkpoint_dir))
        .trigger(**trigger)
        .start()
    )
