"""Stream uploads into the lake and index, ingesting each measurement exactly once."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from probelake.operators.documents import index_name_for_date
from probelake.plans.merging import merge_delivery
from probelake.runtime import new_scratch_path
from probelake.schema import LAKE_COLUMNS, LINE_KEY
from probelake.sources.datasets import app_line_stream
from probelake.sources.index import IndexFolder, IndexTarget
from probelake.sources.lake import BY_MONTH, Lake
from probelake.sources.quarantine import Quarantine
from probelake.sources.specs import APPS, SourceSpec
from probelake.streaming.runner import start_stream


@dataclass(frozen=True)
class IngestJob:
    """Merges each micro-batch into the quarantine, lake and index, in that order.

    All three sinks skip existing records, so replaying a batch after a restart adds no duplicates.
    """

    lake: Lake
    index: IndexTarget
    quarantine: Quarantine
    checkpoint_dir: str
    sources: Sequence[SourceSpec] = APPS

    def take(self, lines: DataFrame) -> None:
        """Merge one micro-batch of numbered lines."""
        merge_delivery(lines, self.lake, self.quarantine, self.sources, self.index)

    def follow(
        self, lines: DataFrame, trigger_interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start a query that ingests a stream of numbered lines, such as ``Bucket.stream_lines``."""
        return start_stream(lines, self.take, self.checkpoint_dir, trigger_interval)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a dataset's app lines into the lake and index; return lake rows with index names."""
    root = new_scratch_path(spark, "stream-ingest")
    job = IngestJob(
        Lake(spark, f"{root}/lake", BY_MONTH),
        IndexFolder(spark, f"{root}/index"),
        Quarantine(spark, f"{root}/quarantine"),
        f"{root}/checkpoint",
    )
    job.follow(app_line_stream(spark, data_dir)).awaitTermination()
    return job.lake.read().select(
        *LINE_KEY, index_name_for_date().alias("index_name"), *LAKE_COLUMNS
    )
