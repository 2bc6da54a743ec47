"""Spark session setup, shared scratch storage and runtime helpers."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from probelake.schema import to_ddl

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs repeat the same steps for each delivery; the default of 100 would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    app_name: str = "probelake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The deployment configures master, memory and credentials."""
    options = {**SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a block. Lineage is kept, so lost partitions can be recomputed."""
    with overriding(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared checkpoint directory, under the application ID."""
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="probelake-"))
        root = spark.sparkContext.getCheckpointDir()
    return f"{root.rstrip('/')}/{spark.sparkContext.applicationId}/{purpose}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, purpose: str, compression: str | None = None
) -> DataFrame:
    """Truncate lineage by writing rows to shared scratch storage and reading them back.

    The result is unaffected by executor loss or later changes to its source tables.
    """
    path = new_scratch_path(rows.sparkSession, purpose)
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def parallelism(spark: SparkSession) -> int:
    """Return the default parallelism: the number of tasks needed to use every cluster core."""
    return spark.sparkContext.defaultParallelism


def empty_frame(spark: SparkSession, schema: Mapping[str, str]) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    null_exprs = [
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in schema.items()
    ]
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def literal_frame(
    spark: SparkSession, records: Sequence[Sequence], schema: Mapping[str, str]
) -> DataFrame:
    """Create a small DataFrame of metadata, such as job outcomes, without a Python worker."""
    if not records:
        return empty_frame(spark, schema)
    table = pa.table([list(values) for values in zip(*records)], names=list(schema))
    return spark.createDataFrame(table, to_ddl(schema))
