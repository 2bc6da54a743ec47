"""Website blocking per country, based on web connectivity tests."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lower, regexp_extract, when

from probelake.functions.blocking import is_blocked, is_mostly_blocked
from probelake.functions.times import month_start
from probelake.operators.normalize import line_hash, valid_measurements
from probelake.sources.datasets import read_table, uploaded_lines
from probelake.sources.specs import WEB_CONNECTIVITY


def site_verdicts(lines: DataFrame) -> DataFrame:
    """Classify each site per country and month by comparing deduplicated tests across countries.

    A site that fails most tests is 'blocked_here' only if at most half fail abroad. Otherwise it is
    'failing_abroad_too', suggesting a site outage, or 'undetermined' if no other country tested it.
    """
    site = lower(regexp_extract("url", "://([^/:?#]*)", 1)).alias("site")
    site_month_window = Window.partitionBy("site", "month")
    abroad_counts = {
        f"abroad_{name}": F.sum(name).over(site_month_window) - col(name)
        for name in ("measurements", "blocked")
    }
    verdict = (
        when(~is_mostly_blocked(), "reachable")
        .when(col("abroad_measurements") == 0, "undetermined")
        .when(
            col("abroad_blocked") * 2 > col("abroad_measurements"), "failing_abroad_too"
        )
        .otherwise("blocked_here")
    )
    return (
        valid_measurements(lines, [WEB_CONNECTIVITY])
        .withColumns({"month": month_start(), "failed": is_blocked()})
        .select(line_hash(), site, "country", "month", "failed")
        .filter((col("site") != "") & col("country").isNotNull())
        .distinct()
        .groupBy("site", "country", "month")
        .agg(count("*").alias("measurements"), count_if("failed").alias("blocked"))
        .withColumns(abroad_counts)
        .withColumn("verdict", verdict)
    )


def website_blocking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish country-level website blocking from global outages in a dataset."""
    raw_lines = read_table(spark, data_dir, "raw_lines")
    return site_verdicts(uploaded_lines(raw_lines, [WEB_CONNECTIVITY]))
