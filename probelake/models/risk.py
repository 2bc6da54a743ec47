"""Per-network blocking risk scores and per-country forecasts from historical measurements.

Both use the same hierarchical smoothing model. An app's overall rate is the prior for its country
rate, which is in turn the prior for its network rate. Sparse groups shrink toward their prior, and
unseen values fall back to it. Older months are down-weighted because blocking policies change.
"""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bit_count,
    coalesce,
    col,
    explode,
    greatest,
    grouping_id,
    least,
    lit,
    log1p,
    months_between,
)

from probelake.functions.blocking import accessibility, blocking_counts
from probelake.functions.common import sum_columns
from probelake.operators.joins import join_null_safe
from probelake.reports.series import (
    SERIES_KEY,
    filter_dated_rows,
    monthly_series,
    placed,
)
from probelake.runtime import literal_frame, materialize, new_scratch_path
from probelake.schema import NETWORK_COLUMN, to_ddl
from probelake.sources.datasets import lake_rows

log = logging.getLogger(__name__)

HALF_LIFE_MONTHS = 6.0

# Hierarchy levels from coarse to fine: column name -> prior weight, as a measurement pseudo-count.
LEVELS = {"application": 2, "country": 4, NETWORK_COLUMN: 16}

_MODEL_SCHEMA = {
    "depth": "int",
    **dict.fromkeys(LEVELS, "string"),
    "measurements": "bigint",
    "blocked": "bigint",
    "recent_measurements": "double",
    "recent_blocked": "double",
}

# Model subdirectory that stores the model and baseline mean log loss on a later holdout period.
EVALUATION_FOLDER = "_evaluation"
_EVALUATION_SCHEMA = {
    "first_day": "date",
    "last_day": "date",
    "model": "double",
    "baseline": "double",
}

# Clipping margin that keeps predicted probabilities away from exactly 0 and 1.
_EPSILON = 1e-9


class RiskModel:
    """A fitted model persisted in a directory. Load it by path to score without retraining."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._counts = spark.read.schema(to_ddl(_MODEL_SCHEMA)).parquet(str(path))

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        cutoff_date: date,
        path: str,
        half_life_months: float = HALF_LIFE_MONTHS,
    ) -> "RiskModel":
        """Fit in one pass on rows before ``cutoff_date`` and save the model to a new directory."""
        columns = list(LEVELS)
        weight = F.pow(
            lit(0.5), months_between(lit(cutoff_date), "month") / half_life_months
        )
        (
            filter_dated_rows(rows)
            .filter(col("date") < cutoff_date)
            .groupBy(*columns, "month")
            .agg(*blocking_counts())
            .withColumn("weight", weight)
            .groupingSets(
                [columns[:depth] for depth in range(1, len(columns) + 1)], *columns
            )
            .agg(
                (len(columns) - bit_count(grouping_id())).alias("depth"),
                *sum_columns("measurements", "blocked"),
                F.sum(col("weight") * col("measurements")).alias("recent_measurements"),
                F.sum(col("weight") * col("blocked")).alias("recent_blocked"),
            )
            .write.parquet(str(path))
        )
        return cls(rows.sparkSession, path)

    def level(self, depth: int) -> DataFrame:
        """Return counts by app (depth 1), app and country (2), or app, country and network (3)."""
        return self._counts.filter(col("depth") == depth).drop(
            "depth", *list(LEVELS)[depth:]
        )

    def score(self, df: DataFrame, depth: int = len(LEVELS)) -> DataFrame:
        """Add ``risk``, the blocking probability, to a DataFrame that has the level columns."""
        scored = df.withColumn("risk", lit(0.5))
        for current_depth, prior_weight in enumerate(
            list(LEVELS.values())[:depth], start=1
        ):
            keys = list(LEVELS)[:current_depth]
            weighted_counts = self.level(current_depth).drop("measurements", "blocked")
            posterior = (col("recent_blocked") + prior_weight * col("risk")) / (
                col("recent_measurements") + prior_weight
            )
            scored = join_null_safe(scored, weighted_counts, keys, "left").select(
                *df.columns, coalesce(posterior, "risk").alias("risk")
            )
        return scored.withColumn(
            "risk", least(greatest("risk", lit(_EPSILON)), lit(1 - _EPSILON))
        )

    def log_losses(self, scored: DataFrame) -> dict[str, float | None]:
        """Return the mean log loss of the ``model`` and per-app ``baseline`` on scored counts."""

        def mean_log_loss(probability: Column) -> Column:
            unblocked = col("measurements") - col("blocked")
            log_likelihood = F.sum(
                col("blocked") * F.log(probability) + unblocked * log1p(-probability)
            )
            return -log_likelihood / F.sum("measurements")

        app_rates = self.level(1).select(
            "application",
            ((col("blocked") + 1) / (col("measurements") + 2)).alias("app_rate"),
        )
        losses = join_null_safe(scored, app_rates, ["application"], "left").agg(
            mean_log_loss(col("risk")).alias("model"),
            mean_log_loss(coalesce("app_rate", lit(0.5))).alias("baseline"),
        )
        return losses.first().asDict()


def score_period(
    rows: DataFrame, first_day: date, last_day: date, model_dir: str
) -> DataFrame:
    """Fit on data before a period, score its networks and apps, and save the evaluation metrics."""
    model = RiskModel.fit(rows, first_day, model_dir)
    period_counts = (
        rows.filter(col("date").between(first_day, last_day))
        .groupBy("country", NETWORK_COLUMN, "application")
        .agg(*blocking_counts())
    )
    scored = materialize(model.score(period_counts), "risk-scores")
    losses = model.log_losses(scored)
    log.info("mean log loss from %s to %s: %s", first_day, last_day, losses)
    record = (first_day, last_day, losses["model"], losses["baseline"])
    evaluation = literal_frame(rows.sparkSession, [record], _EVALUATION_SCHEMA)
    evaluation.write.json(f"{model_dir}/{EVALUATION_FOLDER}")
    return scored


def forecast(rows: DataFrame, first_month: date, months: int = 3) -> DataFrame:
    """Forecast accessibility per country and app from the data before ``first_month``.

    Blocking shows step changes rather than trends, so the forecast is the smoothed recent level.
    The result also includes the actual values for the forecast months.
    """
    training_rows = placed(rows).withColumn(NETWORK_COLUMN, lit(None).cast("string"))
    model = RiskModel.fit(
        training_rows,
        first_month,
        new_scratch_path(rows.sparkSession, "forecast-model"),
    )
    forecast_months = array(
        *[add_months(lit(first_month), offset) for offset in range(months)]
    )
    predictions = model.score(model.level(2).select(*SERIES_KEY), depth=2).select(
        *SERIES_KEY,
        explode(forecast_months).alias("month"),
        (1 - col("risk")).alias("forecast"),
    )
    last_day = F.last_day(add_months(lit(first_month), months - 1))
    actuals = monthly_series(rows.filter(col("date").between(first_month, last_day)))
    return predictions.join(actuals, [*SERIES_KEY, "month"], "left").select(
        *SERIES_KEY,
        "month",
        coalesce("measurements", lit(0)).alias("measurements"),
        accessibility().alias("actual"),
        "forecast",
    )


def blocking_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on a dataset's lake rows before 2025 and score the networks measured in 2025."""
    model_dir = new_scratch_path(spark, "risk-model")
    return score_period(
        lake_rows(spark, data_dir), date(2025, 1, 1), date(2025, 12, 31), model_dir
    )


def accessibility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual accessibility for Q1 2025 from a dataset's lake."""
    return forecast(lake_rows(spark, data_dir), date(2025, 1, 1))
