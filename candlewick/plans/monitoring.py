"""Dashboard, store and scoring-log jobs."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import evaluation as E
from candlewick.operators import monitoring as M
from candlewick.sources import points as P
from candlewick.sources.tables import read_table

# Default as-of time of the store queries: the end of the live span.
AS_OF = datetime(2026, 3, 31, tzinfo=timezone.utc)


def _points(spark, data_dir):
    return read_table(spark, data_dir, "price_points")


def _log(spark, data_dir):
    return read_table(spark, data_dir, "scoring_log")


def window_mean(spark: SparkSession, data_dir: str, start=None, stop=None, every: str = "5 minutes") -> DataFrame:
    """Tumbling means of stored price, averages and RSI per asset."""
    pts = P.scan_points(_points(spark, data_dir), start, stop)
    return M.window_means(pts, every)


def last_value(spark: SparkSession, data_dir: str, as_of=AS_OF, assets: list[str] | None = None) -> DataFrame:
    """Latest stored RSI and prediction per asset in the hour before ``as_of``."""
    return M.last_values(_points(spark, data_dir), as_of, assets)


def threshold_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard colour bands of every stored RSI."""
    return M.rsi_bands(_points(spark, data_dir))


def points_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per stored point."""
    return P.pivot_points(_points(spark, data_dir))


def point_scan(spark: SparkSession, data_dir: str, start=None, stop=None, measurements=None, fields=None,
               assets=None) -> DataFrame:
    """Stored rows in ``[start, stop)`` (default the hour before the as-of time) filtered by the sets."""
    stop = AS_OF if stop is None else stop
    start = stop - timedelta(minutes=60) if start is None else start
    return P.scan_points(_points(spark, data_dir), start, stop, measurements, fields, assets)


def direction_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of stored class predictions."""
    return M.direction_names(_points(spark, data_dir))


def prediction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions per label and asset, with label totals and shares."""
    return M.prediction_counts(_log(spark, data_dir))


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative processing-latency histogram over all handled messages."""
    return M.latency_histogram(_log(spark, data_dir))


def latency_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing five-minute mean latency every 15 seconds, with its alert band."""
    out = M.trailing_latency(_log(spark, data_dir))
    return out.withColumn("band", M.latency_band(F.col("mean_latency")))


def ab_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions per variant and per variant and label."""
    return M.ab_counts(_log(spark, data_dir))


def ab_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realised champion/challenger traffic split."""
    return M.ab_ratio(_log(spark, data_dir))


def _pairs(spark, data_dir):
    moves = E.realised_moves(P.pivot_points(_points(spark, data_dir)))
    return E.scored_pairs(moves)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and weighted precision, recall and F1 of stored predictions."""
    return E.classification_metrics(_pairs(spark, data_dir))


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class report of stored predictions with accuracy, macro and weighted rows."""
    return E.class_report(_pairs(spark, data_dir))


def signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily and cumulative return of the stored predictions as market positions, per model variant."""
    return E.daily_returns(P.pivot_points(read_table(spark, data_dir, "price_points")))
