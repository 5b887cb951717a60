"""Forecast error measures as one-pass aggregations over (target, prediction) rows,
usable over all rows or per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swellkit.functions import columns as C


def _sums(y: str, p: str) -> list:
    yc, pc = F.col(y), F.col(p)
    err = yc - pc
    rel = F.try_divide(F.abs(err), F.abs(yc))
    nonzero = yc != F.lit(0.0)
    return [
        F.count(F.lit(1)).alias("samples"),
        F.sum(err * err).alias("_sse"),
        F.sum(F.abs(err)).alias("_sae"),
        F.max(F.abs(err)).alias("_maxerr"),
        F.sum(yc).alias("_sy"),
        F.sum(yc * yc).alias("_syy"),
        F.avg(F.when(nonzero, rel * F.lit(100.0))).alias("_mape"),
        F.count_if(nonzero).alias("_nz"),
        F.count_if(nonzero & (rel < F.lit(0.10))).alias("_w10"),
        F.count_if(nonzero & (rel < F.lit(0.20))).alias("_w20"),
        F.count_if(nonzero & (rel < F.lit(0.50))).alias("_w50"),
    ]


def _r2(min_samples: int) -> "F.Column":
    """1 - SSE/SST with SST = Σy² - (Σy)²/n; NULL when SST is 0 (up to the rounding
    of the one-pass sums) or there are too few samples."""
    n = F.col("samples")
    sst = F.col("_syy") - F.col("_sy") * F.col("_sy") / n
    ok = (n >= F.lit(min_samples)) & (sst > F.lit(1e-12) * F.col("_syy"))
    return F.when(ok, F.lit(1.0) - F.col("_sse") / sst)


def _share(c: str) -> "F.Column":
    return F.try_divide(F.col(c) * F.lit(100.0), F.col("_nz"))


def regression_metrics(rows: DataFrame, model_name: str, y: str = "target", p: str = "prediction") -> DataFrame:
    """RMSE, MAE, R-squared and worst error at 4 decimals; MAPE at 2 and the shares of
    forecasts within 10, 20 and 50 percent at 1, over rows with a non-zero target.
    Rounding is half away from zero; R-squared is NULL when SST is 0."""
    agg = rows.agg(*_sums(y, p))
    n = F.col("samples")
    return agg.select(
        F.lit(model_name).alias("model_name"),
        "samples",
        C.round_half_up(F.sqrt(F.col("_sse") / n), 4).alias("rmse"),
        C.round_half_up(F.col("_sae") / n, 4).alias("mae"),
        C.round_half_up(_r2(1), 4).alias("r2"),
        C.round_half_up("_mape", 2).alias("mape"),
        C.round_half_up("_maxerr", 4).alias("max_error"),
        C.round_half_up(_share("_w10"), 1).alias("within_10pct"),
        C.round_half_up(_share("_w20"), 1).alias("within_20pct"),
        C.round_half_up(_share("_w50"), 1).alias("within_50pct"),
    )


def metrics_by_location(rows: DataFrame, y: str = "target", p: str = "prediction") -> DataFrame:
    """Samples, RMSE, MAE and R-squared per location at 4 decimals; no R-squared for a
    single sample."""
    agg = rows.groupBy("location").agg(*_sums(y, p))
    n = F.col("samples")
    return agg.select(
        "location",
        "samples",
        C.round_half_up(F.sqrt(F.col("_sse") / n), 4).alias("rmse"),
        C.round_half_up(F.col("_sae") / n, 4).alias("mae"),
        C.round_half_up(_r2(2), 4).alias("r2"),
    )


def prediction_profile(rows: DataFrame, p: str = "prediction") -> DataFrame:
    return rows.groupBy("location").agg(
        F.count(F.lit(1)).alias("predictions"),
        F.avg(p).alias("avg_prediction"),
        F.max(p).alias("max_prediction"),
        F.min(p).alias("min_prediction"),
    )


def model_scores(predictions: DataFrame, model_name: str) -> DataFrame:
    """rmse, mae and r2 of one model's test predictions, rounded to 4 decimals."""
    return regression_metrics(predictions, model_name).select("model_name", "rmse", "mae", "r2")
