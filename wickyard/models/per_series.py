"""Per-series models, fitted in closed form from moments that Spark aggregates in parallel."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    greatest,
    lit,
    log,
    max_by,
    sqrt,
    stddev_pop,
    var_pop,
    when,
)

from wickyard.analytics.series import (
    OPEN_TIME,
    has_valid_range,
    log_range,
    with_previous_hour,
)
from wickyard.functions.logic import all_of, all_positive
from wickyard.functions.numbers import ratio
from wickyard.operators.joins import join_per_key
from wickyard.schemas import HOURLY_SERIES, PRICES
from wickyard.sources.store import publish_table
from wickyard.warehouse.star import read_hourly_facts

MIN_EXAMPLES = 48
# Below these thresholds a series is nearly constant, or its features nearly collinear, so the fit is unreliable.
_MIN_SPREAD = 1e-9
_MIN_DETERMINANT = 1e-6


def fit_range_models(hourly: DataFrame) -> DataFrame:
    """Fit a least-squares AR(1) model to each series' hourly log range and forecast the next value."""
    ranges = hourly.filter(has_valid_range()).select(
        *HOURLY_SERIES, OPEN_TIME, log_range().alias("y")
    )
    paired_y = when(col("x").isNotNull(), col("y"))
    moments = (
        with_previous_hour(ranges, x="y")
        .groupBy(*HOURLY_SERIES)
        .agg(
            count("x").alias("examples"),
            (F.max("x") - F.min("x")).alias("spread"),
            avg("x").alias("mean_x"),
            avg(paired_y).alias("mean_y"),
            var_pop("x").alias("variance_x"),
            var_pop(paired_y).alias("variance_y"),
            covar_pop("x", "y").alias("covariance"),
            max_by("y", OPEN_TIME).alias("latest"),
        )
    )
    slope = ratio("covariance", "variance_x")
    intercept = col("mean_y") - slope * col("mean_x")
    residual_variance = greatest(
        col("variance_y") - slope * col("covariance"), lit(0.0)
    )
    return moments.filter(
        (col("examples") >= MIN_EXAMPLES) & (col("spread") > _MIN_SPREAD)
    ).select(
        *HOURLY_SERIES,
        "examples",
        intercept.alias("intercept"),
        slope.alias("slope"),
        sqrt(residual_variance).alias("rmse"),
        (intercept + slope * col("latest")).alias("next_range"),
    )


def score_anomalies(hourly: DataFrame, threshold: float = 25.0) -> DataFrame:
    """Score each candle by its squared Mahalanobis distance from its series' mean log return, range and turnover."""
    features = {
        "move": log(ratio("close_price", "open_price")),
        "range": log(ratio("high_price", "low_price")),
        "turnover": log(col("quote_asset_volume").cast("double")),
    }
    candles = hourly.filter(all_positive(*PRICES, "quote_asset_volume")).withColumns(
        features
    )
    moments = candles.groupBy(*HOURLY_SERIES).agg(
        count("*").alias("examples"),
        *(avg(name).alias(f"mean_{name}") for name in features),
        *(stddev_pop(name).alias(f"spread_{name}") for name in features),
        *(
            ratio(covar_pop(col_a, col_b), stddev_pop(col_a) * stddev_pop(col_b)).alias(
                f"{col_a}_{col_b}"
            )
            for col_a, col_b in combinations(features, 2)
        ),
    )

    # Invert the correlation matrix of the standardised features x, y, z in closed form using cofactors.
    x, y, z = (
        (col(name) - col(f"mean_{name}")) / col(f"spread_{name}") for name in features
    )
    xy, xz, yz = (col(f"{col_a}_{col_b}") for col_a, col_b in combinations(features, 2))
    determinant = 1 + 2 * xy * xz * yz - xy * xy - xz * xz - yz * yz
    squared_terms = (
        x * x * (1 - yz * yz) + y * y * (1 - xz * xz) + z * z * (1 - xy * xy)
    )
    cross_terms = (
        x * y * (xz * yz - xy) + x * z * (xy * yz - xz) + y * z * (xy * xz - yz)
    )

    valid_moments = moments.filter(
        (col("examples") >= MIN_EXAMPLES)
        & all_of(col(f"spread_{name}") >= _MIN_SPREAD for name in features)
        & (determinant >= _MIN_DETERMINANT)
    )
    return (
        join_per_key(candles, valid_moments, HOURLY_SERIES)
        .select(
            "candle_id",
            *HOURLY_SERIES,
            OPEN_TIME,
            ((squared_terms + 2 * cross_terms) / determinant).alias("score"),
        )
        .withColumn("is_anomaly", col("score") > threshold)
    )


def volatility_persistence(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and publish the hour-to-hour persistence of the price range for each stored series."""
    return publish_table(
        fit_range_models(read_hourly_facts(spark, data_dir)), "range_models", output_dir
    )


def candle_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an anomaly score for each stored hourly candle relative to its series, to detect bad ticks."""
    return score_anomalies(read_hourly_facts(spark, data_dir))
