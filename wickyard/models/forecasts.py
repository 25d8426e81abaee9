"""One-hour-ahead forecasts, trained across all series and evaluated with a time-based train/test split.

Every feature is derived from a candle's open time or from earlier candles in the same series.
"""

import logging
import math
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    count,
    isnull,
    lit,
    log1p,
    sin,
    sqrt,
    try_divide,
    weekday,
    when,
)

from wickyard.analytics.series import (
    OPEN_TIME,
    has_valid_range,
    lag_by_hours,
    with_time_window,
)
from wickyard.functions.numbers import exceeds, ratio
from wickyard.functions.times import HOUR, WEEK, utc_date, utc_hour
from wickyard.schemas import DOUBLE, HOURLY_SERIES, schema
from wickyard.scratch import materialize, new_output_folder
from wickyard.sources.filesystem import make_unique_path
from wickyard.sources.store import publish_table
from wickyard.sources.tables import create_local_dataframe
from wickyard.warehouse.star import read_hourly_facts

log = logging.getLogger(__name__)

DEFAULT_CUTOFF = datetime(2020, 12, 31, tzinfo=UTC)
_KEY = (*HOURLY_SERIES, OPEN_TIME)
_MEAN_HOURS = (3, 8, 24)
_SEASON_DAYS = 7
_HISTORY_HOURS = 24 * _SEASON_DAYS + 1
# Added to the high-low range before taking its logarithm, to keep the result finite for flat candles.
_RANGE_FLOOR = 1e-3


def _history_features(value_col: str, window: WindowSpec) -> dict[str, Column]:
    """Return the one-hour lag, rolling means and daily seasonal mean of `value_col`. Each is null without history."""

    def aggregate_range(
        agg_func: Callable[[str], Column], start_hour: int, end_hour: int
    ) -> Column:
        return agg_func(value_col).over(
            window.rangeBetween(start_hour * HOUR, end_hour * HOUR)
        )

    seasonal_ranges = [
        (-24 * day - 1, -24 * day + 1) for day in range(1, _SEASON_DAYS + 1)
    ]
    return {
        "last_hour": lag_by_hours(value_col, 1, window),
        **{f"mean_{hours}h": aggregate_range(avg, -hours, -1) for hours in _MEAN_HOURS},
        "same_hour": try_divide(
            sum(
                coalesce(aggregate_range(F.sum, *hours), lit(0.0))
                for hours in seasonal_ranges
            ),
            sum(aggregate_range(count, *hours) for hours in seasonal_ranges),
        ),
    }


def _weekly_mean(value_col: str, window: WindowSpec) -> Column:
    """Compute the trailing weekly mean from running sums, since Spark re-aggregates a sliding frame for every row."""

    def aggregate_week(agg_func: Callable[[str], Column]) -> Column:
        running_total, week_ago_total = (
            coalesce(
                agg_func(value_col).over(
                    window.rangeBetween(Window.unboundedPreceding, end)
                ),
                lit(0),
            )
            for end in (-1, -WEEK - 1)
        )
        return running_total - week_ago_total

    return try_divide(aggregate_week(F.sum), aggregate_week(count))


def _time_features() -> dict[str, Column]:
    angle = utc_hour(OPEN_TIME) * (2 * math.pi / 24)
    is_weekend = weekday(utc_date(OPEN_TIME)) >= 5
    return {
        "hour_sin": sin(angle),
        "hour_cos": cos(angle),
        "weekend": is_weekend.cast("double"),
    }


def _with_features(
    candles: DataFrame, value_col: str, **lag_cols: str
) -> tuple[DataFrame, list[str]]:
    """Add `level` (the weekly mean of `value_col`), history features centred on it, and time features.

    `lag_cols` maps output names to columns to lag by one hour. Return the DataFrame and the names of
    the history and time features.
    """

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        lags = {
            name: lag_by_hours(source, 1, window) for name, source in lag_cols.items()
        }
        return {
            "level": _weekly_mean(value_col, window),
            **_history_features(value_col, window),
            **lags,
        }

    windowed_df = with_time_window(candles, _HISTORY_HOURS, build_window_columns)
    history_cols = [
        name
        for name in windowed_df.columns
        if name not in (*candles.columns, *lag_cols, "level")
    ]
    features = {
        **{name: coalesce(col(name) - col("level"), lit(0.0)) for name in history_cols},
        **_time_features(),
    }
    return windowed_df.withColumns(features), list(features)


def _train_and_predict(
    examples: DataFrame,
    feature_cols: list[str],
    estimator: Estimator,
    prior_expr: str,
    cutoff: datetime,
    model_path: str,
) -> DataFrame:
    """Train on the examples before `cutoff`, save the model, and score the remaining examples with the saved model.

    If the training set is empty, the model falls back to the SQL expression `prior_expr`.
    """
    train_df = examples.filter(col(OPEN_TIME) < cutoff)
    if train_df.isEmpty():
        stages = [
            SQLTransformer(statement=f"SELECT *, {prior_expr} AS prior FROM __THIS__")
        ]
    else:
        stages = [
            VectorAssembler(inputCols=feature_cols, outputCol="features"),
            estimator,
        ]
    Pipeline(stages=stages).fit(train_df).save(model_path)
    return PipelineModel.load(model_path).transform(
        examples.filter(col(OPEN_TIME) >= cutoff)
    )


def _prediction_or_prior(scored_df: DataFrame, prediction: Column) -> Column:
    return col("prior") if "prior" in scored_df.columns else prediction


def _was_trained(model_path: str) -> Column:
    return lit(
        not isinstance(PipelineModel.load(model_path).stages[-1], SQLTransformer)
    ).alias("trained")


def turnover_forecasts(
    hourly: DataFrame, cutoff: datetime, model_path: str
) -> DataFrame:
    """Forecast ln(1 + turnover) from `cutoff` on, returning `actual`, `predicted` and a previous-hour `baseline`.

    A ridge regression predicts the deviation from the series' weekly mean. Hours without trades are
    still forecast, but are excluded from the rolling means because they would dominate them.
    """
    actual = col("actual")
    candles = (
        hourly.filter(col("quote_asset_volume") >= 0)
        .select(*_KEY, log1p(col("quote_asset_volume").cast("double")).alias("actual"))
        .withColumn("traded", when(actual > 0, actual))
    )
    features_df, feature_cols = _with_features(candles, "traded", baseline="actual")
    examples = materialize(
        features_df.filter(col("baseline").isNotNull())
        .fillna(0.0, ["level"])
        .withColumns(
            {
                "label": actual - col("level"),
                "was_idle": (col("baseline") == 0).cast("double"),
            }
        )
    )
    estimator = LinearRegression(regParam=0.001, solver="normal")
    scored_df = _train_and_predict(
        examples, [*feature_cols, "was_idle"], estimator, "baseline", cutoff, model_path
    )
    predicted = _prediction_or_prior(scored_df, col("level") + col("prediction"))
    return scored_df.select(*_KEY, actual, "baseline", predicted.alias("predicted"))


def large_move_forecasts(
    hourly: DataFrame, cutoff: datetime, model_path: str, percent: int = 2
) -> DataFrame:
    """Return whether each candle's range exceeds `percent`, and the predicted `probability`, from `cutoff` on."""
    candles = (
        hourly.filter(has_valid_range())
        .select(
            *_KEY,
            exceeds(100, "high_price", 100 + percent, "low_price").alias("large_move"),
            ratio("high_price", "low_price").alias("span"),
        )
        .withColumn("size", when(col("span") > 1, F.log(F.log("span") + _RANGE_FLOOR)))
    )
    features_df, feature_cols = _with_features(candles, "size", baseline="span")
    examples = materialize(
        features_df.withColumns(
            {
                "label": col("large_move").cast("double"),
                "is_new": isnull("level").cast("double"),
            }
        ).fillna({"baseline": 1.0, "level": math.log(percent / 100)})
    )
    estimator = LogisticRegression(regParam=0.001, maxIter=25, tol=1e-4)
    scored_df = _train_and_predict(
        examples,
        [*feature_cols, "level", "is_new"],
        estimator,
        "0.5D",
        cutoff,
        model_path,
    )
    probability = _prediction_or_prior(scored_df, vector_to_array("probability")[1])
    return scored_df.select(
        *_KEY, "large_move", "baseline", probability.alias("probability")
    )


def forecast_turnover(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Forecast each series' next-hour turnover, saving the model and its RMSE scores to the output folder."""
    output_dir = output_dir or new_output_folder(spark, "turnover_model")
    model_path = make_unique_path(output_dir, "model")
    forecasts = turnover_forecasts(
        read_hourly_facts(spark, data_dir), cutoff, model_path
    )
    errors = {name: col(name) - col("actual") for name in ("predicted", "baseline")}
    rmse_df = forecasts.agg(
        *(sqrt(avg(error**2)).alias(f"{name}_rmse") for name, error in errors.items())
    )
    scores = publish_table(
        rmse_df.select("*", _was_trained(model_path)), "scores", output_dir
    )
    log.info("Turnover forecast: %s", scores.first().asDict())
    return forecasts


def predict_large_moves(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict hourly moves above two percent, saving the model and its ROC AUC scores to the output folder."""
    output_dir = output_dir or new_output_folder(spark, "large_move_model")
    model_path = make_unique_path(output_dir, "model")
    forecasts = large_move_forecasts(
        read_hourly_facts(spark, data_dir), cutoff, model_path
    )
    labelled_df = forecasts.withColumn("label", col("large_move").cast("double"))
    auc_scores = {
        f"{name}_auc": BinaryClassificationEvaluator(rawPredictionCol=name).evaluate(
            labelled_df
        )
        for name in ("probability", "baseline")
    }
    scores = create_local_dataframe(
        spark, schema(**dict.fromkeys(auc_scores, DOUBLE)), [auc_scores.values()]
    )
    publish_table(scores.select("*", _was_trained(model_path)), "scores", output_dir)
    log.info("Large-move forecast: %s", auc_scores)
    return forecasts
