"""Tests for estimates and models against brute-force results, synthetic ground truth and holdout data."""

from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, when
from pyspark.sql.types import ArrayType

from tests.support.awkward import write_tables
from tests.support.comparing import assert_same_rows, records, run_duckdb_query
from tests.support.frames import at, create_df
from wickyard.analytics.load_volume import approx_distinct_candles
from wickyard.analytics.relations import similar_trading_days
from wickyard.analytics.returns import QUANTILES, approx_return_quantiles
from wickyard.models import forecasts
from wickyard.models.per_series import candle_anomaly_scores
from wickyard.models.regimes import (
    RegimeModel,
    build_evidence_segments,
    fit_regimes,
    label_regimes,
    market_regimes,
)
from wickyard.models.volume_profiles import (
    assign_clusters,
    cluster_trading_days,
    intraday_volume_components,
)
from wickyard.schemas import DOUBLE, FACTS, LONG, schema
from wickyard.warehouse.star import read_hourly_facts

HOURLY_SUBQUERY = "(FROM fact_candle JOIN dim_interval USING (interval_id) WHERE interval_name = '1h')"


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def day_key(row, prefix=""):
    return tuple(row[prefix + name] for name in ("coin_id", "currency_id", "day"))


def query_daily_vectors(data_dir, value_expr, condition):
    days = run_duckdb_query(
        f"""SELECT coin_id, currency_id, open_time_utc::DATE AS day, list({value_expr} ORDER BY open_time_utc) AS vector
        FROM {HOURLY_SUBQUERY} WHERE open_time_utc = date_trunc('hour', open_time_utc) AND {condition}
        GROUP BY ALL HAVING count(*) = 24""",
        data_dir,
    )
    return {day_key(day): np.array(day["vector"]) for day in days if any(day["vector"])}


def compute_volume_shares(data_dir):
    return {
        key: volumes / volumes.sum()
        for key, volumes in query_daily_vectors(
            data_dir, "volume::DOUBLE", "volume >= 0"
        ).items()
    }


def test_return_quantiles_are_within_rank_tolerance(spark, data_dir):
    days = run_duckdb_query(
        f"""SELECT currency_id, this.open_time_utc::DATE AS day,
            list(this.close_price::DOUBLE / past.close_price::DOUBLE - 1) AS moves
        FROM {HOURLY_SUBQUERY} this JOIN {HOURLY_SUBQUERY} past USING (coin_id, currency_id)
        WHERE past.open_time_utc = this.open_time_utc - INTERVAL 1 HOUR
            AND this.close_price > 0 AND past.close_price > 0
        GROUP BY ALL""",
        data_dir,
    )
    estimates = {
        (row["currency_id"], row["day"]): row
        for row in records(approx_return_quantiles(spark, data_dir))
    }
    assert len(estimates) == len(days)
    for day in days:
        returns = np.sort(day["moves"])
        estimate = estimates[day["currency_id"], day["day"]]
        assert estimate["observations"] == len(returns)
        for name, quantile in QUANTILES.items():
            allowed = returns[
                abs(np.arange(1, len(returns) + 1) - quantile * len(returns))
                <= 0.002 * len(returns) + 1
            ]
            assert np.isclose(allowed, estimate[name], rtol=1e-9, atol=1e-12).any()


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    periods = run_duckdb_query(
        """SELECT coalesce(day::VARCHAR, 'all') AS period, count(*) AS staged_rows,
            count(DISTINCT coin_id) AS distinct_coins,
            count(DISTINCT (coin_id, vs_currency, date_trunc('second', open_time))) AS distinct_candles
        FROM (SELECT *, extracted_at_utc::DATE AS day FROM staging_candles)
        WHERE COLUMNS(['day', 'coin_id', 'vs_currency', 'open_time']) IS NOT NULL GROUP BY ROLLUP (day)""",
        data_dir,
    )
    estimates = {
        row["period"]: row for row in records(approx_distinct_candles(spark, data_dir))
    }
    assert len(estimates) == len(periods)
    for exact in periods:
        estimate = estimates[exact["period"]]
        assert estimate["staged_rows"] == exact["staged_rows"]
        assert estimate["distinct_coins"] == pytest.approx(
            exact["distinct_coins"], rel=0.05
        )
        assert estimate["distinct_candles"] == pytest.approx(
            exact["distinct_candles"], rel=0.05
        )


def test_similar_days_match_exact_nearest_neighbour_ranking(spark, data_dir):
    return_vectors = query_daily_vectors(
        data_dir,
        "ln(close_price::DOUBLE / open_price::DOUBLE)",
        "open_price > 0 AND close_price > 0",
    )
    unit_vectors = {
        key: vector / np.linalg.norm(vector) for key, vector in return_vectors.items()
    }
    matches = defaultdict(dict)
    for row in records(similar_trading_days(spark, data_dir)):
        assert row["similarity"] == pytest.approx(
            unit_vectors[day_key(row)] @ unit_vectors[day_key(row, "match_")]
        )
        matches[day_key(row)][row["rank"]] = row["similarity"]
    for key, vector in unit_vectors.items():
        top_k = sorted(
            (
                vector @ unit_vectors[other]
                for other in unit_vectors
                if other[0] != key[0]
            ),
            reverse=True,
        )[:5]
        assert matches[key] == pytest.approx(dict(enumerate(top_k, 1)))


def test_anomaly_scores_are_mahalanobis_distances(spark, data_dir):
    all_series = run_duckdb_query(
        f"""SELECT list(candle_id) AS ids, list([
            ln(close_price::DOUBLE / open_price::DOUBLE),
            ln(high_price::DOUBLE / low_price::DOUBLE),
            ln(quote_asset_volume)
        ]) AS features
        FROM {HOURLY_SUBQUERY} WHERE COLUMNS('price|quote') > 0 GROUP BY coin_id, currency_id HAVING count(*) >= 48""",
        data_dir,
    )
    expected = []
    for series in all_series:
        centred = np.array(series["features"]) - np.mean(series["features"], axis=0)
        if (
            centred.std(axis=0).min() >= 1e-9
            and np.linalg.det(np.corrcoef(centred.T)) >= 1e-6
        ):
            scores = (
                (centred @ np.linalg.inv(np.cov(centred.T, bias=True)) * centred)
                .sum(axis=1)
                .tolist()
            )
            expected += [
                {"candle_id": key, "score": score, "is_anomaly": score > 25}
                for key, score in zip(series["ids"], scores)
            ]
    assert assert_same_rows(
        candle_anomaly_scores(spark, data_dir).select(
            "candle_id", "score", "is_anomaly"
        ),
        expected,
    )


def test_volume_components_are_the_leading_eigenvectors(spark, data_dir):
    variances, eigvecs = np.linalg.eigh(
        np.cov(np.array(list(compute_volume_shares(data_dir).values())).T)
    )
    expected = [
        {
            "component": rank,
            "hour": hour,
            "loading": loading,
            "explained_share": float(variances[-rank] / variances.sum()),
        }
        for rank in (1, 2, 3)
        for hour, loading in enumerate(
            (eigvecs[:, -rank] * np.sign(max(eigvecs[:, -rank], key=abs))).tolist()
        )
    ]
    assert_same_rows(intraday_volume_components(spark, data_dir), expected)


def test_clustering_converges_and_reduces_inertia(spark, medium_dir):
    shares = compute_volume_shares(medium_dir)
    rows = records(cluster_trading_days(spark, medium_dir))
    assert sorted(map(day_key, rows)) == sorted(shares)
    vectors = np.array([shares[day_key(row)] for row in rows])
    clusters = np.array([row["cluster"] for row in rows])
    distances = np.array(
        [
            np.linalg.norm(
                vectors - vectors[clusters == cluster_id].mean(axis=0), axis=1
            )
            for cluster_id in range(4)
        ]
    )
    assigned_distances = distances[clusters, np.arange(len(rows))]
    np.testing.assert_allclose(
        [row["distance"] for row in rows], assigned_distances, atol=1e-12
    )
    assert (distances.argmin(axis=0) == clusters).mean() >= 0.95
    assert (assigned_distances**2).sum() <= 0.9 * (
        (vectors - vectors.mean(axis=0)) ** 2
    ).sum()


def test_clustering_recovers_synthetic_profiles_despite_volume_spikes(spark):
    rng = np.random.default_rng(8)
    profile_ids = np.arange(900) % 3
    volumes = rng.lognormal(
        0.5 * np.cos((np.arange(24) - 8 * profile_ids[:, None]) * np.pi / 12), 0.4
    )
    volumes[np.arange(40), rng.integers(24, size=40)] *= 20
    shares = volumes / volumes.sum(axis=1, keepdims=True)
    days = (
        {"habit": profile_id, "vector": list(vector)}
        for profile_id, vector in zip(profile_ids, shares)
    )

    clustered = records(
        assign_clusters(
            create_df(spark, schema(habit=LONG, vector=ArrayType(DOUBLE)), days)
        )
    )
    matches = Counter((day["habit"], day["cluster"]) for day in clustered).most_common(
        3
    )
    assert len({cluster for (_, cluster), _ in matches}) == 3 and all(
        size > 250 for _, size in matches
    )


def test_turnover_forecast_rmse_beats_previous_hour_baseline(
    spark, medium_dir, tmp_path
):
    predictions_df = forecasts.forecast_turnover(spark, medium_dir, str(tmp_path))
    expected_sql = f"""
        SELECT coin_id, currency_id, this.open_time_utc,
            ln(1 + this.quote_asset_volume) AS actual, ln(1 + past.quote_asset_volume) AS baseline
        FROM {HOURLY_SUBQUERY} this JOIN {HOURLY_SUBQUERY} past USING (coin_id, currency_id)
        WHERE past.open_time_utc = this.open_time_utc - INTERVAL 1 HOUR AND this.open_time_utc >= '2020-12-31'
            AND this.quote_asset_volume >= 0 AND past.quote_asset_volume >= 0"""
    assert_same_rows(
        predictions_df.drop("predicted"), run_duckdb_query(expected_sql, medium_dir)
    )

    pdf = predictions_df.drop("open_time_utc").toPandas()
    errors = {
        f"{name}_rmse": np.sqrt(((pdf[name] - pdf.actual) ** 2).mean())
        for name in ("predicted", "baseline")
    }
    assert errors["predicted_rmse"] <= 0.95 * errors["baseline_rmse"]
    assert spark.read.parquet(f"{tmp_path}/scores/*").first().asDict() == pytest.approx(
        errors | {"trained": True}
    )


def test_large_move_auc_beats_previous_hour_baseline(spark, medium_dir, tmp_path):
    predictions_df = forecasts.predict_large_moves(spark, medium_dir, str(tmp_path))
    expected_sql = f"""
        WITH used AS (FROM {HOURLY_SUBQUERY} WHERE low_price > 0 AND high_price >= low_price)
        SELECT this.coin_id, this.currency_id, this.open_time_utc,
            this.high_price * 100 > this.low_price * 102 AS large_move,
            coalesce(past.high_price::DOUBLE / past.low_price::DOUBLE, 1) AS baseline
        FROM used this LEFT JOIN used past ON past.coin_id = this.coin_id AND past.currency_id = this.currency_id
            AND past.open_time_utc = this.open_time_utc - INTERVAL 1 HOUR
        WHERE this.open_time_utc >= '2020-12-31'"""
    assert_same_rows(
        predictions_df.drop("probability"), run_duckdb_query(expected_sql, medium_dir)
    )

    pdf = predictions_df.drop("open_time_utc").toPandas()
    positives = pdf[pdf.large_move]
    negatives = pdf[~pdf.large_move]
    auc_scores = {
        f"{name}_auc": np.sign(
            positives[name].values[:, None] - negatives[name].values
        ).mean()
        / 2
        + 0.5
        for name in ("probability", "baseline")
    }
    assert pdf.probability.between(0, 1).all()
    assert auc_scores["probability_auc"] >= auc_scores["baseline_auc"] + 0.02
    saved_scores = spark.read.parquet(f"{tmp_path}/scores/*").first().asDict()
    assert saved_scores == pytest.approx(auc_scores | {"trained": True}, abs=0.002)


@pytest.mark.parametrize(
    "query, prior",
    [
        (forecasts.forecast_turnover, "predicted = baseline"),
        (forecasts.predict_large_moves, "probability = 0.5"),
    ],
)
def test_forecast_falls_back_to_prior_without_training_data(
    spark, small_dir, tmp_path, query, prior
):
    predictions_df = query(spark, small_dir, str(tmp_path), cutoff=at(-10_000))
    assert predictions_df.where(prior).count() == predictions_df.count() > 0
    assert not spark.read.parquet(f"{tmp_path}/scores/*").first().trained


@pytest.mark.parametrize(
    "forecast, output",
    [
        (forecasts.turnover_forecasts, "predicted"),
        (forecasts.large_move_forecasts, "probability"),
    ],
)
def test_forecast_has_no_leakage_from_current_or_future_hours(
    spark, awkward_dir, tmp_path, forecast, output
):
    hourly_df = read_hourly_facts(spark, awkward_dir)
    change_time = forecasts.DEFAULT_CUTOFF + timedelta(hours=30)
    factor = when(col("open_time_utc") >= change_time, 7).otherwise(1)
    altered_df = hourly_df.withColumns(
        {
            name: when(factor > 1, col(name) * factor).cast("decimal(38, 18)")
            for name in ("high_price", "quote_asset_volume")
        }
    )
    scenarios = {
        "real": hourly_df,
        "altered": hourly_df.where(factor == 1).union(altered_df.where(factor > 1)),
    }
    results = [
        forecast(facts_df, forecasts.DEFAULT_CUTOFF, str(tmp_path / name)).where(
            col("open_time_utc") <= change_time
        )
        for name, facts_df in scenarios.items()
    ]
    expected, actual = (
        {
            (row.coin_id, row.currency_id, row.open_time_utc): row[output]
            for row in df.collect()
        }
        for df in results
    )
    assert expected and {key: actual[key] for key in expected} == pytest.approx(
        expected, abs=1e-6
    )


def test_recovers_synthetic_regimes(spark):
    rng = np.random.default_rng(6)
    rows = []
    true_labels = {}
    for coin in range(12):
        turbulent = False
        for hour in range(1200):
            turbulent ^= rng.random() < (0.04 if turbulent else 0.01)
            log_range = 0.002 * (coin + 1) * np.exp(rng.normal(1.2 * turbulent, 0.4))
            if rng.random() > 0.03:
                true_labels[len(rows)] = "turbulent" if turbulent else "calm"
                prices = {
                    "low_price": Decimal(1),
                    "high_price": Decimal(f"{np.exp(log_range):.9f}"),
                }
                rows.append(
                    {
                        "candle_id": len(rows),
                        "coin_id": coin,
                        "currency_id": 1,
                        "open_time_utc": at(hour),
                        **prices,
                    }
                )

    segments = build_evidence_segments(create_df(spark, FACTS, rows))
    model, converged = fit_regimes(segments)
    assert converged
    assert model.mean[1] - model.mean[0] == pytest.approx(1.2, abs=0.1)
    assert model.stay == pytest.approx([0.99, 0.96], abs=0.01)
    labels = {
        row["candle_id"]: row["regime"]
        for row in records(label_regimes(segments, model))
    }
    assert (
        np.mean([labels[key] == regime for key, regime in true_labels.items()]) > 0.97
    )


def test_every_hourly_candle_gets_a_regime(spark, awkward_dir):
    rows = records(market_regimes(spark, awkward_dir))
    facts = run_duckdb_query(HOURLY_SUBQUERY, awkward_dir)
    assert sorted(row["candle_id"] for row in rows) == sorted(
        fact["candle_id"] for fact in facts
    )
    assert all(0 <= row["turbulent_probability"] <= 1 for row in rows)


def test_regime_probabilities_match_forward_backward_across_segments_and_gaps(spark):
    model = RegimeModel(
        np.array([-0.1, 0.1]), np.array([1.0, 1.0]), np.array([0.9999, 0.9995])
    )
    hours = [*range(900), *range(2500, 2700)]
    observations = np.random.default_rng(0).normal(-4, 0.5, len(hours))
    highs = [
        Decimal(f"{np.exp(np.exp(observation)):.15f}") for observation in observations
    ]
    base_row = {"coin_id": 1, "currency_id": 1, "low_price": Decimal(1)}
    rows = [
        {**base_row, "candle_id": hour, "open_time_utc": at(hour), "high_price": high}
        for hour, high in zip(hours, highs)
    ]

    likelihood = np.ones((2700, 2))
    transitions = model.transitions()
    likelihood[hours] = np.exp(
        -0.5 * ((observations - observations.mean())[:, None] - model.mean) ** 2
    )
    forward = [model.long_run_shares() * likelihood[0]]
    backward = [np.ones(2)]
    for hour in range(1, 2700):
        forward.append(forward[-1] @ transitions * likelihood[hour] / forward[-1].sum())
        backward.append(
            transitions @ (likelihood[-hour] * backward[-1]) / backward[-1].sum()
        )
    joint = (np.array(forward) * backward[::-1])[hours]
    labels_df = label_regimes(
        build_evidence_segments(create_df(spark, FACTS, rows)), model
    ).orderBy("candle_id")
    assert [row.turbulent_probability for row in labels_df.collect()] == pytest.approx(
        joint[:, 1] / joint.sum(axis=1)
    )


def test_similar_days_meet_recall_target_with_multi_cell_index(spark, tmp_path):
    closes = np.random.default_rng(0).integers(900, 1100, (10_000, 24))
    base_row = {"currency_id": 1, "interval_id": 1, "open_price": 1000}
    facts = [
        {
            **base_row,
            "coin_id": coin,
            "open_time_utc": at(hour),
            "close_price": int(close),
        }
        for (coin, hour), close in np.ndenumerate(closes)
    ]
    data_dir = write_tables(
        tmp_path,
        fact_candle=facts,
        dim_interval=[{"interval_id": 1, "interval_name": "1h"}],
    )
    matches = records(similar_trading_days(spark, data_dir))
    unit_vectors = np.log(closes / 1000) / np.linalg.norm(
        np.log(closes / 1000), axis=1, keepdims=True
    )
    fifth_best = np.concatenate(
        [
            np.partition(batch @ unit_vectors.T, -6)[:, -6]
            for batch in np.split(unit_vectors, 20)
        ]
    )
    assert len(matches) == 5 * len(closes)
    assert (
        np.mean(
            [row["similarity"] >= fifth_best[row["coin_id"]] - 1e-9 for row in matches]
        )
        >= 0.9
    )
