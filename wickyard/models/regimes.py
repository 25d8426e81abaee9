"""Detect calm and turbulent market regimes with one hidden Markov model shared by all hourly series.

A candle's observation (`evidence`) is the logarithm of its high-low range minus the series mean, which is
approximately normal within a state. Missing hours and flat or invalid candles have no observation, but
still count as time steps.

Series are split into four-week segments, indexed by the `stretch` column. Each Baum-Welch iteration runs
forward-backward on every segment independently and sums the sufficient statistics. Labels are conditioned
on the whole series: each segment is reduced to a 2 x 2 transfer matrix, and chaining these matrices gives
the forward and backward messages at the segment boundaries.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    collect_list,
    inline,
    lit,
    log,
    pmod,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from wickyard.analytics.series import OPEN_TIME, log_range
from wickyard.functions.times import HOUR, period_index
from wickyard.operators.joins import join_per_key
from wickyard.operators.vectors import as_matrix
from wickyard.schemas import DOUBLE, HOURLY_SERIES, LONG, schema
from wickyard.scratch import materialize
from wickyard.session import ship_task_code
from wickyard.sources.store import publish_table
from wickyard.warehouse.star import read_hourly_facts

STATES = ("calm", "turbulent")
_SEGMENT_KEY = (*HOURLY_SERIES, "stretch")
_SEGMENT_HOURS = 672
_SEGMENTS_PER_CHUNK = 1024
_STATISTICS = ("weight", "sum", "sum_of_squares", "stays", "departures")


class RegimeModel(NamedTuple):
    """Per-state HMM parameters: emission mean and variance, and hourly self-transition probability."""

    mean: np.ndarray
    variance: np.ndarray
    stay: np.ndarray

    def transitions(self) -> np.ndarray:
        """Return the hourly transition matrix, indexed by [from_state, to_state]."""
        return np.where(
            np.eye(2, dtype=bool), self.stay[:, None], 1 - self.stay[:, None]
        )

    def long_run_shares(self) -> np.ndarray:
        """Return the stationary distribution, which is also used as the initial state distribution."""
        return (1 - self.stay[::-1]) / (2 - self.stay.sum())


_INITIAL_MODEL = RegimeModel(
    mean=np.array([-0.3, 0.5]),
    variance=np.array([0.25, 0.25]),
    stay=np.array([0.97, 0.93]),
)


def build_evidence_segments(hourly: DataFrame) -> DataFrame:
    """Return one row per series and segment, with arrays of candle ids, open times, hour offsets and evidence."""
    ranges = hourly.withColumn("size", log(log_range()))
    series_means = ranges.groupBy(*HOURLY_SERIES).agg(avg("size").alias("usual_size"))
    candle = struct(
        "candle_id",
        OPEN_TIME,
        pmod(period_index(OPEN_TIME, HOUR), lit(_SEGMENT_HOURS)).alias("hour"),
        (col("size") - col("usual_size")).alias("evidence"),
    )
    return materialize(
        join_per_key(ranges, series_means, HOURLY_SERIES)
        .groupBy(
            *HOURLY_SERIES,
            period_index(OPEN_TIME, _SEGMENT_HOURS * HOUR).alias("stretch"),
        )
        .agg(collect_list(candle).alias("candles"))
        .select(
            *_SEGMENT_KEY,
            *(
                col(f"candles.{name}")
                for name in ("candle_id", OPEN_TIME, "hour", "evidence")
            ),
        )
    )


def _emission_likelihoods(
    model: RegimeModel, segments: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return emission likelihoods indexed by [hour, segment, state], and each candle's hour and segment index."""
    segment_index = np.repeat(
        np.arange(len(segments)), segments["hour"].value_lengths().to_numpy()
    )
    hour = segments["hour"].flatten().to_numpy()
    evidence = _flatten_evidence(segments)
    log_density = -0.5 * (
        (evidence[:, None] - model.mean) ** 2 / model.variance + np.log(model.variance)
    )
    log_likelihood = np.zeros((_SEGMENT_HOURS, len(segments), 2))
    np.add.at(log_likelihood, (hour, segment_index), np.nan_to_num(log_density))
    return (
        np.exp(log_likelihood - log_likelihood.max(axis=2, keepdims=True)),
        hour,
        segment_index,
    )


def forward_backward(
    model: RegimeModel, segments: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return each candle's posterior state probabilities and the expected transition counts.

    Posteriors are conditioned on the candle's segment and, if present, its boundary messages.
    """
    (likelihood, hour, segment_index), transitions = (
        _emission_likelihoods(model, segments),
        model.transitions(),
    )
    filtered = np.empty_like(likelihood)
    predicted = model.long_run_shares()
    if "before" in segments.column_names:
        predicted = as_matrix(segments["before"])
        likelihood[-1] *= as_matrix(segments["after"]) @ transitions.T
    for t in range(_SEGMENT_HOURS):
        joint = predicted * likelihood[t]
        filtered[t] = joint / joint.sum(axis=1, keepdims=True)
        predicted = filtered[t] @ transitions

    has_candle = np.zeros(likelihood.shape[:2], dtype=bool)
    has_candle[hour, segment_index] = True
    smoothed = filtered.copy()
    transition_weights = np.zeros((2, 2))
    for t in range(_SEGMENT_HOURS - 2, -1, -1):
        smoothing_ratio = smoothed[t + 1] / (filtered[t] @ transitions)
        smoothed[t] *= smoothing_ratio @ transitions.T
        transition_weights += (filtered[t].T * has_candle[t]) @ smoothing_ratio
    return smoothed[hour, segment_index], transition_weights * transitions


def _flatten_evidence(segments: pa.RecordBatch) -> np.ndarray:
    return segments["evidence"].flatten().to_numpy(zero_copy_only=False)


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _SEGMENTS_PER_CHUNK):
            yield batch.slice(start, _SEGMENTS_PER_CHUNK)


def _baum_welch_step(model: RegimeModel, segments: DataFrame) -> RegimeModel:
    """Run one Baum-Welch iteration. The initial model adds one pseudo-observation to keep rare states well defined."""

    def compute_statistics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            (posteriors, transition_counts), evidence = forward_backward(
                model, chunk
            ), _flatten_evidence(chunk)
            is_observed = ~np.isnan(evidence)
            moments = [
                evidence[is_observed] ** power @ posteriors[is_observed]
                for power in range(3)
            ]
            yield pa.record_batch(
                [
                    [0, 1],
                    *moments,
                    transition_counts.diagonal(),
                    transition_counts.sum(axis=1),
                ],
                ["state", *_STATISTICS],
            )

    chunk_stats = segments.select("hour", "evidence").mapInArrow(
        compute_statistics, schema(state=LONG, **dict.fromkeys(_STATISTICS, DOUBLE))
    )
    totals = sorted(chunk_stats.groupBy("state").sum(*_STATISTICS).collect())
    if not totals:
        return model
    _, weight, weighted_sum, sum_of_squares, self_transitions, total_transitions = (
        np.array(totals).T
    )
    mean = (weighted_sum + _INITIAL_MODEL.mean) / (weight + 1)
    variance = (sum_of_squares + _INITIAL_MODEL.variance + _INITIAL_MODEL.mean**2) / (
        weight + 1
    ) - mean**2
    return RegimeModel(
        mean,
        variance,
        (self_transitions + _INITIAL_MODEL.stay) / (total_transitions + 1),
    )


def fit_regimes(
    segments: DataFrame, max_iter: int = 30, tolerance: float = 2e-3
) -> tuple[RegimeModel, bool]:
    """Fit the HMM and return the model (calm state first) and whether it converged.

    The fit has converged if every parameter changed by less than `tolerance` in the last iteration.
    """
    ship_task_code()
    model = _INITIAL_MODEL
    for _ in range(max_iter):
        previous_model, model = model, _baum_welch_step(model, segments)
        if converged := bool(
            np.abs(np.subtract(model, previous_model)).max() < tolerance
        ):
            break
    return (
        RegimeModel(*(parameter[np.argsort(model.mean)] for parameter in model)),
        converged,
    )


def _with_boundary_messages(segments: DataFrame, model: RegimeModel) -> DataFrame:
    """Add the forward and backward messages at each segment's boundaries.

    `before` is the state distribution on entering the segment, and `after` is the per-state
    likelihood of all later observations.
    """

    def compute_transfer_matrices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            transfer = np.eye(2)
            transitions = model.transitions()
            for likelihood in _emission_likelihoods(model, chunk)[0]:
                transfer = (transfer * likelihood[:, None]) @ transitions
                transfer /= transfer.sum(axis=(1, 2), keepdims=True)
            yield chunk.select(_SEGMENT_KEY).append_column(
                "passage", pa.array(list(transfer.reshape(-1, 4)))
            )

    def propagate_messages(series: pa.Table) -> pa.Table:
        series = series.sort_by("stretch")
        transfers = as_matrix(series["passage"]).reshape(-1, 2, 2)
        gap_lengths = np.diff(series["stretch"].to_numpy()) - 1
        gap_matrices = [
            np.linalg.matrix_power(model.transitions(), _SEGMENT_HOURS * n_segments)
            for n_segments in gap_lengths
        ]
        forward = [model.long_run_shares()]
        backward = [np.ones(2)]
        for transfer, gap_matrix in zip(transfers, gap_matrices):
            forward.append(
                (message := forward[-1] @ transfer @ gap_matrix) / message.sum()
            )
        for transfer, gap_matrix in zip(transfers[::-1], gap_matrices[::-1]):
            backward.append(
                (message := gap_matrix @ transfer @ backward[-1]) / message.sum()
            )
        return pa.table(
            {
                **{name: series[name] for name in _SEGMENT_KEY},
                "before": forward,
                "after": backward[::-1],
            }
        )

    key_fields = dict.fromkeys(_SEGMENT_KEY, LONG)
    array_type = ArrayType(DOUBLE)
    transfers_df = segments.select(*_SEGMENT_KEY, "hour", "evidence").mapInArrow(
        compute_transfer_matrices, schema(**key_fields, passage=array_type)
    )
    messages_df = transfers_df.groupBy(*HOURLY_SERIES).applyInArrow(
        propagate_messages, schema(**key_fields, before=array_type, after=array_type)
    )
    return join_per_key(segments, messages_df, _SEGMENT_KEY)


def label_regimes(segments: DataFrame, model: RegimeModel) -> DataFrame:
    """Label each candle with its most likely `regime` and its turbulent-state probability given the whole series."""

    def add_probabilities(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            offsets = chunk["hour"].offsets.to_numpy()
            turbulent_probs = pa.ListArray.from_arrays(
                offsets - offsets[0], forward_backward(model, chunk)[0][:, 1].clip(0, 1)
            )
            yield chunk.append_column("turbulent_probability", turbulent_probs)

    ship_task_code()
    segments = _with_boundary_messages(segments, model)
    scored_df = segments.mapInArrow(
        add_probabilities,
        StructType(
            [*segments.schema, *schema(turbulent_probability=ArrayType(DOUBLE))]
        ),
    )
    regime = when(col("turbulent_probability") > 0.5, STATES[1]).otherwise(STATES[0])
    return scored_df.select(
        *HOURLY_SERIES,
        inline(arrays_zip("candle_id", OPEN_TIME, "turbulent_probability")),
    ).select(
        "candle_id",
        *HOURLY_SERIES,
        OPEN_TIME,
        regime.alias("regime"),
        "turbulent_probability",
    )


def market_regimes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the two-state HMM on all stored hourly series, publish the model, and label every candle."""
    segments = build_evidence_segments(read_hourly_facts(spark, data_dir))
    model, converged = fit_regimes(segments)
    model_table = pa.table(
        {"regime": STATES, **model._asdict(), "converged": [converged] * len(STATES)}
    )
    publish_table(spark.createDataFrame(model_table), "regime_model", output_dir)
    return label_regimes(segments, model)
