"""Plan the fewest requests needed to backfill every missing or incomplete hour.

Greedily starting each request at the earliest uncovered hour is optimal but sequential, because a
request may also cover later gaps. To plan a long series in parallel, it is split into time slices.
A request from the previous slice can cover only the first 0 to 23 hours of a slice, so each slice
precomputes where its coverage would end for every possible overlap. A sequential pass over these
small lookup tables then resolves each slice's actual overlap.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    timestamp_micros,
    transform,
    try_element_at,
    when,
)

from wickyard.analytics.series import OPEN_TIME, with_running_aggregates
from wickyard.functions.logic import all_not_null
from wickyard.functions.numbers import floor_div
from wickyard.functions.times import HOUR, is_hour_aligned, period_index
from wickyard.ingest.runs import with_pair
from wickyard.operators.windows import RunningAggregate
from wickyard.schemas import HOURLY_SERIES, MEASURES
from wickyard.scratch import materialize
from wickyard.sources.exchange import CANDLES_PER_REQUEST
from wickyard.sources.tables import read_tables
from wickyard.warehouse.star import read_hourly_facts

_SLICE_HOURS = 4096


def find_backfill_ranges(hourly_facts: DataFrame) -> DataFrame:
    """Return inclusive epoch-hour ranges (`first`, `last`), each covering a gap, an incomplete candle, or both."""
    epoch_hour = period_index(OPEN_TIME, HOUR)
    flagged = hourly_facts.withColumn(
        "sound", is_hour_aligned(OPEN_TIME) & all_not_null(*MEASURES)
    )
    first_hour = coalesce(
        period_index("previous_open", HOUR) + 1,
        when(is_hour_aligned(OPEN_TIME), epoch_hour),
    )
    return (
        with_running_aggregates(
            flagged, HOURLY_SERIES, previous_open=RunningAggregate(F.max, OPEN_TIME)
        )
        .select(
            *HOURLY_SERIES,
            first_hour.alias("first"),
            (epoch_hour - col("sound").cast("int")).alias("last")
        )
        .filter(col("first") <= col("last"))
    )


def _group_ranges_by_slice(ranges: DataFrame) -> DataFrame:
    """Collect the sorted backfill ranges per series and slice, as hour offsets from the slice's `origin`."""
    origin = col("origin")
    origins = sequence(
        floor_div("first", _SLICE_HOURS) * _SLICE_HOURS, "last", lit(_SLICE_HOURS)
    )
    clipped_range = struct(
        greatest(col("first") - origin, lit(0)).cast("int").alias("first"),
        least(col("last") - origin, lit(_SLICE_HOURS - 1)).cast("int").alias("last"),
    )
    return (
        ranges.withColumn("origin", explode(origins))
        .groupBy(*HOURLY_SERIES, "origin")
        .agg(sort_array(collect_list(clipped_range)).alias("stretches"))
    )


def _request_starts(covered_hours: Column) -> Column:
    """Return a slice's request start offsets, beginning with the prior request that spans its first `covered_hours`."""

    def append_starts(starts: Column, hour_range: Column) -> Column:
        start = greatest(
            hour_range["first"], element_at(starts, -1) + CANDLES_PER_REQUEST
        )
        new_starts = sequence(start, hour_range["last"], lit(CANDLES_PER_REQUEST))
        return when(start <= hour_range["last"], concat(starts, new_starts)).otherwise(
            starts
        )

    return aggregate(
        "stretches", array(covered_hours - CANDLES_PER_REQUEST), append_starts
    )


def _entries(slices: DataFrame) -> DataFrame:
    """Compute, per series and slice, how many leading hours are `covered` by a request from the previous slice."""
    coverage_ends = transform(
        sequence(lit(0), lit(CANDLES_PER_REQUEST - 1)),
        lambda covered_hours: col("origin")
        + element_at(_request_starts(covered_hours), -1)
        + CANDLES_PER_REQUEST,
    )

    def append_slice_state(acc: Column, current_slice: Column) -> Column:
        previous_end = try_element_at(acc, lit(-1))["reached"]
        covered_hours = greatest(previous_end - current_slice["origin"], lit(0)).cast(
            "int"
        )
        state = {
            "origin": current_slice["origin"],
            "covered": covered_hours,
            "reached": current_slice["exits"][covered_hours],
        }
        return array_append(
            acc, struct(*(value.alias(name) for name, value in state.items()))
        )

    sorted_slices = sort_array(collect_list(struct("origin", "exits")))
    empty_states = array().cast(
        "array<struct<origin: bigint, covered: int, reached: bigint>>"
    )
    return (
        slices.withColumn("exits", coverage_ends)
        .groupBy(*HOURLY_SERIES)
        .agg(sorted_slices.alias("chain"))
        .select(
            *HOURLY_SERIES, inline(aggregate("chain", empty_states, append_slice_state))
        )
    )


def plan_requests(hourly_facts: DataFrame) -> DataFrame:
    """Return one row per request with its `start_time`, last backfilled hour and number of backfilled hours."""
    slices = materialize(_group_ranges_by_slice(find_backfill_ranges(hourly_facts)))
    start = col("start")
    end = col("start") + CANDLES_PER_REQUEST - 1
    overlapping_ranges = F.filter(
        "stretches",
        lambda hour_range: (hour_range["first"] <= end) & (hour_range["last"] >= start),
    )
    first_hour = greatest("first", start)
    last_hour = least("last", end)
    return (
        slices.join(_entries(slices), [*HOURLY_SERIES, "origin"])
        .withColumn("start", explode(_request_starts(col("covered"))))
        .select(*HOURLY_SERIES, "origin", "start", inline(overlapping_ranges))
        .groupBy(
            *HOURLY_SERIES,
            timestamp_micros((col("origin") + start) * HOUR).alias("start_time")
        )
        .agg(
            timestamp_micros(F.max(col("origin") + last_hour) * HOUR).alias(
                "last_wanted"
            ),
            F.sum(last_hour - first_hour + 1).cast("int").alias("wanted_hours"),
        )
    )


def backfill_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests needed to backfill every stored hourly series, with their trading pairs."""
    coins, pairs = read_tables(spark, data_dir, "dim_coin", "coin_pairs")
    requests = plan_requests(read_hourly_facts(spark, data_dir))
    return requests.join(
        with_pair(coins, pairs, "coin_code"), "coin_id", "left"
    ).select(*HOURLY_SERIES, "start_time", "pair", "last_wanted", "wanted_hours")
