"""Mitigate data skew by splitting hot keys into range-based slices."""

from collections import Counter
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when, xxhash64

SLICE = "_slice"

# A key is hot if its row count exceeds both this setting and the average shuffle partition size.
MIN_HOT_ROWS_SETTING = "spark.wickyard.minHotKeyRows"
_DEFAULT_MIN_HOT_ROWS = 50_000
# Expected number of sampled rows for a key at the hot-key threshold; sets the sampling fraction.
_HOT_KEY_MIN_SAMPLES = 40
# Keep slices below the hot-key threshold, because several may hash to the same task.
_SAMPLES_PER_SLICE = 10


def slice_hot_keys(df: DataFrame, keys: Sequence[str], position: Column) -> DataFrame:
    """Add a `SLICE` column that buckets hot keys' rows by the numeric `position` and is null for other keys.

    Hot keys and split points are estimated from a sample whose size depends only on the number of shuffle
    partitions. The estimate affects load balancing, never the results. If there are no hot keys,
    the column is constant and the optimizer prunes the steps that merge slices.
    """
    conf = df.sparkSession.conf
    min_hot_rows = int(conf.get(MIN_HOT_ROWS_SETTING, str(_DEFAULT_MIN_HOT_ROWS)))
    hot_threshold = max(
        df.count() // int(conf.get("spark.sql.shuffle.partitions")),
        min_hot_rows,
        _HOT_KEY_MIN_SAMPLES,
    )

    key_hash = xxhash64(*keys)
    samples = (
        df.sample(_HOT_KEY_MIN_SAMPLES / hot_threshold, seed=0)
        .select(key_hash, position.cast("double"))
        .collect()
    )
    hot_keys = {
        key
        for key, count in Counter(key for key, _ in samples).items()
        if count > _HOT_KEY_MIN_SAMPLES
    }
    if not hot_keys:
        return df.withColumn(SLICE, lit(None).cast("double"))

    hot_positions = sorted(pos for key, pos in samples if key in hot_keys)
    split_points = sorted(set(hot_positions[_SAMPLES_PER_SLICE::_SAMPLES_PER_SLICE]))
    bucketizer = Bucketizer(
        splits=[float("-inf"), *split_points, float("inf")],
        inputCol="_at",
        outputCol=SLICE,
    )
    return (
        bucketizer.transform(df.withColumn("_at", position.cast("double")))
        .withColumn(SLICE, when(key_hash.isin(*hot_keys), col(SLICE)))
        .drop("_at")
    )
