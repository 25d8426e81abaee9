"""Tests for the physical plan properties that jobs rely on to scale."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, least, lit, spark_partition_id

from tests.support.comparing import assert_same_rows, records
from tests.support.frames import create_df, get_physical_plan
from wickyard.analytics.market import daily_top_movers
from wickyard.analytics.returns import realized_volatility
from wickyard.ingest import csv_archive
from wickyard.operators.joins import join_per_key
from wickyard.operators.picking import keep_first, keep_last
from wickyard.schemas import CSV_FILES
from wickyard.session import SKEWED_JOIN_SETTING
from wickyard.sources.tables import read_table
from wickyard.warehouse.facts import fact_change_feed


@pytest.mark.parametrize("keep", [keep_first, keep_last])
def test_deduplication_applies_partial_limit_before_shuffle(spark, keep):
    plan = get_physical_plan(
        keep(spark.range(100).withColumn("key", col("id") % 3), ["key"], ["id"])
    )
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .* Partial", plan)


def test_ranking_applies_partial_top_k_before_shuffle(spark, small_dir):
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit .* 10, Partial",
        get_physical_plan(daily_top_movers(spark, small_dir)),
    )


def test_fact_scan_uses_interval_filter_pushdown_and_column_pruning(
    spark, small_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    [scan] = re.findall(
        r"FileScan .*", get_physical_plan(realized_volatility(spark, small_dir))
    )
    assert (
        "EqualTo(interval_id" in scan
        and "volume" not in scan.partition("ReadSchema")[2]
    )


def test_latest_batch_does_not_read_content_column(spark, small_dir):
    assert "content" not in get_physical_plan(
        csv_archive.latest_batch(spark, small_dir)
    )


def test_change_feed_shuffles_each_join_side_once(spark, medium_dir, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    plan = get_physical_plan(fact_change_feed(spark, medium_dir))
    assert (
        plan.count("SortMergeJoin") == 1
        and plan.count("Exchange hashpartitioning") == 2
    )


@pytest.mark.parametrize("opted_out", [False, True])
def test_uses_skew_join_unless_session_opts_out(spark, configure, opted_out):
    configure(
        {
            SKEWED_JOIN_SETTING: "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        }
    )
    if not opted_out:
        spark.conf.unset(SKEWED_JOIN_SETTING)
    df = spark.range(0, 50_000, 1, 4).withColumn("key", least("id", lit(99)))
    totals_df = (
        join_per_key(df, df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .sum("id", "count")
    )
    assert len(totals_df.collect()) == 100
    assert ("skew=true" in get_physical_plan(totals_df)) != opted_out


def test_large_file_records_are_distributed_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    content = "header\n" + ("x" * 99 + "\n") * (csv_archive.LARGE_FILE_BYTES // 100 + 1)
    records_df = csv_archive.split_records(
        create_df(spark, CSV_FILES, [{"file_id": 1, "content": content}])
    )
    rows_per_task = Counter(
        row["task"]
        for row in records(records_df.select(spark_partition_id().alias("task")))
    )
    assert (
        rows_per_task.total() == content.count("\n") - 1
        and max(rows_per_task.values()) < rows_per_task.total() / 2
    )


def test_large_and_small_file_parsing_produce_same_rows(
    spark, awkward_dir, monkeypatch
):
    files_df = read_table(spark, awkward_dir, "csv_files")
    expected = records(csv_archive.conform_files(files_df))
    monkeypatch.setattr(csv_archive, "LARGE_FILE_BYTES", 380)
    assert_same_rows(csv_archive.conform_files(files_df), expected)
