"""Tests for tables profiled on write and for bucketed tables."""

import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventpanel.jobs.event_sample import event_sample_job
from eventpanel.jobs.event_sample_sql import EVENT_SAMPLE_SQL
from eventpanel.jobs.window_sensitivity import PANEL, window_sensitivity_job
from eventpanel.operators.measured import ProfiledTable
from eventpanel.operators.skew import repeat_rows
from eventpanel.operators.summaries import (
    null_profile_from_totals,
    missing_count_exprs,
    null_profile,
)
from eventpanel.plans.prices_sql import DAILY_PANEL_SQL
from eventpanel.sample import EventStudy, prices
from eventpanel.sources.bucketed import read_bucketed, write_bucketed
from eventpanel.sources.parquet import read_table
from eventpanel.sources.store import VersionedStore
from tests.support import assert_same_rows, run_sql, setting
from tests.test_plans import BROADCAST_DISABLED_CONF, get_executed_plan


def count_spark_jobs(spark, action, job_group):
    sc = spark.sparkContext
    sc.setJobGroup(job_group, job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    # The status tracker is updated asynchronously, shortly after a job starts.
    time.sleep(0.5)
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def test_profile_is_computed_on_write_and_never_underestimates_group_size(spark):
    df = spark.range(0, 30_000, 1, 4).selectExpr(
        "IF(id % 3 = 0, NULL, id % 3000) AS key", "id"
    )
    tables = []
    profile_args = [["key"], ["id"]], {"total": F.sum("id")}
    assert (
        count_spark_jobs(
            spark, lambda: tables.append(ProfiledTable(df, *profile_args)), "measuring"
        )
        == 1
    )
    (table,) = tables
    assert (table.count, table.totals) == (30_000, {"total": sum(range(30_000))})
    assert 10_000 <= table.largest_group("key") < 10_100 and table.may_be_crowded("key")
    assert 1 <= table.largest_group("id") < 40 and not table.may_be_crowded("id")
    assert table.largest_group("key", "id") == 30_000

    empty_table = ProfiledTable(
        df.join(df.filter("id < 0").select("id"), "id"), *profile_args
    )
    assert (
        empty_table.count,
        empty_table.totals,
        empty_table.largest_group("key"),
    ) == (0, {"total": None}, 0)


def test_missing_values_are_counted_on_write(spark):
    df = spark.createDataFrame(
        [(None, float("nan")), ("a", None), ("b", float("inf"))],
        "name STRING, value DOUBLE",
    )
    profile_df = null_profile_from_totals(
        ProfiledTable(df, totals=missing_count_exprs(df))
    )
    assert (
        profile_df.collect()
        == null_profile(df).collect()
        == [("name", 3, 1), ("value", 3, 2)]
    )


def test_event_sample_runs_at_most_sixty_jobs(spark, medium_dir):
    assert (
        20
        < count_spark_jobs(
            spark, lambda: event_sample_job(spark, medium_dir), "event sample"
        )
        <= 60
    )


def test_event_days_do_not_depend_on_forecasts(spark, small_dir):
    def read_without_forecasts(name):
        df = read_table(spark, small_dir, name)
        return df.select() if name == "forecasts" else df

    assert EventStudy(read_without_forecasts).event_days.count() > 0


def test_bucketing_persists_without_catalog_entry(spark, tmp_path):
    df = spark.range(100).selectExpr("id % 7 AS `the key`", "-id AS day")
    path = str(tmp_path / "it's here")
    with pytest.raises(FileNotFoundError):
        read_bucketed(spark, path)
    write_bucketed(df, path, ["the key"], ["day"], buckets=3)
    assert (
        spark.catalog.listTables() == []
        and len(list(Path(path).glob("*.parquet"))) <= 3
    )
    sums_df = read_bucketed(spark.newSession(), path).groupBy("the key").sum("day")
    assert "Exchange" not in get_executed_plan(sums_df)
    assert_same_rows(sums_df, df.groupBy("the key").sum("day"))
    with pytest.raises(Exception, match="non-empty"):
        write_bucketed(df, path, ["the key"])
    assert read_bucketed(spark, path).count() == 100


def test_additional_windows_reuse_stored_panel_without_shuffle(
    spark, awkward_dir, tmp_path, monkeypatch
):
    initial_rows = window_sensitivity_job(
        spark, awkward_dir, str(tmp_path), lengths=[5]
    ).collect()
    panel_df = read_bucketed(
        spark, VersionedStore(spark, tmp_path / "panel").current().path(PANEL)
    )
    assert_same_rows(repeat_rows(panel_df), run_sql(awkward_dir, DAILY_PANEL_SQL))
    assert "Exchange" not in get_executed_plan(
        prices.compute_returns_by_window_length(panel_df, [3, 62])
    )

    plans, real_materialize = [], prices.materialize
    monkeypatch.setattr(
        prices,
        "materialize",
        lambda df: plans.append(get_executed_plan(df)) or real_materialize(df),
    )
    with setting(spark, BROADCAST_DISABLED_CONF):
        rerun_df = window_sensitivity_job(
            spark, "no such folder", str(tmp_path), lengths=[9_999, 5], rebuild=False
        )
    assert sorted(rerun_df.collect()) == [
        pytest.approx(initial_rows[0]),
        (9_999, 0, 0, None, None, None, None),
    ]
    # The panel is the leftmost input, so every operator printed before its scan is downstream of it.
    assert len(plans) == 1 and "Exchange" not in plans[0].split("Bucketed: true")[0]

    sample_path = Path(
        VersionedStore(spark, tmp_path / "windows")
        .current()
        .path("event_sample_5.parquet")
    )
    assert all(".gz." in file.name for file in sample_path.glob("part-*"))
    assert_same_rows(pq.read_table(sample_path), run_sql(awkward_dir, EVENT_SAMPLE_SQL))
