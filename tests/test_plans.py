"""Tests for physical plan properties that results on small datasets would not reveal."""

import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventpanel.operators import grouped
from eventpanel.operators.selection import filter_by_group_size
from eventpanel.operators.skew import join_many_to_many, compute_salts
from eventpanel.plans import bayes, draws, earnings, events, least_squares, prices
from eventpanel.sample import EventStudy
from eventpanel.sample import prices as price_steps
from tests.support import setting

BROADCAST_DISABLED_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        prices.abnormal_returns,
        prices.return_histogram,
        earnings.filing_event_returns,
        events.prepare_model_input,
        events.rank_surprises,
        events.assign_folds,
        events.describe_sample,
        least_squares.ols_by_firm,
        least_squares.likelihood_profile,
        least_squares.cv_ols,
        least_squares.bad_news_by_firm,
        least_squares.cv_bad_news,
        least_squares.clustered_response_tests,
        bayes.firm_effects_known_population,
        draws.noncentred_firm_effects,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_python_udf_cross_join_or_forced_broadcast(spark, small_dir, query):
    with setting(spark, BROADCAST_DISABLED_CONF):
        plan = get_executed_plan(query(spark, small_dir))
    assert not re.search("Python|Pandas|InArrow|Cartesian|Broadcast", plan)
    # Only partial aggregates (one row per task) may be shuffled to a single partition.
    assert all(
        "partial_" in child_node
        for child_node in re.findall(r"Exchange SinglePartition.*\n(.*)", plan)
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    with setting(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        slopes_plan = get_executed_plan(draws.select_slope_draws(spark, small_dir))
        pooled_plan = get_executed_plan(least_squares.ols_pooled(spark, small_dir))
    assert "StringStartsWith(variable,b[)" in slopes_plan
    assert "ReadSchema: struct<earn_surp:double,ab_ev_ret:double>" in pooled_plan


def test_filter_by_group_size_uses_aqe_skew_join_for_hot_key(spark):
    df = spark.range(0, 300_000, 1, 8).select(
        F.expr("IF(id % 3 = 0, 0, id % 1000) AS key"), F.xxhash64("id").alias("noise")
    )
    low_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with setting(spark, BROADCAST_DISABLED_CONF | low_threshold_conf):
        filtered_df = filter_by_group_size(df, ["key"], 3, "size")
        assert filtered_df.toArrow().num_rows == 300_000
        assert "skew=true" in get_executed_plan(filtered_df)


def test_many_to_many_join_distributes_hot_key_across_tasks(spark):
    left, right = (
        spark.range(3_000).selectExpr("IF(id % 3 = 0, 0, id) AS key", f"id AS {name}")
        for name in "ab"
    )
    joined_df = join_many_to_many(left, right, ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    checksum_aggs = [F.count("*"), F.bit_xor(F.xxhash64("key", "a", "b"))]
    assert (
        joined_df.agg(*checksum_aggs).first()
        == left.join(right, "key").agg(*checksum_aggs).first()
    )
    assert (
        joined_df.groupBy("task").count().agg(F.max("count")).first()[0] < 1_000**2 / 2
    )


def test_all_hot_keys_are_salted_regardless_of_key_count(spark, tiny_tasks):
    assert (
        compute_salts(spark.range(30_000).selectExpr("id % 1500 AS key"), ["key"])
        .where("_salts = 3")
        .count()
        == 1_500
    )


def test_grouped_udfs_receive_complete_groups_of_any_size(
    spark, tiny_tasks, monkeypatch
):
    monkeypatch.setattr(grouped, "BUNDLE_ROWS", 50)
    df = spark.range(200).selectExpr("IF(id < 180, NULL, id % 2) AS key")
    group_sizes = grouped.apply_by_group(
        df, ["key"], lambda pdf: pd.DataFrame({"n": [len(pdf)]}), "n INT"
    )
    cogroup_sizes = grouped.apply_by_cogroup(
        df, df, ["key"], lambda a, b: pd.DataFrame({"n": [len(a) + len(b)]}), "n INT"
    )
    assert sorted(row.n for row in group_sizes.union(cogroup_sizes).collect()) == [
        10,
        10,
        20,
        20,
        180,
        360,
    ]


@pytest.mark.parametrize(
    "query",
    [
        lambda spark, data_dir: EventStudy.from_folder(
            spark, data_dir
        ).untrimmed_events,
        earnings.filing_event_returns,
    ],
    ids=["event sample", "filing returns"],
)
def test_daily_prices_are_shuffled_by_security_once(
    spark, small_dir, monkeypatch, query
):
    plans = []
    original_materialize = price_steps.materialize
    monkeypatch.setattr(
        price_steps,
        "materialize",
        lambda df: plans.append(get_executed_plan(df)) or original_materialize(df),
    )
    with setting(spark, BROADCAST_DISABLED_CONF):
        assert "daily.parquet" not in get_executed_plan(query(spark, small_dir))
    (plan,) = plans
    # The daily table is the leftmost input, so every operator printed before its scan is downstream of it.
    downstream_plan, _ = plan.split("daily.parquet")
    assert len(re.findall(r"Exchange hashpartitioning\(permno", downstream_plan)) == 1
