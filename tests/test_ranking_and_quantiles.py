"""Tests that order statistics are the same whether a group is processed in one task or distributed across many."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventpanel.operators import ranking, skew
from eventpanel.operators.cleaning import trim_quantiles
from eventpanel.operators.quantiles import percent_levels, summarise
from eventpanel.operators.summaries import describe, six_number_summary
from eventpanel.operators.validation import assign_folds
from eventpanel.plans import events, prices
from eventpanel.runtime import MAX_GROUP_ROWS_KEY
from tests.support import read_pandas, collect_sorted_rows, setting, read_valid_events

QUANTILE_LEVELS = percent_levels(0, 1, 2.5, 50, 99, 100)


@pytest.fixture(scope="module")
def skewed():
    """Return skewed data with a hot key, a null key, and one value repeated in about a third of the rows."""
    rng = np.random.default_rng(3)
    keys = ["hot"] * 300 + [None] * 20 + ["small"] * 4 + ["one"]
    values = np.where(
        rng.random(len(keys)) < 0.33, 0.0, rng.normal(size=len(keys)).round(1)
    )
    return pd.DataFrame(
        {"key": keys, "id": rng.permutation(len(keys)), "value": values}
    )


@pytest.mark.parametrize("by", [[], ["key"]])
def test_ranks_and_running_totals_match_pandas(spark, either_layout, skewed, by):
    df = ranking.average_rank(spark.createDataFrame(skewed), by, "value", "rank")
    df = ranking.running_total(
        ranking.add_row_numbers(df, by, ["id"], "row"), by, ["id"], "value", "total"
    )
    actual = df.toPandas().sort_values("id")
    groups = (
        skewed.sort_values("id")
        .assign(whole=0)
        .groupby(by or "whole", dropna=False)
        .value
    )
    assert actual["rank"].tolist() == groups.rank().tolist()
    assert actual["row"].tolist() == (groups.cumcount() + 1).tolist()
    assert actual["total"].tolist() == pytest.approx(groups.cumsum().tolist())


def test_quantiles_match_numpy(spark, either_layout, skewed):
    for row in summarise(
        spark.createDataFrame(skewed), ["key"], "value", QUANTILE_LEVELS
    ).collect():
        values = skewed.value[[key == row.key for key in skewed.key]]
        assert [row[name] for name in QUANTILE_LEVELS] == pytest.approx(
            np.quantile(values, list(QUANTILE_LEVELS.values()))
        )
        assert (row.n, row.mean) == (len(values), pytest.approx(values.mean()))


@pytest.mark.parametrize("limit", ["50", "100000"])
def test_quantiles_are_exact_when_only_bracketed_values_are_shuffled(spark, limit):
    rng = np.random.default_rng(4)
    columns = {
        "smooth": rng.standard_cauchy(120_001),
        "tied": np.where(
            rng.random(120_001) < 0.49, 0.0, rng.exponential(size=120_001)
        ),
        "narrow": 1e9 + rng.random(120_001) * 1e-3,
        "ascending": np.arange(120_001.0),
    }
    with setting(spark, {MAX_GROUP_ROWS_KEY: limit}):
        actual = describe(
            spark.createDataFrame(pd.DataFrame(columns)),
            list(columns),
            levels=QUANTILE_LEVELS,
        ).collect()
    for row in actual:
        expected = np.quantile(columns[row["var"]], list(QUANTILE_LEVELS.values()))
        assert [row[name] for name in QUANTILE_LEVELS] == pytest.approx(
            expected, rel=1e-13, abs=1e-13
        )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.one_of(st.none(), st.integers(-3, 3).map(float), st.floats(-1e6, 1e6)),
        min_size=1,
        max_size=40,
    )
)
def test_single_task_and_distributed_quantiles_match(spark, values):
    df = spark.createDataFrame(
        [(0, value) for value in values], "key INT, value DOUBLE"
    )
    single_task_df, distributed_df = (
        summarise(df, ["key"], "value", QUANTILE_LEVELS, spread=flag).select(
            "n", *QUANTILE_LEVELS
        )
        for flag in (False, True)
    )
    assert single_task_df.collect() == distributed_df.collect()


def test_medians_are_correct_when_oversized_group_count_exceeds_limit(
    spark, tiny_tasks, skewed, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_LISTED_GROUPS", 1)
    medians = summarise(
        spark.createDataFrame(skewed), ["key"], "value", {"median": 0.5}
    ).toPandas()
    assert sorted(medians["median"]) == pytest.approx(
        sorted(skewed.groupby("key", dropna=False).value.median())
    )


def test_six_number_summary_counts_missing_values(spark):
    df = spark.createDataFrame(
        [(value,) for value in (1.0, 2.0, 4.0, 8.0, None, np.nan)], "value DOUBLE"
    )
    assert collect_sorted_rows(six_number_summary(df, "value")) == [
        (4, 2, 1.0, 1.75, 3.0, 3.75, 5.0, 8.0)
    ]


@pytest.mark.parametrize(
    ("count", "kept"), [(101, range(2, 101)), (701, range(8, 695))]
)
def test_trim_quantiles_bounds_are_inclusive(spark, count, kept):
    assert sorted(
        row.id for row in trim_quantiles(spark.range(1, count + 1), ["id"]).collect()
    ) == list(kept)


def test_dense_ids_follow_code_point_order(spark):
    names = ["b", "a ", "B", "", "a", "\U0001d538", "￮", "b"]
    numbered_df = ranking.add_dense_id(
        spark.createDataFrame([(name,) for name in names], "name STRING"), "name", "id"
    )
    assert sorted(map(tuple, numbered_df.collect())) == [
        (name, sorted(set(names)).index(name) + 1) for name in sorted(names)
    ]


def test_duplicate_rows_get_unique_ids(spark):
    df = spark.createDataFrame(
        [("a", 1.0)] * 700 + [("b", None), ("a", 2.0)], "name STRING, value DOUBLE"
    )
    numbered_df = ranking.add_unique_ids(df, "id")
    assert sorted(row.id for row in numbered_df.collect()) == list(range(1, 703))
    assert collect_sorted_rows(numbered_df.drop("id")) == collect_sorted_rows(df)
    assert collect_sorted_rows(numbered_df) == collect_sorted_rows(
        ranking.add_unique_ids(df.repartition(3), "id")
    )


def test_folds_are_balanced_deterministic_and_pseudorandom(spark, medium_dir):
    assignments = events.assign_folds(spark, medium_dir)
    folds = assignments.toPandas().sort_values("event_id").fold
    assert len(folds) == len(read_pandas(medium_dir, "event_panel"))
    assert sorted(set(folds)) == list(range(1, 11))
    assert np.ptp(folds.value_counts()) <= 1
    assert 0.07 < np.mean(np.diff(folds) == 0) < 0.13

    repartitioned_df = assignments.drop("fold").repartition(5)
    expected = collect_sorted_rows(assignments)
    with setting(spark, {"spark.sql.shuffle.partitions": "33"}):
        assert (
            collect_sorted_rows(assign_folds(repartitioned_df, "event_id")) == expected
        )
    assert (
        collect_sorted_rows(assign_folds(repartitioned_df, "event_id", seed=1))
        != expected
    )


def test_events_with_missing_values_are_assigned_folds(spark, awkward_dir):
    assignments = events.assign_folds(spark, awkward_dir).toPandas()
    assert sorted(assignments.event_id) == sorted(
        read_pandas(awkward_dir, "event_panel").event_id
    )
    assert np.ptp(assignments.fold.value_counts()) <= 1


def within_sketch_error(estimate, values, level):
    sorted_values, n = np.sort(values), len(values)
    min_rank, max_rank = np.clip(
        [np.floor((level - 0.001) * n), np.ceil((level + 0.001) * n) + 1], 1, n
    ).astype(int)
    return sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_approximate_return_quantiles(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    daily = read_pandas(data_dir, "daily")
    returns_by_year = dict(
        list(
            daily.ret[np.isfinite(daily.ret)].groupby(
                daily.date.map(lambda day: day.year)
            )
        )
    )
    actual = prices.approx_return_quantiles(spark, data_dir).collect()
    assert sorted(row.year for row in actual) == sorted(returns_by_year)
    for row in actual:
        values = returns_by_year[row.year]
        assert (row.n, row.mean, row.sd) == pytest.approx(
            (len(values), values.mean(), values.std())
        )
        assert all(
            within_sketch_error(row[f"q{percent}"], values, percent / 100)
            for percent in (1, 5, 25, 50, 75, 95, 99)
        )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_approximate_trimming(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    actual = events.approx_trim(spark, data_dir).toPandas()
    valid_events = read_valid_events(data_dir)
    assert sorted(actual.event_id) == sorted(valid_events.event_id)
    for axis, values in (("x", valid_events.earn_surp), ("y", valid_events.ab_ev_ret)):
        for side, level in (("low", 0.01), ("high", 0.99)):
            (bound,) = set(actual[f"{axis}_{side}"])
            assert within_sketch_error(bound, values, level)
    in_bounds = actual.earn_surp.between(
        actual.x_low, actual.x_high
    ) & actual.ab_ev_ret.between(actual.y_low, actual.y_high)
    assert actual.kept.equals(in_bounds)
