"""Tests for window, selection, reshape and OLS operators on small tables with known results."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventpanel.operators import intervals, ols, reshape, selection, skew, windows
from eventpanel.operators.grouped import apply_by_cogroup, apply_by_group
from eventpanel.operators.moments import compute_moments, leave_fold_out_moments
from eventpanel.operators.recurrence import ar1_filter
from eventpanel.operators.summaries import histogram_by_count
from eventpanel.operators.validation import compute_regression_metrics
from tests.support import assert_same_rows, collect_sorted_rows


def test_rolling_product_requires_full_window(spark, either_layout):
    factors = [1.1, 0.9, 1.0, 1.2, 1.05, 0.0, None, 1.0, 1.0, 1.0, 2.0, -1.0, 0.0]
    df = spark.createDataFrame(
        [(1, day * day, factor) for day, factor in enumerate(factors)],
        "id INT, day INT, factor DOUBLE",
    )
    actual = [
        row.product
        for row in windows.add_rolling_product(
            df, ["id"], ["day"], "factor", "product", 5
        )
        .orderBy("day")
        .collect()
    ]
    assert actual == [*[None] * 4, pytest.approx(1.2474), 0.0, *[None] * 5, -2.0, 0.0]
    assert math.copysign(1, actual[-1]) == 1


def test_drop_contained_intervals_checks_only_previous_row(spark):
    df = spark.createDataFrame(
        [("t", 1, 1, 10), ("t", 2, 2, 3), ("t", 3, 4, 5)],
        "key STRING, id INT, start INT, end INT",
    )
    assert [
        row[1]
        for row in collect_sorted_rows(
            windows.drop_contained_intervals(df, ["key"], ["id"], "start", "end")
        )
    ] == [1, 3]


def test_count_overlaps_returns_disjoint_intervals_with_counts(spark):
    spans = [(1, 10), (1, 10), (5, 12), (13, 14), (20, 19), (25, 25)]
    df = spark.createDataFrame(
        [(0, date(2020, 1, a), date(2020, 1, b)) for a, b in spans],
        "id INT, start DATE, end DATE",
    )
    actual = sorted(
        (row.start.day, row.end.day, row.copies)
        for row in intervals.count_overlaps(df, ["id"], "start", "end").collect()
    )
    assert actual == [(1, 4, 2), (5, 10, 3), (11, 14, 1), (25, 25, 1)]


def test_tiling_generates_each_member_pair_once(spark, monkeypatch):
    monkeypatch.setattr(intervals, "TILE_ROWS", 4)
    df = spark.createDataFrame(
        [("many", id) for id in range(15)] + [("one", 0)], "key STRING, id INT"
    )
    pairs = intervals.generate_member_pairs(df, ["key"], "id").select("a.id", "b.id")
    assert sorted(map(tuple, pairs.collect())) == [
        (a, b) for a in range(15) for b in range(a + 1, 15)
    ]


def test_duplicate_keys_require_exactly_one_primary_row(spark):
    issues_by_key = {
        "sole": ["02"],
        "settled": ["01", "02", None],
        "twice": ["01", "01"],
        "neither": ["02", "03"],
        "blank": [None],
    }
    df = spark.createDataFrame(
        [(key, issue) for key, issues in issues_by_key.items() for issue in issues],
        "key STRING, issue STRING",
    )
    resolved_df = selection.resolve_duplicate_keys(df, ["key"], F.col("issue") == "01")
    assert collect_sorted_rows(resolved_df) == [
        ("blank", None),
        ("settled", "01"),
        ("sole", "02"),
    ]


def test_selects_latest_rows_per_key(spark):
    rows = [
        (None, 2, None, 9.0),
        (None, 2, 5, 1.0),
        (None, 2, 5, 3.0),
        (None, 1, 9, 9.0),
        (7, None, None, None),
    ]
    df = spark.createDataFrame(rows, "broker INT, day INT, time INT, value DOUBLE")
    assert set(
        map(tuple, selection.keep_group_max(df, ["broker"], "day").collect())
    ) == set(rows[:3])
    assert set(
        map(
            tuple,
            selection.get_latest_per_key(df, ["broker"], ["day", "time"]).collect(),
        )
    ) == {rows[2], rows[4]}


@pytest.mark.parametrize("spread", [False, True])
def test_repeat_rows_restores_deduplicated_rows(spark, spread):
    df = spark.createDataFrame(
        [("a",)] * 1000 + [("b",)] * 256 + [(None,)], "name STRING"
    )
    assert collect_sorted_rows(
        skew.repeat_rows(skew.deduplicate_with_counts(df), spread=spread)
    ) == collect_sorted_rows(df)


def test_reshape_round_trips(spark):
    long_df = spark.createDataFrame(
        [(1, "a", 1.0), (1, "b", None), (2, "a", 3.0), (2, "b", 4.0)],
        "id INT, name STRING, value DOUBLE",
    )
    wide_df = reshape.to_wide(
        long_df, ["id"], "name", "value", {"a": "first", "b": "second"}
    )
    assert collect_sorted_rows(wide_df) == [(1, 1.0, None), (2, 3.0, 4.0)]
    assert_same_rows(
        reshape.to_long(
            wide_df, ["id"], {"a": "first", "b": "second"}, "name", "value"
        ),
        long_df,
    )
    assert_same_rows(
        reshape.unnest_rows(
            reshape.nest_rows(long_df, ["id"], ["name"], ["name", "value"], "rows"),
            "rows",
        ),
        long_df,
    )
    pages_df = reshape.nest_pages(
        long_df, ["id"], ["name"], ["name", "value"], "rows", page_rows=1
    )
    assert_same_rows(reshape.unnest_rows(pages_df, "rows").drop("page"), long_df)


def test_union_fills_missing_columns_with_null(spark):
    union_df = reshape.union_with_source_label(
        {"A": spark.sql("SELECT 1 AS n, 2 AS m"), "B": spark.sql("SELECT 3 AS m")},
        "panel",
    )
    assert sorted(map(tuple, union_df.collect())) == [("A", 1, 2), ("B", None, 3)]


def test_histograms_per_group(spark):
    df = spark.createDataFrame(
        [("flat", 2.0), ("flat", 2.0), ("wide", 0.0), ("wide", 1.0), ("wide", 4.0)],
        "key STRING, x DOUBLE",
    )
    assert sorted(map(tuple, histogram_by_count(df, "x", 4, ["key"]).collect())) == [
        ("flat", 0, 2.0, 2),
        *[
            ("wide", index, float(index), count)
            for index, count in enumerate([1, 1, 0, 1])
        ],
    ]


def test_ar1_filter_propagates_state_across_blocks(spark):
    rng = np.random.default_rng(5)
    series = {
        "long": (0.999, 4_300),
        "alternating": (-0.98, 129),
        "white": (0.0, 64),
        "gap": (0.5, 200),
        "unstable": (1.0, 70),
    }
    rows, expected = [], []
    for name, (rho, length) in series.items():
        level = 0.0
        for period, shock in enumerate(rng.normal(size=length).tolist(), 1):
            expect_null = name == "unstable" or (name == "gap" and period >= 100)
            level = (
                None
                if expect_null
                else (
                    shock / math.sqrt(1 - rho**2)
                    if period == 1
                    else rho * level + shock
                )
            )
            if (name, period) != ("gap", 100):
                rows.append((name, period, shock, rho))
                expected.append((name, period, level))
    df = spark.createDataFrame(
        rows, "name STRING, period INT, shock DOUBLE, rho DOUBLE"
    )
    actual = ar1_filter(df, ["name"], "period", "shock", "rho", "level")
    assert_same_rows(
        actual, spark.createDataFrame(expected, actual.schema), relative=1e-11
    )


def test_ols_matches_textbook_example(spark):
    df = spark.createDataFrame(
        list(zip([1.0, 2.0, 3.0, 4.0, 5.0], [2.0, 4.0, 5.0, 4.0, 5.0])),
        "x DOUBLE, y DOUBLE",
    )
    fit = ols.fit_ols(df, [], "x", "y")
    intercept, slope = ols.build_coefficient_table(fit, []).orderBy("term").collect()
    assert (intercept.estimate, intercept.std_error) == pytest.approx(
        (2.2, 0.938083), abs=1e-6
    )
    assert tuple(slope)[2:] == pytest.approx(
        (0.6, 0.282843, 2.121320, 0.124027), abs=1e-6
    )
    metrics = compute_regression_metrics(
        ols.predict(df, fit, [], "x", "fitted").drop("n"), "y", "fitted"
    ).first()
    assert tuple(metrics) == pytest.approx((5, 0.64, 0.692820, 0.6), abs=1e-6)
    assert ols.compute_likelihood_profile(
        fit, [], (0.6, 1.0, 2)
    ).first().loglik == pytest.approx(-5.317629, abs=1e-6)


def test_training_moments_are_numerically_stable_with_held_out_outlier(spark):
    rows = [
        (0, 1, 1e-3, 1.0),
        (0, 2, 1e-3 + 1e-9, 2.0),
        (0, 2, 1e-3 + 3e-9, 2.5),
        (0, 3, 1e6, -1e6),
    ]
    df = spark.createDataFrame(rows, "id INT, fold INT, x DOUBLE, y DOUBLE")
    actual = (
        leave_fold_out_moments(df, ["id"], "x", "y", "fold")
        .where("fold = 3")
        .drop("fold")
    )
    assert_same_rows(
        actual,
        compute_moments(df.where("fold != 3"), ["id"], "x", "y"),
        relative=1e-9,
        absolute=0,
    )


def test_grouped_udfs_receive_complete_groups(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", 2), ("b", 3), ("c", 4), ("c", 6)], "key STRING, value LONG"
    )

    def sum_group(pdf):
        return pd.DataFrame({"key": pdf.key[:1], "value": pdf.value.sum()})

    def sum_cogroup(left, right):
        return sum_group(pd.concat([left, right]))

    assert collect_sorted_rows(
        apply_by_group(df, ["key"], sum_group, "key STRING, value LONG")
    ) == [("a", 3), ("b", 3), ("c", 10)]
    odd_df = df.where("value % 2 = 1")
    even_df = df.where("value % 2 = 0")
    assert collect_sorted_rows(
        apply_by_cogroup(
            odd_df, even_df, ["key"], sum_cogroup, "key STRING, value LONG"
        )
    ) == [("a", 3)]
