"""Tests for range and overlap joins: results against brute force, and candidate pair counts for hot keys."""

import random
from collections import Counter
from datetime import date, timedelta
from statistics import median

import pytest
from pyspark.sql import functions as F

from eventpanel.operators import range_join
from eventpanel.operators.range_join import join_overlapping, join_valid_at
from eventpanel.sample import links
from eventpanel.sample.forecasts import compute_consensus_as_of

FACT_ROW_COUNT = 40_000


def random_rows(seed, num_rows, num_dates):
    """Generate (key, id, *dates) rows. Dates are null, extreme, or near the epoch, where bin indices change sign."""
    rng = random.Random(seed)
    days = [date(1970, 1, 1) + timedelta(offset) for offset in range(-35, 36)]
    days += [None, None, date(1600, 1, 1), date(9999, 12, 31)]
    keys = rng.choices(["hot", "warm", "cold", None], [30, 8, 1, 1], k=num_rows)
    rows = [
        (key, row_id, *rng.choices(days, k=num_dates))
        for row_id, key in enumerate(keys)
    ]
    return rows + rows[:5]


def is_non_null_and_sorted(*days):
    return None not in days and list(days) == sorted(days)


def count_id_pairs(joined_df):
    return Counter(map(tuple, joined_df.select("one", "other").collect()))


def date_from_days_sql(days_expr):
    return f"date_from_unix_date(int({days_expr}))"


@pytest.fixture
def candidates(monkeypatch):
    """Capture the candidate pairs from each binned join, before the range predicate is applied."""
    captured = []
    original_join = range_join._join_in_bins
    monkeypatch.setattr(
        range_join,
        "_join_in_bins",
        lambda *args: captured.append(original_join(*args)) or captured[-1],
    )
    return captured


def test_join_valid_at_requires_date_in_all_intervals(spark, either_layout):
    facts = random_rows(1, 150, 1)
    spans = random_rows(2, 200, 4)
    joined_df = join_valid_at(
        spark.createDataFrame(facts, "key STRING, one INT, day DATE"),
        spark.createDataFrame(
            spans, "key STRING, other INT, a DATE, b DATE, c DATE, d DATE"
        ),
        ["key"],
        "day",
        [("a", "b"), ("c", "d")],
    )
    assert joined_df.columns == ["key", "one", "day", "other", "a", "b", "c", "d"]
    assert count_id_pairs(joined_df) == Counter(
        (fact_id, span_id)
        for fact_key, fact_id, day in facts
        for span_key, span_id, a, b, c, d in spans
        if fact_key
        and fact_key == span_key
        and is_non_null_and_sorted(a, day, b)
        and is_non_null_and_sorted(c, day, d)
    )


def test_join_valid_at_matches_once_on_either_date_or_always_condition(
    spark, either_layout
):
    facts = random_rows(3, 150, 2) + [("hot", -1, None, None)]
    spans = random_rows(4, 150, 2)
    joined_df = join_valid_at(
        spark.createDataFrame(facts, "key STRING, one INT, day DATE, second_day DATE"),
        spark.createDataFrame(spans, "key STRING, other INT, a DATE, b DATE"),
        ["key"],
        ["day", "second_day"],
        [("a", "b")],
        always=F.isnull("a"),
    )
    assert count_id_pairs(joined_df) == Counter(
        (fact_id, span_id)
        for fact_key, fact_id, *days in facts
        for span_key, span_id, a, b in spans
        if fact_key
        and fact_key == span_key
        and (a is None or any(is_non_null_and_sorted(a, day, b) for day in days))
    )


def test_overlap_join_includes_touching_and_reversed_spans(spark, either_layout):
    left = random_rows(5, 150, 2)
    right = random_rows(6, 150, 2)
    joined_df = join_overlapping(
        spark.createDataFrame(left, "key STRING, one INT, a DATE, b DATE"),
        spark.createDataFrame(right, "key STRING, other INT, c DATE, d DATE"),
        ["key"],
        ("a", "b"),
        ("c", "d"),
    )
    assert count_id_pairs(joined_df) == Counter(
        (left_id, right_id)
        for left_key, left_id, a, b in left
        for right_key, right_id, c, d in right
        if left_key
        and left_key == right_key
        and is_non_null_and_sorted(c, b)
        and is_non_null_and_sorted(a, d)
    )


def test_hot_key_generates_no_extra_candidate_pairs(spark, candidates):
    facts = spark.range(FACT_ROW_COUNT).selectExpr(
        "'hot' AS key", "id AS one", f"{date_from_days_sql('id - 9999')} AS day"
    )
    spans = spark.range(FACT_ROW_COUNT // 10).selectExpr(
        "'hot' AS key",
        "id AS other",
        f"{date_from_days_sql('10 * id - 9999')} AS a",
        "a + 6 AS b",
    )
    joined_df = join_valid_at(facts, spans, ["key"], "day", [("a", "b")])
    assert count_id_pairs(joined_df) == Counter(
        (fact_id, fact_id // 10)
        for fact_id in range(FACT_ROW_COUNT)
        if fact_id % 10 < 7
    )
    assert candidates[0].count() == 7 * FACT_ROW_COUNT // 10


def test_key_with_few_facts_is_not_binned_regardless_of_span_count(spark, candidates):
    facts = spark.range(3).selectExpr(
        "'hot' AS key", "id AS one", f"{date_from_days_sql('10 * id')} AS day"
    )
    spans = spark.range(500).selectExpr(
        "'hot' AS key",
        "id AS other",
        f"{date_from_days_sql('10 * id')} AS a",
        "a + 6 AS b",
    )
    joined_df = join_valid_at(facts, spans, ["key"], "day", [("a", "b")])
    assert count_id_pairs(joined_df) == Counter(
        (fact_id, fact_id) for fact_id in range(3)
    )
    assert not candidates


def test_as_of_consensus_handles_long_history_across_year_boundary_without_binning(
    spark, candidates
):
    days = [date(1999, 12, 31) + timedelta(offset) for offset in range(-90, 90)]
    quarter_end = date(2000, 3, 31)
    forecasts = [
        ("A", quarter_end, float(i), day, day + timedelta(i * 7 % 180))
        for i, day in enumerate(days)
    ]
    schema = "ticker STRING, fpend_date DATE, forecast DOUBLE, forecast_date DATE, until DATE"
    as_of_df = spark.createDataFrame(
        [("A", day) for day in [*days, *days, None]], "ticker STRING, day DATE"
    )
    actual = (
        compute_consensus_as_of(
            as_of_df, spark.createDataFrame(forecasts, schema), "day"
        )
        .orderBy("day")
        .collect()
    )
    active_by_day = {
        day: [value for *_, value, start, end in forecasts if start <= day <= end]
        for day in days
    }
    assert actual == [
        ("A", day, quarter_end, len(values), median(values))
        for day, values in active_by_day.items()
    ]
    assert not candidates


def test_hot_cusip_generates_no_extra_candidate_links(spark, candidates):
    def create_df(*exprs):
        return spark.range(FACT_ROW_COUNT).selectExpr(*exprs)

    date_expr = date_from_days_sql("3 * id")
    tickers = create_df(
        "string(id) AS ticker",
        "'C' AS cusip",
        "ticker AS cname",
        f"{date_expr} AS sdates",
        "1 AS usfirm",
    )
    securities = create_df(
        "id AS permno",
        "'C' AS ncusip",
        "string(2 * id) AS comnam",
        f"{date_expr} AS namedt",
        "namedt + 2 AS nameenddt",
    )
    scored_df = links.score_links(tickers, securities).selectExpr(
        "int(ticker)", "permno", "score"
    )
    name_matches = [(2 * permno, permno, 1) for permno in range(1, FACT_ROW_COUNT // 2)]
    assert sorted(map(tuple, scored_df.collect())) == sorted(
        [(permno, permno, 0) for permno in range(FACT_ROW_COUNT)] + name_matches
    )
    assert candidates[0].count() == FACT_ROW_COUNT
