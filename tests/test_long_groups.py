"""Test groups too large for one task's memory: UDFs over sorted batches and blockwise predictions from draws."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from eventpanel.draws import block_selection
from eventpanel.draws.prediction import PREDICTION_COLUMNS, predict_from_lines
from eventpanel.operators.ordered import apply_by_sorted_group
from eventpanel.plans.least_squares_sql import WALK_FORWARD_SQL
from eventpanel.response.events import filter_valid_events
from eventpanel.response.walk_forward import PREDICTION_SCHEMA, predict_from_past
from eventpanel.runtime import MAX_GROUP_ROWS_KEY
from eventpanel.sources.parquet import read_table
from tests.support import assert_same_rows, run_sql, setting


def test_large_group_streams_in_sorted_batches(spark):
    def summarize_batches(batches):
        count = 0
        last_step = -1
        max_rows = 0
        peak_bytes = 0
        for batch in batches:
            assert (
                np.all(np.diff(batch["step"].to_numpy(), prepend=last_step) > 0)
                and len(batch["key"].unique()) == 1
            )
            count = count + batch.num_rows
            last_step = batch["step"][-1].as_py()
            max_rows = max(max_rows, batch.num_rows)
            peak_bytes = max(
                peak_bytes, batch.get_total_buffer_size(), pa.total_allocated_bytes()
            )
        yield pa.record_batch(
            {
                "held": [peak_bytes],
                "longest": [max_rows],
                "n": [count],
                "key": batch["key"][:1],
            }
        )

    df = spark.range(0, 1_500_000, 1, 4).selectExpr(
        "IF(id % 3 = 0, id % 2, NULL) AS key", "1500000 - id AS step"
    )
    actual = apply_by_sorted_group(
        df,
        ["key"],
        ["step"],
        summarize_batches,
        "key BIGINT, n BIGINT, longest INT, held BIGINT",
        3_000,
    )
    summaries = {row.key: row for row in actual.collect()}
    assert {key: row.n for key, row in summaries.items()} == {
        0: 250_000,
        1: 250_000,
        None: 1_000_000,
    }
    assert (
        summaries[None].longest == 3_000 and summaries[None].held < 16 * 1_000_000 / 20
    )


def test_group_function_can_stop_early_or_return_no_rows(spark):
    def take_first_row_if_even_key(batches):
        first_row = next(batches)[:1]
        return [] if first_row["key"][0].as_py() % 2 else [first_row]

    df = spark.range(100).selectExpr("id % 4 AS key", "id")
    actual = apply_by_sorted_group(
        df, ["key"], [-df.id], take_first_row_if_even_key, "id INT", piece_rows=3
    )
    assert sorted(actual.collect()) == [(96,), (98,)]


@pytest.mark.parametrize("piece_rows", [1, 7])
def test_walk_forward_predictions_are_independent_of_batch_size(
    spark, small_dir, piece_rows
):
    events = filter_valid_events(read_table(spark, small_dir, "skewed_events"))
    order_by = ["ea_date", "event_id"]
    actual = apply_by_sorted_group(
        events, ["ticker"], order_by, predict_from_past, PREDICTION_SCHEMA, piece_rows
    )
    assert_same_rows(
        actual, run_sql(small_dir, WALK_FORWARD_SQL), relative=0, absolute=1e-9
    )


def test_blockwise_predictions_are_exact_with_small_intermediate_results(
    spark, monkeypatch
):
    rng, n_draws = np.random.default_rng(8), 60_000
    slopes = {
        "smooth": rng.normal(2, 1, n_draws),
        "tied": rng.integers(-1, 2, n_draws).astype(float),
        "wild": rng.choice([-1, 1], n_draws) * 10.0 ** rng.uniform(-100, 100, n_draws),
    }
    coefs = pd.concat(
        pd.DataFrame(
            {
                "fit": name,
                "ticker": "T",
                "draw": range(n_draws),
                "intercept": 0.0,
                "slope": values,
            }
        )
        for name, values in slopes.items()
    )
    coefs.loc[coefs.fit == "smooth", "intercept"] = rng.normal(0, 0.01, n_draws)
    features = pd.DataFrame(
        {
            "id": range(12),
            "ticker": [*"T" * 11, "U"],
            "x": [0.0, -0.0, *rng.normal(0, 0.02, 10)],
        }
    )

    block_dfs = []
    original_fn = block_selection._over_blocks
    monkeypatch.setattr(
        block_selection,
        "_over_blocks",
        lambda *a: block_dfs.append(original_fn(*a)) or block_dfs[-1],
    )
    with setting(spark, {MAX_GROUP_ROWS_KEY: "20000"}):
        tables = [
            spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))
            for pdf in (coefs, features)
        ]
        actual = predict_from_lines(
            tables[0], ["fit", "ticker"], tables[1], "ticker", "id", "x"
        ).collect()

    assert sorted((row.fit, row.id, row.n_draws) for row in actual) == [
        (f, i, n_draws) for f in slopes for i in range(11)
    ]
    for row in actual:
        fit_coefs = coefs[coefs.fit == row.fit]
        values = fit_coefs.intercept + fit_coefs.slope * features.x[row.id]
        median, *quantiles = np.quantile(values, [0.5, 0.05, 0.25, 0.75, 0.95])
        expected = [values.mean(), median, values.std(), *quantiles]
        assert [row[name] for name in PREDICTION_COLUMNS] == pytest.approx(
            expected, rel=1e-9, abs=0
        )
    assert (
        1 < len(block_dfs) <= 12 and block_dfs[1].count() < len(actual) * n_draws / 50
    )
