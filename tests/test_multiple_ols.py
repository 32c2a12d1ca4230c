"""Test multiple regression and clustered standard errors against dense linear algebra on the raw rows."""

import numpy as np
import pandas as pd
import pytest

from eventpanel.operators.clustered import clustered_slope_tests
from eventpanel.operators.multiple_ols import (
    cross_validate_regressions,
    fit_multiple_regressions,
    build_term_table,
)
from eventpanel.operators.ols import build_coefficient_table, fit_ols
from eventpanel.response.events import FIRM, RETURN, SURPRISE, read_events
from tests.brute_force import fit_dense_ols
from tests.support import assert_same_rows

PREDICTORS = ["a", "b", "c"]


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(0)

    def make_group(name, n_rows, **overrides):
        data = pd.DataFrame(rng.normal(size=(n_rows, 4)), columns=[*PREDICTORS, "y"])
        return data.assign(group=name, fold=np.arange(n_rows) % 3, **overrides)

    groups = [
        make_group("plain", 40),
        make_group(
            "far from zero", 40, a=lambda df: df.a + 1e6, y=lambda df: df.y + 1e4
        ),
        make_group("constant", 30, a=0.1),
        make_group("collinear", 30, b=lambda df: 3 - 2 * df.a),
        make_group("exact", 12, y=lambda df: df.a - df.c),
        make_group("constant outcome", 12, y=0.3),
        make_group("three rows", 3),
        make_group("one row", 1),
    ]
    return pd.concat(groups, ignore_index=True).reset_index()


def test_grouped_fits_match_dense_ols_and_drop_collinear_predictors(spark, rows):
    invalid_rows = rows[:2].assign(a=[np.nan, np.inf])
    df = spark.createDataFrame(pd.concat([rows, invalid_rows])).repartition(5)
    fits = {
        row.group: row
        for row in fit_multiple_regressions(df, ["group"], PREDICTORS, "y").collect()
    }
    for name, group_rows in rows.groupby("group"):
        expected = np.array(
            fit_dense_ols(group_rows[PREDICTORS].to_numpy(), group_rows.y.to_numpy())
        )
        actual = np.array([fits[name].coefficients, fits[name].std_errors], float)
        assert actual == pytest.approx(expected, rel=1e-7, abs=1e-12, nan_ok=True), name
        assert fits[name].df == len(group_rows) - np.isfinite(expected[0]).sum()
    assert fit_multiple_regressions(df.where("false"), [], PREDICTORS, "y").isEmpty()


def test_single_predictor_matches_simple_ols(spark, small_dir):
    events_df = read_events(spark, small_dir)
    actual_df = build_term_table(
        fit_multiple_regressions(events_df, [FIRM], [SURPRISE], RETURN),
        [FIRM],
        ["slope"],
    )
    assert_same_rows(
        actual_df,
        build_coefficient_table(fit_ols(events_df, [FIRM], SURPRISE, RETURN), [FIRM]),
    )


def test_out_of_fold_predictions_match_per_fold_refit(spark, rows):
    df = spark.createDataFrame(rows).replace("plain", None)
    actual_df = cross_validate_regressions(
        df, ["group"], PREDICTORS, "y", "fold", range(3), "value"
    ).sort("index")
    for row, result in zip(rows.itertuples(), actual_df.collect(), strict=True):
        train = rows[(rows.group == row.group) & (rows.fold != row.fold)]
        assert (result.n_train, result.value is None) == (len(train), train.empty)
        if len(train):
            coefficients, _ = fit_dense_ols(
                train[PREDICTORS].to_numpy(), train.y.to_numpy()
            )
            assert result.value == pytest.approx(
                np.nansum(coefficients * [1, row.a, row.b, row.c]), abs=1e-7
            )


def test_clustered_standard_errors_match_dense_sandwich_estimator(spark):
    rng, n_rows = np.random.default_rng(1), 300
    keys = {
        "row": np.arange(n_rows),
        "firm": rng.integers(20, size=n_rows),
        "year": rng.integers(8, size=n_rows),
    }
    x = rng.normal(size=20)[keys["firm"]] + rng.normal(size=n_rows) / 2
    y = (
        x
        + rng.normal(size=20)[keys["firm"]]
        + rng.normal(size=8)[keys["year"]]
        + rng.normal(size=n_rows)
    )
    df = spark.createDataFrame(
        pd.DataFrame({**keys, "all": 1, "x": x, "y": y})
    ).replace(0, None, "firm")
    clusterings = {
        "row": ["row"],
        "firm": ["firm"],
        "both": ["year", "firm"],
        "single": ["all"],
    }
    actual = {
        row.clustering: row
        for row in clustered_slope_tests(df, "x", "y", clusterings).collect()
    }

    design = np.column_stack([np.ones(n_rows), x])
    scores = np.linalg.pinv(design)[1] * (y - design @ np.linalg.pinv(design) @ y)

    def cluster_variance(labels):
        n_clusters = len(set(labels))
        return (
            scores
            @ (labels[:, None] == labels)
            @ scores
            * n_clusters
            / (n_clusters - 1)
            * (n_rows - 1)
            / (n_rows - 2)
        )

    two_way_variance = (
        cluster_variance(keys["firm"])
        + cluster_variance(keys["year"])
        - cluster_variance(8 * keys["firm"] + keys["year"])
    )
    expected = {
        "row": (n_rows, cluster_variance(keys["row"])),
        "firm": (20, cluster_variance(keys["firm"])),
        "both": (8, two_way_variance),
    }
    for name, (n_clusters, expected_variance) in expected.items():
        assert (actual[name].clusters, actual[name].std_error ** 2) == (
            n_clusters,
            pytest.approx(expected_variance, rel=1e-9),
        )
    assert actual["firm"].std_error > 1.5 * actual["row"].std_error
    assert (
        actual["single"].clusters,
        actual["single"].std_error,
        actual["single"].p_value,
    ) == (1, None, None)
