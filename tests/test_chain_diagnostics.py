"""Test R-hat and effective sample size (ESS) against per-variable reference calculations."""

import numpy as np
import pyarrow as pa
import pytest

from eventpanel.plans import draws
from tests import brute_force
from tests.support import assert_same_rows, read_pandas, write_tables


def iter_variable_chains(data_dir):
    draws_pdf = read_pandas(data_dir, "draws")
    for (fit_id, name), samples in draws_pdf[~draws_pdf.warmup].groupby(
        ["fit_id", "variable"]
    ):
        yield {"fit_id": fit_id, "variable": name}, samples, brute_force.split_chains(
            samples
        )


def expected_rhat(data_dir):
    rows = []
    for key, samples, halves in iter_variable_chains(data_dir):
        bulk = folded = None
        if halves is not None and halves.shape[1] >= 2:
            bulk = brute_force.rhat(halves)
            folded = brute_force.rhat(np.abs(halves - np.median(samples.value)))
        max_rhat = bulk and folded and max(bulk, folded)
        rows.append(
            {
                **key,
                "n_chains": samples.chain.nunique(),
                "rhat_bulk": bulk,
                "rhat_folded": folded,
                "rhat": max_rhat,
            }
        )
    return pa.Table.from_pylist(rows)


def expected_effective_sample_sizes(data_dir):
    rows = []
    for key, samples, halves in iter_variable_chains(data_dir):
        bulk = lower_tail = upper_tail = None
        if halves is not None and halves.shape[1] >= 6:
            bulk = brute_force.effective_size(brute_force.rank_normalize(halves))
            lower_tail, upper_tail = (
                brute_force.effective_size(1.0 * (halves <= q))
                for q in np.quantile(samples.value, [0.05, 0.95])
            )
        rows.append(
            {
                **key,
                "ess_bulk": bulk,
                "ess_tail": lower_tail and upper_tail and min(lower_tail, upper_tail),
            }
        )
    return pa.Table.from_pylist(rows)


@pytest.mark.parametrize("tables", ["small_dir", "medium_dir"])
def test_diagnostics_match_reference_on_sample_chains(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(draws.split_rhat(spark, data_dir), expected_rhat(data_dir))
    assert_same_rows(
        draws.effective_sample_size(spark, data_dir),
        expected_effective_sample_sizes(data_dir),
    )


def test_rhat_matches_reference_on_edge_cases(spark, awkward_dir, either_layout):
    assert_same_rows(draws.split_rhat(spark, awkward_dir), expected_rhat(awkward_dir))


def test_ess_matches_reference_on_edge_cases(spark, awkward_dir, either_layout):
    assert_same_rows(
        draws.effective_sample_size(spark, awkward_dir),
        expected_effective_sample_sizes(awkward_dir),
    )


def test_diagnostics_detect_poorly_mixed_chains(spark, tmp_path):
    noise = np.random.default_rng(8).normal(size=(4, 1000))
    chains = {
        "independent": noise,
        "shifted": noise + [[0], [0], [0], [3]],
        "wider": noise * [[1], [1], [1], [6]],
        "sticky": noise[:, :100].repeat(10, axis=1),
    }
    rows = [
        (1, "multilevel", chain + 1, iteration + 1, False, name, None, value)
        for name, values in chains.items()
        for (chain, iteration), value in np.ndenumerate(values)
    ]
    data_dir = write_tables(tmp_path, draws=rows)
    rhat, ess = (
        {row.variable: row for row in query(spark, data_dir).collect()}
        for query in (draws.split_rhat, draws.effective_sample_size)
    )
    assert rhat["independent"].rhat < 1.01 < 1.1 < rhat["shifted"].rhat_bulk
    assert rhat["wider"].rhat_bulk < 1.01 < 1.1 < rhat["wider"].rhat_folded
    assert ess["independent"].ess_bulk == pytest.approx(4000, rel=0.15)
    assert ess["sticky"].ess_bulk == pytest.approx(400, rel=0.3)
