"""Test whitening against exact rational arithmetic and NumPy eigenvectors, including ill-conditioned spectra."""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventpanel.llm import spectrum
from eventpanel.llm.queries import whitened_embeddings
from eventpanel.llm.spectrum import (
    characteristic_polynomial,
    isolate_root,
    leading_eigenpairs,
    count_roots_above,
)
from eventpanel.llm.whitening import fit_whitening
from tests.llm.corpus import get_physical_plan
from tests.support import read_pandas

SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
INVALID_VECTORS = [
    None,
    [1.0, None, 2.0],
    [math.nan, 0.0, 0.0],
    [0.0, -math.inf, 0.0, 5.0],
]
# The rows are orthogonal, each with Euclidean norm 2.
HADAMARD = np.array(
    [[1, 1, 1, 1], [1, -1, 1, -1], [1, 1, -1, -1], [1, -1, -1, 1]], object
)


def to_arrow_table(vectors):
    return pa.table([list(range(len(vectors))), list(vectors)], schema=SCHEMA)


def create_embeddings_df(spark, vectors):
    conflicting_columns = {
        name: F.lit(name)
        for name in ("x", "cell", "sum", "whitened", "deviation", "_result")
    }
    return spark.createDataFrame(to_arrow_table(vectors)).withColumns(
        conflicting_columns
    )


def reference_characteristic_polynomial(matrix):
    """Compute the characteristic polynomial's coefficients with the Faddeev-LeVerrier algorithm."""
    coefficients, power = [1], np.zeros_like(matrix)
    for step in range(1, len(matrix) + 1):
        power = matrix @ (power + coefficients[-1] * np.identity(len(matrix), object))
        coefficients.append(-power.trace() // step)
    return coefficients


def random_scatter_matrix(seed, n_rows, n_columns, max_abs):
    values = (
        np.random.default_rng(seed)
        .integers(-max_abs, max_abs + 1, (n_rows, n_columns))
        .astype(object)
    )
    return values.T @ values


@pytest.mark.parametrize(
    "matrix",
    [
        random_scatter_matrix(0, 30, 12, 2**62),
        random_scatter_matrix(1, 3, 9, 1),
        random_scatter_matrix(2, 1, 1, 9),
        np.diag(np.array([4, 0, 4, 1], object)),
        np.array([[2, 0, 0, 1], [0, 3, 0, 0], [0, 0, 1, 0], [1, 0, 0, 2]], object),
        random_scatter_matrix(3, 9, 5, 3) * (2**26 - 5),
    ],
    ids=["huge", "singular", "one", "diagonal", "needs a swap", "0 modulo a prime"],
)
def test_characteristic_polynomial_is_exact(spark, monkeypatch, matrix):
    monkeypatch.setattr(spectrum, "RESIDUES_PER_TASK", 3_000)
    assert characteristic_polynomial(
        spark, matrix
    ) == reference_characteristic_polynomial(matrix)


def test_counts_and_isolates_roots_with_multiplicity():
    roots = [10**30 + 1, 10**30, 64, 64, 64, 1, 0, 0]
    polynomial = reference_characteristic_polynomial(np.diag(np.array(roots, object)))
    assert [
        count_roots_above(polynomial, Fraction(point))
        for point in (0, 0.5, 1, 63, 64, 10**30)
    ] == [6, 6, 5, 5, 2, 1]
    for index, root in enumerate(roots[:6]):
        value, n_greater = isolate_root(polynomial, index)
        assert root <= value <= root * (
            1 + Fraction(1, 2**127)
        ) and n_greater == roots.index(root)
    with pytest.raises(ValueError, match="only 6 positive roots"):
        isolate_root(polynomial, 6)


@pytest.mark.parametrize(
    "sizes", [[10**40, 10**20, 3, 1], [10**20 + 3, 10**20 + 2, 10**20 + 1, 10**20]]
)
def test_resolves_eigenpairs_beyond_double_precision(spark, sizes):
    values, vectors = leading_eigenpairs(
        spark, HADAMARD.T * np.array(sizes, object) @ HADAMARD, 4
    )
    assert values.tolist() == [4.0 * size for size in sizes]
    assert np.abs(vectors @ HADAMARD.T.astype(float) / 2) == pytest.approx(
        np.eye(4), abs=1e-15
    )


def test_repeated_eigenvalue_has_orthonormal_basis_and_zero_is_dropped(spark):
    matrix = HADAMARD.T * np.array([7, 7, 0, 7], object) @ HADAMARD
    values, vectors = leading_eigenpairs(spark, matrix, 4)
    assert values.tolist() == [28.0] * 3
    assert vectors @ vectors.T == pytest.approx(np.eye(3), abs=1e-15)
    assert vectors @ matrix.astype(float) == pytest.approx(28 * vectors, abs=1e-13)


def assert_matches_numpy(report_df, vectors, n_components):
    valid_vectors = {
        key: list(row)
        for key, row in vectors.items()
        if np.isfinite(np.array(row, float)).all()
    }
    dimension = max(map(len, valid_vectors.values()))
    padded = [row + [0] * (dimension - len(row)) for row in valid_vectors.values()]
    quantized = np.array(
        [[math.floor(256 * float(entry)) for entry in row] for row in padded], object
    )
    distinct = np.array(list(set(map(tuple, quantized))), object)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = (n * distinct - sums).astype(float) / n
    values, axes = (part[..., ::-1] for part in np.linalg.eigh(centred.T @ centred / n))
    expected = (
        (n * quantized - sums).astype(float)
        / n
        @ axes[:, :n_components]
        / np.sqrt(values[:n_components])
    )

    rows = sorted(report_df.collect())
    deviations = [
        total if total < 2**63 else None
        for total in ((n * quantized - sums) ** 2).sum(axis=1)
    ]
    assert [row[:4] for row in rows] == [
        (key, i + 1, n, deviation)
        for key, deviation in zip(valid_vectors, deviations)
        for i in range(n_components)
    ]
    whitened, explained, errors = np.array([row[4:] for row in rows]).T.reshape(
        3, -1, n_components
    )
    assert whitened * np.sign((whitened * expected).sum(axis=0)) == pytest.approx(
        expected, abs=1e-9
    )
    assert explained == pytest.approx(
        np.tile(values[:n_components] / values.sum(), (len(quantized), 1)), rel=1e-12
    )
    assert len(set(errors.ravel())) == 1 and errors.max() < 1e-13


def test_report_matches_numpy_on_sample_embeddings(spark, medium_dir):
    vectors = (
        read_pandas(medium_dir, "embeddings")
        .set_index("vec_id")
        .embedding.sort_index()
        .to_dict()
    )
    report_df = whitened_embeddings(spark, medium_dir)
    assert_matches_numpy(report_df, vectors, 4)
    assert get_physical_plan(report_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(report_df)


@pytest.mark.parametrize(
    ("vectors", "components"),
    [
        (
            np.random.default_rng(1).normal(size=(20, 3)).tolist()
            + [[0.5, -0.0, 0.0], [0.501], []] * 40
            + INVALID_VECTORS,
            3,
        ),
        (
            (
                np.random.default_rng(2).normal(size=(30, 6))
                + [1e13, -1e13, 0, 0, 0, 0]
            ).tolist(),
            4,
        ),
        (np.random.default_rng(3).normal(0, 2e5, (30, 5)).tolist(), 4),
        ([[step, 2.0 * step, 1.0] for step in range(5)], 1),
    ],
    ids=["odd rows", "far from 0", "deviations beyond 63 bits", "on a line"],
)
def test_report_matches_numpy_on_edge_cases(spark, tmp_path, vectors, components):
    pq.write_table(to_arrow_table(vectors), tmp_path / "embeddings.parquet")
    assert_matches_numpy(
        whitened_embeddings(spark, str(tmp_path)), dict(enumerate(vectors)), components
    )


@pytest.mark.parametrize("vectors", [[], INVALID_VECTORS, [[1.0, 2.0]] * 3, [[], []]])
def test_zero_variance_returns_no_components(spark, tmp_path, vectors):
    pq.write_table(to_arrow_table(vectors), tmp_path / "embeddings.parquet")
    assert whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_fit_handles_values_beyond_int64_range(spark):
    fit = fit_whitening(
        create_embeddings_df(spark, [[1e300, 0.0], [-1e300, 0.0], [0.0, 1 / 256]]), 2
    )
    assert (
        fit.sums == [-1, 1]
        and fit.variances[1] == pytest.approx(2 / 9)
        and fit.identity_error < 1e-15
    )


def test_fit_is_bitwise_reproducible_and_applies_to_new_rows(spark):
    vectors = np.random.default_rng(4).normal(size=(200, 8)).tolist()
    fit = fit_whitening(create_embeddings_df(spark, vectors), 3)
    refit = fit_whitening(
        create_embeddings_df(spark, vectors[::-1] + vectors[:50]).repartition(5), 3
    )
    assert (fit.components == refit.components).all() and (
        fit.variances == refit.variances
    ).all()
    new_df = create_embeddings_df(spark, [[1.0] * 8, [1.0] * 9, None]).withColumn(
        "vec_id", F.lit(None).cast("long")
    )
    rows = fit.apply(new_df).collect()
    assert (
        len(rows) == 2
        and rows[0] == rows[1]
        and rows[0].whitened == pytest.approx(fit.whitened(np.full(8, 256)))
    )
