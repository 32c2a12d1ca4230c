"""PCA whitening of embeddings, making their leading components uncorrelated with unit variance.

Vectors are quantized to integers by rounding down, and their scatter matrix is accumulated in exact arithmetic. The
fit is therefore bit-for-bit reproducible regardless of row order, partitioning or task retries. Eigenvectors are
computed by :mod:`~eventpanel.llm.spectrum`. Only the scatter matrix, whose size depends on the embedding dimension,
is collected to the driver.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventpanel.functions.numeric import is_finite
from eventpanel.llm.arrays import flatten_lists, list_array
from eventpanel.llm.spectrum import MAX_MATRIX_ORDER, leading_eigenpairs
from eventpanel.models.batches import slice_batches
from eventpanel.operators.measured import ProfiledTable
from eventpanel.runtime import materialize

QUANTIZATION_STEPS = 256
# Elements are split into limbs of this many bits so that a block's sum of limb products is exact in a double.
LIMB_BITS = 16
ELEMENTS_PER_BLOCK = 1 << 20


class WhiteningModel(NamedTuple):
    """A whitening transform fitted to ``n`` distinct quantized vectors with exact per-dimension ``sums``.

    Each row of ``components`` is a unit eigenvector of the covariance matrix (divisor ``n``). ``variances`` holds the
    eigenvalues and ``explained`` the explained variance ratios. ``identity_error`` is the maximum absolute difference
    between the identity matrix and the covariance of the whitened training vectors, measured on all of them.
    """

    steps: int
    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def apply(
        self,
        embeddings: DataFrame,
        key_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> DataFrame:
        """Return ``key_col``, ``deviation`` and the ``whitened`` array for each valid row, without a shuffle.

        ``deviation`` is the exact squared norm of (n x - sums) for the quantized vector x, or null if it exceeds
        63 bits. Duplicate rows are preserved. Elements beyond the fitted dimension are ignored.
        """
        whiten_udf = F.arrow_udf(
            self._whiten_batch, "deviation long, whitened array<double>"
        )
        result = embeddings.filter(_is_finite_vector(vector_col)).select(
            key_col, whiten_udf(_quantize(vector_col, self.steps)).alias("_result")
        )
        return result.select(key_col, "_result.*")

    def whitened(self, quantized: np.ndarray) -> np.ndarray:
        """Centre the quantized row vectors, project them onto the components and scale them to unit variance."""
        return self._centred(quantized) @ self.components.T / np.sqrt(self.variances)

    def _centred(self, quantized: np.ndarray) -> np.ndarray:
        """Subtract the mean in high and low parts to preserve precision when the spread is far below the mean."""
        means = [Fraction(total, max(self.n, 1)) for total in self.sums]
        return (
            quantized
            - np.array(means, float)
            - np.array([mean - Fraction(float(mean)) for mean in means], float)
        )

    def _whiten_batch(self, vectors: pa.Array) -> pa.Array:
        quantized = _as_matrix(vectors, len(self.sums))
        # Arithmetic modulo 2^64 is exact unless the result overflows, which a floating-point estimate detects.
        diffs = quantized.view(np.uint64) * np.uint64(self.n) - np.array(
            [total % 2**64 for total in self.sums], np.uint64
        )
        exact = np.vecdot(diffs, diffs).view(np.int64)
        approx = np.square(self._centred(quantized) * self.n).sum(axis=1)
        deviation = pa.array(exact, mask=(exact < 0) | (approx > 1.5 * 2**63))
        whitened = list_array(
            np.arange(len(quantized) + 1) * len(self.variances),
            self.whitened(quantized).ravel(),
        )
        return pa.StructArray.from_arrays(
            [deviation, whitened], ["deviation", "whitened"]
        )


def fit_whitening(
    embeddings: DataFrame,
    max_components: int,
    vector_col: str = "embedding",
    steps: int = QUANTIZATION_STEPS,
) -> WhiteningModel:
    """Fit up to ``max_components`` principal components to the quantized vectors floor(``steps`` * ``vector_col``).

    Rows whose vector is null or contains a null or non-finite element are dropped, here and in
    :meth:`WhiteningModel.apply`. Quantized vectors are deduplicated. Short and empty vectors are zero-padded to the
    longest, which may have at most 2,048 elements. Elements are clamped to the 64-bit range. Other columns are ignored.

    Zero-variance directions cannot be whitened, so the number of components is capped at the rank of the covariance
    matrix, and is zero for fewer than two distinct vectors. Tied eigenvalues get an arbitrary but deterministic basis.
    """
    distinct_vectors, dim = _deduplicate_vectors(embeddings, vector_col, steps)
    gram = _compute_gram_matrix(distinct_vectors, dim)
    n, sums = gram[0, 0], gram[0, 1:]
    scatter = n * gram[1:, 1:] - np.outer(sums, sums)
    eigenvalues, eigenvectors = leading_eigenpairs(
        embeddings.sparkSession, scatter, max_components
    )
    model = WhiteningModel(
        steps,
        n,
        list(sums),
        eigenvectors,
        eigenvalues / float(n * n),
        eigenvalues / float(scatter.trace()),
    )
    return (
        model._replace(identity_error=_compute_whitening_error(model, distinct_vectors))
        if len(eigenvalues)
        else model
    )


def _is_finite_vector(vector_col: str) -> Column:
    return F.forall(vector_col, lambda x: is_finite(x.cast("double")))


def _quantize(vector_col: str, steps: int) -> Column:
    return F.transform(vector_col, lambda x: F.floor(steps * x.cast("double")))


def _deduplicate_vectors(
    embeddings: DataFrame, vector_col: str, steps: int
) -> tuple[DataFrame, int]:
    """Return the materialized distinct vectors ``x`` and their dimension. Tasks deduplicate before the shuffle."""
    quantized = embeddings.filter(_is_finite_vector(vector_col)).select(
        _quantize(vector_col, steps).alias("x")
    )
    profiled = ProfiledTable(
        quantized.distinct(),
        totals={"least": F.min(F.size("x")), "most": F.max(F.size("x"))},
    )
    dim = profiled.totals["most"] or 1
    if dim > MAX_MATRIX_ORDER:
        raise ValueError(
            f"a vector has {dim} entries, but at most {MAX_MATRIX_ORDER} can be whitened"
        )
    if profiled.totals["least"] == profiled.totals["most"]:
        return profiled.rows, dim
    return (
        materialize(
            profiled.rows.selectExpr(
                f"x || array_repeat(0L, {dim} - size(x)) AS x"
            ).distinct()
        ),
        dim,
    )


def _as_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    values, offsets = flatten_lists(vectors)
    indices = offsets[:-1, None] + np.arange(dim)
    return np.append(values, 0)[np.where(indices < offsets[1:, None], indices, -1)]


def _iter_matrix_blocks(
    batches: Iterator[pa.RecordBatch], dim: int
) -> Iterator[np.ndarray]:
    return (
        _as_matrix(batch["x"], dim)
        for batch in slice_batches(batches, ELEMENTS_PER_BLOCK // dim)
    )


def _compute_gram_matrix(distinct_vectors: DataFrame, dim: int) -> np.ndarray:
    """Compute the exact sum of the outer products of (1, x), as Python integers."""
    upper_indices = np.triu_indices(dim + 1)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _iter_matrix_blocks(batches, dim):
            limbs = list(enumerate(_split_into_limbs(np.insert(block, 0, 1, axis=1))))
            for (left_index, left), (right_index, right) in product(limbs, limbs):
                sums = (left.T @ right)[upper_indices].astype(np.int64)
                limb = np.full_like(sums, left_index + right_index)
                yield pa.record_batch(
                    {"cell": np.arange(len(sums)), "limb": limb, "sum": sums}
                )

    partial_sums = distinct_vectors.mapInArrow(
        compute_partial_sums, "cell long, limb long, sum long"
    )
    totals = (
        partial_sums.groupBy("cell", "limb")
        .agg(F.sum(F.col("sum").cast("decimal(38, 0)")))
        .toArrow()
    )
    upper_values = np.zeros(len(upper_indices[0]), object)
    gram = np.zeros((dim + 1, dim + 1), object)
    for cell, limb, total in zip(*totals.to_pydict().values()):
        upper_values[cell] += int(total) << (LIMB_BITS * limb)
    gram[upper_indices] = gram.T[upper_indices] = upper_values
    return gram


def _split_into_limbs(values: np.ndarray) -> Iterator[np.ndarray]:
    """Yield base-2^LIMB_BITS limbs, least significant first. The last limb, usually the only one, is signed."""
    while values.max() >= 1 << LIMB_BITS or values.min() < -(1 << LIMB_BITS):
        values, limb = np.divmod(values, 1 << LIMB_BITS)
        yield limb.astype(float)
    yield values.astype(float)


def _compute_whitening_error(
    model: WhiteningModel, distinct_vectors: DataFrame
) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity matrix.

    Whitened vectors are centred on their exact mean, so their mean outer product equals their covariance.
    """
    num_components = len(model.variances)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for whitened in map(
            model.whitened, _iter_matrix_blocks(batches, len(model.sums))
        ):
            yield pa.record_batch(
                {
                    "cell": np.arange(num_components * num_components),
                    "sum": (whitened.T @ whitened).ravel(),
                }
            )

    totals = (
        distinct_vectors.mapInArrow(compute_partial_sums, "cell long, sum double")
        .groupBy("cell")
        .agg(F.sum("sum").alias("sum"))
    )
    return totals.agg(
        F.expr(f"max(abs(sum / {model.n} - int(cell % {num_components + 1} = 0)))")
    ).first()[0]
