"""Compute the leading eigenpairs of an integer scatter matrix from its exact characteristic polynomial.

The matrix must be symmetric and positive semidefinite, and may hold Python integers of any size. Two Spark jobs do the
O(n^3) work. In the first, each task reduces the matrix to Hessenberg form modulo a batch of primes, and the resulting
characteristic polynomials are combined with the Chinese remainder theorem (Cohen, 1993, algorithm 2.2.9). In the
second, each task isolates one root and computes its eigenvector. The rank is exact, so no zero tolerance is needed.
"""

import math
from collections.abc import Callable, Iterator
from decimal import Decimal, localcontext
from fractions import Fraction
from functools import reduce
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Row, SparkSession

# Primes are chosen just below this limit, so a sum of MAX_MATRIX_ORDER products of two residues fits in 63 bits.
PRIME_LIMIT = 1 << 26
MAX_MATRIX_ORDER = 2_048
RESIDUES_PER_TASK = 1 << 19

# Root precision in bits. Each step of inverse iteration then gains about as many bits of accuracy.
ROOT_BITS = 128
INVERSE_ITERATIONS = 3


class IsolatedRoot(NamedTuple):
    """A root's upper bound, accurate to ``ROOT_BITS`` bits, and the number of larger roots, counting multiplicity."""

    value: Fraction
    greater: int


def leading_eigenpairs(
    spark: SparkSession, matrix: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``count`` positive eigenvalues in descending order, and their orthonormal eigenvectors as rows.

    Both are accurate to double precision, even if the eigenvalues differ widely in magnitude. Each eigenvector's
    largest-magnitude entry is positive. For a repeated eigenvalue the basis is arbitrary but deterministic.
    """
    polynomial = characteristic_polynomial(spark, matrix)

    def compute_eigenpair(index: int) -> dict:
        root = isolate_root(polynomial, index)
        return {
            "value": float(root.value),
            "vector": null_space(matrix, root.value, index - root.greater + 1)[-1],
        }

    rank = count_roots_above(polynomial, Fraction(0))
    pairs = _run_as_tasks(
        spark, min(count, rank), compute_eigenpair, "value double, vector array<double>"
    )
    vectors = np.array([pair.vector for pair in pairs]).reshape(len(pairs), len(matrix))
    return np.array([pair.value for pair in pairs]), vectors


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Return the exact coefficients of det(t I - matrix), highest power first."""
    order = len(matrix)
    if not 0 < order <= MAX_MATRIX_ORDER:
        raise ValueError(f"the matrix must have 1 to {MAX_MATRIX_ORDER} rows")
    # The absolute coefficients sum to the product of all (1 + eigenvalue), which is largest for equal eigenvalues.
    bound = (2 + matrix.trace() // order) ** order
    primes = _largest_primes(
        (2 * bound).bit_length() // (PRIME_LIMIT.bit_length() - 2) + 1
    )
    batches = np.array_split(
        primes, min(math.ceil(len(primes) * order**2 / RESIDUES_PER_TASK), len(primes))
    )

    def compute_residues(index: int) -> dict:
        return {
            "polynomials": _hessenberg_polynomials(
                _reduce_to_hessenberg(matrix, batches[index]), batches[index]
            ).tolist()
        }

    results = _run_as_tasks(
        spark, len(batches), compute_residues, "polynomials array<array<long>>"
    )
    coefficients, modulus = np.zeros(order + 1, object), 1
    for prime, residues in zip(
        primes.tolist(),
        (poly for row in results for poly in row.polynomials),
        strict=True,
    ):
        coefficients += modulus * (
            (residues - coefficients % prime) * pow(modulus, -1, prime) % prime
        )
        modulus *= prime
    return [value - modulus if 2 * value > modulus else value for value in coefficients]


def count_roots_above(polynomial: list[int], point: Fraction) -> int:
    """Count the roots greater than ``point``. All roots are real, so Descartes' rule of signs is exact."""
    shifted = _scale_roots(polynomial, point)
    for end in range(len(shifted), 1, -1):
        shifted[:end] = accumulate(
            shifted[:end], lambda acc, coeff: acc * point.numerator + coeff
        )
    return sum(
        left != right
        for left, right in pairwise(coeff > 0 for coeff in shifted if coeff)
    )


def isolate_root(polynomial: list[int], index: int) -> IsolatedRoot:
    """Isolate the positive root at zero-based ``index`` in descending order, by bisection in exact arithmetic."""
    low = Fraction(0)
    high = Fraction(1 << polynomial[1].bit_length())
    above_low = count_roots_above(polynomial, low)
    above_high = 0
    if index >= above_low:
        raise ValueError(f"the polynomial has only {above_low} positive roots")
    while (high - low) * 2**ROOT_BITS > high:
        mid = (low + high) / 2
        if above_low - above_high > 1:
            above_mid = count_roots_above(polynomial, mid)
        else:
            # Once the interval holds a single root, the polynomial's sign determines which half contains it.
            value = reduce(
                lambda acc, coeff: acc * mid.numerator + coeff,
                _scale_roots(polynomial, mid),
            )
            above_mid = above_high + (value * (-1) ** above_high < 0)
        if above_mid > index:
            low, above_low = mid, above_mid
        else:
            high, above_high = mid, above_mid
    return IsolatedRoot(high, above_high)


def null_space(matrix: np.ndarray, root: Fraction, count: int) -> np.ndarray:
    """Return ``count`` orthonormal null vectors of ``matrix - root I``, using high-precision inverse iteration."""
    precision = ROOT_BITS // 2 + len(str(matrix.trace() // root))
    # Shift slightly above the root to keep the system nonsingular.
    shift = root * (1 + Fraction(1, 2**ROOT_BITS))
    initial_vectors = (
        np.random.default_rng(0)
        .integers(-(2**31), 2**31, (count, len(matrix)))
        .astype(object)
    )
    basis = []
    with localcontext(prec=precision):
        solve = _make_lu_solver(
            matrix
            - np.identity(len(matrix), object)
            * (Decimal(shift.numerator) / shift.denominator)
        )
        for vector in initial_vectors:
            for _ in range(INVERSE_ITERATIONS):
                vector = solve(vector)
                for basis_vector in basis:
                    vector -= basis_vector * (basis_vector @ vector)
                vector /= (vector @ vector).sqrt()
            basis.append(vector)
    vectors = np.array(basis, float)
    return vectors * np.sign(
        np.take_along_axis(
            vectors, np.abs(vectors).argmax(axis=1, keepdims=True), axis=1
        )
    )


def _run_as_tasks(
    spark: SparkSession, count: int, work: Callable[[int], dict], schema: str
) -> list[Row]:
    """Run ``work(0)`` to ``work(count - 1)`` as separate Spark tasks and collect the rows in order."""

    def run_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [{"id": index, **work(index)} for index in batch["id"].to_pylist()]
            )

    return sorted(
        spark.range(count, numPartitions=max(count, 1))
        .mapInArrow(run_partition, f"id long, {schema}")
        .collect()
    )


def _largest_primes(count: int) -> np.ndarray:
    """Return the ``count`` largest primes below ``PRIME_LIMIT``.

    About one in 18 numbers in this range is prime, so sieving 40 candidates per prime is sufficient.
    """
    start = PRIME_LIMIT - 40 * count - 1_000
    is_prime = np.ones(PRIME_LIMIT - start, bool)
    for factor in range(2, math.isqrt(PRIME_LIMIT) + 1):
        is_prime[-start % factor :: factor] = False
    return start + np.flatnonzero(is_prime)[-count:]


def _reduce_to_hessenberg(matrix: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Return an upper Hessenberg matrix similar to ``matrix`` modulo each prime."""
    prime_idx = np.arange(len(primes))
    moduli = primes[:, None, None]
    forms = np.array([matrix % prime for prime in primes.tolist()], np.int64)
    for row in range(1, len(matrix) - 1):
        column, below = row - 1, slice(row + 1, None)
        pivot = row + (forms[:, row:, column] != 0).argmax(axis=1)
        for view in (forms, forms.mT):
            view[prime_idx, row], view[prime_idx, pivot] = (
                view[prime_idx, pivot],
                view[prime_idx, row],
            )
        inverses = list(
            map(
                pow,
                forms[:, row, column].tolist(),
                (primes - 2).tolist(),
                primes.tolist(),
            )
        )
        factors = forms[:, below, [column]] * np.array(inverses)[:, None, None] % moduli
        forms[:, below, column:] = (
            forms[:, below, column:] - factors * forms[:, [row], column:]
        ) % moduli
        forms[:, :, [row]] = (
            forms[:, :, [row]] + forms[:, :, below] @ factors
        ) % moduli
    return forms


def _hessenberg_polynomials(forms: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Return the characteristic polynomial of each Hessenberg form, modulo its prime.

    Each is built from the polynomials of the leading principal submatrices by expanding along the last column.
    """
    order, moduli = forms.shape[1], primes[:, None]
    leading_polys = np.zeros((len(primes), order + 1, order + 1), np.int64)
    leading_polys[:, 0, -1] = 1
    subdiagonal_products = np.ones((len(primes), order), np.int64)
    for size in range(order):
        subdiagonal_products[:, :size] = (
            subdiagonal_products[:, :size] * forms[:, size, [size - 1]] % moduli
        )
        weights = (forms[:, :, size] * subdiagonal_products % moduli)[:, : size + 1]
        times_t = np.roll(leading_polys[:, size], -1, axis=1)
        leading_polys[:, size + 1] = (
            times_t - np.vecmat(weights, leading_polys[:, : size + 1])
        ) % moduli
    return leading_polys[:, order]


def _scale_roots(polynomial: list[int], point: Fraction) -> list[int]:
    """Scale the polynomial's roots by the denominator of ``point``, so that ``point`` maps to an integer."""
    return [coeff * point.denominator**index for index, coeff in enumerate(polynomial)]


def _make_lu_solver(lu: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """LU-factorize a Decimal matrix in place with partial pivoting, and return a solver for any right-hand side."""
    size, permutation = len(lu), np.arange(len(lu))
    for step in range(size):
        pivot = step + np.abs(lu[step:, step]).argmax()
        rest = slice(step + 1, None)
        lu[[step, pivot]], permutation[[step, pivot]] = (
            lu[[pivot, step]],
            permutation[[pivot, step]],
        )
        lu[rest, step] /= lu[step, step]
        lu[rest, rest] -= np.outer(lu[rest, step], lu[step, rest])

    def solve(rhs: np.ndarray) -> np.ndarray:
        solution = rhs[permutation]
        for step in range(size):
            solution[step + 1 :] -= lu[step + 1 :, step] * solution[step]
        for step in reversed(range(size)):
            solution[step] /= lu[step, step]
            solution[:step] -= lu[:step, step] * solution[step]
        return solution

    return solve
