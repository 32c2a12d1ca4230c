"""Per-group computations for the multi-term model: likelihood contributions, coefficients and predictions.

The K-row triangular factor of a group's cross-product matrix is a sufficient statistic, so it replaces the raw rows.
All functions are vectorised over groups and population draws.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventpanel.models.batches import (
    to_column_vectors,
    compute_columns,
    rows_per_batch,
    slice_batches,
    split_batches_by_key,
)
from eventpanel.models.mixtures import mixture_summary
from eventpanel.models.panel import QuadraticForms, packed_length, unpack_forms
from eventpanel.models.randomness import keyed_normals
from eventpanel.models.sums import sum_over_tasks
from eventpanel.models.terms import TermPopulation, centring_matrix
from eventpanel.operators.comoments import COMOMENT_COLUMNS
from eventpanel.operators.skew import fan_out, salted_join, compute_salts
from eventpanel.runtime import get_shuffle_partitions

# Key columns of the groups table. The remaining columns hold each group's co-moments.
FIT, GROUP = "_fit", "_group"
GROUPS_PER_BATCH = 64


class _ConditionalPosterior(NamedTuple):
    """The normal posterior of a group's standardised coefficients given a draw. The last two axes are (group, draw)."""

    loadings: np.ndarray
    mean: np.ndarray
    covariance: np.ndarray


def sum_quadratic_forms(
    groups_df: DataFrame,
    roots: Mapping[int, np.ndarray],
    centres: Mapping[int, np.ndarray],
) -> dict[int, QuadraticForms]:
    """Sum the quadratic forms of (terms, y) over all groups, per fit and candidate in ``roots``, in one Spark job."""
    num_terms = len(next(iter(centres.values())))
    upper = np.triu_indices(num_terms + 1)
    form_length = packed_length(num_terms + 1)
    covariances = {
        fit: (root @ root.mT).reshape(len(root), -1).T.copy()
        for fit, root in roots.items()
    }

    def compute_batch_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple[int], np.ndarray]]:
        for batch in slice_batches(
            split_batches_by_key(batches, FIT), GROUPS_PER_BATCH
        ):
            fit = batch[FIT][0].as_py()
            factors = _compute_triangular_factors(batch, centres[fit])
            augmented = factors[:, :num_terms]
            design = factors[:, :num_terms, :num_terms]
            to_systems = np.einsum("gik,gjl->ijgkl", design, design).reshape(
                -1, num_terms * num_terms
            )
            to_forms = np.einsum("gik,gjl->klijg", augmented, augmented)[upper].reshape(
                form_length - 1, -1
            )
            sums, chunk_size = np.zeros(
                (form_length, covariances[fit].shape[1])
            ), rows_per_batch(len(to_systems))
            for chunk in (
                slice(start, start + chunk_size)
                for start in range(0, sums.shape[1], chunk_size)
            ):
                inverses, log_dets = _inverse_and_logdet(
                    (to_systems @ covariances[fit][:, chunk]).reshape(
                        num_terms, num_terms, -1
                    )
                )
                sums[0, chunk] = log_dets.reshape(batch.num_rows, -1).sum(axis=0)
                sums[1:, chunk] = to_forms @ inverses.reshape(len(to_systems), -1)
            sums[-1] += np.sum(factors[:, num_terms, num_terms] ** 2)
            yield (fit,), sums.T.ravel()

    filtered_df = groups_df.filter(F.col(FIT).isin(*roots)).drop(GROUP)
    num_tasks = get_shuffle_partitions(groups_df.sparkSession)
    sums = sum_over_tasks(
        filtered_df,
        compute_batch_sums,
        num_tasks,
        form_length * sum(map(len, roots.values())),
    )
    return {
        fit: unpack_forms(sums[(fit,)], np.zeros((num_terms + 1, num_terms + 1)))
        for fit in roots
    }


def summarise_predictions(
    groups_df: DataFrame,
    populations: Mapping[int, TermPopulation],
    df: DataFrame,
    keys: tuple[Column, Column],
    terms: Column,
    levels: Mapping[str, float],
) -> DataFrame:
    """Add the posterior summary of ``b . terms`` and the training row count ``n_train``. ``keys`` is (fit, group).

    The draws are shipped in the task closure and the rows are shuffled once, avoiding a cross join of rows and draws.
    """
    join_keys = [FIT, GROUP]
    summary_cols = ["posterior_mean", "posterior_sd", *levels]
    keyed_df = df.select(
        *map(Column.alias, keys, join_keys),
        terms.alias("terms"),
        F.struct("*").alias("row"),
    )
    salts = compute_salts(keyed_df, join_keys)
    joined_df = salted_join(
        fan_out(keyed_df, *join_keys) if salts is None else keyed_df,
        groups_df,
        join_keys,
        salts,
        "left",
    )
    summary_df = summarise_linear_combinations(
        joined_df.fillna(0, "n"), populations, ["row", "n"], levels
    )
    return summary_df.select("row.*", F.col("n").alias("n_train"), *summary_cols)


def summarise_linear_combinations(
    df: DataFrame,
    populations: Mapping[int, TermPopulation],
    keep_cols: list[str],
    levels: Mapping[str, float],
) -> DataFrame:
    """Summarise ``b . terms`` per row from its group's co-moments, falling back to the population if there are none."""

    def summarise_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
        population = populations[batch[FIT][0].as_py()]
        _, first_idx, group_idx = np.unique(
            batch["key"].to_numpy(), return_index=True, return_inverse=True
        )
        posterior = _compute_conditional_posterior(batch.take(first_idx), population)
        terms = (
            _lists_to_matrix(batch["terms"], len(population.centres))
            @ centring_matrix(population.centres).T
        )
        loadings = np.einsum("ri,dij->jrd", terms, population.roots, optimize=True)
        mean = terms @ population.means.T + np.einsum(
            "ird,ird->rd", loadings, posterior.mean[:, group_idx]
        )
        variance = np.einsum(
            "ird,ijrd,jrd->rd",
            loadings,
            posterior.covariance[:, :, group_idx],
            loadings,
        )
        return mixture_summary(mean, variance * population.sigma**2, levels.values())

    sorted_df = df.withColumn("key", F.xxhash64(F.to_json(GROUP))).sortWithinPartitions(
        FIT, "key"
    )
    sorted_df = sorted_df.select(
        *dict.fromkeys([*keep_cols, FIT, "key", "terms", *COMOMENT_COLUMNS])
    )
    values_per_row = max(population.means.size for population in populations.values())
    return compute_columns(
        sorted_df,
        keep_cols,
        ["posterior_mean", "posterior_sd", *levels],
        summarise_batch,
        values_per_row,
        split=FIT,
    )


def draw_coefficients(
    groups_df: DataFrame, population: TermPopulation, index_col: str, seed: int
) -> DataFrame:
    """Return one row per group (``index_col``) and 1-based ``term``, with its coefficient draws in array ``drawn``."""
    num_draws, num_terms = population.means.shape

    def draw_batch(batch: pa.RecordBatch) -> np.ndarray:
        posterior = _compute_conditional_posterior(batch, population)
        normals = keyed_normals(
            seed, batch[index_col].to_numpy(), 2 * num_terms * num_draws
        ).reshape(-1, 2, num_terms, num_draws)
        prior_noise, data_noise = normals.transpose(1, 2, 0, 3)
        # This noise has the precision as its covariance, so multiplying it by the covariance gives N(0, covariance).
        noise = prior_noise + np.einsum("ijgd,igd->jgd", posterior.loadings, data_noise)
        standardised = posterior.mean + population.sigma * np.einsum(
            "ijgd,jgd->igd", posterior.covariance, noise
        )
        centred = population.means.T[:, None] + np.einsum(
            "dij,jgd->igd", population.roots, standardised
        )
        return np.tensordot(centring_matrix(population.centres).T, centred, 1)

    term_cols = [f"term{i}" for i in range(1, num_terms + 1)]
    wide_df = compute_columns(
        groups_df.select(index_col, *COMOMENT_COLUMNS),
        [index_col],
        term_cols,
        draw_batch,
        num_draws * num_terms,
        arrays=True,
    )
    long_df = wide_df.select(
        index_col, F.posexplode(F.array(*term_cols)).alias("place", "drawn")
    )
    return long_df.select(index_col, (F.col("place") + 1).alias("term"), "drawn")


def _lists_to_matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """Convert lists of length ``width`` to a matrix, filling null lists with zeros."""
    matrix = np.zeros((len(lists), width))
    matrix[lists.is_valid().to_numpy(zero_copy_only=False)] = (
        lists.flatten().to_numpy().reshape(-1, width)
    )
    return matrix


def _compute_triangular_factors(
    batch: pa.RecordBatch, centres: np.ndarray
) -> np.ndarray:
    """Return each group's upper triangular factor of the cross-product matrix of its centred terms and y."""
    width, (n,) = len(centres) + 1, to_column_vectors(batch, "n")
    scatter = np.empty((batch.num_rows, width, width))
    upper = np.triu_indices(width)
    scatter[:, *upper] = scatter.mT[:, *upper] = _lists_to_matrix(
        batch["scatter"], len(upper[0])
    )
    norms = np.sqrt(np.diagonal(scatter, axis1=1, axis2=2))[:, None, :]
    norm_products = norms.mT * norms
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.divide(
            scatter, norm_products, out=np.zeros_like(scatter), where=norm_products > 0
        )
    )
    scatter_root = (
        np.sqrt(np.maximum(eigenvalues, 0))[:, :, None] * eigenvectors.mT * norms
    )
    stacked = np.concatenate(
        [(np.sqrt(n) * _lists_to_matrix(batch["means"], width))[:, None], scatter_root],
        axis=1,
    )
    return np.linalg.qr(stacked @ centring_matrix(np.append(centres, 0.0)).T, mode="r")


def _compute_conditional_posterior(
    batch: pa.RecordBatch, population: TermPopulation
) -> _ConditionalPosterior:
    factors = _compute_triangular_factors(batch, population.centres)[:, :-1].transpose(
        1, 0, 2
    )
    design, y = factors[:, :, :-1], factors[:, :, -1:]
    loadings = design[:, None] @ np.ascontiguousarray(population.roots.T)
    covariance, _ = _inverse_and_logdet(
        np.einsum("ijgd,ikgd->jkgd", loadings, loadings)
    )
    score = np.einsum("ijgd,igd->jgd", loadings, y - design @ population.means.T)
    return _ConditionalPosterior(
        loadings, np.einsum("ijgd,jgd->igd", covariance, score), covariance
    )


def _inverse_and_logdet(matrices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the inverse and log determinant of I + A for each positive semidefinite A along the first two axes.

    Uses the sweep operator (Goodnight, 1979), which works in place and elementwise and so suits many small matrices.
    """
    log_determinants = 0.0
    for k in range(len(matrices)):
        pivot = 1 + np.maximum(matrices[k, k], 0)
        scaled_row = matrices[k] / pivot
        for i in range(len(matrices)):
            if i != k:
                matrices[i] -= matrices[k] * scaled_row[i]
        matrices[k] = matrices[:, k] = scaled_row
        matrices[k, k] = -1 / pivot
        log_determinants = log_determinants + np.log(pivot)
    return np.negative(matrices, out=matrices), log_determinants
