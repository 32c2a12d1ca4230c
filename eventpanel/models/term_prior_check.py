"""Prior predictive check for the multi-term model, using the groups and rows of the input table."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventpanel.functions.conditions import all_of
from eventpanel.functions.numeric import is_finite
from eventpanel.models.batches import rows_per_batch, slice_batches
from eventpanel.models.panel import NoValidRowsError
from eventpanel.models.prior_predictive import (
    HISTOGRAM_SCHEMA,
    PRIOR_DRAWS,
    summarise_histogram,
    build_histogram,
)
from eventpanel.models.randomness import SEED, keyed_normals
from eventpanel.models.terms import TermModel, TermPopulation
from eventpanel.operators.measured import ProfiledTable
from eventpanel.operators.reshape import union_with_source_label, union_tables
from eventpanel.operators.skew import deduplicate_with_counts, fan_out, repeat_rows
from eventpanel.runtime import create_local_df


def summarise_term_prior(
    df: DataFrame, model: TermModel, draws: int = PRIOR_DRAWS, seed: int = SEED
) -> DataFrame:
    """Summarise the ``n`` values of each ``variable`` across independent draws from the priors.

    Each draw contains the population's 'mu_b[k]', 'tau[k]', 'Omega[k,l]' and 'sigma', each group's 'b[k]', and an
    outcome 'y_pred', shifted by the mean of y, for each row with finite terms and y. Random numbers are keyed by a
    row's contents and its index among duplicates, so the result does not depend on row order or partitioning.
    Each task emits only a fine-grained histogram of its draws.
    """
    population = model.prior.draw(draws, seed)
    num_terms = len(model.terms)
    valid_df = df.filter(
        all_of([is_finite(column) for column in (*model.columns, model.y)])
    )
    input_df = valid_df.select(
        F.xxhash64(F.to_json(model.group)), F.array(*model.columns), model.y
    )
    mean_expr = F.expr("sum(y * copies) / sum(copies)")
    deduped = ProfiledTable(
        deduplicate_with_counts(input_df.toDF("group", "terms", "y")),
        totals={"mean_y": mean_expr},
    )
    if not deduped.count:
        raise NoValidRowsError(
            "the prior check needs at least one row with all variables"
        )
    mean_y = deduped.totals["mean_y"]
    batch_size = rows_per_batch(draws * num_terms)

    def build_coefficient_histogram(term: int) -> DataFrame:
        def bin_coefficients(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield build_histogram(
                _sample_coefficients(population, seed, batch)[:, term]
                for batch in slice_batches(batches, batch_size)
            )

        return fan_out(deduped.rows.select("group").distinct(), "group").mapInArrow(
            bin_coefficients, HISTOGRAM_SCHEMA
        )

    def sample_outcomes(batch: pa.RecordBatch) -> np.ndarray:
        terms = batch["terms"].flatten().to_numpy().reshape(-1, num_terms)
        noise = population.sigma * keyed_normals(seed, batch["row"].to_numpy(), draws)
        return np.vecmat(terms, _sample_coefficients(population, seed, batch)) + noise

    def bin_outcomes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield build_histogram(
            map(sample_outcomes, slice_batches(batches, batch_size)), mean_y
        )

    keyed_df = repeat_rows(deduped.rows, "copy").select(
        "group", "terms", F.xxhash64("*").alias("row")
    )
    histograms = {
        f"b[{term + 1}]": build_coefficient_histogram(term) for term in range(num_terms)
    }
    histograms["y_pred"] = keyed_df.mapInArrow(bin_outcomes, HISTOGRAM_SCHEMA)
    param_rows = [
        {"var": name, "drawn": values}
        for name, values in population.named(correlations=True).items()
    ]
    params_df = create_local_df(df.sparkSession, param_rows).selectExpr(
        "var", "explode(drawn) AS value", "1L AS weight"
    )
    return summarise_histogram(
        union_tables(params_df, union_with_source_label(histograms, "var"))
    ).withColumnRenamed("var", "variable")


def _sample_coefficients(
    population: TermPopulation, seed: int, batch: pa.RecordBatch
) -> np.ndarray:
    """Sample the coefficients of each row's ``group``, returning an array of shape (rows, terms, draws)."""
    draws, num_terms = population.means.shape
    normals = keyed_normals(seed, batch["group"].to_numpy(), num_terms * draws).reshape(
        -1, num_terms, draws
    )
    return population.means.T + population.sigma * np.einsum(
        "dij,rjd->rid", population.roots, normals
    )
