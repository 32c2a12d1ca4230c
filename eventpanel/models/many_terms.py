"""Fit, persist and score the multilevel model with arbitrary terms and grouping columns.

:mod:`~eventpanel.models.terms` defines the model. A single aggregation reduces the rows to per-group co-moments,
:mod:`~eventpanel.models.term_posterior` estimates the population parameters in a few passes over them, and
:mod:`~eventpanel.models.term_groups` computes posterior summaries per group and row.
"""

from collections.abc import Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventpanel.functions.conditions import all_of
from eventpanel.functions.numeric import is_finite
from eventpanel.models import term_groups
from eventpanel.models.batches import list_array
from eventpanel.models.effects import EFFECT_LEVELS, EFFECT_STATISTICS
from eventpanel.models.multilevel import (
    MIXTURE_DRAWS,
    POPULATION_DRAWS,
    build_convergence_table,
    summarise_draws,
    log_convergence,
    require_convergence,
)
from eventpanel.models.panel import DEFAULT_FIT_ID, NoValidRowsError
from eventpanel.models.randomness import SEED
from eventpanel.models.term_groups import FIT, GROUP
from eventpanel.models.term_posterior import fit_posteriors
from eventpanel.models.terms import TermModel, TermPopulation
from eventpanel.operators.comoments import (
    COMOMENT_COLUMNS,
    compute_comoments,
    leave_fold_out_comoments,
)
from eventpanel.operators.measured import ProfiledTable
from eventpanel.operators.ranking import add_row_numbers
from eventpanel.operators.reshape import union_tables
from eventpanel.operators.skew import fan_out
from eventpanel.runtime import checkpoint, create_local_df
from eventpanel.sources.parquet import write_parquet
from eventpanel.sources.store import Version

PREDICTION_LEVELS = {"posterior_median": 0.5, **EFFECT_LEVELS}
MAX_FOLDS = 100


class ManyTermFit:
    """A fitted multilevel model. Create one with :func:`fit_term_model` or :func:`fit_term_model_per_fold`."""

    def __init__(self, groups: DataFrame, model: TermModel, seed: int = SEED) -> None:
        self.spark = groups.sparkSession
        self.model = model
        self.seed = seed
        self.groups = checkpoint(fan_out(groups, GROUP).sortWithinPartitions(FIT))
        self.posteriors = fit_posteriors(self.groups, model.prior)
        if not self.posteriors:
            raise NoValidRowsError(
                "the multilevel model needs at least one row with all variables"
            )
        for fit_id, posterior in self.posteriors.items():
            log_convergence(
                f"fit {fit_id} with {len(model.terms)} terms", posterior.sample
            )

    def checked(self) -> "ManyTermFit":
        """Return this fit, raising an error if it did not converge."""
        require_convergence(
            *[posterior.sample for posterior in self.posteriors.values()]
        )
        return self

    def diagnostics(self) -> DataFrame:
        """Return the convergence status and diagnostics for each ``fit``."""
        return build_convergence_table(
            self.spark,
            {fit_id: posterior.sample for fit_id, posterior in self.posteriors.items()},
        )

    def population_summary(self) -> DataFrame:
        """Summarise the posteriors of each term's ``mean`` and ``scale``, pairwise ``correlation``, and ``sigma``."""
        population = self.posteriors[self._single_fit()].draw(
            POPULATION_DRAWS, self.seed
        )
        (means, scales, factors), term_names = population.as_given(), list(
            self.model.terms
        )
        draws = {f"mean[{name}]": values for name, values in zip(term_names, means.T)}
        draws |= {
            f"scale[{name}]": values for name, values in zip(term_names, scales.T)
        }
        for row, column in zip(*np.tril_indices(len(term_names), -1)):
            draws[f"correlation[{term_names[column]},{term_names[row]}]"] = np.vecdot(
                factors[:, row], factors[:, column]
            )
        draws["sigma"] = population.sigma
        return create_local_df(
            self.spark,
            [
                {"variable": name, **summarise_draws(values)}
                for name, values in draws.items()
            ],
        )

    def group_effects(self) -> DataFrame:
        """Summarise the coefficient posteriors, with one row per group and ``term``."""
        unit_vectors = zip(self.model.terms, np.eye(len(self.model.terms)).tolist())
        term_structs = F.array(
            *[
                F.struct(F.lit(name).alias("term"), F.lit(vector).alias("terms"))
                for name, vector in unit_vectors
            ]
        )
        exploded = self.groups.filter(F.col(FIT) == self._single_fit()).select(
            "*", F.inline(term_structs)
        )
        summary = term_groups.summarise_linear_combinations(
            exploded, self._populations, [GROUP, "term", "n"], EFFECT_LEVELS
        )
        return summary.select(f"{GROUP}.*", "term", "n", *EFFECT_STATISTICS)

    def predict(self, df: DataFrame, fit_col: str | None = None) -> DataFrame:
        """Summarise the posterior of ``b . terms`` for each row with finite terms, excluding observation noise.

        If there are several fits, ``fit_col`` selects the one that scores each row. ``n_train`` is the group's
        training row count in that fit. Unseen groups fall back to the population distribution.
        """
        fit_id = F.col(fit_col) if fit_col else F.lit(self._single_fit())
        return _predict(self.groups, self._populations, self.model, df, fit_id)

    def store(self, version: Version, num_draws: int = MIXTURE_DRAWS) -> DataFrame:
        """Save the fit for :func:`predict_from_stored` and return the corresponding ``num_draws`` joint draws.

        ``groups.parquet`` assigns each ``group`` a one-based index ``j``, ordered by the grouping columns. The result
        has one row per zero-based ``draw`` and ``variable``, covering the population parameters and ``b[j,k]`` for
        group j and term k.
        """
        population = self.posteriors[self._single_fit()].draw(num_draws, self.seed)
        fields = population._replace(
            centres=np.tile(population.centres, (num_draws, 1))
        )._asdict()
        columns = {
            name: list_array(values.reshape(num_draws, -1))
            for name, values in fields.items()
        }
        table = pa.table(
            {
                "draw": np.arange(num_draws),
                "terms": [list(self.model.terms)] * num_draws,
                **columns,
            }
        )
        self.spark.createDataFrame(table).write.parquet(
            version.path("population.parquet")
        )
        indexed_groups = add_row_numbers(
            self.groups.select(F.col(GROUP).alias("group"), *COMOMENT_COLUMNS),
            [],
            ["group"],
            "j",
        )
        indexed_groups = write_parquet(indexed_groups, version.path("groups.parquet"))

        group_draws = term_groups.draw_coefficients(
            fan_out(indexed_groups, "j"), population, "j", self.seed
        )
        population_draws = [
            {"variable": name, "drawn": values}
            for name, values in population.named().items()
        ]
        named_group_draws = group_draws.select(
            F.format_string("b[%d,%d]", "j", "term").alias("variable"), "drawn"
        )
        all_draws = union_tables(
            named_group_draws, create_local_df(self.spark, population_draws)
        )
        return all_draws.select(
            "variable", F.posexplode_outer("drawn").alias("draw", "value")
        )

    @cached_property
    def _populations(self) -> dict[int, TermPopulation]:
        return {
            fit_id: posterior.draw(MIXTURE_DRAWS, self.seed)
            for fit_id, posterior in self.posteriors.items()
        }

    def _single_fit(self) -> int:
        if len(self.posteriors) != 1:
            raise ValueError(
                "fits to several folds can only predict, given the column that holds the fold"
            )
        return next(iter(self.posteriors))


def fit_term_model(df: DataFrame, model: TermModel, seed: int = SEED) -> ManyTermFit:
    """Fit the model to the rows whose outcome and terms are all finite, raising an error if there are none."""
    groups = compute_comoments(
        df.withColumn(GROUP, model.group), [GROUP], [*model.columns, model.y]
    )
    return ManyTermFit(groups.withColumn(FIT, F.lit(DEFAULT_FIT_ID)), model, seed)


def fit_term_model_per_fold(
    df: DataFrame, model: TermModel, fold_col: str, seed: int = SEED
) -> ManyTermFit:
    """Fit one model per value of the integer column ``fold_col``, holding out that fold. All fits run together.

    The input is scanned once. Rows with a null fold are never held out. At least two non-empty folds are required.
    """
    keyed = df.withColumns({GROUP: model.group, FIT: F.col(fold_col).cast("int")})
    distinct_folds = F.slice(F.sort_array(F.collect_set(FIT)), 1, MAX_FOLDS + 1)
    fold_comoments = ProfiledTable(
        compute_comoments(keyed, [GROUP, FIT], [*model.columns, model.y]),
        totals={"folds": distinct_folds},
    )
    folds = fold_comoments.totals["folds"]
    if len(folds) < 2:
        raise NoValidRowsError(
            f"cross-validation needs at least two folds with usable rows, not {len(folds)}"
        )
    if len(folds) > MAX_FOLDS:
        raise ValueError(
            f"every fold is a fit of its own, so there may be at most {MAX_FOLDS}"
        )
    return ManyTermFit(
        leave_fold_out_comoments(
            fold_comoments.rows, [GROUP], FIT, folds, len(model.terms) + 1
        ),
        model,
        seed,
    )


def predict_from_stored(version: Version, model: TermModel, df: DataFrame) -> DataFrame:
    """Like :meth:`ManyTermFit.predict`, using a fit saved by :meth:`ManyTermFit.store` in this or an earlier run."""
    spark = df.sparkSession
    num_terms = len(model.terms)
    draws = (
        spark.read.parquet(version.path("population.parquet")).toArrow().sort_by("draw")
    )
    groups = spark.read.parquet(version.path("groups.parquet"))
    terms = draws["terms"][0].as_py()
    group_cols = groups.schema["group"].dataType.names
    if (terms, group_cols) != (list(model.terms), list(model.by)):
        raise ValueError(
            f"the stored fit has the terms {terms} and the group columns {group_cols}"
        )
    centres, means, roots, sigma = (
        np.stack(draws[name].to_numpy()) for name in TermPopulation._fields
    )
    population = TermPopulation(
        centres[0], means, roots.reshape(-1, num_terms, num_terms), sigma[:, 0]
    )
    keyed = groups.select(
        F.lit(DEFAULT_FIT_ID).alias(FIT), F.col("group").alias(GROUP), *COMOMENT_COLUMNS
    )
    return _predict(
        keyed, {DEFAULT_FIT_ID: population}, model, df, F.lit(DEFAULT_FIT_ID)
    )


def _predict(
    groups: DataFrame,
    populations: Mapping[int, TermPopulation],
    model: TermModel,
    df: DataFrame,
    fit_id: Column,
) -> DataFrame:
    valid_df = df.filter(
        all_of([fit_id.isin(*populations), *map(is_finite, model.columns)])
    )
    join_keys = (fit_id.cast("int"), model.group)
    terms = F.array(*model.columns)
    return term_groups.summarise_predictions(
        groups, populations, valid_df, join_keys, terms, PREDICTION_LEVELS
    )
