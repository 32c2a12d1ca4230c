"""Persist a fitted trend model and forecast later periods without refitting."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpanel.models.batches import list_array
from eventpanel.models.effects import FittedGroups, summarise_predictions
from eventpanel.models.multilevel import MultilevelFit
from eventpanel.models.panel import DEFAULT_FIT_ID
from eventpanel.models.population import Population
from eventpanel.models.shrinkage import VarianceComponents
from eventpanel.sources.store import Version


def save_trend_fit(fit: MultilevelFit, version: Version) -> None:
    """Save the state needed for prediction: a fixed number of population draws and the per-group moments."""
    population = fit.population_draws()
    draws = {
        **population.spread._asdict(),
        "rho": population.rho,
        "sig_t": population.sig_t,
    }
    table = pa.table(
        {
            "draw": np.arange(population.size),
            **draws,
            "coefficients": list_array(population.coefficients),
        }
    )
    fit.spark.createDataFrame(table).write.parquet(version.path("population.parquet"))
    fit.panel.groups.write.parquet(version.path("groups.parquet"))


def forecast(
    spark: SparkSession,
    version: Version,
    df: DataFrame,
    group_col: str,
    x: str,
    period_col: str,
) -> DataFrame:
    """Summarise the posterior of ``b0 + (b_t + b1) x`` for each row using a saved fit, excluding observation noise.

    ``b_t`` is extrapolated by its AR(1) process from the last fitted period; rows in earlier periods raise an error.
    ``n_train`` is the group's training row count. Unseen groups fall back to the population distribution.
    """
    draws = (
        spark.read.parquet(version.path("population.parquet")).toArrow().sort_by("draw")
    )
    population = Population(
        VarianceComponents(
            *[draws[name].to_numpy() for name in VarianceComponents._fields]
        ),
        np.stack(draws["coefficients"].to_numpy()),
        draws["rho"].to_numpy(),
        draws["sig_t"].to_numpy(),
    )
    groups = spark.read.parquet(version.path("groups.parquet"))
    periods = sorted(
        row[0] for row in groups.select(F.explode("cells.period")).distinct().collect()
    )
    early_period_error = F.raise_error(
        f"the stored fit reaches to period {periods[-1]} and cannot forecast an earlier one"
    )
    horizon = F.when(
        F.col(period_col) >= periods[-1], F.col(period_col) - periods[-1]
    ).otherwise(early_period_error)
    scoring_df = df.withColumns({"fit": F.lit(DEFAULT_FIT_ID), "ahead": horizon})
    fitted = FittedGroups(groups, group_col, np.array(periods))
    return summarise_predictions(
        fitted, {DEFAULT_FIT_ID: population}, scoring_df, x
    ).drop("fit", "ahead")
