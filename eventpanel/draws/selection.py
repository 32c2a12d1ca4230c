"""Filter draws by sampling phase, variable name and index, and pivot them to wide format."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventpanel.functions.numeric import finite_or_null, is_finite
from eventpanel.functions.text import extract_full_match
from eventpanel.operators.ranking import add_row_numbers
from eventpanel.operators.reshape import to_wide
from eventpanel.runtime import materialize

VARIABLE_KEYS = ["fit_id", "variable"]
JOINT_DRAW_KEYS = ["fit_id", "chain", "iteration"]

# Samplers list the log density among the parameters under this name.
LOG_DENSITY = "lp__"

# Patterns for an index in a variable name: any digits that fit an INT, or a positive integer without leading zeros.
INDEX_PATTERN = "[0-9]{1,9}"
POSITIVE_INDEX_PATTERN = "[1-9][0-9]{0,8}"


def drop_warmup(draws: DataFrame) -> DataFrame:
    """Drop warm-up draws and replace non-finite values with null."""
    return draws.filter(~F.col("warmup")).withColumn("value", finite_or_null("value"))


def filter_valid_draws(draws: DataFrame) -> DataFrame:
    """Keep only finite, post-warm-up draws."""
    return draws.filter(~F.col("warmup") & is_finite("value"))


def filter_parameter_draws(draws: DataFrame) -> DataFrame:
    """Exclude the sampler's log density from the draws."""
    return draws.filter(F.col("variable") != LOG_DENSITY)


def select_indexed(
    draws: DataFrame, template: str, name: str, index: str = POSITIVE_INDEX_PATTERN
) -> DataFrame:
    """Select the draws whose variable name fully matches ``template``, such as ``b[*,2]``.

    The index matched by ``*`` is added as the integer column ``name``.
    """
    prefix, suffix = template.split("*")
    digits = extract_full_match(
        "variable", f"{re.escape(prefix)}({index}){re.escape(suffix)}"
    )
    # The prefix filter is redundant with the regex, but it can be pushed down to the scan.
    return draws.filter(
        F.col("variable").startswith(prefix) & digits.isNotNull()
    ).withColumn(name, digits.cast("int"))


def select_early_traces(draws: DataFrame, before: int) -> DataFrame:
    """Return each chain's trace for iterations below ``before``, including warm-up, to show how it converged."""
    return draws.filter(F.col("iteration") < before).select(
        *VARIABLE_KEYS, "chain", "iteration", "value"
    )


def pivot_joint_draws(draws: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Pivot to one row per joint draw and one column per listed variable, numbering ``draw`` from 1 within each fit."""
    wide = materialize(to_wide(draws, JOINT_DRAW_KEYS, "variable", "value", columns))
    numbered = add_row_numbers(wide, ["fit_id"], ["chain", "iteration"], "draw")
    return numbered.select(*JOINT_DRAW_KEYS, "draw", *columns.values())
