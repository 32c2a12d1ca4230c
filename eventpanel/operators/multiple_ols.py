"""Least squares with any number of predictors, pooled or per group, as arithmetic on aggregated co-moments.

The normal equations are solved by the sweep operator (Goodnight, 1979), with one projection for each predictor. So a
group of any size costs one row per task, and all groups are fitted in generated code.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventpanel.functions.columns import ColumnLike
from eventpanel.functions.numeric import finite_or_null, linear_predictor
from eventpanel.operators.comoments import compute_comoments, leave_fold_out_comoments
from eventpanel.operators.ols import EXACT_FIT_TOLERANCE, add_t_test
from eventpanel.operators.skew import join_group_aggregates

# Rounding alone can give a constant column a variance of up to this share of its squared mean.
ROUNDING_TOLERANCE = 1e-26


def fit_multiple_regressions(
    df: DataFrame, by: Sequence[str], predictors: Sequence[ColumnLike], y: ColumnLike
) -> DataFrame:
    """Regress ``y`` on an intercept and ``predictors`` in each group; see :func:`regressions_from_comoments`.

    Only rows in which all of them are finite count. With no ``by`` there is one fit to all rows.
    """
    return fit_regressions_from_comoments(
        compute_comoments(df, by, [*predictors, y]).filter("n > 0"), len(predictors)
    )


def fit_regressions_from_comoments(moments: DataFrame, predictors: int) -> DataFrame:
    """Add the arrays ``coefficients`` and ``std_errors``, intercept first, the residual squares ``rss`` and ``df``.

    The outcome is the last of the co-moments' columns. No group is dropped. A predictor that is constant in a group,
    or that those before it fit exactly, is left out there and has nulls. Standard errors are also null without degrees
    of freedom and for an exact fit.
    """
    outcome = predictors + 1
    terms = range(predictors + 1)
    fitted = [f"{_matrix_entry_name(term, term)} < 0" for term in terms]
    pairs = list(combinations_with_replacement(range(outcome + 1), 2))
    # Centred co-moments are what sweeping the intercept leaves.
    first_row = ["try_divide(-1D, n)", *[f"means[{index}]" for index in range(outcome)]]
    start = dict(
        zip(
            pairs,
            first_row
            + [f"scatter[{index}]" for index in range(len(pairs) - len(first_row))],
        )
    )

    def unexplained(column: int) -> str:
        noise = f"{EXACT_FIT_TOLERANCE}D * {start[column, column]} + {ROUNDING_TOLERANCE}D * n * pow({start[0, column]}, 2)"
        return f"{_matrix_entry_name(column, column)} > {noise}"

    def where_fitted(values: list[str]) -> str:
        return f"array({', '.join(f'IF({one}, {value}, NULL)' for one, value in zip(fitted, values))})"

    swept = moments.withColumns(
        {_matrix_entry_name(*pair): F.expr(value) for pair, value in start.items()}
    )
    for pivot in terms[1:]:
        inverse = F.expr(
            f"IF({unexplained(pivot)}, try_divide(1D, {_matrix_entry_name(pivot, pivot)}), 0D)"
        )
        cells = {
            _matrix_entry_name(*pair): F.expr(_sweep_expr(*pair, pivot))
            for pair in pairs
        }
        swept = swept.withColumn("_inverse", inverse).withColumns(cells)
    return swept.selectExpr(
        "*",
        f"n - {' - '.join(f'int({one})' for one in fitted)} AS df",
        f"IF(df > 0, greatest({_matrix_entry_name(outcome, outcome)}, 0), 0) AS rss",
        f"IF({unexplained(outcome)}, try_divide(rss, df), NULL) AS _variance",
        where_fitted([_matrix_entry_name(term, outcome) for term in terms])
        + " AS coefficients",
        where_fitted(
            [f"sqrt(-{_matrix_entry_name(term, term)} * _variance)" for term in terms]
        )
        + " AS std_errors",
    ).drop("_inverse", "_variance", *[_matrix_entry_name(*pair) for pair in pairs])


def build_term_table(
    fits: DataFrame, by: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """One row per fit and ``term``, tested against 0: 'intercept', and the predictors under their ``names``."""
    terms = ["intercept", *names]
    rows = [
        (F.lit(term), F.get("coefficients", at), F.get("std_errors", at))
        for at, term in enumerate(terms)
    ]
    stacked = F.stack(F.lit(len(rows)), *[cell for row in rows for cell in row]).alias(
        "term", "estimate", "std_error"
    )
    tested = add_t_test(fits.select(*by, "n", "df", stacked))
    return tested.select(
        *by, "term", "n", "estimate", "std_error", "statistic", "p_value"
    )


def predict_from_fits(
    df: DataFrame,
    fits: DataFrame,
    by: Sequence[str],
    predictors: Sequence[ColumnLike],
    name: str,
) -> DataFrame:
    """Add each row's value under its group's fit to ``n_train`` rows; null without a fit or a finite predictor."""
    joined = join_group_aggregates(
        df,
        fits.select(*by, F.expr("n AS n_train"), F.expr("coefficients AS _b")),
        by,
        "left",
    )
    slopes = [F.zeroifnull(F.get("_b", at + 1)) for at in range(len(predictors))]
    value = finite_or_null(linear_predictor([F.get("_b", 0), *slopes], predictors))
    return joined.withColumn(name, value).fillna(0, "n_train").drop("_b")


def cross_validate_regressions(
    df: DataFrame,
    by: Sequence[str],
    predictors: Sequence[ColumnLike],
    y: ColumnLike,
    fold: str,
    folds: Sequence[int],
    name: str,
) -> DataFrame:
    """:func:`predict_from_fits` for the rows of each of ``folds``, from their groups' rows in all other folds."""
    cells = compute_comoments(df, [*by, fold], [*predictors, y])
    training = leave_fold_out_comoments(cells, by, fold, folds, len(predictors) + 1)
    return predict_from_fits(
        df,
        fit_regressions_from_comoments(training, len(predictors)),
        [*by, fold],
        predictors,
        name,
    )


def _matrix_entry_name(row: int, column: int) -> str:
    return f"_cell_{min(row, column)}_{max(row, column)}"


def _sweep_expr(row: int, column: int, pivot: int) -> str:
    """A cell after a sweep. With an ``_inverse`` of 0 the pivot's own cells vanish, and all others stay."""
    if row == column == pivot:
        return "-_inverse"
    if pivot in (row, column):
        return f"{_matrix_entry_name(row, column)} * _inverse"
    return f"{_matrix_entry_name(row, column)} - {_matrix_entry_name(row, pivot)} * _inverse * {_matrix_entry_name(pivot, column)}"
