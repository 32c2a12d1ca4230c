"""Queries that estimate the earnings response by least squares."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpanel.operators import grouped, multiple_ols, ols
from eventpanel.operators.cleaning import demean
from eventpanel.operators.clustered import clustered_slope_tests
from eventpanel.operators.ordered import apply_by_sorted_group
from eventpanel.operators.validation import NUM_FOLDS, compute_regression_metrics
from eventpanel.response import diagnostics, walk_forward
from eventpanel.response.events import (
    EVENT,
    FIRM,
    RETURN,
    SURPRISE,
    YEAR,
    read_events,
    response_predictors,
    filter_valid_events,
    add_announcement_year,
)
from eventpanel.response.out_of_sample import (
    TARGET_COLUMN,
    assign_folds_by_id,
    predict_ols_out_of_fold,
)
from eventpanel.response.single_firm import (
    coefficient_variation,
    firm_lines,
    labelled_coefficients,
)
from eventpanel.response.study import ResponseStudy
from eventpanel.sources.parquet import read_table

TEST_START_DATE = date(2006, 1, 1)
CLUSTER_KEYS = {
    "event": [EVENT],
    "firm": [FIRM],
    "day": ["ea_date"],
    "year": [YEAR],
    "firm_and_year": [FIRM, YEAR],
}


def ols_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the pooled intercept and earnings response coefficient on mean-centred events, with t-tests."""
    return ResponseStudy(read_events(spark, data_dir)).pooled_coefficients()


def ols_by_firm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each firm's intercept and earnings response, with t-tests. Non-estimable values are null."""
    return ResponseStudy(read_events(spark, data_dir)).firm_coefficients()


def ols_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the earnings response for each announcement year, with t-tests."""
    return ResponseStudy(read_events(spark, data_dir)).yearly_slopes()


def ols_fitted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each event's fitted value and residual from per-firm OLS fits of mean-centred returns."""
    events = demean(read_events(spark, data_dir), {RETURN: TARGET_COLUMN})
    fitted = ols.predict(
        events,
        ols.fit_ols(events, [FIRM], SURPRISE, TARGET_COLUMN),
        [FIRM],
        SURPRISE,
        "fitted",
    )
    return fitted.selectExpr(
        EVENT, FIRM, TARGET_COLUMN, "fitted", f"{TARGET_COLUMN} - fitted AS residual"
    )


def slope_t_tests(
    spark: SparkSession, data_dir: str, null_values: Sequence[float] = (0, 2)
) -> DataFrame:
    """Run one-sided and two-sided t-tests of each firm's slope against each of ``null_values``."""
    fits = ols.filter_testable_slopes(firm_lines(read_events(spark, data_dir)))
    tests = ols.add_slope_tests(
        fits.withColumn("null_value", F.explode(F.lit(list(null_values)))),
        F.col("null_value"),
    )
    p_two_sided = F.col("p_value").alias("p_two_sided")
    return tests.select(
        FIRM,
        "null_value",
        "df",
        "estimate",
        "std_error",
        "statistic",
        "p_upper",
        p_two_sided,
    )


def clustered_response_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the pooled earnings response with cluster-robust standard errors for each entry in ``CLUSTER_KEYS``."""
    return clustered_slope_tests(
        add_announcement_year(read_events(spark, data_dir)),
        SURPRISE,
        RETURN,
        CLUSTER_KEYS,
    )


def bad_news_by_firm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each firm's intercept, earnings response and incremental bad-news response, with t-tests.

    The bad-news coefficient is null if all of a firm's surprises have the same sign.
    """
    predictors = response_predictors()
    fits = multiple_ols.fit_multiple_regressions(
        read_events(spark, data_dir), [FIRM], list(predictors.values()), RETURN
    )
    return multiple_ols.build_term_table(fits, [FIRM], list(predictors))


def sampling_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the sampling variation of intercepts and slopes, treating each firm as a sample."""
    return coefficient_variation(firm_lines(read_events(spark, data_dir)))


def coefficients_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each firm's intercept and slope in wide format, with a report label such as '(0.0,-3.5)'."""
    return labelled_coefficients(read_events(spark, data_dir))


def likelihood_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each firm's log-likelihood at 1,000 slopes from -20 to 30, holding its intercept and scale fixed."""
    return ols.compute_likelihood_profile(
        firm_lines(read_events(spark, data_dir)), [FIRM]
    )


def apply_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each event's influence on its firm's OLS fit using a grouped-map pandas function."""
    events = read_events(spark, data_dir).select(EVENT, FIRM, SURPRISE, RETURN)
    return grouped.apply_by_group(
        events, [FIRM], diagnostics.influence, diagnostics.INFLUENCE_SCHEMA
    )


def event_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each event's influence on its firm's OLS fit using column expressions that scale to any group size."""
    return diagnostics.compute_influence_distributed(read_events(spark, data_dir))


def apply_by_cogroup(
    spark: SparkSession, data_dir: str, test_from: date = TEST_START_DATE
) -> DataFrame:
    """Compute per-firm holdout errors on a time-based train/test split using a cogrouped pandas function."""
    train, test = _split_train_test(spark, data_dir, test_from)
    return grouped.apply_by_cogroup(
        train, test, [FIRM], diagnostics.holdout_errors, diagnostics.HOLDOUT_SCHEMA
    )


def holdout_errors(
    spark: SparkSession, data_dir: str, test_from: date = TEST_START_DATE
) -> DataFrame:
    """Compute per-firm holdout errors on a time-based train/test split, scaling to any group size."""
    return diagnostics.compute_holdout_errors_distributed(
        *_split_train_test(spark, data_dir, test_from)
    )


def walk_forward_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each return in ``skewed_events`` from the firm's events on earlier dates, using a stateful function."""
    events = filter_valid_events(read_table(spark, data_dir, "skewed_events")).drop(
        "fpend_date"
    )
    predict_fn = walk_forward.predict_from_past
    schema = walk_forward.PREDICTION_SCHEMA
    return apply_by_sorted_group(events, [FIRM], ["ea_date", EVENT], predict_fn, schema)


def walk_forward_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each return in ``skewed_events`` from the firm's events on earlier dates.

    Long firm histories are distributed across multiple tasks.
    """
    return walk_forward.predict_walk_forward_distributed(
        filter_valid_events(read_table(spark, data_dir, "skewed_events"))
    )


def cv_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each event's mean-centred return from its firm's OLS fit on the other nine folds."""
    return predict_ols_out_of_fold(assign_folds_by_id(read_events(spark, data_dir)))


def cv_bad_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each event's return from its firm's good- and bad-news responses fitted on the other nine folds."""
    events = assign_folds_by_id(read_events(spark, data_dir))
    predictors = list(response_predictors().values())
    predictions = multiple_ols.cross_validate_regressions(
        events, [FIRM], predictors, RETURN, "fold", range(NUM_FOLDS), "ols_pred"
    )
    return predictions.select(EVENT, FIRM, "fold", "n_train", RETURN, "ols_pred")


def cv_metrics_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-fold regression metrics for the out-of-fold OLS predictions."""
    return compute_regression_metrics(
        cv_ols(spark, data_dir), TARGET_COLUMN, "ols_pred", ["fold"]
    )


def _split_train_test(
    spark: SparkSession, data_dir: str, test_from: date
) -> list[DataFrame]:
    events = read_events(spark, data_dir)
    is_train = F.col("ea_date") < test_from
    return [
        events.where(condition).select(FIRM, SURPRISE, RETURN)
        for condition in (is_train, ~is_train)
    ]
