"""Earnings response by industry and year, including the incremental response to negative surprises.

Every job accepts a ``model`` that overrides :func:`industry_year_model`. Its grouping keys and terms may use any
column of the event sample, plus ``industry`` and ``ea_year``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpanel.draws.prediction import PREDICTION_COLUMNS
from eventpanel.functions.calendar import STUDY_PERIOD, Period
from eventpanel.jobs.draws import CHAINS, ITERATIONS, write_chains
from eventpanel.jobs.output import create_output_version, write_table
from eventpanel.models.many_terms import (
    fit_term_model,
    fit_term_model_per_fold,
    predict_from_stored,
)
from eventpanel.models.priors import MultilevelPrior
from eventpanel.models.term_prior_check import summarise_term_prior
from eventpanel.models.terms import Term, TermModel
from eventpanel.operators.cleaning import demean, round_numeric
from eventpanel.operators.multiple_ols import cross_validate_regressions
from eventpanel.operators.range_join import join_valid_at
from eventpanel.operators.skew import join_group_aggregates
from eventpanel.operators.validation import NUM_FOLDS, compute_regression_metrics
from eventpanel.response.events import (
    FIRM,
    RETURN,
    SURPRISE,
    YEAR,
    response_predictors,
    add_announcement_year,
)
from eventpanel.response.out_of_sample import (
    SCORE_DIGITS,
    TARGET_COLUMN,
    score_paired_predictions,
)
from eventpanel.runtime import materialize, new_scratch_path
from eventpanel.sample import EventStudy
from eventpanel.sources.csv import read_csv
from eventpanel.sources.parquet import validate_table_schemas
from eventpanel.sources.schemas import VENDOR_SCHEMAS
from eventpanel.sources.store import VersionedStore

MODEL_NAME = "multilevel_terms"
EVENT_COLUMNS = [FIRM, "permno", "fpend_date", "ea_date", SURPRISE, "industry", YEAR]
HELD_OUT_SCHEMA = (
    "ticker STRING NOT NULL, permno BIGINT, fpend_date DATE, ea_date DATE, earn_surp DOUBLE, industry INT, ea_year INT,"
    f" fold INT, n_train BIGINT, ret_dm DOUBLE, {', '.join(f'{name} DOUBLE' for name in PREDICTION_COLUMNS)}"
)


def industry_year_model(prior: MultilevelPrior = MultilevelPrior()) -> TermModel:
    """Build a model with an intercept, a surprise slope and an extra negative-surprise slope per industry-year."""
    slopes = {
        name: Term(column, prior.mu2_sd, prior.tau2_mean)
        for name, column in response_predictors().items()
    }
    terms = {"intercept": Term(F.lit(1.0), prior.mu1_sd, prior.tau1_mean), **slopes}
    return TermModel(
        ["industry", YEAR], terms, RETURN, prior.sigma_mean, prior.lkj_shape
    )


def with_industry_year(events: DataFrame, listings: DataFrame) -> DataFrame:
    """Add the announcement year and the two-digit ``industry`` of the security's lowest SIC code on the price date."""
    join_keys = ["permno", "two_days_bef_ea"]
    sic_codes = (
        listings.select("permno", "namedt", "nameendt", "siccd").dropna().distinct()
    )
    valid_codes = join_valid_at(
        events.select(*join_keys).distinct(),
        sic_codes,
        ["permno"],
        join_keys[1],
        [("namedt", "nameendt")],
    )
    industries = valid_codes.groupBy(*join_keys).agg(
        F.expr("int(floor(min(siccd) / 100)) AS industry")
    )
    return materialize(
        add_announcement_year(join_group_aggregates(events, industries, join_keys))
    )


def industry_year_response_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    period: Period = STUDY_PERIOD,
    model: TermModel | None = None,
) -> DataFrame:
    """Build the event sample and fit a multilevel model with several terms, grouped by industry-year."""
    fit = fit_term_model(
        _sample(_load_study(spark, data_dir, period)), model or industry_year_model()
    ).checked()
    with create_output_version(spark, output) as version:
        write_table(fit.population_summary(), version, "population")
        return write_table(fit.group_effects(), version, "group_coefficients")


def industry_year_scoring_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    period: Period = STUDY_PERIOD,
    model: TermModel | None = None,
    refit: bool = True,
) -> DataFrame:
    """Fit the industry-year model, save it with its draws, and predict every announcement's return from the saved fit.

    All surprises are scored, including those that were trimmed or have no return. ``refit=False`` reuses the fit that
    an earlier run saved in ``output``. The saved version is a valid input directory for any query on draws.
    """
    study = _load_study(spark, data_dir, period)
    model = model or industry_year_model()
    output = output or new_scratch_path(spark, "output")
    model_store = VersionedStore(spark, f"{output}/model")
    if refit:
        fit = fit_term_model(_sample(study), model).checked()
        fit_metadata = {
            "fit_id": F.lit(1).cast("long"),
            "model": F.lit(MODEL_NAME),
            FIRM: F.lit(None).cast("string"),
        }
        with model_store.writing() as version:
            write_chains(
                fit.store(version, CHAINS * ITERATIONS).withColumns(fit_metadata),
                ITERATIONS,
                version,
            )
    announcements = with_industry_year(study.surprises(), study.source("listings"))
    predictions = predict_from_stored(model_store.current(), model, announcements)
    with create_output_version(spark, f"{output}/predictions") as version:
        return write_table(
            predictions.select(*EVENT_COLUMNS, "n_train", *PREDICTION_COLUMNS),
            version,
            "predictions",
        )


def industry_year_cv_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    period: Period = STUDY_PERIOD,
    model: TermModel | None = None,
    fold: Column | None = None,
    refit: bool = True,
) -> DataFrame:
    """Cross-validate the industry-year model: write its out-of-fold predictions, score them and return them.

    ``fold`` defaults to the security id plus the announcement's epoch day, modulo 10, so duplicate events share a fold.
    ``refit=False`` rescores and returns the last committed predictions.
    """
    output = output or new_scratch_path(spark, "output")
    prediction_store = VersionedStore(spark, f"{output}/predictions")
    if refit:
        events_with_folds = _with_fold(
            _sample(_load_study(spark, data_dir, period)), fold
        )
        fit = fit_term_model_per_fold(
            events_with_folds, model or industry_year_model(), "fold"
        ).checked()
        predictions = fit.predict(
            demean(events_with_folds, {RETURN: TARGET_COLUMN}), "fold"
        )
        held_out = predictions.select(
            *EVENT_COLUMNS, "fold", "n_train", TARGET_COLUMN, *PREDICTION_COLUMNS
        )
        with prediction_store.writing() as version:
            write_table(held_out, version, "predictions")
            write_table(
                fit.diagnostics().withColumnRenamed("fit", "fold"),
                version,
                "convergence",
            )
    stored_predictions = read_csv(
        spark, prediction_store.current().path("predictions"), HELD_OUT_SCHEMA
    )
    with create_output_version(spark, f"{output}/scores") as version:
        write_table(
            round_numeric(
                compute_regression_metrics(
                    stored_predictions, TARGET_COLUMN, "posterior_mean"
                ),
                SCORE_DIGITS,
            ),
            version,
            "scores",
        )
    return stored_predictions


def industry_year_comparison_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    period: Period = STUDY_PERIOD,
    model: TermModel | None = None,
    fold: Column | None = None,
) -> DataFrame:
    """Compare the industry-year model out of sample with per-group OLS on the same terms.

    Uses the same folds as :func:`industry_year_cv_job`, and trains and scores both models on the same returns. Writes
    all predictions. Returns the multilevel model's scores on all events, and both models' scores on the events whose
    group also appears in another fold.
    """
    events_with_folds = _with_fold(_sample(_load_study(spark, data_dir, period)), fold)
    model = model or industry_year_model()
    fit = fit_term_model_per_fold(events_with_folds, model, "fold").checked()
    ols_predictions = cross_validate_regressions(
        events_with_folds,
        model.by,
        model.columns,
        model.y,
        "fold",
        list(fit.posteriors),
        "ols_pred",
    )
    paired_predictions = fit.predict(
        materialize(ols_predictions.drop("n_train")), "fold"
    )
    with create_output_version(spark, output) as version:
        held_out = paired_predictions.select(
            *EVENT_COLUMNS, "fold", "n_train", model.y, "ols_pred", *PREDICTION_COLUMNS
        )
        return write_table(
            score_paired_predictions(
                write_table(held_out, version, "predictions"), model.y
            ),
            version,
            "scores",
        )


def industry_year_prior_check_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    period: Period = STUDY_PERIOD,
    model: TermModel | None = None,
) -> DataFrame:
    """Summarise the correlations, coefficients and returns implied by the industry-year model's priors."""
    summary = summarise_term_prior(
        _sample(_load_study(spark, data_dir, period)), model or industry_year_model()
    )
    with create_output_version(spark, output) as version:
        return write_table(summary, version, "prior_check")


def _load_study(spark: SparkSession, data_dir: str, period: Period) -> EventStudy:
    validate_table_schemas(spark, data_dir, *VENDOR_SCHEMAS)
    return EventStudy.from_folder(spark, data_dir, period)


def _sample(study: EventStudy) -> DataFrame:
    return with_industry_year(study.trimmed_events, study.source("listings"))


def _with_fold(sample: DataFrame, fold: Column | None) -> DataFrame:
    fold = (
        F.pmod(F.col("permno") % NUM_FOLDS + F.unix_date("ea_date"), F.lit(NUM_FOLDS))
        if fold is None
        else fold
    )
    return sample.withColumn("fold", fold.cast("int"))
