"""Tests that every query expressible in SQL matches its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from eventpanel.jobs.drift import announcement_drift_job
from eventpanel.jobs.drift_sql import ANNOUNCEMENT_DRIFT_SQL
from eventpanel.jobs.event_sample import event_sample_job, split_adjusted_event_sample
from eventpanel.jobs.event_sample_sql import EVENT_SAMPLE_SQL, SPLIT_ADJUSTED_SAMPLE_SQL
from eventpanel.jobs.window_sensitivity import window_sensitivity_job
from eventpanel.jobs.window_sensitivity_sql import WINDOW_RESPONSES_SQL
from eventpanel.plans import (
    bayes,
    bayes_sql,
    draws,
    draws_sql,
    earnings,
    earnings_sql,
    events,
    events_sql,
    least_squares,
    least_squares_sql,
    links,
    links_sql,
    prices,
    prices_sql,
    quarters,
    quarters_sql,
    streams,
    streams_sql,
)
from eventpanel.runtime import MAX_GROUP_ROWS_KEY
from tests.support import assert_same_rows, run_sql

REFERENCE_SQL_BY_QUERY = {
    links.link_scored: links_sql.LINK_SCORED_SQL,
    links.link_spans_pruned: links_sql.LINK_SPANS_PRUNED_SQL,
    links.build_link_table: links_sql.LINK_TABLE_SQL,
    links.reused_tickers: links_sql.REUSED_TICKERS_SQL,
    links.ambiguous_link_days: links_sql.AMBIGUOUS_LINK_DAYS_SQL,
    prices.patch_delisting: prices_sql.PATCH_DELISTING_SQL,
    prices.screen_min_price: prices_sql.SCREEN_MIN_PRICE_SQL,
    prices.rolling_compound_return: prices_sql.ROLLING_COMPOUND_RETURN_SQL,
    prices.build_daily_panel: prices_sql.DAILY_PANEL_SQL,
    prices.abnormal_returns: prices_sql.ABNORMAL_RETURNS_SQL,
    prices.return_histogram: prices_sql.RETURN_HISTOGRAM_SQL,
    earnings.source_null_profile: earnings_sql.SOURCE_NULL_PROFILE_SQL,
    earnings.match_filings: earnings_sql.MATCHED_FILINGS_SQL,
    earnings.build_actuals: earnings_sql.DATED_ACTUALS_SQL,
    earnings.resolve_announcements: earnings_sql.RESOLVED_ANNOUNCEMENTS_SQL,
    earnings.last_day_forecasts: earnings_sql.LAST_DAY_FORECASTS_SQL,
    earnings.latest_forecasts: earnings_sql.LATEST_FORECASTS_SQL,
    earnings.forecast_consensus: earnings_sql.FORECAST_CONSENSUS_SQL,
    earnings.standing_consensus: earnings_sql.STANDING_CONSENSUS_SQL,
    earnings.fresh_forecasts: earnings_sql.FRESH_FORECASTS_SQL,
    earnings.build_surprises: earnings_sql.SURPRISES_SQL,
    earnings.split_adjusted_surprises: earnings_sql.SPLIT_ADJUSTED_SURPRISES_SQL,
    earnings.forecast_error_summary: earnings_sql.FORECAST_ERROR_SUMMARY_SQL,
    earnings.filing_event_returns: earnings_sql.FILING_EVENT_RETURNS_SQL,
    earnings.sample_attrition: earnings_sql.SAMPLE_ATTRITION_SQL,
    events.prepare_model_input: events_sql.MODEL_INPUT_SQL,
    events.head_events: events_sql.HEAD_EVENTS_SQL,
    events.describe_sample: events_sql.SAMPLE_DESCRIPTIVES_SQL,
    events.firm_moments: events_sql.FIRM_MOMENTS_SQL,
    events.series_length_distribution: events_sql.SERIES_LENGTHS_SQL,
    events.rank_surprises: events_sql.SURPRISE_RANKS_SQL,
    events.trim_quantiles: events_sql.TRIM_QUANTILES_SQL,
    events.nest_firm_histories: events_sql.FIRM_HISTORIES_SQL,
    events.page_firm_histories: events_sql.FIRM_HISTORY_PAGES_SQL,
    events.unnest_firm_histories: events_sql.NUMBERED_EVENTS_SQL,
    least_squares.ols_pooled: least_squares_sql.POOLED_COEFFICIENTS_SQL,
    least_squares.ols_by_firm: least_squares_sql.FIRM_COEFFICIENTS_SQL,
    least_squares.ols_by_year: least_squares_sql.YEARLY_SLOPES_SQL,
    least_squares.ols_fitted_values: least_squares_sql.FITTED_VALUES_SQL,
    least_squares.slope_t_tests: least_squares_sql.SLOPE_TESTS_SQL,
    least_squares.clustered_response_tests: least_squares_sql.CLUSTERED_TESTS_SQL,
    least_squares.bad_news_by_firm: least_squares_sql.BAD_NEWS_COEFFICIENTS_SQL,
    least_squares.cv_bad_news: least_squares_sql.BAD_NEWS_PREDICTIONS_SQL,
    least_squares.sampling_variation: least_squares_sql.SAMPLING_VARIATION_SQL,
    least_squares.coefficients_wide: least_squares_sql.LABELLED_COEFFICIENTS_SQL,
    least_squares.likelihood_profile: least_squares_sql.LIKELIHOOD_PROFILE_SQL,
    least_squares.apply_by_group: least_squares_sql.INFLUENCE_SQL,
    least_squares.apply_by_cogroup: least_squares_sql.HOLDOUT_ERRORS_SQL,
    least_squares.event_influence: least_squares_sql.INFLUENCE_SQL,
    least_squares.holdout_errors: least_squares_sql.HOLDOUT_ERRORS_SQL,
    least_squares.walk_forward_by_group: least_squares_sql.WALK_FORWARD_SQL,
    least_squares.walk_forward_lines: least_squares_sql.WALK_FORWARD_SQL,
    least_squares.cv_ols: least_squares_sql.OUT_OF_FOLD_PREDICTIONS_SQL,
    least_squares.cv_metrics_by_fold: least_squares_sql.FOLD_METRICS_SQL,
    bayes.firm_effects_known_population: bayes_sql.KNOWN_POPULATION_EFFECTS_SQL,
    draws.select_slope_draws: draws_sql.SLOPE_DRAWS_SQL,
    draws.draws_wide: draws_sql.WIDE_DRAWS_SQL,
    draws.summarise_draws: draws_sql.DRAW_SUMMARIES_SQL,
    draws.credible_intervals: draws_sql.CREDIBLE_INTERVALS_SQL,
    draws.prior_densities: draws_sql.PRIOR_DENSITIES_SQL,
    draws.ar1_year_effects: draws_sql.YEAR_EFFECTS_SQL,
    draws.noncentred_firm_effects: draws_sql.NONCENTRED_FIRM_EFFECTS_SQL,
    draws.posterior_predict: draws_sql.POSTERIOR_PREDICTIONS_SQL,
    streams.stream_consensus: streams_sql.STREAMED_CONSENSUS_SQL,
    streams.stream_abnormal_returns: streams_sql.STREAMED_ABNORMAL_RETURNS_SQL,
    streams.stream_firm_ols: streams_sql.STREAMED_FIRM_LINES_SQL,
    streams.stream_chain_monitor: streams_sql.CHAIN_BLOCKS_SQL,
    quarters.fama_macbeth_response: quarters_sql.MEAN_QUARTERLY_LINE_SQL,
    quarters.surprise_portfolios: quarters_sql.SURPRISE_PORTFOLIOS_SQL,
    announcement_drift_job: ANNOUNCEMENT_DRIFT_SQL,
    event_sample_job: EVENT_SAMPLE_SQL,
    split_adjusted_event_sample: SPLIT_ADJUSTED_SAMPLE_SQL,
    window_sensitivity_job: WINDOW_RESPONSES_SQL,
}

# Queries that use a different code path when a group is too large for one task.
SIZE_AWARE = [
    links.link_scored,
    links.link_spans_pruned,
    links.build_link_table,
    prices.rolling_compound_return,
    earnings.forecast_consensus,
    earnings.fresh_forecasts,
    earnings.split_adjusted_surprises,
    earnings.filing_event_returns,
    events.page_firm_histories,
    least_squares.apply_by_group,
    least_squares.apply_by_cogroup,
    quarters.surprise_portfolios,
    draws.draws_wide,
    draws.summarise_draws,
    draws.credible_intervals,
    draws.posterior_predict,
    event_sample_job,
]

# Queries that accumulate little rounding error, so they match within 1e-9 relative (1e-12 absolute near zero).
HIGH_PRECISION_QUERIES = [
    prices.abnormal_returns,
    earnings.forecast_consensus,
    earnings.build_surprises,
    earnings.split_adjusted_surprises,
    earnings.forecast_error_summary,
    earnings.filing_event_returns,
    events.prepare_model_input,
    events.firm_moments,
    draws.summarise_draws,
    draws.credible_intervals,
    draws.ar1_year_effects,
    draws.noncentred_firm_effects,
    draws.posterior_predict,
    streams.stream_consensus,
    streams.stream_abnormal_returns,
    event_sample_job,
    split_adjusted_event_sample,
]

CASES = [
    *[("given", query) for query in REFERENCE_SQL_BY_QUERY],
    *[("awkward", query) for query in REFERENCE_SQL_BY_QUERY],
    *[("oversized", query) for query in SIZE_AWARE],
    *[
        ("empty", query)
        for query in REFERENCE_SQL_BY_QUERY
        if query is not events.prepare_model_input
    ],
]


@pytest.fixture(scope="module")
def folders(medium_dir, awkward_dir, empty_dir):
    return {
        "given": medium_dir,
        "awkward": awkward_dir,
        "oversized": awkward_dir,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a future per selected case. Queries run concurrently because one small query leaves most cores idle."""

    def run_query(tables, query):
        session = spark.newSession()
        if tables == "oversized":
            session.conf.set(MAX_GROUP_ROWS_KEY, "7")
        return query(session, folders[tables]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["tables"], case["query"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("tables", "query"), CASES, ids=lambda param: getattr(param, "__name__", param)
)
def test_query_matches_reference_sql(results, folders, tables, query):
    expected = run_sql(folders[tables], REFERENCE_SQL_BY_QUERY[query])
    assert expected.num_rows or tables == "empty"
    tolerances = (
        {"relative": 1e-9, "absolute": 1e-12} if query in HIGH_PRECISION_QUERIES else {}
    )
    assert_same_rows(results[tables, query].result(), expected, **tolerances)
