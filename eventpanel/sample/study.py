"""Pipeline orchestration from the vendor tables to the event sample."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpanel.functions.calendar import STUDY_PERIOD, Period
from eventpanel.functions.numeric import scaled_surprise
from eventpanel.operators.measured import ProfiledTable
from eventpanel.operators.skew import COPIES_PER_CHUNK, repeat_rows
from eventpanel.operators.summaries import null_profile_from_totals, missing_count_exprs
from eventpanel.runtime import (
    locked_cached_property,
    run_concurrently,
    get_max_group_rows,
    materialize,
)
from eventpanel.sample import actuals, events, forecasts, links, prices
from eventpanel.sources.bucketed import read_bucketed, write_bucketed
from eventpanel.sources.parquet import read_table


class EventStudy:
    """Pipeline that lazily builds the event sample and its intermediate tables.

    ``source`` loads a vendor table by name from files, a database or any other backend. Tables shared by several
    steps are profiled as they are materialized, so downstream steps can detect hot keys without an extra job.
    Tables prefixed with ``counted_`` are weighted: duplicates are stored once, with their count in ``copies``.
    If ``split_adjust`` is set, the consensus uses split-adjusted forecasts.
    """

    def __init__(
        self,
        source: Callable[[str], DataFrame],
        period: Period = STUDY_PERIOD,
        split_adjust: bool = False,
    ) -> None:
        self.source = source
        self.period = period
        self.split_adjust = split_adjust

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        period: Period = STUDY_PERIOD,
        split_adjust: bool = False,
    ) -> "EventStudy":
        """Create a study from the Parquet tables in ``folder``."""
        return cls(partial(read_table, spark, folder), period, split_adjust)

    @locked_cached_property
    def scored_links(self) -> DataFrame:
        """Scored ticker-security pairs matched on CUSIP."""
        return links.score_links(
            self.source("forecast_ids"), self.source("security_names")
        )

    @locked_cached_property
    def link_spans(self) -> DataFrame:
        """One validity span per ticker and security."""
        return links.prune_links(self._merged_links)

    @locked_cached_property
    def link_table(self) -> DataFrame:
        """The mapping between companies, securities and tickers."""
        has_hot_keys = self._merged_links.may_be_crowded("permno")
        return links.link_companies(
            self.source("company_links"), self.link_spans, has_hot_keys
        )

    @locked_cached_property
    def panel_spans(self) -> DataFrame:
        """Date ranges in which each linked security that passes the price screen was a listed common share."""
        return self._panel_spans.rows

    @locked_cached_property
    def counted_panel(self) -> DataFrame:
        """The screened daily panel. It is large and cheap to recompute, so only :meth:`store_panel` persists it."""
        tables = map(self.source, ("daily", "delist", "market_index"))
        return prices.counted_panel(*tables, self.panel_spans, self.period)

    @locked_cached_property
    def matched_filings(self) -> DataFrame:
        """Filings matched to their forecast tickers."""
        return actuals.match_filings_to_tickers(
            self.source("filings"), self._links, self.period
        )

    @locked_cached_property
    def dated_actuals(self) -> DataFrame:
        """Reported earnings with their announcement dates."""
        return self._dated_actuals.rows

    @locked_cached_property
    def counted_announcements(self) -> DataFrame:
        """Reported earnings matched to their securities."""
        return materialize(
            actuals.counted_announcements(self.dated_actuals, self._links)
        )

    @locked_cached_property
    def latest_forecasts(self) -> DataFrame:
        """Each broker's latest forecast per quarter, for all tickers."""
        return materialize(
            forecasts.get_latest_by_broker(self.source("forecasts"), self.period)
        )

    @locked_cached_property
    def counted_pairs(self) -> DataFrame:
        """Announcements joined to their fresh forecasts."""
        return self._pairs.rows

    @locked_cached_property
    def consensus(self) -> DataFrame:
        """The median fresh forecast per announcement, for quarters that still meet minimum coverage."""
        pairs = self._adjusted_pairs if self.split_adjust else self.counted_pairs
        spread = not self._pairs.fits_task(*forecasts.QUARTER_KEYS)
        medians = (
            materialize(events.compute_event_consensus(pairs))
            if spread
            else events.compute_event_consensus(pairs, spread=False)
        )
        return materialize(
            forecasts.filter_min_fresh_coverage(
                medians, "num_forecasts", "_pairs", spread
            ).drop("_pairs")
        )

    @locked_cached_property
    def event_days(self) -> DataFrame:
        """Prices and window returns for the announcements. This is the only shuffle of the daily table."""
        return events.event_days(
            *self._together(
                lambda: self.counted_announcements, lambda: self.counted_panel
            )
        )

    @locked_cached_property
    def counted_surprises(self) -> DataFrame:
        """Price-scaled earnings surprises."""
        return self._surprises.rows

    @locked_cached_property
    def untrimmed_events(self) -> DataFrame:
        """Surprises with their abnormal returns, repeats spelled out."""
        return self._untrimmed.rows

    @locked_cached_property
    def trimmed_events(self) -> DataFrame:
        """Events with outliers removed."""
        return events.trim_outlier_events(
            self.untrimmed_events, spread=not self._untrimmed.fits_task()
        )

    def sample(self) -> DataFrame:
        """Return the final event sample: trimmed events with firm IDs."""
        return events.assign_firm_ids(
            self.trimmed_events, spread=not self._untrimmed.fits_task()
        )

    def surprises(self) -> DataFrame:
        """Return price-scaled earnings surprises, with duplicates expanded."""
        return self._repeat_days(self.counted_surprises)

    def missing_in_actuals(self) -> DataFrame:
        """Profile the missing values in each column of :attr:`dated_actuals`."""
        return null_profile_from_totals(self._dated_actuals)

    def forecast_errors(self) -> DataFrame:
        """Six-number summaries of the forecast errors, per year and overall."""
        spread = self._surprises.totals["rows"] > get_max_group_rows(
            self.counted_surprises.sparkSession
        )
        return events.forecast_errors(self.surprises(), spread)

    def store_panel(self, path: str) -> None:
        """Write :attr:`counted_panel` bucketed by security. Later steps read it from ``path`` without a shuffle."""
        write_bucketed(self.counted_panel, path, ["permno"], ["date"])
        self.counted_panel = self._panel_by_security = read_bucketed(
            self.counted_panel.sparkSession, path
        )

    def fresh_forecasts(self) -> DataFrame:
        """Return fresh announcement-forecast pairs for quarters meeting minimum coverage, with duplicates expanded."""
        return repeat_rows(
            forecasts.filter_min_fresh_coverage(self.counted_pairs, "copies")
        )

    def daily_panel(self) -> DataFrame:
        """Return the screened daily panel, with one row for each listing that covers a day."""
        return self._repeat_days(self.counted_panel)

    def abnormal_returns(self) -> DataFrame:
        """Compute the abnormal return over the window ending at each row of the daily panel."""
        return self._repeat_days(
            prices.compute_weighted_window_returns(self._panel_by_security).drop(
                "price"
            )
        )

    def split_comparison(self) -> DataFrame:
        """Return each surprise alongside its split-adjusted equivalent."""
        surprises, adjusted_consensus = self._together(
            lambda: self.counted_surprises,
            lambda: events.compute_event_consensus(
                self._adjusted_pairs, {"num_adjusted": F.col("adjusted")}
            ),
        )
        adjusted_consensus = adjusted_consensus.drop("num_forecasts").withColumnRenamed(
            "median_fcast_eps", "adj_median_fcast_eps"
        )
        adjusted_surprise = scaled_surprise(
            "actual_eps", "adj_median_fcast_eps", "price"
        ).alias("adj_earn_surp")
        joined = surprises.join(adjusted_consensus, actuals.ANNOUNCEMENT_COLUMNS)
        return repeat_rows(
            joined.select(
                *surprises.columns,
                "adj_median_fcast_eps",
                adjusted_surprise,
                "num_adjusted"
            )
        )

    def attrition(self) -> DataFrame:
        """Count the rows, firms and firm-quarters remaining after each step."""
        return events.attrition(
            [
                (
                    "raw",
                    self.source("actuals").withColumnRenamed("pends", "fpend_date"),
                ),
                ("dated", self.dated_actuals),
                ("resolved", self.counted_announcements),
                ("covered", self.consensus),
                ("priced", self.counted_surprises),
                ("with_return", self.untrimmed_events),
                ("trimmed", self.trimmed_events),
            ]
        )

    @locked_cached_property
    def _merged_links(self) -> ProfiledTable:
        return links.merge_links(self.scored_links)

    @locked_cached_property
    def _links(self) -> ProfiledTable:
        return ProfiledTable(self.link_table, [["gvkey"], ["permno"], ["ticker"]])

    @locked_cached_property
    def _panel_spans(self) -> ProfiledTable:
        eligible_spans = prices.build_eligible_spans(
            self.source("listings"), self.source("daily")
        )
        max_copies = F.zeroifnull(F.max("copies"))
        return ProfiledTable(
            links.filter_linked_rows(eligible_spans, self._links, "permno"),
            totals={"most_copies": max_copies},
        )

    @locked_cached_property
    def _panel_by_security(self) -> DataFrame:
        tables = map(self.source, ("daily", "delist", "market_index"))
        return prices.build_panel_by_security(*tables, self.panel_spans, self.period)

    @locked_cached_property
    def _dated_actuals(self) -> ProfiledTable:
        actuals_df = actuals.dated_actuals(
            self.source("actuals"), self.matched_filings, self._links, self.period
        )
        return ProfiledTable(actuals_df, totals=missing_count_exprs(actuals_df))

    @locked_cached_property
    def _linked_forecasts(self) -> ProfiledTable:
        """Latest forecasts for linked tickers. Unlinked tickers are dropped before the largest table is shuffled."""
        linked_forecasts = links.filter_linked_rows(
            self.source("forecasts"), self._links, "ticker"
        )
        return ProfiledTable(
            forecasts.get_latest_by_broker(linked_forecasts, self.period),
            [forecasts.QUARTER_KEYS],
        )

    @locked_cached_property
    def _pairs(self) -> ProfiledTable:
        announcements, latest_forecasts = self._together(
            lambda: self.counted_announcements, lambda: self._linked_forecasts
        )
        has_hot_keys = not latest_forecasts.fits_task(*forecasts.QUARTER_KEYS)
        return ProfiledTable(
            forecasts.join_fresh_forecasts(
                announcements, latest_forecasts.rows, has_hot_keys
            ),
            [forecasts.QUARTER_KEYS],
        )

    @locked_cached_property
    def _surprises(self) -> ProfiledTable:
        """Profiled surprises. The two large tables (forecasts, daily prices) are reduced concurrently, then joined."""
        surprises = events.counted_surprises(
            *self._together(lambda: self.consensus, lambda: self.event_days)
        )
        return ProfiledTable(surprises, totals={"rows": F.zeroifnull(F.sum("copies"))})

    @locked_cached_property
    def _untrimmed(self) -> ProfiledTable:
        return ProfiledTable(
            self._repeat_days(
                events.join_abnormal_returns(self.counted_surprises, self.event_days),
                days=2,
            )
        )

    @locked_cached_property
    def _adjusted_pairs(self) -> DataFrame:
        return materialize(
            forecasts.adjust_for_splits(self.counted_pairs, self.counted_panel)
        )

    def _repeat_days(self, weighted_df: DataFrame, days: int = 1) -> DataFrame:
        """Expand rows whose ``copies`` multiply across ``days`` panel dates, shuffling first if counts may be large."""
        return repeat_rows(
            weighted_df,
            spread=self._panel_spans.totals["most_copies"] ** days > COPIES_PER_CHUNK,
        )

    def _together(self, *builders: Callable[[], object]) -> list:
        return run_concurrently(self.source("forecasts").sparkSession, *builders)
