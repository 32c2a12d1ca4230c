"""Test that streams and incremental merges match batch results regardless of arrival order or interruptions."""

from contextlib import contextmanager
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from eventpanel.functions.calendar import STUDY_PERIOD
from eventpanel.plans import streams, streams_sql
from eventpanel.sample.forecasts import get_latest_by_broker
from eventpanel.sample.prices import (
    select_market_returns,
    compute_market_values,
    screen_prices,
    add_window_returns,
)
from eventpanel.sources import files
from eventpanel.sources.parquet import read_table
from eventpanel.sources.schemas import SCHEMAS
from eventpanel.streaming.abnormal_returns import WINDOWS_TABLE, AbnormalReturnsStream
from eventpanel.streaming.forecasts import LatestForecastStore
from eventpanel.streaming.price_panel import DAYS_TABLE, PricePanel
from tests.support import (
    arrow_schema,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    shuffled_columns,
    write_tables,
)


@contextmanager
def stopping(after_commit):
    """Interrupt the next write immediately before or after it commits."""
    real_touch = files.touch

    def failing_touch(*args):
        if after_commit:
            real_touch(*args)
        raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        (StreamingQueryException, InterruptedError), match="stopped"
    ):
        patch.setattr(files, "touch", failing_touch)
        yield


def create_stream_input_dir(tmp_path, source_dir, table):
    input_dir = tmp_path / "inbox"
    (input_dir / f"{table}.parquet").mkdir(parents=True)
    pq.write_table(
        pq.read_table(f"{source_dir}/market_index.parquet"),
        input_dir / "market_index.parquet",
    )
    return input_dir


@pytest.mark.parametrize(
    ("query", "table", "sql"),
    [
        (streams.stream_consensus, "forecasts", streams_sql.STREAMED_CONSENSUS_SQL),
        (
            streams.stream_abnormal_returns,
            "daily",
            streams_sql.STREAMED_ABNORMAL_RETURNS_SQL,
        ),
        (streams.stream_firm_ols, "event_panel", streams_sql.STREAMED_FIRM_LINES_SQL),
        (streams.stream_chain_monitor, "draws", streams_sql.CHAIN_BLOCKS_SQL),
    ],
    ids=["consensus", "abnormal returns", "firm lines", "chain monitor"],
)
def test_out_of_order_stream_matches_batch_after_restarts(
    spark, awkward_dir, tmp_path, query, table, sql
):
    rows = pq.read_table(f"{awkward_dir}/{table}.parquet")
    input_dir = create_stream_input_dir(tmp_path, awkward_dir, table)
    batch_ids = np.random.default_rng(15).choice(
        4, rows.num_rows, p=[0.6, 0.3, 0.08, 0.02]
    )

    def write_batch_and_run(batch_id):
        pq.write_table(
            rows.filter(batch_ids == batch_id),
            input_dir / f"{table}.parquet" / f"{batch_id}.parquet",
        )
        return query(spark, str(input_dir), str(tmp_path / "out"))

    write_batch_and_run(0)
    with stopping(after_commit=False):
        write_batch_and_run(1)
    with stopping(after_commit=True):
        write_batch_and_run(2)
    expected = run_sql(awkward_dir, sql)
    assert_same_rows(write_batch_and_run(3), expected)
    assert_same_rows(query(spark, str(input_dir), str(tmp_path / "out")), expected)


def test_late_row_updates_windows_across_multi_year_trading_halts(spark, tmp_path):
    days = [date(year, 6, 1) for year in range(1990, 2020)]
    rows = [(1, day, index / 100, 5.0, 1.0, 1.0) for index, day in enumerate(days)]
    source_dir = write_tables(
        tmp_path / "all", daily=rows, market_index=[(day, 0.01) for day in days]
    )
    input_dir = create_stream_input_dir(tmp_path, source_dir, "daily")
    output_dir = str(tmp_path / "out")
    schema = arrow_schema("daily")
    for name, batch in (("early", rows[:12] + rows[13:]), ("late", rows[12:13])):
        pq.write_table(
            pa.table(list(zip(*batch)), schema=schema),
            input_dir / "daily.parquet" / f"{name}.parquet",
        )
        result_df = streams.stream_abnormal_returns(spark, str(input_dir), output_dir)
    assert_same_rows(
        result_df, run_sql(source_dir, streams_sql.STREAMED_ABNORMAL_RETURNS_SQL)
    )
    log = AbnormalReturnsStream(
        spark, output_dir, read_table(spark, source_dir, "market_index")
    ).log
    assert (
        sorted(
            row.date
            for row in log.history(WINDOWS_TABLE.name).filter("_version = 2").collect()
        )
        == days[12:17]
    )


def test_first_batch_shuffles_only_its_returns_by_security(
    spark, awkward_dir, tmp_path
):
    job = AbnormalReturnsStream(
        spark, tmp_path, read_table(spark, awkward_dir, "market_index")
    )
    changes = job.changes(job.prepare(read_table(spark, awkward_dir, "daily")))
    shuffles = [
        columns for df in changes.values() for columns in shuffled_columns(df, "permno")
    ]
    assert shuffles == [{"permno", "date", "ret"}]


@pytest.mark.parametrize(
    "securities", [(1, 1, 2, None), ()], ids=["null keys and repeated days", "empty"]
)
def test_streamed_windows_handle_null_keys_duplicates_and_empty_input(
    spark, tmp_path, securities
):
    days = [None, *[date(2000, 1, day) for day in range(3, 14)]]
    rows = [
        (permno, day, index / 100, 5.0, 1.0, 1.0)
        for permno in securities
        for index, day in enumerate(days)
    ]
    daily_df = spark.createDataFrame(rows, SCHEMAS["daily"].replace(" NOT NULL", ""))
    market_rows = [
        (None, 0.5),
        (days[1], None),
        *[(day, day.day / 1000) for day in [*days[3:], days[5]]],
    ]
    market_df = spark.createDataFrame(market_rows, "date DATE, vwretd DOUBLE")
    daily_df.write.parquet(str(tmp_path / "daily"))
    stream_df = spark.readStream.schema(daily_df.schema).parquet(
        str(tmp_path / "daily")
    )
    result_df = AbnormalReturnsStream(spark, tmp_path / "out", market_df).catch_up(
        stream_df
    )
    expected_df = add_window_returns(
        compute_market_values(daily_df).join(select_market_returns(market_df), "date")
    )
    assert_same_rows(result_df, expected_df.select(*result_df.columns))


def test_forecast_merge_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    forecasts_df = read_table(spark, awkward_dir, "forecasts")
    first_df, second_df, third_df = (
        forecasts_df.filter(F.pmod(F.hash("*"), F.lit(3)) == i) for i in range(3)
    )
    store = LatestForecastStore(spark, tmp_path)
    assert store.read().isEmpty()
    assert store.merge(third_df)
    with stopping(after_commit=False):
        store.merge(first_df)
    assert_same_rows(store.read(), get_latest_by_broker(third_df, STUDY_PERIOD))
    assert store.merge(first_df) and store.merge(second_df)
    assert not store.merge(first_df)
    assert_same_rows(store.read(), get_latest_by_broker(forecasts_df, STUDY_PERIOD))


def test_incremental_price_panel_matches_batch_price_screen(spark, tmp_path):
    always_valid, low_in_period, null_price, low_before_period, low_after_period = (
        range(5)
    )
    prices = [
        [
            (always_valid, 2000, 5.0),
            (low_in_period, 2000, 5.0),
            (null_price, 2000, None),
            (low_before_period, 1989, 1.0),
            (low_after_period, 2000, 9.0),
        ],
        [
            (always_valid, 2011, -6.0),
            (low_in_period, 2011, -1.0),
            (null_price, 2011, np.nan),
            (low_before_period, 2011, 9.0),
        ],
        [
            (always_valid, 1999, 7.0),
            (low_in_period, 2012, 9.0),
            (null_price, 2021, 2.0),
            (low_after_period, 2021, 0.5),
        ],
    ]
    batches = [
        spark.createDataFrame(
            [
                (permno, date(year, 1, 5), 0.1, price, 2.0, 1.0)
                for permno, year, price in rows
            ],
            SCHEMAS["daily"],
        )
        for rows in prices
    ]
    panel = PricePanel(spark, tmp_path)
    cumulative_df = batches[0].limit(0)
    for batch_df in batches:
        rows_before = collect_sorted_rows(panel.read())
        with stopping(after_commit=False):
            panel.refresh(batch_df)
        assert collect_sorted_rows(panel.read()) == rows_before
        assert panel.refresh(batch_df)
        assert not panel.refresh(batches[0])
        cumulative_df = cumulative_df.union(batch_df)
        assert_same_rows(
            panel.read(),
            screen_prices(compute_market_values(cumulative_df), STUDY_PERIOD).drop(
                "min_price"
            ),
        )
    assert {row.permno for row in panel.log.history(DAYS_TABLE.name).collect()} == {
        always_valid,
        null_price,
    }


def test_deleting_screened_out_security_rewrites_only_its_bucket(spark, tmp_path):
    def make_batch(num_securities, day, price):
        value_exprs = ["0D AS ret", f"{price}D AS prc", "1D AS shrout", "1D AS cfacshr"]
        return spark.range(num_securities).selectExpr(
            "id AS permno", f"date'2000-01-0{day}' AS date", *value_exprs
        )

    panel = PricePanel(spark, tmp_path)
    panel.refresh(make_batch(200, 3, 5))
    panel.refresh(make_batch(1, 4, 1))
    assert sorted(
        row.permno for row in panel.log.history(DAYS_TABLE.name).collect()
    ) == list(range(1, 200))
    assert (
        len(list(tmp_path.glob(f"{panel.log.store.current().name}/days/_bucket=*")))
        == 1
    )


@pytest.mark.parametrize(
    ("year", "passes"),
    [(2001, 2), (2021, 1)],
    ids=["inside the period", "after the period"],
)
def test_batch_is_scanned_once_for_screening_and_once_for_daily_rows(
    spark, tmp_path, year, passes
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_row(row):
        rows_read.add(1)
        return row

    def make_rows(year, low_price_permno):
        return [
            (
                permno,
                date(year, 1, 5),
                0.1,
                0.5 if permno == low_price_permno else 5.0,
                2.0,
                1.0,
            )
            for permno in range(50)
        ]

    panel = PricePanel(spark, tmp_path)
    panel.refresh(spark.createDataFrame(make_rows(2000, None), SCHEMAS["daily"]))
    batch_rdd = spark.sparkContext.parallelize(make_rows(year, 7)).map(count_row)
    assert panel.refresh(spark.createDataFrame(batch_rdd, SCHEMAS["daily"]))
    assert rows_read.value == 50 * passes
    assert (
        panel.log.history(DAYS_TABLE.name).count()
        == panel.read().count()
        == 49 * passes
    )


def test_price_panel_handles_empty_batches_null_keys_and_duplicate_dates(
    spark, tmp_path
):
    def make_batch(*rows):
        daily_rows = [
            (permno, day, 0.1, price, 2.0, 1.0) for permno, day, price in rows
        ]
        return spark.createDataFrame(
            daily_rows, SCHEMAS["daily"].replace(" NOT NULL", "")
        )

    day1 = date(2000, 1, 5)
    day2 = date(2000, 1, 6)
    panel = PricePanel(spark, tmp_path)
    assert panel.refresh(make_batch()) and panel.read().isEmpty()
    assert panel.refresh(
        make_batch((1, day1, 5.0), (1, day1, 5.0), (2, day1, 5.0), (None, day1, 5.0))
    )
    assert not panel.refresh(make_batch())
    assert not panel.refresh(make_batch((1, day1, 6.0)).limit(0))
    assert not panel.refresh(make_batch((1, date(1980, 1, 7), 6.0), (1, day1, 6.0)))
    assert panel.refresh(make_batch((2, None, 0.5)))
    assert panel.refresh(make_batch((1, day2, 6.0), (2, day2, 6.0)))
    actual = sorted(
        map(tuple, panel.read().select("permno", "date", "price").collect())
    )
    assert actual == [(1, day1, 5.0), (1, day1, 5.0), (1, day2, 6.0)]


def test_backlog_is_processed_in_multiple_micro_batches(spark, awkward_dir, tmp_path):
    rows = pq.read_table(f"{awkward_dir}/event_panel.parquet")
    input_dir = create_stream_input_dir(tmp_path, awkward_dir, "event_panel")
    for part in range(3):
        pq.write_table(
            rows.take(np.arange(part, rows.num_rows, 3)),
            input_dir / "event_panel.parquet" / f"{part}.parquet",
        )
    result_df = streams.stream_firm_ols(
        spark, str(input_dir), str(tmp_path / "out"), files_per_batch=2
    )
    assert_same_rows(
        result_df, run_sql(awkward_dir, streams_sql.STREAMED_FIRM_LINES_SQL)
    )
    assert len(list(tmp_path.glob("out/tables/v*"))) == 2
