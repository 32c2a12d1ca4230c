"""Tests for readers, writers and output consistency after an interrupted job."""

import math
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from eventpanel.plans.earnings import source_null_profile
from eventpanel.runtime import (
    CHECKPOINT_DIR_KEY,
    checkpoint,
    run_concurrently,
    materialize,
    scratch_scope,
    get_shared_dir,
)
from eventpanel.sources.changelog import NUM_BUCKETS_KEY, ChangeLog, ChangeLogTable
from eventpanel.sources.csv import read_csv, write_csv
from eventpanel.sources.files import exists
from eventpanel.sources.parquet import SchemaMismatchError
from eventpanel.sources.store import VersionedStore
from tests.support import collect_sorted_rows, setting, write_tables


def test_csv_round_trip_preserves_strings_and_precision(spark, tmp_path):
    # Synthetic strings that cover CSV parsing edge cases.
    strings = [
        "b[1,2]",
        ' say "hi" ',
        '"',
        "back\\slash\\",
        "two\nlines",
        "cr\r\nlf",
        "lone\rcr",
        "#hash",
        "\t",
        "Ä\U0001d538",
        "NA",
        "",
    ]
    numbers = [0.1 + 0.2, 5e-324, -1.7976931348623157e308, -0.0, 1e21, None] * 2
    df = spark.createDataFrame(
        list(zip(strings, numbers)), "name STRING NOT NULL, value DOUBLE"
    )
    write_csv(df, f"{tmp_path}/out")
    assert collect_sorted_rows(
        read_csv(spark, f"{tmp_path}/out", df.schema)
    ) == collect_sorted_rows(df)


def test_csv_writes_missing_values_as_na(spark, tmp_path):
    rows = [(1, None, math.nan), (2, "NA", math.inf), (3, "", None), (4, "x", 1.5)]
    write_csv(
        spark.createDataFrame(rows, "id INT, name STRING, value DOUBLE").coalesce(1),
        f"{tmp_path}/out",
    )
    (file,) = tmp_path.glob("out/*.csv")
    assert file.read_text().splitlines()[:2] == ["id,name,value", "1,NA,NA"]
    explicit_schema_df = read_csv(
        spark, f"{tmp_path}/out", "id INT, name STRING, value DOUBLE"
    )
    assert collect_sorted_rows(explicit_schema_df) == [
        (1, None, None),
        (2, None, None),
        (3, None, None),
        (4, "x", 1.5),
    ]
    assert read_csv(spark, f"{tmp_path}/out").dtypes == explicit_schema_df.dtypes


@pytest.mark.parametrize(
    ("columns", "message"),
    [
        ({"date": [date(2000, 1, 3)]}, "vwretd is absent but should be double"),
        (
            {"date": [date(2000, 1, 3)], "vwretd": ["0.1"]},
            "vwretd is string but should be double",
        ),
        (
            {"date": [date(2000, 1, 3)], "vwretd": [0.1], "note": ["x"]},
            "note is string but should be absent",
        ),
    ],
)
def test_rejects_source_with_mismatched_schema(spark, tmp_path, columns, message):
    data_dir = write_tables(tmp_path)
    pq.write_table(pa.table(columns), f"{data_dir}/market_index.parquet")
    with pytest.raises(
        SchemaMismatchError, match=f"table market_index: column {message}"
    ):
        source_null_profile(spark, data_dir)


def test_uncommitted_version_is_never_read(spark, tmp_path):
    store = VersionedStore(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        store.current()
    with store.writing("first") as version:
        spark.range(3).write.parquet(version.path("table"))
    with pytest.raises(InterruptedError), store.writing("stopped") as version:
        spark.range(5).write.parquet(version.path("table"))
        raise InterruptedError
    assert spark.read.parquet(store.current().path("table")).count() == 3
    with store.writing("second") as version:
        spark.range(7).write.parquet(version.path("table"))
    assert [(version.number, version.tag) for version in store.versions()] == [
        (2, "second"),
        (1, "first"),
    ]


def test_change_log_compacts_automatically(spark, tmp_path):
    table = ChangeLogTable("counts", "id BIGINT, step INT", keys=["id"])
    with setting(spark, {NUM_BUCKETS_KEY: "1"}):
        log = ChangeLog(spark, tmp_path, [table], max_change_sets=2)
    expected, history_counts = {}, []
    for step in range(5):
        log.append(
            {
                "counts": spark.range(step, step + 2).selectExpr(
                    "id", f"{-step} AS step"
                )
            },
            f"step{step}",
        )
        expected |= {step: -step, step + 1: -step}
        assert dict(log.read("counts").collect()) == expected
        assert log.last_note() == f"step{step}"
        history_counts.append(log.history("counts").count())
    assert history_counts == [2, 4, 6, 5, 7]
    assert ChangeLog(spark, tmp_path, [table]).buckets == 1


def test_upserts_and_compactions_write_only_affected_bucket(spark, tmp_path):
    log = ChangeLog(
        spark,
        tmp_path,
        [ChangeLogTable("counts", "id BIGINT, step INT", keys=["id"])],
        max_change_sets=1,
    )
    log.append({"counts": spark.range(200).selectExpr("id", "0 AS step")})
    for step, expected_count in ((1, 201), (2, 200)):
        log.append({"counts": spark.range(7, 8).selectExpr("id", f"{step} AS step")})
        assert (
            len(list(tmp_path.glob(f"{log.store.current().name}/counts/_bucket=*")))
            == 1
        )
        assert log.history("counts").count() == expected_count
        assert dict(log.read("counts").collect()) == dict.fromkeys(range(200), 0) | {
            7: step
        }


def test_csv_without_multiline_values_is_splittable(spark, tmp_path):
    write_csv(spark.range(0, 20_000, 1, 1), f"{tmp_path}/out")
    with setting(spark, {"spark.sql.files.maxPartitionBytes": "30k"}):
        df = read_csv(spark, f"{tmp_path}/out", "id BIGINT", line_breaks=False)
        assert df.selectExpr("spark_partition_id()").distinct().count() == 4
        assert collect_sorted_rows(df) == collect_sorted_rows(spark.range(20_000))


def test_materialize_and_checkpoint_use_configured_dir(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    checkpointed_df = checkpoint(spark.range(3))
    assert all(str(checkpoint_dir) in file for file in materialized_df.inputFiles())
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert (
        collect_sorted_rows(materialized_df)
        == collect_sorted_rows(checkpointed_df)
        == [(0,), (1,), (2,)]
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    (outer_file,) = materialize(spark.range(1).coalesce(1)).inputFiles()
    with scratch_scope(spark):
        ((inner_file,),) = run_concurrently(
            spark, lambda: materialize(spark.range(1).coalesce(1)).inputFiles()
        )
        assert exists(spark, inner_file)
    assert exists(spark, outer_file) and not exists(spark, inner_file)


def test_cluster_requires_shared_checkpoint_dir():
    sc = Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(SimpleNamespace(sparkContext=sc, conf={}))


def test_session_config_overrides_spark_context_checkpoint_dir(spark, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    assert (
        spark.conf.get(CHECKPOINT_DIR_KEY)
        in get_shared_dir(spark)
        == get_shared_dir(spark)
    )
