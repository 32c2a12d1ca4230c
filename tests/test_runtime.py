"""Tests for scratch directories, session settings, report logging and input file signatures."""

import logging
import os
import subprocess
import sys
from contextlib import ExitStack
from pathlib import Path

import pytest

from eventpanel.reporting import log_table
from eventpanel.runtime import session_settings, get_warehouse_scratch_dir
from eventpanel.sources.parquet import compute_files_signature
from tests.support import write_tables


def test_scratch_dir_requires_shared_storage_on_cluster():
    assert (
        get_warehouse_scratch_dir("local[8]", "file:/data/warehouse")
        == "file:/data/warehouse/_scratch"
    )
    assert (
        get_warehouse_scratch_dir("yarn", "hdfs://nodes/warehouse/")
        == "hdfs://nodes/warehouse/_scratch"
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_warehouse_scratch_dir(master, "file:/data/warehouse")


@pytest.mark.parametrize("before", [{}, {"spark.eventpanel.example": "old"}])
def test_setting_is_restored_when_last_overlapping_context_exits(spark, before):
    key = "spark.eventpanel.example"
    with session_settings(
        spark, before
    ), ExitStack() as first_stack, ExitStack() as second_stack:
        first_stack.enter_context(session_settings(spark, {key: "first"}))
        second_stack.enter_context(session_settings(spark, {key: "second"}))
        first_stack.close()
        assert spark.conf.get(key, None) == "second"
        second_stack.close()
        assert spark.conf.get(key, None) == before.get(key)
    assert spark.conf.get(key, None) is None


def test_reports_are_written_to_stderr_when_logging_is_not_configured():
    script = "from eventpanel.reporting import log; log.info('a finding')"
    result = subprocess.run(
        [sys.executable, "-c", script],
        capture_output=True,
        text=True,
        cwd=Path(__file__).parents[1],
    )
    assert result.stderr.endswith("a finding\n")


def test_log_table_indicates_truncation_in_title(spark, caplog):
    log_table("short", spark.range(100))
    log_table("long", spark.range(101))
    titles = [
        message.splitlines()[0]
        for *logger_and_level, message in caplog.record_tuples
        if logger_and_level == ["eventpanel", logging.INFO]
    ]
    assert titles == ["short", "long (cut to its first 100 rows)"]


def test_files_signature_changes_only_when_requested_tables_are_modified(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path)
    original_signature = compute_files_signature(spark, data_dir, "daily", "delist")
    os.utime(tmp_path / "actuals.parquet", (1, 1))
    assert (
        compute_files_signature(spark, data_dir, "daily", "delist")
        == original_signature
    )
    os.utime(tmp_path / "delist.parquet", (1, 1))
    assert (
        compute_files_signature(spark, data_dir, "daily", "delist")
        != original_signature
    )
