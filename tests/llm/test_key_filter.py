"""Test the Bloom filter, and that its false positive rate does not affect the results of operators that use it."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventpanel.llm import key_filter
from eventpanel.llm.key_filter import split_by_bloom_filter
from eventpanel.llm.secret_scan import SecretLedger
from eventpanel.llm.simhash import drop_near_duplicates
from tests.llm.corpus import collect_retained_documents, get_physical_plan, table
from tests.support import setting

DEGRADED_FILTER_CONFIGS = {
    "leaky": ("BITS_PER_KEY", 2),
    "overfull": ("MAX_PAGES", 1),
    "in_waves": ("KEYS_PER_FILTER", 15),
}


@pytest.fixture(params=DEGRADED_FILTER_CONFIGS)
def poor_filter(request, spark, monkeypatch):
    """Degrade the Bloom filter (many false positives, saturated, or low key capacity) and force shuffle joins."""
    monkeypatch.setattr(key_filter, "PAGE_BITS", 8)
    monkeypatch.setattr(key_filter, *DEGRADED_FILTER_CONFIGS[request.param])
    with setting(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def count_files_scanned(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numFiles")
        .value()
    )


def test_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(50_000).selectExpr("nullif(id, 0) AS key", "id % 5 = 0 AS listed")
    splits = split_by_bloom_filter(df, df.filter("listed"), "key")
    assert not any("AS bitmap" in get_physical_plan(split_df) for split_df in splits)
    matched, unmatched = (
        Counter(row.listed for row in split_df.collect()) for split_df in splits
    )
    assert matched[True] == 10_000
    assert matched[False] < 400
    assert unmatched == {False: 40_000 - matched[False]}


def test_filter_stays_selective_when_keys_exceed_capacity(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(key_filter, "MAX_PAGES", 1)
    monkeypatch.setattr(key_filter, "KEYS_PER_FILTER", 4_000)
    path = str(tmp_path / "with space and 100%")
    spark.range(100_000, numPartitions=40).selectExpr(
        "nullif(id, 0) AS key", "id % 5 = 0 AS listed"
    ).write.save(path)
    df = spark.read.load(path)
    file_counts = []
    original_probe = key_filter._probe

    def probe_spy(batch_df, *args):
        file_counts.append(count_files_scanned(batch_df))
        probed_df = original_probe(batch_df, *args)
        assert "AS bitmap" not in get_physical_plan(probed_df)
        return probed_df

    monkeypatch.setattr(key_filter, "_probe", probe_spy)
    splits = split_by_bloom_filter(
        df.select("key", "listed"), df.filter("listed"), "key"
    )
    assert not any("Exchange" in get_physical_plan(split_df) for split_df in splits)
    matched, unmatched = (
        Counter(row.listed for row in split_df.collect()) for split_df in splits
    )
    assert matched[True] == 20_000
    assert matched[False] < 8_000
    assert unmatched == {False: 80_000 - matched[False]}
    assert (len(file_counts), sum(file_counts)) == (5, 40)


@pytest.mark.parametrize(("keys", "per_filter"), [(0, 10), (3, 10), (3, 1)])
def test_preserves_input_columns_regardless_of_name(
    spark, monkeypatch, keys, per_filter
):
    monkeypatch.setattr(key_filter, "KEYS_PER_FILTER", per_filter)
    column_names = [
        "row",
        "slots",
        "bitmap",
        "odd.name",
        "hash",
        "wave",
        "passes",
        "_metadata",
    ]
    df = spark.range(10).select(
        "id", *(F.lit(i).alias(name) for i, name in enumerate(column_names))
    )
    matched_df, unmatched_df = split_by_bloom_filter(df, spark.range(keys), "id")
    assert matched_df.columns == unmatched_df.columns == df.columns
    assert (sorted(matched_df.collect()), sorted(unmatched_df.collect())) == (
        df.collect()[:keys],
        df.collect()[keys:],
    )


def test_drops_near_duplicates_with_degraded_filter(spark, poor_filter):
    originals = [(doc_id, f"text number {doc_id}") for doc_id in range(60)]
    duplicates = [(100 + doc_id, text) for doc_id, text in originals[:30]]
    deduplicated_df = drop_near_duplicates(
        table(spark, originals + duplicates + originals[25:35])
    )
    assert collect_retained_documents(deduplicated_df) == Counter(originals)


def test_reports_each_secret_once_with_degraded_filter(spark, poor_filter):
    # These credentials are fake test data.
    rows = [
        (doc_id, f"{doc_id % 40} " + ("0123456789abcdef" if doc_id % 2 else "clean"))
        for doc_id in range(60)
    ]
    ledger = SecretLedger(spark)
    ledger.update(table(spark, rows[:10]))
    scan_df = ledger.scan(table(spark, rows + rows[25:30])).select(
        "doc_id", F.size("findings")
    )
    assert Counter(map(tuple, scan_df.collect())) == Counter(
        (doc_id, doc_id % 2) for doc_id, _ in rows + rows[25:30]
    )
    assert ledger.entries().count() == 40
