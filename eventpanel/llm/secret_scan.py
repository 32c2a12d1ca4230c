"""Incremental secret scanning across all versions of all documents.

Each distinct text (a *blob*) is keyed by its SHA-256, and each rule by a hash of its definition. A ledger records the
result for every (blob, rule version) pair, including empty results. A scan processes only the pairs missing from the
ledger, so new history requires scanning only new blobs, and a changed rule requires one pass of that rule. The ledger
stores offsets, never the secrets themselves. Only DataFrame expressions are used; no Python runs on the executors.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventpanel.llm.key_filter import join_one_row_per_key, split_by_bloom_filter
from eventpanel.llm.texts import replace_spans, text_or_empty, with_edited_text
from eventpanel.runtime import materialize, eager_shuffle_cleanup, new_scratch_path
from eventpanel.sources.store import VersionedStore

PLACEHOLDER = "[SECRET]"
# Tag of a compacted ledger version, which contains the entries of all earlier versions.
FULL_MATCH_GROUP = "whole"
# Compacted versions are partitioned by blob hash ``prefix``, which has at most this many hexadecimal digits.
MAX_PREFIX_DIGITS = 4
ENTRY_SCHEMA = "blob binary, rule_versions array<string>, spans array<struct<rule_version: string, start: int, end: int>>"


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that reports the full span of each leftmost, non-overlapping match of a Java regex.

    Matches whose capture ``group`` is shorter than ``min_length`` are dropped. ``pattern`` must not produce empty
    matches.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A hash of the rule definition, which changes whenever the rule does."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]


# Password and token assignments, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# The base rules plus PEM private keys, signed JSON Web Tokens, and credentials embedded in URLs.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "pem",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url", r"://[^\s:/@]{1,64}:[^\s/@]{3,128}@"),
)


class SecretLedger:
    """Results for all blobs scanned so far, stored in ``folder`` or, by default, in the application's scratch space.

    Each scan writes a new ledger version, which becomes visible only once complete. A scan shuffles the entries for
    its input blobs and very few others; see :mod:`~eventpanel.llm.key_filter`. Null text is treated as empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        rules: Sequence[SecretRule] = DEFAULT_RULES,
    ) -> None:
        if not rules:
            raise ValueError("a scan needs at least one rule")
        self._spark = spark
        self._rules = list(dict.fromkeys(rules))
        self._store = VersionedStore(
            spark, folder or new_scratch_path(spark, "secret-ledger")
        )

    def scan(self, docs: DataFrame) -> DataFrame:
        """Update the ledger and add ``blob`` and ``findings`` columns to every row.

        Each row is one version of the document ``doc_id``. Other columns, such as a path or revision, are preserved;
        existing ``blob`` and ``findings`` columns are overwritten. Findings are structs of ``kind``, ``start`` and
        ``end`` (offsets in code points), sorted by start and then by rule. Identical texts are scanned only once.
        """
        return self._with_findings(docs.drop("blob", "findings"), F.col("*"))

    def redact(self, docs: DataFrame, placeholder: str = PLACEHOLDER) -> DataFrame:
        """Replace each finding in ``text`` with ``placeholder``, merging overlaps, and update ``n_chars``."""
        redacted_text = replace_spans("row.text", F.col("findings"), placeholder)
        return with_edited_text(
            self._with_findings(docs, F.struct("*").alias("row")), redacted_text
        )

    def update(self, docs: DataFrame) -> DataFrame:
        """Scan the (blob, rule version) pairs missing from the ledger and return the new entries."""
        return self._update(docs)[1]

    def entries(self) -> DataFrame:
        """Return one row per blob and scan, with the ``rule_versions`` applied and their ``spans`` (null if none)."""
        return self._entries()

    def compact(self, prefix_digits: int = 2) -> None:
        """Merge all scans into a version with one entry per blob. Earlier versions become unused and can be deleted.

        Entries are partitioned by the first ``prefix_digits`` hex digits of the blob hash, so later scans read only
        the partitions for their input blobs. Each additional digit multiplies the partition count by 16.
        """
        if not 1 <= prefix_digits <= MAX_PREFIX_DIGITS:
            raise ValueError(f"a prefix has 1 to {MAX_PREFIX_DIGITS} digits")
        rule_versions, spans = (
            F.flatten(F.collect_list(column)) for column in ("rule_versions", "spans")
        )
        merged = (
            self.entries()
            .groupBy("blob")
            .agg(rule_versions.alias("rule_versions"), spans.alias("spans"))
        )
        merged = merged.withColumn("spans", F.when(F.size("spans") > 0, F.col("spans")))
        partitioned = merged.select("*", _hash_prefix(prefix_digits)).hint(
            "rebalance", "prefix"
        )
        with self._store.writing(FULL_MATCH_GROUP) as version:
            partitioned.write.partitionBy("prefix").parquet(version.path("entries"))

    def _entries(self, blobs: DataFrame | None = None) -> DataFrame:
        """Read the ledger entries, pruning compacted partitions that cannot contain any of ``blobs``, if given."""
        scan_paths, dfs = [], []
        for version in self._store.versions():
            if version.tag == FULL_MATCH_GROUP:
                compacted = self._spark.read.schema(
                    f"{ENTRY_SCHEMA}, prefix string"
                ).parquet(version.path("entries"))
                dfs.append(
                    (
                        compacted
                        if blobs is None
                        else compacted.filter(_prefix_may_match(blobs))
                    ).drop("prefix")
                )
                break
            scan_paths.append(version.path("entries"))
        if scan_paths:
            dfs.append(self._spark.read.schema(ENTRY_SCHEMA).parquet(*scan_paths))
        if not dfs:
            return (
                self._spark.range(0)
                .select(F.lit(None).cast(f"struct<{ENTRY_SCHEMA}>").alias("no"))
                .select("no.*")
            )
        return reduce(DataFrame.union, dfs)

    def _update(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Scan the blobs in ``docs`` and return their existing ledger entries and the newly added ones."""
        keyed = docs.select(
            F.struct(_content_hash().alias("blob"), "doc_id").alias("holder"), "text"
        )
        with eager_shuffle_cleanup(self._spark), self._store.writing() as version:
            existing_entries, blobs = self._look_up(
                materialize(_deduplicate_blobs(keyed.select("holder.*")))
            )
            pending = blobs.filter("size(rule_versions) > 0")
            # Unique texts that no rule has scanned yet are scanned in place, without a shuffle.
            duplicated_or_scanned = blobs.filter(
                f"rows > 1 OR size(rule_versions) < {len(self._rules)}"
            )
            join_candidates, new_texts = split_by_bloom_filter(
                keyed, duplicated_or_scanned, "holder.blob"
            )
            # Join the rest on (blob, doc_id) to avoid skew from all copies of a text landing in one task.
            deduped = join_one_row_per_key(join_candidates, pending, "holder").select(
                "holder", "text", "rule_versions"
            )
            spans = _find_spans(
                deduped.union(new_texts.select("*", self._versions())), self._rules
            )
            entries = pending.select("holder.blob", "rule_versions").join(
                spans, "blob", "left"
            )
            entries.write.parquet(version.path("entries"))
        return existing_entries, self._spark.read.schema(ENTRY_SCHEMA).parquet(
            version.path("entries")
        )

    def _versions(self) -> Column:
        return F.lit([rule.version for rule in self._rules])

    def _look_up(self, blobs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return ledger entries for the materialized ``blobs``, and the blobs with their pending ``rule_versions``."""
        if self._store.latest() is None:
            return self.entries(), blobs.withColumn("rule_versions", self._versions())
        keyed = blobs.withColumn("blob", F.col("holder.blob"))
        existing_entries = materialize(
            split_by_bloom_filter(self._entries(keyed), keyed, "blob")[0]
        )
        applied = existing_entries.groupBy("blob").agg(
            F.flatten(F.collect_list("rule_versions")).alias("seen")
        )
        pending = F.coalesce(
            F.array_except(self._versions(), "seen"), self._versions()
        ).alias("rule_versions")
        return existing_entries, materialize(
            keyed.join(applied, "blob", "left").select(*blobs.columns, pending)
        )

    def _with_findings(self, docs: DataFrame, projection: Column) -> DataFrame:
        existing_entries, new_entries = self._update(docs)
        spans = existing_entries.union(new_entries).select("blob", F.inline("spans"))
        current = spans.withColumn(
            "rule", F.array_position(self._versions(), F.col("rule_version"))
        ).filter("rule > 0")
        kind = F.element_at(
            F.lit([rule.kind for rule in self._rules]), F.col("rule").cast("int")
        ).alias("kind")
        finding = F.struct(kind, "start", "end").alias("finding")
        sorted_spans = F.sort_array(F.collect_list(F.struct("start", "rule", finding)))
        sorted_findings = F.transform(sorted_spans, lambda span: span["finding"])
        findings = materialize(
            current.groupBy("blob").agg(sorted_findings.alias("findings"))
        )
        candidates, clean = split_by_bloom_filter(
            docs.select(_content_hash().alias("blob"), projection), findings, "blob"
        )
        result = candidates.join(findings, "blob", "left").union(
            clean.withColumn("findings", F.lit(None))
        )
        return result.withColumn("findings", F.coalesce("findings", F.array()))


def _content_hash() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256))


def _hash_prefix(digits: int) -> Column:
    return F.substring(F.hex("blob"), 1, digits).alias("prefix")


def _prefix_may_match(blobs: DataFrame) -> Column:
    """Build a partition filter that keeps a ``prefix`` of any length if it is null or matches one of ``blobs``.

    Collects at most 65,536 prefixes to the driver.
    """
    full_prefixes = [
        row.prefix
        for row in blobs.select(_hash_prefix(MAX_PREFIX_DIGITS)).distinct().collect()
    ]
    prefixes = sorted(
        {
            prefix[:digits]
            for prefix in full_prefixes
            for digits in range(1, MAX_PREFIX_DIGITS + 1)
        }
    )
    return F.expr(
        f"prefix IS NULL OR prefix IN ({', '.join(map(repr, prefixes)) or 'NULL'})"
    )


def _deduplicate_blobs(blob_keys: DataFrame) -> DataFrame:
    """Return each blob's total ``rows``, its least frequent (blob, doc_id) key ``holder``, and that key's ``count``."""
    rarest = F.min(F.struct("count", "doc_id")).alias("best")
    blobs = (
        blob_keys.groupBy("blob", "doc_id")
        .count()
        .groupBy("blob")
        .agg(rarest, F.sum("count").alias("rows"))
    )
    return blobs.select(
        F.struct("blob", "best.doc_id").alias("holder"), "best.count", "rows"
    )


def _find_spans(texts: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return the ``spans`` matched in each ``blob`` by its ``rule_versions``, omitting blobs without matches."""
    by_rule = texts.select(
        "holder.blob",
        F.explode(F.array(*map(_find_rule_matches, rules))).alias("found"),
    )
    matches = by_rule.select(
        "blob",
        "found.rule_version",
        F.posexplode("found.matches").alias("number", "match"),
    )
    # Spark returns matches without offsets, so compute each end offset as a running sum of gap and match lengths.
    window = Window.partitionBy("blob", "rule_version").orderBy("number")
    end = F.sum(F.col("match.gap") + F.col("match.size")).over(window).cast("int")
    valid_matches = (
        matches.repartition("blob").withColumn("end", end).filter("match.passes")
    )
    span = F.struct("rule_version", F.expr("end - match.size").alias("start"), "end")
    return valid_matches.groupBy("blob").agg(F.collect_list(span).alias("spans"))


def _find_rule_matches(rule: SecretRule) -> Column:
    """Return the length of each match in ``text`` and of the preceding gap; null if the rule is skipped or misses."""
    pattern = F.lit(rule.pattern)

    def lengths(strings: Column) -> Column:
        return F.transform(strings, lambda string: F.length(string))

    matches = F.arrays_zip(
        lengths(F.split("text", pattern)).alias("gap"),
        lengths(F.regexp_extract_all("text", pattern, 0)).alias("size"),
        F.transform(
            F.regexp_extract_all("text", pattern, rule.group),
            lambda value: F.length(value) >= rule.min_length,
        ).alias("passes"),
    )
    rule_applies = F.array_contains("rule_versions", rule.version) & F.col(
        "text"
    ).rlike(rule.pattern)
    return F.when(
        rule_applies,
        F.struct(F.lit(rule.version).alias("rule_version"), matches.alias("matches")),
    )
