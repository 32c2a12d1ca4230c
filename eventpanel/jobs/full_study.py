"""End-to-end pipeline from the vendor tables to the two final tables, run in resumable stages."""

import hashlib
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from eventpanel.functions.calendar import STUDY_PERIOD, Period
from eventpanel.jobs.cross_validation import write_predictions, write_scores
from eventpanel.jobs.estimation import write_estimates
from eventpanel.jobs.event_sample import write_event_sample
from eventpanel.jobs.prior_check import write_prior_check
from eventpanel.jobs.results_table import PANELS, RESULTS_SCHEMA, write_results_table
from eventpanel.operators.ranking import add_unique_ids
from eventpanel.operators.validation import NUM_FOLDS, assign_folds
from eventpanel.reporting import log
from eventpanel.response.events import (
    EVENT,
    FIRM,
    RETURN,
    SURPRISE,
    load_validated_events,
)
from eventpanel.response.study import ResponseStudy
from eventpanel.runtime import run_concurrently, materialize, new_scratch_path
from eventpanel.sample import EventStudy
from eventpanel.sources.csv import read_csv
from eventpanel.sources.parquet import (
    validate_table_schemas,
    compute_files_signature,
    write_parquet,
)
from eventpanel.sources.schemas import VENDOR_SCHEMAS
from eventpanel.sources.store import VersionedStore, Version


class Stage(NamedTuple):
    """A stage's upstream dependencies and the method that writes its output from their committed versions."""

    inputs: tuple[str, ...]
    write: Callable[..., object]


class FullStudy:
    """Runs the study's stages, each writing to its own directory under ``output``.

    A stage reads only committed upstream output. Its own output is tagged with a fingerprint of its inputs, so the
    stage is skipped while they are unchanged and rerun when any of them changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output: str,
        period: Period = STUDY_PERIOD,
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.output = output
        self.period = period
        self.stages = {
            "sample": Stage((), self._sample),
            "estimates": Stage(("sample",), self._estimates),
            "prior_check": Stage(("sample",), self._prior_check),
            "predictions": Stage(("sample",), self._predictions),
            "scores": Stage(("predictions",), self._scores),
            "results": Stage(("estimates", "prior_check"), self._results),
        }

    def run_all(self) -> None:
        """Run every stage that is not up to date. The three that depend only on the sample run concurrently."""
        self.run("sample")
        run_concurrently(
            self.spark,
            lambda: self.run("estimates"),
            lambda: self.run("prior_check"),
            lambda: (self.run("predictions"), self.run("scores")),
        )
        self.run("results")

    def run(self, name: str, again: bool = False) -> Version:
        """Run a stage unless it is up to date; ``again=True`` forces a rerun. Its upstream stages must be complete."""
        if name not in self.stages:
            raise ValueError(
                f"no stage {name!r}; the stages are {', '.join(self.stages)}"
            )
        input_versions = [
            self.store(upstream).current() for upstream in self.stages[name].inputs
        ]
        lineage = [version.name for version in input_versions] or [
            self.period,
            self._vendor_files(),
        ]
        fingerprint = hashlib.sha256(repr(lineage).encode()).hexdigest()[:12]
        latest_version = self.store(name).latest()
        if latest_version and latest_version.tag == fingerprint and not again:
            log.info("stage %s is already finished", name)
            return latest_version
        log.info("running stage %s", name)
        with self.store(name).writing(fingerprint) as version:
            self.stages[name].write(version, *input_versions)
        return version

    def store(self, name: str) -> VersionedStore:
        """Return the versioned store for a stage's output."""
        return VersionedStore(self.spark, f"{self.output}/{name}")

    def results(self) -> DataFrame:
        """Read the main results table."""
        return read_csv(
            self.spark,
            self.store("results").current().path("results_table"),
            RESULTS_SCHEMA,
        )

    def _vendor_files(self) -> tuple[int, int]:
        return compute_files_signature(self.spark, self.data_dir, *VENDOR_SCHEMAS)

    def _sample(self, version: Version) -> None:
        validate_table_schemas(self.spark, self.data_dir, *VENDOR_SCHEMAS)
        sample = write_event_sample(
            EventStudy.from_folder(self.spark, self.data_dir, self.period), version
        )
        events = add_unique_ids(
            sample.select(FIRM, "fpend_date", "ea_date", SURPRISE, RETURN), EVENT
        )
        write_parquet(events, version.path("event_panel.parquet"))

    def _estimates(self, version: Version, sample: Version) -> None:
        write_estimates(
            ResponseStudy(
                load_validated_events(self.spark, sample.folder), strict=True
            ),
            version,
        )

    def _prior_check(self, version: Version, sample: Version) -> None:
        write_prior_check(
            ResponseStudy(load_validated_events(self.spark, sample.folder)), version
        )

    def _predictions(self, version: Version, sample: Version) -> None:
        events_with_folds = materialize(
            assign_folds(load_validated_events(self.spark, sample.folder), EVENT)
        )
        write_predictions(events_with_folds, range(1, NUM_FOLDS + 1), version)

    def _scores(self, version: Version, predictions: Version) -> None:
        write_scores(self.spark, predictions, version)

    def _results(
        self, version: Version, estimates: Version, prior_check: Version
    ) -> None:
        panel_paths = {
            panel: estimates.path(name) for panel, name in PANELS.items()
        } | {"B": prior_check.path(PANELS["B"])}
        write_results_table(self.spark, panel_paths, version)


def full_study_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    period: Period = STUDY_PERIOD,
    stage: str | None = None,
) -> DataFrame | None:
    """Run all pending stages and return the main results table, or force a rerun of only ``stage`` and return None."""
    study = FullStudy(
        spark, data_dir, output or new_scratch_path(spark, "study"), period
    )
    if stage:
        study.run(stage, again=True)
        return None
    study.run_all()
    return study.results()
