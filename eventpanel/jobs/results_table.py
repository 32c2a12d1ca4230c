"""Build the study's main results table as the union of five stored panels."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpanel.jobs.output import create_output_version, write_table, write_tables
from eventpanel.operators.reshape import union_with_source_label
from eventpanel.operators.summaries import DESCRIPTIVE_STATS
from eventpanel.response.events import load_validated_events, sample_descriptives
from eventpanel.response.study import PLAIN, ResponseStudy
from eventpanel.runtime import run_concurrently
from eventpanel.sources import files
from eventpanel.sources.csv import read_csv
from eventpanel.sources.store import Version

# Maps each panel to its source table.
PANELS = {
    "A": "sample_descriptives",
    "B": "prior_check",
    "C": "multilevel_comparison",
    "D": "multilevel_population",
    "E": "multilevel_ar1_population",
}
RESULTS_SCHEMA = ", ".join(
    [
        "panel STRING, variable STRING, n BIGINT",
        *[f"{name} DOUBLE" for name in DESCRIPTIVE_STATS],
    ]
)


def results_table_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the sample descriptives, prior check, estimator comparison and both fits, and union them into one table."""
    study = ResponseStudy(load_validated_events(spark, data_dir), strict=True)
    panel_builders = {
        PANELS["A"]: lambda: sample_descriptives(study.events),
        PANELS["B"]: study.prior_check,
        PANELS["C"]: lambda: study.estimator_comparison((PLAIN,)),
        PANELS["D"]: lambda: study.plain_fit.population_summary(),
        PANELS["E"]: lambda: study.trend_fit.population_summary(),
    }
    with create_output_version(spark, output) as version:
        write_tables(spark, version, panel_builders)
        return write_results_table(
            spark,
            {panel: version.path(name) for panel, name in PANELS.items()},
            version,
        )


def write_results_table(
    spark: SparkSession, panel_paths: Mapping[str, str], version: Version
) -> DataFrame:
    """Read each panel's CSV directory, union the panels, drop the per-year rows and write the result as CSV."""
    for panel in PANELS:
        if panel not in panel_paths or not files.exists(spark, panel_paths[panel]):
            raise FileNotFoundError(
                f"panel {panel} ({PANELS[panel]}) of the results table is missing"
            )
    panel_dfs = run_concurrently(
        spark, *[partial(read_csv, spark, panel_paths[panel]) for panel in PANELS]
    )
    dfs_by_panel = {
        panel: df.withColumnRenamed("var", "variable")
        for panel, df in zip(PANELS, panel_dfs)
    }
    combined = union_with_source_label(dfs_by_panel, "panel")
    results = combined.filter(~F.col("variable").contains("b_t")).select(
        "panel",
        "variable",
        F.expr("IF(panel = 'A', bigint(n), NULL) AS n"),
        *[F.col(name).cast("double") for name in DESCRIPTIVE_STATS],
    )
    return write_table(results.orderBy("panel", "variable"), version, "results_table")
