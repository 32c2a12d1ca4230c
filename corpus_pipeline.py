"""Corpus pipeline that turns raw documents into clean, packed training sequences.

Run it as ``spark-submit corpus_pipeline.py TABLES OUTPUT``, where ``TABLES`` contains ``documents``, ``labels`` and
``benchmark``, and ``OUTPUT`` is a directory that does not exist yet.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from eventpanel.llm import stages
from eventpanel.runtime import build_session

STAGES = [
    ("toxicity", stages.reject_toxic),
    ("simhash_near_dedup", stages.keep_one_of_each_group),
    ("benchmark_decontamination", stages.cut_benchmark_passages),
    ("secret_scans", stages.redact_secrets),
    ("best_fit_packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the packed chunks."""
    return stages.run_stages(spark, STAGES, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument("tables", help="the folder of the input tables")
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
