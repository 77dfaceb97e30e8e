"""From raw documents to a training mix: filter, deduplicate, decontaminate, pseudonymise, mix.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns and
passes extra columns through unchanged. See each operator for how it handles nulls, blank texts
and duplicate rows. Empty input produces empty output.

Run it with ``python corpus_pipeline.py TABLES OUTPUT``, or through spark-submit.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, coalesce

from ordersynth.llm import queries
from ordersynth.llm.decontamination import LeakDetector
from ordersynth.llm.near_duplicates import drop_near_duplicates
from ordersynth.llm.surrogates import pseudonymise
from ordersynth.session import build_session
from ordersynth.sources.scratch import ScratchTable


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above their language's toxicity threshold. Keep texts with no words."""
    return queries.fit_toxicity(spark, docs, sf_dir).drop_toxic(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per group of near duplicates. All texts with no words form a single group."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Keep texts with no words."""
    return LeakDetector(queries.read(spark, sf_dir, "benchmark")).drop_contaminated(
        docs
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace personal data with surrogates and recompute ``n_chars``. No rows are dropped."""
    pseudonymised_df = pseudonymise(docs, queries.get_surrogate_key(spark))
    text_length = char_length("text").cast("long")
    return pseudonymised_df.withColumn("n_chars", coalesce(text_length, "n_chars"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents into shuffled shards in which each source has its target weight."""
    return queries.plan_mixture(docs).texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", replace_personal_data),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising the output of each stage."""
    (_, first_stage), *remaining_stages = STAGES
    corpus_table = ScratchTable(
        first_stage(spark, queries.read(spark, sf_dir), sf_dir), "corpus"
    )
    for _, stage in remaining_stages:
        corpus_table.replace(stage(spark, corpus_table.rows, sf_dir))
    return corpus_table.rows


def main() -> None:
    """Run the pipeline and write the training mix as Parquet, partitioned by shard."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument(
        "output", help="new folder for the mix, with a subfolder for each shard"
    )
    options = parser.parse_args()
    mix_df = run(build_session(), options.tables).sortWithinPartitions(
        "shard", "position", "place"
    )
    mix_df.write.partitionBy("shard").parquet(options.output)


if __name__ == "__main__":
    main()
