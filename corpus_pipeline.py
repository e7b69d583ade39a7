"""Convert raw documents to token files: drop toxic, near-duplicate and contaminated documents, then mix and tokenize.

spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from loomcast.llm import decontamination, jaccard_join, queries
from loomcast.llm.workspace import TempWorkspace, store
from loomcast.runtime import clear_scratch
from loomcast.sources import files


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the labels in `sf_dir` and drop flagged documents. Without labels, keep all."""
    return queries.fit_toxicity_model(docs, sf_dir).drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each group of near-duplicates. Documents with no words or no id are always kept."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in `sf_dir`. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, queries.read(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop, repeat or truncate documents so that each source meets its target. Repeated documents keep their id."""
    return queries.plan_standard_mix(docs).apply(docs)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, location: str | None = None
) -> DataFrame:
    """Write the token files and return an index of their rows. A null or empty text encodes to just the end token."""
    return queries.write_and_digest_tokens(docs, location)


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(
    spark: SparkSession, sf_dir: str, token_location: str | None = None
) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Each stage reads the Parquet output of the previous one."""
    docs = queries.read(spark, sf_dir, "documents")
    *preprocessing_stages, (_, final_stage) = STAGES
    with TempWorkspace(spark) as workspace:
        for _, stage in preprocessing_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
        return store(final_stage(spark, docs, sf_dir, token_location))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="holds documents.parquet, labels.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="gets the new folders `tokens` and `index`")
    args = parser.parse_args()
    spark = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    try:
        index_df = run(spark, args.data_dir, files.join(args.output_dir, "tokens"))
        index_df.write.parquet(files.join(args.output_dir, "index"))
    finally:
        clear_scratch(spark)


if __name__ == "__main__":
    main()
