"""Queries that run each corpus operator on the tables in a data directory. Each takes `(spark, data_dir)`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomcast.llm import toxicity
from loomcast.llm.byte_repeats import remove_repeated_bytes
from loomcast.llm.decontamination import build_contamination_report
from loomcast.llm.embedding_dedup import find_embedding_components
from loomcast.llm.html_text import extract_main_text
from loomcast.llm.jaccard_join import find_jaccard_components
from loomcast.llm.mixing import MixPlan, assign_cyclic_weights, plan_mix
from loomcast.llm.recompression import remove_repeated_windows
from loomcast.llm.token_files import read_token_files, write_token_files
from loomcast.llm.url_rules import ALLOW, BLOCK, RULE_SCHEMA, apply_url_rules
from loomcast.operators.frames import create_small_df
from loomcast.runtime import new_output_folder
from loomcast.sources import files

URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_EPOCHS = 2


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(files.join(data_dir, f"{table}.parquet"))


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out to evaluate the classifier."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def fit_toxicity_model(documents: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Fit the toxicity classifier on the labels in `data_dir`, excluding the holdout set."""
    return toxicity.fit_toxicity(
        documents,
        read(documents.sparkSession, data_dir, "labels").filter(~is_held_out()),
    )


def plan_standard_mix(documents: DataFrame) -> MixPlan:
    """Plan a mix 1.5 times the corpus size, with source weights cycling through 5, 2, 1 and at most two epochs each."""
    return plan_mix(
        documents,
        assign_cyclic_weights(documents, SOURCE_WEIGHTS),
        MIX_SHARE,
        MAX_EPOCHS,
    )


def write_and_digest_tokens(
    documents: DataFrame, location: str | None = None
) -> DataFrame:
    """Write token files (to a new directory by default) and read back each document's offset, length and checksum."""
    location = location or new_output_folder(documents.sparkSession, "tokens")
    write_token_files(documents, location)
    tokens = read_token_files(documents.sparkSession, location)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    extracted = extract_main_text(
        read(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def token_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files and return each document's position in them, with a checksum of its token ids."""
    return write_and_digest_tokens(read(spark, data_dir, "documents"))


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of edges in the similarity graph."""
    return find_jaccard_components(read(spark, data_dir, "documents"))


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `URL_RULES` and return the allow/block verdict for each page."""
    return apply_url_rules(
        read(spark, data_dir, "pages"), create_small_df(spark, URL_RULES, RULE_SCHEMA)
    ).drop("url")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, its predicted label and whether it is in the holdout set."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    scores = fit_toxicity_model(documents, data_dir).score(documents)
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as duplicates of earlier documents, and hash the remaining text."""
    deduplicated = remove_repeated_windows(read(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a passage from the benchmark."""
    return build_contamination_report(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in long repeated substrings, and hash the remaining bytes."""
    return remove_repeated_bytes(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that `plan_standard_mix` samples from each document."""
    return plan_standard_mix(read(spark, data_dir, "documents")).amounts()


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate cluster and whether it is the representative to keep."""
    return find_embedding_components(read(spark, data_dir, "embeddings"))
