"""Mix sources to target weights with an exact word budget per source, using only Spark SQL.

Documents get a pseudorandom sampling hash and are range-partitioned by source and hash. Each source contributes as many
full epochs as fit in its budget; distributed prefix sums then locate the cutoff document of the final, partial epoch.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomcast.errors import InputError
from loomcast.llm.corpus import WHITESPACE_CHARS, WORD_PATTERN, text_or_empty
from loomcast.llm.workspace import TempWorkspace, store
from loomcast.runtime import broadcast_if_small

SEED = 42


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    workspace: TempWorkspace,
) -> DataFrame:
    """Add `<name>_before` for each value column: its exclusive prefix sum within the group.

    Rows are range-partitioned, so a large group spans many partitions. Each partition computes local sums, which are
    then offset by the totals of the preceding partitions. The ordering must have no ties and group keys must not be null.
    """

    def prefix_sum(name: str, window: Window) -> Column:
        return F.coalesce(
            F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        )

    partitioned = workspace.store(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "range", F.spark_partition_id()
        )
    )
    partition_keys = [*group_cols, "range"]
    totals = partitioned.groupBy(partition_keys).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    partition_window = Window.partitionBy(*group_cols).orderBy("range")
    row_window = Window.partitionBy(partition_keys).orderBy(*order_cols)
    offsets = totals.select(
        *partition_keys,
        *(
            prefix_sum(name, partition_window).alias(f"{name}_shift")
            for name in value_cols
        ),
    )
    running_totals = (
        (F.col(f"{name}_shift") + prefix_sum(name, row_window)).alias(f"{name}_before")
        for name in value_cols
    )
    return partitioned.join(offsets, partition_keys).select(
        *df.columns, *running_totals
    )


def _source_key() -> Column:
    """Return a non-null join key that sorts like `source`, with nulls last."""
    return F.coalesce(
        F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1")
    ).alias("source_key")


def _size() -> Column:
    return (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )


def _sampling_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col("doc_id").cast("long"), text_or_empty()).alias(
        "lot"
    )


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle`, round-robin in code point order with nulls last."""
    sources = documents.select(
        "source", _source_key(), F.lit(1).alias("sources")
    ).distinct()
    weight = F.get(
        F.lit([float(weight) for weight in cycle]),
        (F.col("sources_before") % len(cycle)).cast("int"),
    )
    with TempWorkspace(documents.sparkSession) as workspace:
        indexed_sources = with_running_totals(
            sources, [], ["source_key"], ["sources"], workspace
        )
        return store(indexed_sources.select("source", weight.alias("weight")))


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan: each document's stored word count and sampling hash (`lot`), and each source's cutoff.

    A source contributes `epochs` full passes plus a partial one. The partial pass includes the documents whose hash is
    below `last_lot`, and the first `last_words` words of the document with that hash.
    """

    sizes: DataFrame
    cuts: DataFrame
    seed: int

    def amounts(self) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target`, `taken` (words over all epochs) and `source` per input row."""
        size = F.col("size")
        sampling_hash = F.col("lot")
        cutoff_hash = F.col("last_lot")
        partial_words = (
            F.when(sampling_hash < cutoff_hash, size)
            .when(sampling_hash == cutoff_hash, F.least(size, "last_words"))
            .otherwise(0)
        )
        sampled_words = (F.col("epochs") * size + partial_words).alias("taken")
        rows = self.sizes.join(broadcast_if_small(self.cuts), "source_key")
        return rows.select(
            "doc_id", "size", "source_size", "target", sampled_words, "source"
        )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return the sampled documents with all their columns, once for each epoch that includes them.

        The cutoff document is truncated after its last sampled word, and `n_chars`, if present, is updated to match.
        """
        keyed = documents.select(
            F.struct("*").alias("row"), _source_key(), _sampling_hash(self.seed)
        )
        sampling_hash = F.col("lot")
        cutoff_hash = F.col("last_lot")
        cutoff_words = F.col("last_words").cast("int")
        in_partial_epoch = (sampling_hash < cutoff_hash) | (
            sampling_hash == cutoff_hash
        ) & (cutoff_words > 0)
        copies = F.array_repeat(
            F.lit(True),
            (F.col("epochs") + F.when(in_partial_epoch, 1).otherwise(0)).cast("int"),
        )
        rows = keyed.join(broadcast_if_small(self.cuts), "source_key")
        rows = rows.select("*", F.posexplode(copies).alias("epoch", "is_taken"))

        words = F.split(
            "row.text", f"(?<=[^{WHITESPACE_CHARS}])(?=[{WHITESPACE_CHARS}])"
        )
        truncated_text = F.array_join(F.slice(words, 1, cutoff_words), "")
        truncated_row = F.col("row").withField("text", truncated_text)
        if "n_chars" in documents.columns:
            truncated_row = truncated_row.withField(
                "n_chars",
                F.length(truncated_text).cast(documents.schema["n_chars"].dataType),
            )
        is_cutoff = (F.col("epoch") == F.col("epochs")) & (sampling_hash == cutoff_hash)
        return rows.select(
            F.when(is_cutoff, truncated_row).otherwise(F.col("row")).alias("row")
        ).select("row.*")


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    share: float,
    max_epochs: float,
    seed: int = SEED,
) -> MixPlan:
    """Plan a mix of `share` times the corpus word count, allocated across sources by `weights` (`source`, `weight`).

    Each source is capped at `max_epochs` times its size, and the excess is redistributed to the others by weight.
    Targets are rounded down to whole words. The mix is deterministic for the same rows and seed, regardless of
    partitioning.

    A null source is treated as its own source, and sources without a positive weight contribute nothing. Null or empty
    text has size 0, and long texts are counted in full. Null ids are allowed. Duplicate rows all count and split the
    remaining budget at a cutoff evenly, so the total may fall short by less than one word per duplicate. Empty input
    yields an empty mix.
    """
    if share < 0 or max_epochs <= 0:
        raise InputError(
            "The share must not be negative, and max_epochs must be positive."
        )
    sizes = store(
        documents.select(
            "doc_id", "source", _source_key(), _sampling_hash(seed), _size()
        )
    )
    with TempWorkspace(documents.sparkSession) as workspace:
        targets = workspace.store(
            _compute_source_targets(sizes, weights, share, max_epochs, workspace)
        )
        budget = F.floor("target")
        targets = targets.withColumn(
            "rest", F.coalesce(F.try_mod(budget, "source_size"), F.lit(0))
        )
        epochs = F.coalesce(
            F.try_divide(budget - F.col("rest"), "source_size"), F.lit(0)
        ).cast("long")

        hash_totals = sizes.groupBy("source_key", "lot").agg(
            F.sum("size").alias("words"), F.count("*").alias("copies")
        )
        cumulative = with_running_totals(
            hash_totals, ["source_key"], ["lot"], ["words"], workspace
        )
        remaining = F.col("rest") - F.col("words_before")
        cutoff_rows = cumulative.join(broadcast_if_small(targets), "source_key").filter(
            (remaining >= 0) & (remaining < F.col("words"))
        )
        cutoffs = cutoff_rows.select(
            "source_key", "lot", F.floor(remaining / F.col("copies"))
        )
        source_plans = targets.join(
            cutoffs.toDF("source_key", "last_lot", "last_words"), "source_key", "left"
        )
        return MixPlan(
            sizes, store(source_plans.withColumn("epochs", epochs).drop("rest")), seed
        )


def _compute_source_targets(
    sizes: DataFrame,
    weights: DataFrame,
    share: float,
    max_epochs: float,
    workspace: TempWorkspace,
) -> DataFrame:
    """Compute each source's `source_size` and `target` by water-filling: min(cap, weight * a common level).

    Sources reach their caps in ascending order of cap / weight. Capping any prefix of that order and allocating the
    remainder by weight gives a lower bound on the level, so the largest of these bounds is the true level.
    """
    positive_weights = (
        weights.filter(F.col("weight") > 0)
        .groupBy(_source_key())
        .agg(F.max("weight").alias("weight"))
    )
    sources = (
        sizes.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .join(positive_weights, "source_key", "left")
    )
    sources = workspace.store(
        sources.withColumn("cap", F.col("source_size") * float(max_epochs))
    )
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()

    weighted_sources = sources.dropna().withColumn(
        "full_at", F.col("cap") / F.col("weight")
    )
    cumulative = with_running_totals(
        weighted_sources, [], ["full_at", "source_key"], ["cap", "weight"], workspace
    )
    candidate_levels = F.try_divide(
        share * (total_words or 0) - F.col("cap_before"),
        F.lit(total_weight) - F.col("weight_before"),
    )
    level = cumulative.agg(F.max(candidate_levels)).first()[0] or 0.0
    target = F.least("cap", F.coalesce("weight", F.lit(0)) * level)
    return sources.select("source_key", "source_size", target.alias("target"))
