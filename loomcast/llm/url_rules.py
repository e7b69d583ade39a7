"""Allow and block rules for URLs, applied by a sort-merge range join.

Host labels are reversed to form the sort key (`www.example.net` becomes `net.example.www.`), so a host and all its
subdomains form one interval of keys with a common prefix. URLs and rules are range-partitioned and sorted together.
A single scan then keeps a stack of the active rule hosts, so neither side is broadcast or fully loaded into memory.
"""

from __future__ import annotations

import string
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomcast.runtime import SHUFFLE_PARTITIONS_SETTING

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"

SAMPLES_PER_RANGE = 32
_MIN_SALT = -(2**63)


def apply_url_rules(
    pages_df: DataFrame, rules_df: DataFrame, default_verdict: str = ALLOW
) -> DataFrame:
    """Assign each `url` the verdict of the longest matching rule in `rules_df` (`host`, `path`, `verdict`).

    Returns one row per input row with `page_id`, `url`, `host`, `path`, `rule` (its host and path, or null) and
    `verdict`, which is `default_verdict` if no rule matches. The host runs from the first `://` to `/`, `?` or `#`,
    with A to Z lower-cased, and the path from there to `?` or `#`. A rule matches its host and all subdomains if its
    path is a prefix of the URL's path. Ties in length go to the more specific host, and among duplicate rules `block`
    takes precedence.

    A null URL, or one without `://`, has an empty host and path and matches no rule. Rules without a host or verdict
    are ignored, and a null path matches all paths. Null ids and duplicate rows are preserved. Empty input gives an
    empty result.
    """
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    urls_df = pages_df.select(
        "page_id", "url", _ascii_lower(host).alias("host"), path.alias("path")
    )
    # Salting lets a partition boundary fall within a single host, which spreads a hot host over many tasks.
    urls_df = urls_df.withColumns(
        {
            "key": _reverse_host_labels(),
            "salt": F.xxhash64("page_id", "url"),
            "is_url": F.lit(True),
        }
    )
    get_range_id = _build_range_partitioner(urls_df)

    valid_rules_df = rules_df.filter(
        (F.col("host") != "") & F.col("verdict").isNotNull()
    )
    valid_rules_df = valid_rules_df.select(
        _ascii_lower("host").alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )
    valid_rules_df = valid_rules_df.withColumns(
        {"key": _reverse_host_labels(), "is_url": F.lit(False)}
    )
    # "/" follows "." in code point order, so it gives the exclusive upper bound of a key's interval.
    first_range, last_range = (
        get_range_id(key, F.lit(_MIN_SALT))
        for key in ("key", _reverse_host_labels("/"))
    )
    replicated_rules_df = valid_rules_df.withColumn(
        "range", F.explode(F.sequence(first_range, last_range))
    )

    combined_df = urls_df.withColumn("range", get_range_id("key", "salt")).unionByName(
        replicated_rules_df, allowMissingColumns=True
    )
    sorted_df = (
        combined_df.drop("salt")
        .repartition("range")
        .sortWithinPartitions("key", "is_url")
    )
    output_template_df = combined_df.select(
        "page_id", "url", "host", "path", F.col("verdict").alias("rule"), "verdict"
    )
    return sorted_df.mapInArrow(
        lambda batches: _match_sorted_urls(batches, default_verdict),
        output_template_df.schema,
    )


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _reverse_host_labels(suffix: str = ".") -> Column:
    return F.concat(F.array_join(F.reverse(F.split("host", r"\.")), "."), F.lit(suffix))


def _build_range_partitioner(urls_df: DataFrame):
    """Return a UDF that maps a key and salt to a range id, using a bounded sample to balance the range sizes."""
    num_partitions = int(urls_df.sparkSession.conf.get(SHUFFLE_PARTITIONS_SETTING))
    sample = (
        urls_df.select("key", "salt")
        .orderBy(F.xxhash64("salt"))
        .limit(num_partitions * SAMPLES_PER_RANGE)
        .collect()
    )
    boundaries = sorted(map(tuple, sample))[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]

    @F.arrow_udf("int")
    def get_range_id(keys: pa.Array, salts: pa.Array) -> pa.Array:
        return pa.array(
            [
                bisect_left(boundaries, salted_key)
                for salted_key in zip(keys.to_pylist(), salts.to_pylist())
            ],
            pa.int32(),
        )

    return get_range_id


class _ActiveRuleStack:
    """Stack of the nested hosts whose intervals contain the current key, with verdicts by path length and path."""

    def __init__(self) -> None:
        self._stack: list[tuple[str, str, dict[int, dict[str, str]]]] = []

    def advance(self, key: str) -> None:
        while self._stack and not key.startswith(self._stack[-1][0]):
            self._stack.pop()

    def add(self, key: str, host: str, path: str, verdict: str) -> None:
        if not self._stack or self._stack[-1][0] != key:
            self._stack.append((key, host, {}))
        verdicts = self._stack[-1][2].setdefault(len(path), {})
        if verdicts.get(path) != BLOCK:
            verdicts[path] = verdict

    def longest(self, path: str, default_verdict: str) -> tuple[str | None, str]:
        matches = (
            (host + path[:length], verdicts[path[:length]])
            for _, host, verdicts_by_length in reversed(self._stack)
            for length, verdicts in verdicts_by_length.items()
            if path[:length] in verdicts
        )
        return max(
            matches, key=lambda match: len(match[0]), default=(None, default_verdict)
        )


def _match_sorted_urls(
    batches: Iterator[pa.RecordBatch], default_verdict: str
) -> Iterator[pa.RecordBatch]:
    active_rules = _ActiveRuleStack()
    for batch in batches:
        matches = []
        columns = (
            batch[name].to_pylist()
            for name in ("is_url", "key", "host", "path", "verdict")
        )
        for is_url, key, host, path, verdict in zip(*columns):
            active_rules.advance(key)
            if is_url:
                matches.append(active_rules.longest(path, default_verdict))
            else:
                active_rules.add(key, host, path, verdict)
        url_batch = batch.filter(batch["is_url"]).select(
            ["page_id", "url", "host", "path"]
        )
        for i, name in enumerate(("rule", "verdict")):
            url_batch = url_batch.append_column(
                name, pa.array([match[i] for match in matches], pa.string())
            )
        yield url_batch
