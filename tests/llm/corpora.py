"""Small synthetic corpora and pure-Python reference implementations of the operators."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Column names the operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "row row_id row_hash shard group node digest id size lot words features score raw key range host rule "
    "spans data copies target epoch source_key n_links vector item"
).split()


def create_documents_df(spark, rows):
    """Create a multi-partition DataFrame with conflicting columns from `(doc_id, text[, source])` rows."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return with_conflicting_columns(spark, table)


def with_conflicting_columns(spark, table):
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["extra"] * len(table), pa.string()))
    return spark.createDataFrame(table).coalesce(3)


def random_words(seed, num_words, vocab_size=5000):
    rng = random.Random(seed)
    return [
        f"w{rng.randrange(vocab_size)}é"[: rng.choice((5, 5, 6))]
        for _ in range(num_words)
    ]


def apply_random_edits(words, seed, num_edits):
    rng, words = random.Random(seed), list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return words


def edge_case_rows():
    """Return rows with nulls, blank texts, duplicates, an ID collision, extreme IDs, and periodic or very long texts."""
    passage = " ".join(random_words("odd", 60))
    long_text = " ".join(random_words("long", 40_000))
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r"),
        (None, None),
        (None, passage),
        (9004, passage),
        (9004, passage),
        (9004, "another text under the same id"),
        (-(2**63), f"\n{passage.upper()}\N{NO-BREAK SPACE}tail "),
        (2**63 - 2, passage.replace(" ", "\t\t")),
        (9005, "la " * 300),
        (9006, "la " * 20 + "di da " * 150),
        (9007, "di da " * 9 + "x" * 700),
        (9008, long_text),
        (9009, "\x00 \N{GRINNING FACE} " + long_text[-900:]),
    ]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def assert_rows_equal(df, expected):
    assert Counter(map(tuple, df.collect())) == Counter(expected)


def linked_classes(ids, edges):
    """Return (smallest ID in the connected component, degree) for each row, given edges as pairs of row indices."""
    parents = {}
    degrees = Counter(row_idx for edge in edges for row_idx in edge)

    def find_root(node):
        while node in parents:
            node = parents[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(ids[src]), find_root(ids[dst])))
        if low != high:
            parents[high] = low
    return [
        (find_root(node_id), degrees[row_idx]) for row_idx, node_id in enumerate(ids)
    ]


def reference_jaccard_dedup(rows, shingle_size=5, threshold_pct=75):
    shingle_sets = []
    inverted_index = defaultdict(list)
    for row_idx, (doc_id, text) in enumerate(rows):
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(words[pos : pos + shingle_size])
                for pos in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
        for shingle in shingle_sets[-1] if doc_id is not None else ():
            inverted_index[shingle].append(row_idx)
    candidate_pairs = {
        pair
        for postings in set(map(tuple, inverted_index.values()))
        for pair in combinations(postings, 2)
    }
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= threshold_pct * len(shingle_sets[a] | shingle_sets[b])
    ]
    components = linked_classes([doc_id for doc_id, _ in rows], edges)
    return [
        (doc_id, len(shingles), *component)
        for (doc_id, _), shingles, component in zip(rows, shingle_sets, components)
    ]


def reference_window_removal(rows, window_size=13):
    ranked_docs = [
        (float("inf") if doc_id is None else doc_id, doc_id, split_words(text))
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for rank, _, words in sorted(ranked_docs, key=lambda row: row[0]):
        for pos in range(len(words) - window_size + 1):
            min_rank_by_window.setdefault(tuple(words[pos : pos + window_size]), rank)
    results = []
    for rank, doc_id, words in ranked_docs:
        starts = (
            pos
            for pos in range(len(words) - window_size + 1)
            if min_rank_by_window[tuple(words[pos : pos + window_size])] < rank
        )
        removed_positions = {
            pos + offset for pos in starts for offset in range(window_size)
        }
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        results.append((doc_id, len(words), len(removed_positions), deduped_text))
    return results


def reference_byte_removal(rows, window_size=200):
    encoded_texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(data[pos : pos + window_size])
        for data in encoded_texts
        for pos in range(len(data) - window_size + 1)
    )
    results = []
    for (doc_id, _), data in zip(rows, encoded_texts):
        removal_mask = bytearray(len(data))
        for pos in range(len(data) - window_size + 1):
            if window_counts[hash(data[pos : pos + window_size])] > 1:
                removal_mask[pos : pos + window_size] = b"\1" * window_size
        spans = tuple(run.span() for run in re.finditer(b"\1+", removal_mask))
        results.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results
