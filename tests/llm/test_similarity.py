"""Test the Jaccard join and embedding deduplication against brute-force all-pairs comparisons."""

import random

import numpy as np
import pyarrow as pa
import pytest

from loomcast.llm import queries
from loomcast.llm.cap_filters import CapFilters, normalize_rows
from loomcast.llm.census import HashCooccurrenceIndex
from loomcast.llm.embedding_dedup import find_embedding_components
from loomcast.llm.jaccard_join import drop_near_duplicates, find_jaccard_components
from loomcast.llm.linking import connected_components
from loomcast.llm.workspace import TempWorkspace
from loomcast.operators.frames import create_small_df
from tests.llm.corpora import (
    create_documents_df,
    apply_random_edits,
    linked_classes,
    edge_case_rows,
    reference_jaccard_dedup,
    random_words,
    assert_rows_equal,
    with_conflicting_columns,
)
from tests.support import read_rows

EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def make_near_duplicate_rows():
    """Build edited copies above and below the threshold, a chain of overlapping texts, and texts sharing boilerplate."""
    original = random_words("original", 150)
    stream = random_words("stream", 600)
    boilerplate = random_words("boilerplate", 40)
    texts = [apply_random_edits(original, n, n % 7) for n in range(160)]
    texts += [stream[offset : offset + 100] for offset in range(0, 500, 11)]
    texts += [boilerplate + random_words(n, n % 30) for n in range(70)]
    texts += [["One", "two"], ["one", "TWO"], ["one", "two", "three"], ["É"], ["é"]]
    ids = random.Random(2).sample(range(5000), len(texts))
    return [(doc_id, " ".join(words)) for doc_id, words in zip(ids, texts)]


def create_embeddings_df(spark, rows):
    table = pa.Table.from_pylist(
        [dict(zip(EMBEDDING_SCHEMA.names, row)) for row in rows], EMBEDDING_SCHEMA
    )
    return with_conflicting_columns(spark, table)


def make_vectors_at_cosine(unit_vectors, cosine, rng):
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalize_rows(
        orthogonal
        - (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def reference_cosine_components(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    components = linked_classes(
        ids.tolist(), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    return [
        (vec_id, n_links, root, vec_id == root)
        for vec_id, (root, n_links) in zip(ids.tolist(), components)
    ]


def test_connected_components_of_long_chains_and_star_graph(spark):
    path = random.Random(3).sample(range(1000, 2000), 120)
    edges = [
        *zip(path, path[1:]),
        *((n, n + 1) for n in range(60)),
        *((999, n) for n in range(500, 600)),
    ]
    edges_df = create_small_df(
        spark, [(max(edge), min(edge)) for edge in edges], "node long, root long"
    )
    roots = [root for root, _ in linked_classes(list(range(2000)), edges)]
    with TempWorkspace(spark) as workspace:
        assert_rows_equal(
            connected_components(edges_df, workspace),
            [edge for edge in enumerate(roots) if edge[0] != edge[1]],
        )


@pytest.mark.parametrize(
    "size, percent, group_members", [(5, 75, 256), (5, 75, 6), (2, 50, 100)]
)
def test_jaccard_components_match_brute_force(spark, size, percent, group_members):
    rows = make_near_duplicate_rows() + edge_case_rows()
    actual_df = find_jaccard_components(
        create_documents_df(spark, rows), size, percent / 100, group_members
    )
    assert_rows_equal(actual_df, reference_jaccard_dedup(rows, size, percent))


def test_drop_near_duplicates_keeps_one_document_at_exact_threshold(spark):
    rows = [
        (4, "a b c d e f g h"),
        (2, "a b c d e f g"),
        (1, "a b c d e f"),
        (7, None),
        (8, ""),
        (None, "a b c d e f"),
    ]
    documents_df = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert_rows_equal(
        deduplicated_df,
        [tuple(row) for row in documents_df.collect() if row.doc_id != 4],
    )


def test_jaccard_query_matches_reference_on_sample_data(
    spark, sample_dir, sample_texts
):
    assert_rows_equal(
        queries.ngram_jaccard_join(spark, sample_dir),
        reference_jaccard_dedup(sample_texts),
    )


def test_list_decode_returns_exactly_the_filters_above_threshold():
    filters = CapFilters(dimension=12, blocks=3, codewords=7, seed=1, height=0.6)
    codebook = filters.codebook(0)
    unit_vectors = normalize_rows(np.random.default_rng(0).standard_normal((200, 12)))
    directions = (
        codebook[0][:, :, None, None]
        + codebook[1][:, None, :, None]
        + codebook[2][:, None, None, :]
    ).reshape(12, -1)
    assert np.allclose(np.linalg.norm(directions, axis=0), 1, atol=1e-5)
    above_threshold = unit_vectors @ directions > filters.height
    row_indices, filter_ids = filters.list_decode(unit_vectors, codebook, 0)
    buckets = sorted(
        row_indices[filter_ids == filter_id].tolist() for filter_id in set(filter_ids)
    )
    assert buckets == sorted(
        np.flatnonzero(column).tolist() for column in above_threshold.T if column.any()
    )


def test_cooccurrence_index_groups_ids_only_by_shared_hash(spark):
    rng = np.random.default_rng(4)
    hashes = rng.choice(rng.integers(2**64, size=400, dtype=np.uint64), 600)
    index = HashCooccurrenceIndex(7)
    ids = np.arange(-300, 300)
    requests = pa.concat_tables(
        index.ask(hashes[start::3], ids[start::3]) for start in range(3)
    )
    actual = (
        index.answer(spark.createDataFrame(requests))
        .toPandas()
        .groupby("place")["holder"]
    )
    expected = (ids[hashes == hash_value].tolist() for hash_value in np.unique(hashes))
    assert sorted(sorted(group) for _, group in actual) == sorted(
        group for group in expected if len(group) > 1
    )


def test_embedding_pairs_have_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(5)
    bases = normalize_rows(rng.standard_normal((1500, 64)))
    neighbors = np.vstack(
        [
            make_vectors_at_cosine(bases[:1000], 0.9301, rng),
            make_vectors_at_cosine(bases[1000:], 0.9299, rng),
        ]
    )
    rows = [
        (n, (vector * (1 + n % 9)).tolist(), 0)
        for n, vector in enumerate(np.vstack([bases, neighbors]))
    ]
    matched = {
        row.vec_id: row
        for row in find_embedding_components(
            create_embeddings_df(spark, rows)
        ).collect()
        if row.n_links
    }
    assert all(
        row.n_links == 1 and row.component_id == vec_id % 1500 < 1000
        for vec_id, row in matched.items()
    )
    assert len(matched) >= 0.985 * 2000


def test_large_near_duplicate_groups_count_each_edge_once(spark):
    rng = np.random.default_rng(6)
    centroids = np.repeat(normalize_rows(rng.standard_normal((2, 20))), 150, axis=0)
    vectors = np.vstack(
        [
            make_vectors_at_cosine(centroids, 0.995, rng),
            centroids[::5],
            rng.standard_normal((100, 20)),
        ]
    )
    rows = [(7 * n % 461, vector.tolist(), n % 2) for n, vector in enumerate(vectors)]
    assert_rows_equal(
        find_embedding_components(create_embeddings_df(spark, rows), group_members=16),
        reference_cosine_components(rows),
    )


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0], 2),
        (23, [1.0, 2.0, 0.0], 1),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows] + [
        (None, 0, None, True)
    ]
    rows += [
        (None, [1.0, 2.0], 1),
        (31, [1.0, 2.0], 1),
        (31, [1.0, 2.0], 1),
        (30, [1e300, 2e300], 1),
    ]
    expected += [(31, 2, 30, False), (31, 2, 30, False), (30, 2, 30, True)]
    assert_rows_equal(
        find_embedding_components(create_embeddings_df(spark, rows)), expected
    )


def test_embedding_query_matches_reference_on_sample_data(spark, sample_dir):
    rows = [
        (row["vec_id"], row["embedding"], row["label"])
        for row in read_rows(sample_dir, "embeddings")
    ]
    assert_rows_equal(
        queries.embedding_near_dedup(spark, sample_dir),
        reference_cosine_components(rows),
    )


def test_empty_input_returns_no_rows(spark):
    assert find_jaccard_components(create_documents_df(spark, [])).collect() == []
    assert find_embedding_components(create_embeddings_df(spark, [])).collect() == []
