"""Tests for the Jaccard similarity join and connected components against brute force."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest

from ordermill.llm import jaccard
from ordermill.llm.components import connected_components
from ordermill.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_pairs,
    with_components,
)
from ordermill.llm.queries import near_duplicate_components
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    make_documents,
    edge_case_rows,
    random_words,
    sample_rows,
    with_colliding_columns,
    words_of,
)
from tests.support import make_df, rows_of


def make_shingles(text, width=5):
    words = words_of(text)
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def reference_edges(sets, threshold):
    inverted_index = defaultdict(list)
    for doc_id, shingles in enumerate(sets):
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    return [
        (a, b, overlap)
        for (a, b), overlap in sorted(overlaps.items())
        if Fraction(overlap, len(sets[a]) + len(sets[b]) - overlap)
        >= Fraction(str(threshold))
    ]


def reference_clusters(nodes, edges):
    clusters = {node: {node} for node in nodes}
    for a, b, *_ in edges:
        merged = clusters[a] | clusters[b]
        clusters.update(dict.fromkeys(merged, merged))
    return clusters


def reference_components(texts, config):
    sets = [make_shingles(text, config.width) for text in texts]
    clusters = reference_clusters(
        range(len(sets)), reference_edges(sets, config.threshold)
    )
    return [
        (n, len(sets[n]), min(members), len(members)) for n, members in clusters.items()
    ]


@pytest.fixture(scope="module")
def drifting_texts():
    """Clusters of texts built by successive edits, many close to the similarity threshold."""
    rng = random.Random(1)
    footer = random_words(rng, 12)
    texts = [
        random_words(rng, length) + footer * (length % 2)
        for length in (3, 9, 20, 41, 60, 121)
    ]
    for _ in range(400):
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(3)):
            pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            words[pos : pos + rng.randrange(4)] = random_words(
                rng, rng.randrange(4), vocabulary=3
            )
        texts.append(words)
    rng.shuffle(texts)
    return [rng.choice(" \n").join(words) for words in texts]


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(hot_documents=20),
        SimilarityConfig(threshold=0.9, width=2),
    ],
)
def test_components_match_brute_force(spark, drifting_texts, similarity):
    result = with_components(make_documents(spark, drifting_texts), similarity).drop(
        "text", "source"
    )
    assert rows_of(result) == reference_components(drifting_texts, similarity)


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, drifting_texts):
    sets = [make_shingles(text) for text in drifting_texts]
    representatives = [sets.index(shingles) if shingles else None for shingles in sets]
    pairs, members = find_similar_pairs(make_documents(spark, drifting_texts))
    expected = [
        edge
        for edge in reference_edges(sets, 0.75)
        if {*edge[:2]} <= {*representatives}
    ]
    assert rows_of(pairs, "left_id", "right_id", "overlap") == expected
    assert 0.75 == min(rows_of(pairs, "similarity"))[0]
    assert rows_of(members, "doc_id", "representative") == list(
        enumerate(representatives)
    )


def test_large_cluster_avoids_all_pairs_comparison(spark, dice, monkeypatch):
    original = random_words(dice, 100)
    edits = ((dice.randrange(100), f"edit{n}") for n in range(2_000))
    texts = [
        original,
        *([*original[:pos], word, *original[pos + 1 :]] for pos, word in edits),
    ]
    candidate_counts = []
    original_links_among = jaccard._links_among

    def spy_links_among(pairs, *args):
        candidate_counts.append(pairs.count())
        return original_links_among(pairs, *args)

    monkeypatch.setattr(jaccard, "_links_among", spy_links_among)
    deduplicated = drop_near_duplicates(make_documents(spark, map(" ".join, texts)))
    assert rows_of(deduplicated, "doc_id") == [(0,)]
    assert sum(candidate_counts) < 10 * len(texts)


def test_components_of_edge_case_rows(odd_docs):
    result = with_components(
        with_colliding_columns(odd_docs, "n_shingles", "component_id")
    )
    assert_colliding_columns_preserved(result)
    assert rows_of(result, "doc_id", "n_shingles", "component_id") == [
        (-(2**63), 1, -(2**63)),
        (1, 0, 1),
        (2, 0, 2),
        (3, 0, 3),
        (4, 1, 4),
        (4, 1, 4),
        (5, 1, 4),
        (5, 5, 5),
        (2**63 - 1, len(make_shingles(edge_case_rows()[-1][1])), 2**63 - 1),
        (None, 0, None),
        (None, 2, None),
    ]


def test_deduplication_keeps_one_copy_and_all_blank_documents(odd_docs):
    docs = with_colliding_columns(odd_docs)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert_colliding_columns_preserved(deduplicated)
    expected_ids = [-(2**63), 1, 2, 3, 4, 5, 2**63 - 1, None, None]
    assert rows_of(deduplicated, "doc_id") == [(doc_id,) for doc_id in expected_ids]


def test_empty_input_returns_no_components(no_docs):
    assert (
        with_components(no_docs).collect()
        == drop_near_duplicates(no_docs).collect()
        == []
    )


def test_rejects_out_of_range_threshold():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)


def test_components_of_chain_star_and_random_graphs(spark, dice):
    edges = [(n, n + 1) for n in range(150)] + [(1000, n) for n in range(1001, 1300)]
    edges += [(dice.randrange(-200, 0), dice.randrange(-200, 0)) for _ in range(120)]
    components = defaultdict(set)
    for node, label in connected_components(
        make_df(spark, "a BIGINT, b BIGINT", edges)
    ).collect():
        components[label].add(node)
    actual = {node: members for members in components.values() for node in members}
    assert actual == reference_clusters(
        {node for edge in edges for node in edge}, edges
    )
    assert all(label in members for label, members in components.items())


def test_sample_corpus_components_match_brute_force(spark, sample_data):
    docs = sorted(sample_rows(sample_data, "documents"), key=lambda doc: doc["doc_id"])
    expected = reference_components([doc["text"] for doc in docs], SimilarityConfig())
    assert rows_of(near_duplicate_components(spark, sample_data)) == expected
