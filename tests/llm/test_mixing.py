"""Tests for source mixing against independently computed targets."""

from collections import Counter

import pytest

from ordermill.llm.mixing import (
    Mixture,
    cycled_weights,
    mix_sources,
    named_weights,
    compute_sampling_rates,
    with_copy_counts,
)
from ordermill.llm.queries import MIXTURE, source_mixture
from ordermill.operators import skew
from tests.llm.corpus import (
    DOCUMENTS_DDL,
    assert_colliding_columns_preserved,
    edge_case_rows,
    sample_rows,
    with_colliding_columns,
    words_of,
)
from tests.support import make_df, rows_of


def reference_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    targets, budget = {}, 1.5 * sum(sizes.values())
    while True:
        quotas = {
            name: budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped = [name for name in weights if quotas[name] > 2 * sizes[name]]
        if not capped:
            return targets | quotas
        for name in capped:
            targets[name] = 2 * sizes[name]
            budget -= targets[name]
            del weights[name]


def make_one_document_per_source(spark, sizes):
    return make_df(
        spark, DOCUMENTS_DDL, [(0, "w " * size, name) for name, size in sizes.items()]
    )


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark, dice):
    names = [None, "", "B", "a", "é", "\uffff", "😀", *(f"s{n}" for n in range(30))]
    sizes = {name: int(1.3 ** dice.randrange(30)) - 1 for name in names}
    actual = rows_of(
        compute_sampling_rates(make_one_document_per_source(spark, sizes), MIXTURE),
        "source",
        "target",
    )
    assert dict(actual) == pytest.approx(reference_targets(sizes))


@pytest.mark.parametrize(
    ("volume", "rates"), [(0.5, [1.5, 0.5, 0]), (9, [4, 4, 0]), (0, [0] * 3)]
)
def test_named_weights(spark, volume, rates):
    docs = make_one_document_per_source(spark, {"a": 10, "b": 10, None: 20})
    result = compute_sampling_rates(
        docs, Mixture(named_weights({"a": 3, "b": 1}), volume)
    )
    assert [rate for _, rate in rows_of(result, "source", "rate")] == pytest.approx(
        rates
    )


def test_fractional_upsampling_depends_on_rate_and_seed_but_not_partitioning(spark):
    docs = spark.range(8_000).selectExpr(
        "id AS doc_id", "'w w' AS text", "'a' AS source"
    )

    def count_copies(df, seed):
        mixed = mix_sources(df, Mixture(cycled_weights([1]), volume=2.25, seed=seed))
        return Counter(rows_of(mixed, "doc_id"))

    baseline = count_copies(docs, 0)
    assert Counter(baseline.values()) == pytest.approx({2: 6_000, 3: 2_000}, abs=150)
    assert baseline == count_copies(docs.repartition(7), 0) != count_copies(docs, 1)


@pytest.mark.parametrize("table_bytes", [0, skew.BROADCAST_LIMIT_BYTES + 1])
def test_edge_case_rows_are_replicated_unchanged_by_copy_count(
    odd_docs, monkeypatch, table_bytes
):
    monkeypatch.setattr(skew, "size_in_bytes", lambda _table: table_bytes)
    docs = with_colliding_columns(odd_docs, "size", "target", "copies")
    copy_counts = with_copy_counts(docs, MIXTURE)
    mixed = mix_sources(docs, MIXTURE)
    assert_colliding_columns_preserved(copy_counts)
    rows = rows_of(copy_counts, *odd_docs.columns, "size", "copies")
    expected = [(*row, len(words_of(row[1]))) for row in edge_case_rows()]
    assert Counter(row[:4] for row in rows) == Counter(expected)
    assert mixed.dtypes == docs.dtypes
    assert rows_of(mixed, *odd_docs.columns) == [
        row[:3] for row in rows for _ in range(row[4])
    ]


def test_input_without_words_returns_empty_mixture(spark, no_docs):
    for docs in (no_docs, make_one_document_per_source(spark, {"a": 0})):
        assert mix_sources(docs, MIXTURE).collect() == []


def test_sample_corpus_approximates_targets_without_python_udfs(
    spark, large_sample_data, capsys
):
    sizes = Counter()
    sum_squares = Counter()
    sampled = Counter()
    docs = {doc["doc_id"]: doc for doc in sample_rows(large_sample_data, "documents")}
    mixture = source_mixture(spark, large_sample_data)
    rows = [(docs.pop(row.doc_id), row) for row in mixture.collect()]
    for doc, row in rows:
        assert row.taken in (0, row.size, 2 * row.size) and row.size == len(
            words_of(doc["text"])
        )
        sizes[doc["source"]] += row.size
        sum_squares[doc["source"]] += row.size**2
        sampled[doc["source"]] += row.taken
    targets = reference_targets(sizes)
    assert not docs
    assert {doc["source"]: row.target for doc, row in rows} == pytest.approx(targets)
    assert {doc["source"]: row.source_size for doc, row in rows} == sizes
    assert all(
        abs(sampled[name] - targets[name]) <= 2 * sum_squares[name] ** 0.5
        for name in sizes
    )
    mixture.explain()
    assert "Python" not in capsys.readouterr().out
