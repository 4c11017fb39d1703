"""Tests for sharding: size balance, contiguous slots, grouping and output files."""

import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ordermill.llm import sharding
from ordermill.llm.queries import document_shards
from ordermill.llm.sharding import RANGES_PER_SHARD, with_shards, write_shards
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    make_documents,
    edge_case_rows,
    sample_rows,
    with_colliding_columns,
)
from tests.support import rows_of


def shard_documents(docs, num_shards):
    sized_df = docs.withColumn("size", F.zeroifnull(F.length("text")) + 1)
    return with_shards(sized_df, num_shards, F.col("size"))


def assert_balanced_and_gapless(sharded_df, num_shards):
    rows = rows_of(sharded_df, "shard", "slot", "size")
    mean_size = sum(size for *_, size in rows) / num_shards
    tolerance = max(2 * mean_size / RANGES_PER_SHARD, *(size for *_, size in rows))
    assert {shard for shard, *_ in rows} <= set(range(num_shards))
    for shard_id in range(num_shards):
        shard_rows = [(slot, size) for shard, slot, size in rows if shard == shard_id]
        assert [slot for slot, _ in shard_rows] == list(range(len(shard_rows)))
        assert abs(sum(size for _, size in shard_rows) - mean_size) <= tolerance


@pytest.fixture
def skewed(spark, dice):
    """Skewed documents: one text makes up a third of the rows, and every other text appears twice."""
    unique_texts = [f"{n:0{int(1 + 60 * dice.random() ** 4)}}" for n in range(4_000)]
    return make_documents(
        spark, [*unique_texts, *unique_texts, *["a text copied often"] * 4_000]
    ).repartition(2)


def test_only_oversized_group_is_split_across_shards(skewed):
    sharded_df = shard_documents(skewed, 12)
    assert_balanced_and_gapless(sharded_df, 12)
    shards_by_text = defaultdict(set)
    for text, shard in rows_of(sharded_df, "text", "shard"):
        shards_by_text[text].add(shard)
    assert [text for text in shards_by_text if len(shards_by_text[text]) > 1] == [
        "a text copied often"
    ]
    assert rows_of(sharded_df) == rows_of(shard_documents(skewed.repartition(7), 12))


def test_balancing_many_small_records_converges_in_few_iterations(spark, monkeypatch):
    calls = []
    original_subdivide = sharding._subdivide

    def subdivide_spy(*args, seed):
        calls.append(seed)
        return original_subdivide(*args, seed)

    monkeypatch.setattr(sharding, "_subdivide", subdivide_spy)
    monkeypatch.setattr(sharding, "_SAMPLES_PER_RANGE", 4)
    shard_documents(
        spark.range(100_000).selectExpr("id AS doc_id", "string(id) AS text"), 2
    )
    assert 2 <= len(calls) <= 4


def test_shard_files_are_sorted_by_slot(skewed, tmp_path):
    write_shards(shard_documents(skewed, 2), str(tmp_path / "shards"))
    row_counts = []
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        files = sorted(shard_dir.glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))
        row_counts.append(len(slots))
    assert (len(row_counts), sum(row_counts)) == (2, 12_000)


@pytest.mark.parametrize("shards", [1, 3, 40])
def test_assigns_shard_and_slot_to_every_edge_case_row(odd_docs, shards):
    sharded_df = shard_documents(
        with_colliding_columns(odd_docs, "shard", "slot"), shards
    )
    assert_colliding_columns_preserved(sharded_df)
    assert_balanced_and_gapless(sharded_df, shards)
    assert Counter(rows_of(sharded_df, *odd_docs.columns)) == Counter(edge_case_rows())


def test_empty_input_null_or_negative_sizes_and_invalid_shard_count(spark, no_docs):
    assert shard_documents(no_docs, 4).collect() == []
    invalid_size_df = with_shards(
        make_documents(spark, "ab"), 4, F.expr("nullif(-doc_id, 0)")
    )
    assert rows_of(invalid_size_df, "shard", "slot") == [(0, 0), (0, 1)]
    with pytest.raises(ValueError, match="positive"):
        shard_documents(no_docs, 0)


def test_shards_sample_corpus_without_python_udfs(spark, large_sample_data, capsys):
    sharded_df = document_shards(spark, large_sample_data)
    assert_balanced_and_gapless(sharded_df, 40)
    encoded_docs = [
        (doc["doc_id"], doc["text"].encode())
        for doc in sample_rows(large_sample_data, "documents")
    ]
    expected = sorted(
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in encoded_docs
    )
    assert rows_of(sharded_df, "doc_id", "size", "text_crc32") == expected
    sharded_df.explain()
    assert "Python" not in capsys.readouterr().out
