"""Tests for the quality classifier: held-out accuracy, training data selection and edge cases."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermill.llm import quality
from ordermill.llm.quality import (
    TrainingConfig,
    drop_low_quality,
    train_quality_model,
    with_quality_scores,
)
from ordermill.llm.queries import (
    train_corpus_quality_model,
    is_held_out,
    quality_scores,
)
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    make_documents,
    edge_case_rows,
    random_words,
    sample_rows,
    with_colliding_columns,
)
from tests.support import make_df, rows_of

LABELS_DDL = "doc_id BIGINT, quality INT"


@pytest.fixture
def docs(spark, dice):
    """Synthetic documents. Odd IDs are low quality: symbol noise or a single repeated word."""

    def make_text(doc_id):
        words = random_words(dice, 40)
        variants = [words, [f"{word}$$$" for word in words], words, words[:1] * 40]
        return " ".join(variants[doc_id % 4])

    return make_documents(spark, map(make_text, range(400)))


@pytest.fixture
def labels(spark):
    return make_df(
        spark, LABELS_DDL, [(doc_id, 1 - doc_id % 2) for doc_id in range(300)]
    )


def test_drops_unlabelled_low_quality_docs_and_preserves_high_quality_docs(
    docs, labels
):
    input_df = with_colliding_columns(docs, "score", "predicted")
    filtered_df = drop_low_quality(
        input_df, train_quality_model(input_df, with_colliding_columns(labels, "text"))
    )
    assert filtered_df.columns == input_df.columns
    assert rows_of(filtered_df) == rows_of(input_df.filter("doc_id % 2 = 0"))


def test_model_is_unaffected_by_partitioning_duplicates_and_invalid_labels(
    spark, docs, labels
):
    invalid_labels = make_df(
        spark, LABELS_DDL, [(None, 0), (370, None), (372, 2), (999, 0)]
    )
    baseline_model = train_quality_model(docs, labels)
    dirty_labels = labels.union(labels).union(invalid_labels)
    retrained_model = train_quality_model(docs.union(docs).repartition(7), dirty_labels)
    assert np.array_equal(baseline_model.embeddings, retrained_model.embeddings)


def test_held_out_labels_are_excluded_from_training(docs, labels, tmp_path):
    flipped = F.when(is_held_out(5), 1 - F.col("quality")).otherwise(F.col("quality"))
    for name, labels_df in {
        "true": labels,
        "flipped": labels.withColumn("quality", flipped),
    }.items():
        labels_df.write.parquet(str(tmp_path / name / "labels.parquet"))
    baseline_model, flipped_model = (
        train_corpus_quality_model(docs, tmp_path / name)
        for name in ("true", "flipped")
    )
    assert np.array_equal(baseline_model.embeddings, flipped_model.embeddings)


@pytest.mark.parametrize(
    "training", [TrainingConfig(max_examples=9), TrainingConfig(max_bytes=2_000)]
)
def test_training_sample_respects_example_and_byte_limits(
    docs, labels, monkeypatch, training
):
    monkeypatch.setattr(
        quality, "fit_quality_model", lambda texts, *_: texts.to_pylist()
    )
    sample = train_quality_model(docs, labels, training)
    assert 5 < len(sample) <= training.max_examples
    assert sum(map(len, sample)) <= training.max_bytes


def test_trains_on_edge_case_rows_and_scores_by_text_only(spark, odd_docs):
    labels_df = make_df(
        spark, LABELS_DDL, [(1, 0), (2, 0), (4, 1), (4, 0), (5, 1), (2**63 - 1, 1)]
    )
    model = train_quality_model(odd_docs, labels_df)
    scored_df = with_quality_scores(
        with_colliding_columns(odd_docs, "score", "predicted"), model, threshold=0.3
    )
    assert_colliding_columns_preserved(scored_df)
    rows = rows_of(scored_df, "text", "score", "predicted")
    assert len(rows) == len(edge_case_rows())
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3) for _, score, predicted in rows
    )
    assert len({score for text, score, _ in rows if not text}) == 1


def test_scores_default_to_one_half_without_training_examples(docs, no_docs, labels):
    model = train_quality_model(no_docs, labels)
    assert set(rows_of(with_quality_scores(docs, model), "score")) == {(0.5,)}
    assert with_quality_scores(no_docs, model).collect() == []


def test_held_out_accuracy_on_sample_corpus(spark, large_sample_data):
    labels_by_id = {
        row["doc_id"]: row["quality"]
        for row in sample_rows(large_sample_data, "labels")
    }
    rows = quality_scores(spark, large_sample_data).collect()
    assert len(rows) == len(sample_rows(large_sample_data, "documents"))
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and labels_by_id.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.98 * len(predictions) > 0
