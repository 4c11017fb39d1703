"""Per-stage and end-to-end tests for the corpus pipeline."""

import hashlib
from collections import Counter

import pytest

import corpus_pipeline
from ordermill.llm.frames import materialize
from tests.llm.corpus import (
    DOCUMENTS_DDL,
    edge_case_rows,
    random_words,
    with_colliding_columns,
)
from tests.support import make_df, rows_of


def write_corpus_folder(spark, folder, docs, labels):
    with_colliding_columns(make_df(spark, DOCUMENTS_DDL, docs)).write.parquet(
        str(folder / "documents.parquet")
    )
    make_df(spark, "doc_id BIGINT, quality INT", labels).write.parquet(
        str(folder / "labels.parquet")
    )
    return str(folder)


def test_each_stage_processes_previous_stage_output(
    spark, dice, tmp_path, library_tokenizer
):
    # Synthetic documents: 60 high quality, 30 low quality, then an exact duplicate of
    # document 0 and a near duplicate of document 1.
    texts = [" ".join(random_words(dice, 60)) for _ in range(60)]
    texts += ["### ".join(random_words(dice, 60)) for _ in range(30)] + [
        texts[0],
        f"{texts[1]} w1",
    ]
    rows = [(n, text, "abc"[n % 3]) for n, text in enumerate(texts)]
    folder = write_corpus_folder(
        spark, tmp_path, rows, [(n, int(n < 60)) for n in range(0, 90, 2)]
    )

    results = [spark.read.parquet(f"{folder}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], folder)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    filtered, deduped, mixed, encoded = (
        [n for (n,) in rows_of(r, "doc_id")] for r in results[1:]
    )
    assert filtered == [*range(60), 90, 91]
    assert deduped == list(range(60))
    copies = Counter(mixed)
    assert [{copies[n] for n in range(start, 60, 3)} for start in range(3)] == [
        {2},
        {1, 2},
        {0, 1},
    ]
    assert encoded == mixed
    for doc_id, packed in rows_of(results[-1], "doc_id", "token_ids"):
        assert list(memoryview(packed).cast("I")) == library_tokenizer.encode(
            texts[doc_id]
        )


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_pipeline_runs_end_to_end_without_labels(spark, tmp_path, rows):
    result = corpus_pipeline.run(spark, write_corpus_folder(spark, tmp_path, rows, []))
    input_digests = {
        (n, hashlib.sha256((text or "").encode()).hexdigest()) for n, text, _ in rows
    }
    output_digests = set(rows_of(result, "doc_id", "decoded_sha256"))
    assert output_digests <= input_digests
    assert bool(output_digests) == bool(rows)
