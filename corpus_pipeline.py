"""Convert raw documents to training tokens: filter by quality, deduplicate, mix and encode.

Each stage takes a session, the previous stage's output, and the data directory. Its result is
written as Parquet under ``spark.checkpoint.dir`` and read back by the next stage, so losing an
executor never recomputes an earlier stage.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from ordermill.llm import queries
from ordermill.llm.bpe import round_trip
from ordermill.llm.frames import materialize
from ordermill.llm.jaccard import drop_near_duplicates
from ordermill.llm.mixing import mix_sources
from ordermill.llm.quality import drop_low_quality
from ordermill.session import open_session


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the labels in ``sf_dir``, if there are any."""
    model = queries.train_corpus_quality_model(docs, sf_dir)
    return drop_low_quality(docs, model, queries.QUALITY_THRESHOLD)


def keep_one_per_family(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each cluster of exact and near duplicates.

    Documents with no words are always kept.
    """
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Repeated documents keep their id."""
    return mix_sources(docs, queries.MIXTURE)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``token_ids`` (four bytes per token), with round-trip checksums.

    Null or empty text produces no tokens.
    """
    encoded = round_trip(docs, queries.load_corpus_tokenizer(), packed=True)
    return encoded.select("doc_id", *queries.token_checksums(), "source", "token_ids")


STAGES = [
    ("quality_classifier", keep_good_text),
    ("ngram_jaccard_join", keep_one_per_family),
    ("source_mixing", mix_to_weights),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description="Turn raw documents into training tokens.")
    parser.add_argument(
        "data", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="new folder for the encoded documents, as Parquet"
    )
    args = parser.parse_args()
    run(open_session("ordermill corpus"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
