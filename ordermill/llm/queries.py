"""Named corpus queries that run the operators with production settings on a data directory.

The input tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality) and
``embeddings`` (vec_id, embedding). The BPE rank file is loaded from ``TOKENIZER_DIR``.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.bpe import Tokenizer, round_trip
from ordermill.llm.frames import text_or_empty
from ordermill.llm.jaccard import with_components
from ordermill.llm.language_model import train_language_model, with_log_probabilities
from ordermill.llm.mixing import Mixture, cycled_weights, with_copy_counts
from ordermill.llm.neighbours import find_nearest_neighbours
from ordermill.llm.quality import QualityModel, train_quality_model, with_quality_scores
from ordermill.llm.sharding import with_shards
from ordermill.llm.token_counts import AllocationRule, split_lines, with_section_tokens
from ordermill.llm.unigrams import with_unigram_scores
from ordermill.sources.parquet import repartition_for_json

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
QUALITY_THRESHOLD = 0.3
MIXTURE = Mixture(cycled_weights([5, 2, 1]), volume=1.5, max_rate=2)
NUM_SHARDS = 40
RECORD_HEADER_BYTES = 16


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, repartitioning across cores if it has only a few moderately sized files."""
    path = f"{str(data_dir).rstrip('/')}/{name}.parquet"
    return repartition_for_json(spark.read.parquet(path), path)


def load_corpus_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the multilingual byte-level tokenizer from ``tokenizer_dir`` (default: ``TOKENIZER_DIR``)."""
    return Tokenizer.from_rank_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def is_held_out(folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the held-out fold. Null ids are always held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 0, F.lit(True))


def train_corpus_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train a quality classifier on ``docs`` using 80% of the labels in ``data_dir``."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return train_quality_model(docs, labels.filter(~is_held_out(5)))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 90% of documents and return each one's bigram and exact unigram log10 probability."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out(10)
    )
    model = train_language_model(docs.filter(~F.col("held_out")))
    return with_unigram_scores(
        with_log_probabilities(docs, model), model.tokens
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(model.tokens.total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = with_quality_scores(
        docs, train_corpus_quality_model(docs, data_dir), QUALITY_THRESHOLD
    )
    return scored.select(
        "doc_id", is_held_out(5).alias("held_out"), "score", "predicted"
    )


def line_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document line. Tokens that span lines are allocated by the majority rule."""
    docs = read_corpus_table(spark, data_dir, "documents")
    token_counts = with_section_tokens(
        docs, load_corpus_tokenizer(), split_lines("text"), AllocationRule.MAJORITY
    )
    return token_counts.select(
        "*", F.posexplode_outer("sections").alias("line", "own")
    ).select(
        "doc_id",
        "line",
        F.col("own.start").alias("start_char"),
        F.col("own.end").alias("end_char"),
        F.col("own.tokens").cast("long").alias("line_tokens"),
        F.col("own.crossing").alias("crossing_tokens"),
        F.col("n_tokens").alias("document_tokens"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of roughly equal byte size, with a checksum of each text."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        text_or_empty("text").alias("text"),
        (
            F.octet_length(text_or_empty("text")).cast("long") + RECORD_HEADER_BYTES
        ).alias("size"),
        F.crc32(text_or_empty("text")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
    )
    sharded = with_shards(docs, NUM_SHARDS, F.col("size"))
    return sharded.drop("text").withColumn("grown_shard", F.lit(None).cast("int"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours among all embeddings for each id divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    docs = with_components(read_corpus_table(spark, data_dir, "documents"))
    return docs.select("doc_id", "n_shingles", "component_id", "component_size")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count under ``MIXTURE``, and its source's size and target."""
    docs = with_copy_counts(read_corpus_table(spark, data_dir, "documents"), MIXTURE)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return docs.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded bytes."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return round_trip(docs, load_corpus_tokenizer(), packed=True).select(
        "doc_id", *token_checksums()
    )


def token_checksums() -> list[Column]:
    """Build ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` from packed ``round_trip`` output."""
    return [
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]
