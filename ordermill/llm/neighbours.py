"""Approximate nearest neighbour search by cosine similarity, using multiprobe p-stable LSH.

Each vector is hashed to one bucket per table, and each query probes the most likely buckets in each
table. Candidates are ranked by exact cosine similarity, and results are merged across tables.
Skewed buckets are split into tiles on both sides, so no bucket is truncated or overloads a task.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm import arrays
from ordermill.llm.frames import (
    Columns,
    configure_workers,
    materialize,
    with_computed_columns,
)
from ordermill.llm.lsh import HashTables, top_k_per_query, find_k_nearest
from ordermill.operators.skew import lookup_join

_MATCH_SCHEMA = "query_id long, vec_id long, score double"
_TILE_VECTORS = 4_096
_TILE_QUERIES = 512
_CELL_ROWS = 16_384
# Slot widths, from narrow enough to separate near duplicates to wide enough for all unit vectors.
_CANDIDATE_WIDTHS = [*np.geomspace(0.05, 50, 73), np.inf]


@dataclass(frozen=True)
class IndexConfig:
    """LSH index settings: the number of ``tables``, and ``projections`` and ``probes`` per table.

    The slot width is tuned automatically. It is the smallest at which the first ``sample_rows``
    vectors in hash order reach the target ``recall`` against an exact search of all vectors.
    """

    tables: int = 4
    projections: int = 10
    probes: int = 24
    recall: float = 0.98
    sample_rows: int = 256
    seed: int = 0


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    config: IndexConfig = IndexConfig(),
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and cosine ``score`` of each query's top ``k``.

    Ties go to the smaller id, and a query never matches its own id. A query with fewer than ``k``
    LSH matches falls back to brute-force search, so it gets ``k`` rows if enough candidates exist.

    Rows are ignored if their id is null, or their vector is null, all zeros, has a null or
    non-finite component, or differs from the most common candidate length. Duplicate ids are
    resolved by keeping the lexicographically smallest vector.
    """
    if k < 1:
        raise ValueError("At least one neighbour must be asked for")
    configure_workers(candidates.sparkSession)
    valid_candidates = _select_valid_vectors(candidates, key, vector)
    length_counts = valid_candidates.groupBy(F.size("vector").alias("length")).count()
    dimensions, candidate_count = length_counts.orderBy(
        F.desc("count"), "length"
    ).first() or (1, 0)
    valid_candidates = valid_candidates.filter(F.size("vector") == dimensions)
    valid_queries = materialize(
        _select_valid_vectors(queries, key, vector).filter(
            F.size("vector") == dimensions
        )
    )

    tables = _fit_tables(valid_candidates, dimensions, k, config)
    matches = materialize(
        _rank_top_k(
            _search_buckets(valid_queries, valid_candidates, tables, config.probes, k),
            k,
        )
    )
    complete_ids = matches.filter(F.col("rank") == min(k, candidate_count)).select(
        F.col("query_id").alias("id")
    )
    incomplete_queries = valid_queries.join(complete_ids, "id", "left_anti")
    if incomplete_queries.isEmpty():
        return matches
    fallback_inputs = (
        df.withColumn("buckets", F.array(F.lit(0)))
        for df in (incomplete_queries, valid_candidates)
    )
    return _rank_top_k(
        matches.drop("rank").union(_search_tiles(*fallback_inputs, k)), k
    )


def _select_valid_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """Return one valid ``vector`` per ``id``. Duplicates are rare, so detect them from ids alone."""
    is_finite = F.forall(
        "vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    vectors = rows.select(
        F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")
    )
    valid = vectors.filter(
        F.col("id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )
    duplicate_ids = materialize(
        vectors.groupBy("id").count().filter("count > 1").select("id")
    )
    deduplicated = valid.join(duplicate_ids, "id").groupBy("id").agg(F.min("vector"))
    return valid.join(duplicate_ids, "id", "left_anti").union(deduplicated)


def _to_ids_and_matrix(
    rows: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    return rows["id"].to_numpy(), arrays.flatten_lists(rows["vector"]).reshape(
        len(rows), -1
    )


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Keep each query's top ``k`` distinct matches. Spark prunes the rest before the shuffle."""
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = matches.withColumn("rank", F.dense_rank().over(window)).filter(
        F.col("rank") <= k
    )
    return ranked.select("query_id", "rank", *matches.columns[1:]).distinct()


def _fit_tables(
    candidates: DataFrame, dimensions: int, k: int, config: IndexConfig
) -> HashTables:
    """Find a sample's exact neighbours in one scan, then widen the slots to reach the target recall."""
    tables = HashTables.draw(dimensions, config.tables, config.projections, config.seed)
    hash_ordered = candidates.orderBy(F.xxhash64(F.lit(config.seed), "id"))
    sample = hash_ordered.limit(config.sample_rows).toArrow().sort_by("id")
    if len(sample) < 2:
        return replace(tables, width=np.inf)
    sample_ids, sample_vectors = _to_ids_and_matrix(sample)

    def find_sample_neighbours(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            query_idx, match_idx, scores = find_k_nearest(
                sample_ids, sample_vectors, *_to_ids_and_matrix(batch), k
            )
            rows = batch.take(match_idx)
            names = ["query_id", "vec_id", "score", "vector"]
            yield pa.record_batch(
                [sample_ids[query_idx], rows["id"], scores, rows["vector"]], names
            )

    schema = (
        f"{_MATCH_SCHEMA}, vector {candidates.schema['vector'].dataType.simpleString()}"
    )
    ground_truth = _rank_top_k(
        candidates.mapInArrow(find_sample_neighbours, schema), k
    ).toArrow()
    query_idx = np.searchsorted(sample_ids, ground_truth["query_id"].to_numpy())
    neighbours = arrays.flatten_lists(ground_truth["vector"]).reshape(-1, dimensions)
    for width in _CANDIDATE_WIDTHS:
        tables = replace(tables, width=width)
        probed_buckets = tables.probes(sample_vectors, config.probes)[query_idx]
        if (probed_buckets == tables.buckets(neighbours)[..., None]).any(
            (1, 2)
        ).mean() >= config.recall:
            break
    return tables


def _search_buckets(
    queries: DataFrame,
    candidates: DataFrame,
    tables: HashTables,
    probe_count: int,
    k: int,
) -> DataFrame:
    def with_buckets(rows: DataFrame, buckets_per_table: int) -> DataFrame:
        def hash_vectors(vectors: pa.Array) -> Columns:
            keys = tables.probes(
                arrays.flatten_lists(vectors).reshape(len(vectors), -1),
                buckets_per_table,
            )
            offsets = np.arange(len(vectors) + 1) * keys[0].size
            return {"buckets": arrays.to_lists(keys.ravel(), offsets)}

        return with_computed_columns(
            rows, F.col("vector"), hash_vectors, "buckets array<long>", 2**16
        )

    return _search_tiles(
        with_buckets(queries, probe_count), with_buckets(candidates, 1), k
    )


def _search_tiles(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Find each query's best matches among the candidates that share a bucket with it.

    Both inputs have ``id``, ``vector`` and ``buckets`` columns. Each side of a bucket is salted by
    id hash, and each pair of salts forms a tile. Tiles are hashed into cells of roughly equal size,
    and each cell is searched in a single Python UDF call.
    """
    is_query = F.col("asks")
    combined = queries.withColumn("asks", F.lit(True)).union(
        candidates.withColumn("asks", F.lit(False))
    )
    bucket_rows = materialize(combined).select(
        "id", "vector", is_query, F.explode("buckets").alias("bucket")
    )
    bucket_counts = materialize(
        bucket_rows.groupBy("bucket")
        .agg(
            F.count_if(is_query).alias("askers"), F.count_if(~is_query).alias("members")
        )
        .filter("askers > 0 AND members > 0")
    )
    query_splits = F.ceil(F.col("askers") / _TILE_QUERIES)
    candidate_splits = F.ceil(F.col("members") / _TILE_VECTORS)
    replicated_row_count = F.sum(
        F.col("askers") * candidate_splits + F.col("members") * query_splits
    )
    cell_count = (
        bucket_counts.agg(replicated_row_count).first()[0] or 0
    ) // _CELL_ROWS + 1

    def choose_by_side(query_value: Column, candidate_value: Column) -> Column:
        return F.when(is_query, query_value).otherwise(candidate_value)

    salt = F.pmod(F.xxhash64("id"), choose_by_side(query_splits, candidate_splits))
    other_salt = F.col("other")
    other_side_salts = F.sequence(
        F.lit(0), choose_by_side(candidate_splits, query_splits) - 1
    )
    tile_id = F.xxhash64(
        "bucket", choose_by_side(salt, other_salt), choose_by_side(other_salt, salt)
    )

    def search_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by([("tile", "ascending"), ("asks", "descending")])
        ids, vectors = _to_ids_and_matrix(cell)
        offsets = arrays.run_offsets(cell["tile"].to_numpy(), cell["asks"].to_numpy())
        results = []
        for start, middle, end in zip(offsets[::2], offsets[1::2], offsets[2::2]):
            query_slice = slice(start, middle)
            candidate_slice = slice(middle, end)
            query_idx, match_idx, scores = find_k_nearest(
                ids[query_slice],
                vectors[query_slice],
                ids[candidate_slice],
                vectors[candidate_slice],
                k,
            )
            results.append(
                (ids[query_slice][query_idx], ids[candidate_slice][match_idx], scores)
            )
        columns = [np.concatenate(column) for column in zip(*results)]
        return pa.table(columns, ["query_id", "vec_id", "score"]).take(
            top_k_per_query(*columns, k)
        )

    return (
        lookup_join(bucket_rows, bucket_counts, "bucket")
        .filter(F.col("askers").isNotNull())
        .withColumn("other", F.explode(other_side_salts))
        .select(
            F.pmod(tile_id, F.lit(cell_count)).alias("cell"),
            tile_id.alias("tile"),
            is_query,
            "id",
            "vector",
        )
        .groupBy("cell")
        .applyInArrow(search_cell, _MATCH_SCHEMA)
    )
