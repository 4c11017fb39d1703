"""Exact Jaccard self-join on word shingles, using vertical partitioning (Rong et al., 2017).

The global shingle order is partitioned into *fragments*, which split every set into *segments*. A
pair's overlap is counted separately in each fragment, and the partial overlaps are summed. Only
candidate pairs that can reach the threshold are verified. The prefix, size, position and bitmap
filters that select them all use upper bounds, so there are no false negatives.

Each document is represented by its set of distinct word shingles, with ASCII letters lowercased. A
document with fewer words than the shingle width forms a single shingle. Null text or text without
words has an empty set and matches nothing. Rows are identified by their text, so ids may be null or
duplicated.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.components import connected_components, contract_edges, relabel_nodes
from ordermill.llm.frames import (
    materialize,
    text_digest,
    unique_column_name,
    join_on_text_digest,
)
from ordermill.llm.shingles import HOT_SHINGLE_DOCUMENTS, find_shared_runs, with_set_ids
from ordermill.operators.skew import lookup_join

# Each band of the global order is split into four fragments by the leading bits of the run hash.
_FRAGMENT_BITS = 2
_BITMAP_WORDS = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Match documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    The comparison uses integer arithmetic. ``hot_documents`` affects only the execution strategy,
    never the result.
    """

    threshold: float = 0.75
    width: int = 5
    hot_documents: int = HOT_SHINGLE_DOCUMENTS

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.width < 1:
            raise ValueError(
                "The threshold must lie in (0, 1] and the width must be positive"
            )

    def is_reached(self, overlap: Column, size_a: Column, size_b: Column) -> Column:
        """Check whether sets of these sizes that share ``overlap`` shingles meet the threshold."""
        ratio = Fraction(self.threshold).limit_denominator()
        return ratio.denominator * overlap >= ratio.numerator * (
            size_a + size_b - overlap
        )


def with_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``component_size`` to every document.

    ``component_id`` is the minimum ``key`` in the document's connected component, including its
    own, and is null only if all those keys are null. ``component_size`` is the number of rows.
    """
    texts = _assign_text_components(docs, similarity, key, text_col).select(
        "digest",
        F.col("size").alias("n_shingles"),
        F.col("keeper.first_key").alias("component_id"),
        "component_size",
    )
    has_no_shingles = F.col("n_shingles").isNull()
    return join_on_text_digest(docs, text_col, texts).withColumns(
        {
            "n_shingles": F.zeroifnull("n_shingles"),
            "component_id": F.when(has_no_shingles, F.col(key)).otherwise(
                F.col("component_id")
            ),
            "component_size": F.coalesce("component_size", F.lit(1)),
        }
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest ``key`` (nulls last) in each connected component.

    Ties are broken by content, and identical rows are reduced to one. Rows without words are
    always kept.
    """
    digest_col, canonical_col, rank_col = (
        unique_column_name(docs, name) for name in ("digest", "keeper", "place")
    )
    duplicates = materialize(
        _assign_text_components(docs, similarity, key, text_col)
        .filter("component_size > 1")
        .select(F.col("digest").alias(digest_col), F.col("keeper").alias(canonical_col))
    )
    joined = lookup_join(
        docs.withColumn(digest_col, text_digest(text_col)), duplicates, digest_col
    )
    canonical = F.col(canonical_col)
    is_canonical = (F.col(digest_col) == canonical["digest"]) & F.col(key).eqNullSafe(
        canonical["first_key"]
    )
    tiebreak_window = Window.partitionBy(digest_col).orderBy(rank_col)
    canonical_docs = (
        joined.filter(is_canonical)
        .withColumn(rank_col, F.xxhash64(F.struct("*").cast("string")))
        .withColumn(rank_col, F.row_number().over(tiebreak_window))
        .filter(F.col(rank_col) == 1)
    )
    return (
        joined.filter(canonical.isNull())
        .union(canonical_docs.drop(rank_col))
        .drop(digest_col, canonical_col)
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and ``docs`` with a ``representative``.

    A set's representative is the minimum ``key`` of its documents, or null for the empty set. Pairs
    have ``left_id <= right_id``, ``overlap`` and ``similarity``. A cluster of n near-duplicates has
    about n * n / 2 pairs, so prefer ``with_components`` unless the pairs themselves are needed.
    """
    texts = _deduplicate_texts(docs, similarity, key, text_col)
    runs = _build_ordered_runs(docs, texts, similarity, text_col)
    prefixes = _filter_prefix_runs(runs, similarity).withColumn(
        "component", F.col("set_id")
    )
    edges = _links_among(
        _find_cross_component_pairs(prefixes, similarity), runs, similarity
    )
    sets = texts.groupBy("set_id").agg(F.min("first_key").alias("representative"))
    edges_with_ids = edges.join(sets.toDF("a", "id_a"), "a").join(
        sets.toDF("b", "id_b"), "b"
    )
    sorted_ids = F.array_sort(F.array("id_a", "id_b"))
    pairs = edges_with_ids.select(
        sorted_ids[0].alias("left_id"),
        sorted_ids[1].alias("right_id"),
        "overlap",
        "similarity",
    )
    representatives = texts.join(sets, "set_id").select("digest", "representative")
    return pairs, join_on_text_digest(docs, text_col, representatives)


def _deduplicate_texts(
    docs: DataFrame, similarity: SimilarityConfig, key: str, text_col: str
) -> DataFrame:
    """Return the set id, set size, minimum key and row count of each distinct text with words."""
    projected = docs.select(F.col(key).alias("key"), F.col(text_col).alias("text"))
    texts = materialize(
        with_set_ids(projected, "text", similarity.width)
        .groupBy(text_digest("text").alias("digest"), "set_id", "size")
        .agg(F.min("key").alias("first_key"), F.count("*").alias("copies"))
    )
    return texts.filter("size > 0")


def _assign_text_components(
    docs: DataFrame, similarity: SimilarityConfig, key: str, text_col: str
) -> DataFrame:
    """Return distinct texts with their component's size and canonical key and digest (``keeper``).

    Edges within a component are redundant, so each set is first compared with the leaders of its
    prefix runs, which connects a cluster of near-duplicates with linear work. The exact join then
    only has to verify pairs that are still in different components.
    """
    texts = _deduplicate_texts(docs, similarity, key, text_col)
    runs = _build_ordered_runs(docs, texts, similarity, text_col)
    prefixes = _filter_prefix_runs(runs, similarity).withColumn(
        "component", F.col("set_id")
    )
    leader_pairs = _pair_with_leaders(prefixes, similarity)
    initial_components = connected_components(
        _links_among(leader_pairs, runs, similarity)
    )
    candidates = _find_cross_component_pairs(
        relabel_nodes(prefixes, "component", initial_components), similarity
    )
    merges = connected_components(
        contract_edges(_links_among(candidates, runs, similarity), initial_components)
    )

    nodes = texts.withColumn("component", F.col("set_id"))
    labelled = materialize(
        relabel_nodes(
            relabel_nodes(nodes, "component", initial_components), "component", merges
        )
    )
    sort_key = F.struct(F.isnull("first_key").alias("keyless"), "first_key", "digest")
    components = labelled.groupBy("component").agg(
        F.min(sort_key).alias("keeper"), F.sum("copies").alias("component_size")
    )
    return labelled.join(materialize(components), "component")


def _build_ordered_runs(
    docs: DataFrame, texts: DataFrame, similarity: SimilarityConfig, text_col: str
) -> DataFrame:
    """Return runs with their global-order positions, for sets that share enough shingles to match.

    ``remaining`` counts the set's shingles from the current run onward, and ``shared`` counts those
    in all its runs. Each run flips one bit of the set's ``bitmap``, so the Hamming distance between
    two bitmaps is a lower bound on the number of runs in which the sets differ.
    """
    n_shingles = texts.agg(F.sum(F.col("size") * F.col("copies"))).first()[0] or 0
    runs = find_shared_runs(
        docs, text_col, similarity.width, n_shingles, similarity.hot_documents
    )
    suffix_window = Window.partitionBy("set_id").orderBy(F.desc("band"), F.desc("run"))
    set_window = suffix_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    word_index = F.pmod(F.shiftright("run", 6), F.lit(_BITMAP_WORDS))
    bit_mask = F.expr("shiftleft(1L, int(run & 63))")
    word_masks = (
        F.when(word_index == i, bit_mask).otherwise(0) for i in range(_BITMAP_WORDS)
    )
    fragment = F.shiftleft("band", _FRAGMENT_BITS) + F.shiftright(
        "run", 64 - _FRAGMENT_BITS
    )
    ordered_runs = runs.join(
        texts.select("set_id", "size").distinct(), "set_id"
    ).select(
        "set_id",
        "size",
        "run",
        "length",
        fragment.alias("fragment"),
        F.sum("length").over(suffix_window).alias("remaining"),
        F.sum("length").over(set_window).alias("shared"),
        F.array(*(F.bit_xor(mask).over(set_window) for mask in word_masks)).alias(
            "bitmap"
        ),
    )
    shared = F.col("shared")
    return materialize(
        ordered_runs.filter(similarity.is_reached(shared, F.col("size"), shared))
    )


def _filter_prefix_runs(runs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Apply the prefix filter: keep runs early enough to be a similar pair's first shared run."""
    remaining = F.col("remaining")
    prefixes = runs.filter(similarity.is_reached(remaining, F.col("size"), remaining))
    return prefixes.drop("length", "fragment")


def _is_candidate_pair(similarity: SimilarityConfig) -> Column:
    """Check whether prefix rows ``x`` and ``y`` can match if this is their first shared run."""
    hamming_distance = sum(
        F.bit_count(F.col("x.bitmap")[i].bitwiseXOR(F.col("y.bitmap")[i]))
        for i in range(_BITMAP_WORDS)
    )
    bitmap_bound = F.shiftright(
        F.col("x.shared") + F.col("y.shared") - hamming_distance, 1
    )
    max_overlap = F.least("x.remaining", "y.remaining", bitmap_bound)
    return similarity.is_reached(max_overlap, F.col("x.size"), F.col("y.size"))


def _deduplicate_pairs(candidates: DataFrame) -> DataFrame:
    id_cols = "x.set_id", "y.set_id"
    pairs = candidates.select(
        F.least(*id_cols).alias("a"), F.greatest(*id_cols).alias("b")
    )
    return pairs.filter("a != b").distinct()


def _pair_with_leaders(prefixes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Pair each set with each prefix run's leader: the set maximizing ``2 * remaining - size``."""
    score = (2 * F.col("remaining") - F.col("size")).alias("offer")
    leader = F.max(F.struct(score, *prefixes.drop("run").columns)).alias("best")
    leaders = materialize(prefixes.groupBy("run").agg(leader).select("run", "best.*"))
    candidates = prefixes.alias("x").join(leaders.alias("y"), "run")
    return _deduplicate_pairs(candidates.filter(_is_candidate_pair(similarity)))


def _find_cross_component_pairs(
    prefixes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return all candidate pairs whose sets are in different components.

    The smaller set ``y`` of a similar pair could also match a set of its own size, which allows a
    shorter prefix. Those prefix rows are aggregated into *cells* by run, component and size. Each
    row ``x`` is joined to the cells first and only then to their members, so members of a large
    component are never compared with each other.
    """
    cell_keys = ["run", "component", "size"]
    short_prefixes = prefixes.filter(
        similarity.is_reached(F.col("remaining"), *[F.col("size")] * 2)
    )
    cells = materialize(
        short_prefixes.groupBy(cell_keys).agg(F.max("remaining").alias("remaining"))
    )
    max_overlap = F.least("x.remaining", "cell.remaining")
    is_eligible = F.expr(
        "x.run = cell.run AND x.component != cell.component AND x.size >= cell.size"
    )
    can_meet_threshold = similarity.is_reached(
        max_overlap, F.col("x.size"), F.col("cell.size")
    )
    cell_conditions = [
        F.col(f"cell.{name}") == F.col(f"y.{name}") for name in cell_keys
    ]
    return _deduplicate_pairs(
        prefixes.alias("x")
        .join(cells.alias("cell"), is_eligible & can_meet_threshold)
        .join(
            short_prefixes.alias("y"),
            [*cell_conditions, _is_candidate_pair(similarity)],
        )
    )


def _links_among(
    pairs: DataFrame, runs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Sum the per-fragment overlaps of pairs ``a``, ``b`` and keep those meeting the threshold."""
    segments = runs.groupBy("set_id", "size", "fragment").agg(
        F.sort_array(F.collect_list(F.struct("run", "length")))
    )
    overlap = F.col("overlap")
    size_a = F.col("size_a")
    size_b = F.col("size_b")
    return (
        pairs.join(segments.toDF("a", "size_a", "fragment", "segment_a"), "a")
        .join(segments.toDF("b", "size_b", "fragment", "segment_b"), ["b", "fragment"])
        .select(
            "a",
            "b",
            size_a,
            size_b,
            _partial_overlap("segment_a", "segment_b").alias("part"),
        )
        .groupBy("a", "b", size_a, size_b)
        .agg(F.sum("part").alias("overlap"))
        .filter(similarity.is_reached(overlap, size_a, size_b))
        .withColumn("similarity", overlap / (size_a + size_b - overlap))
    )


def _partial_overlap(left_col: str, right_col: str) -> Column:
    """Count the shingles common to two segments. Sorting them together makes shared runs adjacent."""

    def make_state(last_run: Column, total: Column) -> Column:
        return F.struct(
            last_run.cast("long").alias("run"), total.cast("long").alias("total")
        )

    def accumulate(acc: Column, entry: Column) -> Column:
        increment = F.when(entry["run"] == acc["run"], entry["length"]).otherwise(0)
        return make_state(entry["run"], acc["total"] + increment)

    merged = F.sort_array(F.concat(left_col, right_col))
    return F.aggregate(merged, make_state(F.lit(None), F.lit(0)), accumulate)["total"]
