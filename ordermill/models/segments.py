"""Customer segmentation using k-means on recency, order count and spend."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.analytics.customers import compute_rfm_metrics
from ordermill.functions.money import to_double_or_zero

_MEASURES = ("recency_days", "order_count", "spend")
# K-means has converged when no centroid moves by more than this many standard deviations.
_TOLERANCE = 0.01


def segment_customers(
    facts: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Assign each customer a ``segment``, numbered from 0 in ascending order of centroid spend.

    Features are log-transformed and standardised so that they carry equal weight.
    """
    customers = compute_rfm_metrics(facts).withColumn(
        "spend", to_double_or_zero(F.col("spend"))
    )
    log_cols = [F.log1p(F.greatest(name, F.lit(0))) for name in _MEASURES]
    stats = customers.agg(
        *(F.array(F.avg(col), F.stddev_pop(col)) for col in log_cols)
    ).first()
    if None in stats[0]:
        return customers.withColumn("segment", F.lit(0))

    scaled = [
        (col - mean) / (std or 1)
        for col, (mean, std) in zip(log_cols, stats, strict=True)
    ]
    features = customers.withColumn("features", array_to_vector(F.array(*scaled)))
    model = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=_TOLERANCE, solver="row"
    ).fit(features)
    centroid_spend = [
        centroid[_MEASURES.index("spend")] for centroid in model.clusterCenters()
    ]
    clusters_by_spend = sorted(
        range(len(centroid_spend)), key=centroid_spend.__getitem__
    )
    segment = (
        F.array_position(F.lit(clusters_by_spend), F.col("prediction")) - 1
    ).cast("int")
    return model.transform(features).select(
        *customers.columns, segment.alias("segment")
    )
