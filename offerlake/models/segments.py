"""Subscriber segmentation by browsing interests."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, sqrt

from offerlake.functions.text import is_non_empty
from offerlake.models.evaluation import fit_in_parallel
from offerlake.models.interests import InterestSpace
from offerlake.operators.joins import join_skewed
from offerlake.sources.lake import read_table, replace_table, table_path
from offerlake.workspace import materialize, resolve_output_folder

_NUM_INITS = 4


def subscriber_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    segments: int = 8,
    least_events: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Cluster subscribers by category shares with k-means and add their distance to the centroid.

    Also writes ``segment_profiles``, with each segment's size and mean share per category.
    """
    events = read_table(spark, data_dir, "dpi_events").filter(
        is_non_empty("new_category")
    )
    vectors = InterestSpace.of(events).vectors(events)
    vectors = materialize(vectors.filter(col("events") >= least_events))
    if vectors.isEmpty():
        assignments = vectors.withColumn("segment", lit(0))
    else:
        assignments = _fit_best_kmeans(vectors, segments, seed).transform(vectors)

    category_counts = events.groupBy("msisdn", "new_category").count()
    segmented_counts = materialize(
        category_counts.join(assignments.drop("features"), "msisdn")
    )
    share = col("count") / col("events")
    mean_share = col("mean_share")
    segment_sizes = assignments.groupBy("segment").agg(count("*").alias("subscribers"))
    profiles = (
        segmented_counts.groupBy("segment", "new_category")
        .agg(F.sum(share).alias("mean_share"))
        .join(segment_sizes, "segment")
        .withColumn("mean_share", mean_share / col("subscribers"))
    )
    path = table_path(resolve_output_folder(spark, output_dir), "segment_profiles")
    profiles = replace_table(profiles, path)

    # Unvisited categories have no row, but each adds its squared mean share to the squared distance.
    squared_norms = profiles.groupBy("segment").agg(
        F.sum(mean_share**2).alias("squared_length")
    )
    centroids = profiles.join(squared_norms, "segment")
    unvisited_term = greatest(F.max("squared_length") - F.sum(mean_share**2), lit(0.0))
    return (
        join_skewed(
            segmented_counts,
            centroids,
            ["segment", "new_category"],
            "inner",
            spread_by="msisdn",
        )
        .groupBy("msisdn", "events", "segment")
        .agg(sqrt(F.sum((share - mean_share) ** 2) + unvisited_term).alias("distance"))
    )


def _fit_best_kmeans(vectors: DataFrame, num_clusters: int, seed: int) -> KMeansModel:
    """Return the lowest-cost model across seeds, as k-means can converge to a poor local optimum."""

    def fit(seed_offset: int) -> KMeansModel:
        return KMeans(
            k=num_clusters, seed=seed + seed_offset, predictionCol="segment"
        ).fit(vectors)

    models = fit_in_parallel(vectors.sparkSession, fit, _NUM_INITS)
    return min(models, key=lambda model: model.summary.trainingCost)
