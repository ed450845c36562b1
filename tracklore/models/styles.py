"""K-means clustering of driving styles, used as cold-start profiles for users with little history."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklore.navigation.trips import driven_steps, is_turn, road_type
from tracklore.sources.scratch import materialize
from tracklore.sources.store import TableStore

FEATURE_COLUMNS = [
    "highway_share",
    "primary_share",
    "residential_share",
    "left_share",
    "u_turn_share",
]


def style_features(
    trips: DataFrame, steps: DataFrame, min_steps: int = 20
) -> DataFrame:
    """Compute road type and turn shares for each user with at least ``min_steps`` driven steps."""
    conditions = [
        F.col("road_type") == name for name in ("highway", "primary", "residential")
    ]
    conditions += [is_turn("left"), is_turn("u_turn")]
    shares = (
        (F.count_if(condition) / F.count("*")).alias(name)
        for name, condition in zip(FEATURE_COLUMNS, conditions)
    )
    steps_with_road_type = driven_steps(trips, steps).withColumn(
        "road_type", road_type()
    )
    user_features = steps_with_road_type.groupBy("user_id").agg(
        *shares, F.count("*").alias("steps")
    )
    return user_features.filter(F.col("steps") >= min_steps).drop("steps")


def cluster_styles(
    features: DataFrame, store: TableStore, num_clusters: int = 4, restarts: int = 3
) -> DataFrame:
    """Assign each user a ``style`` from the lowest-cost of ``restarts`` k-means runs and save the centroids.

    ``num_clusters`` is capped at the number of distinct feature vectors.
    """
    features = materialize(features)
    num_clusters = (
        features.select(FEATURE_COLUMNS).distinct().limit(num_clusters).count()
    )
    if num_clusters < 2:
        clustered = features.withColumn("style", F.lit(0))
    else:
        vectors = _standardize(features)
        models = [
            KMeans(k=num_clusters, seed=seed, predictionCol="style").fit(vectors)
            for seed in range(restarts)
        ]
        clustered = (
            min(models, key=lambda model: model.summary.trainingCost)
            .transform(vectors)
            .drop("features")
        )
    centroid_exprs = (F.avg(name).alias(name) for name in FEATURE_COLUMNS)
    store.save(
        "driving_styles",
        clustered.groupBy("style").agg(
            F.count("*").alias("user_count"), *centroid_exprs
        ),
    )
    return clustered


def _standardize(features: DataFrame) -> DataFrame:
    """Add a feature vector scaled to zero mean and unit variance. Constant features are set to 0."""
    stats = features.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in FEATURE_COLUMNS)
    ).first()
    scaled = (
        (F.col(name) - mean) / stddev if stddev > 1e-12 else F.lit(0.0)
        for name, (mean, stddev) in zip(FEATURE_COLUMNS, stats)
    )
    return features.withColumn("features", array_to_vector(F.array(*scaled)))
