"""Store segmentation using k-means clustering."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, log, stddev_pop

from tillhouse.session import concurrently, materialize

MIN_SALES = 30
RESTARTS = 4


def cluster_stores(sales: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Assign each store with enough sales a ``segment`` by volume, basket size and price level.

    K-means can converge to a poor local optimum, so the best of several seeded runs is used.
    """
    profiles = sales.groupBy("store_id").agg(
        count("*").alias("sales_count"),
        avg("quantity_sold").alias("mean_quantity"),
        avg("sale_price").alias("mean_price"),
    )
    stores = materialize(
        profiles.filter(col("sales_count") >= MIN_SALES), "store-profiles"
    )
    features = [log("sales_count"), col("mean_quantity"), col("mean_price")]
    feature_stats = stores.agg(
        *[array(avg(f), stddev_pop(f)) for f in features]
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        return stores.withColumn("segment", lit(0))

    scaled = [
        _standardize(feature, *stats) for feature, stats in zip(features, feature_stats)
    ]
    features_df = stores.withColumn("features", array_to_vector(array(*scaled)))
    estimators = [
        KMeans(k=num_clusters, seed=seed, tol=0.01, predictionCol="segment")
        for seed in range(RESTARTS)
    ]
    models = concurrently(
        sales.sparkSession, [partial(kmeans.fit, features_df) for kmeans in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")


def _standardize(feature: Column, mean: float, stddev: float) -> Column:
    return (feature - mean) / stddev if stddev else lit(0.0)
