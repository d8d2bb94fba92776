"""Player segmentation by play volume, frequency and performance."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, log, stddev_pop, struct

from scoreloom.functions.clock import utc_date
from scoreloom.models.features import clipped_score
from scoreloom.sources.scratch import materialize


def segment_players(
    events: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each user's `event_count`, `active_days`, `mean_score` and zero-based k-means `segment`.

    For clustering, the event count is log-transformed and all three features are standardised to weigh equally.
    """
    daily_totals = events.groupBy("user_name", utc_date("timestamp_ms")).agg(
        count("*").alias("events"), F.sum(clipped_score()).alias("score")
    )
    players = materialize(
        daily_totals.groupBy("user_name").agg(
            F.sum("events").alias("event_count"),
            count("*").alias("active_days"),
            (F.sum("score") / F.sum("events")).alias("mean_score"),
        )
    )
    features = (log("event_count"), col("active_days"), col("mean_score"))
    stats = players.agg(
        *(struct(F.min(c) < F.max(c), avg(c), stddev_pop(c)) for c in features)
    ).first()
    scaled = [
        (feature - mean) / stddev
        for feature, (varies, mean, stddev) in zip(features, stats)
        if varies
    ]
    if not scaled:
        return players.withColumn("segment", lit(0))

    features_df = players.withColumn("features", array_to_vector(array(*scaled)))
    model = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=0.005, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
