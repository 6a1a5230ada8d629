"""K-means clustering of rated movies by release year, runtime, rating and vote count."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, log, stddev_pop, when

from cinelake.plans.catalogue import Catalogue
from cinelake.plans.entities import (
    RUNTIME_MINUTES_RANGE,
    PLAUSIBLE_YEARS,
    best_ratings,
    filter_movies,
)
from cinelake.sources.scratch import ScratchTable

FEATURE_COLUMNS = ["year", "log_minutes", "rating", "log_votes"]
# K-means stops once no centroid moves further than this many standard deviations.
_TOLERANCE = 0.02
_SEEDS = range(5)


def _build_features(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    year = col("start_year")
    minutes = col("runtime_minutes")
    return (
        filter_movies(titles)
        .filter(
            year.between(*PLAUSIBLE_YEARS) & minutes.between(*RUNTIME_MINUTES_RANGE)
        )
        .groupBy("tconst")
        .agg(F.min(year).alias("year"), F.min(minutes).alias("minutes"))
        .join(best_ratings(ratings), "tconst")
        .select(
            "tconst",
            col("year").cast("double"),
            log("minutes"),
            "average_rating",
            log("number_of_votes"),
        )
        .toDF("tconst", *FEATURE_COLUMNS)
    )


def _fit_kmeans(vectors: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means, retrying with a few different seeds if any cluster is empty."""
    for seed in _SEEDS:
        model = KMeans(
            k=num_clusters,
            seed=seed,
            tol=_TOLERANCE,
            maxIter=100,
            predictionCol="cluster_id",
        ).fit(vectors)
        if all(model.summary.clusterSizes):
            break
    return model


def segment_movies(
    titles: DataFrame, ratings: DataFrame, num_clusters: int = 8
) -> DataFrame:
    """Assign a ``cluster_id`` to rated movies with a plausible year and runtime by k-means on standardised features."""
    features = ScratchTable(
        _build_features(titles, ratings),
        **{f"{name}_mean": avg(name) for name in FEATURE_COLUMNS},
        **{
            f"{name}_spread": when(F.min(name) < F.max(name), stddev_pop(name))
            for name in FEATURE_COLUMNS
        },
    )
    standardised = {
        name: (col(name) - features.totals[f"{name}_mean"])
        / features.totals[f"{name}_spread"]
        for name in FEATURE_COLUMNS
        if features.totals[f"{name}_spread"]
    }
    if not standardised:
        return features.rows.select("tconst", lit(0).alias("cluster_id"))
    assembler = VectorAssembler(inputCols=list(standardised), outputCol="features")
    vectors = assembler.transform(features.rows.withColumns(standardised))
    return (
        _fit_kmeans(vectors, num_clusters)
        .transform(vectors)
        .select("tconst", "cluster_id")
    )


def cluster_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group rated movies into eight clusters by release year, runtime, rating and vote count."""
    catalogue = Catalogue(spark, data_dir)
    return segment_movies(catalogue.titles(), catalogue.ratings())
