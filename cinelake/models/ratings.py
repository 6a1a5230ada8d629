"""Rating prediction for the unrated titles excluded from the fact table."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    when,
)

from cinelake.models.features import data_split, build_title_features
from cinelake.operators.skew import lookup_join
from cinelake.plans.catalogue import Catalogue
from cinelake.plans.entities import RATING_SCALE, best_ratings, get_title_ids
from cinelake.sources.scratch import ScratchTable, materialize

FAMILIES = ["type", "decade", "length", "genre", "director", "writer"]
FOLDS = 8
# Smoothing pseudo-count: each feature gets this many extra titles with the mean rating.
PRIOR_TITLES = 2


def _target_encode_features(features: DataFrame, mean_rating: float) -> DataFrame:
    """Target-encode each title's feature families as the offset from the mean rating of titles sharing the features.

    Training titles are encoded out-of-fold to avoid target leakage. All other titles are in a separate fold,
    so their encodings use the full training set.
    """

    def out_of_fold_effect(fold: int) -> Column:
        weight = when(col("fold") != fold, col("weight"))
        return F.sum(weight * (col("label") - mean_rating)) / (
            F.sum(weight) + PRIOR_TITLES
        )

    effects = (
        features.dropna(subset="label")
        .groupBy("family", "value")
        .agg(array(*map(out_of_fold_effect, range(FOLDS + 1))).alias("effects"))
    )
    effect = coalesce(get("effects", "fold"), lit(0.0))
    return (
        lookup_join(features, effects, ["family", "value"], "left")
        .groupBy("tconst", "data_split", "actual_rating", "label")
        .agg(
            *(
                avg(when(col("family") == family, effect)).alias(family)
                for family in FAMILIES
            )
        )
        .fillna(0.0, FAMILIES)
    )


def _fit_ridge_regression(training: DataFrame) -> Column:
    """Fit a ridge regression on the encoded families and return its prediction as a column expression."""
    vectors = VectorAssembler(inputCols=FAMILIES, outputCol="features").transform(
        training
    )
    model = LinearRegression(solver="normal", regParam=0.01).fit(vectors)
    terms = (
        float(weight) * col(family)
        for family, weight in zip(FAMILIES, model.coefficients)
    )
    return sum(terms, lit(model.intercept))


def estimate_ratings(
    titles: DataFrame, crew: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return each title with its ``data_split``, its actual rating if it has one, and a predicted rating.

    The model is fitted on the training split only. If that is empty, every title gets the midpoint of the
    rating scale.
    """
    label = when(col("data_split") == "train", col("actual_rating"))
    fold = when(label.isNotNull(), pmod(F.hash("tconst"), lit(FOLDS))).otherwise(FOLDS)
    examples = ScratchTable(
        get_title_ids(titles)
        .join(best_ratings(ratings), "tconst", "left")
        .select("tconst", col("average_rating").alias("actual_rating"))
        .withColumn("data_split", data_split(isnotnull("actual_rating"), "unrated"))
        .withColumns({"label": label, "fold": fold}),
        mean=avg("label"),
        spread=F.max("label") - F.min("label"),
    )
    min_rating, max_rating = RATING_SCALE
    model_input = examples.rows
    prediction = lit(examples.totals["mean"] or (min_rating + max_rating) / 2)
    if examples.totals["spread"]:
        features = build_title_features(examples.rows, titles, crew, FAMILIES)
        model_input = materialize(
            _target_encode_features(features, examples.totals["mean"])
        )
        prediction = _fit_ridge_regression(model_input.dropna(subset="label"))
    clipped = greatest(least(prediction, lit(max_rating)), lit(min_rating))
    return model_input.select(
        "tconst", "data_split", "actual_rating", clipped.alias("predicted_rating")
    )


def predict_title_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating for every title from its type, decade, runtime, genres and crew."""
    catalogue = Catalogue(spark, data_dir)
    return estimate_ratings(catalogue.titles(), catalogue.crew(), catalogue.ratings())
