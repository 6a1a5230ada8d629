"""Genre prediction for titles missing from the genre table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    log,
    size,
    sqrt,
    struct,
)

from cinelake.models.features import data_split, build_title_features
from cinelake.operators.frames import union_by_name
from cinelake.operators.skew import lookup_join, with_group_aggregates
from cinelake.plans.catalogue import Catalogue
from cinelake.plans.entities import collect_genre_sets
from cinelake.sources.scratch import ScratchTable, materialize

FAMILIES = ["word", "director", "writer"]
# Smoothing pseudo-count: each feature gets this many extra titles with the catalogue's overall genre distribution.
PRIOR_TITLES = 8
# A feature is evidence for a genre if they co-occur this many standard deviations more often than expected by chance.
MIN_SURPRISE = 2


def _log_odds(probability: Column) -> Column:
    return log(probability / (1 - probability))


def _fit_feature_evidence(training: DataFrame, priors: DataFrame) -> DataFrame:
    """Return each informative feature with its ``evidence``, an array with at most one entry per genre."""
    # The extra null genre accumulates the total over all of a feature's titles.
    genre_or_total = explode(array_append("genres", lit(None).cast("string")))
    counts = materialize(
        training.withColumn("genre", genre_or_total)
        .groupBy("family", "value", "genre")
        .agg(F.sum("weight").alias("seen"))
    )
    counts = with_group_aggregates(
        counts, ["family", "value"], titles=F.max("seen")
    ).dropna(subset="genre")
    observed = col("seen")
    total = col("titles")
    prior = col("prior")
    binomial_stddev = sqrt(greatest(total, lit(1)) * prior * (1 - prior))
    log_odds_ratio = _log_odds(
        (observed + PRIOR_TITLES * prior) / (total + PRIOR_TITLES)
    ) - _log_odds(prior)
    return (
        lookup_join(counts, priors, ["genre"])
        .filter(observed - total * prior > MIN_SURPRISE * binomial_stddev)
        .groupBy("family", "value")
        .agg(
            collect_list(
                struct("genre", "prior", log_odds_ratio.alias("support"))
            ).alias("evidence")
        )
    )


def suggest_genres(titles: DataFrame, crew: DataFrame) -> DataFrame:
    """Return each title with its ``data_split`` and its most likely genre according to naive Bayes.

    A genre's score starts at its prior log-odds in the training set. Each title word and crew member adds
    evidence for the genres it is significantly associated with. Evidence is never negative, so only the
    genres with evidence and the most frequent genre need to be scored.
    """
    is_training = col("data_split") == "train"
    examples_table = ScratchTable(
        collect_genre_sets(titles).withColumn(
            "data_split", data_split(size("genres") > 0, "unlabelled")
        ),
        training_titles=count_if(is_training),
    )
    examples = examples_table.rows
    # Add one to the denominator so that a genre present in every training title still has finite odds.
    priors = (
        examples.filter(is_training)
        .select(explode("genres").alias("genre"))
        .groupBy("genre")
        .agg(
            (count("*") / (examples_table.totals["training_titles"] + 1)).alias("prior")
        )
    )
    features = build_title_features(examples, titles, crew, FAMILIES)
    evidence = _fit_feature_evidence(features.filter(is_training), priors)

    most_frequent_genre = priors.agg(F.max(struct("prior", "genre"))).scalar()
    fallbacks = examples.withColumn("fallback", most_frequent_genre).select(
        "tconst", "data_split", "fallback.*", lit(0.0).alias("support")
    )
    title_evidence = lookup_join(
        features.drop("genres", "weight"), evidence, ["family", "value"]
    )
    return (
        union_by_name(
            [
                fallbacks,
                title_evidence.select("tconst", "data_split", inline("evidence")),
            ]
        )
        .groupBy("tconst", "data_split", "genre")
        .agg((_log_odds(F.max("prior")) + F.sum("support")).alias("score"))
        .groupBy("tconst", "data_split")
        .agg(F.max(struct(F.round("score", 9), "genre")).genre.alias("predicted_genre"))
    )


def predict_missing_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a genre for every title from the words in its names and from its crew."""
    catalogue = Catalogue(spark, data_dir)
    return suggest_genres(catalogue.titles(), catalogue.crew())
