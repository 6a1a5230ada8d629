"""Title features in long format: rows of ``tconst``, ``family`` and ``value``.

Feature families such as directors are high-cardinality, with up to one value per person in the catalogue.
Long format lets learned parameters be stored in a table and joined, however large that table grows.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    floor,
    least,
    lit,
    log2,
    when,
)

from cinelake.functions.cells import decade
from cinelake.functions.lists import filled_items, trimmed_items
from cinelake.functions.words import words
from cinelake.operators.frames import union_by_name
from cinelake.operators.skew import salted_join, with_group_aggregates
from cinelake.plans.marts import drop_null_title_ids
from cinelake.sources.scratch import materialize

# Titles with more features than this, such as long-running series or misassigned ids, are down-weighted proportionally.
FULL_WEIGHT_FEATURES = 20


def is_held_out() -> Column:
    """Return whether a title is held out for testing: ids that end in 0 or 5, about a fifth of all titles."""
    return col("tconst").endswith("0") | col("tconst").endswith("5")


def data_split(has_label: Column, unlabelled_split: str) -> Column:
    """Return ``train`` or ``test`` for labelled titles, and ``unlabelled_split`` for the rest."""
    return (
        when(~has_label, unlabelled_split)
        .when(is_held_out(), "test")
        .otherwise("train")
    )


def _title_families() -> dict[str, Column]:
    def to_feature_array(value: Column) -> Column:
        return array(coalesce(value.cast("string"), lit("unknown")))

    return {
        "type": to_feature_array(col("title_type")),
        "decade": to_feature_array(decade(col("start_year"))),
        "length": to_feature_array(floor(2 * log2("runtime_minutes"))),
        "genre": filled_items(col("genres")),
        "word": words(concat_ws(" ", "primary_title", "original_title")),
    }


def _crew_families() -> dict[str, Column]:
    return {
        "director": trimmed_items(col("directors")),
        "writer": trimmed_items(col("writers")),
    }


def build_title_features(
    examples: DataFrame, titles: DataFrame, crew: DataFrame, families: Collection[str]
) -> DataFrame:
    """Join the distinct features of the requested ``families`` to ``examples``, which has one row per title.

    ``weight`` is the title's sample weight for the feature, from 0 to 1.
    """

    def to_long_format(df: DataFrame, family_exprs: dict[str, Column]) -> DataFrame:
        columns = [
            values.alias(family)
            for family, values in family_exprs.items()
            if family in families
        ]
        unpivoted = drop_null_title_ids(df).unpivot(
            "tconst", columns, "family", "values"
        )
        return unpivoted.select("tconst", "family", explode("values").alias("value"))

    features = union_by_name(
        [
            to_long_format(titles, _title_families()),
            to_long_format(crew, _crew_families()),
        ]
    )
    deduplicated = materialize(salted_join(features, examples, ["tconst"]).distinct())
    with_counts = with_group_aggregates(deduplicated, ["tconst"], features=count("*"))
    weight = least(FULL_WEIGHT_FEATURES / col("features"), lit(1.0))
    return materialize(with_counts.withColumn("weight", weight).drop("features"))
