"""Reports on people: professions, known-for titles, and directing and writing credits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, lit, posexplode, trim

from cinelake.functions.cells import decade
from cinelake.functions.lists import all_items, trimmed_items
from cinelake.operators.ordering import with_running_total
from cinelake.operators.skew import lookup_join, salted_join
from cinelake.plans.catalogue import Catalogue
from cinelake.plans.entities import (
    best_ratings,
    get_cast_members,
    explode_crew,
    get_person_names,
    get_title_ids,
    get_title_names,
)
from cinelake.plans.marts import drop_null_title_ids
from cinelake.sources.scratch import materialize


def build_crew_bridge(crew: DataFrame, people: DataFrame) -> DataFrame:
    """Return one row per title, role and person, with the person's name and first list position."""
    crew_lists = (
        drop_null_title_ids(crew)
        .withColumnsRenamed({"directors": "director", "writers": "writer"})
        .unpivot("tconst", ["director", "writer"], "crew_role", "people")
    )
    crew_members = (
        crew_lists.select(
            "tconst",
            "crew_role",
            posexplode(all_items(col("people"))).alias("offset", "nconst"),
        )
        .withColumn("nconst", trim("nconst"))
        .filter(col("nconst") != "")
    )
    return (
        salted_join(crew_members, get_person_names(people), ["nconst"], "left")
        .groupBy("tconst", "crew_role", "nconst", "primary_name")
        .agg((F.min("offset") + 1).alias("list_position"))
        .select("tconst", "crew_role", "nconst", "list_position", "primary_name")
    )


def resolve_known_for(
    people: DataFrame, all_titles: DataFrame, all_credits: DataFrame
) -> DataFrame:
    """Return each person's known-for titles, flagging whether the title is in the catalogue and credits them."""
    known_for_id = explode(trimmed_items(col("known_for_titles")))
    known_for = people.dropna(subset="nconst").select(
        "nconst", known_for_id.alias("tconst")
    )
    titles = get_title_names(all_titles).withColumn("in_catalogue", lit(True))
    return (
        salted_join(known_for, titles, ["tconst"], "left")
        .distinct()
        .join(
            get_cast_members(all_credits).withColumn("is_credited", lit(True)),
            ["tconst", "nconst"],
            "left",
        )
        .fillna(False, ["in_catalogue", "is_credited"])
        .select("nconst", "tconst", "in_catalogue", "primary_title", "is_credited")
    )


def count_professions(people: DataFrame) -> DataFrame:
    """Count all people and deceased people per profession and birth decade."""
    people = people.dropna(subset="nconst")
    professions = people.select(
        "nconst", explode(trimmed_items(col("primary_profession"))).alias("profession")
    )
    lifespans = people.groupBy("nconst").agg(
        decade(F.min("birth_year")).alias("birth_decade"),
        F.max("death_year").alias("death_year"),
    )
    return (
        salted_join(professions, lifespans, ["nconst"])
        .distinct()
        .groupBy("profession", "birth_decade")
        .agg(
            count("*").alias("people_count"),
            count("death_year").alias("deceased_count"),
        )
    )


def rank_directors(crew: DataFrame, titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rank directors by total votes on their rated titles and include their vote-weighted rating. Ties share a rank."""
    rated = best_ratings(ratings).join(get_title_ids(titles), "tconst")
    votes = col("number_of_votes")
    director_stats = materialize(
        salted_join(explode_crew(crew, "directors"), rated, ["tconst"])
        .distinct()
        .groupBy("nconst")
        .agg(
            count("*").alias("title_count"),
            F.sum(votes).alias("total_votes"),
            (F.sum(col("average_rating") * votes) / F.sum(votes)).alias(
                "weighted_rating"
            ),
        )
    )
    vote_histogram = director_stats.groupBy("total_votes").agg(
        count("*").alias("directors")
    )
    ranks = with_running_total(
        vote_histogram, [], [desc("total_votes")], col("directors"), "ahead"
    ).select("total_votes", (col("ahead") + 1).alias("audience_rank"))
    return lookup_join(director_stats, ranks, ["total_votes"]).select(
        *director_stats.columns, "audience_rank"
    )


def title_crew_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a bridge table of directors and writers, with their names and one row per title, role and person."""
    catalogue = Catalogue(spark, data_dir)
    return build_crew_bridge(catalogue.crew(), catalogue.tidy("name_basics"))


def known_for_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each person's known-for titles and whether each has a matching credit."""
    catalogue = Catalogue(spark, data_dir)
    return resolve_known_for(
        catalogue.tidy("name_basics"),
        catalogue.tidy("title_basics"),
        catalogue.tidy("title_principals"),
    )


def profession_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of people per profession and birth decade."""
    return count_professions(Catalogue(spark, data_dir).tidy("name_basics"))


def director_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report directors ranked by total votes on their rated films."""
    catalogue = Catalogue(spark, data_dir)
    return rank_directors(catalogue.crew(), catalogue.titles(), catalogue.ratings())
