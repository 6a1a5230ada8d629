"""Analysis of the co-star graph, in which an edge connects two performers who act in the same title."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, struct

from cinelake.network.collaborations import to_title_memberships
from cinelake.operators.communities import Communities
from cinelake.operators.connectivity import (
    find_connected_components,
    distances,
    assign_cluster_ids,
)
from cinelake.operators.graph import MemberGraph, k_core, page_rank
from cinelake.plans.catalogue import Catalogue
from cinelake.plans.entities import get_cast_members
from cinelake.sources.scratch import materialize


def find_components(credits: DataFrame) -> DataFrame:
    """Return each performer with the id (smallest ``nconst``) and size of their connected component."""
    return find_connected_components(
        to_title_memberships(get_cast_members(credits))
    ).withColumnRenamed("member", "nconst")


def compute_degrees_of_separation(
    credits: DataFrame, source: str | None = None
) -> DataFrame:
    """Return each performer's shortest-path distance from ``source``, by default the performer with the most titles."""
    memberships = materialize(to_title_memberships(get_cast_members(credits)))
    if source is None:
        most_credited = (
            memberships.groupBy("member")
            .count()
            .orderBy(desc("count"), "member")
            .first()
        )
        source = most_credited and most_credited.member
    return distances(memberships, source).select(
        col("member").alias("nconst"),
        lit(source).cast("string").alias("centre_nconst"),
        col("distance").alias("separation"),
    )


def score_influence(credits: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Return the co-star count and PageRank of each performer who has co-stars."""
    graph = MemberGraph(to_title_memberships(get_cast_members(credits)))
    return page_rank(graph, tolerance=tolerance).toDF(
        "nconst", "costar_count", "influence"
    )


def find_k_core(credits: DataFrame, min_costars: int = 10) -> DataFrame:
    """Return the k-core: the largest set of performers who each have at least ``min_costars`` co-stars within it."""
    return k_core(
        MemberGraph(to_title_memberships(get_cast_members(credits))), min_costars
    ).toDF("nconst", "core_costars", "costar_count")


def find_communities(credits: DataFrame, min_gain: float = 0.03) -> DataFrame:
    """Assign each performer to a broad community and, within it, a subcommunity (troupe) of frequent co-stars.

    Label propagation finds the subcommunities, which are merged into communities. A second propagation pass may then
    move performers between communities. Each phase stops at the first iteration that gains less than ``min_gain``,
    measured as a share of all credits or in modularity. Clusters at both levels use their smallest ``nconst`` as id.
    """
    communities = Communities(to_title_memberships(get_cast_members(credits)))
    with communities.pinned():
        communities.propagate(min_gain)
        subcommunities = communities.labels.withColumnRenamed("label", "troupe")
        communities.merge(min_gain)
        communities.propagate(min_gain)
    labels = materialize(communities.labels.join(subcommunities, "member"))
    nested_labels = labels.select("member", struct("label", "troupe").alias("label"))
    return (
        assign_cluster_ids(labels.drop("troupe"), "community")
        .join(assign_cluster_ids(nested_labels, "troupe"), "member")
        .withColumnRenamed("member", "nconst")
    )


def costar_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the co-star graph."""
    return find_components(Catalogue(spark, data_dir).acting_credits())


def degrees_of_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each performer's distance in the co-star graph from the performer with the most titles."""
    return compute_degrees_of_separation(Catalogue(spark, data_dir).acting_credits())


def performer_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each performer's PageRank in the co-star graph, accurate to within 1 percent."""
    return score_influence(Catalogue(spark, data_dir).acting_credits())


def costar_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10-core of the co-star graph: performers who each have at least ten co-stars within it."""
    return find_k_core(Catalogue(spark, data_dir).acting_credits())


def costar_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the communities and subcommunities of performers who mostly act with each other."""
    return find_communities(Catalogue(spark, data_dir).acting_credits())
