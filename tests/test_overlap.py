from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    floor,
    format_string,
    lit,
    pmod,
)

from cinelake.operators import overlap as overlap_module
from cinelake.operators.graph import MemberGraph
from cinelake.operators.overlap import Overlap, with_group_count
from tests.brute_force import create_memberships_df, generate_random_casts
from tests.support import assert_rows_equal


@pytest.fixture(params=[0, 30], ids=["all crowds", "some crowds"])
def crowd_limit(request, monkeypatch):
    monkeypatch.setattr(overlap_module, "MAX_PAIRS_PER_GROUP", request.param)


def count_shared_groups(members: dict, partners: dict) -> Counter:
    return Counter(
        (a, b)
        for group in members
        for a in members[group]
        for b in partners[group]
        if a != b
    )


def best(scores: dict, top_n: int) -> list[tuple]:
    ranks, rows = Counter(), []
    for member, partner in sorted(scores, key=lambda pair: (-scores[pair], pair[1])):
        ranks[member] += 1
        rows.append((member, partner, ranks[member], scores[member, partner]))
    return [row for row in rows if row[2] <= top_n]


def test_repeated_pairs(spark, crowd_limit):
    casts = generate_random_casts(1)
    expected = [
        (a, b, count)
        for (a, b), count in count_shared_groups(casts, casts).items()
        if a < b and count >= 2
    ]
    assert_rows_equal(
        Overlap(create_memberships_df(spark, casts)).repeated_pairs(), expected
    )


def test_best_partners_from_separate_membership_table(spark, crowd_limit):
    members = generate_random_casts(2)
    partners = generate_random_casts(3)
    result_df = Overlap(
        create_memberships_df(spark, members), create_memberships_df(spark, partners)
    ).best_partners(3, col("shared"))
    assert_rows_equal(
        result_df.select("member", "partner", "rank", "score"),
        best(count_shared_groups(members, partners), 3),
    )


def test_best_partners_by_jaccard_similarity(spark, crowd_limit):
    casts = generate_random_casts(4)
    group_counts = Counter(member for cast in casts.values() for member in cast)
    shared_counts = count_shared_groups(casts, casts)
    scores = {
        (a, b): count / (group_counts[a] + group_counts[b] - count)
        for (a, b), count in shared_counts.items()
        if count >= 2
    }
    result_df = Overlap(
        with_group_count(create_memberships_df(spark, casts))
    ).best_partners(
        2,
        expr("shared / (groups + partner_groups - shared)"),
        min_shared=2,
        prefer_low=["partner_groups"],
    )
    assert_rows_equal(
        result_df.select("member", "partner", "rank", "score"), best(scores, 2)
    )


def test_large_groups_avoid_pairwise_expansion(spark):
    """Enumerating the ten billion pairs in these groups would be prohibitively slow."""
    size = 100_000
    member_col = format_string("%06d", "id").alias("member")
    large_group_df = spark.range(size).select(lit("all").alias("group"), member_col)
    two_member_groups_df = spark.range(size).select(
        floor(col("id") / 2).cast("string").alias("group"), member_col
    )
    assert (
        Overlap(large_group_df.union(two_member_groups_df)).repeated_pairs().count()
        == size // 2
    )

    memberships_df = large_group_df.union(
        large_group_df.withColumn("group", lit("again"))
    ).union(two_member_groups_df)
    assert_rows_equal(
        MemberGraph(memberships_df).degrees().groupBy("degree").count(),
        [(size - 1, size)],
    )
    top_df = (
        Overlap(memberships_df)
        .best_partners(2, col("shared"))
        .filter("member = '099999'")
    )
    assert_rows_equal(
        top_df.select("partner", "shared"), [("099998", 3), ("000000", 2)]
    )


def test_link_count_scales_linearly_with_overlapping_large_groups_of_mixed_sizes(
    spark, monkeypatch
):
    monkeypatch.setattr(overlap_module, "MAX_PAIRS_PER_GROUP", 30)

    def count_links(size: int) -> int:
        smaller_groups = [
            concat(lit(prefix), pmod(F.hash("id", lit(prefix)), lit(size // 25)))
            for prefix in "abc"
        ]
        group_col = explode(array(lit("all"), lit("again"), *smaller_groups)).alias(
            "group"
        )
        return Overlap(
            spark.range(size).select(
                group_col, col("id").cast("string").alias("member")
            )
        ).crowds.links.count()

    assert count_links(3000) < 2.1 * count_links(1500) < 2.1 * 1500 * 3 * 26
