"""Exact distinct counts over unions of groups, such as an author's co-authors or borrowers across all their books.

``links`` holds distinct (``owner``, ``group``) pairs and ``members`` holds distinct (``group``, ``member``) pairs.
A direct join would produce the Cartesian product of each group's owners and members, which is infeasible if even
one group is very large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, count, expr

from carrel.operators.joins import join_many_to_many, join_dimension
from carrel.runtime.scratch import materialize, materialize_and_measure

TIER_RATIO = 16


def _group_set_hash(tier: int) -> Column:
    """Return a 128-bit hash of the set of an owner's groups in this tier and above."""
    hash_halves = (
        f"bit_xor(IF(tier >= {tier}, xxhash64({seed}, group), 0)) AS half_{seed}"
        for seed in (1, 2)
    )
    return expr(f"struct({', '.join(hash_halves)}) AS class_{tier}")


def count_reachable(links: DataFrame, members: DataFrame) -> DataFrame:
    """Count the distinct members across all of each owner's groups, as ``reachable``.

    Groups are tiered by the fan-out of joining their owners to their members, and processed from the most expensive
    tier down. Owners with the same groups in the current tier and above form an equivalence class. A tier's members
    are listed once per class, excluding those already counted in a higher tier. Both inputs are read several times.
    """
    owner_counts, member_counts = (
        df.groupBy("group").agg(count("*").alias(count_col))
        for df, count_col in ((links, "a"), (members, "b"))
    )
    group_tiers = owner_counts.join(member_counts, "group").selectExpr(
        "group", f"int(log({TIER_RATIO}, least(a, b))) AS tier"
    )
    links, tiers = materialize_and_measure(
        join_dimension(links, group_tiers, "group"), "tiered-links", collect_set("tier")
    )
    tiers = sorted(tiers or [0], reverse=True)
    owner_classes = materialize(
        links.groupBy("owner").agg(*map(_group_set_hash, tiers)), "owner-classes"
    )

    counted, higher_tiers = owner_classes, {}
    for tier in tiers:
        class_col = f"class_{tier}"
        tier_links = links.filter(f"tier = {tier}")
        class_links = materialize(
            join_dimension(tier_links, owner_classes, "owner")
            .select(*higher_tiers, class_col, "group")
            .distinct(),
            "classes",
        )
        class_members = (
            join_many_to_many(class_links, members, ["group"]).drop("group").distinct()
        )
        for higher_class_col, seen_members in higher_tiers.items():
            class_members = class_members.join(
                seen_members, [higher_class_col, "member"], "left_anti"
            )
        if tier != tiers[-1]:
            class_members = higher_tiers[class_col] = materialize(
                class_members.select(class_col, "member"), "class-members"
            )
        class_counts = class_members.groupBy(class_col).agg(
            count("*").alias(f"in_{tier}")
        )
        counted = join_dimension(
            counted, class_counts, class_col, "left", keys_from=owner_classes
        )
    return counted.selectExpr(
        "owner",
        " + ".join(f"coalesce(in_{tier}, 0)" for tier in tiers) + " AS reachable",
    )
