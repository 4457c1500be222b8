"""Entity resolution for packages that belong to the same app."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct

from playgauge.functions.usage import all_not_null
from playgauge.plans.components import connected_components
from playgauge.plans.joins import skew_safe_join
from playgauge.plans.scratch import ScratchDir, materialize


def app_identity_groups(usage: DataFrame) -> DataFrame:
    """Group store builds, renamed and re-signed packages that are connected by shared hashes.

    Each package gets its group's minimum package name as ``group_id``, plus the group's package,
    hash and user counts. Packages that share a hash are linked to their minimum package rather
    than pairwise, so the edge count stays linear even when thousands of packages share a hash.
    """
    records = usage.filter(all_not_null("pkgName"))
    with ScratchDir(usage.sparkSession, "identity") as scratch:
        builds = scratch.save(records.select("pkgName", "appHash").distinct())
        hashes = (
            builds.filter(all_not_null("appHash"))
            .groupBy("appHash")
            .agg(F.min("pkgName").alias("b"))
        )
        edges = skew_safe_join(
            builds.withColumnRenamed("pkgName", "a"), hashes, ["appHash"]
        )
        components = connected_components(edges, scratch).withColumnRenamed(
            "node", "pkgName"
        )
        # Attribute each hash to its minimum package to avoid double counting within a group.
        hash_counts = hashes.groupBy(col("b").alias("pkgName")).count()
        packages = materialize(
            builds.select("pkgName")
            .distinct()
            .join(components, "pkgName", "left")
            .join(hash_counts, "pkgName", "left")
            .select(
                "pkgName", coalesce("component", "pkgName").alias("group_id"), "count"
            ),
            "app-groups",
        )

    group_sizes = packages.groupBy("group_id").agg(
        count("*").alias("package_num"), F.sum("count").alias("hash_num")
    )
    user_counts = (
        skew_safe_join(
            records.select("pkgName", "tdid").distinct(), packages, ["pkgName"]
        )
        .groupBy("group_id")
        .agg(count_distinct("tdid").alias("user_num"))
    )
    return (
        skew_safe_join(
            packages, group_sizes.join(user_counts, "group_id"), ["group_id"]
        )
        .select("pkgName", "group_id", "package_num", "hash_num", "user_num")
        .fillna(0, "hash_num")
    )
