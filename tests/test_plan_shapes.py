"""Tests for physical plan properties that determine scalability."""

import re

import pytest
from pyspark.sql.functions import col, explode, lit, spark_partition_id, when

from playgauge.operators import (
    demand,
    market,
    overlap,
    performance,
    profiles,
    quality,
    retention,
)
from playgauge.plans.joins import skew_safe_join
from playgauge.sources.tables import USAGE_TABLE, read_usage
from tests.support import executed_plans


@pytest.fixture(scope="module")
def skewed_data(spark, small_data, tmp_path_factory):
    """Create a data directory in which one device ID accounts for most of the rows."""
    data_dir = tmp_path_factory.mktemp("skewed")
    usage = read_usage(spark, small_data)
    hot_key_rows = usage.withColumn("tdid", explode(lit(["shared"] * 4)))
    usage.union(hot_key_rows).write.parquet(str(data_dir / USAGE_TABLE))
    return str(data_dir)


@pytest.fixture
def usage(spark, skewed_data, configure):
    """Read the skewed usage data with auto-broadcast disabled to simulate a large table."""
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    return read_usage(spark, skewed_data)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


@pytest.mark.parametrize(
    "operator",
    [
        performance.game_performance,
        performance.performance_rollup,
        profiles.user_category_share,
        demand.category_demand,
        demand.game_demand,
        demand.game_demand_gap,
        demand.demand_quantiles,
        quality.usage_quality_report,
        market.performance_trend,
        market.category_concentration,
        retention.rolling_game_reach,
        retention.game_retention_cohorts,
        overlap.game_co_install,
        overlap.nongame_affinity,
    ],
)
def test_plan_avoids_python_udfs_single_partition_and_non_month_broadcasts(
    usage, plan_of, operator
):
    plan = plan_of(operator(usage))
    assert "Exchange hashpartitioning" in plan
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop|SinglePartition", plan
    )
    assert len(re.findall(r"BroadcastHashJoin \[date#\d+\]", plan)) == plan.count(
        "BroadcastHash"
    )


@pytest.mark.parametrize(
    "operator", [performance.game_performance, profiles.user_category_share]
)
def test_no_shuffle_join_on_month_or_category_code(usage, plan_of, operator):
    assert not re.search("SortMergeJoin|ShuffledHashJoin", plan_of(operator(usage)))


@pytest.mark.parametrize(
    ("operator", "scans"),
    [
        (profiles.user_demand_features, 1),
        (profiles.user_category_share, 1),
        (demand.category_demand, 2),
        (demand.game_demand, 2),
        (demand.game_month_panel, 2),
    ],
)
def test_usage_table_scan_count_across_all_jobs(spark, usage, operator, scans):
    with executed_plans(spark) as plans:
        operator(usage).write.format("noop").mode("append").save()
    assert sum(plan.count(USAGE_TABLE) for plan in plans) == scans


def test_predicate_pushdown_and_column_pruning(usage, plan_of):
    plan = plan_of(performance.game_mau(usage))
    assert "StringContains(type_code,T2)" in plan and "EqualTo(is_active,true)" in plan
    assert "ReadSchema: struct<tdid:string,date:string>" in plan
    assert "appHash" not in plan


def test_apps_are_partially_aggregated_before_each_shuffle_without_sorting(
    usage, plan_of
):
    plan = plan_of(profiles.user_demand_features(usage))
    assert (
        plan.count("Exchange")
        == len(re.findall(r"Exchange .*\n.*HashAggregate", plan))
        == 3
    )
    assert not re.search("Sort|Window|collect_", plan)


def test_category_demand_computes_user_profiles_once(usage, plan_of):
    assert plan_of(demand.category_demand(usage)).count("partial_min_by") == 1


@pytest.mark.parametrize(
    "operator", [profiles.dedup_keep_first, market.top_games_per_category]
)
def test_window_group_limit_is_applied_before_shuffle(usage, plan_of, operator):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(operator(usage)))


def test_hot_key_is_spread_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    user_id = when(col("id") % 3 == 0, "shared").otherwise(
        (col("id") % 999).cast("string")
    )
    app_exprs = [
        "'m' date",
        "id seq",
        "string(id) appHash",
        "'game' pkgName",
        "'T201' type_code",
    ]
    df = spark.range(600_000).withColumn("tdid", user_id).selectExpr("tdid", *app_exprs)
    apps = profiles._get_first_and_last_categories(
        profiles.select_profile_inputs(df)
    ).filter("per_hash")
    partition_sizes = [
        size for _, size in apps.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 600_000 and max(partition_sizes) < 100_000
    assert (
        profiles.user_app_profile(df).filter("tdid = 'shared'").first().app_num
        == 200_000
    )


def test_skew_safe_join_lets_aqe_split_hot_key(spark, configure, plan_of):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": 32,
        }
    )
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 1000)
    df = spark.range(100_000, numPartitions=4).withColumn("key", key)
    joined = skew_safe_join(df, df.groupBy("key").count(), ["key"])
    assert len(joined.collect()) == 100_000
    assert "SortMergeJoin(skew=true)" in plan_of(joined)
