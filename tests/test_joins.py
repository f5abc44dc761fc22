import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from halfstar.operators.joins import (
    RepeatedLookup,
    fits_broadcast,
    hot_key_predicate,
    lookup,
    salted_join,
    with_group_totals,
)
from halfstar.session import BROADCAST_BYTES, settings
from tests.support import (
    LARGE_SCALE_CONF,
    get_physical_plan,
    largest_partition_share,
    tuples,
)


@pytest.fixture
def skewed(spark):
    """A third of the rows have key 1, a sixth have a null key, and the rest are evenly distributed."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 1 WHEN id % 6 = 1 THEN NULL ELSE id % 997 END AS key"
    )
    return spark.range(0, 6000, numPartitions=8).selectExpr(key_expr, "id")


@pytest.fixture
def table(spark):
    return spark.range(900).selectExpr("id AS key", "id * 2 AS value")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(either_route, skewed, table, how):
    assert tuples(lookup(skewed, table, "key", how)) == tuples(
        skewed.join(table, "key", how)
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_group_totals_match_aggregate_then_join(either_route, skewed, how):
    source = skewed.where("id < 1500")
    aggs = [F.sum("id").alias("total")]
    joined = with_group_totals(
        skewed, source, ["key"], aggs, hot_key_predicate(skewed, ["key"]), how
    )
    assert tuples(joined) == tuples(
        skewed.join(source.groupBy("key").agg(*aggs), "key", how)
    )


def test_shuffle_join_spreads_hot_keys_across_partitions(spark, skewed, table):
    with settings(spark, LARGE_SCALE_CONF):
        assert largest_partition_share(skewed.join(table, "key", "left")) > 0.33
        assert largest_partition_share(lookup(skewed, table, "key")) < 0.16
        is_hot = hot_key_predicate(skewed, ["key"])
        with_totals = with_group_totals(skewed, skewed, ["key"], [F.sum("id")], is_hot)
        assert largest_partition_share(with_totals) < 0.16


def test_salted_join_handles_skewed_binary_key_with_duplicate_matches(
    spark, skewed, table
):
    binary_key = col("key").cast("string").cast("binary")
    df = skewed.withColumn("key", binary_key)
    table = table.union(table).withColumn("key", binary_key)
    with settings(spark, LARGE_SCALE_CONF):
        joined = salted_join(df, table, ["key"])
        assert tuples(joined) == tuples(df.join(table, "key"))
        assert largest_partition_share(joined) < 0.16


def test_repeated_lookup_shuffles_only_lookup_tables(spark, skewed, table):
    with settings(spark, LARGE_SCALE_CONF), RepeatedLookup(
        skewed, "key", max_rows=900
    ) as lookup_by_key:
        for lookup_df in (table, table.where("key % 2 = 1")):
            joined = lookup_by_key(lookup_df)
            assert tuples(joined) == tuples(skewed.join(lookup_df, "key"))
        assert get_physical_plan(joined).count("ENSURE_REQUIREMENTS") == 1


def test_lookup_spreads_thousands_of_hot_keys_across_partitions(spark):
    df = spark.range(0, 200_000, numPartitions=8).selectExpr("id % 2000 AS key", "id")
    lookup_df = spark.range(2000).toDF("key")
    with settings(spark, {**LARGE_SCALE_CONF, "spark.sql.shuffle.partitions": 128}):
        assert df.where(~hot_key_predicate(df, ["key"])).isEmpty()
        key_partitions = (
            lookup(df, lookup_df, "key").select("key", spark_partition_id()).distinct()
        )
        assert key_partitions.groupBy("key").count().where("count > 1").count() == 2000


def test_uniform_distribution_has_no_hot_keys(spark, table):
    with settings(spark, LARGE_SCALE_CONF):
        assert hot_key_predicate(table, ["key"]) is None


@pytest.mark.parametrize(
    "wide",
    [
        "repeat('x', 500)",
        "array_repeat(id, 60)",
        "map(id, named_struct('text', repeat('x', 500)))",
    ],
)
def test_broadcast_size_check_includes_variable_width_values(spark, wide):
    with settings(spark, {BROADCAST_BYTES.key: 1000}):
        assert fits_broadcast(spark.range(10))
        assert not fits_broadcast(spark.range(100))
        assert not fits_broadcast(
            spark.range(10).selectExpr(f"{wide} AS value"), max_rows=10
        )
