from collections import Counter

from pyspark.sql import functions as F

from freightlens.operators.keyed import deduplicate_by_key, rows_to_insert, upsert
from freightlens.operators.skew import with_salted_aggregates
from freightlens.session import create_literal_df, stage
from tests.support import final_plan

EXISTING_ROWS = [("a", "old", 0), ("b", "old", 0), (None, "old", 0)]


def table(spark, rows):
    return create_literal_df(
        spark, rows, {"key": "string", "value": "string", "sequence": "int"}
    )


def test_deduplicate_keeps_entire_first_row_per_key(spark):
    df = table(
        spark, [("a", "later", 2), ("a", None, 1), (None, "x", 4), (None, "y", 3)]
    )
    assert set(deduplicate_by_key(df, ["key"], ["sequence"]).collect()) == {
        ("a", None, 1),
        (None, "y", 3),
    }


def test_insert_skips_existing_keys(spark):
    incoming_df = table(
        spark, [("a", "new", 1), ("A", "new", 1), ("", "new", 1), (None, "new", 1)]
    )
    assert {
        row.key
        for row in rows_to_insert(
            table(spark, EXISTING_ROWS), incoming_df, ["key"]
        ).collect()
    } == {"A", ""}


def test_small_insert_does_not_shuffle_large_table(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "20kb"})
    existing_df = stage(spark.range(200_000))
    incoming_df = stage(spark.range(199_995, 200_005, numPartitions=1))
    inserts_df = rows_to_insert(existing_df, incoming_df, ["id"])
    assert inserts_df.count() == 5
    assert any(
        "BroadcastHashJoin" in line and "LeftSemi" in line
        for line in final_plan(inserts_df).splitlines()
    )


def test_upsert_overwrites_with_latest_incoming_row_including_nulls(spark):
    incoming_df = table(
        spark, [("a", None, 2), ("a", "stale", 1), ("c", "new", -1), (None, "new", -5)]
    )
    merged_df = upsert(
        table(spark, EXISTING_ROWS), incoming_df, ["key"], newest_by=["sequence"]
    )
    assert Counter(merged_df.collect()) == Counter(
        [("a", None, 2), ("b", "old", 0), ("c", "new", -1), (None, "new", -5)]
    )


def test_upsert_keeps_existing_values_in_preserved_columns(spark):
    incoming_df = table(spark, [("a", "new", 7), ("c", "new", 7)])
    merged_df = upsert(
        table(spark, EXISTING_ROWS), incoming_df, ["key"], preserve=["sequence"]
    )
    assert set(merged_df.filter("value = 'new'").collect()) == {
        ("a", "new", 0),
        ("c", "new", 7),
    }


def test_salted_aggregates_cover_all_rows_and_spread_hot_key_across_partitions(
    spark, as_if_large
):
    df = spark.range(3_000).withColumn("key", F.greatest(F.col("id") - 2_989, F.lit(0)))
    aggregated_df = with_salted_aggregates(
        df, ["key"], "id", size=(F.sum, F.lit(1)), last=(F.max, F.col("id"))
    )
    actual = aggregated_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(row.id for row in actual) == list(range(3_000))
    assert all(
        (row.size, row.last) == ((1, row.id) if row.key else (2_990, 2_989))
        for row in actual
    )
    assert len({row.task for row in actual if row.key == 0}) >= 4
