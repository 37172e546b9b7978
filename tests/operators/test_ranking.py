import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from freightlens.operators.ranking import (
    running_totals,
    get_top_n,
    get_top_n_per_group,
    with_row_numbers,
)
from tests.support import assert_same_rows, column, collect_dicts, final_plan

_RNG = random.Random(3)
ROWS = [
    {
        "id": row_id,
        "group": _RNG.choice(["hot"] * 6 + ["a", "z", "", None]),
        "size": _RNG.randrange(4),
    }
    for row_id in range(2_000)
]


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(pa.Table.from_pylist(ROWS))


@pytest.mark.parametrize("slices", [1, 3, 16])
def test_running_totals_are_independent_of_partition_count(
    rows, settings, as_if_large, slices
):
    settings({"spark.sql.shuffle.partitions": str(slices)})
    group_totals, expected = Counter(), []
    for row in sorted(ROWS, key=lambda row: (-row["size"], row["id"])):
        group_totals[row["group"]] += row["size"]
        expected.append(row | {"size_so_far": group_totals[row["group"]]})
    totals_df = running_totals(rows, ["group"], [F.desc("size"), "id"], ["size"])
    assert_same_rows(
        collect_dicts(totals_df),
        [row | {"size_in_all": group_totals[row["group"]]} for row in expected],
    )


def test_skewed_group_is_split_across_partitions(rows, as_if_large):
    totals_df = running_totals(rows, ["group"], ["id"], ["size"]).withColumn(
        "task", F.spark_partition_id()
    )
    assert (
        max(Counter(row["task"] for row in collect_dicts(totals_df)).values())
        < len(ROWS) / 5
    )


def test_row_numbers_are_consecutive(rows, as_if_large):
    assert column(
        with_row_numbers(rows, [F.desc("id")]), "place", order_by="id"
    ) == list(range(len(ROWS), 0, -1))


def test_text_is_ordered_by_code_point(spark, as_if_large):
    texts = ["😀", "Ｚ", "a", "é", "Z", " ", ""]
    ranked_df = with_row_numbers(
        spark.createDataFrame(pa.table({"text": texts})), ["text"]
    )
    assert column(ranked_df, "text", order_by="place") == sorted(texts)


def test_top_n_avoids_full_sort(rows):
    top_df = get_top_n(rows, 3, [F.desc("size"), "id"])
    assert (
        column(top_df, "id", order_by="place")
        == [row["id"] for row in ROWS if row["size"] == 3][:3]
    )
    assert "TakeOrderedAndProject" in final_plan(top_df)


def test_top_n_per_group_applies_partial_limit_before_shuffle(rows):
    top_df = get_top_n_per_group(rows, ["group"], 2, ["id"])
    assert set(Counter(row["group"] for row in collect_dicts(top_df)).values()) == {2}
    assert "Partial" in final_plan(top_df).split("Exchange")[-1]
