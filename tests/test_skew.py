"""Data skew handling: hot keys are split across partitions without changing results."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from redtag.operators.frames import local_table
from redtag.operators.joins import Lookup, many_to_many_join
from redtag.operators.ordering import with_row_number
from redtag.session import TASK_ROWS
from tests.support import assert_same_rows, collect_sorted_tuples


def compute_max_partition_share(df):
    """Return the fraction of rows in the largest output partition."""
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["left", "inner"])
def test_non_broadcast_lookup_splits_hot_key_across_partitions(cramped, how):
    skewed_df = cramped.range(600).selectExpr(
        "id", "CASE WHEN id < 500 THEN 0 WHEN id < 590 THEN id END AS key"
    )
    lookup_df = cramped.range(550).selectExpr("id AS key", "string(id * 2) AS value")
    lookup = Lookup.of(lookup_df)
    joined_df = lookup.attach_to(skewed_df, ["key"], how)
    assert not lookup.fits_broadcast
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
    assert compute_max_partition_share(joined_df) < 0.5


def test_small_lookup_is_broadcast(spark):
    assert Lookup.of(
        spark.range(10).selectExpr("id", "array(id) AS numbers", "'x' AS text")
    ).fits_broadcast


def test_join_skewed_on_both_sides_emits_each_pair_once(cramped):
    left_df = cramped.range(60).selectExpr("id AS a", "if(id < 50, 0, id) AS key")
    right_df = cramped.range(55).selectExpr("id AS b", "if(id < 30, 0, id) AS key")
    joined_df = many_to_many_join(left_df, right_df, ["key"])
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    assert compute_max_partition_share(joined_df) < 0.5


@pytest.mark.parametrize("span", [400, 10**18], ids=["dense", "sparse"])
@pytest.mark.parametrize("within", [[], ["file"]])
def test_row_numbers_in_large_group_are_exact_and_distributed(cramped, span, within):
    session = cramped.newSession()
    session.conf.set(TASK_ROWS, "30")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = Random(5)
    rows = [
        (rng.choice([1, 1, 1, 1, 1, 1, 2, n]) if within else 0, n)
        for n in rng.sample(range(-span, span), 500)
    ]
    rows_per_file, expected = Counter(), []
    for file_id, sort_key in sorted(rows):
        rows_per_file[file_id] += 1
        expected.append((file_id, sort_key, rows_per_file[file_id]))
    numbered_df = with_row_number(
        local_table(session, rows, "file bigint, number bigint"), ["number"], within
    )
    assert collect_sorted_tuples(numbered_df) == expected
    assert compute_max_partition_share(numbered_df) < 0.5


def test_row_numbers_respect_multiple_sort_keys(cramped):
    rows = [(n % 3, f"{n * 7 % 40:02d}") for n in range(40)]
    numbered_df = with_row_number(
        local_table(cramped, rows, "n int, text string"), [F.desc("n"), "text"]
    )
    sorted_rows = sorted(rows, key=lambda row: (-row[0], row[1]))
    assert collect_sorted_tuples(numbered_df, "place", "n", "text") == [
        (row_number, *row) for row_number, row in enumerate(sorted_rows, 1)
    ]
