"""Cross-validation folds and feature vectors. The encounters and notes defined here are synthetic."""

from collections import Counter

import numpy as np
import pytest

from redtag.learning.categories import Categories
from redtag.learning.folds import filter_labelled, with_stratified_index, exclude_fold
from redtag.learning.preparation import FEATURES_COLUMN, Preparation
from redtag.learning.text import count_terms
from redtag.operators.frames import local_table
from redtag.sources.storage import read_published
from redtag.sources.tables import read_test, read_train
from tests.support import assert_same_rows, collect_sorted_tuples, write_tables


def compute_fold_imbalance(folds, n_folds):
    fold_sizes = Counter(folds)
    return max(fold_sizes.values()) - min(fold_sizes[fold] for fold in range(n_folds))


def test_fold_assignment_depends_on_seed_but_not_partitioning(spark, small_dir):
    labelled_df = filter_labelled(read_train(spark, small_dir))
    baseline_indices = collect_sorted_tuples(
        with_stratified_index(labelled_df), "encounter_id", "turn"
    )
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "100")
    repartitioned_df = filter_labelled(read_train(session, small_dir)).repartition(
        7, "subject_id"
    )
    assert (
        collect_sorted_tuples(
            with_stratified_index(repartitioned_df), "encounter_id", "turn"
        )
        == baseline_indices
    )
    assert (
        collect_sorted_tuples(
            with_stratified_index(labelled_df, seed=1), "encounter_id", "turn"
        )
        != baseline_indices
    )


@pytest.mark.parametrize("fold", [0, 2, 4])
def test_exclude_fold_reindexes_remaining_rows_contiguously(spark, fold):
    remaining_df = exclude_fold(spark.range(23).selectExpr("id", "id AS turn"), fold, 5)
    assert collect_sorted_tuples(remaining_df, "turn", "id") == list(
        enumerate(n for n in range(23) if n % 5 != fold)
    )


def test_bigrams_span_punctuation_and_stop_words(spark):
    notes_df = local_table(
        spark,
        [("X-ray of the CHEST; café SpO2 see_chart\nchest",), (None,)],
        "description string",
    )
    assert dict(collect_sorted_tuples(count_terms(notes_df, ["the"]))) == {
        "ray": 1,
        "chest": 2,
        "ray chest": 1,
        "chest chest": 1,
    }


def test_encoding_indexes_every_category_at_high_cardinality(spark, tmp_path):
    encounters = [
        {"encounter_id": i, "chiefcomplaint": f"complaint {i:05d}"}
        for i in range(70_000)
    ]
    train_df = read_train(spark, write_tables(tmp_path, train_encounters=encounters))
    assert (
        Categories.fit(train_df)
        .encode(train_df)
        .filter("encounter_id = chiefcomplaint_hot_index")
        .count()
        == 70_000
    )


def test_loaded_preparation_produces_same_vectors_and_preserves_input_columns(
    spark, awkward_dir, out
):
    preparation = Preparation.fit(read_train(spark, awkward_dir), ["the"])
    test_df = read_test(spark, awkward_dir)
    preparation.save(out)
    expected_df = preparation.transform(test_df)
    actual_df = Preparation.load(spark, out).transform(test_df)
    assert dict(expected_df.select("encounter_id", FEATURES_COLUMN).collect()) == dict(
        actual_df.select("encounter_id", FEATURES_COLUMN).collect()
    )
    assert_same_rows(actual_df.select(*test_df.columns), test_df)
