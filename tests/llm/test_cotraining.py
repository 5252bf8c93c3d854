"""Tests for the co-trained quality classifier, evaluated on held-out labels."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from redtag.llm import queries
from redtag.llm.cotraining import CoTrainingConfig, cotrain, score_quality
from redtag.llm.labels import bounded_sample, is_held_out
from redtag.llm.logistic import LinearModel, fit_logistic
from redtag.llm.tables import read_corpus_table
from redtag.operators.frames import local_table
from tests.llm.support import (
    collect_multiset,
    documents,
    labels,
    make_edge_case_documents,
    prose,
    add_conflicting_columns,
)


def test_cotraining_outperforms_supervised_baseline(spark):
    rng = np.random.default_rng(0)
    y_true = rng.integers(0, 2, 3_000)
    content, metadata = (
        rng.normal(0.25 * (2 * y_true[:, None] - 1), 1, (3_000, 40)).tolist()
        for _ in range(2)
    )
    schema = "doc_id long, content array<float>, metadata array<float>"
    views_df = local_table(spark, zip(range(3_000), content, metadata), schema)
    seed_labels_df = labels(spark, "quality", enumerate(y_true[:80].tolist()))

    def compute_error_rates(model):
        scores = model.score(views_df).toArrow().sort_by("doc_id")
        return [
            np.mean((scores[c].to_numpy() > 0.5) != y_true)
            for c in ("content_score", "metadata_score", "score")
        ]

    model = cotrain(views_df, seed_labels_df)
    baseline_errors = compute_error_rates(
        cotrain(views_df, seed_labels_df, CoTrainingConfig(exchanges=0))
    )
    cotrained_errors = compute_error_rates(model)
    assert min(model.n_pseudo_labels.values()) > 500
    assert all(
        after < 0.8 * before for before, after in zip(baseline_errors, cotrained_errors)
    )
    assert cotrained_errors[2] < min(cotrained_errors[:2])


def test_held_out_predictions_are_accurate_and_calibrated(spark, large_dir):
    report_df = queries.quality_scores(spark, large_dir).join(
        read_corpus_table(spark, large_dir, "labels"), "doc_id"
    )
    metric_exprs = (
        "avg(int(predicted = quality))",
        "avg(pow(score - quality, 2))",
        "avg(metadata_score) - avg(quality)",
    )
    accuracy, brier, bias = (
        report_df.filter("held_out").selectExpr(*metric_exprs).first()
    )
    assert accuracy > 0.97 and brier < 0.02 and abs(bias) < 0.03


def test_scores_edge_case_rows_without_held_out_label_leakage(spark):
    rows = [
        *((n, prose(n, 60).replace(" ", "### " if n % 2 else " ")) for n in range(120)),
        *make_edge_case_documents(),
    ]
    docs_df = add_conflicting_columns(documents(spark, rows))
    config = CoTrainingConfig(exchanges=1, max_fit_rows=60)
    true_labels = [(n, 1 - n % 2) for n in range(120)] + [
        (900, 0),
        (905, 1),
        (906, 1),
        (None, 1),
        (901, None),
    ]
    flipped_labels = [
        (n, label if zlib.crc32(str(n).encode()) % 5 else int(not label))
        for n, label in true_labels
    ]
    baseline_result, flipped_result = (
        collect_multiset(
            score_quality(docs_df, labels(spark, "quality", label_rows), config)
        )
        for label_rows in (true_labels, flipped_labels)
    )
    assert baseline_result == flipped_result and baseline_result.total() == len(rows)
    assert all(0 <= score <= 1 for _, *scores in baseline_result for score in scores)
    assert all(
        (score > 0.5) == (n % 2 == 0)
        for n, *_, score in baseline_result
        if n in range(120)
    )


def test_handles_empty_labels_or_documents(spark):
    empty_labels_df = labels(spark, "quality", [])
    assert collect_multiset(
        score_quality(documents(spark, make_edge_case_documents()), empty_labels_df),
        "score",
    ) == {(0.5,): len(make_edge_case_documents())}
    assert (
        score_quality(
            documents(spark, []), labels(spark, "quality", [(1, 1)])
        ).collect()
        == []
    )


def test_samples_are_bounded_and_independent_of_partitioning(spark):
    single_partition_df, multi_partition_df = (
        spark.range(5_000, numPartitions=n).toDF("doc_id") for n in (1, 7)
    )
    assert collect_multiset(
        bounded_sample(single_partition_df, 100)
    ) == collect_multiset(bounded_sample(multi_partition_df, 100))
    assert [
        bounded_sample(multi_partition_df, max_rows).count()
        for max_rows in (100, 9_000)
    ] == [100, 5_000]
    n_held_out = single_partition_df.filter(is_held_out()).agg(F.count("*")).first()[0]
    assert n_held_out == sum(zlib.crc32(str(n).encode()) % 5 == 0 for n in range(5_000))


def test_fit_logistic_recovers_known_weights():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(50_000, 2))
    targets = rng.random(50_000) < 1 / (1 + np.exp(1 - features @ [2, -0.5]))
    model = fit_logistic(features, targets, 1.0, LinearModel(np.zeros(2)))
    assert [*model.weights, model.intercept] == pytest.approx([2, -0.5, -1], abs=0.05)
