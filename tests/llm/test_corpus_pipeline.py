"""End-to-end tests for the corpus pipeline."""

import hashlib

import pytest

import corpus_pipeline
from redtag.llm import commands
from redtag.operators.frames import local_table
from redtag.sources.storage import read_published
from tests.llm.support import (
    collect_multiset,
    documents,
    labels,
    make_edge_case_documents,
    prose,
    add_conflicting_columns,
)

FOOTER = "Follow us for more stories like this"
QUESTION = "How many moons does the fourth planet of our solar system have in all?"


def write_data_dir(spark, data_dir, rows):
    tables = {
        "documents": add_conflicting_columns(documents(spark, rows)),
        "labels": labels(spark, "quality", []),
        "benchmark": local_table(spark, [(1, QUESTION)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_filters_expected_documents(spark, tmp_path, out):
    rows = [
        (1, "too short"),
        *((doc_id, f"{prose(doc_id, 70)}\n{FOOTER}") for doc_id in (2, 3, 4)),
        (5, prose(5, 2_000)),
        (6, f"{prose(5, 2_000)} postscript"),
        (7, f"{prose(7, 70)} {QUESTION}"),
        (8, f"rejected, so not the one that keeps the footer\n{FOOTER}"),
        *make_edge_case_documents(),
    ]
    tokens_df = corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, rows), out)

    stage_dfs = [
        read_published(spark, f"{out}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.dtypes == add_conflicting_columns(documents(spark, [])).dtypes
        for df in stage_dfs
    )
    assert [
        sorted(row.doc_id or 0 for row in df.select("doc_id").collect())
        for df in stage_dfs
    ] == [
        [0, 2, 3, 4, 5, 6, 7, 903, 905, 905, 906, 906],
        [0, 2, 3, 4, 5, 6, 7, 903, 905, 905, 906, 906],
        [0, 2, 3, 4, 5, 7, 903, 905, 906, 906],
        [0, 2, 3, 4, 5, 903, 905, 906, 906],
    ]
    final_rows = stage_dfs[-1].collect()
    assert [row.doc_id for row in final_rows if FOOTER in row.text] == [4]
    assert all(
        row.n_chars == len(row.text) and set(row[5:]) == {"mine"} for row in final_rows
    )
    expected_digests = {
        (row.doc_id, hashlib.sha256(row.text.encode()).hexdigest())
        for row in final_rows
    }
    assert (
        set(collect_multiset(tokens_df, "doc_id", "decoded_sha256")) == expected_digests
    )


@pytest.mark.parametrize(
    ("stage", "n_rows"),
    list(zip(dict(corpus_pipeline.STAGES).values(), [6, 11, 7, 11, 11])),
)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, stage, n_rows):
    docs_df = add_conflicting_columns(documents(spark, make_edge_case_documents()))
    assert (
        len(stage(spark, docs_df, write_data_dir(spark, tmp_path, [])).collect())
        == n_rows
    )


def test_report_runs_from_cli(spark, small_dir, out):
    argv = ["license-notices", "--data-dir", small_dir, "--output-dir", out]
    assert commands.main(argv, spark, further_jobs=[corpus_pipeline.run]) == 0
    assert (
        read_published(spark, f"{out}/results/license_notices")
        .filter("n_matches > 0")
        .count()
        > 0
    )


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [])).collect() == []
    )
