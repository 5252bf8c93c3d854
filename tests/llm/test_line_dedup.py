"""Tests for line deduplication and its Bloom filters against a brute-force reference."""

import re
import string
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from redtag.llm import queries, queries_sql
from redtag.llm.bloom import RepeatFilter
from redtag.llm.line_dedup import drop_repeated_lines, find_duplicate_candidates
from tests.llm.support import (
    collect_multiset,
    documents,
    make_edge_case_documents,
    prose,
    run_corpus_sql,
    add_conflicting_columns,
)
from tests.support import assert_same_rows

FOOTER = "Subscribe to our newsletter"
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_line_dedup(rows, min_docs, select_canonical_id):
    def normalize(line):
        return re.sub(r"\A[ \t-\r]+|[ \t-\r]+\Z", "", line).translate(
            ASCII_LOWERCASE_TABLE
        )

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_drop(doc_id, line):
        doc_ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) >= 20
            and len(doc_ids) >= min_docs
            and doc_id != select_canonical_id(doc_ids - {None})
        )

    for doc_id, text in rows:
        lines = (text or "").split("\n")
        dropped_lines = tuple(
            line_no for line_no, line in enumerate(lines) if should_drop(doc_id, line)
        )
        yield doc_id, text and "\n".join(
            line for line in lines if not should_drop(doc_id, line)
        ), dropped_lines


def make_corpus():
    shared_lines = [
        FOOTER,
        f" \t{FOOTER.upper()}\r",
        f" {FOOTER}",
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "",
    ]
    rows = [
        (
            n,
            "\n".join(
                [prose(n, 8), shared_lines[n % 7], shared_lines[n % 2], prose(-n, 8)]
            ),
        )
        for n in range(1, 60)
    ]
    rows += [
        (70, "only two documents say this"),
        (71, "only two documents say this\n" * 5),
    ]
    rows += [(72, FOOTER), (72, FOOTER), (72, f"x\n{FOOTER}"), (None, FOOTER)]
    return [
        *rows,
        (0, f"{FOOTER}\n" * 20_000),
        (99, f"{FOOTER}\n{FOOTER}"),
        *make_edge_case_documents(),
    ]


@pytest.mark.parametrize(
    ("session", "min_docs", "keep"),
    [("spark", 3, "largest"), ("cramped", 2, "smallest")],
)
def test_both_probe_strategies_match_brute_force(request, session, min_docs, keep):
    docs_df = add_conflicting_columns(
        documents(request.getfixturevalue(session), make_corpus())
    )
    result_df = drop_repeated_lines(docs_df, min_docs=min_docs, keep=keep)
    assert result_df.columns == docs_df.columns
    expected = reference_line_dedup(
        make_corpus(), min_docs, max if keep == "largest" else min
    )
    assert collect_multiset(result_df, "doc_id", "text", "dropped_lines") == Counter(
        expected
    )


def test_duplicate_candidates_exclude_unique_lines(spark):
    rows = [(n, f"{prose(n, 12)}\n{FOOTER}") for n in range(3000)]
    assert collect_multiset(
        find_duplicate_candidates(documents(spark, rows), 20), "line_numbers"
    ) == {((1,),): 3000}


def test_sharded_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    ids_df = spark.range(700_000, numPartitions=5).union(spark.range(0, 700_000, 10, 3))
    repeat_filter = RepeatFilter.of(
        ids_df.select(F.array(F.xxhash64("id")).alias("hashes"))
    )
    hashes_df = spark.range(700_000).select(F.xxhash64("id").alias("hash"))
    is_candidate = repeat_filter.broadcast()(hashes_df.toArrow()["hash"].to_numpy())
    assert repeat_filter.n_shards == 3 and is_candidate[::10].all()
    assert np.delete(is_candidate, np.s_[::10]).mean() < 0.01
    assert repeat_filter.suspects(hashes_df).count() == is_candidate.sum()


def test_handles_empty_input_and_preserves_short_lines(spark):
    assert drop_repeated_lines(documents(spark, [])).collect() == []
    result_df = drop_repeated_lines(documents(spark, [(n, "hi") for n in range(4)]))
    assert collect_multiset(result_df, "text", "dropped_lines") == {("hi", ()): 4}


def test_repeated_lines_report_matches_reference_sql(spark, medium_dir):
    expected = run_corpus_sql(queries_sql.REPEATED_LINES_SQL, medium_dir)
    assert_same_rows(queries.repeated_lines(spark, medium_dir), expected)
