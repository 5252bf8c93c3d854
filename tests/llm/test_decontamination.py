"""Tests for the prefix-filtered decontamination join against a brute-force sliding-window search."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from redtag.llm import queries, queries_sql
from redtag.llm.decontamination import drop_contaminated, find_contamination
from redtag.llm.window_index import OverlapConfig, WindowIndex
from redtag.llm.words import TokenizedTexts
from redtag.operators.frames import local_table
from redtag.session import BROADCAST_BYTES
from tests.llm.support import (
    collect_multiset,
    documents,
    make_edge_case_documents,
    run_corpus_sql,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan

QUESTION = "Which planet in our solar system is known for having the most visible rings of all?"
LONG_WORD = "abcdefgh{}stuvwxyz"
ITEMS = [
    (2, QUESTION),
    (10, f"Quiz: {QUESTION}"),
    (10, f"Quiz: {QUESTION}"),
    (3, "Déjà vu"),
    (4, "saturn"),
    (5, None),
    (6, "?!"),
    (None, "nameless item"),
    (7, LONG_WORD.format("123")),
    (8, "la " * 12),
]
TEXTS = [
    f"so: {QUESTION.upper()} Saturn!",
    "which_planet,in\nour solar system is known for having",
    "known for having the most",
    "visible rings of all",
    "Déjà-vu",
    "DÉJÀ vu",
    "a nameless item",
    LONG_WORD.format("123"),
    LONG_WORD.format("124"),
    "la " * 9,
    "la " * 30,
]


def split(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def reference_contamination(text, items, overlap=OverlapConfig()):
    words = split(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in (
        (item_id, split(item)) for item_id, item in items if split(item)
    ):
        size = min(len(item), overlap.window_words)
        width = min(size, overlap.shingle_words)
        min_matches = math.ceil(overlap.containment * (size - width + 1))
        for window in (
            item[offset : offset + size] for offset in range(len(item) - size + 1)
        ):
            for start in (
                range(len(words) - size + 1) if set(window) & set(words) else ()
            ):
                matches = (
                    words[start + i : start + i + width] == window[i : i + width]
                    for i in range(size - width + 1)
                )
                if sum(matches) >= min_matches:
                    hit_positions.update(range(start, start + size))
                    matched_ids.add(item_id)
    return (
        len(words),
        frozenset(hit_positions),
        tuple(sorted(map(str, matched_ids - {None}))),
    )


def summarize_contamination(n_words, spans, item_ids):
    return (
        n_words,
        frozenset(position for span in spans for position in range(*span)),
        tuple(item_ids),
    )


@pytest.mark.parametrize("broadcast_limit", [1 << 26, 1_500])
def test_single_and_multi_block_joins_match_brute_force(spark, broadcast_limit):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES, broadcast_limit)
    rows = [*enumerate(TEXTS), *make_edge_case_documents()]
    benchmark_df = local_table(session, ITEMS, "item_id long, text string")
    result_df = find_contamination(
        add_conflicting_columns(documents(session, rows)),
        add_conflicting_columns(benchmark_df),
    )
    assert ("Exchange" in get_physical_plan(result_df)) == (broadcast_limit == 1_500)
    actual = Counter(
        (row.doc_id, summarize_contamination(row.n_words, row.hit_spans, row.item_ids))
        for row in result_df.collect()
    )
    assert actual == Counter(
        (doc_id, reference_contamination(text, ITEMS)) for doc_id, text in rows
    )


@pytest.mark.parametrize(
    "overlap",
    [
        OverlapConfig(),
        OverlapConfig(6, 1, 0.8),
        OverlapConfig(8, 2, 0.5),
        OverlapConfig(5, 7, 1.0),
    ],
)
def test_search_matches_brute_force_with_random_shingle_frequencies(overlap):
    rng = random.Random(4)
    items = [
        (str(n), " ".join(rng.choices("ab", k=rng.randint(4, 16)))) for n in range(25)
    ]
    texts = [" ".join(rng.choices("aaabbbc", k=rng.randint(0, 40))) for _ in range(60)]
    index = WindowIndex(
        [item_id for item_id, _ in items], [text.encode() for _, text in items], overlap
    )
    index.order_by_rarity(
        np.random.default_rng(4).integers(0, 9, len(index.shingles()))
    )
    results = index.search([text.encode() for text in texts])
    assert [summarize_contamination(*row) for row in results] == [
        reference_contamination(text, items, overlap) for text in texts
    ]


@pytest.mark.parametrize("start", range(65_520, 65_540, 3))
def test_finds_match_at_large_word_offset(start):
    index = WindowIndex(["q"], [QUESTION.encode()], OverlapConfig())
    index.order_by_rarity(np.zeros(len(index.shingles()), int))
    assert index.search([b"x " * start + QUESTION.encode()]) == [
        (start + 16, [(start, start + 16)], ["q"])
    ]


def test_hash_collision_is_not_a_match():
    colliding_words = [LONG_WORD.format(middle).encode() for middle in ("123", "124")]
    index = WindowIndex(["q"], colliding_words[:1], OverlapConfig())
    index.order_by_rarity(np.zeros(1, int))
    assert len(set(TokenizedTexts(colliding_words).hashes)) == 1 and index.search(
        colliding_words
    ) == [(1, [(0, 1)], ["q"]), (1, [], [])]


def test_drop_contaminated_preserves_clean_rows_and_handles_empty_inputs(spark):
    docs_df = add_conflicting_columns(
        documents(spark, [*enumerate(TEXTS), *make_edge_case_documents()])
    )
    benchmark_df = local_table(spark, ITEMS, "item_id long, text string")
    clean_df = docs_df.filter("doc_id NOT IN (0, 1, 4, 6, 7, 10) OR doc_id IS NULL")
    assert collect_multiset(
        drop_contaminated(docs_df, benchmark_df)
    ) == collect_multiset(clean_df)
    assert collect_multiset(
        drop_contaminated(docs_df, benchmark_df.limit(0))
    ) == collect_multiset(docs_df)
    assert drop_contaminated(docs_df.limit(0), benchmark_df).collect() == []


def test_benchmark_leaks_report_matches_reference_sql(spark, medium_dir):
    expected = run_corpus_sql(queries_sql.BENCHMARK_LEAKS_SQL, medium_dir)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_leaks(spark, medium_dir), expected)
