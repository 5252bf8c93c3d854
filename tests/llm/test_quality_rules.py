"""Tests for text metrics against a brute-force reference, and for the false rejection bound of calibrated cutoffs."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from redtag.llm import queries
from redtag.llm.binomial import clopper_pearson_upper_bound
from redtag.llm.quality_rules import (
    POOLED_STRATUM,
    QualityPolicy,
    calibrate,
    drop_rejected,
    evaluate_quality,
    compute_text_metrics,
)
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
from tests.support import get_physical_plan


def reference_quality_metrics(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigram_counts = Counter(trigrams := list(zip(words, words[1:], words[2:])))
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
        not base_failed,
    )


def make_text_with_symbols(seed, symbol_ratio):
    return " ".join(
        word + "#" * (i < symbol_ratio * 100)
        for i, word in enumerate(prose(seed, 100).split())
    )


def test_metrics_and_base_rules_match_brute_force_without_usable_labels(spark):
    rng = random.Random(1)
    repeated_passage = prose(7, 25)
    tokens = ["a", "b", "A", "é#", "😀", "<|>", " ", " ", " ", " ", "\n", "\t", "\r\n"]
    texts = ["".join(rng.choices(tokens, k=length)) for length in range(0, 400, 2)]
    texts += [
        "a a a",
        "a a a a",
        prose(8, 49),
        prose(8, 50),
        *(f"{repeated_passage} {prose(9, n)} {repeated_passage}" for n in (49, 50)),
    ]
    rows = [*enumerate(texts), (800, "ha " * 100_000), *make_edge_case_documents()]
    invalid_labels_df = labels(
        spark, "quality", [(None, 1), (1, None), (2, 7), (3, 0), (3, 1)]
    )
    verdicts_df = evaluate_quality(
        add_conflicting_columns(documents(spark, rows)), invalid_labels_df
    )
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept".split()
    assert collect_multiset(verdicts_df, *columns) == Counter(
        (doc_id, *reference_quality_metrics(text or "")) for doc_id, text in rows
    )


def test_drop_rejected_preserves_accepted_rows_without_shuffle(spark):
    docs_df = add_conflicting_columns(documents(spark, make_edge_case_documents()))
    empty_labels_df = labels(spark, "quality", [])
    accepted_df = drop_rejected(docs_df, empty_labels_df)
    assert ") Exchange" not in get_physical_plan(accepted_df) and collect_multiset(
        accepted_df
    ) == collect_multiset(docs_df.where("n_chars > 100"))
    assert drop_rejected(documents(spark, []), empty_labels_df).collect() == []


def test_binomial_tail_at_clopper_pearson_bound_equals_alpha(spark):
    cases = [
        (0, 1),
        (0, 59),
        (1, 10),
        (19, 21),
        (30, 400),
        (2_500, 60_000),
        (5, 5),
        (0, 0),
    ]
    bounds_df = local_table(spark, cases, "k long, n long").select(
        "k", "n", clopper_pearson_upper_bound(F.col("k"), F.col("n"), 0.01)
    )
    for k, n, rate in bounds_df.collect():
        if k == n:
            assert rate == 1
            continue
        log_coeffs = (
            math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1)
            for i in range(k + 1)
        )
        tail_prob = sum(
            math.exp(log_coeff + i * math.log(rate) + (n - i) * math.log1p(-rate))
            for i, log_coeff in enumerate(log_coeffs)
        )
        assert tail_prob == pytest.approx(0.01, rel=1e-4)


def test_per_stratum_cutoffs_bound_false_rejections_on_unlabelled_documents(cramped):
    # Symbol ratio ranges as (good, bad). Good code has the same range as bad prose; forum ranges overlap and most are bad.
    symbol_ratio_ranges = {
        "prose": ((0, 0), (0.3, 0.5)),
        "code": ((0.3, 0.5), (0.9, 1)),
        "forum": ((0, 0.6), (0.2, 0.7)),
    }
    rng, rows, true_labels = random.Random(2), [], {}
    for n in range(9_000):
        source = rng.choice(["prose", "code", "forum", "forum"])
        true_labels[n] = int(rng.random() < (0.35 if source == "forum" else 0.8))
        text = make_text_with_symbols(
            n, rng.uniform(*symbol_ratio_ranges[source][1 - true_labels[n]])
        )
        rows.append(
            (n, text, f"blog {n}" if source == "prose" and n % 3 == 0 else source)
        )
    docs_df = documents(cramped, rows)
    labels_df = labels(cramped, "quality", [(n, true_labels[n]) for n in range(4_500)])

    calibration = {
        row.stratum: row
        for row in calibrate(compute_text_metrics(docs_df), labels_df).collect()
    }
    assert len(calibration) == 4 and all(
        row.risk_bound <= QualityPolicy.max_false_rejection
        for row in calibration.values()
    )
    assert (
        calibration[POOLED_STRATUM].cutoffs.symbols < 0.3
        and 0.5 <= calibration['{"source":"code"}'].cutoffs.symbols < 0.9
    )
    # With no false rejections the bound has a closed form, which confirms that alpha is split across the four strata.
    assert calibration[POOLED_STRATUM].risk_bound == pytest.approx(
        1 - (0.05 / 4) ** (1 / calibration[POOLED_STRATUM].n_good)
    )

    accepted_ids = {
        row.doc_id
        for row in drop_rejected(docs_df, labels_df).select("doc_id").collect()
    }
    for source_prefix, min_recall in (
        ("prose", 1),
        ("blog", 1),
        ("code", 1),
        ("forum", 0.1),
    ):
        unlabelled_ids = [
            n for n, _, source in rows[4_500:] if source.startswith(source_prefix)
        ]
        good_rejected, bad_rejected = (
            [n not in accepted_ids for n in unlabelled_ids if true_labels[n] == label]
            for label in (1, 0)
        )
        assert (
            sum(good_rejected) / len(good_rejected) <= 0.05
            and sum(bad_rejected) / len(bad_rejected) >= min_recall
        )


def test_no_calibrated_rule_applies_with_too_few_labels(spark):
    rows = [(n, make_text_with_symbols(n, n % 2)) for n in range(60)]
    labels_df = labels(spark, "quality", [(n, 1 - n % 2) for n in range(60)])
    assert collect_multiset(
        evaluate_quality(documents(spark, rows), labels_df), "kept"
    ) == {(True,): 60}


def test_quality_report_matches_labels_without_python_udfs(spark, medium_dir):
    report_df = queries.quality_verdicts(spark, medium_dir)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(report_df))
    labelled_df = report_df.where("NOT base_failed").join(
        read_corpus_table(spark, medium_dir, "labels"), "doc_id"
    )
    assert set(collect_multiset(labelled_df, "quality", "kept")) == {
        (0, False),
        (1, True),
    }
