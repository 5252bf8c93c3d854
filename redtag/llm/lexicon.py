"""Abusive-term lexicon: fuzzy matching against texts, and learning terms from labelled data."""

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from redtag.llm.abuse_context import ContextScorer
from redtag.llm.arrays import as_lists, lengths_to_offsets, find_parent_indices
from redtag.llm.intermediates import checkpoint_compacted
from redtag.llm.levenshtein import NO_TERM, LexiconAutomaton, Term
from redtag.llm.words import CharacterTable, code_points
from redtag.llm.workers import (
    Batches,
    map_text_chunks,
    map_batches,
    chunk_texts,
    utf8_text,
)

# Common English insults that seed the lexicon before any training.
SEED_WORDS = (
    "asshole",
    "bastard",
    "cretin",
    "dimwit",
    "dumbass",
    "idiot",
    "imbecile",
    "jackass",
    "moron",
    "scumbag",
)

MIN_RATE_RATIO = 10
STEM_LENGTHS = range(3, 13)

_SIGNIFICANCE_LEVEL = 0.05
_WORD_END = " "
_HITS_SCHEMA = "array<struct<word: string, term: string, edits: int, start: int, weight: double, context: double>>"
_SPACE = ord(" ")
# Symbols treated as a masked letter when they appear inside a word.
_MASK_CHARS = "*@$!"


def _normalize_char(character: str) -> int:
    return (
        ord(character.lower()[0])
        if character.isalnum()
        else 0 if character in _MASK_CHARS else _SPACE
    )


_normalize_chars = CharacterTable(_normalize_char)


class _NormalizedWords:
    """Lower-cased words from texts in any script, stored as offsets into a single code point array."""

    def __init__(self, texts: list[bytes]):
        self.texts = [text.decode(errors="replace") for text in texts]
        self.origins = lengths_to_offsets(len(text) + 1 for text in self.texts) + 1
        self.points = _normalize_chars(code_points(" ".join(["", *self.texts, ""])))
        mask_positions = np.flatnonzero(self.points == 0)
        is_inside_word = (self.points[mask_positions - 1] > _SPACE) & (
            self.points[mask_positions + 1] > _SPACE
        )
        self.points[mask_positions] = np.where(is_inside_word, ord("*"), _SPACE)
        boundaries = np.flatnonzero(np.diff(self.points != _SPACE)) + 1
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, self.origins)

    @cached_property
    def joined(self) -> str:
        return self.points.tobytes().decode("utf-32-le")

    def as_lists(self) -> pa.ListArray:
        return as_lists(self.offsets, pa.array(self.joined.split(), pa.string()))


def term(text: str, is_stem: bool = False) -> Term:
    """Build a term with a length-based edit limit: one edit from five letters, two from nine (non-stems only)."""
    return Term(
        text.lower(), (len(text) >= 5) + (len(text) >= 9 and not is_stem), is_stem
    )


@dataclass(frozen=True)
class Lexicon:
    """Terms to match, a ``harmless`` allowlist of false positives, and confidence ``weights`` per (term, edits)."""

    terms: tuple[Term, ...] = tuple(map(term, SEED_WORDS))
    harmless: frozenset[str] = frozenset()
    weights: Mapping[tuple[str, int], float] = field(default_factory=dict)

    @cached_property
    def _automaton(self) -> LexiconAutomaton:
        return LexiconAutomaton(self.terms)

    def search(self, texts: list[bytes]) -> list[tuple[int, list[tuple]]]:
        """Return each text's word count and its hits as (word, term, edits, start, weight, context score)."""
        words = _NormalizedWords(texts)
        term_ids, edits = self._automaton.match(words.points, words.starts, words.ends)
        matched = term_ids != NO_TERM
        columns = (
            find_parent_indices(words.origins, words.starts[matched]),
            words.starts[matched],
            words.ends[matched],
        )
        scorers = list(map(ContextScorer, words.texts))
        hits = [[] for _ in texts]
        for text_idx, start, end, term_id, distance in np.column_stack(
            [*columns, term_ids[matched], edits[matched]]
        ).tolist():
            word = words.joined[start:end]
            match = (self.terms[term_id].text, distance)
            if (
                word not in self.harmless
                and (weight := self.weights.get(match, 1.0)) > 0
            ):
                start -= int(words.origins[text_idx])
                hits[text_idx].append(
                    (
                        word,
                        *match,
                        start,
                        weight,
                        scorers[text_idx].score(start, start + len(word)),
                    )
                )
        return list(zip(np.diff(words.offsets).tolist(), hits))

    def found_in_text(self, spark: SparkSession) -> Column:
        """Search the ``text`` column and return a struct of ``n_words`` and ``hits``."""
        lexicon_bc = spark.sparkContext.broadcast(self)
        return map_text_chunks(
            spark,
            lambda texts: lexicon_bc.value.search(texts),
            f"struct<n_words: long, hits: {_HITS_SCHEMA}>",
        )


def _count_words(batches: Batches) -> Batches:
    for batch in batches:
        words = pa.chunked_array(
            [
                _NormalizedWords(chunk).as_lists().values
                for chunk in chunk_texts(batch["text"])
            ]
        )
        yield pa.record_batch(words.value_counts().flatten(), ["word", "n"])


def _explode_entries(words: DataFrame) -> DataFrame:
    """Explode each ``word`` into candidate ``entry`` rows: its shorter stems and the full word with an end marker."""
    stems = (
        F.when(F.length("word") > length, F.substring("word", 1, length))
        for length in STEM_LENGTHS
    )
    entries = F.explode(F.array(*stems, F.concat("word", F.lit(_WORD_END))))
    return words.withColumn("entry", entries).filter("entry IS NOT NULL")


def _find_significant_entries(sample: DataFrame) -> DataFrame:
    """Return entries significantly overrepresented in toxic texts, with their log-likelihood ratio as ``evidence``.

    In toxic texts, a word is counted once per distinct pair of neighbours. Otherwise every word in a heavily
    duplicated toxic text would look abusive.
    """
    words = map_text_chunks(
        sample.sparkSession,
        lambda texts: _NormalizedWords(texts).as_lists(),
        "array<string>",
    )
    toxic_words = (
        sample.filter("label = 1")
        .select("doc_id", words.alias("words"))
        .select("*", F.posexplode("words"))
    )
    context_hash = F.expr(
        "hash(get(words, pos - 1), get(words, pos + 1)) AS neighbours"
    )
    toxic_contexts = checkpoint_compacted(
        toxic_words.groupBy(F.col("col").alias("word"), context_hash).agg(
            F.min("doc_id").alias("doc_id")
        )
    )
    clean_texts = sample.filter("label = 0").select(utf8_text().alias("text"))
    partial_counts = map_batches(clean_texts, _count_words, "word string, n long")
    clean_counts = checkpoint_compacted(
        partial_counts.groupBy("word").agg(F.sum("n").alias("n"))
    )
    n_toxic = toxic_contexts.count() + 1
    n_clean = (clean_counts.agg(F.sum("n")).first()[0] or 0) + 1

    agg_exprs = F.expr("count(*) AS a"), F.expr(
        "min(doc_id) != max(doc_id) AS in_several_texts"
    )
    toxic_entries = (
        _explode_entries(toxic_contexts)
        .groupBy("entry")
        .agg(*agg_exprs)
        .filter("in_several_texts")
    )
    clean_entries = (
        _explode_entries(clean_counts).groupBy("entry").agg(F.sum("n").alias("b"))
    )
    a = F.col("a")
    b = F.coalesce("b", F.lit(0))
    base_rate = n_toxic / (n_toxic + n_clean)
    log_likelihood_ratio = a * F.log(a / (a + b) / base_rate) + b * F.log(
        F.greatest(b, F.lit(1)) / (a + b) / (1 - base_rate)
    )
    overrepresented = toxic_entries.join(clean_entries, "entry", "left").filter(
        a / n_toxic >= MIN_RATE_RATIO * b / n_clean
    )
    is_significant = F.col("evidence") > math.log(n_toxic / _SIGNIFICANCE_LEVEL)
    return overrepresented.select(
        "entry", log_likelihood_ratio.alias("evidence")
    ).filter(is_significant)


def _deduplicate_by_prefix(entries: Iterable[str]) -> list[str]:
    """Deduplicate entries where one is a prefix of another, keeping the first."""
    selected: list[str] = []
    for entry in entries:
        if not any(
            entry.startswith(other) or other.startswith(entry) for other in selected
        ):
            selected.append(entry)
    return selected


def _fit_weights(lexicon: Lexicon, sample: DataFrame, max_harmless: int) -> Lexicon:
    """Fit weights and the allowlist by comparing each match's toxic rate with the base rate over all words."""
    results = sample.select(
        "label", lexicon.found_in_text(sample.sparkSession).alias("found")
    )
    results = checkpoint_compacted(results.select("label", "found.*"))
    base_rate = results.selectExpr(
        "(coalesce(sum(label * n_words), 0) + 1) / (coalesce(sum(n_words), 0) + 2)"
    ).first()[0]
    agg_exprs = F.sum("label").alias("toxic"), F.count("*").alias("n")
    hit_counts = checkpoint_compacted(
        results.select("label", F.inline("hits"))
        .groupBy("word", "term", "edits")
        .agg(*agg_exprs)
    )
    inexact_matches = hit_counts.filter(
        ~F.col("word").isin([term.text for term in lexicon.terms if not term.is_stem])
    )
    false_positives = inexact_matches.filter(
        f"n - toxic >= 2 AND toxic / n < (1 + {base_rate}) / 2"
    )
    allowlist = (
        false_positives.orderBy(F.desc("n"), "word").limit(max_harmless).select("word")
    )
    # Smooth with one toxic pseudo-count so that a misspelling unseen in the sample gets full weight.
    weight = F.expr(
        f"greatest(0D, ((sum(toxic) + 1) / (sum(n) + 1) - {base_rate}) / (1 - {base_rate}))"
    )
    weights = (
        hit_counts.join(allowlist, "word", "left_anti")
        .groupBy("term", "edits")
        .agg(weight)
    )
    return replace(
        lexicon,
        harmless=lexicon.harmless | {row.word for row in allowlist.collect()},
        weights={
            **{(text, edits): value for text, edits, value in weights.collect()},
            **lexicon.weights,
        },
    )


def learn_lexicon(
    sample: DataFrame, seed: Lexicon, max_terms: int, max_harmless: int
) -> Lexicon:
    """Extend a lexicon and fit its weights on a materialized table of ``doc_id``, ``text`` and ``label`` (1 = toxic)."""
    top_entries = (
        _find_significant_entries(sample)
        .orderBy(F.desc("evidence"), F.desc(F.length("entry")), "entry")
        .limit(max_terms)
    )
    entries = _deduplicate_by_prefix(row.entry for row in top_entries.collect())
    learned_terms = (
        term(entry.removesuffix(_WORD_END), is_stem=not entry.endswith(_WORD_END))
        for entry in entries
    )
    return _fit_weights(
        replace(seed, terms=tuple(dict.fromkeys([*seed.terms, *learned_terms]))),
        sample,
        max_harmless,
    )
