"""Text metrics for the quality rules, implemented as Spark expressions that need no shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from redtag.llm.rows import let

_VISIBLE = r"[^\x20\x09-\x0D]"
_SYMBOL = r"[#*$%&|<>]"
_WINDOW_WORDS = 3


def _filter_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Items must sort primarily by their key."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return (key(item) == key(F.get(sorted_items, i - 1))) | (
                key(item) == key(F.get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return let(F.sort_array(items), keep_adjacent_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Each n-gram is packed into a long, with its hash in the high bits and its start index in the low bits.
    Sorting these finds the few candidates that need a string comparison.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_WINDOW_WORDS)]

    starts = F.sequence(F.lit(0), F.size(words) - _WINDOW_WORDS)
    packed = F.transform(
        starts,
        lambda start: F.shiftleft(F.xxhash64(*ngram_at(start)), 32).bitwiseOR(start),
    )
    candidates = F.transform(
        _filter_duplicates(packed, lambda n: F.shiftright(n, 32)),
        lambda n: n.bitwiseAND(0xFFFFFFFF),
    )
    ngrams = F.transform(
        candidates,
        lambda start: F.struct(
            F.concat_ws(" ", *ngram_at(start)).alias("words"), start.alias("at")
        ),
    )
    covered = F.transform(
        _filter_duplicates(ngrams, lambda x: x.words),
        lambda x: F.sequence(x.at, x.at + _WINDOW_WORDS - 1),
    )
    return F.when(
        F.size(words) > _WINDOW_WORDS, F.size(F.array_distinct(F.flatten(covered)))
    ).otherwise(0)


def text_measures(text: Column) -> Column:
    """Return a Spark generator expression that produces one row of text metrics.

    Words are split on ASCII whitespace, and a null text is treated as empty.

    - ``n_words`` and ``word_chars``: word count and total characters in words
    - ``n_symbols``: characters in ``#*$%&|<>``
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: words covered by a trigram that occurs more than once
    - ``n_capitals``: uppercase ASCII letters
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_VISIBLE))

    def build_metrics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
            "n_dup_lines": let(
                lines,
                lambda non_blank: F.size(non_blank)
                - F.size(F.array_distinct(non_blank)),
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_capitals": F.regexp_count(text, F.lit("[A-Z]")),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return F.inline(
        F.transform(
            F.array(F.regexp_extract_all(text, F.lit(f"{_VISIBLE}+"), 0)), build_metrics
        )
    )
