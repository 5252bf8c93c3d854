"""Tokenisation, vocabulary selection and TF-IDF weighting for clinical notes."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redtag.errors import InvalidInputError
from redtag.functions.sql import literal
from redtag.operators.frames import aggregate, with_columns, project
from redtag.schema import NOTE

VOCABULARY_SIZE = 60
MAX_STOP_WORDS = 50_000

# Matches three or more lowercase ASCII letters with no adjacent Unicode letter, digit or underscore.
_WORD = literal(r"(?<![\p{L}\p{N}_])[a-z]{3,}+(?![\p{L}\p{N}_])")


def collect_stop_words(stop_words_df: DataFrame) -> tuple[str, ...]:
    """Collect the stop words that are valid tokens, for inlining as literals in the query plan."""
    rows = stop_words_df.filter("word RLIKE '^[a-z]{3,}$'").take(MAX_STOP_WORDS + 1)
    if len(rows) > MAX_STOP_WORDS:
        raise InvalidInputError(
            f"A stop-word list may hold at most {MAX_STOP_WORDS} words."
        )
    return tuple(sorted(row.word for row in rows))


def with_terms(notes_df: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Add ``terms``: each note's unigrams followed by its bigrams, both built after stop-word removal."""
    unigrams = f"regexp_extract_all(lower(coalesce({NOTE}, '')), {_WORD}, 0)"
    if stop_words:
        unigrams = f"filter({unigrams}, word -> word NOT IN ({', '.join(map(literal, stop_words))}))"
    bigrams = "transform(slice(_words, 2, array_size(_words)), (word, i) -> concat(_words[i], ' ', word))"
    return with_columns(
        with_columns(notes_df, _words=unigrams), terms=f"concat(_words, {bigrams})"
    ).drop("_words")


def count_terms(
    notes_df: DataFrame, stop_words: Sequence[str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per note and ``term``, with the term frequency in ``n_occurrences``.

    Sorting a note's terms makes duplicates adjacent, so they can be counted without a shuffle.
    """
    sorted_df = project(
        with_terms(notes_df, stop_words), *keep_cols, terms="sort_array(terms)"
    )
    is_run_end = "NOT get(terms, i) <=> get(terms, i + 1)"
    bounds_df = with_columns(
        sorted_df,
        bounds=f"filter(sequence(-1, array_size(terms) - 1), i -> {is_run_end})",
    )
    # posexplode_outer stops Catalyst from inferring a non-empty filter that would tokenise every note again.
    runs_df = bounds_df.selectExpr(
        "*", "posexplode_outer(bounds) AS (run, last)"
    ).filter("run > 0")
    return project(
        runs_df,
        *keep_cols,
        term="terms[last]",
        n_occurrences="bigint(last - bounds[run - 1])",
    )


def build_vocabulary(
    notes_df: DataFrame, stop_words: Sequence[str], size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Return the ``size`` most frequent terms with their smoothed IDF, breaking ties alphabetically."""
    totals_df = aggregate(
        count_terms(notes_df, stop_words),
        ["term"],
        n_occurrences="sum(n_occurrences)",
        n_notes="count(*)",
    )
    top_terms_df = totals_df.orderBy(F.desc("n_occurrences"), "term").limit(size)
    return top_terms_df.withColumn(
        "n_all", notes_df.selectExpr("count(*)").scalar()
    ).selectExpr(
        "term",
        "row_number() OVER (ORDER BY term) - 1 AS term_index",
        "n_occurrences",
        "n_notes",
        "ln((1 + n_all) / (1 + n_notes)) + 1 AS idf",
    )


@dataclass(frozen=True)
class TextWeights:
    """A fitted TF-IDF model: the sorted vocabulary, its IDF weights and the stop words used to fit it."""

    stop_words: Sequence[str]
    terms: Sequence[str]
    idf: Sequence[float]

    @classmethod
    def fit(cls, train_df: DataFrame, stop_words: Sequence[str]) -> "TextWeights":
        """Fit the vocabulary and IDF weights on the training notes."""
        rows = sorted(
            build_vocabulary(train_df, stop_words).collect(),
            key=lambda row: row.term_index,
        )
        return cls(
            list(stop_words), [row.term for row in rows], [row.idf for row in rows]
        )

    def weigh(self, notes_df: DataFrame, output_col: str) -> DataFrame:
        """Add a sparse, L2-normalised TF-IDF vector for each note. The vocabulary must not be empty."""
        stages = (
            CountVectorizerModel.from_vocabulary(
                list(self.terms), inputCol="terms", outputCol="_counts"
            ),
            ElementwiseProduct(
                scalingVec=Vectors.dense(self.idf),
                inputCol="_counts",
                outputCol="_weighted",
            ),
            Normalizer(inputCol="_weighted", outputCol=output_col),
        )
        df = with_terms(notes_df, self.stop_words)
        for stage in stages:
            df = stage.transform(df)
        return df.drop("terms", "_counts", "_weighted")
