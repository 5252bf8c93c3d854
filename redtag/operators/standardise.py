"""Standardisation of patient data from any source schema to the 38 features that models expect."""

from collections.abc import Callable, Collection, Iterable, Sequence

from pyspark.sql import DataFrame

from redtag.functions.labels import avpu_code, avpu_ordinal
from redtag.functions.notes import build_note
from redtag.functions.sql import literal, quoted
from redtag.functions.values import finite, parse_number, trimmed
from redtag.operators.frames import with_columns, project
from redtag.schema import ALIASES, FEATURES, NOTE, STRING_FEATURES, VITAL_SUMMARIES

HAS_NOTE = f"coalesce({trimmed(NOTE)} != '', false)"


def source_names(feature: str) -> tuple[str, ...]:
    """Return a feature's candidate source columns in priority order. Summaries fall back to the raw vital sign."""
    if feature in VITAL_SUMMARIES:
        vital, _ = VITAL_SUMMARIES[feature]
        return (feature, *source_names(vital))
    return (feature, *ALIASES.get(feature, ()))


def first_existing_column(
    candidates: Iterable[str], columns: Collection[str]
) -> str | None:
    """Return the first candidate found in ``columns``, or None if there is no match."""
    return next((name for name in candidates if name in columns), None)


def with_implied_features(df: DataFrame, has_column: Callable[[str], str]) -> DataFrame:
    """Normalise ``avpu`` and derive the scores and flags that the source has no column for.

    ``has_column(feature)`` returns a SQL predicate that is true if the source has a column for that
    feature. Nulls in columns that the source provides are not imputed.
    """
    derived_exprs = {
        "avpu_ordinal": avpu_ordinal("avpu"),
        "follows_commands": f"if({has_column('avpu')}, if(avpu = 'A', 1D, 0D), NULL)",
        "bp_unobtainable": f"if({has_column('sbp')} AND coalesce(sbp, 0D) = 0, 1D, 0D)",
    }
    return with_columns(
        with_columns(df, avpu=avpu_code("avpu")),
        **{
            name: f"if({has_column(name)}, {name}, {expr})"
            for name, expr in derived_exprs.items()
        },
    )


def standardise(
    cohort_df: DataFrame, passthrough_exprs: Sequence[str] = ()
) -> DataFrame:
    """Select ``passthrough_exprs`` and all 38 features, resolving column aliases and casting types."""
    dtypes = dict(cohort_df.dtypes)
    source_columns = {
        feature: first_existing_column(source_names(feature), dtypes)
        for feature in FEATURES
    }

    def build_feature_expr(feature: str) -> str:
        source = source_columns[feature]
        column = quoted(source) if source else "NULL"
        if feature in STRING_FEATURES:
            return f"string({column})"
        return finite(
            parse_number(column)
            if dtypes.get(source) == "string"
            else f"double({column})"
        )

    features_df = project(
        cohort_df,
        *passthrough_exprs,
        **{feature: build_feature_expr(feature) for feature in FEATURES},
    )
    return with_implied_features(
        features_df, lambda feature: literal(source_columns[feature] is not None)
    )


def with_notes(patients_df: DataFrame) -> DataFrame:
    """Generate notes for a standardised cohort if none of its patients has one.

    Generated notes differ in style from manually entered ones, so the two are not mixed in a cohort.
    """
    return (
        with_columns(patients_df, **{NOTE: build_note()})
        if patients_df.filter(HAS_NOTE).isEmpty()
        else patients_df
    )


def with_default_note(visits_df: DataFrame) -> DataFrame:
    """Add the note column if it is absent, defaulting to the chief complaint or an empty string."""
    if NOTE in visits_df.columns:
        return visits_df
    fallback = (
        "coalesce(chiefcomplaint, '')"
        if "chiefcomplaint" in visits_df.columns
        else "''"
    )
    return with_columns(visits_df, **{NOTE: fallback})
