"""Parsing and validation of single-patient JSON requests, for batch or streaming input."""

from pyspark.sql import DataFrame

from redtag.functions.sql import (
    array,
    with_pushdown_barrier,
    case_when,
    literal,
    struct,
)
from redtag.functions.values import finite, is_numeric, start_of_period, format_utc
from redtag.operators.frames import with_columns, project
from redtag.schema import FEATURES, LOG_COLUMNS, NUMERIC_FEATURES, STRING_FEATURES

# The range of the Glasgow Coma Scale.
GCS_MIN, GCS_MAX = 3, 15

_KEYS = ("subject_id", "patient_id", *FEATURES, "_seal")
_ENVELOPE_SCHEMA = f"array<struct<{', '.join(f'{key}: string' for key in _KEYS)}>>"
_STRICT_JSON = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"


def _with_parsed_body(requests_df: DataFrame) -> DataFrame:
    """Add ``sent``: the body's top-level values as strings, or null unless it is exactly one JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the body is parsed as
    the first element of an array, followed by a sentinel object containing the body's hash. The sentinel
    parses as the second element only if the body is complete and has no trailing content.
    """
    body_hash = "string(xxhash64(request_body))"
    envelope = f"""concat('[', request_body, ',{{"_seal":"', {body_hash}, '"}}]')"""
    parsed_df = with_columns(
        requests_df,
        sent=with_pushdown_barrier(
            f"from_json({envelope}, {literal(_ENVELOPE_SCHEMA)}, {_STRICT_JSON})"
        ),
    )
    has_sentinel = f"array_size(sent) = 2 AND get(sent, 1)._seal = {body_hash}"
    return with_columns(
        parsed_df, sent=with_pushdown_barrier(f"if({has_sentinel}, get(sent, 0), NULL)")
    )


def validate_requests(requests_df: DataFrame) -> DataFrame:
    """Validate each request and parse its 38 features as submitted, ignoring aliases and unknown keys.

    ``reason`` is ``bad_json``, ``bad_number``, ``gcs_range`` or null, and ``bad_fields`` lists the
    invalid features. ``request_body`` is kept for rejected requests only. ``subject_id`` falls back to
    ``patient_id`` and then to an ID generated from the arrival timestamp.
    """
    numeric_features = sorted(NUMERIC_FEATURES)
    raw_df = with_columns(
        _with_parsed_body(requests_df),
        texts=array(f"sent.{name}" for name in numeric_features),
    )
    parsed_df = with_columns(
        raw_df,
        numbers=with_pushdown_barrier(
            f"transform(texts, text -> if({is_numeric('text')}, double(text), NULL))"
        ),
    )
    invalid_fields = f"filter({literal(numeric_features)}, (name, i) -> texts[i] IS NOT NULL AND numbers[i] IS NULL)"
    gcs_total = f"numbers[{numeric_features.index('gcs_total')}]"

    def build_result(reason: str | None, fields: str) -> str:
        return struct({"reason": f"string({literal(reason)})", "fields": fields})

    validation_result = case_when(
        [
            ("sent IS NULL", build_result("bad_json", "unreadable")),
            ("array_size(unreadable) > 0", build_result("bad_number", "unreadable")),
            (
                f"{gcs_total} < {GCS_MIN} OR {gcs_total} > {GCS_MAX}",
                build_result("gcs_range", "array('gcs_total')"),
            ),
        ],
        otherwise=build_result(None, "unreadable"),
    )
    fallback_id = f"concat('PAT_', {format_utc('received_at', 'yyyyMMdd_HHmmss')})"
    return project(
        with_columns(
            with_columns(parsed_df, unreadable=invalid_fields),
            finding=with_pushdown_barrier(validation_result),
        ),
        "request_id",
        "received_at",
        accepted="finding.reason IS NULL",
        reason="finding.reason",
        bad_fields="finding.fields",
        request_body="if(finding.reason IS NULL, NULL, request_body)",
        subject_id=f"coalesce(nullif(sent.subject_id, ''), nullif(sent.patient_id, ''), {fallback_id})",
        **{
            name: (
                f"sent.{name}"
                if name in STRING_FEATURES
                else finite(f"numbers[{numeric_features.index(name)}]")
            )
            for name in FEATURES
        },
    )


def log_entries(assessed_df: DataFrame) -> DataFrame:
    """Select ``request_id`` and the assessment log columns from assessed requests."""
    return with_columns(
        assessed_df, assessed_at=start_of_period("received_at", 1)
    ).selectExpr("request_id", *LOG_COLUMNS)
