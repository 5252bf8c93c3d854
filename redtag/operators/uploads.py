"""Parse many uploaded CSV files at once, resolving columns from each file's own header.

The input is a table of CSV records, as assembled from raw lines by ``csv_records``. Each header is mapped
to a fixed-length *layout*: an array holding the column index of each role (logical field). Rows are joined
to their layout once, so files with different schemas can share the same projection.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from redtag.functions.csv_lines import parse_csv_fields
from redtag.functions.labels import triage_class
from redtag.functions.notes import build_note
from redtag.functions.sql import with_pushdown_barrier, case_when, literal
from redtag.functions.values import finite, parse_number, null_if_missing
from redtag.operators.frames import aggregate, with_columns, collect_scalar, project
from redtag.operators.joins import Lookup
from redtag.operators.ordering import with_row_number
from redtag.operators.scoring import Scorer, assess
from redtag.operators.standardise import HAS_NOTE, source_names, with_implied_features
from redtag.schema import (
    ALIASES,
    CLASSES,
    NOTE,
    NUMERIC_FEATURES,
    PROBABILITIES,
    STRING_FEATURES,
)
from redtag.sources.storage import checkpoint_to_shared_dir

LINE_KEY = ("upload_id", "line_no")

# Candidate headers for the patient ID and ground-truth label in a scoring upload, in priority order.
ID_COLUMNS = ("subject_id", "Patient ID", "patient_id")
LABEL_COLUMNS = (
    "start_category",
    "actual_triage",
    "Actual Outcome",
    "Actual Triage",
    "triage_label",
    "actual",
    "Actual",
    "target",
    "Target",
)

# Candidate headers for checking a predictions file against a ground-truth file, in priority order.
CHECKED_ID_COLUMNS = ("Patient ID", "subject_id", "patient_id", "PatientID", "id", "ID")
PREDICTION_COLUMNS = (
    "Predicted Triage",
    "predicted_triage",
    "prediction",
    "Prediction",
    "predicted",
    "Predicted",
)
TRUTH_ID_COLUMNS = ("subject_id", "Patient ID", "patient_id", "PatientID", "id", "ID")
TRUTH_LABEL_COLUMNS = (
    "start_category",
    "triage_label",
    "Actual Outcome",
    "actual_triage",
    "Actual",
    "actual",
    "target",
    "Target",
    "label",
    "Label",
)

# Numeric features come first so they can be read as one contiguous slice of the layout.
ROLES: Mapping[str, Sequence[str]] = {
    **{
        feature: source_names(feature)
        for feature in (*NUMERIC_FEATURES, *STRING_FEATURES)
    },
    **{
        column: (column, f"{name} Probability")
        for column, name in zip(PROBABILITIES, CLASSES)
    },
    "id": ID_COLUMNS,
    "label": LABEL_COLUMNS,
    "default_note": (NOTE, "chiefcomplaint"),
    "checked_id": CHECKED_ID_COLUMNS,
    "prediction": PREDICTION_COLUMNS,
    "truth_id": TRUTH_ID_COLUMNS,
    "truth_label": TRUTH_LABEL_COLUMNS,
}


def _position(role: str) -> str:
    return f"positions[{list(ROLES).index(role)}]"


def has_column(role: str) -> str:
    """Return a SQL predicate that checks whether the upload's header has a column for ``role``."""
    return f"({_position(role)} IS NOT NULL)"


def field(role: str) -> str:
    """Return a SQL expression for the raw value of ``role``, or null if absent or a missing-value marker."""
    return null_if_missing(f"get(fields, {_position(role)})")


def headers(lines: DataFrame) -> DataFrame:
    """Return the column ``names`` of each upload that has a well-formed header."""
    parsed = project(
        lines.filter("is_header"),
        "upload_id",
        names=with_pushdown_barrier(parse_csv_fields("line_text")),
    )
    return parsed.filter("names IS NOT NULL")


def resolve_columns(lines: DataFrame) -> DataFrame:
    """Resolve each upload's source column for the ID, the label and each feature that has aliases."""
    roles = ["id", "label", *ALIASES]
    candidates = (
        f"map_from_arrays({literal(roles)}, {literal([ROLES[role] for role in roles])})"
    )
    return project(
        headers(lines).selectExpr(
            "*", f"explode({candidates}) AS (role_name, candidates)"
        ),
        "upload_id",
        "role_name",
        source_column="get(filter(candidates, name -> array_contains(names, name)), 0)",
    )


def column_differences(lines: DataFrame, expected_columns: Sequence[str]) -> DataFrame:
    """Return the symmetric difference of each header (excluding ``subject_id``) and ``expected_columns``."""
    actual = "array_remove(names, 'subject_id')"
    expected = literal(expected_columns)
    diff_map = f"map('only_in_train', array_except({expected}, {actual}), 'only_in_upload', array_except({actual}, {expected}))"
    differences = headers(lines).selectExpr(
        "upload_id", f"explode({diff_map}) AS (side, names)"
    )
    return differences.selectExpr("upload_id", "explode(names) AS column_name", "side")


def standardise_records(records: DataFrame, **extra_exprs: str) -> DataFrame:
    """Project each record to its key, ``extra_exprs`` and the 38 typed features."""
    numeric_values = (
        f"transform(slice(positions, 1, {len(NUMERIC_FEATURES)}), "
        f"slot -> {parse_number('get(fields, slot)')})"
    )
    typed = project(
        with_columns(records, numbers=numeric_values),
        *LINE_KEY,
        "positions",
        **extra_exprs,
        **{
            name: finite(f"numbers[{index}]")
            for index, name in enumerate(NUMERIC_FEATURES)
        },
        **{name: field(name) for name in STRING_FEATURES},
    )
    return with_implied_features(typed, has_column).drop("positions")


def unreadable(validated_lines: DataFrame) -> DataFrame:
    """Return the malformed rows with their raw text and rejection reason."""
    return validated_lines.filter("reason IS NOT NULL").selectExpr(
        *LINE_KEY, "line_text", "reason"
    )


def _compute_note_flags(patients: DataFrame) -> DataFrame:
    counts = aggregate(
        patients,
        ["upload_id"],
        n_records="count(*)",
        n_described=f"count_if({HAS_NOTE})",
    )
    n_left_blank = "if(n_described = 0, 0, n_records - n_described)"
    return with_columns(
        counts, compose_notes="n_described = 0", n_left_blank=n_left_blank
    )


def _with_notes(patients: DataFrame, note_flags: Lookup) -> DataFrame:
    joined = note_flags.attach_to(patients, ["upload_id"])
    return with_columns(
        joined, **{NOTE: f"if(compose_notes, {build_note()}, {NOTE})"}
    ).select(*patients.columns)


class Uploads:
    """Lines from multiple uploads joined to their column layouts, which are computed once.

    If a table of ``upload_ids`` is given, all other uploads are treated as having no header.
    """

    def __init__(self, lines: DataFrame, upload_ids: DataFrame | None = None):
        header_rows = (
            headers(lines)
            if upload_ids is None
            else headers(lines).join(upload_ids.distinct(), "upload_id", "semi")
        )
        matches = "filter(transform(candidates, name -> int(array_position(names, name)) - 1), at -> at >= 0)"
        positions = f"transform({literal(list(ROLES.values()))}, candidates -> get({matches}, 0))"
        self._layouts = Lookup.of(
            project(
                header_rows,
                "upload_id",
                n_columns="array_size(names)",
                positions=positions,
            )
        )
        joined = self._layouts.attach_to(lines.filter("NOT is_header"), ["upload_id"])
        # Jobs scan the lines several times, so checkpoint a non-broadcast join to avoid repeating the shuffle.
        self._placed = (
            joined if self._layouts.fits_broadcast else checkpoint_to_shared_dir(joined)
        )

    @property
    def layouts(self) -> DataFrame:
        """The column layouts, one row per upload with a header, for use with ``has_column``."""
        return self._layouts.table

    def vetted_lines(self) -> DataFrame:
        """Return every data row with its parsed ``fields`` and rejection ``reason`` (null if valid)."""
        reason = case_when(
            [
                ("n_columns IS NULL", "'no_header'"),
                ("fields IS NULL", "'bad_quoting'"),
                ("array_size(fields) > n_columns", "'too_many_fields'"),
            ]
        )
        return with_columns(
            with_columns(
                self._placed,
                fields=with_pushdown_barrier(parse_csv_fields("line_text")),
            ),
            reason=reason,
        )

    def records(self) -> DataFrame:
        """Return the valid rows, for use with ``field`` and ``has_column``."""
        valid_lines = self.vetted_lines().filter(
            "n_columns IS NOT NULL AND reason IS NULL"
        )
        return valid_lines.selectExpr(*LINE_KEY, "positions", "fields")

    def note_gate(self) -> DataFrame:
        """Count the notes in each upload that has records, and flag whether notes must be generated."""
        return _compute_note_flags(
            project(self.records(), "upload_id", **{NOTE: field(NOTE)})
        )

    def assessed(
        self, scorer: Scorer, condition: str = "true", **extra_exprs: str
    ) -> DataFrame:
        """Return the records matching ``condition`` with their scores, triage decision and ``extra_exprs``."""
        patients = standardise_records(self.records().filter(condition), **extra_exprs)
        return assess(
            (
                _with_notes(patients, Lookup.of(self.note_gate()))
                if scorer.reads_notes
                else patients
            ),
            scorer,
        )

    def results(self, scorer: Scorer) -> tuple[DataFrame, DataFrame]:
        """Return the scored records (patient ID, decision, probabilities, label, note) and the malformed rows.

        Both outputs share a single parse. Only records from uploads without an ID column are shuffled, to assign
        sequential IDs from ``PAT_0001``. Results are sorted by upload and line within each partition.
        """
        parsed = standardise_records(
            self.vetted_lines(),
            last_line_no="last_line_no",
            line_text="if(reason IS NULL, NULL, line_text)",
            reason="reason",
            has_id=has_column("id"),
            patient_id=field("id"),
            actual_triage=triage_class(field("label")),
        )
        parsed = checkpoint_to_shared_dir(parsed)
        patients = parsed.filter("reason IS NULL")
        note_flags = Lookup.of(_compute_note_flags(patients))
        max_records = collect_scalar(note_flags.table, "coalesce(max(n_records), 0)")
        numbered = with_row_number(
            patients.filter("NOT has_id"),
            ["line_no"],
            ["upload_id"],
            largest_group=max_records,
        )
        with_generated_ids = with_columns(
            numbered, patient_id="format_string('PAT_%04d', place)"
        ).drop("place")
        all_patients = with_columns(
            patients.filter("has_id").unionByName(with_generated_ids),
            sent_description=NOTE,
        )
        results = assess(_with_notes(all_patients, note_flags), scorer).selectExpr(
            *LINE_KEY,
            "last_line_no",
            "patient_id",
            "sent_description",
            "predicted_triage",
            *PROBABILITIES,
            "actual_triage",
            "predicted_triage = actual_triage AS is_correct",
            NOTE,
        )
        return results.sortWithinPartitions(*LINE_KEY), unreadable(parsed)
