"""Assemble CSV lines into records without reading a whole file in a single task.

An *entry* starts at the next non-empty line. It is the shortest sequence of lines that forms a well-formed record,
or just that line if there is no such sequence, so an unmatched quote affects one line and never its neighbours.

Each line is classified independently by whether it can open, continue or close a quoted field. A line that
cannot continue one is a *stop*. Whether a field is open after a stop depends only on whether one was open
before it, and the lines from an opening stop to the next stop form a record if that next stop closes the field.
Each file is therefore split into chunks of lines (the ``piece`` column) that are scanned independently, and one
summary row per chunk propagates the parser state across chunk boundaries.
"""

from pyspark.sql import DataFrame

from redtag.functions.csv_lines import (
    closes_quoted_field,
    continues_quoted_field,
    opens_quoted_field,
)
from redtag.functions.sql import literal
from redtag.operators.frames import aggregate, with_columns, project
from redtag.operators.joins import Lookup
from redtag.session import max_task_rows
from redtag.sources.storage import checkpoint_to_shared_dir

_BYTE_ORDER_MARK = literal("\N{BYTE ORDER MARK}")
_CHUNK_KEY = ("upload_id", "piece")


def file_names(lines_df: DataFrame) -> DataFrame:
    """Return each ``upload_id`` with its ``file_name``, defaulting to ``<upload_id>.csv`` if the column is absent."""
    if "file_name" in lines_df.columns:
        return lines_df.select("upload_id", "file_name").distinct()
    return with_columns(
        lines_df.select("upload_id").distinct(), file_name="concat(upload_id, '.csv')"
    )


def single_line_entries(lines_df: DataFrame) -> DataFrame:
    """Return the entries of files that have no multiline fields and where only line 0 can be the header."""
    return with_columns(
        lines_df.filter("line_no >= 0 AND line_text != ''"),
        last_line_no="line_no",
        is_header="line_no = 0",
    )


def _without_byte_order_marks(lines_df: DataFrame) -> DataFrame:
    bom_line_no = f"if(startswith(line_text, {_BYTE_ORDER_MARK}), line_no, NULL)"
    first_lines_df = aggregate(
        lines_df,
        ["upload_id"],
        first_line="min(line_no)",
        marked_line=f"min({bom_line_no})",
    )
    bom_lookup = Lookup.of(
        first_lines_df.filter("first_line = marked_line").drop("first_line")
    )
    text_expr = "if(line_no = marked_line, substring(line_text, 2), line_text)"
    return with_columns(
        bom_lookup.attach_to(lines_df, ["upload_id"]), line_text=text_expr
    )


def _scan_parser_state(
    transitions_df: DataFrame, partition_by: str, order_by: str
) -> DataFrame:
    """Add the parser state derived from the preceding and following rows of each window partition.

    Each row is the state transition of a line or chunk: it optionally ``resets`` the state to closed, then
    optionally ``flips`` it. It also provides its ``last_stop`` line number and a ``first_stop_closes`` flag.
    """

    def over_clause(direction: str) -> str:
        window_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return f"OVER (PARTITION BY {partition_by} ORDER BY {order_by} {direction} {window_frame})"

    lookahead_df = with_columns(
        transitions_df,
        next_stop_closes=f"last(first_stop_closes, true) {over_clause('DESC')}",
    )
    return with_columns(
        with_columns(lookahead_df, n_flips=f"count_if(flips) {over_clause('ASC')}"),
        is_open=f"(n_flips - coalesce(max(if(resets, n_flips, 0)) {over_clause('ASC')}, 0)) % 2 = 1",
        was_reset=f"count_if(resets) {over_clause('ASC')} > 0",
        previous_stop=f"max(last_stop) {over_clause('ASC')}",
    )


def _scanned_lines(lines_df: DataFrame) -> DataFrame:
    classified_df = project(
        _without_byte_order_marks(lines_df),
        "upload_id",
        "line_no",
        "line_text",
        line_end="line_end" if "line_end" in lines_df.columns else literal("\n"),
        piece=f"line_no div {max_task_rows(lines_df.sparkSession)}",
        is_stop=f"NOT {continues_quoted_field('line_text')}",
        flips=opens_quoted_field("line_text"),
        closes=closes_quoted_field("line_text"),
    )
    # Only a line that can both close and open a field depends on the previous state.
    transitions_df = with_columns(
        classified_df,
        resets="is_stop AND NOT (flips AND closes)",
        last_stop="if(is_stop, line_no, NULL)",
        first_stop_closes="if(is_stop, closes, NULL)",
    )
    return checkpoint_to_shared_dir(
        _scan_parser_state(transitions_df, ", ".join(_CHUNK_KEY), "line_no")
    )


def _build_chunk_context(scanned_df: DataFrame) -> Lookup:
    """Build a per-chunk lookup of the header line number and the parser state from the rest of the file."""
    chunks_df = aggregate(
        scanned_df,
        _CHUNK_KEY,
        resets="any(resets)",
        flips="max_by((is_open AND NOT resets) != flips, line_no)",
        last_stop="max(last_stop)",
        first_stop_closes="min_by(closes, last_stop)",
        first_text="min(if(line_text = '', NULL, line_no))",
    )
    return Lookup.of(
        project(
            _scan_parser_state(chunks_df, "upload_id", "piece"),
            *_CHUNK_KEY,
            starts_open="is_open",
            stop_before="previous_stop",
            stop_after_closes="next_stop_closes",
            header_line="min(first_text) OVER (PARTITION BY upload_id)",
        )
    )


def csv_entries(lines_df: DataFrame) -> DataFrame:
    """Assemble entries from ``upload_id``, ``line_no`` and ``line_text`` rows and checkpoint them for reuse.

    Each entry has its first ``line_no``, its ``last_line_no``, its full ``line_text`` and ``is_header``, which flags
    a file's first entry. Lines are concatenated with their ``line_end``, or with line feeds if that column is absent.
    """
    scanned_df = _scanned_lines(lines_df)
    open_before = "if(was_reset, is_open, is_open != starts_open)"
    closed_later = "coalesce(next_stop_closes, stop_after_closes, false)"
    run_start = f"""CASE
        WHEN {open_before} AND if(is_stop, closes, {closed_later}) THEN coalesce(previous_stop, stop_before)
        WHEN flips AND {closed_later} THEN line_no
    END"""
    annotated_df = with_columns(
        _build_chunk_context(scanned_df).attach_to(scanned_df, _CHUNK_KEY),
        run_start=run_start,
    )
    text_expr = "if(closes AND line_no > run_start, line_text, line_text || line_end)"
    multiline_df = aggregate(
        annotated_df.filter("run_start IS NOT NULL"),
        ["upload_id", "run_start", "header_line"],
        last_line_no="max(line_no)",
        line_text=f"array_join(sort_array(collect_list(struct(line_no, {text_expr} AS text))).text, '')",
    ).withColumnRenamed("run_start", "line_no")
    single_line_df = with_columns(
        annotated_df.filter("run_start IS NULL AND line_text != ''"),
        last_line_no="line_no",
    )
    entries_df = with_columns(
        single_line_df.select(*multiline_df.columns).union(multiline_df),
        is_header="line_no = header_line",
    )
    return checkpoint_to_shared_dir(entries_df.drop("header_line"))
