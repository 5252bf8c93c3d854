"""Lossless CSV reading and writing, and line-level ingestion of uploaded files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from redtag.errors import InvalidInputError, MissingInputError
from redtag.functions.csv_lines import parse_csv_fields
from redtag.functions.sql import with_pushdown_barrier, literal, quoted
from redtag.functions.values import parse_number, trimmed, null_if_missing
from redtag.operators.csv_records import csv_entries
from redtag.operators.frames import (
    aggregate,
    with_columns,
    collect_scalar,
    missing_as_null_expressions,
    project,
)
from redtag.operators.joins import Lookup
from redtag.operators.ordering import number_presorted_rows, with_row_number
from redtag.sources.storage import (
    get_current_version_dir,
    exists,
    is_directory,
    publishing,
)

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and surrounding whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_PART_FILE_PATTERN = literal(r"/part-(\d{1,18})[^/]*$")
_CSV_EXTENSION_PATTERN = literal(r"\.csv(\.\w+)?$")


def publish_csv(df: DataFrame, path: str) -> str:
    """Publish ``df`` as CSV files with a header and return the version directory.

    Missing values are written as empty fields. If ``df`` is sorted, the order is preserved across part files.
    An empty DataFrame produces only the header.
    """
    cleaned_df = project(df, **missing_as_null_expressions(df))
    with publishing(df.sparkSession, path) as version_dir:
        cleaned_df.write.csv(version_dir, emptyValue="", lineSep="\n", **_CSV_OPTIONS)
    return version_dir


def read_csv(
    spark: SparkSession, path: str, row_id_col: str | None = None
) -> DataFrame:
    """Read a CSV file or directory into one DataFrame of string columns named by the header.

    Only empty fields become null. If ``row_id_col`` is given but not in the header, it is prepended as a 1-based
    row number in file order. Raises ``InvalidInputError`` if headers differ between files or a row is malformed.
    """
    lines_df = _drop_repeated_headers(_read_numbered_lines(spark, path, source="''"))
    records_df = csv_entries(with_columns(lines_df, upload_id="0L"))
    parsed_df = with_columns(
        records_df, fields=with_pushdown_barrier(parse_csv_fields("line_text"))
    )
    header = parsed_df.filter("is_header").first()
    column_names = header and header.fields
    if not column_names:
        raise InvalidInputError(f"The CSV header at {path} cannot be read.")
    if bad_row := parsed_df.filter(
        f"fields IS NULL OR array_size(fields) > {len(column_names)}"
    ).first():
        raise InvalidInputError(
            f"Line {bad_row.line_no + 1} at {path} cannot be read: {bad_row.line_text[:80]!r}"
        )
    data_df = parsed_df.filter("NOT is_header")
    column_exprs = {
        name: f"nullif(get(fields, {column_names.index(name)}), '')"
        for name in column_names
    }
    if row_id_col is None or row_id_col in column_names:
        return project(data_df, **column_exprs)
    numbered_df = with_row_number(
        data_df,
        ["line_no"],
        name=row_id_col,
        keys_from=records_df.filter("NOT is_header"),
    )
    return project(numbered_df, row_id_col, **column_exprs)


def cast_string_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to their declared types, converting common missing-value markers to null."""
    cast_exprs = {}
    for name, source_type in df.dtypes:
        field = quoted(name)
        target_type = column_types.get(name, "string")
        if source_type != "string":
            cast_exprs[name] = field
        elif target_type == "string":
            cast_exprs[name] = null_if_missing(field)
        elif target_type == "double":
            cast_exprs[name] = parse_number(field)
        elif target_type == "timestamp":
            cast_exprs[name] = (
                f"coalesce(try_cast(concat({field}, 'Z') AS timestamp), try_cast({field} AS timestamp))"
            )
        else:
            cast_exprs[name] = f"try_cast({trimmed(field)} AS {target_type})"
    typed_df = project(df, **cast_exprs)
    return project(typed_df, **missing_as_null_expressions(typed_df))


def read_uploaded_files(spark: SparkSession, path: str) -> DataFrame:
    """Read uploads by line into ``upload_id``, ``line_no``, ``line_text``, ``line_end`` and ``file_name``.

    A directory of part files, including a published one, is treated as a single file. If ``path`` is a single file,
    its upload ID is 0. Otherwise the ID is derived from the file stem, so files with the same name in two input
    directories get matching IDs. A numeric stem is used as the ID; any other stem is hashed.
    """
    source = f"regexp_replace(_metadata.file_path, {_PART_FILE_PATTERN}, '')"
    lines_df = _drop_repeated_headers(_read_numbered_lines(spark, path, source))
    single_part_dir_expr = "min(_source) = max(_source) AND every(_path != _source)"
    is_single_file = not is_directory(spark, path) or collect_scalar(
        lines_df, single_part_dir_expr
    )
    stem = f"regexp_replace(file_name, {_CSV_EXTENSION_PATTERN}, '')"
    upload_id_expr = f"if({stem} RLIKE '^[0-9]{{1,18}}$', bigint({stem}), shiftrightunsigned(xxhash64({stem}), 1))"
    named_df = with_columns(
        lines_df,
        file_name="url_decode(replace(substring_index(_source, '/', -1), '+', '%2B'))",
    )
    uploads_df = with_columns(
        named_df, upload_id="0L" if is_single_file else upload_id_expr
    )
    sources_by_id_df = aggregate(
        uploads_df, ["upload_id"], one="min(_source)", other="max(_source)"
    )
    if collision := sources_by_id_df.filter("one != other").first():
        raise InvalidInputError(
            f"{collision.one} and {collision.other} would share an upload id; rename one of them."
        )
    return uploads_df.selectExpr(
        "upload_id", "line_no", "line_text", "line_end", "file_name"
    )


def _read_numbered_lines(spark: SparkSession, path: str, source: str) -> DataFrame:
    """Read all lines under ``path``, numbered from 0 per ``_source`` by part number, file path and file position.

    Large files are split across tasks.
    """
    path = get_current_version_dir(spark, path) or path
    raw_df = (
        spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
        if exists(spark, path)
        else None
    )
    if raw_df is None or raw_df.isEmpty():
        raise MissingInputError(f"There are no CSV files at {path}.")
    ends_with_cr = r"endswith(value, '\r')"
    lines_df = project(
        raw_df,
        line_text=f"if({ends_with_cr}, left(value, length(value) - 1), value)",
        line_end=rf"if({ends_with_cr}, '\r\n', '\n')",
        _source=source,
        _part=f"bigint(concat('0', regexp_extract(_metadata.file_path, {_PART_FILE_PATTERN})))",
        _path="_metadata.file_path",
        _split="_metadata.file_block_start",
    )
    return with_columns(
        number_presorted_rows(
            lines_df, ["_part", "_path", "_split"], ["_source"], "line_no"
        ),
        line_no="line_no - 1",
    )


def _drop_repeated_headers(lines_df: DataFrame) -> DataFrame:
    """Drop the header from all but the first file of each source, raising if the headers differ."""
    header_aggs = {
        "line_no": "min(line_no)",
        "header": "min_by(xxhash64(line_text), line_no)",
    }
    headers_df = aggregate(lines_df, ["_source", "_path"], **header_aggs)
    window_clause = "OVER (PARTITION BY _source ORDER BY line_no)"
    compared_df = project(
        headers_df, "_path", "line_no", _repeats=f"header = lag(header) {window_clause}"
    )
    repeated_headers = Lookup.of(compared_df.filter("_repeats IS NOT NULL"))
    if mismatch := repeated_headers.table.filter("NOT _repeats").first():
        raise InvalidInputError(
            f"The header of {mismatch['_path']} differs from that of the file before it."
        )
    return (
        repeated_headers.attach_to(lines_df, ["_path", "line_no"])
        .filter("_repeats IS NULL")
        .drop("_repeats")
    )
