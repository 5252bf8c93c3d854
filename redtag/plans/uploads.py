"""Jobs that validate, standardise, score and summarise uploaded patient files.

Jobs read the ``upload_lines`` table or, if ``uploads_path`` is set, a directory of CSV files. In the table each
line is one record; in CSV files a quoted field may span multiple lines.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redtag.functions.labels import triage_class
from redtag.functions.sql import case_when
from redtag.operators import metrics
from redtag.operators.csv_records import csv_entries, file_names, single_line_entries
from redtag.operators.frames import with_columns, project
from redtag.operators.scoring import Scorer
from redtag.operators.uploads import (
    LINE_KEY,
    Uploads,
    column_differences,
    field,
    has_column,
    resolve_columns,
    standardise_records,
)
from redtag.plans.inputs import load_scorer
from redtag.plans.models import ensure_model
from redtag.schema import CLASSES, FEATURES, IDENTIFIERS, LABEL, NOTE
from redtag.session import run_concurrently
from redtag.sources.csv_files import read_uploaded_files
from redtag.sources.documents import publish_json_lines
from redtag.sources.storage import (
    checkpoint_to_shared_dir,
    resolve_output_dir,
    publish_table,
    read_published,
)
from redtag.sources.tables import (
    ENCOUNTER_TABLES,
    read_raw_table,
    read_spread,
    read_table,
)

__all__ = [
    "upload_quarantine",
    "upload_resolve_columns",
    "upload_schema_match",
    "upload_standardise",
    "upload_description_gate",
    "description_default",
    "upload_batch_predict",
    "upload_multiline_predict",
    "upload_model_predict",
    "upload_results",
    "upload_batch_report",
]


def _entries_and_names(
    spark: SparkSession, data_dir: str, uploads_path: str | None
) -> tuple[DataFrame, DataFrame]:
    if uploads_path is None:
        lines = read_spread(spark, data_dir, "upload_lines")
        return single_line_entries(lines), file_names(lines)
    lines = read_uploaded_files(spark, uploads_path)
    return csv_entries(lines), file_names(lines)


def _lines(
    spark: SparkSession, data_dir: str, uploads_path: str | None, out: str | None = None
) -> DataFrame:
    entries, names = _entries_and_names(spark, data_dir, uploads_path)
    if uploads_path and out:
        publish_table(names, f"{out}/upload_files")
    return entries


def _publish_results(uploads: Uploads, scorer: Scorer, out: str) -> DataFrame:
    results, bad_rows = uploads.results(scorer)
    published, _ = run_concurrently(
        results.sparkSession,
        lambda: publish_table(results, f"{out}/upload_results"),
        lambda: publish_table(bad_rows, f"{out}/quarantine"),
    )
    return published


def _publish_reports(
    uploads: Uploads, decided: DataFrame, names: DataFrame, out: str
) -> DataFrame:
    """Write one nested JSON report per upload, with its file name, and return the metrics as a flat DataFrame."""
    files = project(uploads.layouts, "upload_id", has_actuals=has_column("label")).join(
        names, "upload_id"
    )
    array_sizes = {"confusion": len(metrics.CELLS), "all_decided": len(CLASSES)}
    counts = with_columns(
        files.join(
            metrics.aggregate_confusion(decided, ["upload_id"]), "upload_id", "left"
        ),
        **{
            name: f"coalesce({name}, array_repeat(0L, {size}))"
            for name, size in array_sizes.items()
        },
    )
    summaries = metrics.batch_summaries(
        checkpoint_to_shared_dir(counts), ["upload_id", "file_name"]
    )
    publish_json_lines(metrics.batch_documents(summaries), f"{out}/upload_reports")
    return summaries.drop("file_name")


def upload_quarantine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    uploads_path: str | None = None,
) -> DataFrame:
    """Quarantine malformed lines and return them with their rejection reasons.

    A single pass writes malformed lines to the ``status=quarantine`` partition and valid ones to ``status=record``.
    """
    out = resolve_output_dir(spark, output_dir)
    validated = Uploads(_lines(spark, data_dir, uploads_path, out)).vetted_lines()
    tagged = project(
        validated,
        *LINE_KEY,
        "line_text",
        "reason",
        status="if(reason IS NULL, 'record', 'quarantine')",
    )
    published = publish_table(tagged, f"{out}/vetted_lines", partition_by="status")
    return published.filter("status = 'quarantine'").drop("status")


def upload_resolve_columns(
    spark: SparkSession, data_dir: str, uploads_path: str | None = None
) -> DataFrame:
    """Resolve each upload's source columns for the patient ID, the label and the features that have aliases."""
    return resolve_columns(_lines(spark, data_dir, uploads_path))


def upload_schema_match(
    spark: SparkSession, data_dir: str, uploads_path: str | None = None
) -> DataFrame:
    """List each upload's missing and extra columns relative to the training features."""
    columns = read_raw_table(spark, data_dir, ENCOUNTER_TABLES["train"]).columns
    features = [name for name in columns if name not in (*IDENTIFIERS, LABEL)]
    return column_differences(_lines(spark, data_dir, uploads_path), features)


def upload_standardise(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    uploads_path: str | None = None,
) -> DataFrame:
    """Write the records of all uploads to one table of typed numeric and categorical features."""
    out = resolve_output_dir(spark, output_dir)
    standardised = standardise_records(
        Uploads(_lines(spark, data_dir, uploads_path, out)).records()
    )
    features = (name for name in FEATURES if name != NOTE)
    return publish_table(
        standardised.selectExpr(*LINE_KEY, *features), f"{out}/standardised_records"
    )


def upload_description_gate(
    spark: SparkSession, data_dir: str, uploads_path: str | None = None
) -> DataFrame:
    """Flag whether each upload needs generated notes, which is the case only if none of its records has a note."""
    return Uploads(_lines(spark, data_dir, uploads_path)).note_gate()


def description_default(
    spark: SparkSession, data_dir: str, uploads_path: str | None = None
) -> DataFrame:
    """Populate each record's text feature from its file's note column.

    Files without that column fall back to the chief complaint column, then to an empty string.
    """
    source = case_when(
        [
            (has_column(NOTE), f"'{NOTE}'"),
            (has_column("default_note"), "'chiefcomplaint'"),
        ],
        "'none'",
    )
    records = Uploads(_lines(spark, data_dir, uploads_path)).records()
    return project(
        records,
        *LINE_KEY,
        taken_from=source,
        **{NOTE: f"coalesce({field('default_note')}, '')"},
    )


def upload_batch_predict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    uploads_path: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score every uploaded record and flag whether the prediction matches its label.

    Writes the quarantined lines and the results, including each patient's note. Results are clustered by upload
    in shared files, so ``upload_results`` can read one upload cheaply regardless of the number of uploads.
    """
    out = resolve_output_dir(spark, output_dir)
    scorer = load_scorer(spark, data_dir, model_dir)
    uploads = Uploads(_lines(spark, data_dir, uploads_path, out))
    return _publish_results(uploads, scorer, out).drop(
        "last_line_no", "sent_description", NOTE
    )


def upload_multiline_predict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    uploads_path: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score multiline CSV files, producing one result per patient and preserving line breaks in quoted notes.

    Reads from ``uploads_path`` if set, otherwise from the ``outcome_lines`` table. Writes the results, the
    quarantined rows and one report per file.
    """
    out = resolve_output_dir(spark, output_dir)
    scorer = load_scorer(spark, data_dir, model_dir)
    lines = (
        read_uploaded_files(spark, uploads_path)
        if uploads_path
        else read_table(spark, data_dir, "outcome_lines")
    )
    uploads = Uploads(csv_entries(lines))
    results = _publish_results(uploads, scorer, out)
    _publish_reports(uploads, results, file_names(lines), out)
    return results.drop("actual_triage", "is_correct", NOTE)


def upload_model_predict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    uploads_path: str | None = None,
) -> DataFrame:
    """Score the uploads with the model in the output directory, which also uses complaints and notes as features.

    Trains a logistic regression model first if the directory has no model.
    """
    out = resolve_output_dir(spark, output_dir)
    return upload_batch_predict(
        spark, data_dir, out, uploads_path, ensure_model(spark, data_dir, out)
    )


def upload_results(spark: SparkSession, output_dir: str, upload_id: int) -> DataFrame:
    """Return one upload's published results, including notes, ordered by line number."""
    results = read_published(spark, f"{output_dir}/upload_results")
    return results.filter(F.col("upload_id") == upload_id).orderBy("line_no")


def upload_batch_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    uploads_path: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Summarise each scored upload: class distributions, accuracy, total cost and confusion matrix.

    Writes one nested JSON report per upload.
    """
    out = resolve_output_dir(spark, output_dir)
    scorer = load_scorer(spark, data_dir, model_dir)
    entries, names = _entries_and_names(spark, data_dir, uploads_path)
    uploads = Uploads(entries)
    return _publish_reports(
        uploads,
        uploads.assessed(scorer, actual_triage=triage_class(field("label"))),
        names,
        out,
    )
