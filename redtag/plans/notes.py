"""Jobs that generate clinical notes for stored visits."""

import logging

from pyspark.sql import DataFrame, SparkSession

from redtag.errors import MissingInputError
from redtag.functions import notes
from redtag.functions.sql import quoted
from redtag.operators.frames import with_columns, project, tagged_union
from redtag.schema import FEATURES, IDENTIFIERS, NOTE, TABLES
from redtag.session import map_concurrently
from redtag.sources.storage import resolve_output_dir, publish_table
from redtag.sources.tables import (
    ENCOUNTER_TABLES,
    locate_table,
    read_raw_table,
    read_test,
)

__all__ = [
    "clinical_note",
    "note_arrival_consciousness",
    "note_breathing_pain",
    "note_vitals",
    "dataset_add_descriptions",
]

logger = logging.getLogger(__name__)


def clinical_note(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate each test visit's full note from arrival, consciousness, breathing, circulation and pain."""
    return project(
        read_test(spark, data_dir), *IDENTIFIERS, clinical_note=notes.build_note()
    )


def note_arrival_consciousness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the arrival and consciousness sentences of each test visit's note."""
    return project(
        read_test(spark, data_dir),
        "encounter_id",
        opening=notes.opening(),
        consciousness=notes.consciousness(),
    )


def note_breathing_pain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the breathing and pain sentences of each test visit's note."""
    return project(
        read_test(spark, data_dir),
        "encounter_id",
        breathing=notes.breathing(),
        pain=notes.pain(),
    )


def note_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the pulse, blood-pressure and oxygen sentence of each test visit's note."""
    return project(read_test(spark, data_dir), "encounter_id", vitals=notes.vitals())


def _with_absent_features(df: DataFrame, table: str) -> DataFrame:
    return with_columns(
        df,
        **{
            n: f"cast(NULL AS {TABLES[table][n]})"
            for n in FEATURES
            if n not in df.columns
        },
    )


def dataset_add_descriptions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training_dir: str | None = None,
) -> DataFrame:
    """Add a generated note to every train and test visit and publish the enriched tables.

    The output directory is itself a valid data directory, so a training job pointed at it always reads the
    latest enriched tables; it may be the same as ``data_dir``. If a training job needs its own copy, set
    ``training_dir`` to publish the tables there too. Missing tables are skipped, but at least one must exist.
    """
    out = resolve_output_dir(spark, output_dir)
    existing_tables = {
        key: name
        for key, name in ENCOUNTER_TABLES.items()
        if locate_table(spark, data_dir, name)
    }
    if not existing_tables:
        raise MissingInputError(
            f"{data_dir} holds neither {' nor '.join(ENCOUNTER_TABLES.values())}."
        )
    for key in ENCOUNTER_TABLES.keys() - existing_tables.keys():
        logger.warning("Skipping %s: it is not in %s.", ENCOUNTER_TABLES[key], data_dir)

    def enrich_table(table: str) -> DataFrame:
        raw_df = read_raw_table(spark, data_dir, table)
        columns = {name: quoted(name) for name in raw_df.columns} | {
            NOTE: notes.build_note(notes.DATASET_STYLE)
        }
        enriched_df = publish_table(
            project(_with_absent_features(raw_df, table), **columns), f"{out}/{table}"
        )
        if training_dir and training_dir != out:
            publish_table(enriched_df, f"{training_dir}/{table}")
        opening = notes.opening(notes.DATASET_STYLE)
        return project(
            _with_absent_features(enriched_df, table),
            *IDENTIFIERS,
            opening=opening,
            **{NOTE: NOTE},
        )

    return tagged_union(
        "dataset",
        dict(
            zip(
                existing_tables,
                map_concurrently(spark, enrich_table, existing_tables.values()),
            )
        ),
    )
