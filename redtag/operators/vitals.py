"""Aggregate vital-sign readings into summary features per visit or patient."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from redtag.functions.sql import quoted, struct
from redtag.functions.values import finite
from redtag.operators.frames import aggregate, project
from redtag.schema import VITAL_SUMMARIES

READING_COUNT = "n_vitalsign_readings"
REFRESHED_FEATURES = (READING_COUNT, *VITAL_SUMMARIES)


def deduplicate_readings(raw_readings: DataFrame) -> DataFrame:
    """Deduplicate by ``reading_id``. Map-side aggregation handles heavily duplicated readings."""
    return raw_readings.dropDuplicates(["reading_id"])


def summarise_readings(
    readings: DataFrame, keys: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Compute the reading count, ``extra_aggs`` and summary statistics of finite values for each key."""
    summaries = {
        name: f"{statistic}({finite(vital)})"
        for name, (vital, statistic) in VITAL_SUMMARIES.items()
    }
    return aggregate(
        readings, keys, **{READING_COUNT: "count(*)"}, **extra_aggs, **summaries
    )


def refresh_visits(visits: DataFrame, raw_readings: DataFrame) -> DataFrame:
    """Recompute each visit's summary features from its readings, and add ``n_readings``.

    A null summary falls back to the stored value, so the refresh is idempotent. Both sides of the join
    have one row per visit.
    """
    readings = deduplicate_readings(raw_readings.filter("encounter_id IS NOT NULL"))
    updates = project(
        summarise_readings(readings, ["encounter_id"]),
        "encounter_id",
        _fresh=struct({name: name for name in REFRESHED_FEATURES}),
    )
    merge_exprs = {
        name: (
            f"coalesce(double(_fresh.{name}), {name})"
            if name in REFRESHED_FEATURES
            else quoted(name)
        )
        for name in visits.columns
    }
    merge_exprs["n_readings"] = f"coalesce(_fresh.{READING_COUNT}, 0)"
    return project(visits.join(updates, "encounter_id", "left"), **merge_exprs)
