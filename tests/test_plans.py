"""Physical plan properties that keep jobs efficient at scale: predicate pushdown, column pruning and few shuffles."""

import re

import pytest

from redtag.operators.csv_records import single_line_entries
from redtag.operators.uploads import Uploads
from redtag.plans import assessments, profiles, uploads
from redtag.plans.inputs import load_scorer
from redtag.sources.tables import read_table
from tests.support import get_physical_plan


def get_plan_operators(df):
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        (uploads.upload_resolve_columns, "EqualTo(line_no,0)"),
        (profiles.dataset_preview, "LessThanOrEqual(encounter_id"),
        (assessments.recent_assessments, "GreaterThanOrEqual(log_id"),
    ],
)
def test_selective_filters_are_pushed_down(spark, small_dir, job, pushed):
    assert pushed in "".join(
        re.findall("PushedFilters: .*", get_physical_plan(job(spark, small_dir)))
    )


def test_scans_prune_unused_columns(spark, small_dir):
    read_schemas = re.findall(
        "ReadSchema: (.*)", get_physical_plan(profiles.leakage_check(spark, small_dir))
    )
    assert read_schemas == ["struct<subject_id:bigint>"] * 2


def test_upload_scoring_avoids_reparsing_and_shuffles_only_to_number_patients(
    spark, small_dir
):
    entries_df = single_line_entries(read_table(spark, small_dir, "upload_lines"))
    results_df, quarantine_df = Uploads(entries_df).results(
        load_scorer(spark, small_dir)
    )
    assert not re.search(
        "regexp_extract_all|Scan parquet",
        get_physical_plan(results_df) + get_physical_plan(quarantine_df),
    )
    assert [
        get_plan_operators(df).count("Exchange") for df in (results_df, quarantine_df)
    ] == [1, 0]


def test_duplicate_detection_shuffles_only_rows_with_repeated_hash(spark, small_dir):
    operators = get_plan_operators(profiles.duplicate_rows(spark, small_dir))
    assert operators.count("Exchange") == 1 and operators.index(
        "BroadcastHashJoin"
    ) < operators.index("Exchange")
