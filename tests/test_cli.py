"""Tests for the command-line interface."""

import inspect

import pytest

from redtag import cli
from redtag.learning.candidates import EnsembleConfig
from redtag.sources.storage import read_published


def test_every_job_has_subcommand_matching_its_signature():
    parser = cli.build_parser()
    for name, job in cli.get_jobs().items():
        signature = inspect.signature(job)
        required = [
            p.name
            for p in signature.parameters.values()
            if p.default is p.empty and p.name != "spark"
        ]
        options = parser.parse_args(
            [name, *(f"--{option.replace('_', '-')}=1" for option in required)]
        )
        signature.bind("spark", **cli.build_job_kwargs(options))


def test_model_sizes_use_production_defaults_with_individual_overrides():
    options = cli.build_parser().parse_args(
        ["train", "--data-dir", "in", "--output-dir", "out", "--trees", "7"]
    )
    assert cli.build_job_kwargs(options) == {
        "data_dir": "in",
        "output_dir": "out",
        "sizes": EnsembleConfig(7, 30, 300, 0.08, 5),
    }


def test_command_publishes_and_prints_result(spark, small_dir, out, capsys):
    assert (
        cli.main(
            ["class-distribution", "--data-dir", small_dir, "--output-dir", out], spark
        )
        == 0
    )
    assert "YELLOW" in capsys.readouterr().out
    assert read_published(spark, f"{out}/results/class_distribution").count() == 4


@pytest.mark.parametrize(
    ("command", "message"),
    [
        (["cohort-report", "--cohorts", "ward"], "Unknown cohorts"),
        (["predict", "--model-dir", "none"], "No model is saved"),
    ],
)
def test_failed_command_prints_error_and_returns_nonzero_exit_code(
    spark, small_dir, out, capsys, command, message
):
    assert (
        cli.main([*command, "--data-dir", small_dir, "--output-dir", out], spark) == 1
    )
    assert message in capsys.readouterr().err
