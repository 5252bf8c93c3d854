"""Command-line interface with one subcommand per job and options derived from the job's parameters."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, is_dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from redtag.errors import TriageError
from redtag.plans import (
    assessments,
    calibration,
    cohorts,
    decisions,
    features,
    models,
    notes,
    profiles,
    readings,
    reconciliation,
    selection,
    streams,
    submissions,
    uploads,
)
from redtag.session import local_session, start_session
from redtag.sources.storage import resolve_output_dir, publish_table

MAX_DISPLAY_ROWS = 20

_JOB_MODULES = (
    profiles,
    notes,
    features,
    models,
    selection,
    submissions,
    decisions,
    calibration,
    cohorts,
    uploads,
    reconciliation,
    readings,
    assessments,
    streams,
)

_OPTIONS = {
    "data_dir": {"help": "folder that holds the input tables"},
    "output_dir": {
        "help": "folder for the job's outputs (default: a new one below spark.checkpoint.dir)"
    },
    "model_dir": {
        "help": "folder of a trained model; where optional, the model_weights table stands in"
    },
    "log_dir": {"help": "folder to which a request stream appends the log"},
    "training_dir": {
        "help": "folder in which the training job keeps its own copy of the tables"
    },
    "uploads_path": {
        "help": "CSV file or folder of CSV files to read instead of the upload_lines table"
    },
    "predictions_path": {"help": "prediction CSV file, or a folder of them"},
    "truth_path": {
        "help": "ground-truth CSV file, or a folder of files named like the predictions"
    },
    "csv_path": {"help": "encounter CSV file, or a folder of them"},
    "dataset": {"choices": ("train", "test"), "help": "which table the files hold"},
    "cohorts": {"nargs": "+", "help": f"any of {', '.join(cohorts.COHORTS)}"},
    "upload_id": {"type": int, "help": "the upload to show"},
    "strict": {"action": "store_true", "help": "fail instead of only reporting"},
    "trees": {"type": int, "help": "trees in the forest (default: %(default)s)"},
    "tree_depth": {
        "type": int,
        "help": "greatest depth of a forest tree (default: %(default)s)",
    },
    "boosting_steps": {
        "type": int,
        "help": "boosted trees per class (default: %(default)s)",
    },
    "learning_rate": {"type": float, "help": "boosting rate (default: %(default)s)"},
    "boosting_depth": {
        "type": int,
        "help": "depth of a boosted tree (default: %(default)s)",
    },
    "max_fit_rows": {
        "type": int,
        "help": "most labelled rows in one fit; all are scored (default: %(default)s)",
    },
    "files_per_batch": {
        "type": int,
        "help": "most files in one micro-batch (default: %(default)s)",
    },
    "interval": {
        "help": "keep running and look for new files this often, e.g. '30 seconds'"
    },
}

Job = Callable[..., DataFrame]


def get_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by command name."""
    return {
        name.replace("_", "-"): getattr(module, name)
        for module in _JOB_MODULES
        for name in module.__all__
    }


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return [
        parameter
        for parameter in inspect.signature(job).parameters.values()
        if parameter.name != "spark"
    ]


def build_parser(
    jobs: Mapping[str, Job] | None = None,
    extra_options: Mapping[str, dict] | None = None,
) -> argparse.ArgumentParser:
    """Build a parser for ``jobs`` (default: all). Dataclasses such as ``EnsembleConfig`` get one option per field."""
    option_specs = _OPTIONS | dict(extra_options or {})
    parser = argparse.ArgumentParser(
        prog="redtag", description="Cost-sensitive triage analytics on Apache Spark."
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine with so many cores",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs or get_jobs()).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        defaults = {"output_dir": None}
        for parameter in _get_job_parameters(job):
            is_config = is_dataclass(parameter.default)
            defaults |= (
                asdict(parameter.default)
                if is_config
                else {parameter.name: parameter.default}
            )
        for option, default in defaults.items():
            option_kwargs = (
                {"required": True}
                if default is inspect.Parameter.empty
                else {"default": default}
            )
            subparser.add_argument(
                f"--{option.replace('_', '-')}", **option_kwargs, **option_specs[option]
            )
    return parser


def build_job_kwargs(args: argparse.Namespace) -> dict:
    """Build the selected job's keyword arguments from the parsed command line."""
    arg_values, kwargs = vars(args), {}
    for parameter in _get_job_parameters(args.job):
        if is_dataclass(config := parameter.default):
            kwargs[parameter.name] = replace(
                config, **{name: arg_values[name] for name in asdict(config)}
            )
        else:
            kwargs[parameter.name] = arg_values[parameter.name]
    return kwargs


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    parser: argparse.ArgumentParser | None = None,
) -> int:
    """Run a job, publish its full result under ``results`` in the output directory, and show the first rows."""
    args = (parser or build_parser()).parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("redtag").setLevel(logging.INFO)
    spark = spark or (local_session(args.local) if args.local else start_session())
    try:
        args.output_dir = resolve_output_dir(spark, args.output_dir)
        result_df = args.job(spark, **build_job_kwargs(args))
        publish_table(result_df, f"{args.output_dir}/results/{args.job.__name__}").show(
            MAX_DISPLAY_ROWS, truncate=40
        )
    except TriageError as error:
        print(f"redtag: {error}", file=sys.stderr)
        return 1
    return 0
