"""Command-line entry point for the corpus jobs."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from redtag import cli
from redtag.llm import queries

_OPTIONS = {
    "sf_dir": {"help": "folder that holds the corpus tables"},
    "tokenizer_path": {
        "help": "byte-level BPE tokenizer file (default: byte_bpe_50k.json in $TOKENIZER_DIR)"
    },
}


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    further_jobs: Sequence = (),
) -> int:
    """Run an operator report or one of ``further_jobs``, and publish its result."""
    jobs = [*further_jobs, *(getattr(queries, name) for name in queries.__all__)]
    return cli.main(
        argv,
        spark,
        cli.build_parser(
            {job.__name__.replace("_", "-"): job for job in jobs}, _OPTIONS
        ),
    )
