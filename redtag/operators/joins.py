"""Skew-aware joins using broadcasting and key salting."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redtag.functions.sql import quoted, total
from redtag.operators.frames import (
    aggregate,
    with_columns,
    collect_scalar,
    project,
    union_all,
)
from redtag.session import max_broadcast_bytes, max_task_rows
from redtag.sources.storage import checkpoint_to_shared_dir

# Only the most skewed keys are salted, which limits the broadcast of their salt counts to a few
# megabytes. Any other key holds under 1/100,000 of the rows and is joined without salting.
MAX_SPLIT_KEYS = 100_000


@dataclass(frozen=True)
class Lookup:
    """A materialised lookup table with one row per key, whose size determines the join strategy.

    A stream cannot be counted in advance, so its hot keys come from ``expected_shares``: a table of join
    keys, each with its expected ``share`` of the rows.
    """

    table: DataFrame
    fits_broadcast: bool
    expected_shares: DataFrame | None = None

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        """Checkpoint ``df`` and estimate its size. Supports numeric, string and numeric array columns."""
        checkpointed_df = checkpoint_to_shared_dir(df)
        row_bytes = total(
            _value_bytes(quoted(name), sql_type)
            for name, sql_type in checkpointed_df.dtypes
        )
        size_bytes = collect_scalar(checkpointed_df, f"coalesce(sum({row_bytes}), 0)")
        return cls(
            checkpointed_df,
            size_bytes <= max_broadcast_bytes(checkpointed_df.sparkSession),
        )

    def attach_to(
        self, df: DataFrame, join_keys: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Join the lookup to ``df``, broadcasting it if it is small enough and salting hot keys otherwise."""
        if self.fits_broadcast:
            return df.join(F.broadcast(self.table), list(join_keys), how)
        if not df.isStreaming:
            salt_counts_df = _compute_salt_counts(
                df, self.table, join_keys, max_task_rows(df.sparkSession)
            )
        elif self.expected_shares is not None:
            n_salts = f"ceil(share * {df.sparkSession.conf.get('spark.sql.shuffle.partitions')})"
            salt_counts_df = project(
                self.expected_shares,
                _key=_key_hash(join_keys),
                _left_slices=n_salts,
                _right_slices="1L",
            )
        else:
            raise ValueError(
                "Joining a stream with a large lookup needs the keys' expected shares."
            )
        return _salted_join(df, self.table, join_keys, how, salt_counts_df)


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    max_rows_per_key: int | None = None,
) -> DataFrame:
    """Inner join two DataFrames, salting keys that are skewed on either or both sides.

    Rows are counted per key first, unless ``max_rows_per_key``, a known upper bound for one side, is small.
    """
    rows_per_salt = isqrt(max_task_rows(left.sparkSession))
    if max_rows_per_key is not None and max_rows_per_key <= rows_per_salt:
        return left.join(right, list(join_keys))
    return _salted_join(
        left,
        right,
        join_keys,
        "inner",
        _compute_salt_counts(left, right, join_keys, rows_per_salt),
    )


def _value_bytes(column: str, sql_type: str) -> str:
    if sql_type == "string":
        return f"16L + coalesce(octet_length({column}), 0)"
    if sql_type.startswith("array"):
        return f"16L + 8L * coalesce(array_size({column}), 0)"
    return "8L"


def _key_hash(join_keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(join_keys)})"


def _compute_salt_counts(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], rows_per_salt: int
) -> DataFrame:
    """Compute the number of salt buckets each join key needs on each side."""
    key_hashes_df = union_all(
        project(df, _key=_key_hash(join_keys), _is_left=is_left)
        for df, is_left in ((left, "true"), (right, "false"))
    )
    return aggregate(
        key_hashes_df,
        ["_key"],
        _left_slices=f"greatest(1, ceil(count_if(_is_left) / {rows_per_salt}))",
        _right_slices=f"greatest(1, ceil(count_if(NOT _is_left) / {rows_per_salt}))",
    )


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    how: str,
    salt_counts_df: DataFrame,
) -> DataFrame:
    """Join with hot keys salted on both sides, replicating each row across the other side's salt buckets.

    Adaptive query execution also handles skew, but detects it from input bytes, so it misses keys that
    are skewed only in the join output. An outer join is correct only if ``right`` has one row per key.
    """
    n_salt_pairs = F.col("_left_slices") * F.col("_right_slices")
    hot_keys_df = checkpoint_to_shared_dir(
        salt_counts_df.filter(n_salt_pairs > 1)
        .orderBy(n_salt_pairs.desc(), "_key")
        .limit(MAX_SPLIT_KEYS)
    )
    if hot_keys_df.isEmpty():
        return left.join(right, list(join_keys), how)

    def add_salts(df: DataFrame, salt_column: str, other_salt_column: str) -> DataFrame:
        # Derive the salt from the row's contents alone so that it is deterministic across task retries.
        row_hash = f"xxhash64({', '.join(map(quoted, df.columns))})"
        salt_exprs = {
            salt_column: f"if({salt_column}s > 1, pmod({row_hash}, {salt_column}s), 0)",
            other_salt_column: f"explode(sequence(0L, coalesce({other_salt_column}s, 1) - 1))",
        }
        with_counts_df = with_columns(df, _key=_key_hash(join_keys)).join(
            F.broadcast(hot_keys_df), "_key", "left"
        )
        return with_columns(with_counts_df, **salt_exprs).drop(*hot_keys_df.columns)

    salt_columns = ["_left_slice", "_right_slice"]
    joined_df = add_salts(left, *salt_columns).join(
        add_salts(right, *reversed(salt_columns)), [*join_keys, *salt_columns], how
    )
    return joined_df.drop(*salt_columns)
