"""Helpers for running this package's Python code in Spark tasks on size-limited batches."""

import gc
import io
import zipfile
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import cache, partial
from itertools import islice
from pathlib import Path
from threading import Event, Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

import redtag
from redtag.llm.arrays import chunk_by_size
from redtag.sources.storage import resolve_output_dir, write_bytes

BATCH_BYTES = 8 << 20
CHUNK_BYTES = 512 << 10
STALL_SECONDS = 3.0

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_CODE_ARCHIVE = "redtag-code.zip"
_SHIP_PACKAGE_LOCK = Lock()

Batches = Iterable[pa.RecordBatch]


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors and limit the Arrow batch size unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
    with _SHIP_PACKAGE_LOCK:
        _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    if any(name.endswith(_CODE_ARCHIVE) for name in spark.sparkContext.listFiles):
        return
    package_dir = Path(redtag.__file__).parent
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{resolve_output_dir(spark, None)}/{_CODE_ARCHIVE}"
    write_bytes(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)


@cache
def settle_worker() -> None:
    """Exclude a worker's imports from post-task garbage collection, which can take longer than a short task."""
    gc.freeze()


def run_with_read_ahead(
    func: Callable[[Iterator], Iterable],
    inputs: Iterable,
    patience: float = STALL_SECONDS,
) -> Iterator:
    """Yield from ``func(inputs)``, prefetching an input if a result is not consumed within ``patience`` seconds.

    A worker receives input and sends results over the same connection. If the input buffer overflows while a large
    result is being sent, TCP can stall in both directions until the worker reads again. The timeout doubles with
    each buffered input, so a consumer that is merely slow adds little memory overhead.
    """
    input_iter, buffer = iter(inputs), deque()

    def buffer_next() -> bool:
        buffer.extend(islice(input_iter, 1))
        return bool(buffer)

    def iter_inputs() -> Iterator:
        while buffer or buffer_next():
            yield buffer.popleft()

    def prefetch_until(consumed: Event) -> None:
        while not consumed.wait(patience * 2 ** len(buffer)):
            buffer_next()

    with ThreadPoolExecutor(1) as prefetch_pool:
        for result in func(iter_inputs()):
            prefetch_future = prefetch_pool.submit(prefetch_until, consumed := Event())
            try:
                yield result
            finally:
                consumed.set()
            prefetch_future.result()


def make_arrow_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable:
    """Wrap ``func`` as a single-column Arrow UDF. Directly chained UDFs run in the same Python worker."""
    prepare_workers(spark)

    def process_batch(values: pa.Array) -> pa.Array:
        result = func(values)
        # Workers are reused across tasks, so release memory to avoid idling at peak usage.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
        return result

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return run_with_read_ahead(partial(map, process_batch), batches)

    # The UDF is deterministic, but only this flag stops the optimiser from re-evaluating it for each reference.
    return F.arrow_udf(process_batches, result_type).asNondeterministic()


def utf8_text() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce("text", F.lit("")).cast("binary")


def chunk_texts(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[list[bytes]]:
    """Split texts into consecutive chunks. The default size keeps each chunk's derived arrays in the CPU cache."""
    return (
        texts[chunk].to_pylist()
        for chunk in chunk_by_size(pc.binary_length(texts).to_numpy(), chunk_bytes)
    )


def map_text_chunks(
    spark: SparkSession,
    func: Callable[[list[bytes]], pa.Array | list],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Compute a column from ``text``. ``func`` takes a chunk of UTF-8 texts and returns one value per text."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def process_chunks(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(func(chunk), arrow_type)
            for chunk in chunk_texts(texts, chunk_bytes)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return make_arrow_udf(spark, process_chunks, result_type)(utf8_text())


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, making this package available on the executors."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(lambda batches: run_with_read_ahead(func, batches), schema)


def rebatch_by_key(batches: Batches, key: str, min_rows: int) -> Iterator[pa.Table]:
    """Regroup batches sorted by a numeric key into tables of about ``min_rows``, keeping each key's rows together."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += batch.num_rows
        if n_rows >= min_rows:
            table = pa.Table.from_batches(buffer)
            keys = table[key].to_numpy()
            if last_group_start := int(np.searchsorted(keys, keys[-1])):
                yield table.slice(0, last_group_start)
                buffer = table.slice(last_group_start).to_batches()
                n_rows = n_rows - last_group_start
    if n_rows:
        yield pa.Table.from_batches(buffer)
