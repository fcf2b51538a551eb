"""Run numpy code inside Spark tasks, on Arrow batches of bounded size."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from pathlib import Path
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, PandasCogroupedOps, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import changeloom
from changeloom.llm.ragged import iter_batch_bounds
from changeloom.llm.scratch import resolve_hadoop_path
from changeloom.operators.reuse import new_scratch_path

_ARCHIVE_NAME = "changeloom-tasks.zip"
_ship_package_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so executors can import it without having it installed."""
    sc = spark.sparkContext
    package_dir = Path(changeloom.__file__).parent
    with _ship_package_lock:
        # A package running from an archive has already been distributed by spark-submit.
        if package_dir.is_dir() and not any(
            name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
        ):
            fs, zip_path = resolve_hadoop_path(
                spark, f"{new_scratch_path(spark)}/{_ARCHIVE_NAME}"
            )
            with closing(fs.create(zip_path, False)) as stream:
                stream.write(_zip_package(package_dir))
            sc.addPyFile(fs.makeQualified(zip_path).toString())


def repartition_if_few_files(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Repartition a small input by ``key`` if it has so few files that most cores would be idle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    files = df.inputFiles()
    if not files or 2 * len(files) > parallelism:
        return df
    resolved_paths = (
        resolve_hadoop_path(df.sparkSession, unquote(uri)) for uri in files
    )
    total_bytes = sum(fs.getFileStatus(path).getLen() for fs, path in resolved_paths)
    return (
        df if total_bytes > parallelism << 23 else df.repartition(parallelism, col(key))
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so each holds about ``size`` bytes of ``column``."""
    for batch in batches:
        lengths = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        )
        for start, stop in iter_batch_bounds(lengths + 1, size):
            yield batch.slice(start, stop - start)


def iter_single_row_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per row, for rows that each hold a whole block of data."""
    return (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows))


def split_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str, column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Split like ``split_batches``, but keep rows with the same key in one batch.

    The input must be sorted by the integer ``key`` column.
    """
    pending: list[pa.RecordBatch] = []
    for batch in split_batches(batches, column, size):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    column: str = "text",
    size: int = 2 << 20,
) -> DataFrame:
    """Apply ``func``, which returns a dict of columns, to batches of about ``size`` text bytes."""

    def split_and_apply(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        return map(func, split_batches(batches, column, size))

    return map_batches(df, split_and_apply, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields column dicts, casting them to ``schema``."""
    ship_package(df.sparkSession)
    output_schema = _arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, output_schema)

    return df.mapInArrow(process_partition, schema)


def map_groups(
    groups: GroupedData | PandasCogroupedOps, func: Callable[..., dict], schema: str
) -> DataFrame:
    """Run ``applyInArrow`` with a function that returns a column dict, on bounded-size groups."""
    output_schema = _arrow_schema(schema)

    def apply_grouped(table):
        return pa.table(func(table), output_schema)

    def apply_cogrouped(left, right):
        return pa.table(func(left, right), output_schema)

    return groups.applyInArrow(
        apply_grouped if isinstance(groups, GroupedData) else apply_cogrouped, schema
    )


def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()
