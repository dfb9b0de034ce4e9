"""Run this library's code in Python workers without installing it on the executors."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from varve.sources.scratch import session_folder

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_BATCH_ROWS, _BATCH_BYTES = 10_000, 4 << 20

_shipped_to: WeakSet = WeakSet()
_ship_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip the library and distribute it via ``addPyFile``, unless it was loaded from an archive."""
    with _ship_lock:
        if spark.sparkContext in _shipped_to or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
                )
        directory = session_folder(spark, "library")
        zip_path = directory / f"{directory.name}.zip"
        zip_path.write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path.qualified)
        _shipped_to.add(spark.sparkContext)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's row tuples, emitting Arrow batches of bounded size.

    Intended for rows that each represent a large unit of work, such as a file or a page.
    """
    row_type = to_arrow_type(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_iterators = (
            zip(*(column.to_pylist() for column in batch.columns)) for batch in batches
        )
        for output_rows in _batched(func(chain.from_iterable(row_iterators))):
            yield pa.RecordBatch.from_struct_array(pa.array(output_rows, row_type))

    ship_library(df.sparkSession)
    return df.mapInArrow(map_partition, schema)


def _batched(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Batch rows by count and size, measuring only each row's last value if it is str or bytes."""
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += len(row[-1]) if isinstance(row[-1], str | bytes) else 0
        if len(batch) == _BATCH_ROWS or size >= _BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
