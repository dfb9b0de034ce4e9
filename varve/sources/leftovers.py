"""Delete rows from orphan Parquet files that interrupted writes left in hidden table directories.

Readers never see these files, but erasure must still cover them. The current run does not own them
and may not delete them, so each is rewritten in place without the erased rows, like the table's
own partitions.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from varve.operators.frames import listed
from varve.sources.dated_table import DatePartitionedTable
from varve.sources.scratch import materialize, workspace
from varve.sources.shipping import map_rows
from varve.sources.task_files import resolve


class UnreadableOrphanFileError(RuntimeError):
    """Raised when an orphan file cannot be checked. Delete the file and rerun the job."""


def scrub_orphan_files(
    table: DatePartitionedTable,
    columns: Sequence[str],
    find_matches: Callable[[DataFrame], DataFrame],
) -> None:
    """Delete rows that ``find_matches`` selects by string ``columns``. Requires the table lock."""
    orphan_dirs = [directory.qualified for directory in table.leftover_folders()]
    if not orphan_dirs:
        return
    root = table.location.qualified

    def rewrite_files(matches: Iterator[tuple]) -> Iterator[tuple]:
        fs, _ = resolve(root)
        for path, rows in groupby(matches, itemgetter(0)):
            with fs.open_input_file(path) as source:
                arrow_table = pq.ParquetFile(source).read()
            delete_keys = {row[1:] for row in rows}
            keep_mask = np.array(
                [row not in delete_keys for row in _to_tuples(arrow_table, columns)],
                bool,
            )
            pq.write_table(
                arrow_table.filter(keep_mask), f"{path}-draft.parquet", filesystem=fs
            )
            fs.move(f"{path}-draft.parquet", path)
            yield (path,)

    with workspace(table.spark, "leftovers") as scratch:
        orphan_df = materialize(
            _read_orphan_rows(
                listed(table.spark, "folder", orphan_dirs), root, columns
            ),
            scratch,
        )
        matches_df = find_matches(orphan_df).select("_cdc_path", *columns).distinct()
        by_file_df = matches_df.repartition("_cdc_path").sortWithinPartitions(
            "_cdc_path"
        )
        map_rows(by_file_df, rewrite_files, "path string").write.save(
            format="noop", mode="append"
        )
        if unreadable_file := orphan_df.filter(~col("_cdc_is_readable")).first():
            raise UnreadableOrphanFileError(
                f"{unreadable_file['_cdc_path']} may hold erased values"
            )


def _read_orphan_rows(
    dirs_df: DataFrame, root: str, columns: Sequence[str]
) -> DataFrame:
    """Read ``columns`` from Parquet files recursively, with one flagged row per truncated file."""

    def list_files(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (directory,) in rows:
            fs, path = resolve(directory)
            files = fs.get_file_info(FileSelector(path, recursive=True))
            yield from ((f.path,) for f in files if f.size and f.extension == "parquet")

    def read_files(paths: Iterator[tuple]) -> Iterator[tuple]:
        fs, _ = resolve(root)
        for (path,) in paths:
            try:
                with fs.open_input_file(path) as source:
                    for batch in pq.ParquetFile(source).iter_batches():
                        yield from (
                            (path, True, *row)
                            for row in set(_to_tuples(batch, columns))
                        )
            except pa.ArrowInvalid:
                yield path, False, *[None] * len(columns)

    paths_df = map_rows(dirs_df, list_files, "path string")
    paths_df = paths_df.repartition(
        dirs_df.sparkSession.sparkContext.defaultParallelism
    )
    columns_ddl = ", ".join(f"`{name}` string" for name in columns)
    return map_rows(
        paths_df,
        read_files,
        f"_cdc_path string, _cdc_is_readable boolean, {columns_ddl}",
    )


def _to_tuples(
    batch: pa.Table | pa.RecordBatch, columns: Sequence[str]
) -> Iterator[tuple]:
    arrays_by_name = dict(zip(map(str.lower, batch.column_names), batch.columns))
    arrays = (
        arrays_by_name.get(name, pa.nulls(len(batch))).cast(pa.string())
        for name in columns
    )
    return zip(*(array.to_pylist() for array in arrays))
