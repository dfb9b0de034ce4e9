"""Write pages to indexed WARC files and read selected records back by byte range.

Every read starts from the index: filter it like any table, and :func:`read_records` fetches
only the matching records, coalescing nearby ranges into a single request.
"""

import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, lit, sha1, struct

from varve.llm.columns import text_or_empty
from varve.llm.warc_records import (
    RESPONSE,
    REVISIT,
    Capture,
    decode_record,
    encode_record,
    payload_digest,
)
from varve.sources.scratch import pin_lookup, workspace
from varve.sources.shipping import map_rows
from varve.sources.storage import Location
from varve.sources.task_files import resolve

_INDEX_SCHEMA = (
    "archive string, offset long, length long, url string, payload_digest string, "
    "page_id long, record_type string"
)
_RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
    "payload_digest string, payload binary"
)
_READ_CHUNK_BYTES = 4 << 20

Span = tuple[int, int]


def write_archives(
    pages: DataFrame,
    archive_dir: Location,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write one record per row to a shared directory, one file per task, and return the index.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest
    ``page_id`` (nulls last) becomes the response record and the others become revisit records.
    Exact duplicates of the response row are also responses. Null html is an empty payload.

    Each task attempt writes a uniquely named file, and Spark commits the index rows of only one
    attempt. A lost executor can leave an orphan file, but the index never references it.
    """
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    root = archive_dir.qualified

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        if (first_row := next(rows, None)) is None:
            return
        archive = f"pages-{uuid.uuid4().hex}.warc.gz"
        fs, path = resolve(f"{root}/{archive}")
        with fs.open_output_stream(path, compression=None, buffer_size=1 << 20) as sink:
            for page_id, url, payload, is_revisit, *original in chain(
                [first_row], rows
            ):
                record_type, refers_to = (
                    (REVISIT, Capture(*original)) if is_revisit else (RESPONSE, None)
                )
                digest = payload_digest(payload)
                record = encode_record(
                    Capture(page_id, url), payload, digest, warc_date, refers_to
                )
                yield archive, sink.tell(), len(
                    record
                ), url, digest, page_id, record_type
                sink.write(record)

    archive_dir.make_folder()
    with workspace(pages.sparkSession, "warc") as scratch_dir:
        captures = _with_original_captures(pages, min_revisit_bytes, scratch_dir)
        index = map_rows(captures, write_partition, _INDEX_SCHEMA)
        index.write.parquet((archive_dir / "index").path)
    return read_index(archive_dir)


def read_index(archive_dir: Location) -> DataFrame:
    """Read the index, which lists each record's archive, byte range, URL, digest, page and type."""
    return archive_dir.spark.read.schema(_INDEX_SCHEMA).parquet(
        (archive_dir / "index").escaped
    )


def read_records(
    archive_dir: Location, index_entries: DataFrame, max_gap: int = 64 << 10
) -> DataFrame:
    """Read, parse and verify the record for each of the given index entries.

    Entries are partitioned by file and by chunks of a few MB, so large files are read in parallel.
    Records at most ``max_gap`` bytes apart are fetched together.
    """
    root = archive_dir.qualified

    def read_partition(entries: Iterator[tuple]) -> Iterator[tuple]:
        for archive, archive_entries in groupby(entries, itemgetter(0)):
            fs, path = resolve(f"{root}/{archive}")
            with fs.open_input_file(path) as source:
                for spans in coalesce_spans(
                    (entry[1:] for entry in archive_entries), max_gap
                ):
                    start = spans[0][0]
                    data = source.read_at(sum(spans[-1]) - start, start)
                    members = (
                        data[offset - start : offset - start + length]
                        for offset, length in spans
                    )
                    yield from map(decode_record, members)

    # Index rows are tiny compared to the data they fetch, so AQE must not coalesce the partitions.
    num_partitions = int(
        index_entries.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    byte_ranges = (
        index_entries.select("archive", "offset", "length")
        .repartition(
            num_partitions, "archive", floor(col("offset") / _READ_CHUNK_BYTES)
        )
        .sortWithinPartitions("archive", "offset")
    )
    return map_rows(byte_ranges, read_partition, _RECORD_SCHEMA)


def resolve_response_records(index: DataFrame, index_entries: DataFrame) -> DataFrame:
    """Resolve index entries, including revisits, to the response entries holding their payloads."""
    digests = index_entries.select("payload_digest").distinct()
    return index.filter(col("record_type") == RESPONSE).join(
        digests, "payload_digest", "semi"
    )


def coalesce_spans(spans: Iterable[Span], max_gap: int) -> Iterator[list[Span]]:
    """Group sorted (offset, length) pairs into reads of a few MB with no gap over ``max_gap``."""
    group: list[Span] = []
    for offset, length in spans:
        if group and (
            offset - sum(group[-1]) > max_gap
            or offset - group[0][0] >= _READ_CHUNK_BYTES
        ):
            yield group
            group = []
        group.append((offset, length))
    if group:
        yield group


def _with_original_captures(
    pages: DataFrame, min_revisit_bytes: int, scratch_dir: Location
) -> DataFrame:
    """Join each page to its payload's first capture. Only digests are grouped, never payloads."""
    page_id = col("page_id").cast("long")
    payload = text_or_empty("html").cast("binary")
    capture = struct(
        page_id.isNull().alias("lacks_id"),
        page_id.alias("page_id"),
        col("url").cast("string").alias("url"),
    )
    captures = pages.select(capture.alias("own"), payload.alias("payload"))
    captures = captures.withColumn("sha1", sha1("payload"))
    duplicate_digests = (
        captures.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(F.min("own").alias("first"), count("*").alias("pages"))
        .filter("pages > 1")
    )
    return captures.join(
        pin_lookup(duplicate_digests, scratch_dir), "sha1", "left"
    ).select(
        "own.page_id",
        "own.url",
        "payload",
        coalesce(col("own") != col("first"), lit(False)).alias("is_revisit"),
        col("first.page_id").alias("original_id"),
        col("first.url").alias("original_url"),
    )
