"""Executor-side access to staged files: listing and exact byte-range reads.

Spark's file sources are unsuitable here. They list in a single process, skip empty files and names
that start with a dot or an underscore, and cannot take their input paths from a DataFrame.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSelector

from varve.functions.csv_bounds import Chunk, header_size, scan_chunk
from varve.sources.task_files import resolve, get_file_version

_FIRST_READ_BYTES = 1024
_TEMP_FILE_PATTERN = re.compile(r"\.varve-draft-[0-9a-f]{32}")

ListedFile = tuple[str, int, int]
"""A file's lineage path, size in bytes and modification time in milliseconds."""


class StagedFilesChangedError(RuntimeError):
    """A file was modified or deleted after listing. Do not mark it as ingested; rerun the job."""


class StagedFiles:
    """Per-task access to a staging zone. Files are addressed by their lineage paths."""

    def __init__(self, root: str, recorded_as: str):
        self._store, self._root = resolve(root)
        self._recorded_as = recorded_as

    def listed(self, directory: str, recursive: bool) -> Iterator[ListedFile]:
        """List the files in a zone directory, excluding temporary files from :meth:`write`."""
        path = f"{self._root}/{directory}".rstrip("/")
        for file in self._store.get_file_info(FileSelector(path, True, recursive)):
            if file.is_file and not _TEMP_FILE_PATTERN.fullmatch(file.base_name):
                yield self._recorded_as + file.path.removeprefix(
                    self._root
                ), *get_file_version(file)

    def header(self, file_path: str, size: int) -> bytes | None:
        """Read the bytes before the first record; return None if the file is missing or resized."""
        with suppress(FileNotFoundError), self._open(file_path) as source:
            read_size = _FIRST_READ_BYTES
            while source.size() == size:
                buffer = source.read_at(min(read_size, size), 0)
                if (end := header_size(buffer, read_size >= size)) is not None:
                    return buffer[:end]
                read_size *= 8
        return None

    def chunk(self, file: ListedFile, start: int, end: int) -> Chunk:
        """Scan the lines that start within a byte range and return their chunk summary."""
        with self._unchanged(file) as source:
            start, end = _find_line_start(source, start), _find_line_start(source, end)
            return scan_chunk(source.read_at(end - start, start), start)

    def read(self, file: ListedFile, start: int, end: int) -> bytes:
        """Read a byte range from a file."""
        with self._unchanged(file) as source:
            return source.read_at(end - start, start)

    def write(self, parts: Iterable[tuple[str, bytes]]) -> None:
        """Write each file atomically from its consecutive parts. Safe under task retries."""
        for file_path, file_parts in groupby(parts, itemgetter(0)):
            directory, _, name = self._path(file_path).rpartition("/")
            temp_path = f"{directory}/.varve-draft-{uuid.uuid4().hex}"
            self._store.create_dir(directory)
            with self._store.open_output_stream(temp_path, compression=None) as sink:
                sink.writelines(content for _, content in file_parts)
            self._store.move(temp_path, f"{directory}/{name}")

    def move(self, file: ListedFile, target_root: str) -> str | None:
        """Move a file to the same relative path under another root on the same file system.

        Never overwrites: on a name collision, the file's size and modification time are appended.
        Returns the suffix used, even if an earlier attempt made the move, or None if the file has
        changed and is left in place.
        """
        file_path, *version = file
        target = resolve(target_root)[1] + file_path.removeprefix(self._recorded_as)
        suffixes = ["", ".{}-{}".format(*version)]
        paths = chain([self._path(file_path)], (target + suffix for suffix in suffixes))
        source, *targets = self._store.get_file_info(list(paths))
        used_suffixes = [
            suffix for suffix, info in zip(suffixes, targets) if info.is_file
        ]
        if not source.is_file:
            return used_suffixes[-1] if used_suffixes else None
        if get_file_version(source) != tuple(version) or used_suffixes == suffixes:
            return None
        suffix = next(suffix for suffix in suffixes if suffix not in used_suffixes)
        self._store.create_dir(target.rpartition("/")[0])
        self._store.move(source.path, target + suffix)
        return suffix

    @contextmanager
    def _unchanged(self, file: ListedFile) -> Iterator[pa.NativeFile]:
        file_path, *version = file
        try:
            with self._open(file_path) as source:
                yield source
        finally:
            if get_file_version(
                self._store.get_file_info(self._path(file_path))
            ) != tuple(version):
                raise StagedFilesChangedError(
                    f"{file_path} changed since it was listed"
                )

    def _open(self, file_path: str) -> pa.NativeFile:
        return self._store.open_input_file(self._path(file_path))

    def _path(self, file_path: str) -> str:
        relative_path = file_path.removeprefix(f"{self._recorded_as}/")
        if relative_path == file_path or ".." in relative_path.split("/"):
            raise ValueError(f"not a path inside the staging zone: {file_path}")
        return f"{self._root}/{relative_path}"


def _find_line_start(source: pa.NativeFile, offset: int) -> int:
    """Return the first line start at or after ``offset``, or the file size if there is none."""
    read_size = _FIRST_READ_BYTES
    while 0 < offset < source.size():
        if (newline_index := source.read_at(read_size, offset - 1).find(b"\n")) >= 0:
            return offset + newline_index
        offset = offset + read_size
        read_size = read_size * 2
    return min(offset, source.size())
