"""PyArrow file system helpers for listing, reading and writing files directly in Python tasks."""

from urllib.parse import quote

from pyarrow import fs


def is_mounted(uri: str) -> bool:
    """Return whether a qualified path is on a locally mounted file system."""
    return uri.startswith("file:")


def resolve(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-qualified URI to a PyArrow file system and path."""
    scheme, _, path = uri.partition(":")
    if is_mounted(uri):
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    scheme = "s3" if scheme in ("s3a", "s3n") else scheme
    return fs.FileSystem.from_uri(f"{scheme}:{quote(path, '/:@')}")


def get_file_version(file_info: fs.FileInfo) -> tuple[int, int] | None:
    """Return the size and modification time in milliseconds, or None if the path is not a file."""
    return (
        (file_info.size, file_info.mtime_ns // 1_000_000) if file_info.is_file else None
    )
