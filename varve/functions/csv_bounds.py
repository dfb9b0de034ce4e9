"""Find record boundaries in a large CSV file without scanning it sequentially.

Uses exactly the same dialect as :mod:`varve.functions.csv_text`. Only odd-length runs of quotes
affect the parser state: inside a quoted field, such a run closes the field; outside, it opens one
if it appears at the start of a field. An unclosed quote is a literal character, so the last
odd-length run in a file never opens a quoted field.

Each chunk of lines is scanned for every possible initial state, then one pass over the results
resolves the actual states. This is the two-pass method of Ge et al., "Speculative
Distributed CSV Data Parsing for Big Data Analytics", SIGMOD 2019.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np

_QUOTE, _COMMA, _LINE_FEED, _RETURN = b'",\n\r'


class ChunkScan(NamedTuple):
    """A chunk's count of record starts, first record offset and final quote state."""

    starts: int
    first_start: int
    ends_quoted: bool


class Chunk(NamedTuple):
    """Scan results for a line-aligned chunk. ``readings[2 * quoted + is_last]`` is indexed by
    whether it starts in a quoted field and whether it has the file's last odd-length quote run.
    """

    offset: int
    has_odd_run: bool
    readings: Sequence[ChunkScan]


class FileSplit(NamedTuple):
    """A record-aligned byte range of a file, with the index of its first record."""

    first_record_no: int
    start: int
    end: int


def scan_chunk(lines: bytes, offset: int) -> Chunk:
    """Scan a line-aligned chunk for every combination of ``quoted`` and ``is_last``."""
    quote_index = _QuoteIndex(lines)
    results = (
        quote_index.record_starts(*state) for state in product((False, True), repeat=2)
    )
    scans = [
        ChunkScan(len(starts), offset + int(starts[:1].sum()), quoted)
        for starts, quoted in results
    ]
    return Chunk(offset, len(quote_index.odd_runs) > 0, scans)


def compute_splits(chunks: Sequence[Chunk], size: int) -> Iterator[FileSplit]:
    """Split a file at each chunk's first record, keeping at least one record with the header."""
    last_run_chunk = max(
        (i for i, c in enumerate(chunks) if c.has_odd_run), default=None
    )
    boundaries = [(0, 0)]
    lines_seen = 0
    quoted = False
    for i, chunk in enumerate(chunks):
        num_starts, first_start, quoted = chunk.readings[
            2 * quoted + (i == last_run_chunk)
        ]
        if num_starts and lines_seen > 1:
            boundaries.append((lines_seen - 1, first_start))
        lines_seen += num_starts
    for (first_record_no, start), (_, end) in pairwise([*boundaries, (None, size)]):
        yield FileSplit(first_record_no, start, end)


def header_size(prefix: bytes, is_whole_file: bool) -> int | None:
    """Return the number of bytes before the first data record, or None if more input is needed."""
    starts, _ = _QuoteIndex(prefix).record_starts(quoted=False, is_last=is_whole_file)
    if len(starts) > 1:
        return int(starts[1])
    return len(prefix) if is_whole_file else None


class _QuoteIndex:
    """Offsets of the non-empty lines and odd-length quote runs in a chunk."""

    def __init__(self, lines: bytes):
        # Prepend a line feed so each byte's index equals the original offset of the next byte.
        buffer = np.frombuffer(b"".join([b"\n", lines, b"\0"]), np.uint8)
        starts = np.flatnonzero(buffer[:-2] == _LINE_FEED)
        first = buffer[starts + 1]
        second = buffer[starts + 2]
        self.lines = starts[
            (first != _LINE_FEED) & ((first != _RETURN) | (second != _LINE_FEED))
        ]
        run_starts, run_ends = (
            np.flatnonzero(np.diff(buffer == _QUOTE)).reshape(-1, 2).T
        )
        self.odd_runs = run_starts[(run_ends - run_starts) % 2 == 1]
        preceding_bytes = buffer[self.odd_runs]
        self._begins_field = (preceding_bytes == _COMMA) | (
            preceding_bytes == _LINE_FEED
        )
        self._runs_before = np.searchsorted(self.odd_runs, self.lines)

    def record_starts(self, quoted: bool, is_last: bool) -> tuple[np.ndarray, bool]:
        """Return offsets of lines starting outside quotes, and whether the chunk ends in quotes."""
        toggles = np.append(quoted, self._begins_field)
        toggles[-1] &= not is_last
        # A non-toggling run resets the state to unquoted, so count toggles since the last reset.
        toggle_counts = np.cumsum(toggles)
        is_quoted = (
            toggle_counts - np.maximum.accumulate(toggle_counts * ~toggles)
        ) % 2 == 1
        return self.lines[~is_quoted[self._runs_before]], bool(is_quoted[-1])
