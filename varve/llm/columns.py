"""Column expressions that the corpus operators share. All are built-in functions."""

from collections.abc import Callable, Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    from_json,
    get,
    length,
    lit,
    log2,
    lower,
    octet_length,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)


def text_or_empty(name: str = "text") -> Column:
    """A text column in which null is the empty text."""
    return coalesce(col(name).cast("string"), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Just ``doc_id`` and a ``text`` that is never null."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def document_key() -> Column:
    """What tells documents apart in a join, even where their ids are null or repeated."""
    doc_id = col("doc_id").cast("long")
    return struct(
        doc_id.isNull().alias("lacks_id"),
        doc_id.alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Each document's ``key``, and all its columns as one ``row``, where no name can clash."""
    return docs.select(document_key().alias("key"), struct("*").alias("row"))


def ascii_lower(text: Column) -> Column:
    """The text with A to Z, and no other letters, in lower case."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def matches(text: Column, pattern: str) -> Column:
    """The leftmost matches of a pattern that do not overlap."""
    return regexp_extract_all(text, lit(pattern), 0)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once however often the body's lambdas use it."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def integers(start: Column | int, stop: Column) -> Column:
    """The integers from ``start`` up to but excluding ``stop``; none if there are none."""
    start = lit(start)
    return when(stop > start, sequence(start, stop - 1)).otherwise(
        F.array().cast("array<int>")
    )


def lookup_constant(table: Iterable[int], index: Column) -> Column:
    """An entry of a constant table of integers, which is sent as one literal however long it is."""
    return from_json(lit(str(list(map(int, table)))), "array<long>")[index.cast("int")]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The running sums or maxima of an array of integers that are not negative.

    Each step combines elements twice as far apart as the last one did. That takes n log n time,
    where appending to a result element by element would take n squared.
    """

    def step(partial: Column, distance: Column) -> Column:
        return transform(
            partial,
            lambda own, i: combine(own, coalesce(get(partial, i - distance), lit(0))),
        )

    return bind(values, lambda array: aggregate(_powers_of_two(array), array, step))


def sorted_contains(values: Column, wanted: Column) -> Column:
    """Whether a sorted array holds a value, by bisection."""

    def step(place: Column, distance: Column) -> Column:
        return when(
            get(values, place + distance) <= wanted, place + distance
        ).otherwise(place)

    last_not_above = aggregate(reverse(_powers_of_two(values)), lit(0), step)
    return get(values, last_not_above).eqNullSafe(wanted)


def _powers_of_two(array: Column) -> Column:
    """1, 2, 4 and so on, up to the size of an array."""
    steps = ceil(log2(size(array) + 1)).cast("int")
    return transform(integers(0, steps), lambda power: F.pow(2, power).cast("int"))
