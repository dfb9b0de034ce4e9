"""Finding e-mail addresses, IP addresses, card numbers and phone numbers with built-in functions.

The patterns use possessive quantifiers and start only where a run of their characters starts. That
changes no match, but keeps the time linear and the stack flat on texts that are one long run.
"""

from collections.abc import Callable
from operator import add
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    forall,
    length,
    lit,
    lower,
    regexp_replace,
    reverse,
    split,
    struct,
    transform,
    when,
)

from varve.llm.columns import bind, matches, prefix_scan


class IdentifierType(NamedTuple):
    """One kind of identifier: a cheap sign of it, its pattern, its check, and its plain form."""

    name: str
    sign: Callable[[Column], Column]
    pattern: str
    is_valid: Callable[[Column], Column]
    canonical: Callable[[Column], Column]


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _has_valid_octets(match: Column) -> Column:
    parts = split(match, r"\.")
    return forall(parts, lambda part: coalesce(part.try_cast("int") <= 255, lit(False)))


def _is_valid_card_number(match: Column) -> Column:
    def luhn_value(digit: Column, place: Column) -> Column:
        weighted = digit.cast("int") * (1 + place % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    values = transform(reverse(matches(match, "[0-9]")), luhn_value)
    checksum = aggregate(values, lit(0), lambda total, value: total + value)
    return length(_extract_digits(match)).between(12, 19) & (checksum % 10 == 0)


IDENTIFIER_TYPES = (
    IdentifierType(
        "email",
        lambda text: text.contains("@"),
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: lit(True),
        lower,
    ),
    IdentifierType(
        "ip",
        lambda text: text.rlike(r"\.[0-9]"),
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _has_valid_octets,
        lambda match: match,
    ),
    IdentifierType(
        "card",
        lambda text: text.rlike("[0-9]"),
        r"[0-9](?:[ -]?[0-9])++",
        _is_valid_card_number,
        _extract_digits,
    ),
    IdentifierType(
        "phone",
        lambda text: text.contains("+"),
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: length(_extract_digits(match)).between(9, 15),
        _extract_digits,
    ),
)


def find_matches_with_offsets(text: Column, pattern: str) -> Column:
    """Each ``match`` with its ``start`` and ``end`` in code points."""

    def locate(cut: Column) -> Column:
        def located(end: Column, i: Column) -> Column:
            return struct(
                cut.found[i].alias("match"),
                (end - length(cut.found[i])).alias("start"),
                end.alias("end"),
            )

        steps = transform(
            cut.found, lambda match, i: length(cut.gaps[i]) + length(match)
        )
        return transform(prefix_scan(steps, add), located)

    found = matches(text, pattern)
    gaps = split(text, pattern)
    return bind(struct(found.alias("found"), gaps.alias("gaps")), locate)


def find_identifiers(
    text: Column, describe: Callable[[IdentifierType, Column], Column]
) -> Column:
    """An array with a description of each valid located match, kind by kind.

    Each kind is searched by itself, so matches of different kinds may overlap. A match that fails
    its check is dropped, and no shorter one is tried in its place.
    """

    def of_kind(kind: IdentifierType) -> Column:
        valid = F.filter(
            find_matches_with_offsets(text, kind.pattern),
            lambda one: kind.is_valid(one.match),
        )
        described = transform(valid, lambda one: describe(kind, one))
        return when(kind.sign(text), described).otherwise(array())

    return concat(*map(of_kind, IDENTIFIER_TYPES))
