"""Removing personal identifiers, and the terms that would give them away.

This is information-theoretic sanitisation (Sánchez and Batet, 2016). Each identifier in the corpus
is a protected entity c with information content ``IC = -log p(c)``. A term t of the same document
discloses ``PMI = log p(c, t) / (p(c) p(t))`` of that, with all probabilities counted as shares of
all documents. A term with ``PMI >= IC / strictness`` is generalised to its first letters, or
removed if those disclose too much as well. Only built-in functions are used.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    first,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    lower,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from varve.llm.columns import (
    bind,
    document_key,
    integers,
    to_keyed_rows,
    matches,
    prefix_scan,
    sorted_contains,
    text_or_empty,
)
from varve.llm.identifiers import (
    IDENTIFIER_TYPES,
    IdentifierType,
    find_identifiers,
    find_matches_with_offsets,
)
from varve.sources.scratch import materialize, pin_lookup, workspace

_TERM_PATTERN = r"[\p{L}\p{M}]+"
_STEM_LETTERS = 2
_REDACTION_MARKER = "[REMOVED]"


@dataclass(frozen=True)
class DisclosurePolicy:
    """When a term counts as revealing an identifier.

    With ``strictness`` 1 only terms that occur nowhere else are revealing; greater values also
    catch terms that merely make the identifier likely. Their distance from it does not matter.

    Where the two share fewer than ``min_documents`` documents, the estimate is smoothed: each one
    that is lacking counts as a document with the term alone. So a single meeting is evidence only
    in a corpus large enough to show that both are rare, by default from about 2,048 documents on.
    """

    strictness: float = 1.1
    min_documents: int = 2


def find_personal_data(
    docs: DataFrame, disclosure: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """``doc_id`` and the ``spans`` of each row, ordered by start and then by kind.

    A span has a ``kind`` (email, ip, card, phone or term), a ``start`` and an exclusive ``end`` in
    code points, and its ``replacement``. A revealing term is marked wherever it occurs in a
    document that holds its identifier, so documents without identifiers, and null texts,
    have no spans. Repeated rows count as further documents, and ids may be null.
    """
    return _with_spans(docs, disclosure).select("key.doc_id", "spans")


def sanitise(
    docs: DataFrame, disclosure: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """All rows and columns, with the spans of :func:`find_personal_data` replaced in ``text``.

    Spans that overlap all go, under the replacement of the first. A null text stays null.
    """
    text = col("row.text").cast("string")
    spans = col("spans")
    clean = bind(
        spans,
        lambda own: when(F.size(own) > 0, _replace_spans(text, own)).otherwise(text),
    )
    rewritten = col("row").withField("text", clean).alias("row")
    return _with_spans(docs, disclosure).select(rewritten).select("row.*")


def _with_spans(docs: DataFrame, disclosure: DisclosurePolicy) -> DataFrame:
    text = text_or_empty("row.text")
    risky = col("risky")

    def span(found: Column, rank: int, kind: str, replacement: Column) -> Column:
        return struct(
            found.start.alias("start"),
            lit(rank).alias("kind_rank"),
            lit(kind).alias("kind"),
            found.end.alias("end"),
            replacement.alias("replacement"),
        )

    def identifier_span(kind: IdentifierType, found: Column) -> Column:
        return span(
            found,
            IDENTIFIER_TYPES.index(kind),
            kind.name,
            lit(f"[{kind.name.upper()}]"),
        )

    def term_span(found: Column) -> Column:
        return span(
            found,
            len(IDENTIFIER_TYPES),
            "term",
            _term_replacement(lower(found.match), risky),
        )

    terms = transform(find_matches_with_offsets(text, _TERM_PATTERN), term_span)
    revealing = F.filter(terms, lambda term: term.replacement.isNotNull())
    spans = concat(
        find_identifiers(text, identifier_span),
        when(risky.isNotNull(), revealing).otherwise(array()),
    )
    rows = to_keyed_rows(docs).join(
        _find_revealing_terms(docs, disclosure), "key", "left"
    )
    return rows.select("key", "row", sort_array(spans).alias("spans"))


def _find_revealing_terms(docs: DataFrame, disclosure: DisclosurePolicy) -> DataFrame:
    """For the ``key`` of each document that has any, its ``risky`` terms and stems in order.

    Every term of a document is judged against every entity in it, but few pairs are formed. A term
    is left out if it would be harmless even when it shared all the documents that it could. And an
    entity's longest document, which may be a directory of thousands, is only asked for the terms of
    the entity's other documents: with its remaining terms the entity shares just that one.
    """
    total = docs.count()

    def reveals(with_both: Column) -> Column:
        content = -log(col("with_entity") / total)
        lacking = greatest(disclosure.min_documents - with_both, lit(0))
        disclosed = log(with_both / (col("with_term") + lacking)) + content
        return disclosed >= content / disclosure.strictness

    with workspace(docs.sparkSession, "sanitisation") as scratch:
        holders = materialize(_docs_with_identifiers(docs), scratch)
        entities = pin_lookup(_aggregate_entities(holders), scratch)
        terms = docs.select(
            explode(_with_stems(matches(text_or_empty(), _TERM_PATTERN))).alias("term")
        )
        terms = terms.groupBy("term").agg(count("*").alias("with_term"))
        held = holders.select("key", "copies", explode("terms").alias("term"))
        held = materialize(held.join(materialize(terms, scratch), "term"), scratch)

        mentions = holders.select("key", explode("entities").alias("entity"))
        mentions = mentions.join(entities, "entity").filter(
            col("key") != col("longest")
        )
        candidates = held.join(pin_lookup(mentions, scratch), "key")
        candidates = candidates.filter(reveals(least("with_entity", "with_term")))
        pairs = candidates.groupBy(
            "entity", "term", "with_entity", "with_term", col("longest").alias("key")
        ).agg(F.sum("copies").alias("in_others"))
        pairs = pairs.join(held.drop("with_term"), ["key", "term"], "left")
        risky = pairs.filter(reveals(col("in_others") + zeroifnull("copies")))
        risky = pin_lookup(risky.select("entity", "term", "key", "copies"), scratch)

        rarest = entities.groupBy(col("longest").alias("key"))
        rarest = pin_lookup(
            rarest.agg(F.min("with_entity").alias("with_entity")), scratch
        )
        found = (
            candidates.join(
                risky.select("entity", "term"), ["entity", "term"], "left_semi"
            ),
            risky.filter(col("copies").isNotNull()),
            held.join(rarest, "key").filter(reveals(col("copies"))),
        )
        own = reduce(DataFrame.union, (part.select("key", "term") for part in found))
        in_order = sort_array(collect_set("term")).alias("risky")
        return pin_lookup(own.groupBy("key").agg(in_order))


def _docs_with_identifiers(docs: DataFrame) -> DataFrame:
    """Per document with identifiers: its ``entities``, ``terms`` and stems, and ``copies``."""

    def entity(kind: IdentifierType, found: Column) -> Column:
        return concat(lit(f"{kind.name}:"), kind.canonical(found.match))

    found = docs.select(
        document_key().alias("key"),
        array_distinct(find_identifiers(text_or_empty(), entity)).alias("entities"),
        _with_stems(matches(text_or_empty(), _TERM_PATTERN)).alias("terms"),
    )
    same = (first(name).alias(name) for name in ("entities", "terms"))
    found = found.filter(F.size("entities") > 0)
    return found.groupBy("key").agg(count("*").alias("copies"), *same)


def _aggregate_entities(holders: DataFrame) -> DataFrame:
    """Each ``entity`` with its number of documents and the key of the ``longest``.

    Entities that occur in just the same documents are revealed by the same terms, so one of them
    stands for all.
    """
    size = F.size("terms").alias("size")
    entity = explode("entities").alias("entity")
    mentions = holders.select("key", "copies", size, "entities").select("*", entity)
    entities = mentions.groupBy("entity").agg(
        F.sum("copies").alias("with_entity"),
        F.max(struct("size", "key"))["key"].alias("longest"),
        F.sum(xxhash64("key").cast("decimal(28, 0)")).alias("signature"),
    )
    alike = entities.groupBy("with_entity", "longest", "signature")
    return alike.agg(F.min("entity").alias("entity")).drop("signature")


def _stem(term: Column) -> Column:
    return concat(substring(term, 1, _STEM_LETTERS), lit("*"))


def _with_stems(words: Column) -> Column:
    """The distinct terms among some words, and their generalisations."""
    terms = array_distinct(transform(words, lambda word: lower(word)))
    return bind(terms, lambda own: concat(own, array_distinct(transform(own, _stem))))


def _term_replacement(term: Column, risky: Column) -> Column:
    """Null for a harmless term; else its stem, or a mark where the stem would not hide it."""
    is_exposed = (length(term) <= _STEM_LETTERS) | sorted_contains(risky, _stem(term))
    return when(
        sorted_contains(risky, term),
        when(is_exposed, _REDACTION_MARKER).otherwise(_stem(term)),
    )


def _replace_spans(text: Column, spans: Column) -> Column:
    """The text with sorted spans replaced. It is indexed as an array, since a substring scans."""

    def rewrite(known: Column) -> Column:
        def kept_before(i: Column, end: Column) -> Column:
            start = coalesce(get(known.reach, i - 1), lit(0))
            return array_join(
                transform(integers(start, end), lambda at: known.letters[at]), ""
            )

        def piece(span: Column, i: Column) -> Column:
            is_covered = span.start < get(known.reach, i - 1)
            return when(is_covered, "").otherwise(
                concat(kept_before(i, span.start), span.replacement)
            )

        tail = kept_before(F.size(spans), F.size(known.letters))
        return concat(array_join(transform(spans, piece), ""), tail)

    letters = split(text, "")
    reach = prefix_scan(spans.end, greatest)
    return bind(struct(letters.alias("letters"), reach.alias("reach")), rewrite)
