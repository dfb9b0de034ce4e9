"""Finding benchmark text in training documents by winnowing (Schleimer et al., 2003).

Of every run of ``window`` words only the smallest hash of a k-gram inside it is kept. A run that a
document shares with a benchmark item has the same smallest hash on both sides, so joining these
fingerprints misses none. Each hit is then extended to the runs around it, which are compared word
for word. Only built-in functions are used.

The corpus is searched in one pass. Its fingerprints first meet a Bloom filter of fixed size, so
even with a benchmark that is too large to broadcast, only words near likely hits are shuffled.

Words are runs of digits, of letters with A to Z in lower case, and of anything beyond ASCII.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    get,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from varve.functions import bloom
from varve.llm.columns import (
    ascii_lower,
    bind,
    document_key,
    integers,
    to_keyed_rows,
    matches,
    prefix_scan,
    text_or_empty,
)
from varve.operators.frames import collect_distinct_values
from varve.sources.scratch import materialize, pin_lookup, workspace

WINDOW = 10

_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
_GRAM_WORDS = 5
# Texts are searched in overlapping blocks, so that a hit carries few words however long its text.
_BLOCK_WORDS = 256
# A fingerprint is a k-gram's hash with its position in the block as the low bits.
_POSITION_BITS = 16
_LONGEST_WINDOW = 2**_POSITION_BITS - _BLOCK_WORDS
# The filter has at most 2**20 rows of two numbers. It passes about one in a hundred other
# fingerprints for a benchmark of 20 million words.
_FILTER_SCALE, _FILTER_BITS = 20, 4


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """What each document shares with a benchmark of ``item_id`` and ``text``.

    A document's word is hit if it lies in an occurrence of ``window`` consecutive words of an item,
    or of all words of a shorter item. Gives per row ``doc_id``, ``n_words``, ``n_hit``, the hit
    ``spans`` as word positions with exclusive ends, and the ``item_ids`` as sorted strings.

    Null texts have no words on either side. An item that is repeated counts once, and one without
    an id causes hits but is not listed. Each row is judged by its own text, whatever its id.
    """
    n_words = regexp_count(text_or_empty(), lit(_WORD)).cast("long")
    sizes = docs.select(document_key().alias("key"), n_words.alias("n_words"))
    spans = coalesce("spans", array())
    n_hit = aggregate(
        spans, lit(0).cast("long"), lambda n, span: n + span.end - span.start
    )
    return sizes.join(_find_overlaps(docs, benchmark, window), "key", "left").select(
        "key.doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        spans.alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """The rows, with all their columns, in which :func:`contamination_report` finds no hit."""
    overlaps = _find_overlaps(docs, benchmark, window)
    return to_keyed_rows(docs).join(overlaps, "key", "left_anti").select("row.*")


def winnow(words: Column, length: int) -> Column:
    """The fingerprints that guarantee a hit for every shared run of ``length`` words."""
    gram_words = min(_GRAM_WORDS, length)
    grams_per_run = length - gram_words + 1

    def gram_at(start: Column) -> Column:
        gram_hash = xxhash64(*(words[start + i] for i in range(gram_words)))
        return shiftleft(gram_hash, _POSITION_BITS).bitwiseOR(start)

    def minima(grams: Column) -> Column:
        def smallest_from(start: Column) -> Column:
            return least(*(grams[start + i] for i in range(grams_per_run)))

        return transform(integers(0, size(grams) - grams_per_run + 1), smallest_from)

    grams = transform(integers(0, size(words) - gram_words + 1), gram_at)
    return grams if grams_per_run == 1 else array_distinct(bind(grams, minima))


def _find_overlaps(docs: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """``key``, ``spans`` and ``item_ids`` of the documents with a hit."""
    if not 0 < window <= _LONGEST_WINDOW:
        raise ValueError(f"the window must hold from 1 to {_LONGEST_WINDOW} words")
    with workspace(docs.sparkSession, "decontamination") as scratch:
        item_runs = materialize(_benchmark_ngrams(benchmark, window), scratch)
        lengths = collect_distinct_values(item_runs, "length") or [window]
        tested = _explode_fingerprints(
            item_runs.withColumn("words", split("text", " ")), lengths
        )
        tested = materialize(
            tested.filter("run_length = length").select("hash").distinct(), scratch
        )

        likely = _apply_bloom_filter(
            _explode_fingerprints(_split_into_blocks(docs, window), lengths), tested
        )
        # A semi join would be pushed below the filter.
        candidates = _ngrams_near_hits(likely.join(pin_lookup(tested, scratch), "hash"))
        shared = candidates.join(pin_lookup(item_runs, scratch), "text")
        found = shared.groupBy("key").agg(
            sort_array(collect_set(struct("start", "end"))).alias("spans"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        return pin_lookup(found.withColumn("spans", bind(col("spans"), _merged)))


def _tokenize() -> Column:
    return matches(ascii_lower(text_or_empty()), _WORD)


def _slice_words(words: Column, start: Column, end: Column) -> Column:
    """Like ``slice``, which inside a lambda would copy the whole array on every call."""
    return transform(integers(start, end), lambda i: words[i])


def _join_words(words: Column, start: Column, end: Column) -> Column:
    return array_join(_slice_words(words, start, end), " ")


def _split_into_blocks(docs: DataFrame, window: int) -> DataFrame:
    """``key``, ``offset`` and ``words`` of blocks such that each window lies wholly in one."""

    def blocks_of(words: Column) -> Column:
        def block(offset: Column) -> Column:
            end = least(offset + (_BLOCK_WORDS + window - 1), size(words))
            return struct(
                offset.alias("offset"), _slice_words(words, offset, end).alias("words")
            )

        return transform(sequence(lit(0), size(words), lit(_BLOCK_WORDS)), block)

    return docs.select(
        document_key().alias("key"), inline(bind(_tokenize(), blocks_of))
    )


def _benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    """Each item's distinct runs of words, as ``item_id``, ``length`` and ``text``."""

    def runs_of(words: Column) -> Column:
        length = least(size(words), lit(window))
        return transform(
            integers(0, size(words) - length + 1),
            lambda i: struct(
                length.alias("length"), _join_words(words, i, i + length).alias("text")
            ),
        )

    item_id = col("item_id").cast("string").alias("item_id")
    runs = benchmark.select(item_id, inline(bind(_tokenize(), runs_of)))
    return runs.filter("length > 0").distinct()


def _explode_fingerprints(rows: DataFrame, lengths: list[int]) -> DataFrame:
    """A row for each fingerprint of the ``words``, with its ``run_length``, ``hash`` and ``at``."""
    prints = array(*(winnow(col("words"), length) for length in lengths))
    per_length = explode(map_from_arrays(lit(lengths), prints)).alias(
        "run_length", "prints"
    )
    # A plain explode would make the optimizer add a filter that computes the array a second time.
    single = rows.select("*", per_length).withColumn("print", explode_outer("prints"))
    return single.select(
        *rows.columns,
        "run_length",
        xxhash64(shiftright("print", _POSITION_BITS), "run_length").alias("hash"),
        col("print").bitwiseAND(2**_POSITION_BITS - 1).cast("int").alias("at"),
    )


def _apply_bloom_filter(prints: DataFrame, tested: DataFrame) -> DataFrame:
    """The fingerprints that pass a Bloom filter of the tested ones, with just the words nearby."""
    word_no = bloom.word_no("hash", _FILTER_SCALE).alias("word_no")
    bits = bloom.key_bitmask("hash", _FILTER_BITS)
    bitmap = tested.groupBy(word_no).agg(bit_or(bits).alias("bits"))
    passed = prints.select("*", word_no).join(broadcast(bitmap), "word_no")
    slack = greatest(col("run_length") - _GRAM_WORDS, lit(0))
    first = greatest(col("at") - slack, lit(0))
    return passed.filter(bloom.might_contain("bits", bits)).select(
        "key",
        "hash",
        "run_length",
        (col("offset") + first).alias("offset"),
        F.slice("words", first + 1, col("at") - first + col("run_length")).alias(
            "words"
        ),
    )


def _ngrams_near_hits(hits: DataFrame) -> DataFrame:
    """Every run among the words near a hit, as ``key``, ``start``, ``end`` and ``text``."""
    words = col("words")
    offset = col("offset")
    length = col("run_length")

    def run(i: Column) -> Column:
        text = _join_words(words, i, i + length).alias("text")
        return struct(
            (offset + i).alias("start"), (offset + i + length).alias("end"), text
        )

    return hits.select(
        "key", inline(transform(integers(0, size(words) - length + 1), run))
    )


def _merged(spans: Column) -> Column:
    """Sorted spans with those that overlap or touch made into one."""

    def merge(reach: Column) -> Column:
        def is_break(i: Column) -> Column:
            return coalesce(get(spans, i).start > get(reach, i - 1), lit(True))

        return zip_with(
            F.filter(spans.start, lambda _, i: is_break(i)),
            F.filter(reach, lambda _, i: is_break(i + 1)),
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    return bind(prefix_scan(spans.end, greatest), merge)
