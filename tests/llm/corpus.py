"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = "ba co dre el fi gu han ist jo ka lé mo nü or pa qui ro sta th un".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row spans score hash hits fingerprint copy terms entity length start ids draw label host "
    "template page payload own first sha1 id cell distance group offset replacements a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two WORDS",
    "ÉCOLE İstanbul ΟΔΟΣ Straße ǅ",
    "é a b c d e\x1cf g\x85h \0",
    "😀 𝒳 均码 ไทย 🇩🇪",
    "it's IT'S 'll'd 12,345.6 !!! <|endoftext|> x<|startoftext|>y <|ENDOFTEXT|>",
]


def prose(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    parts = []
    for _ in range(num_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 1, 2, 3])))
        is_sentence_start = not parts or parts[-1][-2] == "."
        separator = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0]
        parts.append((word.capitalize() if is_sentence_start else word) + separator)
    return "".join(parts).strip()


def make_edge_case_rows(texts: Iterable[str | None] = ()) -> list[tuple]:
    """Enumerate the given and edge-case texts, then add a duplicate row, duplicate id and null ids."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, "Another text under a used id"),
        (None, rows[0][1]),
        (None, None),
    ]


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a three-partition DataFrame with extra columns that collide with internal names."""
    column_names = [column.split()[0] for column in schema.split(", ")]
    columns = list(zip(*rows)) or [[]] * len(column_names)
    df = spark.createDataFrame(pa.table(dict(zip(column_names, columns))), schema)
    extra_columns = (
        lit("extra").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in column_names
    )
    return df.select("*", *extra_columns).repartition(3)


def make_docs_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` tuples."""
    return make_df(spark, rows, "doc_id long, text string")


def make_pages_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a pages DataFrame from ``(page_id, url, html)`` tuples."""
    return make_df(spark, rows, "page_id long, url string, html string")


def ascii_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Lowercase only the ASCII letters in ``text`` and return all matches of ``pattern``."""
    return re.findall(pattern, (text or "").encode().lower().decode())


def counted(rows: Iterable[Iterable]) -> Counter:
    """Convert rows to tuples and count the occurrences of each."""
    return Counter(map(tuple, rows))
