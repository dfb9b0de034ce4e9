"""Tests for PII detection against reference regexes, and sensitive terms with known frequencies.

All addresses, numbers and names in these tests are synthetic.
"""

import math
import random
import re
from collections import Counter
from itertools import product

import pytest

from tests.builders import collect_row_counts
from tests.llm.corpus import counted, make_docs_df, make_edge_case_rows, prose
from varve.llm.sanitisation import DisclosurePolicy, find_personal_data, sanitise
from varve.sources import scratch

pytestmark = pytest.mark.usefixtures("built_ins_only")

IDENTIFIERS_ONLY = DisclosurePolicy(min_documents=10**9)


def _digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def _is_valid_card_number(text):
    digits = _digits(text)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", _is_valid_card_number),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 9 <= len(_digits(text)) <= 15),
}


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def _collect_spans(spark, rows, policy=IDENTIFIERS_ONLY):
    detections = find_personal_data(make_docs_df(spark, rows), policy).collect()
    return counted(
        (doc_id, *((s.kind, s.start, s.end) for s in spans))
        for doc_id, spans in detections
    )


def test_identifier_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    parts = [
        *(
            "ann@example.com",
            "a@b.c_d@e.f",
            "192.0.2.1",
            "1.2.3.256",
            "000000000001.2.3.4",
        ),
        *(
            "4111 1111 1111 1111",
            "4111-1111-1111-1112",
            "+1 (202) 555-0100",
            "+12345678",
        ),
        *"@.+- 0159aé😀\n",
    ]
    rows = make_edge_case_rows(
        "".join(rng.choices(parts, k=rng.randrange(1, 12))) for _ in range(1_500)
    )
    assert _collect_spans(spark, rows) == counted(
        (i, *find_reference_spans(text)) for i, text in rows
    )


def test_long_runs_and_many_matches_take_linear_time(spark):
    long_runs = ["a" * 500_000 + "@", "1" * 500_000 + ".1", "+" + "1 " * 250_000]
    repeated_ips = "é 192.0.2.1 x " * 20_000
    long_email = "a@" + "b." * 100_000 + "c"
    assert _collect_spans(
        spark, enumerate([repeated_ips, long_email, *long_runs]), DisclosurePolicy()
    ) == counted(
        [
            (0, *find_reference_spans(repeated_ips)),
            (1, ("email", 0, len(long_email))),
            (2,),
            (3,),
            (4,),
        ]
    )


def test_many_sensitive_terms_do_not_take_quadratic_time(spark):
    names = map("".join, product("abcdefghijklm", repeat=4))
    text = "".join(f"{name} {name}@example.com\n" for name in names)
    rows = [(1, text), (2, text), (3, "other")]
    sanitised_df = sanitise(make_docs_df(spark, rows))
    assert collect_row_counts(sanitised_df, "text") == {
        ("[REMOVED] [EMAIL]\n" * 13**4,): 2,
        ("other",): 1,
    }


def test_fully_redacts_overlapping_spans_and_preserves_other_data(spark):
    redactions = {
        "😀 ann@example.com, é 192.0.2.1": "😀 [EMAIL], é [IP]",
        "4111111111111111@example.com!": "[EMAIL]!",
        "+1 192.0.2.1 00 x": "[PHONE] x",
        "4111 1111 1111 111-1.2.3.4 end": "[CARD] end",
    }
    rows = make_edge_case_rows([*redactions, prose(0, 100)])
    docs_df = make_docs_df(spark, rows)
    sanitised_df = sanitise(docs_df, IDENTIFIERS_ONLY)
    assert sanitised_df.columns == docs_df.columns
    assert collect_row_counts(sanitised_df, "doc_id", "text") == counted(
        (i, redactions.get(t, t)) for i, t in rows
    )


def _make_email_corpus():
    """Build a corpus where Quillfeather, Zyx and Ab only co-occur with the email address.

    The common word "quiet" shares a prefix with Quillfeather, making "qu*" a safe generalisation.
    """
    pii_texts = [
        "Write to Quillfeather at ann@example.com about Zyx Ab",
        "ANN@example.com is quillfeather of Zyx Ab in the harbour",
        "The harbour of Quillfeather: ann@example.com "
        + "and so on " * 9
        + "says Quillfeather",
    ]
    filler = "Write to us at once about how the quiet is, and so on: it says signs of life in"
    return [
        *pii_texts,
        *(f"{filler} {'harbour' * (n < 4)} {'x' * n}" for n in range(97)),
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, scratch.BROADCAST_BYTES])
def test_sensitive_terms_are_generalised_or_redacted(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", broadcast_bytes)
    texts = _make_email_corpus()
    sanitised_rows = (
        sanitise(make_docs_df(spark, enumerate(texts))).sort("doc_id").collect()
    )
    assert [row.text for row in sanitised_rows] == [
        "Write to qu* at [EMAIL] about [REMOVED] [REMOVED]",
        "[EMAIL] is qu* of [REMOVED] [REMOVED] in the harbour",
        "The harbour of qu*: [EMAIL] " + "and so on " * 9 + "says qu*",
        *texts[3:],
    ]


@pytest.mark.parametrize(("strictness", "is_revealing"), [(1.45, False), (1.46, True)])
def test_pmi_threshold_is_fraction_of_information_content(
    spark, strictness, is_revealing
):
    # For "harbour", IC / PMI = log(100 / 3) / log(100 * 2 / (3 * 6)) = 1.456.
    spans = _collect_spans(
        spark, enumerate(_make_email_corpus()), DisclosurePolicy(strictness)
    )
    assert any(row[0] == 2 and ("term", 4, 11) in row for row in spans) == is_revealing
    assert all(len(row) == 1 for row in spans if row[0] > 2)


def test_small_corpus_flags_term_in_duplicate_rows_but_not_single_row(spark):
    unique_row = (1, "Ann 192.0.2.1")
    duplicate_row = (2, "Bob 192.0.2.2")
    assert _collect_spans(
        spark,
        [unique_row, duplicate_row, duplicate_row, (3, "other")],
        DisclosurePolicy(),
    ) == {
        (1, ("ip", 4, 13)): 1,
        (2, ("term", 0, 3), ("ip", 4, 13)): 2,
        (3,): 1,
    }


def test_large_corpus_flags_name_with_single_occurrence(spark):
    texts = [
        "Write to Quillfeather, ann@example.com",
        *["Write to a quiet place"] * 3_000,
    ]
    assert collect_row_counts(
        sanitise(make_docs_df(spark, enumerate(texts))), "text"
    ) == {
        ("Write to qu*, [EMAIL]",): 1,
        ("Write to a quiet place",): 3_000,
    }


def test_redacts_name_at_any_distance_from_identifier(spark):
    filler = "and so on " * 9
    pii_texts = [
        f"Zyx {filler}ann@example.com",
        f"Zyx {filler}{filler}ann@example.com",
        f"{filler}Zyx ann@example.com",
        "4111 1111 1111 1111 exp 12/27 Wob",
        "so 4111 1111 1111 1111 exp 12/27 Wob",
    ]
    sanitised_df = sanitise(
        make_docs_df(spark, enumerate([*pii_texts, *[f"{filler}exp"] * 40]))
    )
    assert [row.text for row in sanitised_df.sort("doc_id").take(5)] == [
        f"[REMOVED] {filler}[EMAIL]",
        f"[REMOVED] {filler}{filler}[EMAIL]",
        f"{filler}[REMOVED] [EMAIL]",
        "[CARD] exp 12/27 [REMOVED]",
        "so [CARD] exp 12/27 [REMOVED]",
    ]


@pytest.mark.parametrize("strictness", [1.1, 1.7])
def test_sensitive_terms_match_brute_force(spark, strictness):
    rng = random.Random(1)

    def make_text(seed):
        person_ids = rng.sample(range(150), rng.choice([0, 0, 1, 1, 4]))
        names = " ".join(prose(-1_000 - n, 2) for n in person_ids if rng.random() < 0.8)
        ips = " , ".join(
            f"192.0.2.{n}" + f" , 198.51.100.{n}" * (n % 2) for n in person_ids
        )
        return f"{names} {prose(seed, rng.randint(1, 30))} {ips}"

    def extract_entities(text):
        return {text[start:end] for _, start, end in find_reference_spans(text)}

    def extract_terms(text):
        return set(re.findall(r"[^\W\d]+", text.lower()))

    rows = [(i if i % 9 else None, make_text(i)) for i in range(300)]
    rows += rows[:20] + [(1_000 + i, text) for i, (_, text) in enumerate(rows[10:30])]
    doc_freq = Counter(
        item
        for _, text in rows
        for item in extract_entities(text) | extract_terms(text)
    )
    cooccurrences = Counter(
        pair
        for _, text in rows
        for pair in product(extract_entities(text), extract_terms(text))
    )

    def is_disclosure_risk(entity, term):
        info_content = -math.log(doc_freq[entity] / len(rows))
        pair_count = cooccurrences[entity, term]
        return (
            math.log(pair_count / (doc_freq[term] + (pair_count == 1))) + info_content
            >= info_content / strictness
        )

    def find_expected_spans(text):
        words = re.finditer(r"[^\W\d]+", text)
        sensitive_words = [
            w
            for w in words
            if any(
                is_disclosure_risk(entity, w[0].lower())
                for entity in extract_entities(text)
            )
        ]
        spans = find_reference_spans(text) + [
            ("term", *word.span()) for word in sensitive_words
        ]
        return sorted(spans, key=lambda span: span[1])

    expected = counted((doc_id, *find_expected_spans(text)) for doc_id, text in rows)
    assert sum(span[0] == "term" for row in expected for span in row[1:]) > 100
    assert _collect_spans(spark, rows, DisclosurePolicy(strictness)) == expected


def test_empty_input_returns_no_rows(spark):
    assert _collect_spans(spark, [], DisclosurePolicy()) == {}
