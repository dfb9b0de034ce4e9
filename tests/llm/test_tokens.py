"""Tests for token counts and IDs, using the `tokenizers` library as the reference."""

import cProfile
import json
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.builders import get_physical_plan, collect_row_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    counted,
    make_docs_df,
    make_edge_case_rows,
    prose,
)
from varve.llm import tokens
from varve.llm.tokens import (
    WordEncoder,
    count_tokens,
    get_tokenizer_path,
    build_single_token_lookup,
)


@pytest.fixture(scope="module")
def encoder(tokenizer_path):
    return WordEncoder(Tokenizer.from_file(tokenizer_path))


def _encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert (
        encoder.count(pa.array(texts, pa.string())).tolist()
        == np.diff(offsets).tolist()
    )
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


def test_token_counts_match_reference(spark, tokenizer_path, library_ids):
    rows = make_edge_case_rows([prose(0, 300), prose(1, 60_000), "x" * 200_000])
    assert collect_row_counts(
        count_tokens(make_docs_df(spark, rows), tokenizer_path)
    ) == counted(
        (doc_id, len((text or "").encode()), len(library_ids(text)))
        for doc_id, text in rows
    )


def test_empty_input_returns_no_rows_and_plan_has_no_shuffle(spark, tokenizer_path):
    counts_df = count_tokens(
        spark.createDataFrame([], "doc_id int, text string"), tokenizer_path
    )
    assert counts_df.collect() == []
    assert "Exchange" not in get_physical_plan(counts_df)


def test_encoding_matches_reference_for_latin_and_nearby_code_points(
    encoder, library_ids
):
    texts = [f"{c} a{c}B {c}{c}1 '{c}' .{c}!" for c in map(chr, range(0x400))]
    assert _encode_texts(encoder, texts) == list(map(library_ids, texts))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text(max_size=4) | st.sampled_from(EDGE_CASE_TEXTS[1:])), min_size=1
    )
)
def test_encoding_matches_reference_for_arbitrary_text(encoder, library_ids, parts):
    texts = list(map("".join, parts))
    assert _encode_texts(encoder, texts) == list(map(library_ids, texts))


def test_cache_eviction_preserves_token_ids(encoder, library_ids, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_PRE_TOKENS", 0)
    assert _encode_texts(encoder, [prose(2, 50)]) == [library_ids(prose(2, 50))]


def test_plain_words_encode_without_per_word_python_calls(encoder, library_ids):
    text = " ".join(
        f"Zé{''.join(letters)}7," for letters in product("aeknrt", repeat=6)
    )
    with cProfile.Profile() as profile:
        ids, _ = encoder.encode(pa.array([text]))
    assert ids.tolist() == library_ids(text)
    assert sum(entry.callcount for entry in profile.getstats()) < len(text.split()) // 5


def test_encoding_matches_reference_for_repeated_characters(encoder, library_ids):
    texts = [
        unit * n
        for unit in ("a", "ha", "É", "Ⱥ", "!", ".-", "7", "½x")
        for n in range(80)
    ]
    assert _encode_texts(encoder, texts) == list(map(library_ids, texts))


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.text("aeinstT1.' ") | st.text(st.characters(max_codepoint=0x24F)), min_size=1
    )
)
def test_encoding_matches_reference_for_arbitrary_latin_text(
    encoder, library_ids, texts
):
    assert _encode_texts(encoder, texts) == list(map(library_ids, texts))


def test_cache_eviction_preserves_token_ids_for_individually_merged_words(
    encoder, library_ids, monkeypatch
):
    monkeypatch.setattr(tokens, "_REMEMBERED_PRE_TOKENS", 0)
    text = prose(3, 50).replace(" ", "'s ")
    assert _encode_texts(encoder, [text]) == [library_ids(text)]


def test_uses_configured_pre_tokenizer_regex(tokenizer_path):
    spec = json.loads(Tokenizer.from_file(tokenizer_path).to_str())
    spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] = r"\S+"
    tokenizer = Tokenizer.from_str(json.dumps(spec))
    text = "Room 101, (upstairs)"
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    assert _encode_texts(WordEncoder(tokenizer), [text]) == [expected]


def test_single_token_lookup_excludes_entries_unreachable_by_merges(tokenizer_path):
    spec = json.loads(Tokenizer.from_file(tokenizer_path).to_str()) | {
        "added_tokens": []
    }
    vocabulary = ["a", "b", "c</w>", "ab", "bc</w>", "abc</w>"]
    spec["model"]["vocab"] = {
        token: token_id for token_id, token in enumerate(vocabulary)
    }
    spec["model"]["merges"] = [["a", "b"], ["b", "c</w>"], ["a", "bc</w>"]]
    tokenizer = Tokenizer.from_str(json.dumps(spec))

    assert build_single_token_lookup(tokenizer) == {"c": 2, "bc": 4}
    assert _encode_texts(WordEncoder(tokenizer), ["abc bc"]) == [[3, 2, 4]]


def test_rejects_tokenizer_with_tokens_spanning_whitespace():
    with pytest.raises(ValueError, match="drops white space"):
        WordEncoder(Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json")))
