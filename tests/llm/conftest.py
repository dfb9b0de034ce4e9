"""Shared tokenizer fixtures for the corpus tests, and a guard against Python UDFs and RDDs."""

import pytest
from pyspark.sql.udf import UserDefinedFunction
from tokenizers import Tokenizer

from varve.llm.queries import TOKENIZER
from varve.llm.tokens import get_tokenizer_path


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    """Return the path to the word-level tokenizer file."""
    return get_tokenizer_path(TOKENIZER)


@pytest.fixture(scope="session")
def library_ids(tokenizer_path):
    """Return a function that computes reference token ids with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def built_ins_only(spark, monkeypatch):
    """Fail the test if it creates a Python UDF or accesses ``DataFrame.rdd``."""

    def fail_on_use(*_, **__):
        raise AssertionError("only built-in functions may be used")

    monkeypatch.setattr(UserDefinedFunction, "__init__", fail_on_use)
    monkeypatch.setattr(type(spark.range(0)), "rdd", property(fail_on_use))
