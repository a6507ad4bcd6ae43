from __future__ import annotations

import os

import pytest

# Texts made up for the tests: case, spaces, copies, near copies, other scripts, very long ones.
BASE = "the quick brown fox jumps over the lazy dog while the old miller sleeps beside his quiet river "
TEXTS = [
    "Hello world",
    "hello WORLD",
    "ÑANDÚ corre",
    "ñandú corre",
    "",
    None,
    " \n\t ",
    "12345 !!",
    "one",
    BASE * 30,
    BASE * 30 + "today",
    BASE * 30,
    "x" * 3000 + " 漢字 😀 ▁ <|endoftext|> don't  we'll\n\n go ",
]
SCHEMA = "doc_id long, text string, lang string, score double, digest string, bits long, __row string"


@pytest.fixture()
def docs(spark):
    """Documents with odd texts, a row without id and extra columns whose names operators use."""
    rows = [(i, text, "en", 0.5, "d", i, "r") for i, text in enumerate(TEXTS, start=1)]
    return spark.createDataFrame([*rows, (None, "one", None, None, None, None, None)], SCHEMA)


@pytest.fixture()
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return lambda name: os.path.join(folder, name)
