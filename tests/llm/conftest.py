"""Small made-up tables with odd rows, shared by the tests of this folder."""

from __future__ import annotations

import os
import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, text_sha256 string, score double, id long"


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Made-up texts: copies, near copies, shared passages, null, empty, blank, repetitive, unspaced and long ones."""
    rng = random.Random(5)
    words = ["ba", "lomi", "teru", "sa", "quen", "ilor", "été", "über", "novi", "kas", "pro", "zel"]
    prose = lambda n: " ".join("".join(rng.choices(words, k=rng.randint(1, 3))) for _ in range(n))
    base, passage = prose(150), prose(15)
    near = base.split()
    near[70] = "changed"
    found = {i: prose(rng.randint(3, 90)) for i in range(30)}
    found |= {30: None, 31: "", 32: " \n\t ", 33: base, 34: base, 35: base.replace(" ", "  "), 36: " ".join(near), 37: passage,
              38: prose(20) + " " + passage + " " + prose(9), 39: passage + "." + passage, 40: "one line. " * 60, 41: "x" * 700,
              42: prose(4000), 43: "日本語のテキスト" * 30, 44: "a<|endoftext|>b▁ c", 45: "four words are here", 46: "four words are here"}
    return found


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with extra columns whose names operators use themselves."""
    rows = [(i, t, "en", f"s{i % 4}" if i % 9 else None, None, "taken", 0.5, 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]
