import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up texts: missing, empty, blank, repeated, very long, without letters, and with special strings."""
    return [None, "", " ", "\n\t ", "a", "a", "▁", "x ▁  y ", "<|endoftext|> b", "漢字 é́ \x00\x1f", "12 ... !!", "word " * 20_000, "z" * 5_000, "՘ 　 a\u0085b"]


@pytest.fixture
def odd_docs(spark, odd_texts):
    """The odd texts with columns whose names also occur inside the operators."""
    rows = [(i, text, "x", 1, "y", None) for i, text in enumerate(odd_texts)]
    return spark.createDataFrame(rows + rows[3:5], "doc_id long, text string, id string, key int, cell string, score double")
