import os

import pytest


@pytest.fixture(scope="session")
def definition():
    from hepalens.llm.token_ids import tokenizer_json

    return tokenizer_json(os.environ["TOKENIZER_DIR"])


#: Texts made up for the tests: nulls, white space of all kinds, symbols, a very long text, and repeats.
ODD_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "  two  spaces \n \n and\tgaps  ",
    "it's 3.5%, isn't it?\r\n\r\nYes",
    "Straße été 日本語 😀 ﬁ",
    "a  b  c",
    "<|endoftext|> <s> \x1c",
    "word " * 30_000,
    "same text here",
    "same text here",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(k, text, "en" if k % 2 else None, "extra") for k, text in enumerate(ODD_TEXTS)] + [(None, "no id", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
