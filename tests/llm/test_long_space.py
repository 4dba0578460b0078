"""Long white space has the tokens that the split pattern would give it."""

from __future__ import annotations

import os
import re

import pytest

from emporium.llm import token_counts


@pytest.fixture(scope="module")
def encoding():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER), "rb") as file:
        return token_counts._encoding(file.read())


@pytest.mark.parametrize("space", [" ", "\n", "\t", " \n", "　", "  "])
@pytest.mark.parametrize("around", [("", ""), ("a", "b"), ("a.", "\x1c"), ("", "7"), ("é", "")])
def test_cut_white_space_has_the_same_tokens(encoding, monkeypatch, space, around):
    text = f"{around[0]}{space * 40}{around[1]} and {space * 3}end{space * 50}"
    whole = encoding.encode_ordinary(text)
    monkeypatch.setattr(token_counts, "LONG_SPACE", re.compile(r"[^\S\x1c-\x1f]{30,}"))
    assert token_counts.encode(encoding, text) == whole


@pytest.mark.parametrize("unit", [" ", "\t", "\n", "x", "#", "7", "é"])
def test_a_million_equal_characters(encoding, unit):
    assert encoding.decode(token_counts.encode(encoding, unit * 1_000_000 + "end")) == unit * 1_000_000 + "end"
