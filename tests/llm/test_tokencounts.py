"""Edited token counts equal a full count of the edited text."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillage.llm import tokencounts
from tillage.llm.tokens import default_vocabulary, token_ids

PIECES = ["<|endoftext|>", "<|endof", "text|>", "\x1c", "!\x1f", "\x85", "\xa0", "word", " ", "  ", "\n", "\n\n ", "'s", "123", "...", "é", "日本", "\t", " the", "I'll", " ", "a" * 30]


def plain_count(text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return len(tokenizer.encode(text, add_special_tokens=False).ids)


@pytest.mark.parametrize("text", [" " * 2_000_000 + "end", "a\n" + "\n" * 1_500_000, "a<|endoftext|>b", "x" * 300_000, "\x00é\u2003日本 "])
def test_ids_are_those_of_the_vocabulary(text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert np.array_equal(token_ids(default_vocabulary(), text), tokenizer.encode(text, add_special_tokens=False).ids)


def test_large_insertions_are_cut_again():
    count = tokencounts._counter(default_vocabulary())
    text = "Some words here. " * 100
    tree = tokencounts.CountTree.build(text, count)
    text, _ = tree.edit(text, 800, 10, "New words. " * 5000, count)
    text, again = tree.edit(text, 30_000, 2, "x<|endoftext|>", count)
    assert again < 3000 and (tree.tokens[1], tree.lengths[1]) == (plain_count(text), len(text))


@pytest.mark.parametrize("leaf", [1, 7, 400])
def test_edits_match_a_full_count(monkeypatch, leaf):
    monkeypatch.setattr(tokencounts, "LEAF", leaf)
    count = tokencounts._counter(default_vocabulary())
    rng = random.Random(leaf)
    make = lambda most: "".join(rng.choice(PIECES) for _ in range(rng.randint(0, most)))
    for _ in range(150):
        text = make(120)
        tree = tokencounts.CountTree.build(text, count)
        assert tree.tokens[1] == count(text)
        for _ in range(8):
            start, removed, inserted = rng.randint(0, len(text) + 3), rng.choice([0, 1, 5, 60]), make(6)
            want = text[:start] + inserted + text[start + removed:]
            text, _ = tree.edit(text, start, removed, inserted, count)
            assert text == want
            assert (tree.tokens[1], tree.lengths[1]) == (count(text), len(text))


def test_tables(spark):
    long = "Some words here. " * 3000
    blank = " " * 1_500_000
    docs = spark.createDataFrame(
        [(1, None, None, 5), (2, "", [(0, 0, "new text")], 5), (3, long, [(20_000, 3, "x"), (0, 0, None)], 5), (4, "same", [], 5),
         (4, "same", [(None, None, None)], 5), (6, blank, [(9, 1, "a<|endoftext|>b")], 5)],
        f"doc_id long, text string, edits {tokencounts.EDITS}, n_tokens int")
    counted = tokencounts.count_tokens(docs)
    rows = tokencounts.apply_edits(counted).collect()
    assert len(rows) == 6 and all(r.n_tokens == plain_count(r.text or "") for r in rows)
    big = next(r for r in rows if r.doc_id == 3)
    assert big.text == long[:20_000] + "x" + long[20_003:] and big.n_encoded < 2000
    assert tokencounts.apply_edits(counted.limit(0)).count() == 0
