"""Token ids of texts by a public byte-level BPE vocabulary.

A vocabulary is a file of the ``tokenizers`` library, and ids are those that it gives.
``tiktoken`` finds the same ids with the same merges in a fifth of the time, so it encodes
all texts but those whose white space is too long for its pattern."""

from __future__ import annotations

import json
import os
from functools import cache

import numpy as np
import pyarrow.fs
import tiktoken
from tokenizers import Tokenizer

#: Where a byte-level vocabulary cuts texts into pre-tokens.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
VOCABULARY = "byte_bpe_50k.json"


def default_vocabulary() -> str:
    """The vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


@cache
def _read(path: str) -> str:
    system, name = pyarrow.fs.FileSystem.from_uri(path)
    with system.open_input_stream(name) as file:
        return file.read().decode()


@cache
def _exact(path: str) -> Tokenizer:
    return Tokenizer.from_str(_read(path))


@cache
def _fast(path: str) -> tiktoken.Encoding:
    given = json.loads(_read(path))
    # Byte-level vocabularies write bytes that are no visible Latin-1 character as those from 256 on.
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in seen} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in seen)}
    special = {t["content"]: t["id"] for t in given["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): id for token, id in given["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def token_ids(path: str, text: str | None) -> np.ndarray:
    """Ids of a text as unsigned 32-bit numbers; NULL has none.  A special token's text
    gives its single id."""
    try:
        ids = _fast(path).encode_to_numpy(text or "", allowed_special="all")
    except ValueError:  # the pattern ran out of stack
        ids = _exact(path).encode(text, add_special_tokens=False).ids
    return np.asarray(ids, "<u4")
