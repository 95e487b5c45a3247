"""Token counts that follow edits.

Each text is cut into leaves at places where tokens can never span the cut, and a
segment tree over the leaves sums their lengths and token counts.  An edit descends
the tree to the leaves it touches, re-encodes only these (and a neighbour where the
edit has broken the cut between them) and updates the sums above them."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillage.llm.expressions import require
from tillage.llm.tokens import default_vocabulary, token_ids

LEAF = 400
#: No pre-token holds white space after anything else, so texts can be cut here.  To the vocabulary,
#: the separators 1C to 1F are no white space.
CUT = re.compile(r"(?<=[\S\x1C-\x1F])(?=[^\S\x1C-\x1F])")
#: A leaf that edits have made this many times larger is cut again.
GROWN = 4
EDITS = "array<struct<start: int, removed: int, inserted: string>>"


def _leaves(text: str, count) -> list[tuple[int, int]]:
    """Length and token count of each stretch between cuts."""
    cuts = [0]
    while len(text) - cuts[-1] > LEAF and (cut := CUT.search(text, cuts[-1] + LEAF)):
        cuts.append(cut.start())
    cuts.append(len(text))
    return [(b - a, count(text[a:b])) for a, b in zip(cuts, cuts[1:])]


class CountTree:
    """Lengths and token counts of a text's leaves, with their sums: entry 1 is the whole
    text, entry k sums entries 2k and 2k + 1, and the leaves are the second half."""

    def __init__(self, lengths: np.ndarray, tokens: np.ndarray) -> None:
        self.lengths, self.tokens, self.leaves = lengths, tokens, len(lengths) // 2

    @classmethod
    def of(cls, leaves: list[tuple[int, int]]) -> CountTree:
        """The tree over leaves given by their lengths and token counts."""
        half = 1 << (len(leaves) - 1).bit_length()
        sums = np.zeros((2 * half, 2), np.int64)
        sums[half:half + len(leaves)] = leaves
        while half > 1:
            sums[half // 2:half] = sums[half:2 * half:2] + sums[half + 1:2 * half:2]
            half //= 2
        return cls(sums[:, 0].copy(), sums[:, 1].copy())

    @classmethod
    def build(cls, text: str, count) -> CountTree:
        return cls.of(_leaves(text, count))

    def find(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character, and the leaf's start."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if place >= start + self.lengths[node] and self.lengths[node + 1]:
                start += int(self.lengths[node])
                node += 1
        return node - self.leaves, start

    def put(self, leaf: int, length: int, tokens: int) -> None:
        node = leaf + self.leaves
        more, extra = length - self.lengths[node], tokens - self.tokens[node]
        while node:
            self.lengths[node] += more
            self.tokens[node] += extra
            node //= 2

    def edit(self, text: str, start: int, removed: int, inserted: str, count) -> tuple[str, int]:
        """Apply an edit; returns the new text and the number of characters encoded again."""
        start = min(max(start, 0), len(text))
        end = min(start + max(removed, 0), len(text))
        first, begin = self.find(start)
        last, at = self.find(max(end - 1, start))
        stop = at + int(self.lengths[self.leaves + last])
        new = text[:start] + inserted + text[end:]
        shift = len(new) - len(text)
        # The cut on either side must still lie between a non-blank and a blank.
        while begin and not CUT.match(new, begin):
            first, begin = self.find(begin - 1)
        while stop < len(text) and not CUT.match(new, stop + shift):
            last, at = self.find(stop)
            stop = at + int(self.lengths[self.leaves + last])
        region = new[begin:stop + shift]
        if len(region) > GROWN * LEAF and len(cut := _leaves(region, count)) > 1:
            half = slice(self.leaves, None)
            old = list(zip(self.lengths[half].tolist(), self.tokens[half].tolist()))
            tree = CountTree.of([leaf for leaf in old[:first] + cut + old[last + 1:] if leaf[0]])
            self.lengths, self.tokens, self.leaves = tree.lengths, tree.tokens, tree.leaves
            return new, len(region)
        for leaf in range(first + 1, last + 1):
            self.put(leaf, 0, 0)
        self.put(first, len(region), count(region))
        return new, len(region)


def _counter(vocabulary: str):
    return lambda text: len(token_ids(vocabulary, text)) if text else 0


def count_tokens(docs: DataFrame, text: str = "text", vocabulary: str | None = None) -> DataFrame:
    """``docs`` with ``n_tokens`` and the text's count tree (``lengths`` and ``tokens``).

    NULL counts as empty.  Input columns with the added names are replaced."""
    require(docs, text)
    vocabulary = vocabulary or default_vocabulary()
    docs = docs.drop("lengths", "tokens", "n_tokens")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(vocabulary)
        for b in batches:
            trees = [CountTree.build(t.as_py() or "", count) for t in b.column(text)]
            yield pa.RecordBatch.from_arrays(
                [*b.columns, pa.array([t.lengths for t in trees], pa.list_(pa.int64())),
                 pa.array([t.tokens for t in trees], pa.list_(pa.int64()))], [*b.schema.names, "lengths", "tokens"])

    long = T.ArrayType(T.LongType())
    schema = T.StructType([*docs.schema.fields, T.StructField("lengths", long), T.StructField("tokens", long)])
    return docs.mapInArrow(run, schema).withColumn("n_tokens", F.get("tokens", F.lit(1)))


def apply_edits(counted: DataFrame, edits: str = "edits", text: str = "text", vocabulary: str | None = None) -> DataFrame:
    """``counted`` (from :func:`count_tokens`) after the edits in column ``edits``, with text,
    tree and ``n_tokens`` brought up to date and ``n_encoded``, the characters encoded again.

    Edits are (start, removed, inserted) in characters, applied in order, each on the text
    as the one before left it; they are clipped to the text.  NULL edits change nothing."""
    require(counted, text, edits, "lengths", "tokens")
    vocabulary = vocabulary or default_vocabulary()
    plain = counted.drop("n_tokens", "n_encoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(vocabulary)
        for b in batches:
            texts, lengths, tokens, encoded = [], [], [], []
            for value, a, t, changes in zip(*(b.column(c) for c in (text, "lengths", "tokens", edits))):
                value, changes, again = value.as_py(), changes.as_py() or [], 0
                tree = CountTree(a.values.to_numpy().copy(), t.values.to_numpy().copy())
                for change in changes:
                    value, n = tree.edit(value or "", change["start"] or 0, change["removed"] or 0,
                                         change["inserted"] or "", count)
                    again += n
                texts.append(value)
                lengths.append(tree.lengths)
                tokens.append(tree.tokens)
                encoded.append(again)
            new = {text: pa.array(texts, pa.string()), "lengths": pa.array(lengths, pa.list_(pa.int64())),
                   "tokens": pa.array(tokens, pa.list_(pa.int64()))}
            yield pa.RecordBatch.from_arrays([*(new.get(c, b.column(c)) for c in b.schema.names), pa.array(encoded, pa.int64())],
                                             [*b.schema.names, "n_encoded"])

    schema = T.StructType([*plain.schema.fields, T.StructField("n_encoded", T.LongType())])
    return plain.mapInArrow(run, schema).withColumn("n_tokens", F.get("tokens", F.lit(1)))
