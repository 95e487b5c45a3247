"""Removal of passages that occur earlier in the corpus, found by recompression.

Recompression shrinks texts in rounds: runs of one symbol, then pairs of adjacent
symbols, get a new name.  Names are hashes of what they stand for and the choice
of pairs depends on the names alone, so every task gives equal passages the same
interior symbols without talking to the others.

Each window of ``width`` words picks one symbol inside it, at the highest round
it can; consecutive windows with the same symbol form a unit.  Only units whose
symbol (verified with its surrounding words) occurs in more than one document
can hold a repeat.  Where all of these agree over the whole unit, the first
document keeps it; else the unit's windows are compared one by one.  The first
decision moves one row per unit, the second only the rims of repeats."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillage.llm.expressions import require, words
from tillage.llm.storage import stored
from tillage.llm.wordhash import mix, text_chunks, word_bounds, word_hashes
from tillage.sources.tables import read_table

ROUNDS = 3
#: Words around a symbol that are verified with it, at least.
CONTEXT = 10
_GAP = np.uint64(0)


def _window_hashes(names: np.ndarray, width: int) -> np.ndarray:
    """Hash of each ``width`` consecutive names, by doubling."""
    if len(names) < width:
        return np.empty(0, np.uint64)
    total, done, power, size = None, 0, names, 1
    while True:
        if width & size:
            total = power if total is None else mix(total[:len(power) - done], power[done:])
            done += size
        if done == width:
            return total[:len(names) - width + 1]
        power, size = mix(power[:-size], power[size:]), 2 * size


def _shrink_runs(name, left, right, low, high):
    """One round over runs: (name, words covered, words that decided it)."""
    first = np.flatnonzero(np.concatenate(([True], (name[1:] != name[:-1]) | (name[1:] == _GAP))))
    last = np.append(first[1:], len(name)) - 1
    length = (last - first + 1).astype(np.uint64)
    new = np.where(length == 1, name[first], mix(name[first], length))
    before, after = np.maximum(first - 1, 0), np.minimum(last + 1, len(name) - 1)
    return new, left[first], right[last], low[before], high[after]


def _shrink_pairs(name, left, right, low, high, number):
    """One round over pairs: a symbol of the first half of the alphabet joins a
    following one of the second half; a hash of name and round splits the alphabet."""
    opens = (mix(name, np.uint64(number)) & np.uint64(1)).astype(bool) & (name != _GAP)
    closes = ~opens & (name != _GAP)
    joined = np.append(opens[:-1] & closes[1:], False)
    stays = ~np.concatenate(([False], joined[:-1]))
    at = np.flatnonzero(stays)
    pair = joined[at]
    follow = np.minimum(at + 1, len(name) - 1)
    new = np.where(pair, mix(name[at], name[follow]), name[at])
    low2 = np.where(pair | opens[at], low[at], low[np.maximum(at - 1, 0)])
    high2 = np.where(pair | opens[at], high[follow], high[at])
    return new, left[at], np.where(pair, right[follow], right[at]), low2, high2


def _anchors(name: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per window of ``width`` names: number of its symbol's occurrence, and the
    stretch of names verified with the symbol."""
    n = len(name) - width + 1
    place = np.arange(len(name))
    levels = [(name, place, place + 1, place, place + 1)]
    levels.append(_shrink_runs(*levels[-1]))
    for number in range(ROUNDS):
        levels.append(_shrink_pairs(*levels[-1], number + 1))
    anchor, low, high = np.full(n, -1), np.zeros(n, np.int64), np.zeros(n, np.int64)
    open_, base = np.arange(n), 0
    for symbol, left, right, a, b in reversed(levels):
        middle = (left + right) // 2
        a = np.minimum(a, middle - min(CONTEXT, width) // 2)
        b = np.maximum(b, a + min(CONTEXT, width))
        b = np.maximum.accumulate(b)
        first = np.searchsorted(a, open_)  # symbols [first, end) lie inside the window
        end = np.searchsorted(b, open_ + width, "right")
        found = end > first
        here, first, end = open_[found], first[found], end[found]
        best = first.copy()
        for step in range(1, int((end - first).max()) if len(here) else 0):
            nxt = np.minimum(first + step, end - 1)
            best = np.where(symbol[nxt] < symbol[best], nxt, best)
        anchor[here], low[here], high[here] = best + base, a[best], b[best]
        open_, base = open_[~found], base + len(symbol)
        if not len(open_):
            break
    return anchor, low, high


def _with_gaps(hashes: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of all texts with a gap before each text and after the last; where each text begins."""
    texts = len(begins) - 1
    names = np.full(len(hashes) + texts + 1, _GAP)
    names[np.arange(len(hashes)) + np.repeat(np.arange(texts), np.diff(begins)) + 1] = np.maximum(hashes, np.uint64(1))
    return names, begins[:-1] + np.arange(texts) + 1


def _units(ids: pa.Array, texts: pa.Array, width: int) -> Iterator[pa.RecordBatch]:
    """Units of all texts: symbol, hash of the whole unit, document, first window, windows."""
    for first, end, data, offsets in text_chunks(texts):
        starts, ends, begins = word_bounds(data, offsets)
        names, at = _with_gaps(word_hashes(data, starts, ends), begins)
        size = np.diff(begins)
        windows = np.maximum(size - width + 1, 0)
        if not windows.sum():
            continue
        of = np.repeat(np.arange(len(size)), windows)
        inside = np.arange(len(of)) - np.repeat(np.cumsum(windows) - windows, windows)
        i = inside + at[of]
        anchor, low, high = (x[i] for x in _anchors(names, width))
        cut = np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (of[1:] != of[:-1])))
        head = np.flatnonzero(cut)
        tail = np.append(head[1:], len(i)) - 1
        part = min(CONTEXT, width)
        short, full = _window_hashes(names, part), _window_hashes(names, width)
        span = (high[head] - low[head]).astype(np.uint64)
        symbol = mix(mix(short[low[head]], short[high[head] - part]), span)
        shape = ((i[tail] - i[head]) * 64 + (low[head] - i[head])).astype(np.uint64)
        whole = mix(mix(full[i[head]], full[i[tail]]), shape)
        yield pa.RecordBatch.from_arrays([
            pa.array(symbol.view(np.int64)), pa.array(whole.view(np.int64)),
            ids.slice(first, end - first).take(pa.array(of[head])),
            pa.array(inside[head].astype(np.int32)), pa.array((tail - head + 1).astype(np.int32)),
        ], ["symbol", "whole", "doc", "first", "windows"])


def _rims(ids: pa.Array, texts: pa.Array, asked: pa.Array, width: int) -> Iterator[pa.RecordBatch]:
    """Hash of each asked window: ``asked`` lists (first, windows) per text."""
    for first, end, data, offsets in text_chunks(texts):
        starts, ends, begins = word_bounds(data, offsets)
        names, at = _with_gaps(word_hashes(data, starts, ends), begins)
        full = _window_hashes(names, width)
        lists = asked.slice(first, end - first)
        of = np.repeat(np.arange(len(lists)), pa.compute.list_value_length(lists).to_numpy(zero_copy_only=False))
        pairs = lists.flatten()
        begin, count = (pairs.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in ("first", "windows"))
        of, begin = np.repeat(of, count), np.repeat(begin, count)
        inside = begin + np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
        yield pa.RecordBatch.from_arrays([
            pa.array(full[at[of] + inside].view(np.int64)), ids.slice(first, end - first).take(pa.array(of)),
            pa.array(inside.astype(np.int32)),
        ], ["window", "doc", "first"])


def _cut(texts: pa.Array, known: pa.Array, width: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Texts without the words of known windows and of windows seen earlier in the
    same text, their word counts and the number of words removed."""
    out, n_words, n_removed = [], [], []
    for first, end, data, offsets in text_chunks(texts):
        starts, ends, begins = word_bounds(data, offsets)
        names, at = _with_gaps(word_hashes(data, starts, ends), begins)
        full = _window_hashes(names, width)
        size = np.diff(begins)
        windows = np.maximum(size - width + 1, 0)
        of = np.repeat(np.arange(len(size)), windows)
        i = np.arange(len(of)) - np.repeat(np.cumsum(windows) - windows, windows) + at[of]
        own = mix(full[i], of.astype(np.uint64))
        order = np.argsort(own, kind="stable")
        again = i[order[1:][own[order[1:]] == own[order[:-1]]]]
        cover = np.zeros(len(names) + 1, np.int64)
        np.add.at(cover, again, 1)
        np.add.at(cover, again + width, -1)
        lists = known.slice(first, end - first).fill_null([])
        doc = np.repeat(np.arange(len(lists)), pa.compute.list_value_length(lists).to_numpy(zero_copy_only=False))
        pairs = lists.flatten()
        begin, count = (pairs.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in ("first", "windows"))
        np.add.at(cover, at[doc] + begin, 1)
        np.add.at(cover, at[doc] + begin + count - 1 + width, -1)
        gone = np.cumsum(cover)[:-1] > 0
        raw = data.tobytes()
        for k in range(end - first):
            drop = gone[at[k]:at[k] + size[k]]
            n_words.append(size[k])
            n_removed.append(int(drop.sum()))
            if not n_removed[-1]:
                out.append(texts[first + k].as_py())
                continue
            edge = np.flatnonzero(np.diff(np.concatenate(([True], drop, [True]))))
            word = np.append(starts[begins[k]:begins[k + 1]], offsets[k + 1])
            out.append(b"".join(raw[word[a]:word[b]] for a, b in zip(edge[::2], edge[1::2])).decode())
    return pa.array(out, pa.string()), np.array(n_words, np.int64), np.array(n_removed, np.int64)


def remove_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text", width: int = 20) -> DataFrame:
    """``docs`` with every word removed from ``text`` that lies in a window of
    ``width`` words which starts earlier: in a document with a smaller id, or
    earlier in the same one.  All windows are judged on the texts as given.

    Adds ``n_words`` and ``n_removed`` (input columns of these names are replaced).
    Untouched texts stay as they are; others keep the white space after each kept
    word.  NULL texts stay NULL and have no words.  Documents without an id come
    after all others.  Documents that share an id are not compared with each other,
    only each with itself and with those before."""
    require(docs, id, text)
    docs = docs.drop("n_words", "n_removed")
    last = F.lit(2**63 - 1)
    plain = docs.select(F.coalesce(F.col(id).cast("long"), last).alias("doc"), F.col(text).alias("text"))

    def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield from _units(b.column("doc"), b.column("text"), width)

    def rims(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield from _rims(b.column("doc"), b.column("text"), b.column("asked"), width)

    found = plain.mapInArrow(units, "symbol long, whole long, doc long, first int, windows int")
    # Stored, so that the joins read two plain shuffles, which Spark splits where one key is frequent.
    shared = stored(found.groupBy("symbol").agg(
        F.min("doc").alias("earliest"), F.max("doc").alias("latest"),
        (F.min("whole") != F.max("whole")).alias("differs"))
        .where("latest > earliest").drop("latest"))
    suspects = stored(found.select("symbol", "doc", "first", "windows").join(shared, "symbol")
                          .where("differs or doc > earliest").select("doc", "first", "windows", "differs"))

    asked = suspects.where("differs").groupBy("doc").agg(F.collect_list(F.struct("first", "windows")).alias("asked"))
    windows = stored(plain.join(asked, "doc").mapInArrow(rims, "window long, doc long, first int"))
    earliest = stored(windows.groupBy("window").agg(F.min("doc").alias("earliest"), F.max("doc").alias("latest"))
                .where("latest > earliest").drop("latest"))
    seen = (windows.join(earliest, "window").where("doc > earliest").select("doc", "first", F.lit(1).alias("windows"))
            .unionByName(suspects.where("not differs").drop("differs")))
    known = seen.groupBy("doc").agg(F.collect_list(F.struct("first", "windows")).alias("known"))

    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text]).alias("row")
    rows = docs.select(others, F.coalesce(F.col(id).cast("long"), last).alias("doc"), F.col(text).alias("text"))
    rows = rows.join(known, "doc", "left").select("row", "text", "known")
    schema = (T.StructType([rows.schema["row"], T.StructField("text", T.StringType())])
              .add("n_words", "long").add("n_removed", "long"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts, n_words, n_removed = _cut(b.column("text"), b.column("known"), width)
            yield pa.RecordBatch.from_arrays([b.column("row"), texts, pa.array(n_words), pa.array(n_removed)],
                                             ["row", "text", "n_words", "n_removed"])

    done = rows.mapInArrow(cut, schema)
    columns = [F.col("text").alias(c) if c == text else F.col(f"row.`{c}`").alias(c) for c in docs.columns]
    return done.select(*columns, "n_words", "n_removed")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words removed as repeats of 20 words or more, and the digest of what is kept."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    kept = F.sha2(F.array_join(words(F.col("text")), " "), 256)
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", kept.alias("kept_sha256"))
