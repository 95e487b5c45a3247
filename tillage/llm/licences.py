"""Licence texts in documents: winnowed fingerprints find candidates, a banded
alignment measures them.

The templates' word triples are hashed, and of every few consecutive hashes the
smallest is kept (winnowing).  An inverted index from these fingerprints to their
places in the templates picks the places in a document where a template may lie.
There the two word sequences are aligned within a band around the expected
diagonal, which tells how much of the template is present and where.

Licences often differ in one word of many.  So the names and versions in a template
must be in the document too, and words that several licences claim go to the one that
fits them best."""

from __future__ import annotations

from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.llm.expressions import require
from tillage.llm.licence_templates import NAMES, TEMPLATES
from tillage.llm.wordhash import mix, text_chunks, word_bounds, word_hashes
from tillage.sources.tables import read_table

SHINGLE = 3
#: Any shared run of SHINGLE + WINNOW - 1 = 5 words holds a fingerprint.
WINNOW = 3
#: Templates of up to so many words keep every triple: edits may leave them no longer run.
SHORT = 64

#: Letters and digits, lower-cased from A to Z; bytes of other scripts as they are; all else is blank.
_PLAIN = np.full(256, 32, np.uint8)
for _a, _b, _to in ((48, 58, 48), (65, 91, 97), (97, 123, 97), (128, 256, 128)):
    _PLAIN[_a:_b] = np.arange(_to, _to + _b - _a)


def _triples(names: np.ndarray) -> np.ndarray:
    return mix(mix(names[:-2], names[1:-1]), names[2:]) if len(names) > 2 else np.empty(0, np.uint64)


def _template(text: str) -> np.ndarray:
    data = _PLAIN[np.frombuffer(text.encode(), np.uint8)]
    starts, ends, _ = word_bounds(data, np.array([0, len(data)]))
    return word_hashes(data, starts, ends)


def _index(templates: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(fingerprint, template, place) of every winnowed fingerprint, by fingerprint."""
    entries = []
    for number, names in enumerate(templates):
        hashes = _triples(names)
        width = WINNOW if len(names) > SHORT else 1
        windows = range(max(1, len(hashes) - width + 1)) if len(hashes) else []
        kept = {i + int(np.argmin(hashes[i:i + width])) for i in windows}
        entries += [(int(hashes[i]), number, i) for i in kept]
    entries.sort()
    columns = list(zip(*entries)) or [(), (), ()]
    return np.array(columns[0], np.uint64), np.array(columns[1], np.int64), np.array(columns[2], np.int64)


def _needed(groups: list[list[str]], template: np.ndarray) -> list[list[bytes]]:
    """The groups of spellings of which the template has one, as runs of word hashes."""
    runs = [[_template(spelling).tobytes() for spelling in group] for group in groups]
    return [group for group in runs if _named([group], template)]


def _named(needed: list[list[bytes]], words: np.ndarray) -> bool:
    text = words.tobytes()
    return all(any(run in text for run in group) for group in needed)


def align(template: np.ndarray, words: np.ndarray, start: int, band: int) -> list[int]:
    """Places in ``words`` matched, in order, by words of the template: a longest common
    subsequence in which the template's word i lies within ``band`` of ``start`` + i."""
    n, width = len(template), 2 * band + 1
    best = np.zeros((n + 1, width), np.int32)
    same = np.zeros((n, width), bool)
    for i in range(n):
        place = start + i - band + np.arange(width)
        inside = (place >= 0) & (place < len(words))
        same[i] = inside & (words[np.clip(place, 0, max(len(words) - 1, 0))] == template[i])
        skip = np.append(best[i, 1:], 0)  # the template's word has no partner
        best[i + 1] = np.maximum.accumulate(np.maximum(best[i] + same[i], skip))
    found, i, o = [], n, width - 1
    while i and best[i, o]:
        if o and best[i, o] == best[i, o - 1]:
            o -= 1
        elif o + 1 < width and best[i, o] == best[i - 1, o + 1]:
            i, o = i - 1, o + 1
        else:
            if same[i - 1, o]:
                found.append(start + i - 1 - band + o)
            i -= 1
    return found[::-1]


def _apart(spans: list[tuple]) -> list[tuple]:
    """The best alignments that don't overlap: most words first, then the closest together."""
    kept, taken = [], []  # taken: (first, last) word of each, in order
    for span in sorted(spans):
        k = bisect(taken, span[2:4])
        if (not k or taken[k - 1][1] < span[2]) and (k == len(taken) or span[3] < taken[k][0]):
            taken.insert(k, span[2:4])
            kept.append(span)
    return kept


def _best_fitting(spans: list[tuple[int, str, int, list[int]]]) -> list[tuple[int, str, int, list[int]]]:
    """(template, licence, words missing, places matched) without those of which a better-fitting
    licence has most words: the one with the most words matched beyond those missing."""
    kept, holder = [], {}
    for span in sorted(spans, key=lambda s: (s[2] - len(s[3]), s[2], s[0], s[3][0])):
        _, licence, _, found = span
        if 2 * sum(holder.get(place, licence) != licence for place in found) <= len(found):
            kept.append(span)
            for place in found:
                holder.setdefault(place, licence)
    return kept


def _characters(data: np.ndarray) -> int:
    return int(np.count_nonzero((data & 0xC0) != 0x80))


def find_licences(docs: DataFrame, id: str = "doc_id", text: str = "text",
                  templates: Mapping[str, list[str]] = TEMPLATES, least: float = 0.8,
                  names: Mapping[str, list[list[str]]] = NAMES) -> DataFrame:
    """One row per licence text found: the document's id, ``licence``, ``template`` (its place
    in the licence's list), ``coverage`` (share of the template's words present, in order, at
    least ``least``) and the span in the text: ``start``, ``end`` in characters.

    ``names`` holds groups of spellings per licence: where a template has one of a group, the
    span must too.  Where texts of several licences fit the same words, only the best is reported.

    Case and punctuation don't matter.  A template that repeats in a document is reported at
    each place.  Documents without a licence, NULL and empty texts give no rows; repeated rows
    are reported each.  The templates go to every task, so they should stay in the thousands.
    Templates of fewer than three words are never found."""
    require(docs, id, text)
    listed = [(name, k, _template(t)) for name, texts in templates.items() for k, t in enumerate(texts)]
    needed = [_needed(names.get(name, []), t) for name, _, t in listed]
    prints, owner, at = _index([t for _, _, t in listed])
    sizes = np.array([len(t) for _, _, t in listed], np.int64)

    def search(ids: pa.Array, texts: pa.Array) -> Iterator[tuple]:
        for first, end, data, offsets in text_chunks(texts):
            plain = _PLAIN[data]
            starts, ends, begins = word_bounds(plain, offsets)
            hashed = word_hashes(plain, starts, ends)
            triples = _triples(hashed)
            if not len(triples) or not len(prints):
                continue
            low = np.searchsorted(prints, triples)
            hits = np.flatnonzero(prints[np.minimum(low, len(prints) - 1)] == triples)
            many = np.searchsorted(prints, triples[hits], "right") - low[hits]
            place = np.repeat(hits, many)
            entry = np.repeat(low[hits], many) + np.arange(int(many.sum())) - np.repeat(np.cumsum(many) - many, many)
            doc = np.searchsorted(begins, place, "right") - 1
            # The part of the document that an alignment looks at must have room for enough words.
            reach = 2 * (1 + sizes[owner[entry]] // 10)
            low, high = place - at[entry] - reach, place - at[entry] + sizes[owner[entry]] + reach
            room = np.minimum(high, begins[doc + 1]) - np.maximum(low, begins[doc])
            fits = np.flatnonzero(room >= least * sizes[owner[entry]])
            place, entry, doc = place[fits], entry[fits], doc[fits]
            order = np.lexsort((place - at[entry], owner[entry], doc))
            last, aligned = None, defaultdict(lambda: defaultdict(list))
            for d, t, diagonal in zip(doc[order].tolist(), owner[entry][order].tolist(), (place - at[entry])[order].tolist()):
                template = listed[t][2]
                band = 1 + len(template) // 10
                if last and last[:2] == (d, t) and diagonal - last[2] <= band:
                    continue  # the band around the first of these diagonals covers this one
                last = (d, t, diagonal)
                words = hashed[begins[d]:begins[d + 1]]
                start = diagonal - int(begins[d])
                near = words[max(0, start - 2 * band):max(0, start + len(template) + 2 * band)]
                if not _named(needed[t], near) or np.isin(template, near).sum() < least * len(template):
                    continue  # no alignment here can pass
                found = align(template, words, start, 2 * band)
                if len(found) < least * len(template):
                    continue
                # A version at the end may be spelled otherwise, in the place of words without partner.
                end = found[-1] + 1 + min(2, len(template) - len(found))
                if _named(needed[t], words[found[0]:end]):
                    aligned[d][t].append((-len(found), found[-1] - found[0], found[0], found[-1], found))
            for d, by_template in aligned.items():
                spans = [(t, listed[t][0], len(listed[t][2]) - len(span[4]), span[4])
                         for t, own in by_template.items() for span in _apart(own)]
                for t, licence, missing, found in _best_fitting(spans):
                    a, b = starts[begins[d] + found[0]], ends[begins[d] + found[-1]]
                    start = _characters(data[offsets[d]:a])
                    yield (ids[first + d].as_py(), licence, listed[t][1], len(found) / (len(found) + missing), start,
                           start + _characters(data[a:b]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(search(batch.column("doc"), batch.column("text")))
            columns = zip(*rows) if rows else [()] * 6
            kinds = [batch.schema.field("doc").type, pa.string(), pa.int32(), pa.float64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["doc", "licence", "template", "coverage", "start", "end"])

    plain = docs.select(F.col(id).cast("long").alias("doc"), F.col(text).alias("text"))
    schema = "doc long, licence string, template int, coverage double, start long, end long"
    return plain.mapInArrow(run, schema).withColumnRenamed("doc", id)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in ``documents``, with coverage and span."""
    return find_licences(read_table(spark, folder, "documents"))
