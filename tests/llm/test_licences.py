"""Licence search: spans, coverage and odd rows; alignment against a full table."""

from __future__ import annotations

import random

import numpy as np

from tillage.llm.licences import TEMPLATES, align, find_licences


def common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        row = [0] + [v for v in _step(row, x, b)]
    return row[-1]


def _step(row, x, b):
    left = 0
    for j, y in enumerate(b):
        left = max(left, row[j + 1], row[j] + (x == y))
        yield left


def test_alignment_matches_the_full_table():
    rng = random.Random(4)
    for _ in range(200):
        a = np.array([rng.randrange(5) for _ in range(rng.randint(1, 15))], np.uint64)
        b = np.array([rng.randrange(5) for _ in range(rng.randint(1, 15))], np.uint64)
        found = align(a, b, 0, 20)
        assert len(found) == common(a.tolist(), b.tolist()) and found == sorted(set(found))
        assert common(a.tolist(), b[found].tolist()) == len(found)


def test_finds_notices_and_their_spans(spark):
    apache, mit = TEMPLATES["Apache-2.0"][1], TEMPLATES["MIT"][1]
    edited = mit.replace("free of charge", "at no cost").replace("merge, ", "").upper()
    texts = {1: None, 2: "", 3: "no licence here " * 50, 4: f"Éa b.\nReleased under the MIT License.\nc",
             5: "x " * 5000 + apache, 6: edited, 7: "Released under the MIT License. " * 3,
             8: "licensed under the sun", 9: " ".join(mit.split()[:40])}
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()] + [(4, texts[4], 0)], "doc_id long, text string, start int")
    rows = find_licences(docs).collect()
    found = sorted((r.doc_id, r.licence, r.template) for r in rows)
    assert found == [(4, "MIT", 0)] * 2 + [(5, "Apache-2.0", 0), (5, "Apache-2.0", 1), (6, "MIT", 1)] + [(7, "MIT", 0)] * 3
    by = {(r.doc_id, r.template): r for r in rows}
    assert texts[4][by[4, 0].start:by[4, 0].end] == "Released under the MIT License"
    assert by[5, 1].coverage == 1 and by[5, 1].start == 10_000
    assert 0.9 < by[6, 1].coverage < 1
    assert len({r.start for r in rows if r.doc_id == 7}) == 3
    assert find_licences(docs.limit(0)).count() == 0


def licences_of(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {i: set() for i in range(len(texts))}
    for r in find_licences(docs).collect():
        found[r.doc_id].add(r.licence)
    return [sorted(found[i]) for i in range(len(texts))]


def test_every_template_is_found_as_its_own_licence(spark):
    listed = [(name, text) for name, texts in TEMPLATES.items() for text in texts]
    assert {"BSD-2-Clause", "BSD-3-Clause", "LGPL-2.1", "AGPL-3.0", "MPL-2.0", "ISC", "CC-BY-4.0", "CC-BY-SA-4.0",
            "CC0-1.0", "Unlicense"} <= set(TEMPLATES)
    for (name, text), found in zip(listed, licences_of(spark, [text for _, text in listed])):
        assert found == [name], (name, text[:100], found)


def test_whole_texts_are_covered_to_their_end(spark):
    for name, end in (("MIT", "DEALINGS IN THE SOFTWARE"), ("GPL-3.0", "why-not-lgpl.html")):
        text = max(TEMPLATES[name], key=len)
        rows = find_licences(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
        assert any(r.coverage == 1 and end in text[r.start:r.end] for r in rows)


def test_names_and_versions_tell_licences_apart(spark):
    gpl = TEMPLATES["GPL-3.0"][1]
    assert licences_of(spark, [
        "This work is licensed under the GNU General Public License, version 2.",
        gpl.replace("version 3", "version 2"), gpl.replace("General", "Lesser General"),
        "This work is licensed under the GNU General Public License, version 7.", "Licensed under CC BY-NC 9.0.",
        "Released under the MIT License or licensed under the Apache License, Version 2.0.",
    ]) == [["GPL-2.0"], ["GPL-2.0"], ["LGPL-3.0"], [], [], ["Apache-2.0", "MIT"]]


def test_edited_short_notices(spark):
    assert licences_of(spark, [
        "Licensed under the Apache Software License, Version 2.0", "Licensed under the Apache License 2.0",
        "This work is licensed under the GNU General Public License v3",
    ]) == [["Apache-2.0"], ["Apache-2.0"], ["GPL-3.0"]]
    # Made-up templates; the documents share two runs of three words with theirs.
    templates = {str(i): [" ".join(f"w{i}x{k}" for k in range(10))] for i in range(40)}
    texts = [" ".join("other" if k in (3, 6) else word for k, word in enumerate(t.split())) for t, in templates.values()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(int(r.licence) for r in find_licences(docs, templates=templates).collect()) == list(range(40))
