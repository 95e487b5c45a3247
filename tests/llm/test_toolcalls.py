"""Tool calls: linking, order, validation and canonical JSON, with made-up chats."""

from __future__ import annotations

import json
import random
from collections import Counter

from tillage.llm.toolcalls import chat_records, linked_tool_calls

CALLS = "conv_id long, turn int, call_id string, name string, arguments string, after array<string>, place int"
RESULTS = "conv_id long, turn int, call_id string, content string"
SCHEMAS = {"search": {"required": ["query"], "properties": {
    "query": {"type": "string"}, "limit": {"type": "integer"}, "order": {"type": "string", "enum": ["new", "old"]}}}}


def run(spark, calls, results):
    calls = spark.createDataFrame([(*c, 9) for c in calls], CALLS)
    return linked_tool_calls(calls, spark.createDataFrame(results, RESULTS), SCHEMAS).collect()


def test_links_orders_and_validates(spark):
    good = '{ "query": "a \\"b\\" é",  "limit": 3 }'
    rows = run(spark, [
        (1, 5, "c", "search", good, ["b", "a"]), (1, 3, "b", "search", good, ["a"]), (1, 4, "a", "search", good, []),
        (1, 6, "d", "search", '{"limit": "3", "order": "up"}', ["gone"]), (1, 7, "e", "fetch", "{}", None),
        (1, 8, "f", "search", "{broken", []), (1, 9, "g", "search", "[1]", []), (2, 1, "x", "search", good, ["y"]),
        (2, 2, "y", "search", good, ["x"]), (2, 3, "z", "search", good, ["y"]), (None, 1, None, None, None, None),
        (1, 4, "a", "search", good, []),
    ], [(1, 9, "a", "late"), (1, 5, "a", "first"), (1, 6, "b", None), (2, 9, "a", "other chat"), (None, 1, None, "lost")])
    assert len(rows) == 12
    by = {(r.conv_id, r.call_id): r for r in rows}
    assert [tuple(by[1, c].place) for c in "abcd"] == [(4, 0), (4, 1), (5, 0), (6, 0)]
    assert [by[2, c].place and tuple(by[2, c].place) for c in "xyz"] == [None, None, (3, 0)]
    assert by[1, "a"].status == "linked" and by[1, "a"].result_turn == 5
    assert by[1, "c"].status == "unanswered" and by[None, None].status == "unidentified"
    assert by[1, "a"].record == '{"arguments":{"limit":3,"query":"a \\"b\\" é"},"id":"a","name":"search","result":"first"}'
    assert json.loads(by[1, "b"].record)["arguments"] == json.loads(good)
    assert sorted(by[1, "d"].errors) == ["limit is not of type integer", "missing query", "order is not a listed value"]
    assert by[1, "e"].errors == ["unknown tool"] and by[1, "f"].errors == ["arguments are not JSON"]
    assert by[1, "g"].errors == ["arguments are not an object"] and by[1, "g"].record is None


def test_empty_tables(spark):
    assert run(spark, [], []) == []


def test_long_and_delayed_chains(spark):
    """Every call comes behind those it waits for, in long chats and where turns are out of order."""
    good = '{"query": "q"}'
    calls = [(1, t, f"c{t}", "search", good, [f"c{t - 1}"]) for t in range(300)]
    calls += [(2, t, f"c{t}", "search", good, [f"c{t + 1}"]) for t in range(6)]
    rows = run(spark, calls, [])
    place = {(r.conv_id, r.call_id): tuple(r.place) for r in rows}
    for conv, _, call, _, _, (needs,) in calls:
        assert (conv, needs) not in place or place[conv, needs] < place[conv, call]


def test_further_results_and_system_turns_stay(spark):
    # A chat made up for the test.
    calls = spark.createDataFrame([(1, 1, "a", "search", '{"query": "q"}', [], 9)], CALLS)
    results = spark.createDataFrame([(1, 2, "a", "first"), (1, 2, "a", "first"), (1, 3, "a", "again"), (1, 4, "b", "cut off"),
                                     (None, 5, None, "lost")], RESULTS)
    system = spark.createDataFrame([(1, 0, "Be brief.")], "conv_id long, turn int, content string")
    rows = chat_records(calls, results, SCHEMAS, system).collect()
    assert sorted((r.turn, r.status, r.record) for r in rows) == [
        (0, "system", '{"content":"Be brief.","role":"system"}'),
        (1, "linked", '{"arguments":{"query":"q"},"id":"a","name":"search","result":"first"}'),
        (2, "repeated", '{"id":"a","result":"first"}'), (3, "repeated", '{"id":"a","result":"again"}'),
        (4, "orphan", '{"id":"b","result":"cut off"}'), (5, "orphan", '{"result":"lost"}')]


def plain_errors(name, arguments):
    if name != "search":
        return ["unknown tool"]
    wrong = [] if "query" in arguments else ["missing query"]
    for field, kind in (("query", str), ("limit", int), ("order", str)):
        if field in arguments and type(arguments[field]) is not kind:
            wrong.append(f"{field} is not of type {'integer' if kind is int else 'string'}")
    if arguments.get("order", "new") not in ("new", "old"):
        wrong.append("order is not a listed value")
    return sorted(wrong)


def test_every_text_can_be_rebuilt(spark):
    """Random made-up chats: arguments and results of all calls, invalid ones included, equal
    those that a plain pass over the lists finds."""
    rng = random.Random(4)
    values = {"query": ["q", "x" * 200_000, 5], "limit": [3, "3", 2.5], "order": ["new", "up"]}
    calls, results = [], []
    for k in range(400):
        given = {f: rng.choice(v) for f, v in values.items() if rng.random() < 0.7}
        calls.append((rng.randrange(20), k, f"c{k}", rng.choice(["search", "search", "fetch"]), json.dumps(given), []))
        for _ in range(rng.choice([0, 1, 1, 2])):
            results.append((calls[-1][0], k + rng.randint(1, 9), f"c{k}", rng.choice([None, "", "found", "y" * 100_000])))
    results += [(99, 1, "c1", "of another chat")] * 2
    system = spark.createDataFrame([], "conv_id long, turn int, content string")
    got = chat_records(spark.createDataFrame([(*c, 9) for c in calls], CALLS).repartition(7),
                       spark.createDataFrame(results, RESULTS), SCHEMAS, system).collect()
    by = {r.call_id: r for r in got if r.name}
    assert len(by) == len(calls) and len(got) == len(calls) + len(results) - sum(r.status == "linked" for r in by.values())
    for conv, turn, call, name, arguments, _ in calls:
        own = sorted(((t, c is not None, c) for v, t, i, c in results if (v, i) == (conv, call)), key=lambda r: r[:2] + (r[2] or "",))
        row = by[call]
        assert (row.conv_id, row.turn, row.arguments) == (conv, turn, arguments)
        assert (row.result_turn, row.result) == ((own[0][0], own[0][2]) if own else (None, None))
        assert sorted(row.errors) == plain_errors(name, json.loads(arguments)) and row.valid == (not row.errors)
        if row.valid:
            want = {"arguments": json.loads(arguments), "id": call, "name": name, "result": row.result}
            want = {k: v for k, v in want.items() if v is not None}
            assert row.record == json.dumps(want, sort_keys=True, separators=(",", ":"))
    added = sorted((r.conv_id, r.call_id, r.turn, r.result or "") for r in got if not r.name)
    kept = Counter((r.conv_id, r.call_id, r.result_turn, r.result or "") for r in by.values() if r.status == "linked")
    assert added == sorted((Counter((v, i, t, c or "") for v, t, i, c in results) - kept).elements())
