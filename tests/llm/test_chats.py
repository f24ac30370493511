"""Tests for chat formatting and tool schema validation. All conversations, calls and results are synthetic."""

import json
import random
from collections import defaultdict
from itertools import product

import pytest

from tests.llm.samples import EDGE_CASE_TEXTS, table
from tests.support import read_rows
from tidewell.llm import chats, jobs
from tidewell.llm.chats import format_chats
from tidewell.llm.tool_schemas import (
    canonical,
    check_supported,
    parse_object,
    find_violations,
)

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TOOLS = {
    "add": {
        "type": "object",
        "properties": {
            "terms": {
                "type": "array",
                "items": {"type": "number", "minimum": 0},
                "maxItems": 2,
            },
            "unit": {"type": ["string", "null"], "pattern": "^[a-z]+$"},
            "mode": {"enum": [1, "exact"]},
        },
        "required": ["terms"],
        "additionalProperties": False,
    }
}


def make_tool_call(call_id, *depends_on, name="add", arguments=None):
    body = {
        "name": name,
        "id": call_id,
        "arguments": arguments or {"terms": [1]},
        "depends_on": depends_on,
    }
    return f"<tool_call>{json.dumps(body, indent=1)}</tool_call>"


def result(call_id, content="done"):
    return (
        f"<tool_result>{json.dumps({'id': call_id, 'content': content})}</tool_result>"
    )


def outline(row):
    """Summarize each message in a record as its tool call ids, the call id it responds to, or its text."""
    return [
        [call["id"] for call in message.get("tool_calls", [])]
        or message.get("tool_call_id")
        or message["content"]
        for message in json.loads(row.record)["messages"]
    ]


@pytest.fixture(scope="module")
def formatted(spark):
    samples = {
        "simple": [
            ("user", "Sum?"),
            (
                "assistant",
                "Wait. " + make_tool_call("a", arguments='{"unit":"é","terms":[2.0]}'),
            ),
            ("tool", result("a", {"z": 1, "b": 2})),
        ],
        "ordered": [
            (
                "assistant",
                make_tool_call("d", "b", "c")
                + make_tool_call("c", "a")
                + make_tool_call("b", "a")
                + make_tool_call("a"),
            ),
            ("tool", result("d") + result("a")),
            ("user", "And?"),
            ("tool", result("c") + result("b")),
            ("assistant", make_tool_call("e", "d")),
            ("tool", result("e")),
        ],
        "cyclic": [
            (
                "assistant",
                make_tool_call("a", "b")
                + make_tool_call("b", "a")
                + make_tool_call("c", "later"),
            ),
            ("assistant", make_tool_call("later")),
        ],
        "mislinked": [
            ("tool", result("early")),
            (
                "assistant",
                make_tool_call("a")
                + make_tool_call("a")
                + make_tool_call("early", name="other"),
            ),
            ("tool", result("a", "first") + result("a", "second") + result("stray")),
        ],
        "malformed": [
            (
                "assistant",
                '<tool_call>{"id": </tool_call><tool_call>{"id": 5, "name": "add"}</tool_call><tool_call>open',
            ),
            ("tool", "<tool_result>[]</tool_result>"),
            ("user", make_tool_call("quoted")),
        ],
    }
    rows = [
        (conv_id, turn, *message)
        for conv_id, chat in enumerate(samples.values())
        for turn, message in enumerate(chat)
    ]
    records = format_chats(
        table(spark, rows * 2, TURN_SCHEMA, ["key", "origin", "segment"]), TOOLS
    ).collect()
    return {list(samples)[row.conv_id]: row for row in records}


def test_chat_records_emits_each_turn_once_in_order(spark, given_dir):
    turns = defaultdict(set)
    actual = defaultdict(list)
    for row in read_rows(f"{given_dir}/conversations.parquet"):
        if row["turn"] is not None:
            turns[row["conv_id"]].add(
                (row["turn"], row["role"] or "", row["text"] or "")
            )
    for row in (
        jobs.chat_records(spark, given_dir)
        .dropna(subset="segment")
        .orderBy("segment")
        .collect()
    ):
        assert canonical(json.loads(row.record)) == row.record
        actual[row.conv_id] += [
            (message["role"] or "", message["content"])
            for message in json.loads(row.record)["messages"]
        ]
    assert actual == {
        conv_id: [turn[1:] for turn in sorted(conv_turns)]
        for conv_id, conv_turns in turns.items()
    }


def test_record_is_canonical_json(formatted):
    assert formatted["simple"].record == (
        '{"messages":[{"content":"Sum?","role":"user"},{"content":"Wait.","role":"assistant","tool_calls":'
        '[{"arguments":{"terms":[2],"unit":"é"},"id":"a","name":"add"}]},'
        '{"content":{"b":2,"z":1},"role":"tool","tool_call_id":"a"}]}'
    )
    assert formatted["simple"].problems == ["turn 1: call a $.unit: pattern"]


def test_orders_calls_after_dependencies_and_results_after_calls(formatted):
    row = formatted["ordered"]
    assert outline(row) == [
        ["a"],
        "a",
        ["c", "b"],
        "c",
        "b",
        ["d"],
        "d",
        "And?",
        ["e"],
        "e",
    ]
    assert (row.n_messages, row.n_calls, row.n_linked, row.valid) == (10, 5, 5, True)


def test_reports_cycles_and_unmet_dependencies(formatted):
    assert outline(formatted["cyclic"]) == [["c"], ["a", "b"], ["later"]]
    assert formatted["cyclic"].problems[:3] == [
        "turn 0: call c depends on later, which no call before it makes",
        "turn 0: calls depend on each other in a cycle",
        "turn 0: call c has no result",
    ]


def test_links_first_call_and_result_per_id_and_reports_others(formatted):
    row = formatted["mislinked"]
    assert (
        outline(row) == [["a", "early"], "a", "early"]
        and "first" in row.record
        and "second" not in row.record
    )
    assert row.problems == [
        "turn 0: result early precedes its call",
        "turn 1: call a reuses an id",
        "turn 1: call early unknown tool",
        "turn 2: result a answers no call",
        "turn 2: result stray answers no call",
    ]


def test_reports_malformed_tags_and_treats_user_tool_calls_as_text(formatted):
    assert outline(formatted["malformed"]) == [
        "<tool_call>open",
        make_tool_call("quoted"),
    ]
    assert formatted["malformed"].problems == ["turn 0: malformed call"] * 2 + [
        "turn 1: malformed result"
    ]


def test_splits_long_conversation_and_links_results_across_segments(spark):
    calls = [
        (1, i, "assistant", make_tool_call(f"c{i}", *[f"c{i - 1}"][: bool(i)]))
        for i in range(1_000)
    ]
    results = [(1, 1_000 + i, "tool", result(f"c{999 - i}")) for i in range(1_000)]
    rows = (
        format_chats(
            table(spark, calls + results, TURN_SCHEMA), TOOLS, segment_turns=100
        )
        .orderBy("segment")
        .collect()
    )
    assert all(row.valid for row in rows) and max(row.n_messages for row in rows) == 200
    assert sum(map(outline, rows), []) == [
        item for i in range(1_000) for item in ([f"c{i}"], f"c{i}")
    ]


def test_segments_are_nonempty_and_split_by_turn_rank_and_size_including_moved_results(
    spark, monkeypatch
):
    monkeypatch.setattr(chats, "MAX_SEGMENT_BYTES", 2_000)
    tied_turns = [(None, 0, "user", f"tie {i}") for i in range(100)]
    sparse_turns = [(1, turn, "user", str(turn)) for turn in (1_000, 2_000, 3_000)]
    calls = [(2, i, "assistant", make_tool_call(f"c{i}")) for i in range(8)]
    results = [(2, 10 + i, "tool", result(f"c{i}", "x" * 900)) for i in range(8)]
    records = defaultdict(list)
    for row in (
        format_chats(
            table(spark, tied_turns + sparse_turns + calls + results, TURN_SCHEMA),
            TOOLS,
        )
        .orderBy("segment")
        .collect()
    ):
        assert row.valid and row.n_messages and len(row.record) < 3_000
        assert row.continuation == bool(records[row.conv_id])
        records[row.conv_id].append(outline(row))
    assert len(records[None]) == 4 and sorted(sum(records[None], [])) == sorted(
        text for *_, text in tied_turns
    )
    assert records[1] == [["1000", "2000", "3000"]]
    assert sum(records[2], []) == [
        item for i in range(8) for item in ([f"c{i}"], f"c{i}")
    ]


def test_random_dependencies_and_late_results_match_reference_topological_sort(spark):
    rng = random.Random(0)
    rows = []
    expected = defaultdict(list)
    for conv_id, turn in product(range(30), range(3)):
        ids = [f"{turn}-{n}" for n in range(rng.randint(1, 6))]
        dependencies = {
            call_id: rng.sample(ids[:n], rng.randint(0, min(n, 2)))
            for n, call_id in enumerate(ids)
        }
        pending = rng.sample(ids, len(ids))
        rows.append(
            (
                conv_id,
                turn,
                "assistant",
                "".join(
                    make_tool_call(call_id, *dependencies[call_id])
                    for call_id in pending
                ),
            )
        )
        rows += [
            (conv_id, rng.randrange(3, 10**6), "tool", result(call_id))
            for call_id in ids
        ]
        while ready := [
            call_id
            for call_id in pending
            if not set(dependencies[call_id]) & set(pending)
        ]:
            expected[conv_id] += [ready, *ready]
            pending = [call_id for call_id in pending if call_id not in ready]
    records = (
        format_chats(table(spark, rows, TURN_SCHEMA), TOOLS).filter("valid").collect()
    )
    assert {row.conv_id: outline(row) for row in records} == expected


def test_handles_nulls_ties_long_texts_and_empty_input(spark):
    long_call = make_tool_call("big", arguments={"terms": [1], "unit": "<b>" * 50_000})
    rows = [(1, i, "user", text) for i, text in enumerate(EDGE_CASE_TEXTS)] + [
        (2, 0, "assistant", long_call)
    ]
    rows += [
        (None, 0, "user", "b"),
        (None, 0, "user", "a"),
        (None, 1, None, "c"),
        (None, None, "user", "d"),
    ]
    records = {
        row[:2]: row
        for row in format_chats(table(spark, rows, TURN_SCHEMA), TOOLS).collect()
    }
    assert outline(records[1, 0]) == [
        text or "" for text in EDGE_CASE_TEXTS
    ] and outline(records[2, 0]) == [["big"]]
    assert (outline(records[None, 0]), records[None, 0].problems) == (
        ["a", "b", "c"],
        ["turn 1: unknown role"],
    )
    assert (outline(records[None, None]), records[None, None].valid) == (["d"], False)
    assert format_chats(table(spark, [], TURN_SCHEMA), TOOLS).collect() == []


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        ({"terms": [0, 1.5], "unit": None, "mode": 1}, []),
        ([], ["$: type"]),
        ({"extra": 1}, ["$.terms: required", "$.extra: unexpected"]),
        (
            {"terms": [True, -1, 2]},
            ["$.terms: maxItems", "$.terms[0]: type", "$.terms[1]: minimum"],
        ),
        ({"terms": [], "mode": True}, ["$.mode: enum"]),
    ],
)
def test_schema_violations(arguments, expected):
    assert find_violations(arguments, TOOLS["add"]) == expected


@pytest.mark.parametrize(
    ("schema", "good", "bad", "expected"),
    [
        (
            {"anyOf": [{"type": "string", "format": "date"}, {"type": "null"}]},
            None,
            1,
            "$: anyOf",
        ),
        ({"oneOf": [{"minimum": 2}, {"maximum": 4}]}, 5, 3, "$: oneOf"),
        (
            {"allOf": [{"exclusiveMinimum": 0}, {"exclusiveMaximum": 1}]},
            0.5,
            1,
            "$: exclusiveMaximum",
        ),
        ({"not": {"const": 1}}, True, 1, "$: not"),
        ({"multipleOf": 0.1}, 0.3, 0.35, "$: multipleOf"),
        (
            {"uniqueItems": True},
            [1, True],
            [{"a": 1, "b": 2}, {"b": 2, "a": 1}],
            "$: uniqueItems",
        ),
        (
            {"prefixItems": [{"type": "string"}], "items": False},
            ["a"],
            ["a", "b"],
            "$[1]: unexpected",
        ),
        ({"minProperties": 1}, {"a": 1}, {}, "$: minProperties"),
        (
            {"$ref": "#/$defs/a~1b", "$defs": {"a/b": {"const": "x"}}},
            "x",
            "y",
            "$: const",
        ),
        (
            {"type": "array", "items": {"$ref": "#"}},
            [[], [[]]],
            [[], [1]],
            "$[1][0]: type",
        ),
        ({"anyOf": [{"type": "null"}, {"$ref": "#"}]}, None, 1, "$: too deep"),
    ],
)
def test_schema_composition_and_refs(schema, good, bad, expected):
    check_supported(schema)
    assert find_violations(good, schema) == [] and find_violations(bad, schema) == [
        expected
    ]


@pytest.mark.parametrize(
    "text",
    ['{"a": NaN}', '{"a": 1e999}', '{"a": "\\ud800"}', "[" * 100_000, "[1]", ""],
    ids=range(6),
)
def test_rejects_invalid_or_nonportable_json_objects(text):
    assert parse_object(text) is None


@pytest.mark.parametrize(
    ("schema", "complaint"),
    [
        ({"anyOf": [{"if": True}]}, "'if'"),
        ({"$ref": "#/$defs/lost"}, "lost"),
        ({"$ref": "other.json#"}, "other"),
    ],
)
def test_rejects_schemas_with_unsupported_keywords_or_unresolved_refs(
    spark, schema, complaint
):
    with pytest.raises(ValueError, match=complaint):
        format_chats(
            table(spark, [], TURN_SCHEMA), {"pick": {"properties": {"a": schema}}}
        )
