"""Format conversations as canonical JSON records, with every tool call linked to its result.

An assistant turn calls tools with ``<tool_call>{"id": ..., "name": ..., "arguments": {...}}</tool_call>``, and may list
a call's dependencies by id under ``"depends_on"``. A turn with role ``tool`` responds with
``<tool_result>{"id": ..., "content": ...}</tool_result>``, at any later point and in any order. Calls, results and
dependencies are matched by hash joins on the id, so a whole conversation never has to fit in one task: it is written
in segments of turns, and each result is moved to the segment of its call.
"""

import re
from collections.abc import Callable, Iterator, Mapping
from graphlib import CycleError, TopologicalSorter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tidewell.functions.strings import find_all
from tidewell.llm.tool_schemas import (
    canonical,
    check_supported,
    parse_object,
    find_violations,
)
from tidewell.operators.joins import broadcast_if_small, semi_join
from tidewell.operators.ordering import running_totals
from tidewell.runtime import materialize, materialize_with_metrics

CALL, RESULT = (
    f"(?s)<{tag}>((?:[^<]++|<(?!/?{tag}>))*+)</{tag}>"
    for tag in ("tool_call", "tool_result")
)

RECORD_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "segment": pa.int64(),
        "first_turn": pa.int64(),
        "n_messages": pa.int64(),
        "n_calls": pa.int64(),
        "n_linked": pa.int64(),
        "problems": pa.list_(pa.string()),
        "record": pa.string(),
    }
)
RECORDS_PER_BATCH = 256
MAX_SEGMENT_BYTES = 16 << 20
TURN_BYTES = 64


def _extract_tagged_objects(turns: DataFrame, role: str, pattern: str) -> DataFrame:
    """Extract the tagged objects that have an id, with their turn, position within the turn and dependencies."""
    bodies = turns.where(F.col("role") == role).select(
        "conv_id",
        "turn",
        F.xxhash64("text").alias("version"),
        F.posexplode(find_all("text", pattern, 1)),
    )
    header = F.from_json("col", "id string, depends_on array<string>")
    origin = F.struct("turn", "version", F.col("pos").alias("place"))
    return bodies.select(
        "conv_id",
        origin.alias("origin"),
        F.col("col").alias("body"),
        header.alias("head"),
    ).where("head.id is not null")


def _resolve_tool_references(turns: DataFrame) -> DataFrame:
    """Resolve references that may cross segments, returning facts keyed by the ``origin`` of a call or result.

    The first call with an id is marked ``owner`` and linked to the first result with that id, marked ``claimed``.
    A dependency is marked ``met`` if its owner is in an earlier turn.
    """
    calls = _extract_tagged_objects(turns, "assistant", CALL)
    results = _extract_tagged_objects(turns, "tool", RESULT)
    join_key = F.struct("conv_id", F.col("head.id").alias("id")).alias("key")
    first_calls = calls.groupBy(join_key).agg(F.min("origin").alias("call"))
    first_results = results.groupBy(join_key).agg(
        F.min(F.struct("origin", "body")).alias("result")
    )
    linked = first_calls.join(
        first_results.hint("shuffle_hash"), "key", "left"
    ).selectExpr(
        "key.conv_id",
        """inline(array(
            named_struct('origin', call, 'kind', 'owner', 'detail', result.body),
            named_struct('origin', result.origin, 'kind', 'claimed', 'detail', if(result.origin < call, 'early', null))
        ))""",
    )
    deps = calls.select("conv_id", "origin", F.explode("head.depends_on").alias("id"))
    matched_deps = deps.withColumn("key", F.struct("conv_id", "id")).join(
        first_calls.hint("shuffle_hash"), "key"
    )
    return linked.where("origin is not null").union(
        matched_deps.where("call.turn < origin.turn").select(
            "conv_id", "origin", F.lit("met"), "id"
        )
    )


def _assign_segments(rows: DataFrame, segment_turns: int) -> DataFrame:
    """Assign each distinct turn a ``segment`` based on the cumulative weight within its conversation.

    A turn's weight reflects the size of its text and linked results, and is at least ``1 / segment_turns`` of a
    segment's capacity.
    """
    n_bytes = F.max(F.octet_length("said.text")) + F.coalesce(
        F.sum(F.octet_length("fact.detail")), F.lit(0)
    )
    weight = F.greatest(
        (n_bytes + TURN_BYTES) * segment_turns, F.lit(MAX_SEGMENT_BYTES)
    ).alias("weight")
    weights = materialize(rows.groupBy("conversation", "turn", "version").agg(weight))
    cumulative_weights = running_totals(
        weights, ["conversation"], ["turn", "version"], {"so_far": F.col("weight")}
    )
    segment = f"(so_far - weight) div {MAX_SEGMENT_BYTES * segment_turns} as segment"
    return cumulative_weights.selectExpr("conversation", "turn", "version", segment)


def _build_segments(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Aggregate ``turns`` and ``facts`` per segment; only conversations that exceed one segment are ranked."""
    messages = turns.selectExpr(
        "conv_id",
        "turn",
        "xxhash64(text) as version",
        "struct(turn, role, text, version) as said",
    )
    facts = _resolve_tool_references(turns).selectExpr(
        "conv_id",
        "origin.turn",
        "origin.version",
        "struct(origin, kind, detail) as fact",
    )
    # Wrap the id in a struct to make the join key null-safe.
    conv_key = F.struct("conv_id").alias("conversation")
    rows = messages.unionByName(materialize(facts), allowMissingColumns=True).select(
        "*", conv_key
    )
    is_long = (F.count("*") > segment_turns) | (
        F.sum(F.octet_length("text") + TURN_BYTES) > MAX_SEGMENT_BYTES
    )
    sizes = turns.groupBy(conv_key).agg(
        is_long.alias("is_long"), F.count("*").alias("n")
    )
    long_convs, (n_turns,) = materialize_with_metrics(
        sizes.where("is_long"), n_turns=F.sum("n")
    )
    if n_turns:
        rows_to_split = semi_join(
            rows.dropna(subset="turn"),
            broadcast_if_small(long_convs, n_turns),
            ["conversation"],
        )
        assignments = broadcast_if_small(
            _assign_segments(rows_to_split, segment_turns), n_turns
        )
        rows = rows.join(assignments, ["conversation", "turn", "version"], "left")
    segment = F.when(
        F.isnotnull("turn"),
        F.coalesce("segment", F.lit(0)) if n_turns else F.expr("0L"),
    ).alias("segment")
    null_turn_key = F.when(F.isnull("turn"), F.col("version")).alias("apart")
    segments = rows.groupBy("conv_id", segment, null_turn_key).agg(
        F.min("turn").alias("first_turn"),
        F.sort_array(F.collect_set("said")).alias("turns"),
        F.collect_set("fact").alias("facts"),
    )
    return segments.drop("apart")


class _ChatRecord:
    """Accumulator for the messages and validation problems of one segment."""

    def __init__(self, facts: list[dict], tools: Mapping[str, Mapping]):
        self.tools = tools
        self.messages = []
        self.problems = []
        self.n_calls = 0
        self.n_linked = 0
        self.facts: dict[tuple, list] = {}
        for fact in facts:
            self.facts.setdefault((*fact["origin"].values(), fact["kind"]), []).append(
                fact["detail"]
            )

    def add(self, turn: int | None, version: int, role: str | None, text: str) -> None:
        def report(problem: str) -> None:
            self.problems.append(f"turn {turn}: {problem}")

        if role not in ("system", "user", "assistant", "tool"):
            report("unknown role")
        if turn is None:
            report("unnumbered")
        pattern = {"assistant": CALL, "tool": RESULT}.get(role)
        parts = re.split(pattern, text) if pattern else [text]
        content = "".join(parts[::2]).strip() if len(parts) > 1 else text
        calls = {}
        for position, body in enumerate(parts[1::2]):
            origin = turn, version, position
            call_results, met_deps, claims = (
                self.facts.get((*origin, kind), [])
                for kind in ("owner", "met", "claimed")
            )
            parsed = parse_object(body)
            if not _is_well_formed(parsed, role):
                report(f"malformed {'call' if role == 'assistant' else 'result'}")
            elif role == "tool":
                if claims != [None]:
                    report(
                        f"result {parsed['id']} {'precedes its call' if claims else 'answers no call'}"
                    )
            elif call_results:
                pending_deps = set(parsed.get("depends_on", [])) - set(met_deps)
                calls[parsed["id"]] = parsed | {
                    "result": call_results[0],
                    "waits_for": pending_deps,
                }
            else:
                report(f"call {parsed['id']} reuses an id")

        for call_ids in _group_calls_topologically(calls, report):
            self._add_wave(content, [calls[call_id] for call_id in call_ids], report)
            content = ""
        if content or len(parts) == 1:
            self.messages.append({"role": role, "content": content})

    def _add_wave(
        self, content: str, calls: list[dict], report: Callable[[str], None]
    ) -> None:
        """Append calls that can run in parallel as one assistant message, followed by their results."""
        requests = [
            {
                "id": call["id"],
                "name": call["name"],
                "arguments": _parse_arguments(call),
            }
            for call in calls
        ]
        self.messages.append(
            {"role": "assistant", "content": content, "tool_calls": requests}
        )
        self.n_calls += len(calls)
        for call, request in zip(calls, requests):
            schema = self.tools.get(call["name"])
            for violation in (
                ["unknown tool"]
                if schema is None
                else find_violations(request["arguments"], schema)
            ):
                report(f"call {call['id']} {violation}")
            result = call["result"] and parse_object(call["result"])
            if _is_well_formed(result, "tool"):
                self.messages.append(
                    {
                        "role": "tool",
                        "tool_call_id": call["id"],
                        "content": result.get("content"),
                    }
                )
                self.n_linked += 1
            else:
                report(f"call {call['id']} has no result")


def _is_well_formed(found: dict | None, role: str) -> bool:
    if not found or not isinstance(deps := found.get("depends_on", []), list):
        return False
    identifiers = [found.get("id"), *deps] + [found.get("name")] * (role == "assistant")
    return all(isinstance(identifier, str) for identifier in identifiers)


def _parse_arguments(call: dict):
    """Return a call's arguments, parsing them if they are an object encoded as a JSON string."""
    arguments = call.get("arguments", {})
    parsed = parse_object(arguments) if isinstance(arguments, str) else None
    return arguments if parsed is None else parsed


def _group_calls_topologically(
    calls: Mapping[str, dict], report: Callable[[str], None]
) -> Iterator[list[str]]:
    """Yield a turn's call ids by topological level, each in source order; calls blocked by a cycle come last."""
    for call_id, call in calls.items():
        for missing in sorted(call["waits_for"] - calls.keys()):
            report(
                f"call {call_id} depends on {missing}, which no call before it makes"
            )
    sorter = TopologicalSorter(
        {call_id: call["waits_for"] & calls.keys() for call_id, call in calls.items()}
    )
    pending = {call_id: position for position, call_id in enumerate(calls)}
    try:
        sorter.prepare()
    except CycleError:
        report("calls depend on each other in a cycle")
    while ready := sorter.get_ready():
        yield sorted(ready, key=pending.pop)
        sorter.done(*ready)
    if pending:
        yield list(pending)


def format_chats(
    conversations: DataFrame, tools: Mapping[str, Mapping], segment_turns: int = 512
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one JSON ``record`` per ``segment`` of turns.

    ``tools`` maps each tool's name to the JSON Schema of its arguments. A record is ``{"messages": [...]}``. A turn's
    calls are split into groups that depend only on earlier groups; each becomes an assistant message followed by its
    results. Each row also has ``first_turn``, ``n_messages``, ``n_calls``, ``n_linked``, a list of ``problems``, and
    ``valid``, which is true if that list is empty. Malformed tags, calls that reuse an id and results without a call
    are reported and dropped. A segment ends after ``segment_turns`` turns, regardless of their numbering, or with the
    turn that takes it past ``MAX_SEGMENT_BYTES``, including linked results. Segments after the first are flagged as a
    ``continuation``. A segment with neither messages nor problems produces no record.

    Identical rows are deduplicated, and distinct rows with the same turn number are ordered by role and text. Null
    text is treated as empty. Null or unknown roles are kept and reported; so are turns without a number, each in its
    own record with a null segment. Rows with a null ``conv_id`` form one conversation, and empty input returns no rows.
    """
    for schema in tools.values():
        check_supported(schema)
    turns = conversations.selectExpr(
        "bigint(conv_id) conv_id", "bigint(turn) turn", "role", "ifnull(text, '') text"
    )

    def format_segment(segment: dict) -> dict:
        record = _ChatRecord(segment["facts"], tools)
        for turn in segment["turns"]:
            record.add(**turn)
        counts = {
            "n_messages": len(record.messages),
            "n_calls": record.n_calls,
            "n_linked": record.n_linked,
        }
        return (
            segment
            | counts
            | {
                "problems": record.problems,
                "record": canonical({"messages": record.messages}),
            }
        )

    def format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), RECORDS_PER_BATCH):
                formatted = [
                    format_segment(segment)
                    for segment in batch.slice(start, RECORDS_PER_BATCH).to_pylist()
                ]
                non_empty = [
                    row for row in formatted if row["n_messages"] or row["problems"]
                ]
                yield pa.RecordBatch.from_pylist(non_empty, RECORD_SCHEMA)

    records = _build_segments(turns, segment_turns).mapInArrow(
        format_batches, from_arrow_schema(RECORD_SCHEMA)
    )
    return records.selectExpr(
        "*",
        "size(problems) = 0 as valid",
        "coalesce(segment > 0, false) as continuation",
    )
