"""Detect faults in conversations and repair their structure at minimum edit cost.

A valid conversation is either empty, or an optional system turn followed by pairs of user and
assistant turns. Turns are grouped into *segments* of bounded length, and
:mod:`~ginigrid.llm.edit_search` receives one letter per turn rather than the text. Most
conversations fit in one segment and need a single shuffle. Longer ones use a distributed sort;
their segments are searched independently, then merged hierarchically to determine the state at each
segment boundary. As a result, no task holds more than one segment of a conversation at a time.
"""

import hashlib
import json
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from ginigrid.llm import edit_search
from ginigrid.llm.columns import text_or_empty
from ginigrid.llm.edit_search import CLOSE, DISCARDED, DONE, OTHER_ROLE, START
from ginigrid.llm.row_streams import map_rows
from ginigrid.operators.joins import lookup_join
from ginigrid.operators.sequences import sort_with_positions
from ginigrid.workspace import materialize, ship_library, store

SEGMENT_TURNS = 32

FAULT_TYPES = ("blank", "duplicate", "truncated")
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_SENTENCE_TERMINATORS = (".", "!", "?")
_TURN_COLUMNS = ("turn", "role", "text")
# `at` is the source turn's index in its segment, or null for an inserted turn. A non-null `role`
# overrides the original role.
_KEPT_TURN_TYPE = pa.struct(
    {"at": pa.int32(), "role": pa.string(), "edit": pa.string()}
)
_EDITS_TYPE = pa.struct(
    {"cost": pa.int64(), "audit": pa.string(), "kept": pa.list_(_KEPT_TURN_TYPE)}
)


@dataclass(frozen=True)
class RepairedConversations:
    """Materialized ``segments``, each with its fault counts, edits and ``repaired`` turns."""

    segments: DataFrame

    def turns(self) -> DataFrame:
        """Return one row per repaired turn.

        The columns are ``conv_id``, ``position``, ``turn``, ``role``, ``text`` and ``edit``.
        ``position`` orders the turns and may have gaps in a multi-segment conversation. ``edit`` is
        K (keep), R (rerole) or I (insert). An inserted turn has a null ``turn`` and empty text.
        """
        exploded = self.segments.select(
            "conv_id", "first_position", F.posexplode("repaired")
        )
        return exploded.selectExpr(
            "conv_id", "first_position + pos AS position", "col.*"
        )

    def report(self) -> DataFrame:
        """Return one row per conversation with its fault counts, repair ``cost`` and ``audit``.

        ``gaps`` counts the missing turn numbers between the minimum and maximum, and ``illegal``
        counts invalid role transitions between adjacent turns. ``audit`` has one letter per edit.
        """
        sorted_audits = F.sort_array(F.collect_list(F.struct("segment", "audit")))
        totals = [
            F.sum(name).alias(name)
            for name in ("gaps", *FAULT_TYPES, "illegal", "cost")
        ]
        audit = F.array_join(sorted_audits["audit"], "").alias("audit")
        return self.segments.groupBy("conv_id").agg(*totals, audit)

    def digests(self) -> DataFrame:
        """Return ``conv_id`` and the hex ``sha256`` of its repaired turns as ``role:text`` lines.

        SHA-256 cannot be merged from partial hashes, so the segments of a long conversation are
        streamed through a single task in order.
        """
        lines = F.transform(
            "repaired", lambda turn: F.concat_ws(":", turn["role"], turn["text"])
        )
        transcripts = self.segments.withColumn(
            "script", F.array_join(lines, "\n").cast("binary")
        )
        long_segments = transcripts.where("NOT is_whole").select(
            "conv_id", "segment", "script"
        )
        sorted_segments = long_segments.repartition("conv_id").sortWithinPartitions(
            "conv_id", "segment"
        )
        schema = f"conv_id {dict(long_segments.dtypes)['conv_id']}, sha256 string"
        short_digests = transcripts.where("is_whole").select(
            "conv_id", F.sha2("script", 256).alias("sha256")
        )
        return short_digests.union(
            map_rows(sorted_segments, _hash_edit_scripts, schema)
        )


def repair_conversations(
    turns: DataFrame, segment_turns: int = SEGMENT_TURNS
) -> RepairedConversations:
    """Repair rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Each turn gets the first fault that applies: *blank* if it is empty or only ASCII whitespace,
    *duplicate* if an earlier turn has the same role and text, or *truncated* if it does not end in
    ``.``, ``!`` or ``?``. The edits are Keep (cost 0), Rerole to user or assistant (3), Insert an
    empty turn (3) and Delete (4). Blank and duplicate turns must be deleted, and retaining a
    truncated turn costs an extra 3. Roles are compared by their first letter. Ties between
    minimum-cost repairs go to the audit string that sorts first in ASCII order.

    Turns are ordered by ``turn``, nulls first, then by role and text, so a repeated row counts as a
    duplicate. A null role or text is treated as empty, and all rows with a null ID form one
    conversation. Empty input gives empty results. Results do not depend on ``segment_turns``.
    """
    if segment_turns < 2:
        raise ValueError(f"a segment has at least two turns, not {segment_turns}")
    ship_library(turns.sparkSession)
    # Wrap the ID in a struct to make the join key null-safe.
    normalized = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.col("turn").cast("long").alias("turn"),
        *[text_or_empty(name).alias(name) for name in ("role", "text")],
    )
    turn_counts = normalized.groupBy("conversation").agg(F.count("*").alias("n_turns"))
    long_conversations = materialize(
        turn_counts.where(F.col("n_turns") > segment_turns)
    )
    max_turns = long_conversations.agg(F.max("n_turns")).first()[0]
    if max_turns is None:
        segments = _segment_short_conversations(normalized)
    else:
        with_counts = lookup_join(
            normalized, long_conversations, ["conversation"], matches="n_turns"
        )
        long_segments = _segment_long_conversations(
            with_counts.where("n_turns IS NOT NULL"), segment_turns, max_turns
        )
        segments = _segment_short_conversations(
            with_counts.where("n_turns IS NULL")
        ).unionByName(long_segments)
    return RepairedConversations(
        store(_repair_segments(segments, segment_turns), "conversations")
    )


def _segment_short_conversations(turns: DataFrame) -> DataFrame:
    """Build one segment per conversation; each conversation must fit in a single segment."""
    sorted_turns = F.sort_array(F.collect_list(F.struct(*_TURN_COLUMNS))).alias("turns")

    def flag_fault(turn: Column, index: Column) -> Column:
        def is_duplicate_of(earlier: Column) -> Column:
            return (earlier["role"] == turn["role"]) & (earlier["text"] == turn["text"])

        return _with_fault(turn, F.exists(F.slice("turns", 1, index), is_duplicate_of))

    segments = turns.groupBy("conversation").agg(sorted_turns)
    return segments.withColumn("turns", F.transform("turns", flag_fault)).withColumns(
        {
            "segment": F.lit(0),
            "shape": _encode_turn_pattern(closes=F.lit(True)),
            "before": F.lit(None).cast("struct<turn: bigint, role: string>"),
            "start": F.lit(START),
            "goal": F.lit(DONE),
        }
    )


def _segment_long_conversations(
    turns: DataFrame, segment_turns: int, max_turns: int
) -> DataFrame:
    """Split long conversations into segments, each with its preceding turn and boundary states."""
    segment_key = ["conversation", "segment"]
    numbered = sort_with_positions(turns, ["conversation"], *_TURN_COLUMNS)
    segment = F.expr(f"(position - 1) DIV {segment_turns}").alias("segment")
    first_occurrences = (
        numbered.groupBy("conversation", "role", F.unhex(F.sha2("text", 256)))
        .agg(F.min("position").alias("position"))
        .groupBy("conversation", segment)
        .agg(F.collect_list("position").alias("firsts"))
    )
    grouped = numbered.groupBy("conversation", segment).agg(
        F.sort_array(F.collect_list(F.struct("position", *_TURN_COLUMNS))).alias(
            "turns"
        ),
        F.expr("bool_or(position = n_turns) AS is_last"),
    )

    def flag_fault(turn: Column) -> Column:
        is_first = F.coalesce(
            F.array_contains("firsts", turn["position"]), F.lit(False)
        )
        return _with_fault(turn.dropFields("position"), ~is_first)

    flagged = grouped.join(first_occurrences, segment_key, "left").withColumn(
        "turns", F.transform("turns", flag_fault)
    )
    last_turn = F.element_at("turns", -1).dropFields("text", "fault").alias("last")
    shape = _encode_turn_pattern(closes=F.col("is_last")).alias("shape")
    segments = store(
        flagged.select(*segment_key, "turns", shape, last_turn), "segments"
    )
    preceding_turns = segments.selectExpr(
        "conversation", "segment + 1 AS segment", "last AS before"
    )
    steps = segments.select(
        *segment_key, _apply_row_udf(_merge_turns, pa.string(), "shape").alias("step")
    )
    states = _compute_boundary_states(
        steps, math.ceil(max_turns / segment_turns), segment_turns
    )
    return (
        segments.drop("last")
        .join(preceding_turns, segment_key, "left")
        .join(states, segment_key)
    )


def _compute_boundary_states(
    steps: DataFrame, max_steps: int, fan_in: int
) -> DataFrame:
    """Compute the ``start`` and ``goal`` state of each step using a tree reduction.

    Each conversation has at most ``max_steps`` steps. Every group of ``fan_in`` steps is merged
    into one step of the parent level, which determines the start and goal of the group's search.
    """
    segment_key = ["conversation", "segment"]
    sorted_steps = F.sort_array(F.collect_list(F.struct("member", "step")))[
        "step"
    ].alias("steps")
    keyed_steps = steps.selectExpr(
        "conversation", f"segment DIV {fan_in} AS segment", "segment AS member", "step"
    )
    groups = materialize(keyed_steps.groupBy(*segment_key).agg(sorted_steps))
    if max_steps <= fan_in:
        with_states = groups.withColumns({"start": F.lit(START), "goal": F.lit(DONE)})
    else:
        parent_steps = groups.select(
            *segment_key,
            _apply_row_udf(_merge_steps, pa.string(), "steps").alias("step"),
        )
        with_states = groups.join(
            _compute_boundary_states(
                parent_steps, math.ceil(max_steps / fan_in), fan_in
            ),
            segment_key,
        )
    state_pairs = _apply_row_udf(
        _compute_state_pairs, pa.list_(pa.list_(pa.int32())), "steps", "start", "goal"
    )
    return with_states.select(*segment_key, F.posexplode(state_pairs)).selectExpr(
        "conversation",
        f"segment * {fan_in} + pos AS segment",
        "col[0] AS start",
        "col[1] AS goal",
    )


def _repair_segments(segments: DataFrame, segment_turns: int) -> DataFrame:
    """Count each segment's faults, then find and apply its minimum-cost edits."""

    def get_previous_field(index: Column, name: str) -> Column:
        return F.when(index == 0, F.col("before")[name]).otherwise(
            F.get("turns", index - 1)[name]
        )

    def count_missing_turns(turn: Column, index: Column) -> Column:
        return F.greatest(
            F.try_subtract(turn["turn"], get_previous_field(index, "turn")) - 1,
            F.lit(0),
        )

    def is_invalid_transition(turn: Column, index: Column) -> Column:
        initials = [
            F.substring(role, 1, 1)
            for role in (get_previous_field(index, "role"), turn["role"])
        ]
        return ~F.concat(*initials).isin(*VALID_ROLE_TRANSITIONS)

    def apply_edit(edit: Column) -> Column:
        turn = F.get("turns", edit["at"])
        return F.struct(
            turn["turn"].alias("turn"),
            F.coalesce(edit["role"], turn["role"]).alias("role"),
            F.coalesce(turn["text"], F.lit("")).alias("text"),
            edit["edit"].alias("edit"),
        )

    gaps = F.aggregate(
        F.transform("turns", count_missing_turns),
        F.lit(0).cast("long"),
        lambda acc, x: acc + x,
    )
    return segments.withColumn(
        "edits", _apply_row_udf(_find_edits, _EDITS_TYPE, "shape", "start", "goal")
    ).select(
        "conversation.conv_id",
        "segment",
        # Each turn yields at most two repaired turns, and closing the conversation can add one.
        (F.col("segment").cast("long") * (2 * segment_turns + 1)).alias(
            "first_position"
        ),
        F.expr(f"segment = 0 AND goal = {DONE} AS is_whole"),
        gaps.alias("gaps"),
        *[
            F.expr(f"size(filter(turns, t -> t.fault = '{name}')) AS {name}")
            for name in FAULT_TYPES
        ],
        F.size(F.filter("turns", is_invalid_transition)).alias("illegal"),
        "edits.cost",
        "edits.audit",
        F.transform("edits.kept", apply_edit).alias("repaired"),
    )


def _with_fault(turn: Column, is_duplicate: Column) -> Column:
    last_char = F.right(F.rtrim(turn["text"], F.lit(_WHITE_SPACE)), F.lit(1))
    blank, duplicate, truncated = FAULT_TYPES
    fault = F.when(last_char == "", blank).when(is_duplicate, duplicate)
    return turn.withField(
        "fault", fault.when(~last_char.isin(*_SENTENCE_TERMINATORS), truncated)
    )


def _encode_turn_pattern(closes: Column) -> Column:
    def encode_turn(turn: Column) -> Column:
        initial = F.substring(turn["role"], 1, 1)
        role_code = F.when(initial.isin("s", "u", "a"), initial).otherwise(OTHER_ROLE)
        code_if_valid = F.when(turn["fault"].isNull(), role_code)
        return code_if_valid.when(
            turn["fault"] == "truncated", F.upper(role_code)
        ).otherwise(DISCARDED)

    return F.concat_ws("", F.transform("turns", encode_turn), F.when(closes, CLOSE))


def _apply_row_udf(func: Callable, return_type: pa.DataType, *columns: str) -> Column:
    @F.arrow_udf(from_arrow_type(return_type))
    def apply_to_batch(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(array.to_pylist() for array in arrays))), return_type
        )

    return apply_to_batch(*columns)


def _merge_turns(shape: str) -> str:
    return json.dumps(edit_search.merge_steps(edit_search.build_steps(shape)))


def _merge_steps(steps: list[str]) -> str:
    return json.dumps(edit_search.merge_steps(list(map(json.loads, steps))))


def _compute_state_pairs(
    steps: list[str], start: int, goal: int
) -> list[tuple[int, ...]]:
    states = edit_search.find_min_cost_path(
        list(map(json.loads, steps)), start, goal
    ).states
    return [states[i : i + 2] for i in range(len(steps))]


def _find_edits(shape: str, start: int, goal: int) -> dict:
    path = edit_search.cheapest_edits(shape, start, goal)
    output_turns, turn_index, state = [], 0, start
    for edit in path.audit:
        role, next_state = edit_search.expected_role(state)
        if edit == "I":
            output_turns.append((None, role, edit))
            state = next_state
            continue
        if edit != "D":
            output_turns.append((turn_index, role if edit == "R" else None, edit))
        turn_index += 1
        state = path.states[turn_index]
    return {"cost": path.cost, "audit": path.audit, "kept": output_turns}


def _hash_edit_scripts(segments: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, conv_segments in groupby(segments, itemgetter(0)):
        digest, separator = hashlib.sha256(), b""
        for *_, transcript in conv_segments:
            if transcript:
                digest.update(separator + transcript)
                separator = b"\n"
        yield conv_id, digest.hexdigest()
