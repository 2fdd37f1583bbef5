"""Repair conversation structure with a minimum-cost edit script.

Spark detects each turn's fault and encodes the turn as a one-letter kind code. Only these codes are
passed to Python, where Hirschberg's algorithm computes the edits. A short conversation is shuffled
once and forms a single *block* of turns. A long one is split into multiple blocks: each block is
collapsed into a single stage, the same algorithm finds the optimal states at the block boundaries,
and the edits for each block are then computed in parallel.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    get,
    greatest,
    lag,
    left,
    lit,
    nullif,
    posexplode,
    right,
    rtrim,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_subtract,
    unhex,
    upper,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from visitweave.llm import dialogue
from visitweave.llm.dialogue import DELETE, INSERT, START, EditCosts, EditPlanner
from visitweave.llm.digests import EMPTY_SHA256, joined_sha256
from visitweave.llm.hirschberg import Transition, Stage, as_one_stage, crossings
from visitweave.llm.turns import distinct_conv_ids, number_turns, normalize_turns
from visitweave.operators.skew import null_safe_join, salted_join
from visitweave.storage import materialize_to_parquet

BLOCK_TURNS = 1024
FAULT_TYPES = ("blank", "duplicate", "truncated")

_ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
_SENTENCE_TERMINATORS = (".", "!", "?")
_BLOCK_KEYS = ["conv_id", "block"]
_TRANSITIONS_TYPE = pa.list_(
    pa.struct({"source": pa.int32(), "target": pa.int32(), "cost": pa.int64()})
)
_BOUNDARY_STATES_TYPE = pa.list_(pa.struct({"entry": pa.int32(), "goal": pa.int32()}))
_EDIT_SCRIPT_TYPE = pa.list_(
    pa.struct(
        {
            "at": pa.int32(),
            "edit": pa.string(),
            "new_role": pa.string(),
            "cost": pa.int64(),
        }
    )
)


def plan_repairs(
    conversations: DataFrame,
    costs: EditCosts = EditCosts(),
    block_turns: int = BLOCK_TURNS,
) -> DataFrame:
    """Compute the minimum-cost edits that make each conversation well-formed per `dialogue`.

    A turn's fault is the first that applies: `blank` (only ASCII whitespace), `duplicate` (same role
    and text as an earlier turn in the conversation) or `truncated` (does not end in `.`, `!` or
    `?`). Blank and duplicate turns are deleted. Other turns are kept, deleted or reassigned the
    expected role, and empty turns may be inserted. Cost ties are broken in favor of the script
    whose edit codes sort first in ASCII order.

    Turns are ordered by `turn` (nulls first), then by role and text. A null role or text is treated
    as empty, long texts are evaluated in full, and repeated rows count as duplicates. Rows with a
    null `conv_id` form one conversation. Empty input returns no rows. Other columns are ignored.

    Returns:
        One row per `conv_id` and `block` of at most `block_turns` turns. The block size does not
        affect the edits; `is_whole` is true when the block is the entire conversation. Each element
        of the `edits` array holds the `edit` code (`K`eep, `R`erole, `D`elete or `I`nsert), its
        `cost`, the resulting `role` and `text`, and diagnostics for the original turn: `turn`,
        `old_role`, `fault`, the `gap` in turn numbers before it, and whether the role transition
        from the previous turn was `illegal`.
    """
    if block_turns < 2:
        raise ValueError("A block needs room for two turns.")
    planner = EditPlanner(costs)
    short_turns, long_turns = number_turns(
        normalize_turns(conversations), block_turns, "role", "text"
    )
    plan = _compute_block_edits(_block_short_conversations(short_turns), planner)
    if long_turns is None:
        return plan
    return plan.unionByName(
        _compute_block_edits(
            _block_long_conversations(long_turns, planner, block_turns), planner
        )
    )


def apply_repairs(plan: DataFrame) -> DataFrame:
    """Apply the edits from `plan_repairs` and renumber each conversation's turns from 0."""
    blocks = plan.select(
        *_BLOCK_KEYS, "is_whole", _non_delete_edits().alias("remaining")
    )
    block_window = Window.partitionBy("conv_id").orderBy("block")
    preceding_blocks = block_window.rowsBetween(Window.unboundedPreceding, -1)
    sizes = blocks.where("NOT is_whole").select(
        *_BLOCK_KEYS, size("remaining").alias("size")
    )
    offsets = sizes.select(
        *_BLOCK_KEYS, F.sum("size").over(preceding_blocks).alias("offset")
    )
    turns = null_safe_join(blocks, offsets, _BLOCK_KEYS, "left").select(
        "conv_id", "offset", posexplode("remaining").alias("at", "edit")
    )
    turn_number = coalesce("offset", lit(0)) + col("at")
    return turns.select("conv_id", turn_number.alias("turn"), "edit.role", "edit.text")


def build_repair_report(
    plan: DataFrame, conv_ids: DataFrame | None = None
) -> DataFrame:
    """Summarize the faults and edits from `plan_repairs`, one row per conversation.

    Returns `conv_id`, the `gaps` in its turn numbers, the counts of each fault and of `illegal`
    role transitions, the total `cost`, the concatenated edit codes as `audit`, and
    `repaired_sha256`, the digest of the repaired turns as `role:text` lines. Conversations that
    appear only in `conv_ids` get zeros, an empty audit and the digest of the empty string.
    """

    def array_sum(values: Column) -> Column:
        return aggregate(
            array_compact(values), lit(0).cast("long"), lambda acc, x: acc + x
        )

    def count_matches(values: Column, target: object) -> Column:
        return size(F.filter(values, lambda value: value == target)).cast("long")

    edits = col("edits")
    metrics = {
        "gaps": array_sum(edits.gap),
        **{fault: count_matches(edits.fault, fault) for fault in FAULT_TYPES},
        "illegal": count_matches(edits.illegal, True),
        "cost": array_sum(edits.cost),
    }
    lines = transform(
        _non_delete_edits(), lambda edit: concat(edit.role, lit(":"), edit.text)
    )
    text = array_join(lines, "\n")
    blocks = plan.select(
        *_BLOCK_KEYS,
        *(value.alias(name) for name, value in metrics.items()),
        array_join(edits.edit, "").alias("audit"),
        when(col("is_whole"), sha2(text, 256)).alias("sha256"),
    )
    block_texts = plan.where("NOT is_whole").select(
        *_BLOCK_KEYS, nullif(text, lit("")).alias("piece")
    )
    partials = blocks.unionByName(
        joined_sha256(block_texts, *_BLOCK_KEYS, "\n"), allowMissingColumns=True
    )
    if conv_ids is not None:
        partials = partials.unionByName(
            distinct_conv_ids(conv_ids), allowMissingColumns=True
        )
    audits = sort_array(collect_list(struct("block", "audit")))
    return partials.groupBy("conv_id").agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in metrics),
        array_join(audits.audit, "").alias("audit"),
        coalesce(F.max("sha256"), lit(EMPTY_SHA256)).alias("repaired_sha256"),
    )


def _non_delete_edits() -> Column:
    return F.filter("edits", lambda edit: edit.edit != DELETE)


def _block_short_conversations(turns: DataFrame) -> DataFrame:
    """Aggregate each short conversation into one block, reusing the input partitioning throughout."""
    turn_window = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    duplicate_window = Window.partitionBy("conv_id", "role", "text")
    context_columns = {
        "previous": lag(struct("turn", "role")).over(turn_window),
        "first_position": F.min("position").over(duplicate_window),
        "block": lit(0).cast("long"),
    }
    blocks = _aggregate_blocks(turns.withColumns(context_columns))
    return blocks.withColumns(
        {
            "kinds": concat("kinds", lit(dialogue.END)),
            "entry": lit(START),
            "goal": lit(START),
            "is_whole": lit(True),
        }
    )


def _block_long_conversations(
    turns: DataFrame, planner: EditPlanner, block_turns: int
) -> DataFrame:
    """Split long conversations into blocks, each with the start and end states of its edit script."""
    content_hash = unhex(sha2(to_json(struct("conv_id", "role", "text")), 256))
    turns = materialize_to_parquet(
        turns.withColumn("content", content_hash), "numbered-turns"
    )
    first_positions = turns.groupBy("content").agg(
        F.min("position").alias("first_position")
    )
    previous_turns = turns.select(
        "conv_id",
        (col("position") + 1).alias("position"),
        struct("turn", "role").alias("previous"),
    )
    last_positions = turns.groupBy("conv_id").agg(F.max("position").alias("position"))
    last_positions = last_positions.withColumn(
        "block", expr(f"position DIV {block_turns}")
    )
    turns = salted_join(turns, first_positions, ["content"], spread_by="position")
    turns = null_safe_join(turns, previous_turns, ["conv_id", "position"], "left")
    blocks = _aggregate_blocks(
        turns.withColumn("block", expr(f"position DIV {block_turns}"))
    )
    end_marker = when(col("position").isNotNull(), dialogue.END)
    blocks = null_safe_join(blocks, last_positions, _BLOCK_KEYS, "left")
    blocks = materialize_to_parquet(
        blocks.withColumn("kinds", concat_ws("", "kinds", end_marker)), "turn-blocks"
    )

    @arrow_udf(from_arrow_type(_TRANSITIONS_TYPE))
    def collapse_stages(kinds: pa.Array) -> pa.Array:
        return pa.array(
            [as_one_stage(planner.stages(codes)) for codes in kinds.to_pylist()],
            _TRANSITIONS_TYPE,
        )

    stages = blocks.select(*_BLOCK_KEYS, collapse_stages("kinds").alias("stage"))
    blocks_with_states = null_safe_join(
        blocks, _resolve_boundary_states(stages, block_turns), _BLOCK_KEYS, "inner"
    )
    return blocks_with_states.withColumn("is_whole", lit(False))


def _resolve_boundary_states(blocks: DataFrame, fan_out: int) -> DataFrame:
    """Compute each block's `entry` and `goal` states from its `stage`.

    Blocks are grouped recursively, `fan_out` at a time, until each conversation fits in one group.
    """

    def decode_stages(groups: pa.Array) -> Iterator[list[Stage]]:
        for group in groups:
            yield [
                [Transition(**transition) for transition in stage]
                for stage in group.as_py()
            ]

    @arrow_udf(from_arrow_type(_TRANSITIONS_TYPE))
    def collapse_stages(groups: pa.Array) -> pa.Array:
        return pa.array(
            list(map(as_one_stage, decode_stages(groups))), _TRANSITIONS_TYPE
        )

    @arrow_udf(from_arrow_type(_BOUNDARY_STATES_TYPE))
    def find_boundary_states(
        groups: pa.Array, entries: pa.Array, goals: pa.Array
    ) -> pa.Array:
        paths = map(
            crossings, decode_stages(groups), entries.to_pylist(), goals.to_pylist()
        )
        return pa.array(list(map(list, paths)), _BOUNDARY_STATES_TYPE)

    sorted_blocks = sort_array(collect_list(struct("block", "stage")))
    groups = blocks.groupBy("conv_id", expr(f"block DIV {fan_out}")).agg(
        sorted_blocks.stage
    )
    groups = materialize_to_parquet(groups.toDF(*_BLOCK_KEYS, "stages"), "block-stages")
    if groups.where("block > 0").isEmpty():
        groups = groups.withColumns({"entry": lit(START), "goal": lit(START)})
    else:
        group_states = _resolve_boundary_states(
            groups.select(*_BLOCK_KEYS, collapse_stages("stages").alias("stage")),
            fan_out,
        )
        groups = null_safe_join(groups, group_states, _BLOCK_KEYS, "inner")
    block_states = groups.select(
        *_BLOCK_KEYS, posexplode(find_boundary_states("stages", "entry", "goal"))
    )
    return block_states.select(
        "conv_id", (col("block") * fan_out + col("pos")).alias("block"), "col.*"
    )


def _aggregate_blocks(turns: DataFrame) -> DataFrame:
    """Classify turns using their `previous` and `first_position` columns, and group them by `block`."""
    last_char = right(rtrim("text", lit(_ASCII_WHITESPACE)), lit(1))
    fault = (
        when(col("last_sign") == "", "blank")
        .when(col("position") > col("first_position"), "duplicate")
        .when(~col("last_sign").isin(*_SENTENCE_TERMINATORS), "truncated")
    )
    role_initial = left("role", lit(1))
    role_code = when(role_initial.isin(*dialogue.ROLE_CODES), role_initial).otherwise(
        dialogue.OTHER_ROLE
    )
    kind = (
        when(col("fault").isNull(), role_code)
        .when(col("fault") == "truncated", upper(role_code))
        .otherwise(dialogue.UNUSABLE)
    )
    role_pair = concat(left("previous.role", lit(1)), role_initial)
    classified_turn = struct(
        "position",
        "turn",
        "role",
        "text",
        "fault",
        kind.alias("kind"),
        greatest(try_subtract("turn", "previous.turn") - 1, lit(0)).alias("gap"),
        coalesce(~role_pair.isin(*dialogue.VALID_ROLE_PAIRS), lit(False)).alias(
            "illegal"
        ),
    )
    return (
        turns.withColumn("last_sign", last_char)
        .withColumn("fault", fault)
        .groupBy(*_BLOCK_KEYS)
        .agg(sort_array(collect_list(classified_turn)).alias("turns"))
        .withColumn("kinds", array_join("turns.kind", ""))
    )


def _compute_block_edits(blocks: DataFrame, planner: EditPlanner) -> DataFrame:
    @arrow_udf(from_arrow_type(_EDIT_SCRIPT_TYPE))
    def compute_scripts(
        kinds: pa.Array, entries: pa.Array, goals: pa.Array
    ) -> pa.Array:
        # Most conversations share a kind sequence with many others, so solve each distinct input once.
        index_by_key: dict[tuple[str, int, int], int] = {}
        rows = zip(kinds.to_pylist(), entries.to_pylist(), goals.to_pylist())
        indices = pa.array(
            [index_by_key.setdefault(key, len(index_by_key)) for key in rows],
            pa.int32(),
        )
        scripts = [
            [(position, *edit) for position, edit in planner.script(*key)]
            for key in index_by_key
        ]
        return pa.array(scripts, _EDIT_SCRIPT_TYPE).take(indices)

    def apply_edit(step: Column) -> Column:
        original_turn = get("turns", when(step.edit != INSERT, step.at))
        return struct(
            step.edit.alias("edit"),
            step.cost.alias("cost"),
            coalesce(step.new_role, original_turn.role).alias("role"),
            coalesce(original_turn.text, lit("")).alias("text"),
            original_turn.role.alias("old_role"),
            *(
                original_turn[name].alias(name)
                for name in ("turn", "fault", "gap", "illegal")
            ),
        )

    blocks_with_scripts = blocks.withColumn(
        "script", compute_scripts("kinds", "entry", "goal")
    )
    return blocks_with_scripts.select(
        *_BLOCK_KEYS, "is_whole", transform("script", apply_edit).alias("edits")
    )
