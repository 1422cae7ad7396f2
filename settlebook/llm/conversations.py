"""Repair conversations with missing, blank, duplicate or truncated turns, or incorrect roles.

Spark sorts the turns, flags their faults and groups them into blocks of bounded size. The Python UDFs
receive one symbol per turn, not the text, and return the minimum-cost edits (see `role_edits`).

Nearly every conversation fits in a single block and is shuffled once. Longer ones are sorted in slices
across many tasks. Each block is summarized by its transition costs between pairs of states. These small
summaries determine the states at the block boundaries, so the blocks can then be edited in parallel.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256
from itertools import groupby
from operator import add, itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from settlebook.llm.frames import fingerprint
from settlebook.llm.role_edits import (
    DELETE,
    OTHER_ROLE,
    START,
    UNUSABLE,
    StateTransition,
    EditCosts,
    EditPlanner,
)
from settlebook.operators.frames import join_null_safe
from settlebook.operators.groups import WindowGroups, SlicedGroups
from settlebook.scratch import materialize

# Limits on how much of a conversation a task holds at once. A block may exceed the byte limit by one turn.
BLOCK_TURNS, BLOCK_BYTES = 1024, 1 << 20

# Length of the text prefix used to assign a row to a sort task. The sort itself compares the full text.
_SLICE_CHARS = 200

FAULTS = ("blank", "duplicate", "truncated")

_TOTALS = ("gaps", *FAULTS, "illegal", "cost")
_DIGEST = "repaired_sha256"

# Allowed pairs of consecutive roles, by initial.
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")

_WHITE_SPACE = " \t\n\v\f\r"
_SENTENCE_ENDS = ".!?"


@dataclass(frozen=True)
class RepairResult:
    """Blocks with their `edits`: `whole` for single-block conversations, `split` for long ones, if any."""

    whole: DataFrame
    split: DataFrame | None

    def edits(self) -> DataFrame:
        """Return one row per edit. `conv_id`, `block` and `step` define the order.

        Each row has the `edit` (K, R, D or I), its `cost`, and the resulting `role` and `text`. Except for
        insertions, it also has the source row's `turn`, `old_role` and `fault`, the `gaps` in the turn
        numbers before it, and whether the role transition from the previous row was `illegal`.
        """
        blocks = (
            self.whole if self.split is None else self.whole.unionByName(self.split)
        )
        return blocks.select("conv_id", "block", F.inline("edits"))

    def turns(self) -> DataFrame:
        """Return the repaired turns. `block` and `step` define the order; inserted turns have a null `turn`."""
        return (
            self.edits()
            .where(F.col("edit") != DELETE)
            .select("conv_id", "block", "step", "turn", "role", "text")
        )

    def report(self, expected: DataFrame | None = None) -> DataFrame:
        """Return per-conversation totals of `gaps`, each fault type, `illegal` role transitions and `cost`.

        `audit` concatenates the edit codes, and `repaired_sha256` hashes the repaired turns as "role:text"
        lines. A `conv_id` in `expected` with no rows gets zero totals and the hash of the empty string.
        """
        reports = _summarize_blocks(self.whole).select(
            "conv_id", *_TOTALS, "audit", F.sha2("lines", 256).alias(_DIGEST)
        )
        if self.split is not None:
            reports = reports.unionByName(
                _merge_block_reports(
                    _summarize_blocks(self.split), reports.schema.toNullable()
                )
            )
        if expected is None:
            return reports
        defaults = {
            **dict.fromkeys(_TOTALS, 0),
            "audit": "",
            _DIGEST: sha256().hexdigest(),
        }
        expected_ids = expected.select(F.col("conv_id").alias("expected_id")).distinct()
        joined = reports.join(
            expected_ids, F.col("conv_id").eqNullSafe(F.col("expected_id")), "full"
        ).fillna(defaults)
        return joined.withColumn("conv_id", F.coalesce("conv_id", "expected_id")).drop(
            "expected_id"
        )


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    block_turns: int = BLOCK_TURNS,
    block_bytes: int = BLOCK_BYTES,
) -> RepairResult:
    """Edit (conv_id, turn, role, text) rows into an optional system turn followed by user/assistant pairs.

    A row's fault is the first that applies: "blank" if its text is whitespace, "duplicate" if its role and
    text appear earlier in the conversation, "truncated" if it lacks sentence-ending punctuation. Each row is
    kept, reassigned to the expected role, or deleted. Blank and duplicate rows are always deleted, and empty
    turns may be inserted. The minimum-cost edits are applied, with ties broken by the sort order of edit codes.

    Roles are identified by their initial. Rows are ordered by turn (nulls first), then role and text, so a
    duplicate follows its original. A null role or text is treated as empty, and rows with a null
    `conv_id` form one conversation. Texts and conversations may have any length. Other columns are
    ignored regardless of name, and empty input produces no edits.
    """
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    rows = turns.select("conv_id", F.col("turn").cast("long"), role, text)
    is_long = (F.count("*") > block_turns) | (F.sum(_turn_size_bytes()) >= block_bytes)
    long_ids = materialize(
        rows.groupBy("conv_id")
        .agg(is_long.alias("is_long"))
        .where("is_long")
        .select("conv_id")
    )

    def join_long_ids(how: str) -> DataFrame:
        return join_null_safe(rows, long_ids, ["conv_id"], how).withColumn(
            "copy", F.monotonically_increasing_id()
        )

    single_blocks = _build_turn_blocks(
        join_long_ids("left_anti").repartition("conv_id"),
        WindowGroups,
        block_turns,
        block_bytes,
    )
    single_blocks = _apply_edits(
        single_blocks.withColumns(
            {"entry": F.lit(START), "exit": F.lit(None).cast("int")}
        ),
        costs,
    )
    if long_ids.isEmpty():
        return RepairResult(single_blocks, None)
    blocks = materialize(
        _build_turn_blocks(
            materialize(join_long_ids("left_semi")),
            SlicedGroups,
            block_turns,
            block_bytes,
        )
    )
    return RepairResult(
        single_blocks,
        _apply_edits(
            blocks.join(materialize(_compute_boundary_states(blocks, costs)), "key"),
            costs,
        ),
    )


def _build_turn_blocks(
    rows: DataFrame, groups_cls: type[WindowGroups], block_turns: int, block_bytes: int
) -> DataFrame:
    """Return one row per (conv_id, block) `key` with its sorted `turns`, each tagged with a fault and symbol."""
    turn = F.col("turn")
    initial = F.left("role", F.lit(1))
    fault = F.col("fault")
    fingerprinted = rows.withColumn("content", fingerprint("role", "text"))
    numbered = groups_cls(["conv_id", "content"]).running(
        fingerprinted, ["turn", "copy"], sums={"nth": F.lit(1)}
    )
    text_prefix = F.left("text", F.lit(_SLICE_CHARS))
    slice_keys = [
        "turn",
        "role",
        text_prefix,
        F.when(F.length("text") < _SLICE_CHARS, F.col("nth")),
    ]
    ordered = groups_cls(["conv_id"], slice_by=slice_keys).running(
        numbered.drop("content", "copy"),
        ["turn", "role", "text", "nth"],
        sums={"place": F.lit(1), "bytes": _turn_size_bytes()},
        previous={"last_turn": turn, "last_initial": initial},
    )
    last_char = F.right(F.rtrim("text", F.lit(_WHITE_SPACE)), F.lit(1))
    fault_conditions = [
        last_char == "",
        F.col("nth") > 1,
        ~last_char.isin(*_SENTENCE_ENDS),
    ]
    flagged = ordered.withColumn(
        "fault", F.coalesce(*map(F.when, fault_conditions, FAULTS))
    )

    role_symbol = F.when(initial.isin(*"sua"), initial).otherwise(OTHER_ROLE)
    turn_struct = F.struct(
        "place",
        F.when(fault.isNull(), role_symbol)
        .when(fault == "truncated", F.upper(role_symbol))
        .otherwise(UNUSABLE)
        .alias("symbol"),
        F.greatest(turn - F.col("last_turn") - 1, F.lit(0)).alias("gaps"),
        F.coalesce(
            ~F.concat("last_initial", initial).isin(*_VALID_ROLE_TRANSITIONS),
            F.lit(False),
        ).alias("illegal"),
        *("turn", "role", "text", "fault"),
    )
    turn_bucket = F.call_function("div", F.col("place") - 1, F.lit(block_turns))
    block = (
        turn_bucket
        + F.call_function(
            "div", F.col("bytes") - _turn_size_bytes(), F.lit(block_bytes)
        )
    ).alias("block")
    blocks = flagged.groupBy("conv_id", block).agg(
        F.sort_array(F.collect_list(turn_struct)).alias("turns")
    )
    return blocks.withColumn("key", F.struct("conv_id", "block"))


def _compute_boundary_states(blocks: DataFrame, costs: EditCosts) -> DataFrame:
    """Return the entry and exit states for each block `key` along its conversation's minimum-cost edit path."""
    transitions_type = pa.list_(
        pa.struct([(name, pa.int64()) for name in StateTransition._fields])
    )
    states_type = pa.list_(pa.struct([("entry", pa.int32()), ("exit", pa.int32())]))

    @F.arrow_udf("array<struct<entry: long, exit: long, cost: long>>")
    def compute_transitions(symbols: pa.Array) -> pa.Array:
        return pa.array(
            map(EditPlanner(costs).crossings, symbols.to_pylist()), transitions_type
        )

    @F.arrow_udf("array<struct<entry: int, exit: int>>")
    def find_min_cost_path(conversations: pa.Array) -> pa.Array:
        transitions = (
            [
                [StateTransition(**fields) for fields in block.as_py()]
                for block in blocks
            ]
            for blocks in conversations
        )
        return pa.array(map(EditPlanner(costs).route, transitions), states_type)

    summaries = blocks.select(
        "conv_id",
        F.struct(
            "block", compute_transitions(_concat_turn_symbols()).alias("ways")
        ).alias("summary"),
    )
    grouped = summaries.groupBy("conv_id").agg(
        F.sort_array(F.collect_list("summary")).alias("summaries")
    )
    paths = grouped.select(
        "conv_id",
        "summaries.block",
        find_min_cost_path("summaries.ways").alias("states"),
    )
    block_states = paths.select("conv_id", F.inline(F.arrays_zip("block", "states")))
    return block_states.select(F.struct("conv_id", "block").alias("key"), "states.*")


def _apply_edits(blocks: DataFrame, costs: EditCosts) -> DataFrame:
    step_type = pa.struct(
        [
            ("edit", pa.string()),
            ("at", pa.int32()),
            ("role", pa.string()),
            ("cost", pa.int64()),
        ]
    )

    @F.arrow_udf("array<struct<edit: string, at: int, role: string, cost: long>>")
    def plan_steps(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        # Cache the plans, since most conversations share a few symbol sequences.
        cached_plan = lru_cache(256)(EditPlanner(costs).steps)
        for columns in batches:
            yield pa.array(
                map(cached_plan, *[column.to_pylist() for column in columns]),
                pa.list_(step_type),
            )

    def apply_step(step: Column, index: Column) -> Column:
        row = F.get("turns", step["at"])
        return F.struct(
            index.alias("step"),
            *[step[name].alias(name) for name in ("edit", "cost")],
            F.coalesce(step["role"], row["role"]).alias("role"),
            F.coalesce(row["text"], F.lit("")).alias("text"),
            row["role"].alias("old_role"),
            *[row[name].alias(name) for name in ("turn", "fault", "gaps", "illegal")],
        )

    planned = blocks.withColumn(
        "steps", plan_steps(_concat_turn_symbols(), "entry", "exit")
    )
    return planned.select(
        "conv_id", "block", F.transform("steps", apply_step).alias("edits")
    )


def _summarize_blocks(blocks: DataFrame) -> DataFrame:
    """Compute each block's partial report and serialize its repaired turns as `lines`."""

    def compute_total(name: str) -> Column:
        if name in FAULTS:
            return F.size(F.filter("edits.fault", lambda fault: fault == name)).cast(
                "long"
            )
        return F.aggregate(
            F.array_compact(f"edits.{name}").cast("array<long>"),
            F.lit(0).cast("long"),
            add,
        )

    retained = F.filter("edits", lambda step: step["edit"] != DELETE)
    lines = F.array_join(
        F.transform(
            retained, lambda step: F.concat_ws(":", step["role"], step["text"])
        ),
        "\n",
    )
    totals = {
        **{name: compute_total(name) for name in _TOTALS},
        "audit": F.array_join("edits.edit", ""),
    }
    return blocks.withColumns({**totals, "lines": lines.cast("binary")}).drop("edits")


def _merge_block_reports(block_reports: DataFrame, schema: StructType) -> DataFrame:
    """Merge block reports per long conversation. Hashing is sequential, so blocks are streamed in order."""
    arrow_schema = to_arrow_schema(schema)

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorted_blocks = (block for batch in batches for block in batch.to_pylist())
        for conv_id, blocks in groupby(sorted_blocks, itemgetter("conv_id")):
            yield pa.RecordBatch.from_pylist(
                [_build_conversation_report(conv_id, blocks)], arrow_schema
            )

    return (
        block_reports.repartition("conv_id")
        .sortWithinPartitions("conv_id", "block")
        .mapInArrow(merge_partition, schema)
    )


def _build_conversation_report(conv_id: object, blocks: Iterable[dict]) -> dict:
    totals, audits, digest, separator = dict.fromkeys(_TOTALS, 0), [], sha256(), b""
    for block in blocks:
        totals = {name: total + block[name] for name, total in totals.items()}
        audits.append(block["audit"])
        if block["lines"]:
            digest.update(separator + block["lines"])
            separator = b"\n"
    return {
        "conv_id": conv_id,
        **totals,
        "audit": "".join(audits),
        _DIGEST: digest.hexdigest(),
    }


def _turn_size_bytes() -> Column:
    return F.octet_length("role").cast("long") + F.octet_length("text")


def _concat_turn_symbols() -> Column:
    return F.array_join("turns.symbol", "")
