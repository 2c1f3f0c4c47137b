"""Repair conversations with minimum-cost edits so that their roles alternate.

Messages are processed in turn order and flagged with the first fault that applies: *blank* if the text is only ASCII
whitespace, *duplicate* if an earlier message has the same role and text, and *truncated* unless it ends in ``.``,
``!`` or ``?``. Keeping a message costs 0, changing its role 2, deleting it 3, and inserting an empty one 2. Blank and
duplicate messages must be deleted, and retaining a truncated one costs 1 more. The audit string lists the edits by
their initials; ties in cost go to the lexicographically smallest audit.

A short conversation needs one shuffle and one shortest-path search. A long one is split into parts, each condensed
into one column of a coarser lattice. The best path through that lattice fixes the start and end state of each part,
so the parts can be repaired independently, with exactly the edits that a single global search would choose.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripleshard.execution.joins import with_join_hint
from tripleshard.execution.numbering import with_unique_ids
from tripleshard.execution.scratch import materialize
from tripleshard.execution.windows import (
    Ordering,
    lead_non_null,
    lag_non_null,
    running_total,
)
from tripleshard.llm.batches import WHITE_SPACE, map_records
from tripleshard.llm.documents import text_or_empty
from tripleshard.llm.edit_lattice import (
    BLANK,
    CLOSING_ARCS,
    DELETE,
    DUPLICATE,
    END,
    FAULTS,
    INSERT,
    KEEP,
    ROLE_NAMES,
    START,
    TRUNCATED,
    Arc,
    Arcs,
    find_min_cost_path,
    condense_columns,
    replay_audit,
    get_message_arcs,
)
from tripleshard.llm.threads import MESSAGE_WEIGHT, split_by_size

COUNT_COLUMNS = ["gaps", *FAULTS, "illegal", "cost"]

# Allowed role transitions, as pairs of role initials.
_VALID_TRANSITIONS = {"su", "ua", "au"}

_WHITESPACE_CHARS = WHITE_SPACE.decode()
_COUNTS_SCHEMA = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
_COLUMN_SCHEMA = "part bigint, arcs array<struct<source: int, target: int, cost: bigint, label: string>>"
_MESSAGES_SCHEMA = (
    "messages array<struct<turn: bigint, role: string, text: string, edit: string>>"
)

# Role and fault sequences repeat far more often than texts do, so each task caches up to this many paths.
_PATH_CACHE_SIZE = 20_000
_MAX_CACHED_PATH_LENGTH = 32


def repair_conversations(
    messages: DataFrame,
    *,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    part_messages: int = 1024,
) -> DataFrame:
    """Repair each conversation, returning (conv_id, part, whole, messages, audit) and the ``COUNT_COLUMNS``.

    ``messages`` holds the turn, role, text and edit of each output message; inserted messages have a null turn.
    ``gaps`` counts missing turns and ``illegal`` counts invalid role transitions, both before the repair. Conversations
    longer than ``part_messages`` have ``whole`` set to false and are split into ascending parts with additive counts.

    Null roles and texts are treated as empty, and null ids form one conversation. Null turns sort first, and ties are
    broken by role and then text. Repeated rows count as duplicates. Very long texts are kept in full and count as
    several messages towards the part size. Other columns are ignored, and empty input gives empty output.
    """
    if part_messages < 2:
        raise ValueError("a part needs room for at least two messages")
    rows = messages.select(
        F.col(id_col).alias("conv_id"),
        F.col(turn_col).cast("bigint").alias("turn"),
        text_or_empty(role_col).alias("role"),
        text_or_empty(text_col).alias("text"),
    )
    short_df, long_df = split_by_size(rows, "conv_id", part_messages)
    collected_rows = F.expr(
        "collect_list(struct(turn, role, text, false AS seen)) AS rows"
    )
    whole_df = (
        short_df.groupBy("conv_id")
        .agg(collected_rows)
        .select(F.struct("conv_id").alias("conv"), "rows")
    )
    whole_df = whole_df.selectExpr(
        "*", "0L AS part", "true AS closes", f"{START} AS source", f"{END} AS target"
    )
    repaired_df = _build_repaired_df(whole_df, whole=True)
    if long_df is None:
        return repaired_df
    parts = _split_into_parts(long_df, part_messages)
    states = _resolve_boundary_states(
        map_records(parts, _condense_parts, f"{_key_schema(parts)}, {_COLUMN_SCHEMA}"),
        part_messages,
    )
    return repaired_df.union(
        _build_repaired_df(
            parts.join(with_join_hint(states), ["conv", "part"]), whole=False
        )
    )


def explode_repaired_messages(repaired_df: DataFrame) -> DataFrame:
    """Explode repaired conversations into one row per message: (conv_id, turn, role, text, edit, source_turn).

    Turns are renumbered consecutively from 0 across all parts, and ``source_turn`` is the original turn. Conversations
    with no remaining messages produce no rows. The window over a long conversation sees only part sizes, never texts.
    """
    rows = repaired_df.select(
        F.struct("conv_id").alias("conv"), "part", "whole", "messages"
    )
    whole_df = rows.where("whole").withColumn("first_turn", F.lit(0).cast("bigint"))
    parts = rows.where("NOT whole")
    sizes = materialize(parts.selectExpr("conv", "part", "size(messages) AS n")).df
    sizes = (
        Ordering(["conv"], ["part"])
        .sliced_for(sizes)
        .apply(sizes, so_far=running_total("n"))
    )
    parts = parts.join(
        with_join_hint(sizes.selectExpr("conv", "part", "so_far - n AS first_turn")),
        ["conv", "part"],
    )
    exploded_df = whole_df.unionByName(parts).selectExpr(
        "conv.conv_id", "first_turn", "posexplode(messages) AS (nth, said)"
    )
    return exploded_df.selectExpr(
        "conv_id",
        "first_turn + nth AS turn",
        "said.role",
        "said.text",
        "said.edit",
        "said.turn AS source_turn",
    )


def build_repair_report(repaired_df: DataFrame) -> DataFrame:
    """Return one row per repaired conversation: conv_id, the ``COUNT_COLUMNS``, audit and repaired_sha256.

    The digest covers the conversation's ``role:text`` lines. Partial digests cannot be merged, so the parts of a long
    conversation are streamed through a single task, which buffers only the audit.
    """
    lines = F.transform(
        "messages",
        lambda message: F.concat(message["role"], F.lit(":"), message["text"]),
    )
    rows = repaired_df.withColumn("text", F.array_join(lines, "\n"))
    whole_df = rows.where("whole").select(
        "conv_id", *COUNT_COLUMNS, "audit", F.sha2("text", 256).alias("repaired_sha256")
    )
    parts = (
        rows.where("NOT whole")
        .drop("messages")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return whole_df.union(
        map_records(parts, _aggregate_parts, whole_df.schema.toNullable().toDDL())
    )


def _key_schema(df: DataFrame) -> str:
    """Return the DDL for the ``conv`` join key, which wraps the id in a struct to make joins null-safe."""
    return f"conv {df.schema['conv'].dataType.simpleString()}"


def _build_repaired_df(parts: DataFrame, *, whole: bool) -> DataFrame:
    schema = f"{_key_schema(parts)}, part bigint, {_MESSAGES_SCHEMA}, audit string, {_COUNTS_SCHEMA}"
    repaired_df = map_records(parts, _repair_parts, schema).withColumn(
        "whole", F.lit(whole)
    )
    return repaired_df.select(
        "conv.conv_id", "part", "whole", "messages", "audit", *COUNT_COLUMNS
    )


def _split_into_parts(df: DataFrame, part_size: int) -> DataFrame:
    """Split conversations into (conv, part, rows, before, closes), with the context each part needs from the others."""
    df = with_unique_ids(
        df.select(F.struct("conv_id").alias("conv"), "turn", "role", "text")
    ).df
    by_turn = Ordering(["conv"], ["turn", "role", "text", "id"]).sliced_for(df)
    window_funcs = {
        "load": running_total(MESSAGE_WEIGHT),
        "before": lag_non_null("struct(turn, role)"),
        "next": lead_non_null("id"),
    }
    df = materialize(by_turn.apply(df, **window_funcs)).df
    first_occurrences = df.groupBy("conv", "role", F.sha2("text", 256)).agg(
        F.min_by("id", "load").alias("id")
    )
    df = df.join(
        with_join_hint(first_occurrences.selectExpr("id", "true AS first")),
        "id",
        "left",
    )
    parts = df.groupBy(
        "conv", F.expr(f"(load - ({MESSAGE_WEIGHT})) DIV {part_size} AS part")
    ).agg(
        F.expr("collect_list(struct(turn, role, text, first IS NULL AS seen)) AS rows"),
        F.expr("min_by(before, load) AS before"),
        F.expr("bool_or(next IS NULL) AS closes"),
    )
    return materialize(parts).df


def _resolve_boundary_states(lattice_df: DataFrame, fan_in: int) -> DataFrame:
    """Return (conv, part, source, target): the best path's entry and exit states for each condensed lattice column.

    Each search covers at most ``fan_in`` columns. Longer lattices are split into blocks and condensed recursively.
    """
    key_schema = _key_schema(lattice_df)
    collected_columns = F.expr(
        "sort_array(collect_list(struct(part, arcs))) AS columns"
    )
    blocks = lattice_df.groupBy("conv", F.expr(f"part DIV {fan_in} AS block")).agg(
        collected_columns
    )
    blocks = materialize(blocks.withColumnRenamed("block", "part"), last=F.max("part"))
    if blocks.observed["last"]:
        condensed_df = map_records(
            blocks.df, _condense_blocks, f"{key_schema}, {_COLUMN_SCHEMA}"
        )
        blocks_with_states = blocks.df.join(
            with_join_hint(_resolve_boundary_states(condensed_df, fan_in)),
            ["conv", "part"],
        )
    else:
        blocks_with_states = blocks.df.selectExpr(
            "*", f"{START} AS source", f"{END} AS target"
        )
    return map_records(
        blocks_with_states,
        _trace_block_paths,
        f"{key_schema}, part bigint, source int, target int",
    )


class _ConversationPart:
    """The sorted messages of one conversation part, with their detected faults."""

    def __init__(self, record: dict):
        self._record = record
        self.rows = sorted(
            record["rows"], key=lambda row: (row["turn"] is not None, *row.values())
        )
        self.faults, seen = [], set()
        for row in self.rows:
            text, message = row["text"].rstrip(_WHITESPACE_CHARS), (
                row["role"],
                row["text"],
            )
            if not text:
                self.faults.append(BLANK)
            elif row["seen"] or message in seen:
                self.faults.append(DUPLICATE)
            else:
                self.faults.append(None if text[-1] in ".!?" else TRUNCATED)
            seen.add(message)
        self.shape = tuple(zip((row["role"][:1] for row in self.rows), self.faults))
        self.columns = [get_message_arcs(*message) for message in self.shape] + [
            CLOSING_ARCS
        ] * record["closes"]

    def findings(self) -> dict[str, int]:
        prev_row = self._record.get("before")
        transitions = list(pairwise([prev_row, *self.rows] if prev_row else self.rows))
        return {fault: self.faults.count(fault) for fault in FAULTS} | {
            "gaps": sum(
                max(b["turn"] - a["turn"] - 1, 0)
                for a, b in transitions
                if a["turn"] is not None
            ),
            "illegal": sum(
                a["role"][:1] + b["role"][:1] not in _VALID_TRANSITIONS
                for a, b in transitions
            ),
        }

    def edited(self, audit: str) -> Iterator[tuple[int | None, str, str, str]]:
        for index, arc in replay_audit(self.columns, self._record["source"], audit):
            if arc.label == INSERT:
                yield None, ROLE_NAMES[arc.target], "", INSERT
            elif arc.label != DELETE:
                row = self.rows[index]
                yield row["turn"], (
                    row["role"] if arc.label == KEEP else ROLE_NAMES[arc.target]
                ), row["text"], arc.label


def _repair_parts(records: Iterator[dict]) -> Iterator[dict]:
    path_cache = {}
    for record in records:
        part = _ConversationPart(record)
        endpoints = (record["source"], record["target"])
        cost, audit = path_cache.get((part.shape, endpoints)) or find_min_cost_path(
            part.columns, *endpoints
        )
        if (
            len(path_cache) < _PATH_CACHE_SIZE
            and len(part.shape) <= _MAX_CACHED_PATH_LENGTH
        ):
            path_cache[part.shape, endpoints] = cost, audit
        yield record | part.findings() | {
            "messages": list(part.edited(audit)),
            "audit": audit,
            "cost": cost,
        }


def _condense_parts(records: Iterator[dict]) -> Iterator[dict]:
    return (
        record | {"arcs": condense_columns(_ConversationPart(record).columns)}
        for record in records
    )


def _parse_block_columns(block: dict) -> list[Arcs]:
    return [[Arc(**arc) for arc in column["arcs"]] for column in block["columns"]]


def _condense_blocks(blocks: Iterator[dict]) -> Iterator[dict]:
    return (
        block | {"arcs": condense_columns(_parse_block_columns(block))}
        for block in blocks
    )


def _trace_block_paths(blocks: Iterator[dict]) -> Iterator[dict]:
    for block in blocks:
        columns = _parse_block_columns(block)
        _, audit = find_min_cost_path(columns, block["source"], block["target"])
        for index, arc in replay_audit(columns, block["source"], audit):
            yield {
                "conv": block["conv"],
                "part": block["columns"][index]["part"],
            } | arc._asdict()


def _aggregate_parts(parts: Iterator[dict]) -> Iterator[dict]:
    for conv_id, conv_parts in groupby(parts, itemgetter("conv_id")):
        totals, audits, digest, separator = (
            dict.fromkeys(COUNT_COLUMNS, 0),
            [],
            hashlib.sha256(),
            "",
        )
        for part in conv_parts:
            totals = {name: total + part[name] for name, total in totals.items()}
            audits.append(part["audit"])
            if part["text"]:
                digest.update(f"{separator}{part['text']}".encode())
                separator = "\n"
        yield totals | {
            "conv_id": conv_id,
            "audit": "".join(audits),
            "repaired_sha256": digest.hexdigest(),
        }
