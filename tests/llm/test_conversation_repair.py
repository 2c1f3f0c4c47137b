"""Tests for conversation repair. Test messages are synthetic, and many are deliberately malformed."""

import hashlib
import random
import re
from itertools import pairwise, product

import pytest

from tests.brute_force import group_by_key
from tests.helpers import assert_same_rows, collect_rows, table
from tests.llm.corpus import SCHEMAS, create_docs_df, generate_prose, read_rows
from tripleshard.llm import edit_lattice, queries
from tripleshard.llm.conversation_repair import (
    repair_conversations,
    build_repair_report,
    explode_repaired_messages,
)
from tripleshard.llm.edit_lattice import (
    CLOSING_ARCS,
    FAULTS,
    find_min_cost_path,
    get_message_arcs,
)

MESSAGES_SCHEMA = SCHEMAS["conversations"]
VALID_ROLES_PATTERN = re.compile("(s?(ua)+)?")
VALID_ROLES_PREFIX_PATTERN = re.compile("s?(ua)*u?")
INSERTIONS = [(0, "", []), *((2, "I", [(role, "")]) for role in ("user", "assistant"))]


def choices(role, text, fault):
    yield 3, "D", []
    if fault not in ("blank", "duplicate"):
        yield int(fault == "truncated"), "K", [(role, text)]
        yield from (
            (2 + (fault == "truncated"), "R", [(new_role, text)])
            for new_role in ("user", "assistant")
        )


def get_role_initials(messages):
    return "".join(role[:1] or "?" for role, _ in messages)


def find_best_repair(messages, exhaustive):
    """Try every edit at every step. Unless ``exhaustive``, prune to the lowest-cost candidate per last role."""
    repairs = [(0, "", [])]
    steps = [
        step
        for message in messages
        for step in (INSERTIONS, INSERTIONS, list(choices(*message)))
    ]
    for step in [*steps, INSERTIONS, INSERTIONS]:
        candidates = (
            (cost + edit_cost, audit + edit, output + added)
            for cost, audit, output in repairs
            for edit_cost, edit, added in step
        )
        repairs = list(
            {
                repair[1]: repair
                for repair in candidates
                if VALID_ROLES_PREFIX_PATTERN.fullmatch(get_role_initials(repair[2]))
            }.values()
        )
        if not exhaustive:
            repairs = [
                min(group)
                for group in group_by_key(
                    (get_role_initials(repair[2])[-1:], repair) for repair in repairs
                ).values()
            ]
    return min(
        repair
        for repair in repairs
        if VALID_ROLES_PATTERN.fullmatch(get_role_initials(repair[2]))
    )


def brute_force_repair(rows):
    for conv_id, conv_rows in group_by_key(
        (row[0], (row[1], row[2] or "", row[3] or "")) for row in rows
    ).items():
        conv_rows.sort(key=lambda row: (row[0] is not None, *row))
        messages, faults = [row[1:] for row in conv_rows], []
        for index, (role, text) in enumerate(messages):
            non_space_chars = re.findall(r"[^\x20\x09-\x0D]", text)
            fault_flags = (
                not non_space_chars,
                (role, text) in messages[:index],
                non_space_chars[-1:] not in (["."], ["!"], ["?"]),
            )
            faults.append(
                next(
                    (fault for fault, detected in zip(FAULTS, fault_flags) if detected),
                    None,
                )
            )
        turns = {row[0] for row in conv_rows} - {None}
        n_missing_turns = max(turns) - min(turns) + 1 - len(turns) if turns else 0
        n_invalid_transitions = sum(
            a + b not in ("su", "ua", "au")
            for a, b in pairwise(get_role_initials(messages))
        )
        cost, audit, repaired = find_best_repair(
            [(*message, fault) for message, fault in zip(messages, faults)],
            exhaustive=False,
        )
        digest = hashlib.sha256(
            "\n".join(f"{role}:{text}" for role, text in repaired).encode()
        ).hexdigest()
        yield conv_id, n_missing_turns, *map(
            faults.count, FAULTS
        ), n_invalid_transitions, cost, audit, digest


def generate_malformed_conversation(conv_id, n_turns):
    rng = random.Random(conv_id or 0)
    for turn in range(n_turns):
        role = rng.choice(
            [["user", "assistant"][turn % 2]] * 5
            + ["user", "system", "agent", "User", "", None]
        )
        text = rng.choice(
            [f"Turn {turn}."] * 4
            + [f"Cut {turn}", "Again?\n", " ", " \t\x0b", "", None]
        )
        yield from [
            (conv_id, rng.choice([turn] * 12 + [turn - 1, None]), role, text)
        ] * rng.choice([0, 1, 1, 1, 1, 2])


def test_min_cost_path_matches_brute_force():
    message_types = list(
        product(["system", "user", "assistant", "tool"], [None, "truncated", "blank"])
    )
    rng = random.Random(1)
    cases = [case for n in range(3) for case in product(message_types, repeat=n)]
    for case in cases + [rng.choices(message_types, k=3) for _ in range(80)]:
        actual = find_min_cost_path(
            [*(get_message_arcs(*message_type) for message_type in case), CLOSING_ARCS]
        )
        assert (
            actual
            == find_best_repair(
                [(role, "", fault) for role, fault in case], exhaustive=True
            )[:2]
        ), case
    for case in (
        rng.choices(message_types, k=rng.randrange(4, 30)) for _ in range(300)
    ):
        actual = find_min_cost_path(
            [*(get_message_arcs(*message_type) for message_type in case), CLOSING_ARCS]
        )
        assert (
            actual
            == find_best_repair(
                [(role, "", fault) for role, fault in case], exhaustive=False
            )[:2]
        ), case


def test_bidirectional_search_is_balanced_and_skips_high_cost_nodes(monkeypatch):
    popped_heap_ids = []
    original_heappop = edit_lattice.heappop
    monkeypatch.setattr(
        edit_lattice,
        "heappop",
        lambda heap: popped_heap_ids.append(id(heap)) or original_heappop(heap),
    )
    columns = [get_message_arcs(role, None) for role in "ua" * 50 + "u" + "ua" * 50]
    assert find_min_cost_path([*columns, CLOSING_ARCS]) == (
        2,
        "K" * 101 + "I" + "K" * 100,
    )
    # Each direction settles its 101 zero-cost nodes plus 101 neighbors to resolve ties: half of the 809 nodes in total.
    assert (
        all(
            202 <= popped_heap_ids.count(heap_id) <= 205
            for heap_id in set(popped_heap_ids)
        )
        and len(set(popped_heap_ids)) == 2
    )


def test_returns_repaired_conversation_with_edits(spark):
    rows = [
        (1, 0, "assistant", "Hello."),
        (1, 1, "assistant", "Hi"),
        (1, 3, "assistant", "Hi"),
        (1, 4, "user", "Bye!"),
    ]
    messages = [
        (0, "user", "Hello.", "R"),
        (1, "assistant", "Hi", "K"),
        (4, "user", "Bye!", "K"),
    ]
    expected = (
        1,
        0,
        True,
        [*messages, (None, "assistant", "", "I")],
        "RKDKI",
        1,
        0,
        1,
        1,
        2,
        8,
    )
    assert_same_rows(
        repair_conversations(table(spark, rows, MESSAGES_SCHEMA)), [expected]
    )


@pytest.mark.parametrize("part_messages", [1024, 4], ids=["whole", "in_parts"])
def test_repair_matches_brute_force_regardless_of_part_size(
    spark, either_join, part_messages
):
    rows = [
        row
        for conv_id in range(1, 60)
        for row in generate_malformed_conversation(conv_id, conv_id % 12)
    ]
    rows += [
        *generate_malformed_conversation(None, 9),
        *generate_malformed_conversation(-1, 50),
        *[(70, 1, "user", "Same.")] * 30,
    ]
    rows += [
        (71, 0, "user", generate_prose(1, 30_000)),
        (71, 1, "user", "And?"),
        (72, None, None, None),
    ]
    repaired_df = repair_conversations(
        create_docs_df(spark, rows, MESSAGES_SCHEMA), part_messages=part_messages
    )
    assert_same_rows(build_repair_report(repaired_df), brute_force_repair(rows))


@pytest.mark.parametrize("part_messages", [1024, 8], ids=["whole", "in_parts"])
def test_repaired_messages_are_numbered_across_parts(spark, part_messages):
    rows = [
        row
        for conv_id in (None, 1, 2)
        for row in generate_malformed_conversation(conv_id, 40)
    ]
    rows += [(3, 7, "user", "Alone?"), (4, 0, "user", None)]
    repaired_df = repair_conversations(
        create_docs_df(spark, rows, MESSAGES_SCHEMA), part_messages=part_messages
    )
    messages_by_conv = group_by_key(
        (row[0], row[1:])
        for row in collect_rows(explode_repaired_messages(repaired_df))
    )
    assert sorted(messages_by_conv[3]) == [
        (0, "user", "Alone?", "K", 7),
        (1, "assistant", "", "I", None),
    ]
    for conv_id, *_, audit, digest in brute_force_repair(rows):
        messages = sorted(messages_by_conv[conv_id])
        assert [(turn, edit) for turn, _, _, edit, _ in messages] == list(
            enumerate(audit.replace("D", ""))
        )
        transcript = "\n".join(f"{role}:{text}" for _, role, text, *_ in messages)
        assert hashlib.sha256(transcript.encode()).hexdigest() == digest


def test_splits_large_conversation_into_bounded_parts(spark):
    turns_df = spark.range(20_001).selectExpr(
        "7 AS conv_id", "id AS turn", "'Turn ' || id || '.' AS text"
    )
    turns_df = turns_df.selectExpr("*", "if(turn % 2 = 0, 'user', 'assistant') AS role")
    parts = sorted(
        collect_rows(
            repair_conversations(turns_df).selectExpr("part", "audit", "size(messages)")
        )
    )
    assert (
        "".join(audit for _, audit, _ in parts) == "K" * 20_001 + "I"
        and max(row[2] for row in parts) == 1024
    )


def test_repair_matches_brute_force_on_sample_data(spark, sample_dir):
    report_df = build_repair_report(
        repair_conversations(queries.read_table(spark, sample_dir, "conversations"))
    )
    assert_same_rows(
        report_df,
        brute_force_repair(
            read_rows(sample_dir, "conversations", "conv_id", "turn", "role", "text")
        ),
    )


def test_handles_empty_input(spark):
    repaired_df = repair_conversations(table(spark, [], MESSAGES_SCHEMA))
    assert (
        build_repair_report(repaired_df).collect() == []
        and explode_repaired_messages(repaired_df).collect() == []
    )
