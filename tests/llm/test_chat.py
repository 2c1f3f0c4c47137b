"""Tests for reply linking and chat formatting, using synthetic messages."""

import random
import re
from collections import Counter, defaultdict
from itertools import groupby

import pytest

from tests.brute_force import group_by_key
from tests.helpers import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    configured,
    get_executed_plan,
    leaving_no_scratch,
    collect_rows,
    table,
    work_done,
)
from tests.llm.corpus import SCHEMAS, create_docs_df, generate_prose, read_rows
from tripleshard.llm import queries
from tripleshard.llm.chat import format_chats, link_quotations
from tripleshard.llm.reply_order import compute_depth_first_order

MESSAGES_SCHEMA = SCHEMAS["conversations"]
NESTED_QUOTE = (
    " > Ann wrote:\n > > Does anyone know a good ferry?\n >\n > The early one is fine."
)
THREAD = [
    (1, 10, "ann", "Does anyone know a good ferry? It should take bikes.\n\nThanks!"),
    (
        1,
        20,
        "bo",
        "On Monday, Ann wrote:\r\n> does anyone  know\r\n> a good FERRY?\r\n\r\nThe early one is fine.",
    ),
    (1, 30, "cy", "None takes them.\n\n> It should take bikes."),
    (1, 40, "ann", f"{NESTED_QUOTE}\nHow early?\n> ?\nAnd 2 > 1."),
    (1, 50, "di", "> A message that was lost.\n>> None takes them.\nThat has changed."),
    (1, 60, "ed", "> What comes later.\nA new topic."),
    (1, 70, "flo", "What comes later."),
    (2, 80, "gus", "> The early one is fine.\nAnother list."),
]


def parse_message(text):
    """Return the unquoted content and a (quote level, text) pair per sentence. Attribution lines are not detected."""
    content_lines = []
    lines = []
    in_code = False
    after_quote = False
    for line in text.split("\n"):
        markers = "" if in_code else re.match("(?: *>)*", line)[0]
        in_code ^= line.startswith("```")
        after_quote = bool(markers) or after_quote and not line.strip()
        content_lines += [line] * (not after_quote)
        lines.append(
            (
                markers.count(">"),
                (
                    []
                    if in_code or line == "```"
                    else line[len(markers) :].lower().split()
                ),
            )
        )
    paragraphs = groupby(lines, lambda line: (line[0], bool(line[1])))
    paragraphs = [
        (level, " ".join(word for _, words in group for word in words))
        for (level, _), group in paragraphs
    ]
    sentences = [
        (level, sentence)
        for level, words in paragraphs
        for sentence in re.split("(?<=[.!?]) ", words)
        if sentence
    ]
    return "\n".join(content_lines).strip(" \t\n"), sentences


def brute_force_link_quotations(rows, infer_links):
    for scope, messages in group_by_key(
        (row[0], (*row[1:3], row[3] or "")) for row in rows
    ).items():
        copy_counts = Counter(messages)
        thread = sorted(
            copy_counts,
            key=lambda row: (row[0] is None, row[0], row[1] is not None, *row[1:]),
        )
        parsed, paths, links = [parse_message(text) for *_, text in thread], [], []
        for index, (_, sentences) in enumerate(parsed):
            votes = Counter()
            for level, sentence in sentences:
                sources = [
                    earlier
                    for earlier in range(index)
                    if (0, sentence) in parsed[earlier][1]
                ]
                if level and sources:
                    votes[level, sources[-1]] += len(sentence)
            fallback = (None, index - 1 if infer_links and index else None)
            level, parent = max(
                votes,
                key=lambda vote: (-vote[0], votes[vote], vote[1]),
                default=fallback,
            )
            paths.append([index] if parent is None else [*paths[parent], index])
            link = "quoted" if level else "inferred"
            links.append(
                (None, None, None)
                if parent is None
                else (thread[parent][0], level, link)
            )
        for row, (content, _), path, (reply_to, level, link) in zip(
            thread, parsed, paths, links
        ):
            position = sorted(other for other in paths if other[0] == path[0]).index(
                path
            )
            yield scope, path[0], position, len(path) - 1, row[0], reply_to, level, row[
                1
            ], content, copy_counts[row], link


def generate_thread(scope, n_messages):
    rng = random.Random(scope or 0)
    sentences = [
        "Yes.",
        "YES.",
        "No!",
        "Is that  so?",
        *(generate_prose(seed, 4) for seed in range(n_messages)),
    ]
    for turn in range(n_messages):
        markers = rng.choices(["", "", "> ", ">", " > > ", ">>> "], k=rng.randrange(6))
        lines = [marker + rng.choice(sentences) for marker in markers]
        lines.insert(
            rng.randrange(6), rng.choice(["", "", "```\n>>> 1 + 1\n\n > 2\n```"])
        )
        text = rng.choice(["\n".join(lines)] * 9 + [None])
        sent = rng.choice([turn] * 9 + [0, None])
        role = rng.choice(["a", "b", None])
        yield from [(scope, sent, role, text)] * rng.choice([1, 1, 2])


@pytest.mark.parametrize(
    "infer_links, scope_messages",
    [(False, 1024), (True, 1024), (False, 10), (True, 10)],
)
def test_single_task_and_distributed_linking_match_brute_force(
    spark, infer_links, scope_messages
):
    rows = [row for scope in range(1, 30) for row in generate_thread(scope, scope)] + [
        *generate_thread(None, 120)
    ]
    with configured(spark, NO_BROADCAST_CONF if infer_links else {}):
        messages_df = create_docs_df(spark, rows, MESSAGES_SCHEMA)
        linked_df = link_quotations(
            messages_df, infer_links=infer_links, scope_messages=scope_messages
        )
        assert_same_rows(linked_df, brute_force_link_quotations(rows, infer_links))


def test_handles_repeated_answers_code_blocks_and_empty_turns(spark):
    code = "Try:\n```python\n>>> 1 + 1\n2\n```\nAnd\n~~~\nAnn wrote:\n > never closed"
    texts = [
        "Is it on?",
        "Yes.",
        "Is it off?",
        "Yes.",
        "> > Is it off?\n> Yes.\nGood.",
        "",
        f"> Good.\n{code}",
        "Bye.",
    ]
    texts += ["> ```python\n> >>> 1 + 1\n> 2\n> ```\nThat works."]
    rows = [(1, turn, "ab"[turn % 2], text) for turn, text in enumerate(texts)]
    linked_df = link_quotations(
        table(spark, rows, MESSAGES_SCHEMA), infer_links=True
    ).where("sent > 3")
    assert_same_rows(
        linked_df.select("conversation", "sent", "reply_to", "link", "content"),
        [
            (0, 4, 3, "quoted", "Good."),
            (0, 5, 4, "inferred", ""),
            (0, 6, 4, "quoted", code),
            (0, 7, 6, "inferred", "Bye."),
            (0, 8, 6, "quoted", "That works."),
        ],
    )


def test_chats_query_uses_one_shuffle_and_no_python_udfs(spark, sample_dir):
    rows = read_rows(sample_dir, "conversations", "conv_id", "turn", "role", "text")
    chats_df = queries.chats(spark, sample_dir)
    plan = get_executed_plan(chats_df)
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow|Pandas", plan)
    expected = [
        (*row[:6], row[10], *row[7:9])
        for row in brute_force_link_quotations(rows, infer_links=True)
    ]
    assert_same_rows(
        chats_df.selectExpr("conv_id", "conversation", "inline(messages)"), expected
    )
    assert chats_df.count() == len({row[0] for row in rows})


def test_orders_replies_after_parents_and_strips_quotes(spark, either_join):
    assert_same_rows(
        link_quotations(create_docs_df(spark, THREAD, MESSAGES_SCHEMA)).drop(
            "n_copies", "link"
        ),
        [
            (1, 0, 0, 0, 10, None, None, "ann", THREAD[0][3]),
            (1, 0, 1, 1, 20, 10, 1, "bo", "The early one is fine."),
            (1, 0, 2, 2, 40, 20, 1, "ann", "How early?\nAnd 2 > 1."),
            (1, 0, 3, 1, 30, 10, 1, "cy", "None takes them."),
            (1, 0, 4, 2, 50, 30, 2, "di", "That has changed."),
            (1, 5, 0, 0, 60, None, None, "ed", "A new topic."),
            (1, 6, 0, 0, 70, None, None, "flo", "What comes later."),
            (2, 0, 0, 0, 80, None, None, "gus", "Another list."),
        ],
    )


def test_handles_nulls_duplicates_ties_and_long_messages(spark):
    long_text = "\n".join(generate_prose(seed, 12) for seed in range(20_000))
    rows = [
        (None, 1, None, "No scope."),
        (None, None, "a", "> No scope.\nNo order."),
        *[(3, 1, "a", "Twice.")] * 2,
        (3, 1, "b", "> Twice.\nA tie."),
        (3, 2, "a", None),
        (3, 3, "a", ">\n>>"),
        (4, 1, "a", long_text),
        (4, 2, "b", "> " + long_text.replace("\n", "\n> ") + "\nToo long."),
    ]
    linked_df = link_quotations(table(spark, rows, MESSAGES_SCHEMA))
    assert_same_rows(
        linked_df.select("scope", "sent", "depth", "content", "n_copies"),
        [
            (None, 1, 0, "No scope.", 1),
            (None, None, 1, "No order.", 1),
            (3, 1, 0, "Twice.", 2),
            (3, 1, 1, "A tie.", 1),
            (3, 2, 0, "", 1),
            (3, 3, 0, "", 1),
            (4, 1, 0, long_text, 1),
            (4, 2, 1, "Too long.", 1),
        ],
    )
    expected_chat = (
        "<|im_start|>unknown\nNo scope.<|im_end|>\n<|im_start|>a\nNo order.<|im_end|>\n"
    )
    assert collect_rows(
        format_chats(linked_df).where("scope IS NULL").select("chat")
    ) == [(expected_chat,)]


def test_splits_long_conversation_into_parts(spark):
    rows = [
        (1, turn, "ab"[turn % 2], f"> Turn {turn - 1}.\nTurn {turn}.")
        for turn in range(5)
    ]
    chats_df = format_chats(
        link_quotations(table(spark, rows, MESSAGES_SCHEMA)),
        template="%s: %s ",
        part_messages=3,
    )
    expected = ["a: Turn 0. b: Turn 1. a: Turn 2. ", "b: Turn 3. a: Turn 4. "]
    assert_same_rows(chats_df.select("part", "chat"), enumerate(expected))


def test_depth_first_order_of_deep_wide_and_random_trees(spark, either_join):
    rng = random.Random(1)
    parents = [None, *range(299), *[0] * 400, None]
    parents += [
        rng.randrange(700, message) if rng.random() < 0.9 else None
        for message in range(701, 1000)
    ]
    replies = defaultdict(list)
    for message, parent in enumerate(parents):
        replies[parent].append(message)
    expected = []
    for root in replies[None]:
        stack, root_offset = [(root, 0)], len(expected)
        while stack:
            message, depth = stack.pop()
            expected.append((message, root, len(expected) - root_offset, depth))
            stack += [(reply, depth + 1) for reply in reversed(replies[message])]
    assert_same_rows(
        compute_depth_first_order(
            table(spark, enumerate(parents), "message bigint, parent bigint")
        ).df,
        expected,
    )


def test_deep_tree_does_not_cause_reshuffling_of_small_trees(spark):
    small_tree_rows = [
        (message, message - 1 if message % 2 else None)
        for message in range(100, 20_100)
    ]
    chain = [(0, None), *((message, message - 1) for message in range(1, 100))]
    rows_shuffled = []
    for depth in (5, 100):
        forest_df = table(
            spark, chain[:depth] + small_tree_rows, "message bigint, parent bigint"
        )
        with configured(spark, NO_BROADCAST_CONF), leaving_no_scratch(spark), work_done(
            spark
        ) as metrics:
            assert compute_depth_first_order(forest_df).rows == depth + len(
                small_tree_rows
            )
        rows_shuffled.append(metrics["rows_shuffled"])
    assert rows_shuffled[1] < 1.05 * rows_shuffled[0]


def test_handles_empty_input(spark):
    assert (
        format_chats(link_quotations(table(spark, [], MESSAGES_SCHEMA))).collect() == []
    )
