"""Test that multi-step operators survive the loss of executor shuffle output and do not rely on cached RDDs."""

import pytest

from tests.helpers import NO_BROADCAST_CONF, assert_same_rows, configured, table
from tests.llm import (
    test_chat,
    test_conversation_repair,
    test_exact_dedup,
    test_line_dedup,
)
from tests.llm.corpus import DOCS_SCHEMA, generate_prose
from tripleshard.execution import scratch
from tripleshard.llm.chat import link_quotations
from tripleshard.llm.conversation_repair import (
    repair_conversations,
    build_repair_report,
)
from tripleshard.llm.exact_dedup import find_exact_duplicates
from tripleshard.llm.line_dedup import remove_repeated_lines
from tripleshard.llm.simhash import drop_near_duplicates


@pytest.fixture(autouse=True)
def losing_all_shuffle_files_after_each_step(spark, monkeypatch):
    jsc = spark.sparkContext._jsc
    original_measurements = scratch._measurements

    def drop_shuffle_output_and_measure(*args):
        spark_env = jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert jsc.getPersistentRDDs().isEmpty()
        return original_measurements(*args)

    monkeypatch.setattr(scratch, "_measurements", drop_shuffle_output_and_measure)
    with configured(spark, NO_BROADCAST_CONF):
        yield


def test_exact_dedup_survives_shuffle_loss(spark):
    rows = test_exact_dedup.ROWS
    assert_same_rows(
        find_exact_duplicates(table(spark, rows, DOCS_SCHEMA)),
        [row[:5] for row in test_exact_dedup.brute_force_dedup(rows)],
    )


def test_line_dedup_survives_shuffle_loss(spark):
    rows = test_line_dedup.lines_to_documents(
        test_line_dedup.generate_near_duplicate_lines(4, 60)
    )
    assert_same_rows(
        remove_repeated_lines(table(spark, rows, DOCS_SCHEMA)),
        test_line_dedup.brute_force_line_dedup(rows),
    )


def test_near_dedup_survives_shuffle_loss(spark):
    originals = [(i, generate_prose(i)) for i in range(10)]
    near_duplicates = [(doc_id + 10, text + " ") for doc_id, text in originals]
    assert_same_rows(
        drop_near_duplicates(table(spark, originals + near_duplicates, DOCS_SCHEMA)),
        originals,
    )


def test_quotation_linking_survives_shuffle_loss(spark):
    linked_df = link_quotations(
        table(spark, test_chat.THREAD[:5], test_chat.MESSAGES_SCHEMA), scope_messages=2
    )
    assert_same_rows(
        linked_df.select("position", "sent"), enumerate([10, 20, 40, 30, 50])
    )


def test_long_conversation_repair_survives_shuffle_loss(spark):
    rows = list(test_conversation_repair.generate_malformed_conversation(1, 20))
    repaired_df = repair_conversations(
        table(spark, rows, test_chat.MESSAGES_SCHEMA), part_messages=8
    )
    assert_same_rows(
        build_repair_report(repaired_df),
        test_conversation_repair.brute_force_repair(rows),
    )
