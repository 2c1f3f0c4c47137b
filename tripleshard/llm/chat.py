"""Reconstruct chat conversations from messages that quote each other, as on mailing lists and forums.

Each quoted sentence is hashed and matched to the latest earlier message in its scope that contains it unquoted. The
match uses a window over all occurrences of the sentence, so common sentences never cause a many-to-many join. A
message's parent is the message it quotes at the shallowest level; ties are broken by the amount of quoted text and
then by recency.

Only built-in Spark functions are used. Small scopes are shuffled once, and every later step reuses that partitioning.
Large scopes run the same steps across many tasks, and their reply trees are ordered by pointer doubling.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripleshard.execution.joins import with_join_hint
from tripleshard.execution.numbering import with_dense_ids
from tripleshard.execution.scratch import freeing_shuffles, materialize
from tripleshard.execution.windows import (
    Ordering,
    WindowFunction,
    lag_non_null,
    running_total,
)
from tripleshard.llm.documents import text_or_empty
from tripleshard.llm.quotations import strip_quotes, extract_passages, normalize_message
from tripleshard.llm.reply_order import compute_depth_first_order
from tripleshard.llm.threads import split_by_size

CHAT_ML_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"

_LINKED_COLUMNS = "scope conversation position depth sent reply_to quote_level role content n_copies link".split()


def link_quotations(
    messages: DataFrame,
    *,
    scope_col: str = "conv_id",
    order_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    infer_links: bool = False,
    scope_messages: int = 1024,
) -> DataFrame:
    """Return one row per distinct message, with its position in a conversation and its quoted text removed.

    Quotes are resolved within a scope, such as a thread or a whole mailing list, ordered by ``order_col``. A message
    with no resolved quote starts a new conversation or, with ``infer_links``, replies to the previous message, which
    suits single-thread scopes. Fenced code is never treated as a quote.

    The output columns are ``scope``, ``conversation`` (the index of its first message in the scope), ``position``
    (depth-first, from 0), ``depth``, ``sent`` and ``reply_to`` (the order values of the message and its parent),
    ``quote_level`` (the level at which it quotes the parent), ``role``, ``content``, ``n_copies`` (its input row count)
    and ``link`` (quoted, inferred, or null if there is no parent).

    Null text is treated as empty, null roles stay null, and null scopes form one group. Null order values sort last,
    and ties are broken by role and text. Very long texts are parsed in full and count as several messages towards
    ``scope_messages``, the size above which a scope is split across tasks; this does not affect the result. Other
    columns are ignored, and empty input gives empty output.
    """
    rows = messages.select(
        F.col(scope_col).alias("scope"),
        F.col(order_col).alias("sent"),
        F.col(role_col).alias("role"),
        text_or_empty(text_col).alias("text"),
    )
    small_df, large_df = split_by_size(rows, "scope", scope_messages)
    linked_df = _order_by_paths(
        _links(small_df.repartition("scope"), infer_links, Ordering.apply),
        scope_messages,
    )
    if large_df is None:
        return linked_df
    with freeing_shuffles(messages.sparkSession):
        return linked_df.union(
            _order_by_joins(_links(large_df, infer_links, _apply_in_slices))
        )


def format_chats(
    linked_df: DataFrame, *, template: str = CHAT_ML_TEMPLATE, part_messages: int = 64
) -> DataFrame:
    """Format the output of ``link_quotations`` as (scope, conversation, part, messages, chat).

    ``chat`` is ``template`` rendered with each role and content in reply order; null roles are rendered as
    ``unknown``. Conversations longer than ``part_messages`` are split into parts to bound row and task size.
    """
    if part_messages < 1:
        raise ValueError("a part needs at least one message")
    message = F.struct(
        "position", "depth", "sent", "reply_to", "link", "role", "content"
    )
    parts = linked_df.groupBy(
        "scope", "conversation", F.expr(f"position DIV {part_messages} AS part")
    ).agg(F.sort_array(F.collect_list(message)).alias("messages"))
    turns = F.transform(
        "messages",
        lambda msg: F.format_string(
            template, F.coalesce(msg["role"], F.lit("unknown")), msg["content"]
        ),
    )
    return parts.withColumn("chat", F.array_join(turns, ""))


def _apply_in_slices(
    ordering: Ordering, rows: DataFrame, **functions: WindowFunction
) -> DataFrame:
    materialized_df = materialize(rows).df
    return ordering.sliced_for(materialized_df).apply(materialized_df, **functions)


def _links(
    rows: DataFrame, infer_links: bool, apply_window: Callable[..., DataFrame]
) -> DataFrame:
    """Return each distinct message with its index in the scope and that of its ``parent``. All keys include the scope."""
    deduplicated = (
        rows.groupBy(rows.columns)
        .agg(F.count("*").alias("n_copies"))
        .withColumn("undated", F.isnull("sent"))
    )
    by_time = Ordering(["scope"], ["undated", "sent", "role", "text"])
    numbered = apply_window(
        by_time,
        deduplicated,
        nth=running_total("1"),
        before=lag_non_null("struct(sent)"),
    )

    # Carry the message as an extra entry alongside its sentences, so it is parsed once and never joined back.
    normalized = F.col("tidy")
    payload = F.struct(
        "sent",
        "before",
        "role",
        strip_quotes(F.col("tidy")).alias("content"),
        "n_copies",
    )
    message_entry = F.expr(
        "struct(-1 AS level, nth AS passage, 0 AS length)"
    ).withField("own", payload)
    sentences = F.transform(
        extract_passages(normalized),
        lambda sentence: sentence.withField("own", F.lit(None)),
    )
    entries = numbered.withColumn("tidy", normalize_message(F.col("text"))).select(
        "scope",
        F.expr("nth - 1 AS message"),
        "sent",
        F.inline(F.concat(F.array(message_entry), sentences)),
    )
    by_passage = Ordering(["scope", "passage"], ["message", "writes"])
    latest_source = lag_non_null("if(writes, struct(message, sent), NULL)")
    entries = apply_window(
        by_passage,
        entries.withColumn("writes", F.col("level") == 0),
        writer=latest_source,
    )

    quotes = entries.where("level < 0 OR (level > 0 AND writer IS NOT NULL)")
    first_payload = F.first("own", ignorenulls=True).alias("own")
    candidates = quotes.groupBy("scope", "message", "level", "writer").agg(
        F.sum("length").alias("length"), first_payload
    )
    best = F.expr(
        "max(if(level > 0, struct(-level AS shallowness, length, writer), NULL)) AS best"
    )
    fallback = f"if({infer_links} AND message > 0, struct(message - 1 AS message, own.before.sent AS sent), NULL)"
    resolved = (
        candidates.groupBy("scope", "message")
        .agg(best, first_payload)
        .selectExpr("*", f"nvl(best.writer, {fallback}) AS up")
    )
    return resolved.selectExpr(
        *(
            "scope",
            "message",
            "up.message AS parent",
            "own.sent",
            "own.role",
            "own.content",
            "own.n_copies",
        ),
        "up.sent AS reply_to",
        "-best.shallowness AS quote_level",
        "CASE WHEN best IS NOT NULL THEN 'quoted' WHEN up IS NOT NULL THEN 'inferred' END AS link",
    )


def _order_by_paths(links: DataFrame, scope_messages: int) -> DataFrame:
    """Order messages depth-first by sorting on their materialized paths of message indices from the root."""
    n_digits = len(str(scope_messages))
    paths_expr = f"""aggregate(
        messages.parent,
        CAST(array() AS array<string>),
        (paths, parent) -> array_append(paths, nvl(get(paths, int(parent)), '') || lpad(size(paths), {n_digits}, '0'))
    )"""
    scopes = links.groupBy("scope").agg(
        F.sort_array(F.collect_list(F.struct(links.columns[1:]))).alias("messages")
    )
    rows = scopes.selectExpr(
        "scope", f"inline(arrays_zip(messages, {paths_expr})) AS (each, path)"
    )
    rows = rows.selectExpr(
        *("scope", "each.*", "path"),
        f"bigint(left(path, {n_digits})) AS conversation",
        f"length(path) DIV {n_digits} - 1 AS depth",
    )
    position = (
        F.row_number()
        .over(Window.partitionBy("scope", "conversation").orderBy("path"))
        .cast("bigint")
        - 1
    )
    return rows.withColumn("position", position).select(_LINKED_COLUMNS)


def _order_by_joins(links: DataFrame) -> DataFrame:
    rows = with_dense_ids(links.orderBy("scope", "message")).df.withColumn(
        "first_id", F.expr("id - message")
    )
    order_df = compute_depth_first_order(
        rows.selectExpr("id AS message", "first_id + parent AS parent")
    )
    rows = rows.join(
        with_join_hint(order_df.select("root", "position", "depth", id="message")), "id"
    )
    return rows.withColumn("conversation", F.expr("root - first_id")).select(
        _LINKED_COLUMNS
    )
