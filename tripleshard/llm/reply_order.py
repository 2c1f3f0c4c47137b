"""Distributed depth-first ordering of a reply forest, without collecting any tree into a single task.

An Euler tour enters and exits each message once, forming a linked list in which each step points to its predecessor.
The list is ranked by pointer jumping (R. Tarjan and U. Vishkin, 1985), using a number of joins logarithmic in the
size of the largest tree. At most one step points to any other, so the joins have no hot keys. A ranked step is
retired once nothing points to it, so each tree takes part in only as many joins as its own size requires.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripleshard.execution.joins import with_join_hint, union_all
from tripleshard.execution.numbering import with_dense_ids
from tripleshard.execution.scratch import Measured, materialize, spill


def compute_depth_first_order(forest: DataFrame) -> Measured:
    """Return (message, root, position, depth) for (message, parent) rows, where roots have a null parent.

    Message ids are non-negative integers, and siblings are ordered by id. Roots have position and depth 0.
    """
    unranked_count = F.expr("count_if(step >= 0 AND back IS NOT NULL)")
    iterations = [
        spill(
            _build_euler_tour(forest).withColumn("retired", F.lit(False)),
            unranked=unranked_count,
        )
    ]
    while iterations[-1].observed["unranked"]:
        iterations.append(
            spill(_apply_pointer_jumping(iterations[-1]), unranked=unranked_count)
        )
    ranked_df = union_all(
        *(steps.df.where("retired") for steps in iterations[:-1]), iterations[-1].df
    )
    order = materialize(
        ranked_df.where("step >= 0").selectExpr(
            "step AS message", "root", "position", "depth"
        )
    )
    for steps in iterations:
        steps.release()
    return order


def _apply_pointer_jumping(steps: Measured) -> DataFrame:
    """Propagate each step's pointer and offsets to the ``follower`` that points to it, carrying over ranked steps."""
    successors = steps.where("back IS NOT NULL")
    successors = successors.select(
        step="back", follower="step", entered="position", descended="depth"
    )
    return (
        steps.df.where("NOT retired")
        .join(with_join_hint(successors), "step", "left")
        .selectExpr("""stack(
                2,
                follower, back, position + entered, depth + descended, root, false,
                if(back IS NULL, step, NULL), back, position, depth, root, follower IS NULL
            ) AS (step, back, position, depth, root, retired)""")
        .where("step >= 0 OR (step < 0 AND NOT retired)")
    )


def _build_euler_tour(forest: DataFrame) -> DataFrame:
    """Return (step, back, position, depth, root), where the last three are partial results since predecessor ``back``.

    A message's entry step uses the message id, and its exit step uses the bitwise complement of that id.
    """
    forest = materialize(forest).df
    replies = with_dense_ids(
        forest.where("parent IS NOT NULL").orderBy("parent", "message")
    )
    previous_siblings = replies.view(
        replies.df.selectExpr("id + 1 AS id", "parent", "message AS elder")
    )
    previous_siblings = replies.df.join(
        with_join_hint(previous_siblings), ["id", "parent"]
    ).select("message", "elder")
    last_children = replies.df.groupBy(F.col("parent").alias("message")).agg(
        F.max("message").alias("youngest")
    )
    return (
        forest.join(with_join_hint(replies.view(previous_siblings)), "message", "left")
        .join(with_join_hint(replies.view(last_children)), "message", "left")
        .withColumn("is_reply", F.expr("bigint(parent IS NOT NULL)"))
        .selectExpr("""stack(
                2,
                message, coalesce(~elder, parent), is_reply, is_reply, message,
                ~message, coalesce(~youngest, message), 0L, -1L, message
            ) AS (step, back, position, depth, root)""")
    )
