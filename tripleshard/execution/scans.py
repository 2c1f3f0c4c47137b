"""Run a small finite-state machine over a long sequence of rows as a parallel prefix scan.

Each row's transition table is independent of the preceding rows, and transition tables compose. Blocks of rows
are recursively reduced to one table each, then the actual entry states are propagated back down. No single task
has to process the whole sequence.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripleshard.execution.joins import with_join_hint
from tripleshard.execution.scratch import materialize

# Number of positions per block, which bounds the size of every group.
_BLOCK_SIZE = 256


def with_entry_states(transitions_df: DataFrame, n_states: int) -> DataFrame:
    """Add the entry ``state`` to each (key, position, exits) row. Every key starts in state 0.

    ``exits[s]`` is the next state when the row is entered in state ``s``. Positions must be non-negative and
    unique per key; missing positions leave the state unchanged.
    """
    blocks = transitions_df.groupBy(
        "key", F.expr(f"position div {_BLOCK_SIZE} AS block")
    )
    blocks = blocks.agg(
        F.expr("sort_array(collect_list(struct(position, exits))) AS steps")
    )
    blocks = materialize(blocks, last=F.max("block"))
    if blocks.observed["last"]:
        exits_sql = f"transform(sequence(0, {n_states - 1}), s -> aggregate(steps, s, (now, step) -> step.exits[now]))"
        parent_df = with_entry_states(
            blocks.df.selectExpr("key", "block AS position", f"{exits_sql} AS exits"),
            n_states,
        )
        states_df = blocks.df.join(
            with_join_hint(parent_df.selectExpr("key", "position AS block", "state")),
            ["key", "block"],
        )
    else:
        states_df = blocks.df.withColumn("state", F.lit(0))
    scan_sql = "aggregate(steps, array(state), (seen, step) -> array_append(seen, step.exits[element_at(seen, -1)]))"
    states_df = states_df.withColumn(
        "state", F.expr(f"slice({scan_sql}, 1, size(steps))")
    )
    return states_df.selectExpr("key", "inline(arrays_zip(steps, state))").select(
        "key", "steps.*", "state"
    )
