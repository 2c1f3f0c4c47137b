"""Fast path for plain Turtle statements, which have one triple per line, as in most dumps.

A plain statement has no brackets, and each line's token count determines the roles of its tokens. One window over
the lines then replaces several over the tokens. Anything not known to have this form falls back to the full parser.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripleshard.functions.turtle import has_invalid_escape, split_tokens, token_kind

# Lines per window partition. A statement that crosses a block boundary is not treated as plain.
_BLOCK_LINES = 8192


def split_lines(lines: DataFrame) -> DataFrame:
    """Return (file_name, line_no, tokens, opened, s, p, o) for each line that has tokens.

    Multiline strings must already be merged. Lines of a plain statement have the tokens of their triple in s, p and o,
    and the statement's first line number in ``opened``. All other lines have ``tokens`` instead.
    """
    # The explode stops Spark from re-tokenizing the line for every reference to its tokens.
    tokens = F.explode(F.array(split_tokens(F.col("line")))).alias("tokens")
    df = lines.select("file_name", "line_no", tokens)
    n_tokens = F.size("tokens")
    s, p, o, terminator = (
        F.get("tokens", n_tokens - offset) for offset in (4, 3, 2, 1)
    )
    is_well_formed = (
        terminator.isin(*".;,")
        & token_kind(o).isin("iri", "blank", "literal")
        & ~has_invalid_escape(o)
        & (p.isNull() | token_kind(p).isin("iri", "a"))
        & (s.isNull() | token_kind(s).isin("iri", "blank"))
    )
    expected_previous = F.when(
        is_well_formed,
        F.when(n_tokens == 4, ".").when(n_tokens == 3, ";").when(n_tokens == 2, ","),
    )
    block = F.expr(f"line_no DIV {_BLOCK_LINES}")
    df = df.where(n_tokens > 0).withColumns(
        {"follows": expected_previous, "block": block}
    )
    df = df.withColumn("block_hash", F.xxhash64("file_name", "block"))

    window = Window.partitionBy("block_hash", "file_name", "block").orderBy("line_no")
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumn(
        "fits",
        F.coalesce(F.col("follows") == F.lag(terminator).over(window), F.lit(False)),
    )
    start_flag, end_flag = (
        F.when(~F.col("fits"), False).when(is_boundary, True)
        for is_boundary in (n_tokens == 4, terminator == ".")
    )
    df = df.withColumn("closes", end_flag)
    has_valid_end = F.coalesce(
        "closes", F.expr("lead(closes) IGNORE NULLS").over(window), F.lit(False)
    )
    fill_columns = {"opened": F.when(n_tokens == 4, F.col("line_no")), "s": s, "p": p}
    fill_columns = {
        name: F.last(value, ignorenulls=True).over(running_window)
        for name, value in fill_columns.items()
    }
    df = df.withColumns(
        {
            **fill_columns,
            "o": o,
            "plain": F.last(start_flag, ignorenulls=True).over(running_window)
            & has_valid_end,
        }
    )

    plain_columns = (
        F.when(F.col("plain"), F.col(name)).alias(name) for name in (*fill_columns, "o")
    )
    return df.select(
        "file_name",
        "line_no",
        F.when(~F.col("plain"), F.col("tokens")).alias("tokens"),
        *plain_columns,
    )
