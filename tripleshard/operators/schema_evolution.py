"""Track how the schema inferred from a graph's data changes over time.

A link supports an edge between two classes while the link and the type triples of both endpoints are all valid. An
edge can therefore appear or disappear without any link changing, and a plan built for the old schema will miss that.
"""

from pyspark.sql import DataFrame

from tripleshard.execution.joins import HotKeys
from tripleshard.execution.scratch import materialize
from tripleshard.functions.terms import TRIPLE_COLUMNS, is_link, is_type
from tripleshard.operators.periods import (
    PERIOD_COLUMNS,
    overlap_join,
    build_periods,
    find_change_points,
)


def compute_schema_periods(periods: DataFrame) -> DataFrame:
    """Return (s, p, o, version, valid_from, valid_to) for each maximal period in which a link supports a schema edge.

    ``periods`` (s, p, o, valid_from, valid_to) holds each triple's validity intervals and should be materialized.

    Subjects are dropped before the second join, so unchanged links into a hub deduplicate to one row per class and
    predicate. Support is then pre-aggregated by time before the shuffle, so a dominant edge does not cause skew either.
    """
    links = periods.where(is_link()).select(*TRIPLE_COLUMNS, *PERIOD_COLUMNS)
    classes = materialize(
        periods.where(is_type()).selectExpr("s AS uri", "o AS cls", *PERIOD_COLUMNS)
    )
    subjects = classes.select(*PERIOD_COLUMNS, s="uri", src="cls")
    objects = classes.select(*PERIOD_COLUMNS, o="uri", dst="cls")
    incoming_links = materialize(
        overlap_join(links, subjects, ["s"], hot=HotKeys(links.select("s")))
        .drop("s")
        .distinct()
    )
    support = overlap_join(incoming_links.df, objects, ["o"]).selectExpr(
        "src AS s", "p", "dst AS o", *PERIOD_COLUMNS
    )
    return build_periods(find_change_points(support, TRIPLE_COLUMNS), TRIPLE_COLUMNS)
