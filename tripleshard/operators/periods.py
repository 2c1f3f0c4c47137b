"""Temporal operators: building validity periods from change points, merging periods, as-of joins and overlap joins.

A period is the half-open interval [``valid_from``, ``valid_to``), where a null start or end means unbounded.
Timestamps may be of any orderable type. All functions tolerate skew, even when one key holds most of the rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripleshard.execution.joins import HotKeys, lookup_join, union_all
from tripleshard.execution.scratch import Measured, Table, materialize
from tripleshard.execution.windows import (
    Ordering,
    lead_non_null,
    lag_non_null,
    running_total,
)

PERIOD_COLUMNS = ["valid_from", "valid_to"]

# Target number of period endpoints per bin. An overlap join only compares periods with the same key and bin.
_ENDPOINTS_PER_BIN = 32


def is_valid_at(timestamp: Column) -> Column:
    """Return whether the row's period contains ``timestamp``."""
    started = F.col("valid_from") <= timestamp
    ended = F.col("valid_to") <= timestamp
    return (F.isnull("valid_from") | started) & (F.isnull("valid_to") | ~ended)


def is_not_empty() -> Column:
    return F.expr("valid_from IS NULL OR valid_to IS NULL OR valid_from < valid_to")


def build_periods(change_points: Table, keys: Sequence[str]) -> DataFrame:
    """Return (keys, version, valid_from, valid_to) for each maximal period in which a key is present.

    ``change_points`` (keys, at, present) gives a key's state from each timestamp onwards, with at most one row per
    key and timestamp. A key is absent before its first change point. Versions are numbered from 1 within each key.
    """
    change_points = materialize(change_points).df
    ordering = Ordering(keys, ["at"]).sliced_for(change_points)
    transitions = ordering.apply(change_points, _before=lag_non_null("present")).where(
        "present != coalesce(_before, false)"
    )
    if ordering.cuts:
        transitions = materialize(transitions).df
    transitions = ordering.apply(
        transitions, version=running_total("int(present)"), valid_to=lead_non_null("at")
    )
    version = F.col("version").cast("int").alias("version")
    return transitions.where("present").select(
        *keys, version, F.col("at").alias("valid_from"), "valid_to"
    )


def find_change_points(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return (keys, at, present) at each point where the union of a key's periods starts or ends.

    Input periods may overlap, be adjacent or be duplicated.
    """
    deltas = periods.where(is_not_empty()).select(
        *keys, F.expr("stack(2, valid_from, 1, valid_to, -1) AS (at, _step)")
    )
    deltas = (
        deltas.where("at IS NOT NULL OR _step > 0")
        .groupBy(*keys, "at")
        .agg(F.sum("_step").alias("_step"))
    )
    deltas = materialize(deltas.where("_step != 0")).df
    depths = (
        Ordering(keys, ["at"])
        .sliced_for(deltas)
        .apply(deltas, _depth=running_total("_step"))
    )
    return depths.where("_depth IN (0, _step)").select(
        *keys, "at", F.expr("_depth > 0 AS present")
    )


def merge_periods(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's overlapping and adjacent periods, returning (keys, valid_from, valid_to)."""
    return build_periods(find_change_points(periods, keys), keys).drop("version")


def as_of_join(
    rows: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    *,
    at: str,
    since: str,
    inclusive: bool = True,
) -> DataFrame:
    """Add to each row the value columns of its key's latest version as of ``at``, or nulls if there is none.

    A version takes effect at ``since``, or strictly after it if ``inclusive`` is false. There must be at most one
    version per key and timestamp. Null timestamps sort first, and null keys never match.

    The inputs are unioned and sorted, and versions are forward-filled, so no intermediate row-version pairs are
    generated. Both inputs are scanned more than once.
    """
    value_columns = [name for name in versions.columns if name not in (*keys, since)]
    # Break ties on key and timestamp by input partition, so that a slice boundary can fall between tied rows.
    tie_breaker = F.spark_partition_id().alias("_tie")
    left_rows = rows.select(
        *keys, F.col(at).alias("_at"), tie_breaker, F.struct("*").alias("_row")
    )
    version_rows = versions.dropna(subset=list(keys)).select(
        *keys,
        F.col(since).alias("_at"),
        F.lit(-1 if inclusive else 2**31 - 1).alias("_tie"),
        F.struct(*value_columns).alias("_version"),
    )
    combined = union_all(left_rows, version_rows)
    filled = (
        Ordering(keys, ["_at", "_tie"])
        .sliced_for(combined)
        .apply(combined, _found=lag_non_null("_version"))
    )
    return filled.where("_row IS NOT NULL").select("_row.*", "_found.*")


def overlap_join(
    rows: DataFrame, periods: Table, keys: Sequence[str], *, hot: HotKeys | None = None
) -> DataFrame:
    """Join rows to overlapping periods with the same key, returning each pair with the intersection of its periods.

    Both inputs must have the key and period columns, and no other columns in common. Null keys and empty periods
    never match.

    This is an equi-join on key and bin. Keys with many periods are split into time bins based on their endpoints,
    so each row is compared with only a few non-overlapping periods, however skewed their distribution. Each pair is
    emitted only from the bin in which its overlap starts. ``hot`` gives the hot keys of ``rows``, if already known.
    """
    keys, periods = list(keys), materialize(periods)
    counts = periods.df.groupBy(keys).count()
    binned_keys = materialize(
        counts.where(F.col("count") > _ENDPOINTS_PER_BIN).select(keys)
    )
    if not binned_keys.rows:
        return _overlapping(rows, periods, keys, hot)

    hot = hot or HotKeys(rows.select(keys))
    unbinned_pairs = _overlapping(
        rows,
        periods.view(lookup_join(periods.df, binned_keys, keys, "anti")),
        keys,
        hot,
    )
    rows, periods = (
        materialize(lookup_join(side, binned_keys, keys, "semi", hot=hot)).df
        for side in (rows, periods.df)
    )
    bins = _compute_bin_boundaries(periods, keys)
    periods = _explode_into_bins(periods, bins, keys).withColumnRenamed(
        "_starts_here", "_other_starts_here"
    )
    pairs = _overlapping(
        materialize(_explode_into_bins(rows, bins, keys)).df,
        materialize(periods),
        [*keys, "_bin"],
        None,
    )
    return unbinned_pairs.unionByName(
        pairs.where("_starts_here OR _other_starts_here").select(unbinned_pairs.columns)
    )


def _overlapping(
    rows: DataFrame, periods: Measured, keys: list[str], hot: HotKeys | None
) -> DataFrame:
    renamed_periods = periods.view(
        periods.df.withColumnsRenamed({"valid_from": "_from", "valid_to": "_to"})
    )
    # greatest and least skip nulls, which gives the correct result for unbounded periods.
    overlap = {
        "valid_from": F.greatest("valid_from", "_from"),
        "valid_to": F.least("valid_to", "_to"),
    }
    return (
        lookup_join(rows, renamed_periods, keys, hot=hot)
        .withColumns(overlap)
        .where(is_not_empty())
        .drop("_from", "_to")
    )


def _compute_bin_boundaries(periods: DataFrame, keys: list[str]) -> DataFrame:
    """Return (keys, _since, _bin) for the start of each bin except the first, bin 0."""
    endpoints = periods.select(
        *keys, F.explode(F.array(PERIOD_COLUMNS)).alias("_since")
    ).where("_since IS NOT NULL")
    # Cap the endpoint count per timestamp at one full bin, so that bin numbers have no gaps.
    endpoints = materialize(
        endpoints.groupBy(*keys, "_since").agg(
            F.expr(f"least(count(1), {_ENDPOINTS_PER_BIN}) AS _n")
        )
    ).df
    cumulative = (
        Ordering(keys, ["_since"])
        .sliced_for(endpoints)
        .apply(endpoints, _so_far=running_total("_n"))
    )
    cumulative = cumulative.withColumn(
        "_bin", F.expr(f"_so_far DIV {_ENDPOINTS_PER_BIN}")
    )
    return materialize(
        cumulative.where(f"_bin > (_so_far - _n) DIV {_ENDPOINTS_PER_BIN}").select(
            *keys, "_since", "_bin"
        )
    ).df


def _explode_into_bins(
    periods: DataFrame, bins: DataFrame, keys: list[str]
) -> DataFrame:
    """Explode each period into one row per ``_bin`` it overlaps, flagging the first with ``_starts_here``."""
    start_bins, end_bins = (
        bins.withColumnRenamed("_bin", name) for name in ("_first", "_last")
    )
    periods = materialize(
        as_of_join(
            periods.where(is_not_empty()),
            start_bins,
            keys,
            at="valid_from",
            since="_since",
        )
    ).df
    closed_periods = periods.where("valid_to IS NOT NULL")
    closed_periods = as_of_join(
        closed_periods, end_bins, keys, at="valid_to", since="_since", inclusive=False
    )
    max_bins = end_bins.groupBy(keys).agg(F.max("_last").alias("_last"))
    periods = closed_periods.unionByName(
        lookup_join(periods.where("valid_to IS NULL"), max_bins, keys, "left")
    )
    periods = periods.fillna(0, ["_first", "_last"]).withColumn(
        "_bin", F.expr("explode(sequence(_first, _last))")
    )
    return periods.withColumn("_starts_here", F.expr("_bin = _first")).drop(
        "_first", "_last"
    )
