"""Incremental building blocks: high-water marks, latest row per key and type-2 history."""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.session import shared_dir


def high_water_mark(target: DataFrame | None, col: str):
    """Greatest ``col`` of the target, or None for a missing or empty target (a first run)."""
    if target is None:
        return None
    return target.agg(F.max(col).alias("m")).first()["m"]


def high_water_filter(
    source: DataFrame, col: str, target: DataFrame | None, mark_col: str, inclusive: bool = False, lookback=None
) -> DataFrame:
    """Source rows past the target's high-water mark; every row when there is no mark.

    The mark becomes a literal, so the filter pushes down to the source scan.
    ``lookback`` (a timedelta) reopens the most recent stretch before the mark.
    """
    mark = high_water_mark(target, mark_col)
    if mark is None:
        return source
    if lookback:
        mark = mark - lookback
    c = F.col(col)
    return source.filter(c >= F.lit(mark) if inclusive else c > F.lit(mark))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], attrs: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` columns, ties broken by ``attrs``.

    Uses ``max`` of a struct, which compares field by field with NULL lowest
    and text by code point; it combines partially before the shuffle, so a key
    with very many rows does not land whole on one task.
    """
    fields = list(order) + [a for a in attrs if a not in order]
    best = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{f}").alias(f) for f in fields])


def next_in_series(df: DataFrame, key: str, ts: str, out: str = "next_ts", parts: int | None = None) -> DataFrame:
    """Adds the next greater ``ts`` of the same ``key`` (NULL for the last).

    Rows are range-partitioned on (key, ts), which Spark balances by sampling,
    so a key holding a large share of rows spans several partitions and is
    ordered by several tasks. The partitioning is pinned by a reliable
    checkpoint (in the shared checkpoint folder) so both uses below see the
    same partition ids; the first value of a key's next partition closes the
    last row of each partition. ``df`` must hold one row per (key, ts).
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, key, ts).withColumn("_part", F.spark_partition_id()).checkpoint()
    inner = Window.partitionBy(key, "_part").orderBy(ts)
    starts = ranged.groupBy(key, "_part").agg(F.min(ts).alias("_part_start"))
    across = Window.partitionBy(key).orderBy("_part")
    next_start = starts.select(key, "_part", F.lead("_part_start").over(across).alias("_next_part_start"))
    return (
        ranged.withColumn("_next", F.lead(ts).over(inner))
        .join(next_start, [key, "_part"], "left")
        .withColumn(out, F.coalesce("_next", "_next_part_start"))
        .drop("_part", "_next", "_next_part_start")
    )


def scd2_history(changes: DataFrame, key: str, updated_at: str, attrs: Sequence[str]) -> DataFrame:
    """Type-2 history from a change feed, timestamp strategy.

    One version per (key, updated_at) (the greatest attributes win a tie),
    ``valid_from`` = updated_at, ``valid_to`` = the next version's updated_at,
    ``is_current`` when there is no next version.
    """
    rows = changes.filter(F.col(updated_at).isNotNull())
    versions = latest_per_key(rows, [key, updated_at], [], attrs)
    linked = next_in_series(versions, key, updated_at, "valid_to")
    return linked.select(
        key, *attrs,
        F.col(updated_at).alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def history_as_changes(history: DataFrame, key: str, updated_at: str, attrs: Sequence[str]) -> DataFrame:
    """The changes that a type-2 history was built from, one for each version."""
    return history.select(key, *attrs, F.col("valid_from").alias(updated_at))


def renewed_history(
    history: DataFrame, changes: DataFrame, key: str, updated_at: str, attrs: Sequence[str]
) -> DataFrame:
    """The whole new history of the keys in ``changes``; keys without changes are neither read again nor returned.

    Late changes take their place between stored versions. A change that is stored already alters nothing, so the
    history is the same whether a feed is loaded at once, in parts, or in part twice.
    """
    new = changes.filter(F.col(updated_at).isNotNull()).select(key, *attrs, updated_at)
    stored = history_as_changes(history, key, updated_at, attrs).join(new.select(key).distinct(), key, "left_semi")
    return scd2_history(stored.unionByName(new), key, updated_at, attrs)


def join_in_force(facts: DataFrame, history: DataFrame, key: str, day: str, attrs: Sequence[str]) -> DataFrame:
    """``facts`` with the ``attrs`` of the version that was in force at the end of their ``day``; null without one.

    Facts are neither dropped nor multiplied. Versions are looked up once for each key and day, so a window over a key
    holds at most two rows a day however many facts or changes it has; facts meet the result in a plain join, whose hot
    keys adaptive execution can split.
    """
    version = F.struct("valid_from", *[F.col(a).alias(f"_{k}") for k, a in enumerate(attrs)])
    changes = history.groupBy(key, F.to_date("valid_from").alias(day)).agg(F.max(version).alias("_version"))
    asked = facts.filter(F.col(day).isNotNull()).select(key, day).distinct()
    timeline = changes.join(asked, [key, day], "full")
    so_far = Window.partitionBy(key).orderBy(day)
    known = timeline.select(key, day, F.last("_version", ignorenulls=True).over(so_far).alias("_version"))
    joined = facts.join(known, [key, day], "left")
    return joined.select(*[facts[c] for c in facts.columns], *[F.col(f"_version._{k}").alias(a) for k, a in enumerate(attrs)])


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    """Last days of the months from ``first``'s month to ``last``'s month."""
    out = []
    y, m = first.year, first.month
    while (y, m) <= (last.year, last.month):
        nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
        out.append(nxt - dt.timedelta(days=1))
        y, m = nxt.year, nxt.month
    return out


def monthly_run_index(date: Column, first_end: dt.date) -> Column:
    """1-based index of the monthly run whose month end is the last day of ``date``'s month."""
    end = F.last_day(date)
    months = (F.year(end) - first_end.year) * 12 + (F.month(end) - first_end.month)
    return F.greatest(months + 1, F.lit(1))


def runs_of_rows(df: DataFrame, date_col: str, ends: list[dt.date]) -> DataFrame:
    """Tag each row with the monthly runs that see it (``run``, ``run_end``).

    Run r sees rows dated in [E(r-1), E(r)] (run 1: everything up to E(1)), so a
    row dated on a month end belongs to that run and the next one.
    """
    n = len(ends)
    idx = monthly_run_index(F.col(date_col), ends[0])
    on_end = F.col(date_col) == F.last_day(F.col(date_col))
    runs = F.when(on_end & (idx < n), F.array(idx, idx + 1)).otherwise(F.array(idx))
    ends_arr = F.array(*[F.lit(e) for e in ends])
    return (
        df.filter(F.col(date_col) <= F.lit(ends[-1]))
        .withColumn("run", F.explode(runs))
        .withColumn("run_end", F.element_at(ends_arr, F.col("run")))
    )
