"""Row numbers, running sums and consecutive runs without one giant window partition.

A window partitioned by a skewed key (or not partitioned at all) sends every row of that key
to a single task. ``prefix_scan`` splits the order into buckets instead: rows are numbered
inside each bucket by a small window, bucket totals get an exclusive running sum over the
much smaller table of buckets, and those offsets are joined back. The result equals the plain
window for any bucket choice that respects the order.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Default number of consecutive integer ids per bucket.
ID_BUCKET_WIDTH = 1 << 16


def id_bucket(col: str | Column, width: int = ID_BUCKET_WIDTH) -> Column:
    """Order-preserving bucket of an integer column: ``floor(col / width)``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(c / F.lit(width)).cast("long")


#: Fine id buckets grouped per coarse bucket when the bucket table itself is scanned.
COARSE_BUCKET_FAN_IN = 1 << 12


def coarse_id_buckets(fine: list[Column]) -> list[Column]:
    """Coarser buckets over integer id buckets, for the second level of :func:`prefix_scan`."""
    return [id_bucket(fine[0], COARSE_BUCKET_FAN_IN)]


def _null_safe_on(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    return reduce(lambda a, b: a & b, [left[x].eqNullSafe(right[y]) for x, y in pairs])


def prefix_scan(
    df: DataFrame,
    order_by: Sequence[Column],
    buckets: Sequence[Column],
    partition_by: Sequence[str] = (),
    sums: Mapping[str, Column] | None = None,
    position: str | None = "position",
    coarse: Callable[[list[Column]], Sequence[Column]] | None = None,
    _level: int = 0,
) -> DataFrame:
    """Add a 1-based row number and running sums over ``order_by`` within ``partition_by``.

    ``buckets`` are columns whose tuple never decreases along ``order_by`` inside a partition,
    and rows that tie on ``order_by`` share a bucket. A bucket is the unit of local work, so it
    should hold a bounded number of rows (see :func:`id_bucket`).

    The table of buckets is scanned by one window per partition. When a partition can hold
    very many buckets (continuous values, long text keys), ``coarse`` maps the bucket columns
    to coarser, still order-preserving buckets, and the bucket table is scanned the same way
    one level up, so no window ever sees an unbounded number of rows.

    ``sums`` maps output names to value columns. A running sum counts the current row and all
    earlier rows; NULL values add nothing, and the sum stays NULL until a non-NULL value has
    been seen. Partition keys may be NULL; NULL keys form one partition, as in a window.
    """
    sums = dict(sums or {})
    keys = list(partition_by)
    t = f"_p{_level}"  # internal column prefix, distinct per nesting level
    bcols = [f"{t}b{i}" for i in range(len(buckets))]
    vcols = {name: f"{t}v{i}" for i, name in enumerate(sums)}
    staged = df.select(
        "*",
        *[b.alias(n) for b, n in zip(buckets, bcols)],
        *[sums[name].alias(v) for name, v in vcols.items()],
    )

    per_bucket = staged.groupBy(*keys, *bcols).agg(
        F.count(F.lit(1)).alias(f"{t}n"),
        *[F.sum(v).alias(f"{v}_s") for v in vcols.values()],
        *[F.count(v).alias(f"{v}_c") for v in vcols.values()],
    )
    okeys = {k: f"{t}k_{k}" for k in keys + bcols}
    if coarse is None:
        before = Window.partitionBy(*keys).orderBy(*bcols).rowsBetween(Window.unboundedPreceding, -1)
        offsets = per_bucket.select(
            *[F.col(k).alias(okeys[k]) for k in keys + bcols],
            F.coalesce(F.sum(f"{t}n").over(before), F.lit(0)).alias(f"{t}o_n"),
            *[F.sum(f"{v}_s").over(before).alias(f"{v}_os") for v in vcols.values()],
            *[F.coalesce(F.sum(f"{v}_c").over(before), F.lit(0)).alias(f"{v}_oc") for v in vcols.values()],
        )
    else:
        # Running totals over the bucket table, bucketed once more; an exclusive offset is the
        # running total minus the bucket's own total.
        bucket_order = [F.col(b) for b in bcols]
        up = {f"{t}u_n": F.col(f"{t}n")}
        up.update({f"{v}_us": F.col(f"{v}_s") for v in vcols.values()})
        up.update({f"{v}_uc": F.col(f"{v}_c") for v in vcols.values()})
        scanned = prefix_scan(
            per_bucket, bucket_order, list(coarse(bucket_order)), keys, up, position=None, _level=_level + 1
        )
        offsets = scanned.select(
            *[F.col(k).alias(okeys[k]) for k in keys + bcols],
            (F.col(f"{t}u_n") - F.col(f"{t}n")).alias(f"{t}o_n"),
            *[(F.col(f"{v}_us") - F.coalesce(F.col(f"{v}_s"), F.lit(0))).alias(f"{v}_os") for v in vcols.values()],
            *[(F.col(f"{v}_uc") - F.col(f"{v}_c")).alias(f"{v}_oc") for v in vcols.values()],
        )

    local = Window.partitionBy(*keys, *bcols).orderBy(*order_by)
    upto = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    staged = staged.select(
        "*",
        F.row_number().over(local).alias(f"{t}l_n"),
        *[F.sum(v).over(upto).alias(f"{v}_ls") for v in vcols.values()],
        *[F.count(v).over(upto).alias(f"{v}_lc") for v in vcols.values()],
    )
    joined = staged.join(offsets, _null_safe_on(staged, offsets, [(k, okeys[k]) for k in keys + bcols]))

    out = [F.col(c) for c in df.columns]
    if position:
        out.append((F.col(f"{t}o_n") + F.col(f"{t}l_n")).cast("long").alias(position))
    for name, v in vcols.items():
        seen = F.col(f"{v}_oc") + F.col(f"{v}_lc")
        total = F.coalesce(F.col(f"{v}_os"), F.lit(0)) + F.coalesce(F.col(f"{v}_ls"), F.lit(0))
        out.append(F.when(seen > 0, total).alias(name))
    return joined.select(*out)


def consecutive_runs(
    df: DataFrame,
    id_col: str,
    run_col: str = "run_key",
    partition_by: Sequence[str] = (),
    width: int = ID_BUCKET_WIDTH,
) -> DataFrame:
    """Label rows with distinct integer ids so that maximal runs of consecutive ids share a key.

    ``df`` must hold each id once per partition. The key is ``id - row_number`` over the ids
    in order, which is constant along a run and changes at every gap. Row numbers come from a
    two-level :func:`prefix_scan`, so no task sees more than one bucket of ids and the table of
    buckets is itself scanned in ranges.
    """
    ranked = prefix_scan(
        df,
        order_by=[F.col(id_col)],
        buckets=[id_bucket(id_col, width)],
        partition_by=partition_by,
        position="_run_pos",
        coarse=coarse_id_buckets,
    )
    return ranked.withColumn(run_col, F.col(id_col) - F.col("_run_pos")).drop("_run_pos")


def day_runs(df: DataFrame, day_col: str, partition_by: Sequence[str], run_col: str = "run_key") -> DataFrame:
    """Label distinct days so that maximal runs of consecutive calendar days share a key.

    ``df`` holds each day once per partition. The key is ``day - row_number``; a partition has
    at most one row per calendar day, so the window is bounded by the calendar, not the data.
    """
    w = Window.partitionBy(*partition_by).orderBy(day_col)
    return df.withColumn(run_col, F.date_sub(F.col(day_col), F.row_number().over(w).cast("int")))
