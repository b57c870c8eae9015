"""Generated keys ("spines") that make absent combinations appear as rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Members generated per block when expanding ``1..n``.
SPINE_BLOCK = 1 << 14


def integer_spine(
    df: DataFrame, keys: Sequence[str], n_col: str, out: str = "member", block: int = SPINE_BLOCK
) -> DataFrame:
    """One row ``(keys..., member)`` for every member of ``1..n`` per input row.

    Rows with ``n`` below 1 or NULL expand to nothing. Large ``n`` is expanded in two steps,
    blocks first and members of each block second, so no single array holds all of ``1..n``.
    """
    n = F.col(n_col).cast("long")
    valid = df.where(n >= 1)
    blocks = valid.select(
        *keys,
        n.alias("_n"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / F.lit(block)).cast("long"))).alias("_blk"),
    )
    lo = F.col("_blk") * block + 1
    hi = F.least(F.col("_blk") * block + block, F.col("_n"))
    return blocks.select(*keys, F.explode(F.sequence(lo, hi)).alias(out))


def literal_column(values: Sequence, name: str) -> Column:
    """An exploded literal list, to attach a small fixed set of labels to every row."""
    return F.explode(F.array(*[F.lit(v) for v in values])).alias(name)
