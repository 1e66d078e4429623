"""Skew-safe left joins of a large fact table to a table unique on the join keys.

Play logs are heavily skewed: one (artist, track) pair or one person can hold
a large share of all rows.  A plain shuffle join sends every row of such a key
to one task.  ``salted_left_join`` splits hot keys instead:

1. Hot keys are those holding at least ``hot_share`` of the left rows.  There
   are at most ``1 / hot_share`` of them, so the list has a proven size bound
   and is broadcast.
2. A hot key gets ``ceil(rows / split_rows)`` salts.  Left rows of a hot key
   take a salt from a hash of their own columns; the right row of a hot key is
   repeated once per salt.  Cold keys use salt 0.
3. The join runs on (keys, salt), so a hot key's rows spread over many tasks.

Keys compare null-safely: a null key value matches a null key value.  Keys
below the hot threshold that are still large are left to adaptive query
execution's skew-join splitting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key is hot when it holds at least this share of the rows: at most 10,000 hot keys.
HOT_SHARE = 1e-4
# Rows of one hot key handled by one join task.
SPLIT_ROWS = 2_000_000


def hot_keys(
    key_counts: DataFrame,
    keys: Sequence[str],
    count_col: str,
    hot_share: float = HOT_SHARE,
    split_rows: int = SPLIT_ROWS,
) -> DataFrame:
    """Keys worth splitting, with their number of salts; at most 1 / hot_share rows.

    The total is a scalar subquery, so nothing is collected to the driver.
    """
    total = key_counts.agg(F.sum(count_col)).scalar()
    splits = F.ceil(F.col(count_col) / F.lit(split_rows)).cast("int")
    return (
        key_counts.filter(F.col(count_col) >= total * F.lit(hot_share))
        .select(*keys, splits.alias("_splits"))
        .filter(F.col("_splits") > 1)
    )


def _null_safe_on(keys: Sequence[str], prefix: str) -> Column:
    """Null-safe equality of each key with its prefixed copy on the other side.

    Columns are referenced by name: the copies carry unique names, which keeps
    the condition unambiguous when both sides derive from one plan.
    """
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"{prefix}{k}"))
        cond = c if cond is None else cond & c
    return cond


def _renamed(df: DataFrame, keys: Sequence[str], prefix: str) -> DataFrame:
    return df.select(
        *[F.col(c).alias(f"{prefix}{c}") if c in keys else F.col(c) for c in df.columns]
    )


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    key_counts: DataFrame,
    count_col: str,
    spread: Sequence[str],
    hot_share: float = HOT_SHARE,
    split_rows: int = SPLIT_ROWS,
) -> DataFrame:
    """``left`` LEFT JOIN ``right`` on null-safe equality of ``keys``.

    ``right`` must be unique on ``keys``, so every left row appears exactly
    once.  ``key_counts`` gives the number of left rows per key (``count_col``)
    and ``spread`` names left columns whose hash picks a hot row's salt.  The
    output has the left columns, then right's non-key columns.
    """
    hot = F.broadcast(hot_keys(key_counts, keys, count_col, hot_share, split_rows))
    lp, hp = "_r_", "_h_"
    hot_l = _renamed(hot, keys, hp)
    salt_left = F.when(F.col("_splits").isNull(), F.lit(0)).otherwise(
        F.pmod(F.xxhash64(*[F.col(c) for c in spread]), F.col("_splits")).cast("int")
    )
    left_salted = (
        left.join(hot_l, _null_safe_on(keys, hp), "left")
        .withColumn("_salt", salt_left)
        .drop(*[f"{hp}{k}" for k in keys], "_splits")
    )
    hot_r = _renamed(hot, keys, hp)
    right_salted = (
        right.join(hot_r, _null_safe_on(keys, hp), "left")
        .withColumn(
            "_r_salt",
            F.explode(
                F.when(F.col("_splits").isNull(), F.array(F.lit(0))).otherwise(
                    F.sequence(F.lit(0), F.col("_splits") - 1)
                )
            ),
        )
        .drop(*[f"{hp}{k}" for k in keys], "_splits")
    )
    right_keyed = _renamed(right_salted, keys, lp)
    cond = _null_safe_on(keys, lp) & (F.col("_salt") == F.col("_r_salt"))
    right_cols = [c for c in right.columns if c not in keys]
    return left_salted.join(right_keyed, cond, "left").select(
        *[F.col(c) for c in left.columns], *[F.col(c) for c in right_cols]
    )


def spread_key(key: Column, *spread: Column) -> Column:
    """Join key that sends non-matching rows to many partitions.

    Rows whose ``key`` is null can never match in an equi-join, but a shuffle
    still hashes them all to one partition.  They get a distinct key instead,
    one that no real id can equal (it starts with a NUL character).
    """
    return F.coalesce(
        key, F.concat(F.lit("\u0000"), F.xxhash64(*spread).cast("string"))
    )
