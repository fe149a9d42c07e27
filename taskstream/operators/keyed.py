"""Key-wise operators: the latest row per key, and each row's predecessor per key.

Both are written so that a key holding a large share of all rows (a hot task that is
republished all day) never lands whole in one task:

* ``latest_by_key`` is a ``max_by`` aggregate, reduced on the map side before the
  shuffle, so each map task sends at most one row per key;
* ``with_previous`` orders rows within (key, time bucket) and carries the last row of
  each bucket to the next through one small row per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default time bucket for per-key ordering: one hour, in microseconds.
HOUR_US = 3_600_000_000


def latest_by_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str],
                  columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (nulls lowest).

    Ties can only occur between identical copies, which makes the choice immaterial.
    """
    keys = [key] if isinstance(key, str) else list(key)
    columns = [c for c in (columns or df.columns) if c not in keys]
    ordering = F.struct(*[F.col(c) for c in order])
    row = F.struct(*[F.col(c) for c in columns])
    return (
        df.groupBy(*keys)
        .agg(F.max_by(row, ordering).alias("_latest"))
        .select(*keys, *[F.col("_latest").getField(c).alias(c) for c in columns])
    )


def time_bucket(ts: Column, bucket_us: int = HOUR_US) -> Column:
    """Index of the ``bucket_us``-wide time bucket holding an instant."""
    return F.floor(F.unix_micros(ts) / F.lit(bucket_us))


# Bucket for rows that precede every message of their key (imported table rows).
FIRST_BUCKET = -(2**62)

# Rows of one key within one coarse bucket above which that bucket is split finer.
HOT_BUCKET_ROWS = 1_000_000
SECOND_US = 1_000_000


def adaptive_buckets(df: DataFrame, key: str, ts: str, coarse_us: int = HOUR_US, fine_us: int = SECOND_US,
                     max_rows: int = HOT_BUCKET_ROWS) -> DataFrame:
    """Add ``_bucket``: the start (in microseconds) of a time bucket that never decreases with ``ts``.

    Buckets are ``coarse_us`` wide, except where one key has more than ``max_rows`` rows
    in a coarse bucket: those rows get ``fine_us``-wide buckets, so a hot key is split
    further. The hot (key, bucket) pairs number at most rows / ``max_rows``, which
    bounds the table that is broadcast to mark them. Rows with a null ``ts`` get
    ``FIRST_BUCKET``.
    """
    micros = F.unix_micros(F.col(ts))
    coarse = F.floor(micros / F.lit(coarse_us)) * F.lit(coarse_us)
    with_coarse = df.withColumn("_coarse", coarse)
    hot = (
        with_coarse.where(F.col(ts).isNotNull())
        .groupBy(key, "_coarse")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > max_rows)
        .select(F.struct(F.col(key)).alias("_hot_key"), "_coarse", F.lit(True).alias("_hot"))
    )
    marked = with_coarse.withColumn("_hot_key", F.struct(F.col(key))).join(
        F.broadcast(hot), ["_hot_key", "_coarse"], "left"
    )
    fine = F.floor(micros / F.lit(fine_us)) * F.lit(fine_us)
    bucket = (
        F.when(F.col(ts).isNull(), F.lit(FIRST_BUCKET))
        .when(F.col("_hot"), fine)
        .otherwise(F.col("_coarse"))
        .cast("long")
    )
    return marked.withColumn("_bucket", bucket).drop("_coarse", "_hot_key", "_hot")


def with_previous(df: DataFrame, key: str, order: Sequence[str], value: str,
                  bucket: str = "_bucket", counted: str | None = None) -> DataFrame:
    """Add each row's predecessor within its key: ``_prev``, ``_has_prev`` and ``_index``.

    Rows are ordered by ``order`` within each key; ``bucket`` is a column that never
    decreases along that order (a time bucket), so rows are sorted only within
    (key, bucket) and the last row of each bucket is carried to the next through one
    small row per bucket. Copies (rows equal in ``order``) are dropped first.
    ``_index`` numbers the rows of a key from 1, counting only rows where the boolean
    column ``counted`` is true (all rows when it is None). The key is wrapped in a
    struct, whose equality holds for nulls too, so the window and the join back share
    one partitioning.
    """
    ordering = [F.col(c) for c in order]
    order_struct = F.struct(*ordering)
    keyed = df.withColumn("_key", F.struct(F.col(key)))
    within = Window.partitionBy("_key", bucket).orderBy(*ordering)
    whole = within.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    is_counted = F.col(counted) if counted else F.lit(True)
    unique = (
        keyed.withColumn("_copy", F.coalesce(F.lag(order_struct).over(within) == order_struct, F.lit(False)))
        .where(~F.col("_copy"))
        .drop("_copy")
    )
    ranked = unique.select(
        "*",
        F.lag(value).over(within).alias("_lag"),
        F.row_number().over(within).alias("_rn"),
        F.sum(is_counted.cast("long")).over(within.rowsBetween(Window.unboundedPreceding, 0)).alias("_seen"),
        F.last(value).over(whole).alias("_bucket_last"),
        F.sum(is_counted.cast("long")).over(whole).alias("_bucket_n"),
    )
    across = Window.partitionBy("_key").orderBy(bucket)
    carried = ranked.where(F.col("_rn") == 1).select(
        "_key",
        bucket,
        F.lag("_bucket_last").over(across).alias("_carry"),
        F.lag(bucket).over(across).isNotNull().alias("_carry_exists"),
        F.coalesce(
            F.sum("_bucket_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_before"),
    )
    joined = ranked.join(carried, ["_key", bucket], "left")
    first = F.col("_rn") == 1
    return joined.select(
        *df.columns,
        F.when(first, F.col("_carry")).otherwise(F.col("_lag")).alias("_prev"),
        (~first | F.col("_carry_exists")).alias("_has_prev"),
        (F.col("_before") + F.col("_seen")).alias("_index"),
    )


def changed_fields(current: Column, previous: Column, fields: Sequence[str]) -> Column:
    """Names of ``fields`` whose values differ null-safely between two record structs, in order."""
    flags = [
        F.when(~current.getField(f).eqNullSafe(previous.getField(f)), F.lit(f))
        for f in fields
    ]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def records_differ(current: Column, previous: Column, fields: Sequence[str]) -> Column:
    """True when any of ``fields`` differs null-safely between two record structs."""
    differs = F.lit(False)
    for f in fields:
        differs = differs | ~current.getField(f).eqNullSafe(previous.getField(f))
    return differs
