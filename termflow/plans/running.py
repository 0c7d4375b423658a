"""Running counts and maxima over an ordered stream, without one task per group.

A window partitioned only by a group key puts the whole group in one task, and a
global window puts the whole table in one task. Here the ordering column is cut into
buckets of consecutive values (``floor(order / width)``), so a window runs per
(group, bucket). A second pass aggregates each (group, bucket) to one row, a window
over that small table carries the totals of earlier buckets, and a join adds them
back. A hot group with a third of all rows is spread over its buckets.

One window pass gives each row its rank within (group, bucket) and the bucket's size;
the bucket totals and the final join both read those windowed rows, which a job
persists so that the rows are shuffled and sorted once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termflow.plans.cache import JobCache, keep
from termflow.plans.scratch import new_run_dir

# Consecutive order values per bucket. Each bucket holds at most this many rows of a
# group when the order column is unique within the group (seq, log offsets).
DEFAULT_BUCKET_WIDTH = 1 << 20

_BUCKET = "_order_bucket"
_LOCAL = "_local"
_BEFORE = "_before"
_SIZE = "_size"


def order_bucket(order: str, width: int) -> Column:
    """The bucket of an integral ordering column: order div width.

    Integral division keeps every long exact and is monotone, so buckets follow the
    order; each holds at most 2 * width - 1 distinct values.
    """
    if width < 1:
        raise ValueError("bucket width must be at least 1")
    return F.expr(f"coalesce(cast(`{order}` as long) div {int(width)}, 0)")


def running_count(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    out: str,
    width: int = DEFAULT_BUCKET_WIDTH,
    initial: DataFrame | None = None,
    cache: JobCache | None = None,
) -> DataFrame:
    """Add ``out`` = rows of the same group with order value up to this row's (1, 2, ...).

    ``order_col`` must be integral and unique within a group. ``initial`` optionally
    gives a starting count per group (columns ``group_cols`` + ``out``), as carried over
    from earlier input; it is added to every row of the group. With ``cache``, the
    windowed rows are persisted so that both passes read them once.
    """
    keys = list(group_cols) + [_BUCKET]
    part = Window.partitionBy(*keys)
    local = _bucketed(df, keys, order_col, width).select(
        "*",
        F.row_number().over(part.orderBy(order_col)).alias(_LOCAL),
        F.count(F.lit(1)).over(part).alias(_SIZE),
    )
    local = keep(cache, local)
    sizes = local.groupBy(*keys).agg(F.max(_SIZE).alias(_SIZE))
    earlier = Window.partitionBy(*group_cols).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, F.coalesce(F.sum(_SIZE).over(earlier), F.lit(0)).cast("long").alias(_BEFORE))
    if initial is not None:
        start = initial.select(*group_cols, F.col(out).cast("long").alias("_start"))
        offsets = (
            _join_groups(offsets, start, group_cols, "left")
            .withColumn(_BEFORE, F.col(_BEFORE) + F.coalesce(F.col("_start"), F.lit(0)))
            .drop("_start")
        )
    # Most buckets have nothing before them, and without any offset Spark drops the join.
    return (
        _join_groups(local, offsets.where(F.col(_BEFORE) > 0), keys, "left")
        .withColumn(out, (F.col(_LOCAL) + F.coalesce(F.col(_BEFORE), F.lit(0))).cast("long"))
        .drop(_LOCAL, _BEFORE, _BUCKET, _SIZE)
    )


def running_max(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    value_col: str,
    out: str,
    width: int = DEFAULT_BUCKET_WIDTH,
    initial: DataFrame | None = None,
    cache: JobCache | None = None,
    peers: bool = False,
) -> DataFrame:
    """Add ``out`` = greatest ``value_col`` of the group's rows with order up to this row's.

    ``initial`` optionally gives a starting maximum per group (``group_cols`` + ``out``).
    With ``peers``, rows sharing an order value all see the maximum over all of them,
    which makes the result independent of how ties are ordered.
    """
    frame = (
        (lambda w: w.rangeBetween(Window.unboundedPreceding, Window.currentRow))
        if peers
        else (lambda w: w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    keys = list(group_cols) + [_BUCKET]
    part = Window.partitionBy(*keys)
    upto = frame(part.orderBy(order_col))
    local = _bucketed(df, keys, order_col, width).select(
        "*",
        F.max(value_col).over(upto).alias(_LOCAL),
        F.max(value_col).over(part).alias(_SIZE),
    )
    local = keep(cache, local)
    tops = local.groupBy(*keys).agg(F.max(_SIZE).alias(_SIZE))
    earlier = Window.partitionBy(*group_cols).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = tops.select(*keys, F.max(_SIZE).over(earlier).alias(_BEFORE))
    if initial is not None:
        start = initial.select(*group_cols, F.col(out).alias("_start"))
        offsets = (
            _join_groups(offsets, start, group_cols, "left")
            .withColumn(_BEFORE, F.greatest(F.col(_BEFORE), F.col("_start")))
            .drop("_start")
        )
    return (
        _join_groups(local, offsets, keys)
        .withColumn(out, F.greatest(F.col(_LOCAL), F.col(_BEFORE)))
        .drop(_LOCAL, _BEFORE, _BUCKET, _SIZE)
    )


def _bucketed(df: DataFrame, keys: list[str], order_col: str, width: int) -> DataFrame:
    """Rows with their order bucket, hash-partitioned on the keys."""
    return df.withColumn(_BUCKET, order_bucket(order_col, width)).repartition(*keys)


def _join_groups(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys``, where null equals null: rows of the null group count like any others.

    Keys that can't be null are compared plainly, so that rows partitioned by them stay where they are.
    """
    if not keys:
        return left.join(right, how=how) if how == "inner" else left.join(right, F.lit(True), how)
    renamed = right.withColumnsRenamed({k: f"_of_{k}" for k in keys})
    same = None
    for k in keys:
        other = F.col(f"_of_{k}")
        equal = F.col(k).eqNullSafe(other) if left.schema[k].nullable else F.col(k) == other
        same = equal if same is None else same & equal
    return left.join(renamed, same, how).drop(*(f"_of_{k}" for k in keys))


def rank_in_order(df: DataFrame, order_col: str, out: str, n_buckets: int, weight: str | None = None) -> DataFrame:
    """Add ``out`` = 1-based position of each row in ``order_col`` order (any orderable type).

    With ``weight``, ``out`` is the sum of that column up to the row.

    Rows are range-partitioned on the ordering column, so every partition holds a
    contiguous slice; each slice is ranked locally and shifted by the sizes of the
    slices before it. ``order_col`` must be unique.

    The sliced rows are stored first: range bounds come from a sample, so a second evaluation
    could cut the slices elsewhere.
    """
    run = new_run_dir(df.sparkSession, "rank_in_order")
    df.repartitionByRange(max(1, n_buckets), order_col).withColumn(_BUCKET, F.spark_partition_id().cast("long")).write.parquet(run)
    sliced = df.sparkSession.read.parquet(run)
    upto = Window.partitionBy(_BUCKET).orderBy(order_col)
    position = F.sum(weight).over(upto.rowsBetween(Window.unboundedPreceding, 0)) if weight else F.row_number().over(upto)
    local = sliced.withColumn(_LOCAL, position)
    sizes = sliced.groupBy(_BUCKET).agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("_n"))
    earlier = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn(_BEFORE, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).cast("long")).drop("_n")
    return (
        local.join(F.broadcast(offsets), _BUCKET)
        .withColumn(out, (F.col(_LOCAL) + F.col(_BEFORE)).cast("long"))
        .drop(_LOCAL, _BEFORE, _BUCKET)
    )
