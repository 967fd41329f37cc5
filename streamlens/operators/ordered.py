"""Skew-safe ordered processing per key.

Running aggregates, look-back frames and "previous row" logic need each key's
rows in order.  ``Window.partitionBy(key)`` would put a whole key in one task,
and one sensor or one word may hold a large share of all rows.  Here the rows of
each key are counted first, and a key with more rows than one piece should hold
is cut into pieces of about as many rows each: a sample of its rows, chosen by their
hash, shows where.  All other keys stay whole.
Work then runs per ``(key, bucket)``:

* **Running aggregates** (sum, max, min of any orderable value) are computed
  inside each piece; a prefix over the pieces of the cut keys gives what came
  before, and a join on ``(key, bucket)`` adds it back.  The previous row's value
  is available exactly, because the piece totals are the very values the rows
  carry.
* **Look-back frames** of the last ``n`` rows take the last ``n`` rows of the
  earlier pieces of the same key as extra *halo* rows, so ``lag`` and
  ``rowsBetween(-n, 0)`` see across piece boundaries.

Keys must not be null.  There is one path at every size, and no limit on pieces.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET = "_bucket"
HALO = "_halo"
PIECES = "_pieces"
ROWS_PER_PIECE = 1_000_000
#: Rows that are looked at for each piece.
SAMPLED = 100


def add_order_buckets(df: DataFrame, keys: Sequence[str], order: str | Sequence[str], pieces: int | None = None,
                      rows_per_piece: int | None = None) -> DataFrame:
    """Add ``_pieces``, into how many pieces the row's key is cut, and ``_bucket``, which
    of them holds the row; it never decreases along ``order``.  Keys that stay whole have
    bucket 0, the others start with 1.

    A key is cut only if it has more than ``rows_per_piece`` rows (ROWS_PER_PIECE by
    default); ``pieces`` cuts every key into so many.  Rows with equal ``order`` stay
    together, so give it in full.  Without ``keys`` all rows are one key.
    """
    order = [order] if isinstance(order, str) else list(order)
    most = rows_per_piece or ROWS_PER_PIECE
    own = list(keys) or ["_all"]
    every = df if keys else df.withColumn("_all", F.lit(0))
    n = F.lit(pieces) if pieces else F.ceil(F.count(F.lit(1)) / F.lit(most)).cast("int")
    hot = every.groupBy(*own).agg(n.alias(PIECES)).filter(F.col(PIECES) > 1)
    sampled = F.pmod(F.xxhash64(*order), F.lit(1 if pieces else max(1, most // SAMPLED))) == 0
    seen = every.filter(sampled).select(*own, F.struct(*order).alias("_at")).join(F.broadcast(hot), own)
    seen = seen.groupBy(*own, PIECES).agg(F.sort_array(F.collect_list("_at")).alias("_seen"))
    at = F.transform(F.sequence(F.lit(1), F.col(PIECES) - 1), lambda i: F.get("_seen", F.floor(i * F.size("_seen") / F.col(PIECES)).cast("int")))
    # A cut for every rows_per_piece rows of the input at most: some megabytes for a trillion rows.
    cuts = F.broadcast(seen.select(*own, PIECES, at.alias("_cuts")))
    bucket = F.size(F.filter("_cuts", lambda cut: cut <= F.struct(*order))) + 1
    cut = every.join(cuts, own, "left").withColumns({
        BUCKET: F.when(F.col("_cuts").isNull(), 0).otherwise(bucket), PIECES: F.coalesce(PIECES, F.lit(1))})
    return cut.drop("_cuts", "_all")


def _cut_keys_only(df: DataFrame) -> DataFrame:
    """The rows of keys that are in several pieces.

    The bucket tells, since windows are partitioned by it: Spark can so leave out all
    other rows before the windows that ``df`` already has.
    """
    return df.filter(F.col(BUCKET) > 0) if PIECES in df.columns else df


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``kind`` is ``sum``, ``max`` or ``min``.

    ``value`` is a column expression over the input row; ``inclusive=False``
    gives the value as it stood before the current row (the previous row's).
    """

    name: str
    kind: str
    value: Column
    inclusive: bool = True


_AGG = {"sum": F.sum, "max": F.max, "min": F.min}


def _combine(kind: str, before: Column, inside: Column) -> Column:
    if kind == "sum":
        return (F.when(before.isNull(), inside)
                .when(inside.isNull(), before)
                .otherwise(before + inside))
    if kind == "max":
        return F.greatest(before, inside)
    return F.least(before, inside)


def _needs_exact_totals(df: DataFrame, specs: Sequence[Running]) -> bool:
    """Floating sums depend on addition order; exclusive values must then reuse row values."""
    for s in specs:
        if s.kind == "sum" and not s.inclusive:
            dtype = df.select(s.value.alias("_v")).schema["_v"].dataType
            if isinstance(dtype, (T.DoubleType, T.FloatType)):
                return True
    return False


def running(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
            specs: Sequence[Running], bucket: str = BUCKET) -> DataFrame:
    """Add one column per spec: the running aggregate over the key's rows in order.

    ``df`` must carry ``bucket`` (see :func:`add_order_buckets`); ``order``
    must be unique within a key and be the one the buckets were cut on.
    """
    keys = list(keys)
    part = keys + [bucket]
    w = Window.partitionBy(*part).orderBy(*order)
    w_run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    order_struct = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])

    inside = df
    for s in specs:
        inside = inside.withColumn(f"_in_{s.name}", _AGG[s.kind](s.value).over(w_run))
        if not s.inclusive:
            inside = inside.withColumn(f"_lag_{s.name}", F.lag(f"_in_{s.name}", 1).over(w))
    inside = inside.withColumn("_ord", order_struct)

    if _needs_exact_totals(df, specs):
        # piece totals taken from the rows' own running values, so that a
        # piece's first row sees exactly the value the previous row carried
        totals = _cut_keys_only(inside).groupBy(*part).agg(
            *[F.max_by(f"_in_{s.name}", "_ord").alias(f"_tot_{s.name}") for s in specs])
    else:
        totals = _cut_keys_only(df).groupBy(*part).agg(*[_AGG[s.kind](s.value).alias(f"_tot_{s.name}") for s in specs])
    w_prev = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(bucket) \
        .rowsBetween(Window.unboundedPreceding, -1)
    prefix = totals.select(
        *[F.col(c).alias(f"_pk{i}") for i, c in enumerate(part)],
        *[_AGG[s.kind](f"_tot_{s.name}").over(w_prev).alias(f"_pre_{s.name}") for s in specs])

    cond = F.lit(True)
    for i, c in enumerate(part):
        cond = cond & (F.col(c) == F.col(f"_pk{i}"))
    joined = inside.join(prefix, cond, "left")
    out_cols = [F.col(c) for c in df.columns]
    for s in specs:
        before = F.col(f"_pre_{s.name}")
        cur = F.col(f"_lag_{s.name}") if not s.inclusive else F.col(f"_in_{s.name}")
        out_cols.append(_combine(s.kind, before, cur).alias(s.name))
    return joined.select(*out_cols)


def with_lookback(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  n: int, bucket: str = BUCKET) -> DataFrame:
    """Add up to ``n`` halo rows per ``(key, bucket)``: the key's last ``n`` rows
    before the bucket, marked ``_halo = true``.

    A window ``partitionBy(*keys, bucket).orderBy(*order)`` over the result
    then sees ``n`` rows back across bucket edges; drop halo rows afterwards.
    """
    keys = list(keys)
    part = keys + [bucket]
    base = df.withColumn(HALO, F.lit(False))
    if n <= 0:
        return base
    cols = df.columns
    desc = [F.col(o).desc() for o in order]
    tail = (_cut_keys_only(df).withColumn("_rd", F.row_number().over(Window.partitionBy(*part).orderBy(*desc)))
            .filter(F.col("_rd") <= n))
    w_key = (Window.partitionBy(*keys) if keys else Window.partitionBy()) \
        .orderBy(bucket, *order).rowsBetween(-(n - 1), 0)
    ends = (tail.withColumn("_lst", F.collect_list(F.struct(*cols)).over(w_key))
            .filter(F.col("_rd") == 1)
            .select(*part, "_lst"))
    w_bucket = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(bucket)
    halo = (ends.withColumn("_halo_rows", F.lag("_lst", 1).over(w_bucket))
            .filter(F.col("_halo_rows").isNotNull())
            .select(F.col(bucket).alias("_target"), F.explode("_halo_rows").alias("_h"))
            .select(*[F.col("_h")[c].alias(c) for c in cols if c != bucket],
                    F.col("_target").alias(bucket))
            .withColumn(HALO, F.lit(True)))
    return base.unionByName(halo.select(*base.columns))


def keyed_window(keys: Sequence[str], order: Sequence[str], bucket: str = BUCKET):
    """The window over one ``(key, bucket)`` piece in order."""
    return Window.partitionBy(*keys, bucket).orderBy(*order)
