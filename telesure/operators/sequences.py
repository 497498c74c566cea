"""Order-dependent metrics that survive a hot key.

Several metrics depend on the order of a vehicle's events: runs of
consecutive headlight violations, road segments of equal speed limit, and
the numbering of an owner's vehicles.  The obvious plan -- a window
partitioned by vehicle -- sends all events of a vehicle to one task, and a
single vehicle may hold a third of all rows.

Here the order key is cut into fixed-width blocks (``floor(order / width)``)
and the window runs per ``(group, block)``, so no task holds more than one
block of one group.  Each block is reduced to a few numbers (state of its
first and last element, number of local runs, totals).  A second, small
window over the block table per group then stitches runs that cross a
block boundary and gives each block the count of runs before it.  Runs are
finally renumbered with those prefix counts and merged with a hash
aggregate.  Only the block table (one row per group and block) is ever
ordered per whole group.

Rows that repeat the order key inside a group are copies and count once.
They are first collapsed by a ``distinct`` whose partial aggregation runs
map-side, so even a group of copies holding a third of all rows never
reaches one task whole; callers whose input is already free of copies can
skip that shuffle (``distinct_input=True``).  Any copy left is dropped
inside the window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of an order-key block.  A block of one group is the largest unit a
# single task must sort; 2^20 consecutive ids keep it far below task memory.
DEFAULT_BLOCK_WIDTH = 1 << 20

_UNBOUNDED = Window.unboundedPreceding


class Keep:
    """A predicate on the run state; only runs whose state passes it are kept and numbered."""

    def __init__(self, fn: Callable[[Column], Column]):
        self.fn = fn

    def on(self, name: str) -> Column:
        return F.coalesce(self.fn(F.col(name)), F.lit(False))


# Runs of a boolean flag that is true (for example headlight violations).
KEEP_TRUE = Keep(lambda c: c)


def annotate(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    state: Column,
    keep: Keep | None,
    block_width: int,
    carry: Sequence[str] = (),
    extras: dict[str, Column] | None = None,
    distinct_input: bool = False,
) -> DataFrame:
    """Per-element run bookkeeping inside each (group, block).

    Adds ``_blk`` (block of the order key), ``_state``, ``_seg`` (local run
    number within the block, from 1) and ``_kseg`` (local number of kept
    runs so far), and drops copies of an order key.
    """
    extras = extras or {}
    base = df.select(
        *keys,
        order,
        *[c for c in carry if c != order and c not in keys],
        state.alias("_state"),
        *[e.alias(n) for n, e in extras.items()],
        F.floor(F.col(order) / F.lit(block_width)).cast("long").alias("_blk"),
    )
    if not distinct_input:
        # Copies share the key, so one row per (group, block, key) is a
        # hash aggregate with fixed-width buffers, combined map-side.
        payload = [c for c in base.columns if c not in (*keys, order, "_blk")]
        base = base.groupBy(*keys, "_blk", order).agg(*[F.first(c).alias(c) for c in payload])
    w = Window.partitionBy(*keys, "_blk").orderBy(order)
    prev_order = F.lag(order).over(w)
    step = base.select(
        "*",
        F.coalesce(prev_order == F.col(order), F.lit(False)).alias("_dup"),
        (prev_order.isNull() | ~F.col("_state").eqNullSafe(F.lag("_state").over(w))).alias(
            "_start"
        ),
    )
    running = w.rowsBetween(_UNBOUNDED, Window.currentRow)
    kept = keep.on("_state") if keep is not None else F.lit(True)
    numbered = step.select(
        "*",
        F.sum(F.col("_start").cast("int")).over(running).alias("_seg"),
        F.sum((F.col("_start") & kept).cast("int")).over(running).alias("_kseg"),
    )
    return numbered.where(~F.col("_dup")).drop("_dup", "_start")


def block_table(
    annotated: DataFrame, keys: Sequence[str], keep: Keep | None, sums: Sequence[str] = ()
) -> DataFrame:
    """One row per (group, block) with the stitching information.

    ``_cont``: the block's first run continues the previous block's last run.
    ``_real_segs`` / ``_real_kept``: runs (kept runs) that start in this block.
    ``_segs_before`` / ``_kept_before``: runs (kept runs) starting in earlier blocks.
    """
    blocks = annotated.groupBy(*keys, "_blk").agg(
        F.min_by("_state", "_seg").alias("_first_state"),
        F.max_by("_state", "_seg").alias("_last_state"),
        F.max("_seg").alias("_nseg"),
        F.max("_kseg").alias("_nkept"),
        *[F.sum(c).alias(c) for c in sums],
    )
    wb = Window.partitionBy(*keys).orderBy("_blk")
    before = wb.rowsBetween(_UNBOUNDED, -1)
    has_prev = F.lag(F.lit(1)).over(wb).isNotNull()
    cont = has_prev & F.col("_first_state").eqNullSafe(F.lag("_last_state").over(wb))
    first_kept = keep.on("_first_state") if keep is not None else F.lit(True)
    staged = blocks.select("*", cont.alias("_cont")).select(
        "*",
        (F.col("_nseg") - F.col("_cont").cast("int")).alias("_real_segs"),
        (F.col("_nkept") - (F.col("_cont") & first_kept).cast("int")).alias("_real_kept"),
    )
    return staged.select(
        "*",
        F.coalesce(F.sum("_real_segs").over(before), F.lit(0)).alias("_segs_before"),
        F.coalesce(F.sum("_real_kept").over(before), F.lit(0)).alias("_kept_before"),
    )


def count_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    state: Column,
    keep: Keep | None = KEEP_TRUE,
    *,
    sums: dict[str, Column] | None = None,
    block_width: int = DEFAULT_BLOCK_WIDTH,
    distinct_input: bool = False,
) -> DataFrame:
    """Per group: ``n_runs`` (maximal runs of equal state whose state passes
    ``keep``), ``n_elements`` (distinct order keys) and the total of each
    ``sums`` expression over distinct elements.
    """
    sums = dict(sums or {})
    sums["n_elements"] = F.lit(1).cast("long")
    ann = annotate(df, keys, order, state, keep, block_width, extras=sums, distinct_input=distinct_input)
    blocks = block_table(ann, keys, keep, list(sums))
    return blocks.groupBy(*keys).agg(
        F.sum("_real_kept").cast("long").alias("n_runs"),
        *[F.sum(c).alias(c) for c in sums],
    )


def local_segments(
    annotated: DataFrame,
    keys: Sequence[str],
    order: str,
    *,
    carry: Sequence[str] = (),
    sums: Sequence[str] = (),
) -> DataFrame:
    """One row per run *within a block*: keys, ``_blk``, ``_seg``, ``_kseg``,
    ``_state``, ``first_key``, ``last_key``, first ``carry`` values and ``sums``.

    Segments are all a block contributes to the runs: they can be stored per
    block and stitched later (:func:`stitch_segments`), so a change to one
    block only needs that block's segments recomputed.
    """
    return annotated.groupBy(*keys, "_blk", "_seg").agg(
        F.first("_state").alias("_state"),
        F.max("_kseg").alias("_kseg"),
        F.min(order).alias("first_key"),
        F.max(order).alias("last_key"),
        *[F.min_by(c, order).alias(c) for c in carry],
        *[F.sum(c).alias(c) for c in sums],
    )


def stitch_segments(
    segments: DataFrame,
    keys: Sequence[str],
    keep: Keep | None = KEEP_TRUE,
    *,
    carry: Sequence[str] = (),
    sums: Sequence[str] = (),
) -> DataFrame:
    """Runs from per-block segments: numbers them across blocks and merges
    segments that continue a run from the previous block."""
    blocks = block_table(segments, keys, keep).select(
        *keys, "_blk", "_cont", "_first_state", "_segs_before", "_kept_before"
    )
    listed = segments.where(keep.on("_state")) if keep is not None else segments
    joined = listed.join(blocks, [*keys, "_blk"], "inner")
    if keep is not None:
        cont_first = F.col("_cont") & keep.on("_first_state")
        number = F.col("_kept_before") + F.col("_kseg") - cont_first.cast("int")
    else:
        number = F.col("_segs_before") + F.col("_seg") - F.col("_cont").cast("int")
    runs = joined.select(
        *keys, number.cast("int").alias("run_no"), "_state", "first_key", "last_key", *carry, *sums
    )
    return runs.groupBy(*keys, "run_no").agg(
        F.first("_state").alias("state"),
        F.min("first_key").alias("first_key"),
        F.max("last_key").alias("last_key"),
        *[F.min_by(c, "first_key").alias(c) for c in carry],
        *[F.sum(c).alias(c) for c in sums],
    )


def list_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    state: Column,
    keep: Keep | None = KEEP_TRUE,
    *,
    sums: dict[str, Column] | None = None,
    carry: Sequence[str] = (),
    block_width: int = DEFAULT_BLOCK_WIDTH,
    distinct_input: bool = False,
) -> DataFrame:
    """One row per maximal run of equal ``state`` within each group, taken in
    ``order`` order; with ``keep``, only runs whose state passes it.

    Columns: keys, ``run_no`` (1, 2, ... over the listed runs), ``state``,
    ``first_key``, ``last_key``, ``n_elements``, each ``sums`` total and, for
    each ``carry`` column, its value at the run's first element.
    """
    sums = dict(sums or {})
    sums["n_elements"] = F.lit(1).cast("long")
    carry = [c for c in carry if c != order and c not in keys]
    ann = annotate(
        df, keys, order, state, keep, block_width, carry=carry, extras=sums, distinct_input=distinct_input
    )
    # The segments feed both the block table and the run rows; an exchange
    # here lets both branches share one computation of the window.
    segments = local_segments(ann, keys, order, carry=carry, sums=list(sums)).repartition(*keys, "_blk")
    return stitch_segments(segments, keys, keep, carry=carry, sums=list(sums))


def number_distinct(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    *,
    carry: Sequence[str] = (),
    block_width: int = DEFAULT_BLOCK_WIDTH,
) -> DataFrame:
    """Number the distinct values of ``order`` within each group 1, 2, ... in
    ascending order (a dense row number that tolerates copies and hot groups).

    Columns: keys, ``order``, ``n`` and the ``carry`` columns of the value's first row.
    """
    runs = list_runs(
        df.where(F.col(order).isNotNull()),
        keys,
        order,
        F.col(order),
        keep=None,
        carry=carry,
        block_width=block_width,
    )
    return runs.select(*keys, F.col("first_key").alias(order), F.col("run_no").alias("n"), *carry)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    columns: Sequence[str],
    *,
    block_width: int = DEFAULT_BLOCK_WIDTH,
    distinct_input: bool = False,
) -> DataFrame:
    """Each distinct element with the values of its predecessor in ``order``
    within its group: ``prev_<column>`` for each column, and ``has_prev``.

    Copies of an order key are dropped.  Inside a block the predecessor is
    a plain ``lag``; the first element of a block takes the last element of
    the group's previous non-empty block from the (small) block table.
    """
    cols = [c for c in columns if c not in keys and c != order]
    base = df.select(
        *keys,
        order,
        *cols,
        F.floor(F.col(order) / F.lit(block_width)).cast("long").alias("_blk"),
    )
    if not distinct_input:
        base = base.groupBy(*keys, "_blk", order).agg(*[F.first(c).alias(c) for c in cols])
    w = Window.partitionBy(*keys, "_blk").orderBy(order)
    prev_order = F.lag(order).over(w)
    local = base.select(
        "*",
        prev_order.alias("_prev_order"),
        *[F.lag(c).over(w).alias(f"_lag_{c}") for c in cols],
    ).where(F.col("_prev_order").isNull() | (F.col("_prev_order") != F.col(order)))
    last = F.struct(*[F.col(c) for c in [order, *cols]])
    blocks = base.groupBy(*keys, "_blk").agg(F.max_by(last, order).alias("_last"))
    wb = Window.partitionBy(*keys).orderBy("_blk")
    blocks = blocks.select(*keys, "_blk", F.lag("_last").over(wb).alias("_prev_last"))
    joined = local.join(blocks, [*keys, "_blk"], "left")
    first = F.col("_prev_order").isNull()
    return joined.select(
        *keys,
        order,
        *cols,
        F.when(first, F.col("_prev_last").isNotNull()).otherwise(F.lit(True)).alias("has_prev"),
        *[
            F.when(first, F.col(f"_prev_last.{c}")).otherwise(F.col(f"_lag_{c}")).alias(f"prev_{c}")
            for c in cols
        ],
    )
