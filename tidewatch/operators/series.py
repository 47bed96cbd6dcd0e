"""Ordered-series operators that never put a whole series in one task.

A per-site series (timeline rows in time order, fact rows in ``seq`` order)
can hold a large share of all rows, so no window here is partitioned by the
site alone. Rows are windowed within (keys, chunk), where the chunk is a
caller-supplied, order-preserving bucket (a day of time, a block of row
numbers). A summary with one row per chunk, windowed per key, supplies what
crosses chunk boundaries: row offsets and the nearest valid anchors of
earlier and later chunks, however many chunks lie between. The summary is
joined back on (keys, chunk), which matches the partitioning of the rows,
so only the small summary side moves.

Two building blocks:

* :func:`ordered_scan` - global position, exclusive prefix sums and the
  nearest non-NULL value at or before / at or after each row.
* :func:`with_halo` - copies the rows within ``before``/``after`` positions
  of a chunk edge into the neighbouring chunk, so that fixed-width row
  windows (lag, centred means) computed within (keys, chunk) are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LPOS = "_lpos"


def _unb_to_prev(w):
    return w.rowsBetween(Window.unboundedPreceding, -1)


def _unb_to_cur(w):
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def ordered_scan(df: DataFrame, keys: list[str], chunk: str, order: list,
                 sums: dict[str, Column] | None = None,
                 carries: dict[str, Column] | None = None,
                 position: str = "pos") -> DataFrame:
    """Global position, prefix sums and nearest anchors along a keyed series.

    ``chunk`` names a column that is non-decreasing in ``order`` within each
    key; ``order`` must make rows unique within a chunk.

    Adds ``position`` (1-based position in the whole key's series); for each
    ``sums`` entry ``<name>_before``, the sum of the expression over all
    earlier rows of the key; for each ``carries`` entry (NULL where a row is
    not an anchor) ``prev_<name>`` and ``next_<name>``: the nearest non-NULL
    value at or before and at or after the row, as
    ``struct(pos, v)`` where ``pos`` is the anchor's global position.
    """
    sums = dict(sums or {})
    carries = dict(carries or {})
    part = keys + [chunk]
    w = Window.partitionBy(*part).orderBy(*order)
    w_desc = Window.partitionBy(*part).orderBy(
        *[(o.desc() if isinstance(o, Column) else F.col(o).desc()) for o in order])

    local = df.withColumn(_LPOS, F.row_number().over(w))
    for name, expr in sums.items():
        local = local.withColumn(f"_x_{name}", expr)
    for name, expr in carries.items():
        local = local.withColumn(f"_c_{name}", F.when(
            expr.isNotNull(), F.struct(F.col(_LPOS).alias("pos"), expr.alias("v"))))
    sel = [F.col(c) for c in local.columns]
    for name in sums:
        sel.append(F.coalesce(F.sum(f"_x_{name}").over(_unb_to_prev(w)),
                              F.lit(0)).alias(f"_lb_{name}"))
    for name in carries:
        sel.append(F.last(f"_c_{name}", ignorenulls=True)
                   .over(_unb_to_cur(w)).alias(f"_lp_{name}"))
    local = local.select(*sel)
    if carries:
        local = local.select("*", *[
            F.last(f"_c_{name}", ignorenulls=True).over(_unb_to_cur(w_desc))
            .alias(f"_ln_{name}") for name in carries])

    # One row per (keys, chunk): sizes, totals and first/last anchors.
    aggs = [F.count(F.lit(1)).alias("_n")]
    for name in sums:
        aggs.append(F.sum(f"_x_{name}").alias(f"_t_{name}"))
    for name in carries:
        aggs.append(F.min(f"_c_{name}").alias(f"_f_{name}"))
        aggs.append(F.max(f"_c_{name}").alias(f"_l_{name}"))
    summary = local.groupBy(*part).agg(*aggs)

    ws = Window.partitionBy(*keys).orderBy(chunk)
    ws_desc = Window.partitionBy(*keys).orderBy(F.col(chunk).desc())
    sel = [F.col(c) for c in part]
    sel.append(F.coalesce(F.sum("_n").over(_unb_to_prev(ws)), F.lit(0)).alias("_off"))
    for name in sums:
        sel.append(F.coalesce(F.sum(f"_t_{name}").over(_unb_to_prev(ws)),
                              F.lit(0)).alias(f"_o_{name}"))
    sel += [F.col(f"_f_{n}") for n in carries] + [F.col(f"_l_{n}") for n in carries]
    summary = summary.select(*sel)

    def globalise(c, off="_off"):
        return F.when(c.isNotNull(), F.struct(
            (c["pos"] + F.col(off)).alias("pos"), c["v"].alias("v")))

    if carries:
        summary = summary.select(*part, "_off", *[f"_o_{n}" for n in sums], *[
            globalise(F.col(f"_l_{n}")).alias(f"_gl_{n}") for n in carries], *[
            globalise(F.col(f"_f_{n}")).alias(f"_gf_{n}") for n in carries])
        summary = summary.select(
            *part, "_off", *[f"_o_{n}" for n in sums],
            *[F.last(f"_gl_{n}", ignorenulls=True).over(_unb_to_prev(ws))
              .alias(f"_sp_{n}") for n in carries],
            *[F.last(f"_gf_{n}", ignorenulls=True).over(_unb_to_prev(ws_desc))
              .alias(f"_sn_{n}") for n in carries])

    out = local.join(summary, part, "left")
    final = [F.col(c) for c in df.columns]
    final.append((F.col(_LPOS) + F.col("_off")).cast("long").alias(position))
    for name in sums:
        final.append((F.col(f"_lb_{name}") + F.col(f"_o_{name}")).alias(f"{name}_before"))
    for name in carries:
        final.append(F.coalesce(globalise(F.col(f"_lp_{name}")),
                                F.col(f"_sp_{name}")).alias(f"prev_{name}"))
        final.append(F.coalesce(globalise(F.col(f"_ln_{name}")),
                                F.col(f"_sn_{name}")).alias(f"next_{name}"))
    return out.select(*final)


def block_of(seq: str, rows_per_block: int) -> Column:
    """Chunk id of a 1-based row number: blocks of ``rows_per_block`` rows."""
    return F.floor((F.col(seq) - 1) / F.lit(rows_per_block)).cast("long")


def with_halo(df: DataFrame, seq: str, rows_per_block: int, before: int,
              after: int, chunk: str = "_block", core: str = "_core") -> DataFrame:
    """Rows plus copies of edge rows in the neighbouring blocks.

    ``seq`` is a contiguous 1-based row number within each key. Each row is
    in block ``(seq-1) // rows_per_block`` with ``core`` true; the first
    ``after`` rows of a block are copied into the previous block and the last
    ``before`` rows into the next one with ``core`` false. A window frame
    reaching at most ``before`` rows back and ``after`` ahead, partitioned by
    (keys, block) and evaluated on core rows, then equals the frame over the
    whole series. The copies add about (before + after) / rows_per_block.
    """
    if before + after >= rows_per_block:
        raise ValueError("rows_per_block must exceed the halo width")
    b = block_of(seq, rows_per_block)
    offset = (F.col(seq) - 1) % F.lit(rows_per_block)
    core_rows = df.withColumn(chunk, b).withColumn(core, F.lit(True))
    parts = [core_rows]
    if after > 0:
        parts.append(df.filter(offset < after)
                     .withColumn(chunk, b - 1).withColumn(core, F.lit(False)))
    if before > 0:
        parts.append(df.filter(offset >= rows_per_block - before)
                     .withColumn(chunk, b + 1).withColumn(core, F.lit(False)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
