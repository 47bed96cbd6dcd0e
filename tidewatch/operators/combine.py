"""The per-site fact table: photos on an interpolated sensor timeline.

Plan (per site):

1. Observations are hash-partitioned by (site, ts) once. Within that
   partitioning, repeated photos are dropped and each observation gets its
   position within its timestamp - no further shuffle of the wide rows.
2. Readings are averaged per (site, ts), skipping NULLs (partial aggregation
   before the shuffle removes exact repeats early).
3. The timeline is the full outer join of the two per-(site, ts) tables,
   co-partitioned, so it costs no extra exchange.
4. Interpolation and row numbering run over stretches of the narrow timeline
   (four weeks of a site, never a whole site). One row per stretch holds its size and
   outermost valid values, from which each stretch learns what lies around it.
5. The timeline joins back to the observations on (site, ts); a timestamp
   with observations gives one row per observation, any other one
   sensor-only row.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.timefmt import epoch_seconds
from tidewatch.sources.camera import EMPTY_PHOTO_NOTE
from tidewatch.session import ship_package
from tidewatch.sources.sensors import MEASURE_NAMES

FACT_COLUMNS = ("site_code", "seq", "ts", "obs_id", "slot", "species", "count",
                "notes") + MEASURE_NAMES + (
    "has_camera_data", "animal_detected", "is_animal_detection")

# Depth of the fact row before, which tells the tidal change without sorting the rows again.
DEPTH_BEFORE = "depth_before"

# A gap in a measure is filled only within this many timeline rows of a
# valid reading (the default window of 0.25 hours at one row per minute).
DEFAULT_LIMIT_ROWS = 15
# Width of the stretches in which a site's timeline is filled. It holds at most
# one row per second, so four weeks bound a stretch at 2.4 million narrow rows.
# Each stretch costs a call of the worker, so shorter ones take longer in all.
DEFAULT_CHUNK_SECONDS = 28 * 86_400


def ranked_observations(obs: DataFrame, copies: bool = True) -> DataFrame:
    """Observations partitioned by (site, ts), copies dropped, positioned.

    Adds ``pos_in_ts``: 1-based position of the row among the rows of its
    (site, ts), ordered by (obs_id, slot). Without ``copies`` in ``obs``, none are looked for.
    """
    within = Window.partitionBy("site_code", "ts").orderBy("obs_id", "slot")
    if not copies:
        return obs.select("*", F.row_number().over(within).alias("pos_in_ts"))
    return (obs.repartition("site_code", "ts")
            .select("*", F.dense_rank().over(within).cast("int").alias("pos_in_ts"),
                    (F.row_number().over(within) > F.rank().over(within)).alias("_copy"))
            .filter("not _copy").drop("_copy"))


def averaged_readings(readings: DataFrame, measures=MEASURE_NAMES) -> DataFrame:
    """Mean of each measure per (site, ts), NULLs skipped."""
    return readings.groupBy("site_code", "ts").agg(
        *[F.avg(m).alias(m) for m in measures])


def _anchors(m: str) -> str:
    return f"first_{m} struct<place: double, t: double, y: double>, last_{m} struct<place: double, t: double, y: double>"


def _in_order(rows: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Rows of a stretch in time order, their times in seconds and the number of fact rows of each."""
    t = rows["ts"].cast(pa.int64()).to_numpy()
    order = np.argsort(t)
    return rows.take(order), t[order] / 1e6, np.maximum(rows["n_obs"].to_numpy()[order], 1)


def _stretch_ends(measures: tuple[str, ...]) -> Callable[[pa.Table], pa.Table]:
    """Size of a stretch of timeline, with the first and last valid value of each measure."""
    anchor = pa.struct([("place", pa.float64()), ("t", pa.float64()), ("y", pa.float64())])

    def ends(rows: pa.Table) -> pa.Table:
        rows, t, facts = _in_order(rows)
        out = {"site_code": rows["site_code"][:1], "_chunk": rows["_chunk"][:1],
               "rows": pa.array([len(t)], pa.int64()), "facts": pa.array([int(facts.sum())], pa.int64()),
               "last_t": pa.array(t[-1:])}
        for m in measures:
            valid = np.flatnonzero(rows[m].is_valid().to_numpy())
            for end, i in (("first", valid[:1]), ("last", valid[-1:])):
                found = {"place": float(i[0] + 1), "t": t[i[0]], "y": rows[m][int(i[0])].as_py()} if len(i) else None
                out[f"{end}_{m}"] = pa.array([found], anchor)
        return pa.table(out)

    return ends


def _filled_stretch(measures: tuple[str, ...], limit_rows: int,
                    limit_minutes: float | None) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Number the rows of a stretch and fill its gaps, given what lies before and after it.

    A gap is filled within ``limit_rows`` timeline rows of the earlier or the later
    valid value, or within ``limit_minutes`` if that is given, whatever the number of
    rows between; with both values it is linear in time between them, with one it is that value.
    """
    def fill(rows: pa.Table, around: pa.Table) -> pa.Table:
        rows, t, facts = _in_order(rows)
        known = around.to_pylist()[0]
        place = known["rows_before"] + np.arange(1, len(t) + 1)
        out = {"site_code": rows["site_code"], "ts": rows["ts"], "n_obs": rows["n_obs"], "place": place,
               "fact_start": known["facts_before"] + np.cumsum(facts) - facts + 1}
        # The last row of the stretch before is filled like a gap, to give the depth before the first row.
        first = known["t_before"] is None
        t = np.concatenate(([np.nan if first else known["t_before"]], t))
        place = np.concatenate(([known["rows_before"]], place))
        at, limit = (place, limit_rows) if limit_minutes is None else (t, limit_minutes * 60)
        for m in measures:
            y = np.concatenate(([np.nan], rows[m].to_numpy()))
            valid = np.concatenate(([False], rows[m].is_valid().to_numpy()))
            # Valid values in order, between the nearest ones of other stretches; NaN times where there are none.
            outer = [known[f"{side}_{m}"] or {"place": np.nan, "t": np.nan, "y": np.nan} for side in ("last", "first")]
            times, values, places = (np.concatenate(([outer[0][k]], inner[valid], [outer[1][k]]))
                                     for k, inner in (("t", t), ("y", y), ("place", place)))
            gap = np.flatnonzero(~valid)
            p = np.cumsum(valid)[gap]
            n = p + 1
            marks = places if limit_minutes is None else times
            near = (at[gap] - marks[p] <= limit) | (marks[n] - at[gap] <= limit)
            linear = (values[n] - values[p]) / (times[n] - times[p]) * (t[gap] - times[p]) + values[p]
            y[gap] = np.where(np.isnan(times[n]) | (times[p] == t[gap]), values[p], np.where(np.isnan(times[p]), values[n], linear))
            valid[gap] = near
            valid[0] &= not first
            out[m] = pa.array(y[1:], mask=~valid[1:])
            if m == "depth":
                before = pa.array(y[:-1], mask=~valid[:-1])
        out[DEPTH_BEFORE] = before
        return pa.table(out)

    return fill


def _surroundings(ends: DataFrame, measures: tuple[str, ...]) -> DataFrame:
    """Per stretch: rows before it in its site, and the nearest valid values before and after it."""
    earlier = Window.partitionBy("site_code").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("site_code").orderBy(F.desc("_chunk")).rowsBetween(Window.unboundedPreceding, -1)
    placed = ends.select("*", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("rows", "facts")])

    def in_site(anchor: str) -> Column:
        return F.when(F.col(anchor).isNotNull(), F.col(anchor).withField("place", F.col(anchor)["place"] + F.col("rows_before")))

    placed = placed.select("site_code", "_chunk", "rows_before", "facts_before", F.last("last_t").over(earlier).alias("t_before"),
                           *[in_site(f"{end}_{m}").alias(f"{end}_{m}") for m in measures for end in ("first", "last")])
    return placed.select("site_code", "_chunk", "rows_before", "facts_before", "t_before",
                         *[F.last(f"last_{m}", ignorenulls=True).over(earlier).alias(f"last_{m}") for m in measures],
                         *[F.last(f"first_{m}", ignorenulls=True).over(later).alias(f"first_{m}") for m in measures])


def _stretch_of(ts: str, seconds: int) -> Column:
    """Number of the stretch of ``seconds`` that a time lies in; whole days need no slower arithmetic on times."""
    days, rest = divmod(seconds, 86_400)
    place = epoch_seconds(ts) / seconds if rest else F.unix_date(F.to_date(ts)) / days
    return F.floor(place).cast("long")


def timeline(obs: DataFrame, readings: DataFrame,
             limit_rows: int = DEFAULT_LIMIT_ROWS,
             chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
             measures=MEASURE_NAMES, limit_minutes: float | None = None) -> DataFrame:
    """One row per distinct (site, ts) with interpolated measures.

    ``obs`` holds each observation once.
    Columns: site_code, ts, n_obs, place (number of the row in its site),
    fact_start (seq of the first fact row at this ts), the measures (``depth`` among
    them), depth_before (depth of the row before).
    """
    ship_package(readings.sparkSession)
    obs_ts = obs.groupBy("site_code", "ts").agg(F.count(F.lit(1)).alias("n_obs"))
    tl = (obs_ts.join(averaged_readings(readings, measures), ["site_code", "ts"], "full")
          .select("site_code", _stretch_of("ts", chunk_seconds).alias("_chunk"), "ts",
                  F.coalesce("n_obs", F.lit(0)).cast("long").alias("n_obs"), *measures)
          .repartition("site_code", "_chunk"))
    ends = tl.groupBy("site_code", "_chunk").applyInArrow(
        _stretch_ends(measures), ", ".join(["site_code string, _chunk long, rows long, facts long, last_t double", *map(_anchors, measures)]))
    return tl.groupBy("site_code", "_chunk").cogroup(
        _surroundings(ends, measures).groupBy("site_code", "_chunk")).applyInArrow(
        _filled_stretch(measures, limit_rows, limit_minutes),
        ", ".join(["site_code string, ts timestamp_ntz, n_obs long, place long, fact_start long",
                   *[f"{m} double" for m in (*measures, DEPTH_BEFORE)]]))


def flag_rows(df: DataFrame) -> DataFrame:
    """Camera, animal and detection flags of fact rows (never NULL)."""
    cam = F.col("obs_id").isNotNull()
    animal = cam & F.col("species").isNotNull()
    detection = animal & ~F.col("notes").eqNullSafe(F.lit(EMPTY_PHOTO_NOTE))
    return (df.withColumn("has_camera_data", cam)
            .withColumn("animal_detected", animal)
            .withColumn("is_animal_detection", detection))


def build_fact(obs: DataFrame, readings: DataFrame,
               limit_rows: int = DEFAULT_LIMIT_ROWS,
               chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
               limit_minutes: float | None = None, depth_before: bool = False,
               copies: bool = True) -> DataFrame:
    """Fact table: ``obs`` (observations, copies allowed) on ``readings``.

    ``seq`` numbers rows per site from 1 by (ts, obs_id, slot). With
    ``limit_minutes``, measures are filled only that near to a reading in time;
    otherwise within ``limit_rows`` rows of one, however long an outage lasted.
    ``depth_before`` adds a column of that name with the previous row's depth, for ``enrich``.
    ``copies=False`` is for observations of which ingest has dropped the copies already:
    their times are then counted without sorting them.
    """
    obs = obs.select("site_code", "ts", "obs_id", "slot", "species", "count", "notes")
    ranked = ranked_observations(obs, copies)
    tl = timeline(ranked if copies else obs, readings, limit_rows, chunk_seconds, limit_minutes=limit_minutes)
    joined = tl.join(ranked, ["site_code", "ts"], "left")
    seq = (F.col("fact_start") + F.coalesce(F.col("pos_in_ts"), F.lit(1)) - 1)
    fact = joined.withColumn("seq", seq.cast("long"))
    if not depth_before:
        return flag_rows(fact).select(*FACT_COLUMNS)
    previous = F.when(F.col("pos_in_ts") > 1, F.col("depth")).otherwise(F.col(DEPTH_BEFORE))
    return flag_rows(fact).select(*FACT_COLUMNS, previous.alias(DEPTH_BEFORE))
