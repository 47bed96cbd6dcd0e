"""Camera photo sheets to typed observation rows.

A sheet has one row per photo and repeating species slots: ``species_<i>``
with its count (``species_<i>_count`` or ``species_count_<i>``) and notes
(``notes_<i>``). Ingest turns it into one row per filled slot, or one row per
empty photo, in a single scan: the slots become an array of structs that is
filtered and exploded, so no shuffle is needed apart from the optional
de-duplication of repeated photos.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tidewatch.functions.text import (is_blank, null_if_missing, strip_ws,
                                      title_case, to_number)
from tidewatch.functions.timefmt import parse_event_time
from tidewatch.operators.dims import bounded_broadcast
from tidewatch.sources.raw import require_columns

EMPTY_PHOTO_NOTE = "No animals detected"
UNKNOWN_SPECIES = "Unknown"
SONDE_COLUMNS = ("water_temp_c", "ph", "salinity_psu")

OBSERVATION_COLUMNS = ("obs_id", "slot", "site_code", "camera", "ts", "species",
                       "count", "notes", "water_temp_c", "ph", "salinity_psu")


@dataclass(frozen=True)
class Slot:
    index: int
    species: str
    count: str | None
    notes: str | None


def find_slots(columns) -> list[Slot]:
    """Every ``species_<i>`` column with its count and notes columns.

    ``species_<i>_count`` is preferred over ``species_count_<i>``. Slots are
    returned in index order; gaps in the numbering are kept, not truncated.
    """
    cols = set(columns)
    slots = []
    for c in columns:
        m = re.fullmatch(r"species_(\d+)", c)
        if not m:
            continue
        i = int(m.group(1))
        count = next((n for n in (f"species_{i}_count", f"species_count_{i}")
                      if n in cols), None)
        notes = f"notes_{i}" if f"notes_{i}" in cols else None
        slots.append(Slot(i, c, count, notes))
    return sorted(slots, key=lambda s: s.index)


def photo_time(photos: DataFrame) -> Column:
    cols = set(photos.columns)
    return parse_event_time(
        "date_time" if "date_time" in cols else None,
        "date" if "date" in cols else None,
        "time" if "time" in cols else None)


def _slot_struct(slot: Slot) -> Column:
    count = to_number(slot.count) if slot.count else F.lit(None).cast("double")
    notes = null_if_missing(slot.notes) if slot.notes else F.lit("")
    return F.struct(
        F.lit(slot.index).alias("slot"),
        null_if_missing(slot.species).alias("raw"),
        F.coalesce(count, F.lit(0.0)).alias("count"),
        notes.cast("string").alias("notes"),
    )


def parsed_photos(photos: DataFrame, dedupe: bool = True) -> DataFrame:
    """One typed row per photo: identity, time, sonde readings, slot array.

    ``dedupe`` keeps one row per ``obs_id`` (repeated uploads are exact
    copies). Callers that shuffle by photo time anyway can skip it here and
    drop the copies inside that shuffle instead.
    """
    require_columns(photos, ("date_time", ("date", "time")), what="camera sheet")
    require_columns(photos, "species_1", what="camera sheet")
    slots = find_slots(photos.columns)
    sonde = [(to_number(c) if c in photos.columns else F.lit(None).cast("double")).alias(c)
             for c in SONDE_COLUMNS]
    camera = (null_if_missing("camera") if "camera" in photos.columns
              else F.lit(None).cast("string"))
    if dedupe:  # before parsing, which then runs in as many tasks as the shuffle has
        alike = Window.partitionBy("obs_id").orderBy("obs_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        photos = photos.withColumn("_copy", F.count(F.lit(1)).over(alike)).filter("_copy = 1").drop("_copy")
    return photos.select(
        F.col("obs_id").cast("bigint").alias("obs_id"),
        F.col("site_code"),
        camera.alias("camera"),
        photo_time(photos).alias("ts"),
        *sonde,
        F.array(*[_slot_struct(s) for s in slots]).alias("slots"),
    )


def species_rows(df: DataFrame) -> DataFrame:
    """Explode the slot array into observation rows (narrow, no shuffle)."""
    others = [c for c in df.columns if c != "slots"]
    first = F.col("slots")[0]
    rows = (df.select("*", is_blank(first["raw"]).alias("empty_photo"), first["slot"].alias("_first"))
            .select(*others, "empty_photo", "_first", F.inline("slots")))
    kept = F.when(F.col("empty_photo"), F.col("slot") == F.col("_first")).otherwise(
        ~is_blank(F.col("raw")) | (F.col("count") > 0))

    def unless_empty(c: str, value) -> Column:
        return F.when(F.col("empty_photo"), F.lit(value)).otherwise(F.col(c)).alias(c)

    return rows.filter(kept).select(
        *others, unless_empty("slot", 0), unless_empty("raw", None), unless_empty("count", 0.0),
        unless_empty("notes", EMPTY_PHOTO_NOTE), "empty_photo")


def standardize_species(df: DataFrame, aliases: DataFrame | None,
                        raw_col: str = "raw") -> DataFrame:
    """Add ``species``: alias canonical name, else the stripped title case.

    A blank raw value on a kept slot becomes 'Unknown'; the empty-photo row
    (slot 0) keeps NULL. The alias list is a small dimension table, joined
    by broadcast after a size check.
    """
    stripped = strip_ws(F.col(raw_col))
    df = df.withColumn("_key", F.lower(stripped))
    if aliases is not None:
        dim = bounded_broadcast(aliases.select(
            F.col("alias").alias("_key"), F.col("canonical").alias("_canonical")))
        df = df.join(dim, "_key", "left")
        named = F.coalesce(F.col("_canonical"), title_case(stripped))
    else:
        named = title_case(stripped)
    species = (F.when(F.col("slot") == 0, F.lit(None).cast("string"))
               .when(is_blank(F.col(raw_col)), F.lit(UNKNOWN_SPECIES))
               .otherwise(named))
    return df.withColumn("species", species).drop("_key", "_canonical")


def observation_rows(photos: DataFrame, aliases: DataFrame | None,
                     dedupe: bool = True, report: Observation | None = None) -> DataFrame:
    """Observation rows with the helper columns ``raw`` and ``empty_photo``.

    Photos without a valid time are dropped here; ``report`` gets their number as
    ``dropped`` when the rows are computed.
    """
    parsed = parsed_photos(photos, dedupe=dedupe)
    if report is not None:
        parsed = parsed.observe(report, F.count_if(F.col("ts").isNull()).alias("dropped"))
    parsed = parsed.filter(F.col("ts").isNotNull())
    return standardize_species(species_rows(parsed), aliases)


def observations(photos: DataFrame, aliases: DataFrame | None,
                 dedupe: bool = True, report: Observation | None = None) -> DataFrame:
    """The typed observations table, keyed by (obs_id, slot)."""
    return observation_rows(photos, aliases, dedupe, report).select(*OBSERVATION_COLUMNS)
