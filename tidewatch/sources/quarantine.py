"""Entries on the raw sheets that ingest has to drop or blank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.text import is_non_numeric
from tidewatch.sources.camera import SONDE_COLUMNS, find_slots, photo_time
from tidewatch.sources.raw import CAMERA_PHOTOS, GATE_READINGS
from tidewatch.sources.sensors import MEASURES, reading_time

INVALID_TIME, NOT_A_NUMBER = "invalid_time", "not_a_number"
PLACE = ("source", "site_code", "obs_id", "date_time", "date", "time")
ERROR_COLUMNS = (*PLACE, "reason", "field", "value", "occurrences")


def _row_errors(sheet: DataFrame, source: str, time, fields: list[str]) -> DataFrame:
    """One row per error of a sheet row; rows without errors give none."""
    nothing = F.lit(None).cast("string")
    errors = [F.when(time.isNull(), F.struct(F.lit(INVALID_TIME).alias("reason"), nothing.alias("field"),
                                             nothing.alias("value")))]
    errors += [F.when(is_non_numeric(f), F.struct(F.lit(NOT_A_NUMBER).alias("reason"), F.lit(f).alias("field"),
                                                  F.col(f).alias("value"))) for f in fields if f in sheet.columns]
    place = {"source": F.lit(source), "obs_id": F.lit(None).cast("bigint")}
    return sheet.select(*[(F.col(c) if c in sheet.columns else place.get(c, nothing)).alias(c) for c in PLACE],
                        F.inline(F.filter(F.array(*errors), lambda e: e.isNotNull())))


def sheet_errors(photos: DataFrame, logger: DataFrame) -> DataFrame:
    """Every unreadable time and number on the two sheets, with the number of sheet rows behind it.

    Photos that were uploaded again (equal ``obs_id``) count once, logger rows each
    time. Missing values are no errors. A row may have several errors; numbers
    are checked in rows without a valid time too.
    """
    photos = photos.dropDuplicates(["obs_id"])
    counts = [s.count for s in find_slots(photos.columns) if s.count]
    found = _row_errors(photos, CAMERA_PHOTOS, photo_time(photos), [*counts, *SONDE_COLUMNS]).unionByName(
        _row_errors(logger, GATE_READINGS, reading_time(logger), [f for f, _ in MEASURES]))
    return found.groupBy(*ERROR_COLUMNS[:-1]).agg(F.count(F.lit(1)).alias("occurrences"))
