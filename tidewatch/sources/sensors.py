"""Gate logger sheets to typed readings.

Each logger field is read as a decimal number; junk and missing tokens give
NULL. A water level of exactly 0 is the loggers' code for "no reading", so it
becomes NULL for both level columns. Repeated rows are kept here; the fact
table averages readings that share a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.text import to_number
from tidewatch.functions.timefmt import parse_event_time
from tidewatch.sources.raw import require_columns

# Raw logger field -> measure name, in output order.
MEASURES = (
    ("air_temp_c", "air_temp_c"),
    ("gate_mtr_deg", "mtr_deg"),
    ("gate_hinge_deg", "hinge_deg"),
    ("level_outside_m", "depth"),
    ("level_inside_m", "depth_inside"),
    ("wind_kmh", "wind_kmh"),
)
OTHER_FIELDS = ("site_code", "date_time", "date", "time", "ingested_at")
MEASURE_NAMES = tuple(m for _, m in MEASURES)
ZERO_MEANS_MISSING = ("depth", "depth_inside")

READING_COLUMNS = ("site_code", "ts") + MEASURE_NAMES + ("ingested_at",)


def reading_time(raw: DataFrame):
    cols = set(raw.columns)
    return parse_event_time(
        "date_time" if "date_time" in cols else None,
        "date" if "date" in cols else None,
        "time" if "time" in cols else None)


def readings(raw: DataFrame) -> DataFrame:
    """Typed readings: one row per raw row with a valid time.

    A measure that the sheet lacks is null. A column that is neither a measure nor
    known otherwise raises an error, as a measure under an unknown header would
    be lost.
    """
    require_columns(raw, ("date_time", ("date", "time")), what="logger sheet")
    cols = set(raw.columns)
    unknown = sorted(cols - {f for f, _ in MEASURES} - set(OTHER_FIELDS))
    if unknown:
        raise ValueError(f"logger sheet has unknown column(s): {', '.join(unknown)}")
    measures = []
    for field, name in MEASURES:
        value = to_number(field) if field in cols else F.lit(None).cast("double")
        if name in ZERO_MEANS_MISSING:
            value = F.nullif(value, F.lit(0.0))
        measures.append(value.alias(name))
    ingested = (F.col("ingested_at").cast("timestamp_ntz") if "ingested_at" in cols
                else F.lit(None).cast("timestamp_ntz"))
    return (raw.select(F.col("site_code"), reading_time(raw).alias("ts"),
                       *measures, ingested.alias("ingested_at"))
            .filter(F.col("ts").isNotNull()))
