"""Reading the raw sheets and dimension tables.

Camera and logger sheets are read with every field as a string, exactly as
exported; the ingest steps cast them. Parquet inputs keep their stored
schema (string fields plus the typed ``ingested_at``); CSV inputs are read
with a header and no type inference, and their headers are normalised to
snake case so "Species 1 Count" and "species_1_count" mean the same column;
the loggers' own export headers get the names of the stored table.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CAMERA_PHOTOS = "camera_photos"
GATE_READINGS = "gate_sensor_readings"
MONITORING_SITES = "monitoring_sites"
SPECIES_ALIASES = "species_aliases"


# Headers of exported CSV sheets, in snake case, and the names that the jobs use.
EXPORT_HEADERS = {
    "datetime": "date_time",
    "gate_opening_mtr_degrees": "gate_mtr_deg",
    "gate_opening_top_hinge_degrees": "gate_hinge_deg",
    "tidal_level_outside_tidegate_m": "level_outside_m",
    "tidal_level_inside_tidegate_m": "level_inside_m",
    "wind_speed_km_h": "wind_kmh",
}


def table_path(base_dir: str, name: str) -> str:
    """Location of one named table stored as ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def snake_case(name: str) -> str:
    """'Species 1 Count' -> 'species_1_count'; 'Air Temp [C]' -> 'air_temp_c'."""
    return re.sub(r"[^0-9a-z]+", "_", name.strip().lower()).strip("_")


def read_sheet(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a camera or logger sheet, keeping every sheet field as text."""
    if fmt == "csv":
        df = (spark.read.option("header", True).option("inferSchema", False)
              .option("multiLine", True).option("escape", '"').csv(path))
        names = [snake_case(c) for c in df.columns]
        return df.toDF(*[EXPORT_HEADERS.get(n, n) for n in names])
    return spark.read.format(fmt).load(path)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def require_columns(df: DataFrame, *groups, what: str = "input") -> None:
    """Raise ValueError unless, for each group, one alternative is present.

    A group is a column name or a tuple of alternatives, where each
    alternative is a column name or a tuple of names that must all exist.
    """
    cols = set(df.columns)
    for group in groups:
        options = group if isinstance(group, tuple) else (group,)
        ok = any(all(c in cols for c in (o if isinstance(o, tuple) else (o,)))
                 for o in options)
        if not ok:
            raise ValueError(f"{what} lacks required column(s): {group}")


def as_text(df: DataFrame, keep=()) -> DataFrame:
    """Cast every column except ``keep`` to string (for typed CSV-like input)."""
    return df.select(*[F.col(c) if c in keep else F.col(c).cast("string").alias(c)
                       for c in df.columns])
