"""Whole-analysis jobs: the dual-framework report and the full run.

``run_full_analysis`` builds the fact table once from the raw sheets,
writes it partitioned by site and date, and writes every result table
from one saved copy of it.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions import bins
from tidewatch.operators import audits, rates, sampling, species, statistics, tides
from tidewatch.operators.combine import build_fact
from tidewatch.operators.enrich import enrich
from tidewatch.plans import queries as q
from tidewatch.session import new_run_dir, saved, ship_package
from tidewatch.sources import camera, sensors, sinks

REPORT_COLUMNS = ("site_code", "framework", "factor", "category", "ordinal", "denominator",
                  "numerator", "rate", "pct")


def _framework_rows(df: DataFrame, framework: str, factor: str, category: str,
                    ordinal, den: str, num: str) -> DataFrame:
    return df.select(
        "site_code", F.lit(framework).alias("framework"), F.lit(factor).alias("factor"),
        F.col(category).cast("string").alias("category"),
        (ordinal if ordinal is not None else F.lit(None)).cast("int").alias("ordinal"),
        F.col(den).cast("long").alias("denominator"), F.col(num).cast("long").alias("numerator"),
        (F.col(num) / F.col(den)).alias("rate"),
        (F.lit(100.0) * F.col(num) / F.col(den)).alias("pct"))


def framework_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Activity and detection-efficiency tables side by side, long format.

    ``tables`` holds the results named in ``REPORT_TABLES``. Framework 'activity'
    divides camera rows by all rows, 'detection' detection rows by camera rows, per
    factor (MTR and hinge class, tide level, temperature bin, species) and category;
    framework 'overview' holds the site totals of both (activity share of all rows,
    detection share of all rows and of camera rows). Factor 'mtr_compared' has both
    rates over the same right-closed MTR classes, so that they can be set against
    each other.
    """
    def gate_ord(spec):
        return F.coalesce(*[F.when(F.col("category") == lbl, F.lit(i + 1))
                            for i, lbl in enumerate(spec.labels)])

    parts = []
    act_gate = tables["activity_by_gate"]
    det_gate = tables["detection_by_gate"].filter(F.col("closed") == "right")
    for gate, spec in bins.GATE_BINS.items():
        parts.append(_framework_rows(act_gate.filter(F.col("gate") == gate), "activity", gate,
                                     "category", gate_ord(spec), "rows", "camera_rows"))
        parts.append(_framework_rows(det_gate.filter(F.col("gate") == gate), "detection", gate,
                                     "category", gate_ord(spec), "observations", "detections"))
    lvl_ord = F.coalesce(*[F.when(F.col("tide_level") == lbl, F.lit(i + 1))
                           for i, lbl in enumerate(bins.TIDE_LEVELS)])
    parts.append(_framework_rows(tables["activity_by_tide_level"], "activity", "tide_level",
                                 "tide_level", lvl_ord, "rows", "camera_rows"))
    parts.append(_framework_rows(tables["detection_by_tide_level"], "detection", "tide_level",
                                 "tide_level", lvl_ord, "observations", "detections"))
    parts.append(_framework_rows(tables["activity_by_temperature"], "activity", "temperature",
                                 "bin", F.col("bin"), "rows", "camera_rows"))
    parts.append(_framework_rows(tables["detection_by_temperature"], "detection",
                                 "temperature", "bin", F.col("bin"), "observations",
                                 "detections"))
    ov = tables["method_overview"]
    sp = tables["species_detection_rates"].select("site_code", "species", "detection_events").join(
        ov.select("site_code", "total_rows", "camera_rows"), "site_code")
    parts.append(_framework_rows(sp, "detection", "species", "species", None, "camera_rows",
                                 "detection_events"))
    parts.append(_framework_rows(sp, "activity", "species", "species", None, "total_rows",
                                 "detection_events"))
    both = tables["compare_gate_rates"]
    for framework, den, num in (("activity", "rows", "camera_rows"), ("detection", "camera_rows", "detections")):
        parts.append(_framework_rows(both, framework, "mtr_compared", "category", gate_ord(bins.MTR_BINS), den, num))
    parts.append(_framework_rows(ov.withColumn("category", F.lit("camera rows / all rows")),
                                 "overview", "site", "category", F.lit(1), "total_rows",
                                 "camera_rows"))
    parts.append(_framework_rows(ov.withColumn("category", F.lit("detections / all rows")),
                                 "overview", "site", "category", F.lit(2), "total_rows",
                                 "detection_rows"))
    parts.append(_framework_rows(ov.withColumn("category", F.lit("detections / camera rows"))
                                 .filter(F.col("camera_rows") > 0),
                                 "overview", "site", "category", F.lit(3), "camera_rows",
                                 "detection_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*REPORT_COLUMNS)


# Tables that the dual-framework report is put together from: name -> function of the fact table.
REPORT_TABLES = {
    "activity_by_gate": rates.activity_by_gate,
    "activity_by_tide_level": rates.activity_by_tide_level,
    "activity_by_temperature": rates.activity_by_temperature,
    "detection_by_gate": rates.detection_by_gate,
    "detection_by_tide_level": rates.detection_by_tide_level,
    "detection_by_temperature": rates.detection_by_temperature,
    "method_overview": rates.method_overview,
    "compare_gate_rates": rates.compare_gate_rates,
    "species_detection_rates": species.species_detection_rates,
}

# Further tables written by the full run: name -> function of (fact, enriched fact).
RESULT_TABLES = {
    "species_summary": lambda f, e: species.species_summary(f),
    "top_species_by_count": lambda f, e: species.top_species_by_count(f, 15),
    "case_duplicate_species": lambda f, e: species.case_duplicate_species(f, 20),
    "gate_tide_matrix": lambda f, e: tides.gate_tide_matrix(e),
    "gate_combo_tide_matrix": lambda f, e: tides.gate_combo_tide_matrix(e),
    "peak_condition": lambda f, e: tides.peak_condition(tides.gate_tide_matrix(e),
                                                       tides.gate_combo_tide_matrix(e)),
    "detection_by_tidal_state": lambda f, e: tides.detection_by_tidal_state(e),
    "detection_by_phase": lambda f, e: tides.detection_by_phase(e),
    "peak_phase": lambda f, e: tides.peak_phase(tides.detection_by_phase(e)),
    "species_tide_preferences": lambda f, e: tides.species_tide_preferences(e),
    "tide_extrema": lambda f, e: tides.tide_extrema(f),
    "chi_square_gate": lambda f, e: statistics.chi_square_gate(f),
    "chi_square_tide": lambda f, e: statistics.chi_square_tide(e),
    "peak_hypotheses": lambda f, e: tides.peak_hypotheses(e),
    "phase_polar_series": lambda f, e: tides.phase_polar_series(tides.detection_by_phase(e)),
    "camera_counts_by_condition": lambda f, e: rates.camera_counts_by_condition(f),
    "camera_counts_by_calendar": lambda f, e: rates.camera_counts_by_calendar(f),
    "camera_performance": lambda f, e: rates.camera_performance(f),
    "species_share_with_others": lambda f, e: species.species_share_with_others(f, 8),
    "sample_rows": lambda f, e: sampling.sample_rows(f),
}


# Result tables written at the same time; most are small and leave a cluster idle alone.
AT_ONCE = 6


def _write_tables(tables: dict[str, Callable[[], DataFrame]], out_dir: str) -> dict[str, str]:
    """Write each table to a folder of its own under ``out_dir``; returns their paths."""
    def write(name: str) -> tuple[str, str]:
        path = f"{out_dir}/{name}"
        tables[name]().write.mode("errorifexists").parquet(path)
        return name, path

    with ThreadPoolExecutor(AT_ONCE) as pool:
        return dict(pool.map(write, tables))


def dual_framework_report(fact: DataFrame) -> DataFrame:
    """The dual-framework report of a fact table, from tables that are worked out once and saved."""
    spark = fact.sparkSession
    paths = _write_tables({n: partial(make, fact) for n, make in REPORT_TABLES.items()}, new_run_dir(spark, "report"))
    return framework_report({n: spark.read.parquet(p) for n, p in paths.items()})


def run_full_analysis(spark: SparkSession, photos: DataFrame, logger: DataFrame,
                      aliases: DataFrame | None, out_dir: str) -> DataFrame:
    """Build and write the fact table, then write every result table.

    Returns one row per written table: name, path and row count.
    """
    # The fact table reads both twice, so they are parsed once and saved.
    obs = saved(camera.observations(photos, aliases, dedupe=False, report=Observation("photos")), "observations")
    readings = saved(sensors.readings(logger), "readings")
    fact_path = f"{out_dir}/fact"
    # The analyses scan every site and day, so they read a copy in few large files.
    fact = saved(build_fact(obs, readings), "fact")
    sinks.write_fact_table(fact, fact_path)
    enriched_path = f"{out_dir}/enriched"
    enrich(fact).write.mode("errorifexists").parquet(enriched_path)
    enriched = spark.read.parquet(enriched_path)
    tables = {name: partial(make, fact) for name, make in REPORT_TABLES.items()}
    tables |= {name: partial(make, fact, enriched) for name, make in RESULT_TABLES.items()}
    tables["water_quality_series"] = partial(audits.water_quality_series, photos)
    ship_package(spark)
    written = {"fact": fact_path, "enriched": enriched_path, **_write_tables(tables, out_dir)}
    parts = {name: spark.read.parquet(written[name]) for name in REPORT_TABLES}
    written |= _write_tables({"dual_framework_report": partial(framework_report, parts)}, out_dir)
    rows = [(name, path, spark.read.parquet(path).count()) for name, path in written.items()]
    return spark.createDataFrame(rows, "table string, path string, rows long")


def full_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the whole analysis over the tables in ``base_dir`` into a new folder."""
    out = new_run_dir(spark, "full-analysis")
    return run_full_analysis(spark, q.photos(spark, base_dir), q.logger(spark, base_dir),
                             q.aliases(spark, base_dir), out)


def dual_framework(spark: SparkSession, base_dir: str) -> DataFrame:
    return dual_framework_report(q.fact(spark, base_dir))
