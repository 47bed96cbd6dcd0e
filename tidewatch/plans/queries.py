"""One function per analysis, each taking (spark, base_dir).

``base_dir`` holds the input tables as ``<name>.parquet``: the camera photo
sheet, the gate logger sheet, the species alias list and the site list.
Each function returns a lazy DataFrame over the whole tables. The fact
table is materialized once per session (see ``tidewatch.plans.store``) and
shared by the analyses, as is the enriched one once it has been asked for.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.operators import ( daytimes, gaps, harmonics, names, occupancy, rates, regions,
                                 species, tides, visits)
from tidewatch.operators.combine import FACT_COLUMNS, build_fact
from tidewatch.operators.enrich import ENRICH_COLUMNS, depth_stats, enrich
from tidewatch.operators.enrich import true_tidal_states as tidal_rates
from tidewatch.operators.quantiles import approx_quantiles
from tidewatch.plans.store import kept, materialized
from tidewatch.sources import camera, quarantine, raw, sensors
from tidewatch.session import new_run_dir

log = logging.getLogger(__name__)


# ------------------------------------------------------------------ inputs

def photos(spark: SparkSession, base_dir: str) -> DataFrame:
    return raw.read_table(spark, base_dir, raw.CAMERA_PHOTOS)


def aliases(spark: SparkSession, base_dir: str) -> DataFrame:
    return raw.read_table(spark, base_dir, raw.SPECIES_ALIASES)


def logger(spark: SparkSession, base_dir: str) -> DataFrame:
    return raw.read_table(spark, base_dir, raw.GATE_READINGS)


def sites(spark: SparkSession, base_dir: str) -> DataFrame:
    return raw.read_table(spark, base_dir, raw.MONITORING_SITES)


def _inputs(base_dir: str, *names: str) -> list[str]:
    return [raw.table_path(base_dir, n) for n in names]


def _fact_inputs(base_dir: str) -> list[str]:
    return _inputs(base_dir, raw.CAMERA_PHOTOS, raw.GATE_READINGS, raw.SPECIES_ALIASES)


def _fact_with_depth_before(spark: SparkSession, base_dir: str) -> DataFrame:
    def build():
        return build_fact(ingest_camera_photos(spark, base_dir), ingest_sensor_readings(spark, base_dir),
                          depth_before=True, copies=False)
    return materialized(spark, "fact", _fact_inputs(base_dir), build)


def fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact table, materialized once per session and inputs."""
    return _fact_with_depth_before(spark, base_dir).select(*FACT_COLUMNS)


def enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact rows plus tide and gate descriptors.

    They are read from the table that ``enrich_fact_table`` keeps. Before it has run, each
    analysis works out the descriptors it needs while it reads the fact table, which is
    less work than to write all rows again.
    """
    t = kept(spark, "enriched", _fact_inputs(base_dir))
    return (_described(spark, base_dir) if t is None else t).select(*FACT_COLUMNS, *ENRICH_COLUMNS)


def _described(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = _fact_with_depth_before(spark, base_dir)
    return enrich(rows, stats=materialized(spark, "depth-stats", _fact_inputs(base_dir), lambda: depth_stats(rows)))


# ------------------------------------------------------------------ ingest

def ingest_camera_photos(spark: SparkSession, base_dir: str) -> DataFrame:
    """The written observations table; photos dropped for want of a valid time are logged."""
    report = Observation("photos")

    def build():
        return camera.observations(photos(spark, base_dir), aliases(spark, base_dir), report=report)

    def tell():
        log.warning("%d photos without a valid time dropped", report.get["dropped"])

    return materialized(spark, "observations", _inputs(base_dir, raw.CAMERA_PHOTOS, raw.SPECIES_ALIASES),
                        build, tell)


def ingest_sensor_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The written table of typed readings."""
    return materialized(spark, "readings", _inputs(base_dir, raw.GATE_READINGS),
                        lambda: sensors.readings(logger(spark, base_dir)))


def enrich_fact_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The written table of tide and gate descriptors, kept for the analyses that follow."""
    t = materialized(spark, "enriched", _fact_inputs(base_dir), lambda: _described(spark, base_dir))
    return t.select("site_code", "seq", *ENRICH_COLUMNS)


def specific_gate_combo(spark: SparkSession, base_dir: str) -> DataFrame:
    return enriched(spark, base_dir).select(
        "site_code", "seq", "mtr_class", "hinge_class",
        F.col("specific_gate_combo").alias("combo"))


def species_name_map(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = camera.observation_rows(photos(spark, base_dir), aliases(spark, base_dir))
    return species.species_name_map(rows)


def multi_species_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return species.multi_species_rows(ingest_camera_photos(spark, base_dir))


def quarantine_sheet_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The written table of sheet entries that ingest can't read, for the field crews to correct."""
    return materialized(spark, "quarantine", _inputs(base_dir, raw.CAMERA_PHOTOS, raw.GATE_READINGS),
                        lambda: quarantine.sheet_errors(photos(spark, base_dir), logger(spark, base_dir)))


def logger_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods without logger readings, with the photos taken meanwhile."""
    taken = camera.parsed_photos(photos(spark, base_dir)).filter("ts is not null")
    return gaps.logger_gaps(sites(spark, base_dir), ingest_sensor_readings(spark, base_dir), taken)


def species_name_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Likely species of the typed names that the alias list doesn't know."""
    return names.species_name_suggestions(species_name_map(spark, base_dir), aliases(spark, base_dir))


def independent_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Photos merged into visits, so that bursts and lingering animals count once."""
    return visits.independent_visits(ingest_camera_photos(spark, base_dir))


def detection_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detections and absences per site, week and species, as occupancy models need them."""
    return visits.detection_history(ingest_camera_photos(spark, base_dir))


def occupancy_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of sites that each species uses, allowing for animals that no camera caught."""
    return occupancy.occupancy_model(detection_history(spark, base_dir))


def species_accumulation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Species to expect after any number of survey days, to compare sites of unequal effort."""
    return visits.species_accumulation(ingest_camera_photos(spark, base_dir))


def species_activity_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the active hours of every two species coincide."""
    return daytimes.species_activity_overlap(independent_visits(spark, base_dir))


def detection_hot_spots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sites whose surroundings detect animals unusually often or rarely."""
    return regions.detection_hot_spots(sites(spark, base_dir), ingest_camera_photos(spark, base_dir))


def predict_photo_tides(spark: SparkSession, base_dir: str) -> DataFrame:
    """Modelled water level and direction at every photo, also where the logger failed."""
    return harmonics.predict_tides(camera.parsed_photos(photos(spark, base_dir)),
                                   ingest_sensor_readings(spark, base_dir))


# ---------------------------------------------------------------- activity

def activity_by_gate(spark, base_dir):
    return rates.activity_by_gate(fact(spark, base_dir))


def activity_by_tide_level(spark, base_dir):
    return rates.activity_by_tide_level(fact(spark, base_dir))


def activity_by_temperature(spark, base_dir):
    return rates.activity_by_temperature(fact(spark, base_dir))


def gate_impact(spark, base_dir):
    return rates.gate_impact(fact(spark, base_dir))


def activity_by_time(spark, base_dir):
    return rates.activity_by_time(fact(spark, base_dir))


def peak_hours(spark, base_dir):
    return rates.peak_hours(rates.activity_by_time(fact(spark, base_dir)))


def method_overview(spark, base_dir):
    return rates.method_overview(fact(spark, base_dir))


def compare_gate_rates(spark, base_dir):
    return rates.compare_gate_rates(fact(spark, base_dir))


def camera_performance(spark, base_dir):
    return rates.camera_performance(fact(spark, base_dir))


def camera_counts_by_condition(spark, base_dir):
    return rates.camera_counts_by_condition(fact(spark, base_dir))


def camera_counts_by_calendar(spark, base_dir):
    return rates.camera_counts_by_calendar(fact(spark, base_dir))


# ------------------------------------------------------ detection efficiency

def detection_by_gate(spark, base_dir):
    return rates.detection_by_gate(fact(spark, base_dir))


def detection_by_tide_level(spark, base_dir):
    return rates.detection_by_tide_level(fact(spark, base_dir))


def detection_by_temperature(spark, base_dir):
    return rates.detection_by_temperature(fact(spark, base_dir))


def detection_by_tidal_state(spark, base_dir):
    return tides.detection_by_tidal_state(enriched(spark, base_dir))


def detection_by_phase(spark, base_dir):
    return tides.detection_by_phase(enriched(spark, base_dir))


def peak_phase(spark, base_dir):
    return tides.peak_phase(detection_by_phase(spark, base_dir))


def phase_polar_series(spark, base_dir):
    return tides.phase_polar_series(detection_by_phase(spark, base_dir))


def gate_tide_matrix(spark, base_dir):
    return tides.gate_tide_matrix(enriched(spark, base_dir))


def gate_combo_tide_matrix(spark, base_dir):
    return tides.gate_combo_tide_matrix(enriched(spark, base_dir))


def peak_condition(spark, base_dir):
    e = enriched(spark, base_dir)
    return tides.peak_condition(tides.gate_tide_matrix(e), tides.gate_combo_tide_matrix(e))


def activity_by_gate_combo(spark, base_dir):
    return tides.activity_by_gate_combo(enriched(spark, base_dir))


def hourly_detection_profile(spark, base_dir):
    return tides.hourly_detection_profile(enriched(spark, base_dir))


def species_tide_preferences(spark, base_dir):
    return tides.species_tide_preferences(enriched(spark, base_dir))


def peak_hypotheses(spark, base_dir):
    return tides.peak_hypotheses(enriched(spark, base_dir))


def smooth_depth(spark, base_dir):
    return tides.smooth_depth(fact(spark, base_dir)).select("site_code", "seq", "depth_smoothed")


def tide_extrema(spark, base_dir):
    return tides.tide_extrema(fact(spark, base_dir))


def true_tidal_states(spark, base_dir):
    """Tidal rate per hour and tidal state, from depths near readings only."""
    return tidal_rates(ingest_camera_photos(spark, base_dir), ingest_sensor_readings(spark, base_dir))


# ------------------------------------------------------------------ species

def species_summary(spark, base_dir):
    return species.species_summary(fact(spark, base_dir))


def species_detection_rates(spark, base_dir):
    return species.species_detection_rates(fact(spark, base_dir))


def species_richness(spark, base_dir):
    return species.species_richness(fact(spark, base_dir))


def top_species_by_count(spark, base_dir):
    return species.top_species_by_count(fact(spark, base_dir), 15)


def top_species_by_events(spark, base_dir):
    return species.top_species_by_events(fact(spark, base_dir), 10)


def species_share_with_others(spark, base_dir):
    return species.species_share_with_others(fact(spark, base_dir), 8)


def case_duplicate_species(spark, base_dir):
    return species.case_duplicate_species(fact(spark, base_dir), 20)


def species_method_comparison(spark, base_dir):
    return species.species_method_comparison(fact(spark, base_dir))


def species_condition_crosstab(spark, base_dir):
    return species.species_condition_crosstab(fact(spark, base_dir), 8)


def site_scorecard(spark, base_dir):
    return species.site_scorecard(fact(spark, base_dir), sites(spark, base_dir))


def estuary_species_summary(spark, base_dir):
    return species.estuary_species_summary(fact(spark, base_dir), sites(spark, base_dir))


# ------------------------------------------------------------------- audits


# -------------------------------------------------------------- statistics


# ------------------------------------------------------------- approximate

def approx_tide_quartiles(spark, base_dir):
    return approx_quantiles(fact(spark, base_dir), ["site_code"], "depth",
                            {"q25": 0.25, "q75": 0.75})


def approx_species_richness(spark, base_dir):
    d = fact(spark, base_dir).filter(F.col("is_animal_detection"))
    agg = d.groupBy("site_code", F.trunc(F.col("ts").cast("date"), "month").alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("species", 14)).alias("n_species"))
    return agg.select("site_code", "month", F.col("n_species").cast("long"))


def approx_top_species(spark, base_dir, min_share: float = 0.01):
    d = fact(spark, base_dir).filter(F.col("is_animal_detection"))
    per = d.groupBy("species").agg(F.count(F.lit(1)).alias("events"))
    # One row per species: the total over that small table needs no join.
    total = F.sum("events").over(Window.partitionBy())
    return per.withColumn("_n", total).filter(F.col("events") > F.lit(min_share) * F.col("_n")) \
        .select("species", "events")
