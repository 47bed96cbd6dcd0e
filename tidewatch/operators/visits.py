"""Independent visits and detection histories from the photo observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.timefmt import epoch_seconds
from tidewatch.operators.dims import bounded_broadcast
from tidewatch.sources.camera import EMPTY_PHOTO_NOTE

VISIT_KEYS = ("site_code", "camera", "species")


def detections(observations: DataFrame) -> DataFrame:
    """Observation rows that show an animal."""
    return observations.filter(F.col("species").isNotNull() & ~F.col("notes").eqNullSafe(EMPTY_PHOTO_NOTE))


def independent_visits(observations: DataFrame, minutes: float = 30) -> DataFrame:
    """Photos of one species at one camera, merged unless ``minutes`` passed without one.

    Photos within one time slot of ``minutes`` always belong together, so each
    slot is first reduced to one row. What is then put in order are slots, whose
    number is bounded by the time that a camera stood there, however many photos
    it took. ``individuals`` is the largest number seen in one photo, over all its
    slots with the species. A null camera is a camera of its own per site.
    """
    gap = minutes * 60
    second = epoch_seconds("ts")
    photos = (detections(observations).withColumn("_slot", F.floor(second / gap))
              .groupBy(*VISIT_KEYS, "_slot", "obs_id").agg(F.min("ts").alias("ts"), F.sum("count").alias("seen")))
    slots = photos.groupBy(*VISIT_KEYS, "_slot").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("photos"),
        F.max("seen").alias("individuals"))
    order = Window.partitionBy(*VISIT_KEYS).orderBy("_slot")
    waited = epoch_seconds("first") - epoch_seconds(F.lag("last").over(order))
    return (slots.withColumn("_new", F.coalesce((waited >= gap).cast("int"), F.lit(1)))
            .withColumn("_visit", F.sum("_new").over(order)).groupBy(*VISIT_KEYS, "_visit")
            .agg(F.min("first").alias("started_at"), F.max("last").alias("ended_at"),
                 F.sum("photos").alias("photos"), F.max("individuals").alias("individuals")).drop("_visit"))


def detection_history(observations: DataFrame) -> DataFrame:
    """Whether each species was detected at each site in each week with photos.

    A week starts on Monday. The result is the grid of surveyed site-weeks and of
    species that were detected anywhere, so it lists absences too; only these
    two aggregates are crossed, never the rows themselves.
    """
    rows = observations.withColumn("week_start", F.date_trunc("week", "ts").cast("date"))
    surveyed = rows.groupBy("site_code", "week_start").agg(
        F.size(F.collect_set(F.to_date("ts"))).cast("long").alias("survey_days"))
    keys = ["site_code", "week_start", "species"]
    events = detections(rows).groupBy(*keys).agg(F.count(F.lit(1)).alias("events"))
    species = bounded_broadcast(events.select("species").distinct())
    return (surveyed.crossJoin(species).join(events, keys, "left")
            .select(*keys, "survey_days", F.coalesce("events", F.lit(0)).cast("long").alias("events"),
                    F.col("events").isNotNull().alias("detected")))


def species_accumulation(observations: DataFrame) -> DataFrame:
    """Number of species to expect at a site after 1, 2, ... survey days, averaged over all choices of days.

    A species found on f of T days is missed by n days with probability
    C(T - f, n) / C(T, n): a running product over n. Species with equal f share it, so
    the work depends on the days that a site was watched, not on its photos.
    """
    rows = observations.withColumn("_day", F.to_date("ts"))
    watched = rows.groupBy("site_code").agg(F.count_distinct("_day").alias("_total"))
    found = (detections(rows).groupBy("site_code", "species").agg(F.count_distinct("_day").alias("_found"))
             .groupBy("site_code", "_found").agg(F.count(F.lit(1)).alias("_species")))
    steps = (watched.join(found, "site_code", "left")
             .withColumn("days", F.explode(F.sequence(F.lit(1).cast("long"), "_total"))))
    left = F.col("_total") - F.col("days") + 1
    order = Window.partitionBy("site_code", "_found").orderBy("days")
    # From the first choice on that leaves no day without the species, it can't be missed.
    missed = F.when(left > F.col("_found"), F.exp(F.sum(F.when(
        left > F.col("_found"), F.log1p(-F.col("_found") / left))).over(order))).otherwise(0.0)
    return steps.withColumn("_missed", missed).groupBy("site_code", "days").agg(
        F.coalesce(F.sum(F.col("_species") * (1 - F.col("_missed"))), F.lit(0.0)).alias("expected_species"))
