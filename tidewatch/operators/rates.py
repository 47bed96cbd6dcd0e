"""Rate tables under the two denominators of the analysis.

* Activity rate: camera rows / all fact rows in a class - how often the
  cameras were running (operational bias).
* Detection efficiency: detection rows / camera rows in a class - how often
  a running camera saw an animal (animal behaviour).

Every table is one hash aggregate (partial, then final) over the fact
table, after at most one small per-site statistics join. Several classings
of the same rows are produced in one pass by exploding an array of
(dimension, category) pairs instead of scanning once per dimension. Fixed
category lists (all four gate classes, all seven weekdays, all five
temperature bins) come from per-site conditional counts unpivoted into
rows, never from a cross join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions import bins
from tidewatch.operators.dims import join_per_key
from tidewatch.operators.quantiles import exact_quantiles
from tidewatch.session import saved


def _pct(num: Column, den: Column) -> Column:
    return F.lit(100.0) * (num / den)


def _explode_dims(df: DataFrame, dims: list[tuple], names=("dimension", "category")) -> DataFrame:
    """One row per (row, dimension) with a non-NULL category."""
    arr = F.array(*[F.struct(F.lit(d).alias(names[0]), c.cast("string").alias(names[1]))
                    for d, c in dims])
    return (df.withColumn("_d", F.explode(arr))
            .select("*", F.col("_d." + names[0]).alias(names[0]),
                    F.col("_d." + names[1]).alias(names[1]))
            .drop("_d").filter(F.col(names[1]).isNotNull()))


def _activity(df: DataFrame, keys: list[str]) -> DataFrame:
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"),
                                  F.count_if(F.col("has_camera_data")).alias("camera_rows"))
            .withColumn("activity_rate", F.col("camera_rows") / F.col("rows"))
            .withColumn("activity_pct", F.lit(100.0) * F.col("activity_rate")))


def _detection(df: DataFrame, keys: list[str]) -> DataFrame:
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("observations"),
                                  F.count_if(F.col("is_animal_detection")).alias("detections"))
            .withColumn("detection_rate", F.col("detections") / F.col("observations"))
            .withColumn("detection_pct", F.lit(100.0) * F.col("detection_rate")))


# ---------------------------------------------------------------- activity

def activity_by_gate(fact: DataFrame) -> DataFrame:
    """Activity per left-closed MTR and hinge class."""
    rows = _explode_dims(fact, [(g, bins.gate_class(s, "left")) for g, s in bins.GATE_BINS.items()],
                         names=("gate", "category"))
    return _activity(rows, ["site_code", "gate", "category"]).select(
        "site_code", "gate", "category", "rows", "camera_rows", "activity_rate", "activity_pct")


def tide_quartiles(df: DataFrame) -> DataFrame:
    """Per site: exact q25 and q75 of non-NULL depth over the given rows."""
    return saved(exact_quantiles(df, ["site_code"], "depth", {"q25": 0.25, "q75": 0.75})
                 .select("site_code", "q25", "q75"), "tide-quartiles")


def with_tide_level(df: DataFrame, quartiles: DataFrame) -> DataFrame:
    """Add ``tide_ordinal`` and ``tide_level``; sites with q25 = q75 get none."""
    q = quartiles.filter(F.col("q25") != F.col("q75"))
    out = join_per_key(df, q, ["site_code"], "left")
    ordinal = F.when(F.col("q25").isNotNull(),
                     bins.tide_level_ordinal("depth", F.col("q25"), F.col("q75")))
    return (out.withColumn("tide_ordinal", ordinal)
            .withColumn("tide_level", bins.label_of(F.col("tide_ordinal"), bins.TIDE_LEVELS))
            .drop("q25", "q75"))


def activity_by_tide_level(fact: DataFrame) -> DataFrame:
    df = with_tide_level(fact, tide_quartiles(fact)).filter(F.col("tide_level").isNotNull())
    return _activity(df, ["site_code", "tide_level"]).select(
        "site_code", "tide_level", "rows", "camera_rows", "activity_rate", "activity_pct")


def temperature_edges(df: DataFrame) -> DataFrame:
    """Per site: the six edges e0..e5 of five equal-width air-temperature bins."""
    mm = df.filter(F.col("air_temp_c").isNotNull()).groupBy("site_code").agg(
        F.min("air_temp_c").alias("_lo"), F.max("air_temp_c").alias("_hi"))
    edges = bins.equal_width_edges("_lo", "_hi", 5)
    return saved(mm.select("site_code", *[e.alias(f"e{i}") for i, e in enumerate(edges)]),
                 "temperature-edges")


def with_temperature_bin(df: DataFrame, edges: DataFrame) -> DataFrame:
    out = join_per_key(df, edges, ["site_code"], "left")
    e = [F.col(f"e{i}") for i in range(6)]
    b = bins.bin_ordinal("air_temp_c", e, "right")
    lo = bins.pick(b, e[:5])
    hi = bins.pick(b, e[1:])
    return (out.withColumn("bin", b).withColumn("bin_lo", lo).withColumn("bin_hi", hi)
            .drop(*[f"e{i}" for i in range(6)]))


def activity_by_temperature(fact: DataFrame) -> DataFrame:
    df = with_temperature_bin(fact, temperature_edges(fact)).filter(F.col("bin").isNotNull())
    return _activity(df, ["site_code", "bin", "bin_lo", "bin_hi"]).select(
        "site_code", "bin", "bin_lo", "bin_hi", "rows", "camera_rows", "activity_rate",
        "activity_pct")


def gate_impact(fact: DataFrame) -> DataFrame:
    """Activity per coarse MTR class; all four classes listed for every site."""
    b = bins.bin_ordinal(bins.MTR_IMPACT_BINS.column, bins.MTR_IMPACT_BINS.edges, "right")
    aggs = []
    for i in range(1, 5):
        aggs += [F.count_if(b == i).alias(f"r{i}"), F.count_if((b == i) & F.col("has_camera_data")).alias(f"c{i}")]
    per_site = fact.groupBy("site_code").agg(*aggs)
    rows = F.array(*[F.struct(F.lit(i).alias("ordinal"),
                              F.lit(bins.MTR_IMPACT_BINS.labels[i - 1]).alias("category"),
                              F.col(f"r{i}").alias("rows"), F.col(f"c{i}").alias("camera_rows"))
                     for i in range(1, 5)])
    out = per_site.select("site_code", F.inline(rows))
    return out.select("site_code", "category", "rows", "camera_rows",
                      F.when(F.col("rows") > 0, F.col("camera_rows") / F.col("rows"))
                      .alias("activity_rate"))


def activity_by_time(fact: DataFrame) -> DataFrame:
    rows = _explode_dims(fact, [("hour", F.hour("ts")), ("month", F.month("ts"))],
                         names=("period", "value"))
    return (_activity(rows, ["site_code", "period", "value"])
            .select("site_code", "period", F.col("value").cast("int").alias("value"),
                    "rows", "camera_rows", "activity_rate"))


def peak_hours(activity_time: DataFrame, k: int = 3) -> DataFrame:
    """Top-k hours by activity rate per site (ties to the smaller hour)."""
    hours = activity_time.filter(F.col("period") == "hour")
    w = Window.partitionBy("site_code").orderBy(F.col("activity_rate").desc(), F.col("value"))
    return (hours.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("site_code", F.col("rank").cast("int"), F.col("value").alias("hour"),
                    "activity_rate"))


# --------------------------------------------------------------- overviews

def site_counts(fact: DataFrame) -> DataFrame:
    return fact.groupBy("site_code").agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_if(F.col("has_camera_data")).alias("camera_rows"),
        F.count_if(F.col("is_animal_detection")).alias("detection_rows"),
        F.count_if(F.col("depth").isNull()).alias("missing_depth_rows"))


def method_overview(fact: DataFrame) -> DataFrame:
    c = site_counts(fact)
    return c.select(
        "site_code", "total_rows", "camera_rows", "detection_rows",
        _pct(F.col("camera_rows"), F.col("total_rows")).alias("activity_pct"),
        _pct(F.col("detection_rows"), F.col("total_rows")).alias("detection_pct_of_total"),
        F.when(F.col("camera_rows") > 0, _pct(F.col("detection_rows"), F.col("camera_rows")))
        .alias("detection_pct_of_camera"))


def camera_performance(fact: DataFrame) -> DataFrame:
    c = site_counts(fact)
    return c.select(
        "site_code", "camera_rows",
        (F.col("total_rows") - F.col("camera_rows")).alias("sensor_only_rows"),
        "missing_depth_rows",
        (F.col("total_rows") - F.col("missing_depth_rows")).alias("valid_depth_rows"),
        _pct(F.col("camera_rows"), F.col("total_rows")).alias("activity_pct"),
        F.when(F.col("camera_rows") > 0, _pct(F.col("detection_rows"), F.col("camera_rows")))
        .otherwise(F.lit(0.0)).alias("detection_pct"))


def compare_gate_rates(fact: DataFrame) -> DataFrame:
    """Activity % beside detection % per right-closed MTR class."""
    df = fact.withColumn("category", bins.gate_class(bins.MTR_BINS, "right")) \
        .filter(F.col("category").isNotNull())
    agg = df.groupBy("site_code", "category").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("has_camera_data")).alias("camera_rows"),
        F.count_if(F.col("is_animal_detection")).alias("detections"))
    return agg.filter(F.col("camera_rows") > 0).select(
        "site_code", "category", "rows", "camera_rows", "detections",
        _pct(F.col("camera_rows"), F.col("rows")).alias("activity_pct"),
        _pct(F.col("detections"), F.col("camera_rows")).alias("detection_pct"))


# ------------------------------------------------------ detection efficiency

def detection_by_gate(fact: DataFrame) -> DataFrame:
    """Detection rate among camera rows per gate class, both closures."""
    cam = fact.filter(F.col("has_camera_data"))
    dims = []
    for gate, spec in bins.GATE_BINS.items():
        for closed in ("left", "right"):
            dims.append((f"{gate}|{closed}", bins.gate_class(spec, closed)))
    rows = _explode_dims(cam, dims, names=("_gc", "category"))
    rows = rows.withColumn("gate", F.split("_gc", r"\|")[0]) \
        .withColumn("closed", F.split("_gc", r"\|")[1])
    return _detection(rows, ["site_code", "gate", "closed", "category"]).select(
        "site_code", "gate", "closed", "category", "observations", "detections",
        "detection_rate", "detection_pct")


def detection_by_tide_level(fact: DataFrame) -> DataFrame:
    cam = fact.filter(F.col("has_camera_data"))
    df = with_tide_level(cam, tide_quartiles(cam)).filter(F.col("tide_level").isNotNull())
    return _detection(df, ["site_code", "tide_level"]).select(
        "site_code", "tide_level", "observations", "detections", "detection_rate",
        "detection_pct")


def detection_by_temperature(fact: DataFrame) -> DataFrame:
    cam = fact.filter(F.col("has_camera_data") & F.col("air_temp_c").isNotNull())
    df = with_temperature_bin(cam, temperature_edges(cam)).filter(F.col("bin").isNotNull())
    return _detection(df, ["site_code", "bin", "bin_lo", "bin_hi"]).select(
        "site_code", "bin", "bin_lo", "bin_hi", "observations", "detections",
        "detection_rate", "detection_pct")


# ------------------------------------------------------ camera row counts

def camera_counts_by_condition(fact: DataFrame) -> DataFrame:
    """Camera rows per MTR class, tide level, temperature bin and month."""
    cam = fact.filter(F.col("has_camera_data"))
    cam = with_tide_level(cam, tide_quartiles(cam))
    mtr = bins.bin_ordinal(bins.MTR_BINS.column, bins.MTR_BINS.edges, "right")
    month = F.month("ts")
    dims = F.array(
        F.struct(F.lit("gate").alias("dimension"), mtr.alias("ordinal"),
                 bins.label_of(mtr, bins.MTR_BINS.labels).alias("category")),
        F.struct(F.lit("tide").alias("dimension"), F.col("tide_ordinal").alias("ordinal"),
                 F.col("tide_level").alias("category")),
        F.struct(F.lit("month").alias("dimension"), month.alias("ordinal"),
                 bins.label_of(month, bins.MONTH_ABBR).alias("category")))
    other = (cam.select("site_code", F.inline(dims)).filter(F.col("ordinal").isNotNull())
             .groupBy("site_code", "dimension", "ordinal", "category")
             .agg(F.count(F.lit(1)).alias("camera_rows")))
    # Temperature: all five bins per site, empty ones with 0.
    edges = temperature_edges(cam)
    tb = with_temperature_bin(cam.filter(F.col("air_temp_c").isNotNull()), edges)
    per_bin = tb.groupBy("site_code").agg(
        *[F.count_if(F.col("bin") == i).alias(f"n{i}") for i in range(1, 6)])
    per_bin = per_bin.join(edges, "site_code")
    temp = per_bin.select("site_code", F.inline(F.array(*[
        F.struct(F.lit("temperature").alias("dimension"), F.lit(i).alias("ordinal"),
                 F.format_string("%.1f-%.1f°C", F.col(f"e{i - 1}"), F.col(f"e{i}"))
                 .alias("category"),
                 F.col(f"n{i}").alias("camera_rows")) for i in range(1, 6)])))
    return other.unionByName(temp).select(
        "site_code", "dimension", F.col("ordinal").cast("int"), "category",
        F.col("camera_rows").cast("long"))


def camera_counts_by_calendar(fact: DataFrame) -> DataFrame:
    """Camera rows by hour, weekday (all seven listed) and month."""
    cam = fact.filter(F.col("has_camera_data"))
    hour, month = F.hour("ts"), F.month("ts")
    hm = (cam.select("site_code", F.inline(F.array(
            F.struct(F.lit("hour").alias("period"), hour.alias("ordinal"),
                     hour.cast("string").alias("label")),
            F.struct(F.lit("month").alias("period"), month.alias("ordinal"),
                     bins.label_of(month, bins.MONTH_ABBR).alias("label")))))
          .groupBy("site_code", "period", "ordinal", "label")
          .agg(F.count(F.lit(1)).alias("camera_rows")))
    wd = F.weekday("ts") + 1  # 1 = Monday
    per_site = fact.groupBy("site_code").agg(
        *[F.count_if(F.col("has_camera_data") & (wd == i)).alias(f"d{i}") for i in range(1, 8)])
    week = per_site.select("site_code", F.inline(F.array(*[
        F.struct(F.lit("weekday").alias("period"), F.lit(i).alias("ordinal"),
                 F.lit(bins.WEEKDAYS[i - 1]).alias("label"),
                 F.col(f"d{i}").alias("camera_rows")) for i in range(1, 8)])))
    return hm.unionByName(week).select(
        "site_code", "period", F.col("ordinal").cast("int"), "label",
        F.col("camera_rows").cast("long"))
