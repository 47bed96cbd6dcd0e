"""DuckDB SQL stating the result of analyses that plain SQL can express.

Each statement reads the raw tables as views named after them
(camera_photos, gate_sensor_readings, species_aliases, monitoring_sites).
The test suite runs them and compares with the Spark results.
"""

_TOKENS = ("'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', "
           "'1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', "
           "'nan', 'null'")
_WS = (r"\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}"
       r"\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")


def _num(col: str) -> str:
    pattern = (rf"^[{_WS}]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"
               rf"[{_WS}]*$")
    return f"TRY_CAST(NULLIF(regexp_extract({col}, '{pattern}', 1), '') AS DOUBLE)"


def _present(col: str) -> str:
    return f"CASE WHEN {col} IN ({_TOKENS}) THEN NULL ELSE {col} END"


def _ts(dt: str, date: str, time: str) -> str:
    d, t, x = _present(date), _present(time), _present(dt)
    return f"""CASE WHEN {x} IS NOT NULL THEN
        CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
             THEN try_strptime(replace({x}, 'T', ' '), '%Y-%m-%d %H:%M:%S') END
      ELSE
        CASE WHEN regexp_full_match({d}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
                  AND regexp_full_match({t}, '[0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}})?')
             THEN try_strptime({d} || ' ' || {t}, ['%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M']) END
      END"""


def _blank(col: str) -> str:
    return f"({_present(col)} IS NULL OR regexp_full_match({col}, '[{_WS}]*'))"


# Typed logger readings: valid times only, decimal measures, zero levels NULL.
SENSOR_READINGS_SQL = f"""
SELECT * FROM (
  SELECT site_code,
         {_ts('date_time', 'date', 'time')} AS ts,
         {_num('air_temp_c')} AS air_temp_c,
         {_num('gate_mtr_deg')} AS mtr_deg,
         {_num('gate_hinge_deg')} AS hinge_deg,
         NULLIF({_num('level_outside_m')}, 0) AS depth,
         NULLIF({_num('level_inside_m')}, 0) AS depth_inside,
         {_num('wind_kmh')} AS wind_kmh,
         ingested_at
  FROM gate_sensor_readings
) WHERE ts IS NOT NULL
"""

# Rows of the fact table with their flags: one per kept slot or empty photo
# (camera rows), plus one sensor-only row per reading time without photos.
_FACT_ROWS = f"""
photos AS (
  SELECT * FROM camera_photos QUALIFY row_number() OVER (PARTITION BY obs_id) = 1
), p AS (
  SELECT site_code, {_ts('date_time', 'date', 'time')} AS ts,
         species_1, species_2, species_3,
         coalesce({_num('species_1_count')}, 0) AS c1,
         coalesce({_num('species_count_2')}, 0) AS c2,
         coalesce({_num('species_3_count')}, 0) AS c3,
         {_present('notes_1')} AS n1, {_present('notes_2')} AS n2
  FROM photos
), v AS (SELECT * FROM p WHERE ts IS NOT NULL),
obs AS (
  SELECT site_code, ts, FALSE AS det FROM v WHERE {_blank('species_1')}
  UNION ALL
  SELECT site_code, ts, (n1 IS NULL OR n1 <> 'No animals detected') FROM v
   WHERE NOT {_blank('species_1')}
  UNION ALL
  SELECT site_code, ts, (n2 IS NULL OR n2 <> 'No animals detected') FROM v
   WHERE NOT {_blank('species_1')} AND (NOT {_blank('species_2')} OR c2 > 0)
  UNION ALL
  SELECT site_code, ts, TRUE FROM v
   WHERE NOT {_blank('species_1')} AND (NOT {_blank('species_3')} OR c3 > 0)
), rd AS (
  SELECT DISTINCT site_code, ts FROM ({SENSOR_READINGS_SQL})
), fact_rows AS (
  SELECT site_code, ts, TRUE AS cam, det FROM obs
  UNION ALL
  SELECT site_code, ts, FALSE, FALSE FROM rd
   ANTI JOIN (SELECT DISTINCT site_code, ts FROM obs) o USING (site_code, ts)
)"""

# Per-site row counts and the two frameworks' headline percentages.
METHOD_OVERVIEW_SQL = f"""
WITH {_FACT_ROWS},
tot AS (
  SELECT site_code, count(*) AS total_rows, count(*) FILTER (WHERE cam) AS camera_rows,
         count(*) FILTER (WHERE det) AS detection_rows
  FROM fact_rows GROUP BY site_code
)
SELECT site_code, total_rows, camera_rows, detection_rows,
       100.0 * (camera_rows::DOUBLE / total_rows) AS activity_pct,
       100.0 * (detection_rows::DOUBLE / total_rows) AS detection_pct_of_total,
       CASE WHEN camera_rows > 0 THEN 100.0 * (detection_rows::DOUBLE / camera_rows) END
         AS detection_pct_of_camera
FROM tot
"""

# Camera activity by hour of day and by month.
ACTIVITY_BY_TIME_SQL = f"""
WITH {_FACT_ROWS},
by_period AS (
  SELECT site_code, 'hour' AS period, CAST(hour(ts) AS INTEGER) AS value, cam FROM fact_rows
  UNION ALL
  SELECT site_code, 'month', CAST(month(ts) AS INTEGER), cam FROM fact_rows
)
SELECT site_code, period, value, count(*) AS rows,
       count(*) FILTER (WHERE cam) AS camera_rows,
       (count(*) FILTER (WHERE cam))::DOUBLE / count(*) AS activity_rate
FROM by_period GROUP BY site_code, period, value
"""

# Sonde readings of each valid-time photo, one row per parameter with a value.
WATER_QUALITY_SERIES_SQL = f"""
WITH photos AS (
  SELECT * FROM camera_photos QUALIFY row_number() OVER (PARTITION BY obs_id) = 1
), p AS (
  SELECT site_code, obs_id, {_ts('date_time', 'date', 'time')} AS ts,
         {_num('water_temp_c')} AS water_temp_c, {_num('ph')} AS ph,
         {_num('salinity_psu')} AS salinity_psu
  FROM photos
)
SELECT site_code, obs_id, ts, 'water_temp_c' AS parameter, water_temp_c AS value FROM p
 WHERE ts IS NOT NULL AND water_temp_c IS NOT NULL
UNION ALL
SELECT site_code, obs_id, ts, 'ph', ph FROM p WHERE ts IS NOT NULL AND ph IS NOT NULL
UNION ALL
SELECT site_code, obs_id, ts, 'salinity_psu', salinity_psu FROM p
 WHERE ts IS NOT NULL AND salinity_psu IS NOT NULL
"""


def _non_numeric(col: str) -> str:
    return (f"count(*) FILTER (WHERE {col} IS NOT NULL AND {col} NOT IN ({_TOKENS}) "
            f"AND {_num(col)} IS NULL)::DOUBLE AS non_numeric_{col}")


_LOGGER_FIELDS = ("air_temp_c", "gate_mtr_deg", "gate_hinge_deg", "level_outside_m",
                  "level_inside_m", "wind_kmh")

# Logger ingest counters per site, one row per metric.
SENSOR_INGEST_AUDIT_SQL = f"""
WITH r AS (SELECT *, {_ts('date_time', 'date', 'time')} AS ts FROM gate_sensor_readings),
wide AS (
  SELECT site_code, count(*)::DOUBLE AS "rows",
         count(*) FILTER (WHERE ts IS NULL)::DOUBLE AS invalid_time,
         count(DISTINCT ts)::DOUBLE AS distinct_times,
         count(*) FILTER (WHERE {_num('level_outside_m')} = 0)::DOUBLE AS zero_depth,
         count(*) FILTER (WHERE {_num('level_inside_m')} = 0)::DOUBLE AS zero_depth_inside,
         {", ".join(_non_numeric(c) for c in _LOGGER_FIELDS)}
  FROM r GROUP BY site_code
)
SELECT site_code, metric, value FROM (
  UNPIVOT wide ON "rows", invalid_time, distinct_times, zero_depth, zero_depth_inside,
  {", ".join(f"non_numeric_{c}" for c in _LOGGER_FIELDS)}
  INTO NAME metric VALUE value)
"""

# The photo sheet with species_1 set to 'Unknown' where it is blank (NULL or
# a missing token; spaces alone are not blank) and species_1_count reads as a
# number above 0.
REPAIR_BLANK_SPECIES_SQL = f"""
WITH r AS (
  SELECT *, ((species_1 IS NULL OR species_1 IN ({_TOKENS}))
             AND coalesce({_num('species_1_count')} > 0, FALSE)) AS repaired
  FROM camera_photos
)
SELECT obs_id, site_code, camera, date_time, water_temp_c,
       CASE WHEN repaired THEN 'Unknown' ELSE species_1 END AS species_1,
       notes_1, species_2, species_1_count, species_count_2, notes_2, species_3,
       species_3_count, date, time, ph, salinity_psu, ingested_at, repaired
FROM r
"""


def _title(col: str) -> str:
    """Upper-case letters after a non-letter, lower-case the others."""
    return (f"array_to_string(list_transform(regexp_extract_all({col}, "
            f"'([\\p{{Lu}}\\p{{Ll}}\\p{{Lt}}]+|[^\\p{{Lu}}\\p{{Ll}}\\p{{Lt}}]+)'), "
            f"lambda x: upper(x[1]) || lower(x[2:])), '')")


def _strip(col: str) -> str:
    return f"regexp_replace({col}, '^[{_WS}]+|[{_WS}]+$', '', 'g')"


_MEASURES = ("air_temp_c", "mtr_deg", "hinge_deg", "depth", "depth_inside", "wind_kmh")


def _fill(m: str) -> str:
    return f"""CASE WHEN {m} IS NOT NULL THEN {m}
      WHEN (pg_{m} IS NOT NULL AND g - pg_{m} <= 15) OR (ng_{m} IS NOT NULL AND ng_{m} - g <= 15) THEN
        CASE WHEN pg_{m} IS NOT NULL AND ng_{m} IS NOT NULL
             THEN (nv_{m} - pv_{m}) / (nt_{m} - pt_{m}) * (t - pt_{m}) + pv_{m}
             WHEN pg_{m} IS NOT NULL THEN pv_{m} ELSE nv_{m} END
    END AS {m}"""


def _anchors(m: str) -> str:
    before = "OVER (PARTITION BY site_code ORDER BY g ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    after = "OVER (PARTITION BY site_code ORDER BY g ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)"
    out = []
    for side, fn, win in (("p", "last_value", before), ("n", "first_value", after)):
        for tag, expr in (("g", "g"), ("t", "t"), ("v", m)):
            out.append(f"{fn}(CASE WHEN {m} IS NOT NULL THEN {expr} END IGNORE NULLS) {win} "
                       f"AS {side}{tag}_{m}")
    return ",\n         ".join(out)


# The fact table: observations on the per-site timeline of photo and reading
# times, readings averaged per time and interpolated within 15 timeline rows.
FACT_TABLE_SQL = f"""
WITH photos AS (
  SELECT * FROM camera_photos QUALIFY row_number() OVER (PARTITION BY obs_id) = 1
), v AS (
  SELECT * FROM (SELECT *, {_ts('date_time', 'date', 'time')} AS ts FROM photos)
  WHERE ts IS NOT NULL
), slots AS (
  SELECT obs_id, site_code, ts, 0 AS slot, NULL::VARCHAR AS raw, 0.0 AS count,
         'No animals detected' AS notes
  FROM v WHERE {_blank('species_1')}
  UNION ALL
  SELECT obs_id, site_code, ts, 1, {_present('species_1')},
         coalesce({_num('species_1_count')}, 0), {_present('notes_1')}
  FROM v WHERE NOT {_blank('species_1')}
  UNION ALL
  SELECT obs_id, site_code, ts, 2, {_present('species_2')},
         coalesce({_num('species_count_2')}, 0), {_present('notes_2')}
  FROM v WHERE NOT {_blank('species_1')}
   AND (NOT {_blank('species_2')} OR coalesce({_num('species_count_2')}, 0) > 0)
  UNION ALL
  SELECT obs_id, site_code, ts, 3, {_present('species_3')},
         coalesce({_num('species_3_count')}, 0), ''
  FROM v WHERE NOT {_blank('species_1')}
   AND (NOT {_blank('species_3')} OR coalesce({_num('species_3_count')}, 0) > 0)
), obs AS (
  SELECT s.obs_id, s.site_code, s.ts, s.slot,
         CASE WHEN s.slot = 0 THEN NULL
              WHEN {_blank('s.raw')} THEN 'Unknown'
              ELSE coalesce(a.canonical, {_title(_strip('s.raw'))}) END AS species,
         s.count, s.notes
  FROM slots s LEFT JOIN species_aliases a ON a.alias = lower({_strip('s.raw')})
), rd AS (
  SELECT site_code, ts, {", ".join(f"avg({m}) AS {m}" for m in _MEASURES)}
  FROM ({SENSOR_READINGS_SQL}) GROUP BY site_code, ts
), times AS (
  SELECT DISTINCT site_code, ts FROM obs UNION SELECT site_code, ts FROM rd
), tl AS (
  SELECT t.site_code, t.ts, {", ".join(f"r.{m}" for m in _MEASURES)},
         row_number() OVER (PARTITION BY t.site_code ORDER BY t.ts) AS g,
         epoch_us(t.ts) / 1e6 AS t
  FROM times t LEFT JOIN rd r USING (site_code, ts)
), anchored AS (
  SELECT *,
         {",\n         ".join(_anchors(m) for m in _MEASURES)}
  FROM tl
), filled AS (
  SELECT site_code, ts, {",\n         ".join(_fill(m) for m in _MEASURES)}
  FROM anchored
), joined AS (
  SELECT f.site_code, f.ts, o.obs_id, o.slot, o.species, o.count, o.notes,
         {", ".join(f"f.{m}" for m in _MEASURES)}
  FROM filled f LEFT JOIN obs o USING (site_code, ts)
)
SELECT site_code,
       row_number() OVER (PARTITION BY site_code ORDER BY ts, obs_id, slot) AS seq,
       ts, obs_id, slot, species, count, notes,
       {", ".join(_MEASURES)},
       obs_id IS NOT NULL AS has_camera_data,
       obs_id IS NOT NULL AND species IS NOT NULL AS animal_detected,
       obs_id IS NOT NULL AND species IS NOT NULL
         AND (notes IS NULL OR notes <> 'No animals detected') AS is_animal_detection
FROM joined
"""


def _bin_case(col: str, edges, labels, closed: str) -> str:
    parts = []
    for i, lab in enumerate(labels):
        a, b = edges[i], edges[i + 1]
        cond = (f"{col} >= {a} AND {col} < {b}" if closed == "left"
                else f"{col} > {a} AND {col} <= {b}")
        parts.append(f"WHEN {cond} THEN '{lab}'")
    return "CASE " + " ".join(parts) + " END"


_MTR = ((-1, 5, 39, 63, 88), ("Closed (0-5°)", "Partially Open (5-39°)", "Open (39-63°)",
                              "Wide Open (>63°)"))
_HINGE = ((-2, 4, 20, 35, 42), ("Closed (-2-4°)", "Partially Open (4-20°)", "Open (20-35°)",
                                "Wide Open (>35°)"))
_IMPACT = ((-1, 5, 30, 60, 90), ("Closed (0-5°)", "Partially Open (5-30°)", "Open (30-60°)",
                                 "Wide Open (>60°)"))

_CAM = "count(*) FILTER (WHERE has_camera_data)"
_DET = "count(*) FILTER (WHERE is_animal_detection)"

# Camera activity per left-closed MTR and hinge class.
ACTIVITY_BY_GATE_SQL = f"""
WITH fact AS ({FACT_TABLE_SQL}), b AS (
  SELECT site_code, 'mtr' AS gate, {_bin_case('mtr_deg', *_MTR, 'left')} AS category,
         has_camera_data FROM fact
  UNION ALL
  SELECT site_code, 'hinge', {_bin_case('hinge_deg', *_HINGE, 'left')}, has_camera_data
  FROM fact
)
SELECT site_code, gate, category, count(*) AS rows, {_CAM} AS camera_rows,
       {_CAM}::DOUBLE / count(*) AS activity_rate,
       100.0 * ({_CAM}::DOUBLE / count(*)) AS activity_pct
FROM b WHERE category IS NOT NULL GROUP BY site_code, gate, category
"""

# Camera activity per coarse right-closed MTR class, all four classes listed.
GATE_IMPACT_SQL = f"""
WITH fact AS ({FACT_TABLE_SQL}),
labels AS (SELECT * FROM (VALUES
  {", ".join(f"('{lab}', {_IMPACT[0][i]}, {_IMPACT[0][i + 1]})"
             for i, lab in enumerate(_IMPACT[1]))}) l(category, lo, hi)),
sites AS (SELECT DISTINCT site_code FROM fact)
SELECT s.site_code, l.category, count(f.site_code) AS rows,
       count(f.site_code) FILTER (WHERE f.has_camera_data) AS camera_rows,
       CASE WHEN count(f.site_code) > 0
            THEN (count(f.site_code) FILTER (WHERE f.has_camera_data))::DOUBLE
                 / count(f.site_code) END AS activity_rate
FROM sites s CROSS JOIN labels l
LEFT JOIN fact f ON f.site_code = s.site_code AND f.mtr_deg > l.lo AND f.mtr_deg <= l.hi
GROUP BY s.site_code, l.category
"""

# Per-site camera performance counters and percentages.
CAMERA_PERFORMANCE_SQL = f"""
WITH fact AS ({FACT_TABLE_SQL})
SELECT site_code, {_CAM} AS camera_rows,
       count(*) FILTER (WHERE NOT has_camera_data) AS sensor_only_rows,
       count(*) FILTER (WHERE depth IS NULL) AS missing_depth_rows,
       count(*) FILTER (WHERE depth IS NOT NULL) AS valid_depth_rows,
       100.0 * ({_CAM}::DOUBLE / count(*)) AS activity_pct,
       CASE WHEN {_CAM} > 0 THEN 100.0 * ({_DET}::DOUBLE / {_CAM}) ELSE 0.0 END
         AS detection_pct
FROM fact GROUP BY site_code
"""

# Activity beside detection efficiency per right-closed MTR class.
COMPARE_GATE_RATES_SQL = f"""
WITH fact AS ({FACT_TABLE_SQL}), b AS (
  SELECT *, {_bin_case('mtr_deg', *_MTR, 'right')} AS category FROM fact
)
SELECT site_code, category, count(*) AS rows, {_CAM} AS camera_rows, {_DET} AS detections,
       100.0 * ({_CAM}::DOUBLE / count(*)) AS activity_pct,
       100.0 * ({_DET}::DOUBLE / {_CAM}) AS detection_pct
FROM b WHERE category IS NOT NULL GROUP BY site_code, category HAVING {_CAM} > 0
"""


_PLAIN = ("Closed", "Partially Open", "Open", "Wide Open")
_PHASE_LABELS = tuple(f"{i / 12:.2f}-{(i + 1) / 12:.2f}" for i in range(12))


def _phase_case(col: str) -> str:
    parts = []
    for i, lab in enumerate(_PHASE_LABELS):
        lo, hi = f"({i} * (1.0 / 12))", ("1.0" if i == 11 else f"({i + 1} * (1.0 / 12))")
        cond = f"{col} >= {lo} AND {col} <= {hi}" if i == 0 else f"{col} > {lo} AND {col} <= {hi}"
        parts.append(f"WHEN {cond} THEN '{lab}'")
    return "CASE " + " ".join(parts) + " END"


# The fact table plus tidal change, tidal state, gate classes and combinations
# and tidal phase.
ENRICHED_SQL = f"""
WITH fact AS ({FACT_TABLE_SQL}),
stats AS (
  SELECT site_code, median(depth) AS med, min(depth) AS lo, max(depth) AS hi
  FROM fact GROUP BY site_code
), c AS (
  SELECT f.*, 2.0 * (depth - lag(depth) OVER (PARTITION BY f.site_code ORDER BY seq))
           AS tidal_change_m_hr,
         {_bin_case('mtr_deg', _MTR[0], _PLAIN, 'right')} AS mtr_class,
         {_bin_case('hinge_deg', _HINGE[0], _PLAIN, 'right')} AS hinge_class,
         CASE WHEN depth IS NOT NULL AND s.hi <> s.lo
              THEN asin(2.0 * ((depth - s.lo) / (s.hi - s.lo)) - 1.0) / pi() + 0.5 END
           AS tidal_phase,
         s.med
  FROM fact f JOIN stats s USING (site_code)
)
SELECT * EXCLUDE (med),
       CASE WHEN tidal_change_m_hr IS NULL THEN 'Unknown'
            WHEN tidal_change_m_hr > 0.05 THEN 'Rising'
            WHEN tidal_change_m_hr < -0.05 THEN 'Falling'
            WHEN depth >= med THEN 'High Slack' ELSE 'Low Slack' END AS tidal_state,
       CASE WHEN 'Wide Open' IN (mtr_class, hinge_class) THEN 'Wide Open'
            WHEN 'Open' IN (mtr_class, hinge_class) THEN 'Open'
            WHEN 'Partially Open' IN (mtr_class, hinge_class) THEN 'Partially Open'
            WHEN mtr_class = 'Closed' AND hinge_class = 'Closed' THEN 'Closed'
            ELSE 'Other' END AS simple_gate_state,
       CASE WHEN mtr_class = 'Closed' AND hinge_class = 'Closed' THEN 'MTR Closed & Hinge Closed'
            WHEN mtr_class = 'Partially Open' AND hinge_class = 'Closed'
              THEN 'MTR Partially Open & Hinge Closed'
            WHEN mtr_class = 'Partially Open' AND hinge_class IN ('Partially Open', 'Open')
              THEN 'MTR Partially Open & Hinge Partially/Open'
            WHEN mtr_class = 'Open' AND hinge_class = 'Wide Open' THEN 'MTR Open & Hinge Wide Open'
            WHEN mtr_class = 'Wide Open' THEN 'MTR Wide Open'
            ELSE 'Other' END AS specific_gate_combo,
       {_phase_case('tidal_phase')} AS phase_bin
FROM c
"""

ENRICH_FACT_TABLE_SQL = f"""
SELECT site_code, seq, tidal_change_m_hr, tidal_state, mtr_class, hinge_class,
       simple_gate_state, specific_gate_combo, tidal_phase, phase_bin
FROM ({ENRICHED_SQL})
"""

# Detection rate over all rows in each known tidal state (4 decimals, half-even).
DETECTION_BY_TIDAL_STATE_SQL = f"""
SELECT site_code, tidal_state, count(*) AS total_observations, {_DET} AS detections,
       round_even({_DET}::DOUBLE / count(*), 4) AS detection_rate
FROM ({ENRICHED_SQL}) WHERE tidal_state <> 'Unknown' GROUP BY site_code, tidal_state
"""

# Detection rate in each twelfth of the tidal phase.
DETECTION_BY_PHASE_SQL = f"""
SELECT site_code, phase_bin, count(*) AS observations, {_DET} AS detections,
       {_DET}::DOUBLE / count(*) AS detection_rate
FROM ({ENRICHED_SQL}) WHERE phase_bin IS NOT NULL GROUP BY site_code, phase_bin
"""

# Camera activity in low, mid and high water (quartiles of each site's depths).
ACTIVITY_BY_TIDE_LEVEL_SQL = f"""
WITH fact AS ({FACT_TABLE_SQL}),
q AS (SELECT site_code, quantile_cont(depth, 0.25) AS q25, quantile_cont(depth, 0.75) AS q75
      FROM fact WHERE depth IS NOT NULL GROUP BY site_code HAVING q25 <> q75),
l AS (
  SELECT f.site_code, f.has_camera_data,
         CASE WHEN depth <= q25 THEN 'Low Tide' WHEN depth <= q75 THEN 'Mid Tide'
              ELSE 'High Tide' END AS tide_level
  FROM fact f JOIN q USING (site_code) WHERE depth IS NOT NULL
)
SELECT site_code, tide_level, count(*) AS rows, {_CAM} AS camera_rows,
       {_CAM}::DOUBLE / count(*) AS activity_rate,
       100.0 * ({_CAM}::DOUBLE / count(*)) AS activity_pct
FROM l GROUP BY site_code, tide_level
"""

# Detection percentage per left-closed gate class and each of the four states.
GATE_TIDE_MATRIX_SQL = f"""
WITH e AS (SELECT * FROM ({ENRICHED_SQL}) WHERE tidal_state <> 'Unknown'),
b AS (
  SELECT site_code, 'mtr' AS gate, {_bin_case('mtr_deg', *_MTR, 'left')} AS category,
         tidal_state, is_animal_detection FROM e
  UNION ALL
  SELECT site_code, 'hinge', {_bin_case('hinge_deg', *_HINGE, 'left')}, tidal_state,
         is_animal_detection FROM e
), cats AS (SELECT DISTINCT site_code, gate, category FROM b WHERE category IS NOT NULL),
states AS (SELECT * FROM (VALUES ('Rising'), ('Falling'), ('High Slack'), ('Low Slack')) s(tidal_state))
SELECT c.site_code, c.gate, c.category, s.tidal_state, count(b.site_code) AS observations,
       count(b.site_code) FILTER (WHERE b.is_animal_detection) AS detections,
       CASE WHEN count(b.site_code) > 0
            THEN 100.0 * (count(b.site_code) FILTER (WHERE b.is_animal_detection))
                 / count(b.site_code) ELSE 0.0 END AS detection_pct
FROM cats c CROSS JOIN states s
LEFT JOIN b ON b.site_code = c.site_code AND b.gate = c.gate AND b.category = c.category
           AND b.tidal_state = s.tidal_state
GROUP BY c.site_code, c.gate, c.category, s.tidal_state
"""


_D = f"(SELECT * FROM ({FACT_TABLE_SQL}) WHERE is_animal_detection)"

# Per site and species: individuals (NULL count as 1) and detection rows.
SPECIES_SUMMARY_SQL = f"""
SELECT site_code, species, sum(coalesce(count, 1.0)) AS total_count,
       count(*) AS detection_events
FROM {_D} GROUP BY site_code, species
"""

# The species summary with events as a share of the site's camera rows.
SPECIES_DETECTION_RATES_SQL = f"""
WITH fact AS ({FACT_TABLE_SQL}),
cam AS (SELECT site_code, {_CAM} AS n FROM fact GROUP BY site_code),
s AS (SELECT site_code, species, sum(coalesce(count, 1.0)) AS total_count,
             count(*) AS detection_events
      FROM fact WHERE is_animal_detection GROUP BY site_code, species)
SELECT s.site_code, s.species, s.total_count, s.detection_events,
       100.0 * s.detection_events / cam.n AS detection_rate_pct
FROM s JOIN cam USING (site_code)
"""

# Top 10 species per site by detection rows, ties by name.
TOP_SPECIES_BY_EVENTS_SQL = f"""
SELECT * FROM (
  SELECT site_code,
         CAST(row_number() OVER (PARTITION BY site_code ORDER BY count(*) DESC, species)
              AS INTEGER) AS rank,
         species, count(*) AS events
  FROM {_D} GROUP BY site_code, species
) WHERE rank <= 10
"""

# Top 15 species per site by individuals counted, ties by name.
TOP_SPECIES_BY_COUNT_SQL = f"""
SELECT * FROM (
  SELECT site_code,
         CAST(row_number() OVER (PARTITION BY site_code
                                 ORDER BY sum(coalesce(count, 1.0)) DESC, species)
              AS INTEGER) AS rank,
         species, sum(coalesce(count, 1.0)) AS total_count, count(*) AS detection_events
  FROM {_D} GROUP BY site_code, species
) WHERE rank <= 15
"""

# Distinct detected species per site, sorted by code point.
SPECIES_RICHNESS_SQL = f"""
SELECT site_code, count(DISTINCT species) AS n_species,
       list_sort(list(DISTINCT species)) AS species_list
FROM {_D} GROUP BY site_code
"""

# Detection rate among camera rows per gate class, under both closures.
DETECTION_BY_GATE_SQL = f"""
WITH c AS (SELECT * FROM ({FACT_TABLE_SQL}) WHERE has_camera_data), b AS (
  SELECT site_code, 'mtr' AS gate, 'left' AS closed,
         {_bin_case('mtr_deg', *_MTR, 'left')} AS category, is_animal_detection FROM c
  UNION ALL
  SELECT site_code, 'mtr', 'right', {_bin_case('mtr_deg', *_MTR, 'right')},
         is_animal_detection FROM c
  UNION ALL
  SELECT site_code, 'hinge', 'left', {_bin_case('hinge_deg', *_HINGE, 'left')},
         is_animal_detection FROM c
  UNION ALL
  SELECT site_code, 'hinge', 'right', {_bin_case('hinge_deg', *_HINGE, 'right')},
         is_animal_detection FROM c
)
SELECT site_code, gate, closed, category, count(*) AS observations, {_DET} AS detections,
       {_DET}::DOUBLE / count(*) AS detection_rate,
       100.0 * ({_DET}::DOUBLE / count(*)) AS detection_pct
FROM b WHERE category IS NOT NULL GROUP BY site_code, gate, closed, category
"""

# Detection percentage per gate state (simple, specific) and tidal state,
# rounded half-even to two decimals.
GATE_COMBO_TIDE_MATRIX_SQL = f"""
WITH e AS (SELECT * FROM ({ENRICHED_SQL}) WHERE tidal_state <> 'Unknown'),
b AS (
  SELECT site_code, 'simple' AS grouping, simple_gate_state AS gate_state, tidal_state,
         is_animal_detection FROM e
  UNION ALL
  SELECT site_code, 'specific', specific_gate_combo, tidal_state, is_animal_detection FROM e
), cats AS (SELECT DISTINCT site_code, grouping, gate_state FROM b),
states AS (SELECT * FROM (VALUES ('Rising'), ('Falling'), ('High Slack'), ('Low Slack')) s(tidal_state))
SELECT c.site_code, c.grouping, c.gate_state, s.tidal_state,
       count(b.site_code) AS observations,
       count(b.site_code) FILTER (WHERE b.is_animal_detection) AS detections,
       CASE WHEN count(b.site_code) > 0
            THEN round_even(100.0 * (count(b.site_code) FILTER (WHERE b.is_animal_detection))
                            / count(b.site_code), 2) ELSE 0.0 END AS detection_pct
FROM cats c CROSS JOIN states s
LEFT JOIN b ON b.site_code = c.site_code AND b.grouping = c.grouping
           AND b.gate_state = c.gate_state AND b.tidal_state = s.tidal_state
GROUP BY c.site_code, c.grouping, c.gate_state, s.tidal_state
"""


# Photo times with more than one observation row; the busiest (earliest on
# ties) marked per site.
MULTI_SPECIES_ROWS_SQL = f"""
WITH per AS (
  SELECT site_code, ts, count(*) AS rows FROM ({FACT_TABLE_SQL})
  WHERE has_camera_data GROUP BY site_code, ts HAVING count(*) > 1
)
SELECT site_code, ts, rows,
       row_number() OVER (PARTITION BY site_code ORDER BY rows DESC, ts) = 1 AS busiest
FROM per
"""

# Detections per estuary and species over the listed sites.
ESTUARY_SPECIES_SUMMARY_SQL = f"""
WITH d AS (SELECT d.*, m.estuary FROM {_D} d JOIN monitoring_sites m USING (site_code)),
n AS (SELECT estuary, count(*) AS n_sites FROM monitoring_sites GROUP BY estuary)
SELECT d.estuary, species, count(*) AS events, sum(coalesce(count, 1.0)) AS individuals,
       count(DISTINCT site_code) AS sites,
       count(DISTINCT site_code)::DOUBLE / n.n_sites AS site_share
FROM d JOIN n USING (estuary) GROUP BY d.estuary, species, n.n_sites
"""

# One line per listed site with counts, percentages, richness and top species.
SITE_SCORECARD_SQL = f"""
WITH fact AS ({FACT_TABLE_SQL}),
o AS (SELECT site_code, count(*) AS total_rows, {_CAM} AS camera_rows,
             {_DET} AS detection_rows FROM fact GROUP BY site_code),
r AS (SELECT site_code, count(DISTINCT species) AS n_species FROM fact
      WHERE is_animal_detection GROUP BY site_code),
t AS (SELECT site_code, species AS top_species FROM (
        SELECT site_code, species,
               row_number() OVER (PARTITION BY site_code ORDER BY count(*) DESC, species) AS k
        FROM fact WHERE is_animal_detection GROUP BY site_code, species) WHERE k = 1)
SELECT m.site_code, m.site_name, m.estuary,
       coalesce(o.total_rows, 0) AS total_rows, coalesce(o.camera_rows, 0) AS camera_rows,
       coalesce(o.detection_rows, 0) AS detection_rows,
       100.0 * (o.camera_rows::DOUBLE / o.total_rows) AS activity_pct,
       CASE WHEN o.camera_rows > 0 THEN 100.0 * (o.detection_rows::DOUBLE / o.camera_rows) END
         AS detection_pct_of_camera,
       coalesce(r.n_species, 0) AS n_species, t.top_species
FROM monitoring_sites m LEFT JOIN o USING (site_code) LEFT JOIN r USING (site_code)
LEFT JOIN t USING (site_code)
"""

# Three hours of day with the highest activity rate per site.
PEAK_HOURS_SQL = f"""
SELECT site_code, rank, hour, activity_rate FROM (
  SELECT site_code, CAST(row_number() OVER (PARTITION BY site_code
                                            ORDER BY activity_rate DESC, value) AS INTEGER)
           AS rank, value AS hour, activity_rate
  FROM ({ACTIVITY_BY_TIME_SQL}) WHERE period = 'hour'
) WHERE rank <= 3
"""

# Phase bin with the highest detection rate, for sites with detections.
PEAK_PHASE_SQL = f"""
SELECT site_code, phase_bin, detection_rate FROM (
  SELECT *, row_number() OVER (PARTITION BY site_code ORDER BY detection_rate DESC, phase_bin)
              AS k,
         sum(detections) OVER (PARTITION BY site_code) AS d
  FROM ({DETECTION_BY_PHASE_SQL})
) WHERE k = 1 AND d > 0
"""

# Both species summaries side by side.
SPECIES_METHOD_COMPARISON_SQL = f"""
SELECT site_code, species, total_count AS total_count_camera_activity,
       detection_events AS detection_events_camera_activity,
       total_count AS total_count_detection_efficiency,
       detection_events AS detection_events_detection_efficiency,
       detection_rate_pct AS detection_rate_pct_detection_efficiency
FROM ({SPECIES_DETECTION_RATES_SQL})
"""

# Eight most detected species per site plus 'Others', with shares.
SPECIES_SHARE_WITH_OTHERS_SQL = f"""
WITH e AS (
  SELECT site_code, species, count(*) AS events,
         row_number() OVER (PARTITION BY site_code ORDER BY count(*) DESC, species) AS k
  FROM {_D} GROUP BY site_code, species
), t AS (SELECT site_code, sum(events) AS total FROM e GROUP BY site_code)
SELECT e.site_code, species, events, events::DOUBLE / total AS share
FROM e JOIN t USING (site_code) WHERE k <= 8
UNION ALL
SELECT e.site_code, 'Others', CAST(sum(events) AS BIGINT), sum(events)::DOUBLE / any_value(total)
FROM e JOIN t USING (site_code) WHERE k > 8 GROUP BY e.site_code HAVING sum(events) > 0
"""

# Detection rate among camera rows by tide level (quartiles of camera rows).
DETECTION_BY_TIDE_LEVEL_SQL = f"""
WITH c AS (SELECT * FROM ({FACT_TABLE_SQL}) WHERE has_camera_data),
q AS (SELECT site_code, quantile_cont(depth, 0.25) AS q25, quantile_cont(depth, 0.75) AS q75
      FROM c WHERE depth IS NOT NULL GROUP BY site_code HAVING q25 <> q75),
l AS (
  SELECT c.site_code, c.is_animal_detection,
         CASE WHEN depth <= q25 THEN 'Low Tide' WHEN depth <= q75 THEN 'Mid Tide'
              ELSE 'High Tide' END AS tide_level
  FROM c JOIN q USING (site_code) WHERE depth IS NOT NULL
)
SELECT site_code, tide_level, count(*) AS observations, {_DET} AS detections,
       {_DET}::DOUBLE / count(*) AS detection_rate,
       100.0 * ({_DET}::DOUBLE / count(*)) AS detection_pct
FROM l GROUP BY site_code, tide_level
"""

# Camera rows by hour, weekday (all seven, Monday first) and month.
CAMERA_COUNTS_BY_CALENDAR_SQL = f"""
WITH fact AS ({FACT_TABLE_SQL}),
c AS (SELECT * FROM fact WHERE has_camera_data),
days AS (SELECT * FROM (VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'),
                               (4, 'Thursday'), (5, 'Friday'), (6, 'Saturday'), (7, 'Sunday'))
         d(ordinal, label)),
sites AS (SELECT DISTINCT site_code FROM fact),
months AS (SELECT * FROM (VALUES (1, 'Jan'), (2, 'Feb'), (3, 'Mar'), (4, 'Apr'), (5, 'May'),
                                 (6, 'Jun'), (7, 'Jul'), (8, 'Aug'), (9, 'Sep'), (10, 'Oct'),
                                 (11, 'Nov'), (12, 'Dec')) m(ordinal, label))
SELECT site_code, 'hour' AS period, CAST(hour(ts) AS INTEGER) AS ordinal,
       CAST(hour(ts) AS VARCHAR) AS label, count(*) AS camera_rows
FROM c GROUP BY site_code, hour(ts)
UNION ALL
SELECT s.site_code, 'weekday', d.ordinal, d.label, count(c.site_code)
FROM sites s CROSS JOIN days d
LEFT JOIN c ON c.site_code = s.site_code AND isodow(c.ts) = d.ordinal
GROUP BY s.site_code, d.ordinal, d.label
UNION ALL
SELECT site_code, 'month', CAST(month(ts) AS INTEGER), m.label, count(*)
FROM c JOIN months m ON m.ordinal = month(c.ts) GROUP BY site_code, month(ts), m.label
"""


# Each fact row's MTR and hinge classes and their named combination.
SPECIFIC_GATE_COMBO_SQL = f"""
SELECT site_code, seq, mtr_class, hinge_class, specific_gate_combo AS combo
FROM ({ENRICHED_SQL})
"""

# Centred 25-row mean of depth; NULL unless all 25 rows exist with a depth.
SMOOTH_DEPTH_SQL = f"""
SELECT site_code, seq,
       CASE WHEN count(depth) OVER w = 25 THEN avg(depth) OVER w END AS depth_smoothed
FROM ({FACT_TABLE_SQL})
WINDOW w AS (PARTITION BY site_code ORDER BY seq ROWS BETWEEN 12 PRECEDING AND 12 FOLLOWING)
"""

# Detection rate by phase bin as a closed loop of angles.
PHASE_POLAR_SERIES_SQL = f"""
WITH p AS (
  SELECT site_code, CAST(row_number() OVER (PARTITION BY site_code ORDER BY phase_bin)
                         AS INTEGER) AS point,
         phase_bin, 360.0 * CAST(split_part(phase_bin, '-', 1) AS DOUBLE) AS angle,
         detection_rate
  FROM ({DETECTION_BY_PHASE_SQL})
)
SELECT * FROM p
UNION ALL
SELECT p.site_code, CAST(n.n + 1 AS INTEGER), p.phase_bin, p.angle, p.detection_rate
FROM p JOIN (SELECT site_code, max(point) AS n FROM p GROUP BY site_code) n USING (site_code)
WHERE p.point = 1
"""

# Share of each top-10 species' known-state detections in each tidal state.
SPECIES_TIDE_PREFERENCES_SQL = f"""
WITH p AS (SELECT * FROM ({ENRICHED_SQL})
           WHERE is_animal_detection AND tidal_state <> 'Unknown'),
top AS (SELECT site_code, species, total FROM (
          SELECT site_code, species, count(*) AS total,
                 row_number() OVER (PARTITION BY site_code ORDER BY count(*) DESC, species) AS k
          FROM p GROUP BY site_code, species) WHERE k <= 10),
states AS (SELECT * FROM (VALUES ('Rising'), ('Falling'), ('High Slack'), ('Low Slack')) s(tidal_state))
SELECT t.site_code, t.species, s.tidal_state, count(p.site_code) AS events,
       100.0 * count(p.site_code) / any_value(t.total) AS pct
FROM top t CROSS JOIN states s
LEFT JOIN p ON p.site_code = t.site_code AND p.species = t.species
           AND p.tidal_state = s.tidal_state
GROUP BY t.site_code, t.species, s.tidal_state
"""

# Fact-table counters per site, one row per metric.
COMBINE_AUDIT_SQL = f"""
WITH wide AS (
  SELECT site_code, count(*)::DOUBLE AS "rows", count(DISTINCT ts)::DOUBLE AS distinct_times,
         (count(*) FILTER (WHERE animal_detected))::DOUBLE AS camera_rows_with_animals,
         (count(*) FILTER (WHERE has_camera_data AND NOT animal_detected))::DOUBLE
           AS camera_rows_without_animals,
         CASE WHEN {_CAM} > 0 THEN {_DET}::DOUBLE / {_CAM} END AS detection_rate,
         (count(*) FILTER (WHERE depth IS NULL))::DOUBLE AS null_depth_rows,
         (count(*) FILTER (WHERE tidal_state = 'Unknown'))::DOUBLE AS unknown_tidal_rows
  FROM ({ENRICHED_SQL}) GROUP BY site_code
)
SELECT site_code, metric, value FROM (
  UNPIVOT wide ON "rows", distinct_times, camera_rows_with_animals,
  camera_rows_without_animals, detection_rate, null_depth_rows, unknown_tidal_rows
  INTO NAME metric VALUE value)
"""


def _temperature_sql(population: str, num: str, den_name: str, num_name: str,
                     rate_name: str, pct_name: str) -> str:
    """Five equal-width right-closed air-temperature bins over a population."""
    return f"""
WITH c AS ({population}),
mm AS (SELECT site_code, min(air_temp_c) AS lo, max(air_temp_c) AS hi FROM c
       WHERE air_temp_c IS NOT NULL GROUP BY site_code),
se AS (SELECT *, CASE WHEN lo = hi THEN (CASE WHEN lo = 0 THEN lo - 0.001
                                              ELSE lo - abs(lo) * 0.001 END) ELSE lo END AS a,
                 CASE WHEN lo = hi THEN (CASE WHEN hi = 0 THEN hi + 0.001
                                              ELSE hi + abs(hi) * 0.001 END) ELSE hi END AS z
       FROM mm),
e AS (SELECT site_code,
             CASE WHEN lo = hi THEN a ELSE 0.0 * ((z - a) / 5.0) + a - (hi - lo) * 0.001 END AS e0,
             1.0 * ((z - a) / 5.0) + a AS e1, 2.0 * ((z - a) / 5.0) + a AS e2,
             3.0 * ((z - a) / 5.0) + a AS e3, 4.0 * ((z - a) / 5.0) + a AS e4, z AS e5
      FROM se),
b AS (
  SELECT c.*, CASE WHEN air_temp_c > e0 AND air_temp_c <= e1 THEN 1
                   WHEN air_temp_c > e1 AND air_temp_c <= e2 THEN 2
                   WHEN air_temp_c > e2 AND air_temp_c <= e3 THEN 3
                   WHEN air_temp_c > e3 AND air_temp_c <= e4 THEN 4
                   WHEN air_temp_c > e4 AND air_temp_c <= e5 THEN 5 END AS bin,
         e0, e1, e2, e3, e4, e5
  FROM c JOIN e USING (site_code) WHERE air_temp_c IS NOT NULL
)
SELECT site_code, bin, [e0, e1, e2, e3, e4][bin] AS bin_lo, [e1, e2, e3, e4, e5][bin] AS bin_hi,
       count(*) AS {den_name}, count(*) FILTER (WHERE {num}) AS {num_name},
       (count(*) FILTER (WHERE {num}))::DOUBLE / count(*) AS {rate_name},
       100.0 * ((count(*) FILTER (WHERE {num}))::DOUBLE / count(*)) AS {pct_name}
FROM b WHERE bin IS NOT NULL GROUP BY ALL
"""


ACTIVITY_BY_TEMPERATURE_SQL = _temperature_sql(
    f"SELECT * FROM ({FACT_TABLE_SQL})", "has_camera_data", "rows", "camera_rows",
    "activity_rate", "activity_pct")
DETECTION_BY_TEMPERATURE_SQL = _temperature_sql(
    f"SELECT * FROM ({FACT_TABLE_SQL}) WHERE has_camera_data AND air_temp_c IS NOT NULL",
    "is_animal_detection", "observations", "detections", "detection_rate", "detection_pct")


_SLOT_ROWS = f"""
photos AS (
  SELECT * FROM camera_photos QUALIFY row_number() OVER (PARTITION BY obs_id) = 1
), v AS (
  SELECT * FROM (SELECT *, {_ts('date_time', 'date', 'time')} AS ts FROM photos)
  WHERE ts IS NOT NULL
), slots AS (
  SELECT *, 0 AS slot, NULL::VARCHAR AS raw, 0.0 AS cnt, 'No animals detected' AS nts
  FROM v WHERE {_blank('species_1')}
  UNION ALL
  SELECT *, 1, {_present('species_1')}, coalesce({_num('species_1_count')}, 0),
         {_present('notes_1')}
  FROM v WHERE NOT {_blank('species_1')}
  UNION ALL
  SELECT *, 2, {_present('species_2')}, coalesce({_num('species_count_2')}, 0),
         {_present('notes_2')}
  FROM v WHERE NOT {_blank('species_1')}
   AND (NOT {_blank('species_2')} OR coalesce({_num('species_count_2')}, 0) > 0)
  UNION ALL
  SELECT *, 3, {_present('species_3')}, coalesce({_num('species_3_count')}, 0), ''
  FROM v WHERE NOT {_blank('species_1')}
   AND (NOT {_blank('species_3')} OR coalesce({_num('species_3_count')}, 0) > 0)
), named AS (
  SELECT s.*, CASE WHEN s.slot = 0 THEN NULL
                   WHEN {_blank('s.raw')} THEN 'Unknown'
                   ELSE coalesce(a.canonical, {_title(_strip('s.raw'))}) END AS species
  FROM slots s LEFT JOIN species_aliases a ON a.alias = lower({_strip('s.raw')})
)"""

# Typed observations: one row per kept slot or per empty photo.
OBSERVATIONS_SQL = f"""
WITH {_SLOT_ROWS}
SELECT obs_id, slot, site_code, {_present('camera')} AS camera, ts, species, cnt AS count,
       nts AS notes, {_num('water_temp_c')} AS water_temp_c, {_num('ph')} AS ph,
       {_num('salinity_psu')} AS salinity_psu
FROM named
"""

# Every raw spelling of kept slots with its standard name, rows and sites.
SPECIES_NAME_MAP_SQL = f"""
WITH {_SLOT_ROWS}
SELECT CASE WHEN {_blank('raw')} THEN '' ELSE raw END AS raw_species,
       any_value(species) AS species, count(*) AS rows, count(DISTINCT site_code) AS sites
FROM named WHERE slot > 0 GROUP BY 1
"""

# Pairs among the top 20 species by count whose names differ only in case.
CASE_DUPLICATE_SPECIES_SQL = f"""
WITH t AS (
  SELECT * FROM (
    SELECT site_code, species,
           CAST(row_number() OVER (PARTITION BY site_code
                                   ORDER BY sum(coalesce(count, 1.0)) DESC, species)
                AS INTEGER) AS rank
    FROM {_D} GROUP BY site_code, species) WHERE rank <= 20
)
SELECT a.site_code, a.species AS species_a, b.species AS species_b, a.rank AS rank_a,
       b.rank AS rank_b
FROM t a JOIN t b ON a.site_code = b.site_code AND lower(a.species) = lower(b.species)
WHERE a.rank < b.rank AND a.species <> b.species
"""

# Highest cell of each gate x tidal-state matrix per site, if above 0.
PEAK_CONDITION_SQL = f"""
WITH cells AS (
  SELECT site_code, gate AS matrix, category, tidal_state, detection_pct,
         CASE {" ".join(f"WHEN category = '{lab}' THEN {i + 1}"
                        for spec in (_MTR, _HINGE) for i, lab in enumerate(spec[1]))} END AS o
  FROM ({GATE_TIDE_MATRIX_SQL})
  UNION ALL
  SELECT site_code, grouping, gate_state, tidal_state, detection_pct, NULL
  FROM ({GATE_COMBO_TIDE_MATRIX_SQL})
)
SELECT site_code, matrix, category, tidal_state, detection_pct FROM (
  SELECT *, row_number() OVER (PARTITION BY site_code, matrix
                               ORDER BY detection_pct DESC, o NULLS LAST, category, tidal_state)
              AS k
  FROM cells WHERE detection_pct > 0
) WHERE k = 1
"""


_PAIRS = (("ph", "salinity_psu"), ("ph", "water_temp_c"), ("salinity_psu", "water_temp_c"))

# Pairwise-complete Pearson correlations of the sonde readings per site.
WATER_QUALITY_CORRELATION_SQL = f"""
WITH w AS (
  PIVOT ({WATER_QUALITY_SERIES_SQL}) ON parameter IN ('ph', 'salinity_psu', 'water_temp_c')
  USING any_value(value) GROUP BY site_code, obs_id
), per AS (
  SELECT site_code, count(ph) AS n_ph, count(salinity_psu) AS n_salinity_psu,
         count(water_temp_c) AS n_water_temp_c,
         {", ".join(f"count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n_{a}__{b}, "
                    f"corr({a}, {b}) AS r_{a}__{b}, "
                    f"stddev_samp({a}) FILTER (WHERE {b} IS NOT NULL) AS sa_{a}__{b}, "
                    f"stddev_samp({b}) FILTER (WHERE {a} IS NOT NULL) AS sb_{a}__{b}"
                    for a, b in _PAIRS)}
  FROM w GROUP BY site_code
)
{" UNION ALL ".join(
    f"SELECT site_code, '{a}' AS param_a, '{b}' AS param_b, n_{a}__{b} AS n, "
    f"CASE WHEN n_{a}__{b} >= 2 AND sa_{a}__{b} > 0 AND sb_{a}__{b} > 0 THEN r_{a}__{b} END AS r "
    f"FROM per WHERE n_{a} > 0 AND n_{b} > 0" for a, b in _PAIRS)}
"""


# Detection events of each site's eight most detected species by MTR class
# (right-closed) and by tide level (quartiles of all the site's rows).
SPECIES_CONDITION_CROSSTAB_SQL = f"""
WITH fact AS ({FACT_TABLE_SQL}),
q AS (SELECT site_code, quantile_cont(depth, 0.25) AS q25, quantile_cont(depth, 0.75) AS q75
      FROM fact WHERE depth IS NOT NULL GROUP BY site_code HAVING q25 <> q75),
top AS (SELECT site_code, species FROM (
          SELECT site_code, species,
                 row_number() OVER (PARTITION BY site_code ORDER BY count(*) DESC, species) AS k
          FROM fact WHERE is_animal_detection GROUP BY site_code, species) WHERE k <= 8),
d AS (SELECT f.*, q.q25, q.q75 FROM fact f JOIN top USING (site_code, species)
      LEFT JOIN q USING (site_code) WHERE f.is_animal_detection),
b AS (
  SELECT site_code, species, 'gate' AS dimension,
         {_bin_case('mtr_deg', *_MTR, 'right')} AS category FROM d
  UNION ALL
  SELECT site_code, species, 'tide',
         CASE WHEN q25 IS NULL OR depth IS NULL THEN NULL
              WHEN depth <= q25 THEN 'Low Tide' WHEN depth <= q75 THEN 'Mid Tide'
              ELSE 'High Tide' END FROM d
)
SELECT site_code, species, dimension, category, count(*) AS events
FROM b WHERE category IS NOT NULL GROUP BY site_code, species, dimension, category
"""


# Per (site, ts): mean of each measure over every valid-time reading.
READING_MEANS_SQL = f"""
SELECT site_code, ts, {", ".join(f"avg({m}) AS {m}" for m in _MEASURES)},
       count(*) AS readings
FROM ({SENSOR_READINGS_SQL}) GROUP BY site_code, ts
"""

# Detections per site, calendar day and species: rows and individuals.
DAILY_DETECTIONS_SQL = f"""
SELECT site_code, CAST(ts AS DATE) AS day, species, count(*) AS events,
       sum(count) AS individuals
FROM ({OBSERVATIONS_SQL})
WHERE species IS NOT NULL AND (notes IS NULL OR notes <> 'No animals detected')
GROUP BY site_code, CAST(ts AS DATE), species
"""

_ANIMALS = f"""
animals AS (
  SELECT * FROM ({OBSERVATIONS_SQL})
  WHERE species IS NOT NULL AND notes IS DISTINCT FROM 'No animals detected')
"""

# Photos of one species at one camera, merged unless 30 minutes passed without one.
INDEPENDENT_VISITS_SQL = f"""
WITH {_ANIMALS},
marked AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER w < INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
  FROM animals WINDOW w AS (PARTITION BY site_code, camera, species ORDER BY ts, obs_id, slot)),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY site_code, camera, species ORDER BY ts, obs_id, slot
                              ROWS UNBOUNDED PRECEDING) AS visit
  FROM marked),
photos AS (
  SELECT site_code, camera, species, visit, obs_id, min(ts) AS ts, sum(count) AS seen
  FROM numbered GROUP BY ALL)
SELECT site_code, camera, species, min(ts) AS started_at, max(ts) AS ended_at,
       count(*) AS photos, max(seen) AS individuals
FROM photos GROUP BY site_code, camera, species, visit
"""

# Surveyed site-weeks (from Monday) by all species detected anywhere.
DETECTION_HISTORY_SQL = f"""
WITH {_ANIMALS},
surveyed AS (
  SELECT site_code, date_trunc('week', ts)::DATE AS week_start, count(DISTINCT ts::DATE) AS survey_days
  FROM ({OBSERVATIONS_SQL}) GROUP BY ALL),
events AS (
  SELECT site_code, date_trunc('week', ts)::DATE AS week_start, species, count(*) AS events
  FROM animals GROUP BY ALL)
SELECT s.site_code, s.week_start, p.species, s.survey_days, coalesce(e.events, 0) AS events,
       e.events IS NOT NULL AS detected
FROM surveyed s CROSS JOIN (SELECT DISTINCT species FROM animals) p
LEFT JOIN events e USING (site_code, week_start, species)
"""

# Expected number of species after each number of survey days: each further day misses a species less likely.
SPECIES_ACCUMULATION_SQL = f"""
WITH {_ANIMALS},
watched AS (SELECT site_code, count(DISTINCT ts::DATE) AS total FROM ({OBSERVATIONS_SQL}) GROUP BY ALL),
found AS (SELECT site_code, species, count(DISTINCT ts::DATE) AS f FROM animals GROUP BY ALL),
steps AS (SELECT site_code, total, unnest(range(1, total + 1)) AS days FROM watched),
missed AS (
  SELECT site_code, days, species, product(greatest(total - days + 1 - f, 0)::DOUBLE / (total - days + 1))
           OVER (PARTITION BY site_code, species ORDER BY days) AS p
  FROM steps LEFT JOIN found USING (site_code))
SELECT site_code, days, coalesce(sum(1 - p), 0)::DOUBLE AS expected_species FROM missed GROUP BY site_code, days
"""

# Detection rate within 50 km of each site against that of all sites, with every distance worked out.
DETECTION_HOT_SPOTS_SQL = f"""
WITH {_ANIMALS},
placed AS (
  SELECT site_code, radians(latitude) AS lat, radians(longitude) AS lon, 100.0::DOUBLE * coalesce(events, 0) / n AS pct
  FROM monitoring_sites JOIN (SELECT site_code, count(*) AS n FROM ({OBSERVATIONS_SQL}) GROUP BY ALL) USING (site_code)
  LEFT JOIN (SELECT site_code, count(*) AS events FROM animals GROUP BY ALL) USING (site_code)
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
overall AS (SELECT count(*) AS n, avg(pct) AS m, stddev_pop(pct) AS s, max(pct) > min(pct) AS differ FROM placed),
near AS (
  SELECT a.site_code, a.pct, count(*) AS w, avg(b.pct) AS around
  FROM placed a JOIN placed b ON a.site_code = b.site_code OR 6371.0088 * acos(least(1, greatest(-1,
    sin(a.lat) * sin(b.lat) + cos(a.lat) * cos(b.lat) * cos(a.lon - b.lon)))) <= 50
  GROUP BY ALL)
SELECT site_code, pct AS detection_pct, w - 1 AS neighbours, around AS neighbourhood_pct,
       CASE WHEN differ AND w < n THEN w * (around - m) / (s * sqrt((n * w - w * w)::DOUBLE / (n - 1))) END AS z_score
FROM near, overall
"""

# Longest runs of fact rows with one combined gate state.
GATE_EPISODES_SQL = f"""
WITH marked AS (
  SELECT *, CASE WHEN simple_gate_state = lag(simple_gate_state) OVER w THEN 0 ELSE 1 END AS starts
  FROM ({ENRICHED_SQL}) WINDOW w AS (PARTITION BY site_code ORDER BY seq)),
numbered AS (
  SELECT *, (sum(starts) OVER (PARTITION BY site_code ORDER BY seq))::BIGINT AS episode FROM marked)
SELECT site_code, episode, min(simple_gate_state) AS gate_state, min(ts) AS started_at, max(ts) AS ended_at,
       count(*) AS observations, {_CAM} AS camera_rows, {_DET} AS detections,
       min(ts) FILTER (WHERE is_animal_detection) AS first_detection_at
FROM numbered GROUP BY site_code, episode
"""

# Times between readings of a deployed logger that exceed its interval.
LOGGER_GAPS_SQL = f"""
WITH marks AS (
  SELECT site_code, deployed_from AS ts FROM monitoring_sites
  UNION SELECT site_code, deployed_to FROM monitoring_sites WHERE deployed_to IS NOT NULL
  UNION SELECT r.site_code, r.ts FROM ({SENSOR_READINGS_SQL}) r JOIN monitoring_sites s USING (site_code)
        WHERE r.ts >= s.deployed_from AND (s.deployed_to IS NULL OR r.ts <= s.deployed_to)),
steps AS (
  SELECT site_code, lag(ts) OVER (PARTITION BY site_code ORDER BY ts) AS gap_start, ts AS gap_end FROM marks),
gaps AS (
  SELECT g.*, epoch(g.gap_end - g.gap_start) / 60 AS minutes
  FROM steps g JOIN monitoring_sites s USING (site_code)
  WHERE (s.deployed_to IS NULL OR s.deployed_to >= s.deployed_from)
    AND g.gap_end - g.gap_start > to_minutes(s.logger_interval_min)),
photos AS (
  SELECT DISTINCT site_code, obs_id, {_ts('date_time', 'date', 'time')} AS ts FROM camera_photos)
SELECT g.site_code, g.gap_start, g.gap_end, g.minutes, count(p.obs_id) AS photos
FROM gaps g LEFT JOIN photos p ON p.site_code = g.site_code AND p.ts > g.gap_start AND p.ts < g.gap_end
GROUP BY ALL
"""

# Tidal rate per hour, from depths filled within 15 minutes of a reading.
TRUE_TIDAL_STATES_SQL = f"""
WITH means AS (
  SELECT site_code, ts, avg(depth) AS depth FROM ({SENSOR_READINGS_SQL}) GROUP BY ALL),
times AS (
  SELECT site_code, ts FROM means UNION SELECT site_code, ts FROM ({OBSERVATIONS_SQL})),
known AS (SELECT * FROM means WHERE depth IS NOT NULL),
near AS (
  SELECT t.site_code, t.ts, m.depth, p.ts AS pt, p.depth AS pd, n.ts AS nt, n.depth AS nd
  FROM times t LEFT JOIN known m ON m.site_code = t.site_code AND m.ts = t.ts
  ASOF LEFT JOIN known p ON p.site_code = t.site_code AND t.ts >= p.ts
  ASOF LEFT JOIN known n ON n.site_code = t.site_code AND t.ts <= n.ts),
filled AS (
  SELECT site_code, ts, CASE
    WHEN depth IS NOT NULL THEN depth
    WHEN NOT coalesce(ts - pt <= INTERVAL 15 MINUTE, false) AND NOT coalesce(nt - ts <= INTERVAL 15 MINUTE, false) THEN NULL
    WHEN pt IS NULL THEN nd WHEN nt IS NULL THEN pd
    ELSE (nd - pd) / (epoch(nt) - epoch(pt)) * (epoch(ts) - epoch(pt)) + pd END AS depth
  FROM near),
rated AS (
  SELECT *, round((depth - lag(depth) OVER w) / (epoch(ts - lag(ts) OVER w) / 3600), 6) AS change_m_per_hour
  FROM filled WINDOW w AS (PARTITION BY site_code ORDER BY ts))
SELECT site_code, ts, depth, change_m_per_hour, CASE
  WHEN change_m_per_hour IS NULL THEN 'Unknown' WHEN change_m_per_hour > 0.05 THEN 'Rising'
  WHEN change_m_per_hour < -0.05 THEN 'Falling'
  WHEN depth >= quantile_cont(depth, 0.5) OVER (PARTITION BY site_code) THEN 'High Slack' ELSE 'Low Slack' END AS tidal_state
FROM rated
"""

_PHOTO_NUMBERS = ("species_1_count", "species_count_2", "species_3_count", "water_temp_c", "ph", "salinity_psu")


def _errors(table: str, rows: str, obs_id: str, fields: tuple[str, ...]) -> str:
    """One row per unreadable time or number of a sheet's rows."""
    place = f"'{table}' AS source, site_code, {obs_id} AS obs_id, date_time, date, time"
    parts = [f"SELECT {place}, 'invalid_time' AS reason, NULL::VARCHAR AS field, NULL::VARCHAR AS value FROM {rows} "
             f"WHERE ({_ts('date_time', 'date', 'time')}) IS NULL"]
    parts += [f"SELECT {place}, 'not_a_number', '{f}', {f} FROM {rows} "
              f"WHERE ({_present(f)}) IS NOT NULL AND {_num(f)} IS NULL" for f in fields]
    return " UNION ALL ".join(parts)


# Unreadable entries of both sheets; a photo that was uploaded again counts once.
QUARANTINE_SHEET_ERRORS_SQL = f"""
WITH photos AS (SELECT DISTINCT ON (obs_id) * FROM camera_photos),
errors AS ({_errors('camera_photos', 'photos', 'obs_id', _PHOTO_NUMBERS)}
  UNION ALL {_errors('gate_sensor_readings', 'gate_sensor_readings', 'NULL::BIGINT', _LOGGER_FIELDS)})
SELECT *, count(*) AS occurrences FROM errors GROUP BY ALL
"""

# Share of rows with an active camera, per simple and per specific gate state.
ACTIVITY_BY_GATE_COMBO_SQL = f"""
WITH e AS MATERIALIZED ({ENRICHED_SQL}),
states AS (
  SELECT site_code, 'simple' AS grouping, simple_gate_state AS gate_state, has_camera_data FROM e
  UNION ALL SELECT site_code, 'specific', specific_gate_combo, has_camera_data FROM e)
SELECT *, camera_rows / rows AS activity_rate, 100.0 * (camera_rows / rows) AS activity_pct
FROM (SELECT site_code, grouping, gate_state, count(*) AS rows, {_CAM} AS camera_rows FROM states GROUP BY ALL)
"""

# Share of camera rows with an animal, per hour of day and known tidal state.
HOURLY_DETECTION_PROFILE_SQL = f"""
SELECT *, detections / observations AS detection_rate, 100.0 * (detections / observations) AS detection_pct
FROM (SELECT site_code, hour(ts) AS hour, tidal_state, count(*) AS observations, {_DET} AS detections
      FROM ({ENRICHED_SQL}) WHERE has_camera_data AND tidal_state <> 'Unknown' GROUP BY ALL)
"""

ORACLE_SQL: dict[str, str] = {
    "ingest_sensor_readings": SENSOR_READINGS_SQL,
    "activity_by_gate": ACTIVITY_BY_GATE_SQL,
    "enrich_fact_table": ENRICH_FACT_TABLE_SQL,
    "detection_by_tidal_state": DETECTION_BY_TIDAL_STATE_SQL,
    "detection_by_phase": DETECTION_BY_PHASE_SQL,
    "activity_by_tide_level": ACTIVITY_BY_TIDE_LEVEL_SQL,
    "gate_tide_matrix": GATE_TIDE_MATRIX_SQL,
    "gate_combo_tide_matrix": GATE_COMBO_TIDE_MATRIX_SQL,
    "detection_by_gate": DETECTION_BY_GATE_SQL,
    "species_summary": SPECIES_SUMMARY_SQL,
    "species_detection_rates": SPECIES_DETECTION_RATES_SQL,
    "top_species_by_events": TOP_SPECIES_BY_EVENTS_SQL,
    "top_species_by_count": TOP_SPECIES_BY_COUNT_SQL,
    "species_richness": SPECIES_RICHNESS_SQL,
    "multi_species_rows": MULTI_SPECIES_ROWS_SQL,
    "estuary_species_summary": ESTUARY_SPECIES_SUMMARY_SQL,
    "site_scorecard": SITE_SCORECARD_SQL,
    "peak_hours": PEAK_HOURS_SQL,
    "peak_phase": PEAK_PHASE_SQL,
    "species_method_comparison": SPECIES_METHOD_COMPARISON_SQL,
    "species_share_with_others": SPECIES_SHARE_WITH_OTHERS_SQL,
    "detection_by_tide_level": DETECTION_BY_TIDE_LEVEL_SQL,
    "camera_counts_by_calendar": CAMERA_COUNTS_BY_CALENDAR_SQL,
    "specific_gate_combo": SPECIFIC_GATE_COMBO_SQL,
    "smooth_depth": SMOOTH_DEPTH_SQL,
    "phase_polar_series": PHASE_POLAR_SERIES_SQL,
    "species_tide_preferences": SPECIES_TIDE_PREFERENCES_SQL,
    "activity_by_temperature": ACTIVITY_BY_TEMPERATURE_SQL,
    "detection_by_temperature": DETECTION_BY_TEMPERATURE_SQL,
    "ingest_camera_photos": OBSERVATIONS_SQL,
    "species_name_map": SPECIES_NAME_MAP_SQL,
    "case_duplicate_species": CASE_DUPLICATE_SPECIES_SQL,
    "peak_condition": PEAK_CONDITION_SQL,
    "species_condition_crosstab": SPECIES_CONDITION_CROSSTAB_SQL,
    "refresh_fact_incremental": FACT_TABLE_SQL,
    "stream_camera_ingest": OBSERVATIONS_SQL,
    "stream_sensor_ingest": READING_MEANS_SQL,
    "daily_detections_stream": DAILY_DETECTIONS_SQL,
    "gate_impact": GATE_IMPACT_SQL,
    "camera_performance": CAMERA_PERFORMANCE_SQL,
    "compare_gate_rates": COMPARE_GATE_RATES_SQL,
    "method_overview": METHOD_OVERVIEW_SQL,
    "activity_by_time": ACTIVITY_BY_TIME_SQL,
    "independent_visits": INDEPENDENT_VISITS_SQL,
    "detection_history": DETECTION_HISTORY_SQL,
    "species_accumulation": SPECIES_ACCUMULATION_SQL,
    "detection_hot_spots": DETECTION_HOT_SPOTS_SQL,
    "logger_gaps": LOGGER_GAPS_SQL,
    "true_tidal_states": TRUE_TIDAL_STATES_SQL,
    "quarantine_sheet_errors": QUARANTINE_SHEET_ERRORS_SQL,
    "activity_by_gate_combo": ACTIVITY_BY_GATE_COMBO_SQL,
    "hourly_detection_profile": HOURLY_DETECTION_PROFILE_SQL,
}
