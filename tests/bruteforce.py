"""Straightforward pandas versions of the ingest and fact-table rules.

They loop row by row over small inputs and share no code with the library,
so agreement between the two is evidence that the Spark plans implement the
rules, not that both copy one mistake.
"""

from __future__ import annotations

import bisect
import math
import re
from datetime import datetime

import numpy as np
import pandas as pd

MISSING = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
           "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
           "n/a", "nan", "null"}
MEASURES = ["air_temp_c", "mtr_deg", "hinge_deg", "depth", "depth_inside", "wind_kmh"]
RAW_MEASURES = ["air_temp_c", "gate_mtr_deg", "gate_hinge_deg", "level_outside_m",
                "level_inside_m", "wind_kmh"]
NUM = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def present(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    return None if v in MISSING else v


def number(v):
    v = present(v)
    if v is None:
        return None
    s = v.strip()
    return float(s) if NUM.fullmatch(s) else None


def parse_ts(dt, date, time):
    dt = present(dt)
    if dt is not None:
        fmts, s = ("%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S"), dt
    else:
        date, time = present(date), present(time)
        if date is None or time is None:
            return None
        fmts, s = ("%m/%d/%Y %H:%M:%S", "%m/%d/%Y %H:%M"), f"{date} {time}"
    for f in fmts:
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}"
                            r"|[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}(:[0-9]{2})?", s):
            return None
        try:
            return datetime.strptime(s, f)
        except ValueError:
            continue
    return None


def blank(v):
    return v is None or v.strip() == ""


def title(s):
    return re.sub(r"[^\W\d_]+", lambda m: m.group(0)[0].upper() + m.group(0)[1:].lower(), s)


def ingest_camera(photos: pd.DataFrame, aliases: dict) -> pd.DataFrame:
    rows = []
    for r in photos.drop_duplicates("obs_id").to_dict("records"):
        ts = parse_ts(r.get("date_time"), r.get("date"), r.get("time"))
        if ts is None:
            continue
        base = dict(obs_id=r["obs_id"], site_code=r["site_code"],
                    camera=present(r.get("camera")), ts=ts,
                    water_temp_c=number(r.get("water_temp_c")), ph=number(r.get("ph")),
                    salinity_psu=number(r.get("salinity_psu")))
        s1 = present(r.get("species_1"))
        if blank(s1):
            rows.append(dict(base, slot=0, species=None, count=0.0,
                             notes="No animals detected", raw=None))
            continue
        for i in (1, 2, 3):
            sp = present(r.get(f"species_{i}"))
            cnt_col = f"species_{i}_count" if f"species_{i}_count" in r else f"species_count_{i}"
            cnt = number(r.get(cnt_col))
            cnt = 0.0 if cnt is None else cnt
            notes = present(r.get(f"notes_{i}")) if f"notes_{i}" in r else ""
            if blank(sp):
                if cnt > 0:
                    rows.append(dict(base, slot=i, species="Unknown", count=cnt,
                                     notes=notes, raw=""))
                continue
            key = sp.strip().lower()
            name = aliases.get(key, title(sp.strip()))
            rows.append(dict(base, slot=i, species=name, count=cnt, notes=notes, raw=sp))
    return pd.DataFrame(rows)


def ingest_sensors(raw: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for r in raw.to_dict("records"):
        ts = parse_ts(r.get("date_time"), r.get("date"), r.get("time"))
        if ts is None:
            continue
        out = dict(site_code=r["site_code"], ts=ts)
        for raw_name, name in zip(RAW_MEASURES, MEASURES):
            v = number(r.get(raw_name))
            if name in ("depth", "depth_inside") and v == 0:
                v = None
            out[name] = v
        rows.append(out)
    return pd.DataFrame(rows)


def build_fact(obs: pd.DataFrame, readings: pd.DataFrame, limit: int = 15) -> pd.DataFrame:
    out = []
    for site in sorted(set(obs.site_code) | set(readings.site_code)):
        o = obs[obs.site_code == site].drop_duplicates(["obs_id", "slot"])
        r = readings[readings.site_code == site]
        avg = r.groupby("ts")[MEASURES].mean() if len(r) else pd.DataFrame(columns=MEASURES)
        times = sorted(set(o.ts) | set(avg.index))
        secs = np.array([(t - datetime(1970, 1, 1)).total_seconds() for t in times])
        filled = {}
        for m in MEASURES:
            v = np.array([avg[m].get(t, np.nan) if t in avg.index else np.nan
                          for t in times], dtype=float)
            valid = [i for i in range(len(v)) if not np.isnan(v[i])]
            res = v.copy()
            for i in range(len(v)):
                if not np.isnan(v[i]):
                    continue
                k = bisect.bisect_left(valid, i)
                p = valid[k - 1] if k > 0 else None
                n = valid[k] if k < len(valid) else None
                near = (p is not None and i - p <= limit) or (n is not None and n - i <= limit)
                if not near:
                    continue
                if p is not None and n is not None:
                    res[i] = (v[n] - v[p]) / (secs[n] - secs[p]) * (secs[i] - secs[p]) + v[p]
                else:
                    res[i] = v[p] if p is not None else v[n]
            filled[m] = res
        by_time = {t: g.sort_values(["obs_id", "slot"]) for t, g in o.groupby("ts")}
        seq = 0
        for k, t in enumerate(times):
            meas = {m: (None if np.isnan(filled[m][k]) else filled[m][k]) for m in MEASURES}
            at = by_time.get(t)
            if at is None:
                seq += 1
                out.append(dict(site_code=site, seq=seq, ts=t, obs_id=None, slot=None,
                                species=None, count=None, notes=None, **meas))
                continue
            for rec in at.to_dict("records"):
                seq += 1
                out.append(dict(site_code=site, seq=seq, ts=t, obs_id=rec["obs_id"],
                                slot=rec["slot"], species=rec["species"],
                                count=rec["count"], notes=rec["notes"], **meas))
    df = pd.DataFrame(out)
    cam = df.obs_id.notna()
    animal = cam & df.species.notna()
    df["has_camera_data"] = cam
    df["animal_detected"] = animal
    df["is_animal_detection"] = animal & (df.notes.isna() | (df.notes != "No animals detected"))
    return df
