"""tidewatch: camera-trap and tide-gate sensor analytics on Apache Spark.

The library turns raw camera photo sheets and gate logger readings into one
per-site fact table (photos aligned with interpolated water level, gate angle
and weather readings) and computes the analyses built on it: camera activity
rates (camera rows over all timeline rows), detection efficiency (detection
rows over camera rows), tidal state and phase tables, gate combination
matrices, species summaries, statistical tests and ingest audits.

Every operator is a lazy DataFrame transformation; nothing collects fact rows
to the driver.
"""

__version__ = "0.1.0"
