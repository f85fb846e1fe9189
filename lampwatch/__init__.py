"""lampwatch: street-lamp sensor telemetry analytics on Spark.

Parses, cleans and labels lamp readings, derives per-device time-series
features, makes exact stratified splits and audits them for leakage, trains
and compares classifiers for the current and upcoming lighting period, and
scores live streams while keeping running analytics.

Every operator is a ``DataFrame -> DataFrame`` function that composes with
``DataFrame.transform``.  Column names and thresholds are parameters.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
