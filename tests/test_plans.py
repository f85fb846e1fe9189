"""Physical plans: no Python in batch queries, no unpartitioned window over readings."""

import re

import pytest

from lampwatch.plans import queries

BATCH_QUERIES = ["clean_readings", "hourly_profile", "device_data_quality", "out_of_order_readings",
                 "build_features", "future_class_target", "rolling_intensity_std",
                 "lamp_on_run_length", "first_readings_per_device", "recent_readings",
                 "latest_reading", "ward_hourly_profile", "parse_payloads", "parse_event_time",
                 "dedupe_deliveries"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_and_partitioned_windows(spark, small, name):
    plan = _plan(getattr(queries, name)(spark, small))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    for spec in re.findall(r"windowspecdefinition\(([^)]*)", plan):
        first = spec.split(",")[0].strip()
        assert not first.endswith(("ASC NULLS FIRST", "DESC NULLS LAST", "ASC NULLS LAST",
                                   "DESC NULLS FIRST")), spec


def test_scan_reads_only_needed_columns(spark, small):
    plan = _plan(queries.hourly_profile(spark, small))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "ingest_ts" not in schema
