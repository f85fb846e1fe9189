"""Very large counts, small training sides, infinite inputs and clock changes."""

import pytest
from pyspark.sql import functions as F

from lampwatch.functions.times import naive_micros
from lampwatch.operators import ingest, quality, splitting
from lampwatch.sources.files import load_or_build, write_csv


def test_quotas_of_billions_of_rows(spark):
    """Made-up class counts of 10^12 rows; 80 % of each are seats of the first side."""
    counts = spark.createDataFrame([("a", 6 * 10**11 + 1), ("b", 3 * 10**11), ("c", 10**11 - 1)], "label string, n_label long")
    quota = {r.label: r.quota for r in splitting.quotas_of(counts, "label", 0.2).collect()}
    assert quota == {"a": 480_000_000_001, "b": 240_000_000_000, "c": 79_999_999_999}


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin"])
def test_naive_times_ignore_the_session_zone(spark, zone, tmp_path):
    """Clocks in Berlin skip from 02:00 to 03:00 on 2026-03-29; sensors' naive times do not."""
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = spark.sql("""SELECT 1L AS device_id, seq, CAST(t AS TIMESTAMP_NTZ) AS timestamp, 5D AS light_intensity, 0D AS voltage
                            FROM VALUES (1L, '2026-03-29 04:30:00'), (2L, '2026-03-29 01:30:00.5'), (3L, '2026-03-29 02:30:00') AS v(seq, t)""")
        late = {r.seq: r.behind_s for r in quality.out_of_order_readings(rows).collect()}
        assert late == {2: 10799, 3: 7200}
        assert rows.filter("seq = 3").select(naive_micros("timestamp")).first()[0] == 1774751400000000
        write_csv(rows, str(tmp_path / "export"))
        text = spark.read.option("header", True).csv(str(tmp_path / "export"))
        assert {r.timestamp for r in text.collect()} == {"2026-03-29 04:30:00", "2026-03-29 01:30:00", "2026-03-29 02:30:00"}
        parsed = rows.select(F.lit("never").alias("timestamp_str"), F.col("timestamp").alias("ingest_ts"))
        times = {str(r.timestamp) for r in ingest.parse_event_time(parsed).collect()}
        assert times == {"2026-03-29 04:30:00", "2026-03-29 01:30:00", "2026-03-29 02:30:00"}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_half_written_stage_table_is_built_again(spark, tmp_path):
    path = tmp_path / "stage"
    path.mkdir()
    (path / "part-0.parquet").write_text("cut off")
    assert load_or_build(spark, str(path), lambda: spark.range(3)).count() == 3
    assert load_or_build(spark, str(path), lambda: spark.range(9)).count() == 3
