"""Payload parsing, quarantine reasons and reading times on hand-built messages."""

from pyspark.sql import functions as F

from lampwatch.operators import ingest

T = "2026-03-02 10:00:00"


def _payloads(spark, texts):
    rows = [(1, i, f"2026-03-02 10:00:0{i % 10}", "city/lamps/1/telemetry", t) for i, t in enumerate(texts)]
    return (spark.createDataFrame(rows, "device_id long, seq long, ts string, topic string, payload string")
            .withColumn("ingest_ts", F.to_timestamp_ntz("ts")).drop("ts"))


def test_accepted_forms(spark):
    # made-up sensor messages in the accepted variants, for the test only
    texts = [f"{{{T};90;0}}", f"{T};90;0", f"{{{{{T};90;0}}}}", f"{{ {T} ; 90 ; 0 }}",
             f"{{{T};90;0;extra}}", f"{{{T};1e2;-3}}", f"{{{T};nan;0}}", f"{{{T};1_0;inf}}",
             f"{{{T};\t90 ;0}}"]
    got = ingest.parse_payloads(_payloads(spark, texts)).orderBy("seq").collect()
    assert len(got) == len(texts)
    assert all(r.timestamp_str == T for r in got)
    assert [(r.light_intensity, r.voltage) for r in got[:6]] == [(90.0, 0.0)] * 5 + [(100.0, -3.0)]
    assert got[6].light_intensity is None
    assert (got[7].light_intensity, got[7].voltage) == (10.0, float("inf"))
    assert got[8].light_intensity == 90.0


def test_rejections_and_reasons(spark):
    # deliberately malformed messages, made up for the test
    texts = [f"{{{T};90}}", "", f"{{{T};abc;0}}", f"{{{T};;0}}", f"{{{T};90;0}} ",
             f"{{{T};90;0}}\n", f"{{{T};1d;0}}", f"{{{T};0x1p3;0}}", f"{{{T};1__0;0}}"]
    df = _payloads(spark, texts)
    rejected = {r.seq: r.reason for r in ingest.rejected_payloads(df).collect()}
    assert rejected == {0: "too_few_fields", 1: "too_few_fields", 2: "bad_number",
                        3: "bad_number", 4: "bad_number", 5: "bad_number", 6: "bad_number",
                        7: "bad_number", 8: "bad_number"}
    assert ingest.parse_payloads(df).count() == 0


def test_reading_time_and_fallback(spark):
    # made-up messages with valid and invalid reading times, for the test only
    texts = [f"{{{T};1;0}}", "{2026-3-2 7:5:9;1;0}", "{2026-02-30 10:00:00;1;0}",
             "{0000-00-00 00:00:00;1;0}", "{yesterday;1;0}", "{2026-03-02T10:00:00;1;0}",
             "{2026-03-02 10:00:60;1;0}", "{2026-03-02 10:00:00.5;1;0}"]
    out = ingest.parse_event_time(ingest.parse_payloads(_payloads(spark, texts))).orderBy("seq").collect()
    assert [r.used_fallback for r in out] == [False, False, True, True, True, True, True, True]
    assert str(out[1].timestamp) == "2026-03-02 07:05:09"
    assert str(out[2].timestamp) == "2026-03-02 10:00:02"


def test_a_message_costs_few_pattern_searches(spark):
    # made-up message with every kind of white space around its fields, for the test only
    space = "\t\n\x0b\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u200a\u2028\u2029\u202f\u205f\u3000"
    messages = _payloads(spark, [f"{{{space}{T}{space};{space}9_0{space};-INF{space}}}"])
    read = ingest.parse_event_time(ingest.parse_payloads(messages))
    row = read.first()
    assert (row.timestamp_str, str(row.timestamp), row.light_intensity, row.voltage) == (T, T, 90.0, float("-inf"))
    plan = read._jdf.queryExecution().optimizedPlan().toString().lower()
    assert "regexp_" not in plan


def test_dedupe_deliveries_keeps_earliest(spark):
    rows = [(1, 1, "2026-03-02 10:00:05", "t", "{b}"), (1, 1, "2026-03-02 10:00:01", "t", "{z}"),
            (1, 1, "2026-03-02 10:00:01", "t", "{a}"), (1, 2, "2026-03-02 10:00:09", "t", "{c}")]
    df = (spark.createDataFrame(rows, "device_id long, seq long, ts string, topic string, payload string")
          .withColumn("ingest_ts", F.to_timestamp_ntz("ts")).drop("ts"))
    got = {r.seq: (r.payload, r.deliveries) for r in ingest.dedupe_deliveries(df).collect()}
    assert got == {1: ("{a}", 3), 2: ("{c}", 1)}
