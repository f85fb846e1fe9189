"""Plain SQL statements (DuckDB dialect) of what the batch queries return.

They run over views named after the tables and serve as independent checks
of the Spark plans: the same definitions written without Spark.
"""

from __future__ import annotations

_NUM = "CASE WHEN isnan(light_intensity) THEN NULL ELSE light_intensity END"

_RULE = """CASE WHEN {v} > 0 THEN (CASE WHEN {i} < 30 THEN 'Malam' WHEN {i} < 70 THEN 'Senja'
                                   ELSE 'Siang' END)
     ELSE (CASE WHEN {i} > 70 THEN 'Siang' WHEN {i} > 30 THEN 'Senja' ELSE 'Malam' END) END"""

CLEAN_CTE = f"""
r0 AS (SELECT device_id, seq, timestamp, {_NUM} AS light_intensity, voltage FROM lamp_readings),
dedup AS (SELECT device_id, min(seq) AS seq, timestamp, light_intensity, voltage
          FROM r0 GROUP BY device_id, timestamp, light_intensity, voltage),
rep AS (SELECT device_id, seq, timestamp,
          CASE WHEN light_intensity < 0 THEN 0.0 WHEN light_intensity > 100 THEN 100.0
               ELSE light_intensity END AS light_intensity,
          CASE WHEN abs(voltage) < abs(voltage - 220) THEN 0.0 ELSE 220.0 END AS voltage
        FROM dedup),
clean AS (SELECT *, {_RULE.format(v='voltage', i='light_intensity')} AS class FROM rep)"""

CLEAN_READINGS_SQL = f"WITH {CLEAN_CTE} SELECT * FROM clean"

CLASSIFY_PERIOD_SQL = f"""
SELECT device_id, seq, {_RULE.format(v='voltage', i=_NUM)} AS class FROM lamp_readings"""

LAMP_STATUS_SQL = """
SELECT device_id, seq, voltage, CASE WHEN voltage > 0 THEN 'ON' ELSE 'OFF' END AS lamp_status
FROM lamp_readings"""

NULL_COUNTS_SQL = """
SELECT 'device_id' AS column_name, count(*) FILTER (WHERE device_id IS NULL) AS missing FROM lamp_readings
UNION ALL SELECT 'seq', count(*) FILTER (WHERE seq IS NULL) FROM lamp_readings
UNION ALL SELECT 'timestamp', count(*) FILTER (WHERE timestamp IS NULL) FROM lamp_readings
UNION ALL SELECT 'light_intensity', count(*) FILTER (WHERE light_intensity IS NULL OR isnan(light_intensity)) FROM lamp_readings
UNION ALL SELECT 'voltage', count(*) FILTER (WHERE voltage IS NULL OR isnan(voltage)) FROM lamp_readings
UNION ALL SELECT 'ingest_ts', count(*) FILTER (WHERE ingest_ts IS NULL) FROM lamp_readings"""

DUPLICATE_COUNT_SQL = """
SELECT count(*) AS n_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT device_id, timestamp, light_intensity, voltage
                                         FROM lamp_readings)) AS n_duplicates
FROM lamp_readings"""

DROP_DUPLICATE_READINGS_SQL = """
SELECT r.* FROM lamp_readings r
JOIN (SELECT min(seq) AS seq, device_id FROM lamp_readings
      GROUP BY device_id, timestamp, light_intensity, voltage) k USING (device_id, seq)"""

RANGE_VIOLATIONS_SQL = f"""
SELECT * FROM lamp_readings WHERE {_NUM} < 0 OR {_NUM} > 100"""

CLIP_INTENSITY_SQL = f"""
SELECT device_id, seq, CASE WHEN {_NUM} < 0 THEN 0.0 WHEN {_NUM} > 100 THEN 100.0 ELSE {_NUM} END
       AS light_intensity FROM lamp_readings"""

SNAP_VOLTAGE_SQL = """
SELECT device_id, seq, voltage AS raw_voltage,
       CASE WHEN abs(voltage) < abs(voltage - 220) THEN 0.0 ELSE 220.0 END AS voltage
FROM lamp_readings"""

VOLTAGE_LEVEL_AUDIT_SQL = """
WITH v AS (SELECT CASE WHEN isnan(voltage) THEN NULL WHEN voltage = 0 THEN 0.0 ELSE voltage END AS voltage
           FROM lamp_readings)
SELECT voltage, count(*) AS n, coalesce(voltage IN (0.0, 220.0), false) AS allowed
FROM v GROUP BY voltage"""

CLEANING_SUMMARY_SQL = f"""
WITH {CLEAN_CTE}
SELECT (SELECT count(*) FROM lamp_readings) AS rows_before, count(*) AS rows_after,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts,
       min(light_intensity) AS min_intensity, max(light_intensity) AS max_intensity,
       avg(light_intensity) AS mean_intensity
FROM clean"""

LABEL_READINGS_SQL = f"""
WITH {CLEAN_CTE}
SELECT device_id, seq, timestamp, light_intensity, voltage, class AS label,
       CASE class WHEN 'Siang' THEN 0 WHEN 'Senja' THEN 1 WHEN 'Malam' THEN 2 END AS label_numeric
FROM clean"""

_STRICT = """CASE WHEN light_intensity >= 70 AND voltage = 0 THEN 'Siang'
     WHEN light_intensity < 30 AND voltage > 0 THEN 'Malam' ELSE 'Senja' END"""

LABEL_STRICT_SQL = f"""
WITH {CLEAN_CTE}
SELECT device_id, seq, light_intensity, voltage, {_STRICT} AS label FROM clean"""

ENCODE_LABEL_SQL = f"""
WITH {CLEAN_CTE}
SELECT device_id, seq, class,
       CASE class WHEN 'Siang' THEN 0 WHEN 'Senja' THEN 1 WHEN 'Malam' THEN 2 END AS label_numeric
FROM clean"""

LABEL_CODE_COUNTS_SQL = f"""
WITH {CLEAN_CTE},
codes(label, label_numeric) AS (VALUES ('Siang', 0), ('Senja', 1), ('Malam', 2))
SELECT c.label, c.label_numeric, count(k.class) AS n
FROM codes c LEFT JOIN clean k ON k.class = c.label GROUP BY c.label, c.label_numeric"""

CLASS_DISTRIBUTION_SQL = f"""
WITH {CLEAN_CTE}
SELECT class, count(*) AS n, 100.0 * count(*) / (SELECT count(*) FROM clean) AS pct
FROM clean WHERE class IS NOT NULL GROUP BY class"""

RULE_DISAGREEMENT_SQL = f"""
WITH {CLEAN_CTE}
SELECT device_id, count(*) AS n, count(*) FILTER (WHERE class IS DISTINCT FROM {_STRICT}) AS n_disagree,
       100.0 * count(*) FILTER (WHERE class IS DISTINCT FROM {_STRICT}) / count(*) AS pct
FROM clean GROUP BY device_id"""

OUT_OF_ORDER_CTE = """
ooo AS (SELECT device_id, seq, timestamp, ingest_ts,
               max(timestamp) OVER (PARTITION BY device_id ORDER BY seq
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
        FROM lamp_readings)"""

OUT_OF_ORDER_READINGS_SQL = f"""
WITH {OUT_OF_ORDER_CTE}
SELECT device_id, seq, timestamp, ingest_ts,
       CAST(floor((epoch_us(latest) - epoch_us(timestamp)) / 1000000) AS BIGINT) AS behind_s
FROM ooo WHERE timestamp < latest"""

DEVICE_DATA_QUALITY_SQL = f"""
WITH {OUT_OF_ORDER_CTE},
r AS (SELECT device_id, timestamp, {_NUM} AS li, voltage FROM lamp_readings),
base AS (SELECT device_id, count(*) AS n,
                count(*) FILTER (WHERE li IS NULL) AS missing_intensity,
                count(*) FILTER (WHERE voltage IS NULL) AS missing_voltage,
                count(*) FILTER (WHERE li < 0 OR li > 100) AS out_of_range,
                count(*) FILTER (WHERE voltage IS NOT NULL AND voltage NOT IN (0, 220)) AS off_level
         FROM r GROUP BY device_id),
d AS (SELECT device_id, count(*) AS nd FROM (SELECT DISTINCT device_id, timestamp, li, voltage FROM r)
      GROUP BY device_id),
o AS (SELECT device_id, count(*) AS no FROM ooo WHERE timestamp < latest GROUP BY device_id)
SELECT base.device_id, n, missing_intensity, missing_voltage, out_of_range, off_level,
       n - nd AS duplicates, coalesce(no, 0) AS out_of_order
FROM base JOIN d USING (device_id) LEFT JOIN o USING (device_id)"""

FIRST_READINGS_PER_DEVICE_SQL = """
SELECT device_id, seq, position, timestamp, light_intensity, voltage FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY device_id ORDER BY seq) AS INT) AS position
  FROM lamp_readings) WHERE position <= 5"""

RECENT_READINGS_SQL = """
SELECT device_id, seq, recency, timestamp, light_intensity, voltage FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY device_id ORDER BY seq DESC) AS INT) AS recency
  FROM lamp_readings) WHERE recency <= 20"""

LATEST_READING_SQL = """
SELECT device_id, seq, timestamp, light_intensity, voltage,
       CASE WHEN voltage > 0 THEN 'ON' ELSE 'OFF' END AS lamp_status FROM (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY seq DESC) AS rn FROM lamp_readings)
WHERE rn = 1"""

HOURLY_PROFILE_SQL = f"""
WITH {CLEAN_CTE}
SELECT CAST(hour(timestamp) AS INT) AS hour, count(*) AS n, avg(light_intensity) AS mean_intensity,
       100.0 * count(*) FILTER (WHERE voltage > 0) / count(*) AS pct_on
FROM clean GROUP BY 1"""

SENSOR_KPIS_SQL = f"""
WITH {CLEAN_CTE}
SELECT device_id, count(*) AS n, avg(light_intensity) AS mean_intensity,
       max(light_intensity) AS max_intensity,
       100.0 * count(*) FILTER (WHERE voltage > 0) / count(*) AS pct_on
FROM clean GROUP BY device_id"""

INTENSITY_HISTOGRAM_SQL = f"""
WITH {CLEAN_CTE},
bins AS (SELECT CAST(range AS INT) AS bin FROM range(20)),
c AS (SELECT CAST(least(floor(light_intensity / 5), 19) AS INT) AS bin, count(*) AS n
      FROM clean WHERE light_intensity IS NOT NULL GROUP BY 1)
SELECT bins.bin, 5.0 * bins.bin AS lower, 5.0 * bins.bin + 5 AS upper, coalesce(c.n, 0) AS n
FROM bins LEFT JOIN c USING (bin)"""

WARD_HOURLY_PROFILE_SQL = f"""
WITH {CLEAN_CTE},
w AS (SELECT device_id,
             lower(regexp_replace(ward, '^[\\s\\x{{85}}\\x{{A0}}\\x{{3000}}]+|[\\s\\x{{85}}\\x{{A0}}\\x{{3000}}]+$', '', 'g')) AS k
      FROM lamp_devices)
SELECT CASE WHEN w.k IS NULL OR w.k = '' THEN 'unknown' ELSE w.k END AS ward_key,
       CAST(hour(timestamp) AS INT) AS hour, count(*) AS n, avg(light_intensity) AS mean_intensity,
       100.0 * count(*) FILTER (WHERE voltage > 0) / count(*) AS pct_on
FROM clean LEFT JOIN w USING (device_id) GROUP BY 1, 2"""

DEDUPE_DELIVERIES_SQL = """
SELECT device_id, seq, f.ingest_ts AS ingest_ts, f.topic AS topic, f.payload AS payload, deliveries
FROM (SELECT device_id, seq, min({'ingest_ts': ingest_ts, 'payload': payload, 'topic': topic}) AS f,
             count(*) AS deliveries FROM lamp_payloads GROUP BY device_id, seq)"""

_WS = "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
_NUMBER = "^[+-]?(([0-9](_?[0-9])*)(\\.([0-9](_?[0-9])*)?)?|\\.[0-9](_?[0-9])*)([eE][+-]?[0-9](_?[0-9])*)?$"
_SPECIAL = "^[+-]?(nan|inf|infinity)$"

PAYLOAD_FIELDS_CTE = f"""
sp AS (SELECT *, string_split(trim(payload, '{{}}'), ';') AS parts FROM lamp_payloads),
f AS (SELECT *, len(parts) AS nf,
             regexp_replace(parts[1], '^{_WS}+|{_WS}+$', '', 'g') AS f1,
             regexp_replace(parts[2], '^{_WS}+|{_WS}+$', '', 'g') AS f2,
             regexp_replace(parts[3], '^{_WS}+|{_WS}+$', '', 'g') AS f3 FROM sp),
g AS (SELECT *, coalesce(regexp_full_match(f2, '{_NUMBER}') OR regexp_full_match(lower(f2), '{_SPECIAL}'), false) AS ok2,
                coalesce(regexp_full_match(f3, '{_NUMBER}') OR regexp_full_match(lower(f3), '{_SPECIAL}'), false) AS ok3
      FROM f)"""


def _num_sql(field: str) -> str:
    return (f"CASE WHEN regexp_full_match(lower({field}), '^[+-]?nan$') THEN NULL "
            f"ELSE CAST(replace({field}, '_', '') AS DOUBLE) END")


PARSE_PAYLOADS_SQL = f"""
WITH {PAYLOAD_FIELDS_CTE}
SELECT device_id, seq, ingest_ts, f1 AS timestamp_str, {_num_sql('f2')} AS light_intensity,
       {_num_sql('f3')} AS voltage
FROM g WHERE nf >= 3 AND ok2 AND ok3"""

REJECTED_PAYLOADS_SQL = f"""
WITH {PAYLOAD_FIELDS_CTE}
SELECT device_id, seq, ingest_ts, payload,
       CASE WHEN nf < 3 THEN 'too_few_fields' ELSE 'bad_number' END AS reason
FROM g WHERE NOT (nf >= 3 AND ok2 AND ok3)"""

PARSE_EVENT_TIME_SQL = f"""
WITH {PAYLOAD_FIELDS_CTE},
a AS (SELECT device_id, seq, ingest_ts, f1 AS timestamp_str,
             CASE WHEN regexp_full_match(f1, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} [0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}')
                  THEN try_strptime(f1, '%Y-%m-%d %H:%M:%S') END AS ts
      FROM g WHERE nf >= 3 AND ok2 AND ok3)
SELECT device_id, seq, ingest_ts, timestamp_str,
       coalesce(CAST(ts AS TIMESTAMP), date_trunc('second', ingest_ts)) AS timestamp,
       ts IS NULL AS used_fallback
FROM a"""

MODEL_LEADERBOARD_SQL = """
SELECT run_id, model, accuracy, CAST(row_number() OVER (PARTITION BY run_id ORDER BY accuracy DESC,
       CASE model WHEN 'Decision Tree' THEN 0 WHEN 'Logistic Regression' THEN 1
                  WHEN 'K-Nearest Neighbors' THEN 2 ELSE 3 END, model) AS INT) AS rank
FROM training_runs"""

BEST_MODEL_WEIGHTED_SQL = f"""
WITH lb AS ({MODEL_LEADERBOARD_SQL.replace('SELECT run_id, model, accuracy,', 'SELECT run_id, model, accuracy, f1, validation_acc, crossval_mean,', 1)}),
s AS (SELECT *, 0.3 * accuracy + 0.3 * f1 + 0.2 * validation_acc + 0.2 * crossval_mean AS weighted_score FROM lb)
SELECT run_id, model, weighted_score FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY weighted_score DESC, rank) AS pick FROM s)
WHERE pick = 1"""

BEST_MODEL_SUMMARY_SQL = f"""
WITH lb AS ({MODEL_LEADERBOARD_SQL.replace('SELECT run_id, model, accuracy,', 'SELECT run_id, model, accuracy, f1,', 1)})
SELECT run_id, arg_min(model, rank) AS best_model, arg_min(accuracy, rank) AS best_accuracy,
       avg(f1) AS mean_f1, count(*) AS n_models
FROM lb GROUP BY run_id"""

ACCURACY_VERDICT_SQL = f"""
WITH s AS ({BEST_MODEL_SUMMARY_SQL}),
t AS (SELECT run_id, min(task) AS task FROM training_runs GROUP BY run_id)
SELECT run_id, task, best_accuracy,
       CASE WHEN best_accuracy > 0.95 THEN 'too high' WHEN best_accuracy < 0.7 THEN 'too low'
            ELSE 'realistic' END AS verdict,
       CASE WHEN task = 'forecast' THEN (CASE WHEN best_accuracy < 0.9 THEN 'Excellent' ELSE 'Good' END)
       END AS realism
FROM s JOIN t USING (run_id)"""

TOP_FEATURE_IMPORTANCES_SQL = """
WITH e AS (SELECT run_id, model, unnest(map_keys(feature_importances)) AS feature,
                  unnest(map_values(feature_importances)) AS importance
           FROM training_runs WHERE feature_importances IS NOT NULL)
SELECT run_id, model, rank, feature, importance FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY run_id, model ORDER BY importance DESC, feature) AS INT)
         AS rank FROM e) WHERE rank <= 10"""

ATTACH_MODEL_METRICS_SQL = """
WITH v AS (SELECT model, count(*) AS n_predictions FROM prediction_log GROUP BY model),
r AS (SELECT model, run_id, accuracy, f1, validation_acc FROM (
        SELECT *, row_number() OVER (PARTITION BY model ORDER BY trained_at DESC, run_id DESC) AS rn
        FROM training_runs WHERE task = 'forecast' AND scope = 'fleet') WHERE rn = 1)
SELECT model, n_predictions, run_id, accuracy, f1, validation_acc FROM v JOIN r USING (model)"""

SCORED_CTE = f"""
sc AS (SELECT device_id, seq, model, timestamp, prediction, confidence, probabilities,
              {_RULE.format(v='input_voltage', i='input_intensity')} AS actual FROM (
         SELECT *, row_number() OVER (PARTITION BY device_id, seq, model
                                      ORDER BY logged_at, prediction, confidence, timestamp,
                                               input_intensity, input_voltage) AS rn
         FROM prediction_log) WHERE rn = 1)"""

ACCURACY_BY_MODEL_SQL = f"""
WITH {SCORED_CTE}
SELECT model, count(*) AS n, avg(CASE WHEN prediction = actual THEN 1.0 ELSE 0.0 END) AS accuracy
FROM sc GROUP BY model"""

CONFUSION_CTE = f"""
{SCORED_CTE},
cls AS (SELECT DISTINCT model, actual AS c FROM sc UNION SELECT DISTINCT model, prediction FROM sc),
cnt AS (SELECT model, actual, prediction AS predicted, count(*) AS n FROM sc GROUP BY 1, 2, 3),
cm AS (SELECT a.model, a.c AS actual, p.c AS predicted, coalesce(cnt.n, 0) AS n
       FROM cls a JOIN cls p USING (model)
       LEFT JOIN cnt ON cnt.model = a.model AND cnt.actual = a.c AND cnt.predicted = p.c),
pc AS (SELECT model, c,
              sum(n) FILTER (WHERE actual = c AND predicted = c) AS tp,
              sum(n) FILTER (WHERE predicted = c) AS pn,
              sum(n) FILTER (WHERE actual = c) AS an,
              (SELECT sum(n) FROM cm x WHERE x.model = y.model) AS total
       FROM (SELECT cm.*, cls.c FROM cm JOIN cls USING (model)) y GROUP BY model, c),
pm AS (SELECT *, CASE WHEN pn = 0 THEN 0.0 ELSE tp / pn END AS p,
              CASE WHEN an = 0 THEN 0.0 ELSE tp / an END AS r FROM pc),
pf AS (SELECT *, CASE WHEN p + r = 0 THEN 0.0 ELSE 2 * p * r / (p + r) END AS f FROM pm)"""

CONFUSION_MATRIX_SQL = f"WITH {CONFUSION_CTE} SELECT model, actual, predicted, n FROM cm"

WEIGHTED_METRICS_SQL = f"""
WITH {CONFUSION_CTE}
SELECT model, sum(p * an / total) AS precision, sum(r * an / total) AS recall,
       sum(f * an / total) AS f1 FROM pf GROUP BY model"""

OUTCOME_COUNTS_SQL = f"""
WITH {CONFUSION_CTE}
SELECT model, avg(tp) AS tp, avg(total - tp - (pn - tp) - (an - tp)) AS tn, avg(pn - tp) AS fp,
       avg(an - tp) AS fn FROM pf GROUP BY model"""

CLASSIFICATION_REPORT_SQL = f"""
WITH {CONFUSION_CTE}
SELECT model, c AS row_label, p AS precision, r AS recall, f AS f1, CAST(an AS BIGINT) AS support FROM pf
UNION ALL SELECT model, 'accuracy', NULL, NULL, sum(tp) / max(total), CAST(max(total) AS BIGINT)
FROM pf GROUP BY model
UNION ALL SELECT model, 'macro avg', avg(p), avg(r), avg(f), CAST(max(total) AS BIGINT) FROM pf GROUP BY model
UNION ALL SELECT model, 'weighted avg', sum(p * an) / max(total), sum(r * an) / max(total),
                 sum(f * an) / max(total), CAST(max(total) AS BIGINT) FROM pf GROUP BY model"""

AUC_OVR_SQL = f"""
WITH {SCORED_CTE},
cls AS (SELECT DISTINCT model, actual AS c FROM sc),
s AS (SELECT sc.model, cls.c, coalesce(element_at(probabilities, cls.c)[1], 0.0) AS s,
             CASE WHEN actual = cls.c THEN 1 ELSE 0 END AS pos
      FROM sc JOIN cls USING (model)),
g AS (SELECT model, c, s, sum(pos) AS p, sum(1 - pos) AS q FROM s GROUP BY 1, 2, 3),
w AS (SELECT *, coalesce(sum(q) OVER (PARTITION BY model, c ORDER BY s
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g),
pcl AS (SELECT model, c, sum(p * (below + 0.5 * q)) / (sum(p) * sum(q)) AS auc, sum(p) AS support
        FROM w GROUP BY model, c),
m AS (SELECT DISTINCT model FROM sc)
SELECT m.model, CASE WHEN count(pcl.c) >= 2 THEN sum(auc * support) / sum(support) END AS auc_roc
FROM m LEFT JOIN pcl USING (model) GROUP BY m.model"""

PREDICTION_PIVOT_SQL = """
WITH f AS (SELECT device_id, timestamp, model, prediction FROM (
             SELECT *, row_number() OVER (PARTITION BY device_id, timestamp, model
                                          ORDER BY logged_at, seq, prediction) AS rn
             FROM prediction_log) WHERE rn = 1),
k AS (SELECT DISTINCT device_id, timestamp FROM prediction_log)
SELECT k.device_id, k.timestamp,
       max(prediction) FILTER (WHERE model = 'Decision Tree') AS decision_tree,
       max(prediction) FILTER (WHERE model = 'Logistic Regression') AS logistic_regression,
       max(prediction) FILTER (WHERE model = 'K-Nearest Neighbors') AS k_nearest_neighbors
FROM k LEFT JOIN f USING (device_id, timestamp) GROUP BY k.device_id, k.timestamp"""

FORWARD_FILL_PREDICTIONS_SQL = f"""
WITH p AS ({PREDICTION_PIVOT_SQL})
SELECT device_id, timestamp,
  last_value(decision_tree IGNORE NULLS) OVER w AS decision_tree,
  last_value(logistic_regression IGNORE NULLS) OVER w AS logistic_regression,
  last_value(k_nearest_neighbors IGNORE NULLS) OVER w AS k_nearest_neighbors
FROM p WINDOW w AS (PARTITION BY device_id ORDER BY timestamp
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

_FEATURE_CTE = f"""
{CLEAN_CTE},
h AS (SELECT *, CAST(hour(timestamp) AS INT) AS hour,
             CASE WHEN voltage > 0 THEN 0 ELSE 1 END AS off,
             row_number() OVER (PARTITION BY device_id ORDER BY seq) AS pos FROM clean),
fe AS (SELECT *,
         avg(light_intensity) OVER (PARTITION BY device_id ORDER BY seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
           AS intensity_rolling_mean,
         coalesce(stddev_samp(light_intensity) OVER (PARTITION BY device_id ORDER BY seq
                  ROWS BETWEEN 4 PRECEDING AND CURRENT ROW), 0.0) AS intensity_rolling_std,
         CAST(coalesce(voltage <> lag(voltage) OVER (PARTITION BY device_id ORDER BY seq), true) AS INT)
           AS voltage_change,
         CAST(CASE WHEN off = 1 THEN 0 ELSE pos - coalesce(max(CASE WHEN off = 1 THEN pos END)
              OVER (PARTITION BY device_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)
              END AS INT) AS lamp_on_duration,
         lead(class, 3) OVER (PARTITION BY device_id ORDER BY seq) AS next_period_class
       FROM h)"""

ROLLING_INTENSITY_MEAN_SQL = f"WITH {_FEATURE_CTE} SELECT device_id, seq, intensity_rolling_mean FROM fe"
ROLLING_INTENSITY_STD_SQL = f"WITH {_FEATURE_CTE} SELECT device_id, seq, intensity_rolling_std FROM fe"
VOLTAGE_CHANGE_FLAG_SQL = f"WITH {_FEATURE_CTE} SELECT device_id, seq, voltage_change FROM fe"
LAMP_ON_RUN_LENGTH_SQL = f"WITH {_FEATURE_CTE} SELECT device_id, seq, lamp_on_duration FROM fe"

FUTURE_CLASS_TARGET_SQL = f"""
WITH {_FEATURE_CTE}
SELECT device_id, seq, light_intensity, voltage, hour, sin(2 * pi() * hour / 24) AS hour_sin,
       cos(2 * pi() * hour / 24) AS hour_cos, intensity_rolling_mean, intensity_rolling_std,
       lamp_on_duration, voltage * (100 - light_intensity) / 10000 AS energy_estimate,
       next_period_class
FROM fe WHERE next_period_class IS NOT NULL"""

CALENDAR_FEATURES_SQL = f"""
WITH {CLEAN_CTE}
SELECT device_id, seq, CAST(hour(timestamp) AS INT) AS hour, CAST(minute(timestamp) AS INT) AS minute,
       CAST(isodow(timestamp) - 1 AS INT) AS day_of_week,
       CAST(isodow(timestamp) - 1 IN (5, 6) AS INT) AS is_weekend
FROM clean"""

NIGHT_FLAG_SQL = f"""
WITH {CLEAN_CTE}
SELECT device_id, seq, CAST(hour(timestamp) AS INT) AS hour,
       CAST(hour(timestamp) >= 18 OR hour(timestamp) <= 6 AS INT) AS is_night FROM clean"""

CYCLICAL_HOUR_SQL = f"""
WITH {CLEAN_CTE}
SELECT device_id, seq, sin(2 * pi() * hour(timestamp) / 24) AS hour_sin,
       cos(2 * pi() * hour(timestamp) / 24) AS hour_cos FROM clean"""

LIGHT_CATEGORY_SQL = f"""
WITH {CLEAN_CTE}
SELECT device_id, seq, light_intensity,
       CASE WHEN light_intensity > 0 AND light_intensity <= 30 THEN 'Dark'
            WHEN light_intensity > 30 AND light_intensity <= 70 THEN 'Medium'
            WHEN light_intensity > 70 AND light_intensity <= 100 THEN 'Bright' END AS light_category
FROM clean"""

INTERACTION_FEATURES_SQL = f"""
WITH {CLEAN_CTE}
SELECT device_id, seq, hour(timestamp) * light_intensity / 100 AS hour_light_interaction,
       voltage * (100 - light_intensity) / 10000 AS energy_estimate FROM clean"""

DAILY_ACTIVE_DEVICES_EXACT_SQL = """
SELECT CAST(timestamp AS DATE) AS date, count(DISTINCT device_id) AS devices, count(*) AS readings
FROM lamp_readings GROUP BY 1"""

STUCK_LAMP_REPORT_SQL = f"""
WITH {CLEAN_CTE}
SELECT device_id, count(light_intensity) AS n,
       count(*) FILTER (WHERE voltage > 0 AND light_intensity >= 70) AS on_by_day,
       count(*) FILTER (WHERE NOT (voltage > 0) AND light_intensity < 30) AS off_by_night,
       100.0 * count(*) FILTER (WHERE voltage > 0 AND light_intensity >= 70) / nullif(count(light_intensity), 0)
         AS pct_on_by_day,
       100.0 * count(*) FILTER (WHERE NOT (voltage > 0) AND light_intensity < 30) / nullif(count(light_intensity), 0)
         AS pct_off_by_night
FROM clean GROUP BY device_id"""

DEVICE_DRIFT_REPORT_SQL = f"""
WITH {CLEAN_CTE},
w AS (SELECT device_id, CAST(date_trunc('week', timestamp) AS DATE) AS week_start, count(*) AS n,
             avg(light_intensity) AS mean_intensity,
             100.0 * count(*) FILTER (WHERE voltage > 0) / count(*) AS pct_on
      FROM clean GROUP BY 1, 2)
SELECT *, mean_intensity - first_value(mean_intensity) OVER d AS delta_mean_intensity,
       pct_on - first_value(pct_on) OVER d AS delta_pct_on
FROM w WINDOW d AS (PARTITION BY device_id ORDER BY week_start
                    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"""

SELECT_FEATURES_SQL = f"""
WITH {_FEATURE_CTE}
SELECT light_intensity, voltage, hour, CAST(minute(timestamp) AS INT) AS minute,
       CAST(isodow(timestamp) - 1 AS INT) AS day_of_week,
       CAST(isodow(timestamp) - 1 IN (5, 6) AS INT) AS is_weekend,
       sin(2 * pi() * hour / 24) AS hour_sin, cos(2 * pi() * hour / 24) AS hour_cos,
       intensity_rolling_mean, intensity_rolling_std, voltage_change, lamp_on_duration,
       hour * light_intensity / 100 AS hour_light_interaction,
       voltage * (100 - light_intensity) / 10000 AS energy_estimate, class
FROM fe"""

OUTCOMES_CTE = f"""
{SCORED_CTE},
rd AS (SELECT device_id, seq, {_RULE.format(v='input_voltage', i='input_intensity')} AS period FROM (
         SELECT *, row_number() OVER (PARTITION BY device_id, seq
                                      ORDER BY logged_at, input_intensity, input_voltage) AS rn
         FROM prediction_log) WHERE rn = 1),
nx AS (SELECT device_id, seq, lead(seq, 3) OVER s AS actual_seq, lead(period, 3) OVER s AS later
       FROM rd WINDOW s AS (PARTITION BY device_id ORDER BY seq)),
oc AS (SELECT device_id, seq, model, prediction, confidence, actual_seq, later AS actual,
              prediction = later AS correct
       FROM sc JOIN nx USING (device_id, seq) WHERE actual_seq IS NOT NULL)"""

FORECAST_OUTCOMES_SQL = f"WITH {OUTCOMES_CTE} SELECT * FROM oc"

FORECAST_CALIBRATION_SQL = f"""
WITH {OUTCOMES_CTE}
SELECT model, CAST(least(floor(confidence / 10), 9) AS INT) AS band, count(*) AS n,
       avg(confidence) AS mean_confidence, 100 * avg(CAST(correct AS INT)) AS pct_correct
FROM oc
WHERE confidence BETWEEN 0 AND 100 AND (device_id, seq, model) NOT IN (
  SELECT (device_id, seq, model) FROM prediction_log WHERE cardinality(probabilities) = 0)
GROUP BY 1, 2"""

MODEL_DRIFT_BY_WARD_SQL = f"""
WITH {SCORED_CTE},
w AS (SELECT device_id, nullif(lower(trim(ward)), '') AS k FROM lamp_devices),
a AS (SELECT coalesce(k, 'unknown') AS ward_key, CAST(date_trunc('week', timestamp) AS DATE) AS week_start,
             model, count(*) AS n, avg(CAST(prediction = actual AS INT)) AS accuracy
      FROM sc LEFT JOIN w USING (device_id) GROUP BY 1, 2, 3)
SELECT *, accuracy - first_value(accuracy) OVER (PARTITION BY ward_key, model ORDER BY week_start) AS change
FROM a"""

SILENT_DEVICES_SQL = f"""
WITH {PAYLOAD_FIELDS_CTE},
l AS (SELECT device_id, max(ingest_ts) AS last_message_at,
             max(ingest_ts) FILTER (WHERE nf >= 3 AND ok2 AND ok3) AS last_reading_at
      FROM g GROUP BY device_id)
SELECT device_id, status, last_message_at, last_reading_at,
       CAST(floor(epoch_us((SELECT max(ingest_ts) FROM lamp_payloads)) / 1e6 - epoch_us(last_reading_at) / 1e6)
            AS BIGINT) AS silent_s
FROM lamp_devices LEFT JOIN l USING (device_id)"""

CAPTURE_SESSION_SUMMARY_SQL = f"""
WITH {PAYLOAD_FIELDS_CTE},
m AS (SELECT DISTINCT ON (device_id, seq) *, nf >= 3 AND ok2 AND ok3 AS accepted
      FROM g ORDER BY device_id, seq, ingest_ts, payload),
t AS (SELECT device_id, accepted, coalesce(
               CASE WHEN regexp_full_match(f1, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} [0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}')
                    THEN try_strptime(f1, '%Y-%m-%d %H:%M:%S') END,
               date_trunc('second', ingest_ts)) AS sent FROM m),
b AS (SELECT *, CASE WHEN sent - lag(sent) OVER (PARTITION BY device_id ORDER BY sent) <= INTERVAL 60 SECOND
                     THEN 0 ELSE 1 END AS fresh FROM t),
s AS (SELECT *, sum(fresh) OVER (PARTITION BY device_id ORDER BY sent) AS session FROM b)
SELECT device_id, CAST(session AS INT) AS session, min(sent) AS started_at, max(sent) AS ended_at,
       CAST(epoch(max(sent) - min(sent)) AS BIGINT) AS duration_s,
       count(*) FILTER (WHERE accepted) AS n_readings, count(*) FILTER (WHERE NOT accepted) AS n_rejected,
       100.0 * count(*) FILTER (WHERE NOT accepted) / count(*) AS pct_rejected
FROM s GROUP BY device_id, session"""

LAMP_BURNING_HOURS_SQL = f"""
WITH {CLEAN_CTE},
r AS (SELECT DISTINCT ON (device_id, timestamp) * FROM clean ORDER BY device_id, timestamp, seq DESC),
s AS (SELECT *, lead(timestamp) OVER (PARTITION BY device_id ORDER BY timestamp) AS until FROM r),
d AS (SELECT *, unnest([CAST(timestamp AS DATE), CAST(timestamp AS DATE) + 1])::DATE AS date
      FROM s WHERE until <= timestamp + INTERVAL 60 SECONDS),
p AS (SELECT *, (epoch_us(least(until, CAST(date + 1 AS TIMESTAMP))) -
                 epoch_us(greatest(timestamp, CAST(date AS TIMESTAMP)))) / 1e6 AS seconds FROM d)
SELECT device_id, date, sum(seconds) AS observed_s,
       coalesce(sum(seconds) FILTER (WHERE voltage > 0), 0) AS on_s,
       coalesce(sum(seconds) FILTER (WHERE voltage > 0 AND light_intensity >= 70), 0) AS daylight_on_s
FROM p WHERE seconds > 0 GROUP BY 1, 2"""
