"""Plain SQL statements of what the jobs compute, used to test them.

Each constant is a complete DuckDB query over the landing tables registered
as views under their own names (``clinic_claim_rows``, ``hospital_claim_rows``,
``edi_claim_lines``, ``landing_files``, ``load_runs``).  They are written the
brute-force way (a correlated "first run at or after arrival" lookup,
``row_number`` deduplication) so that they check the Spark plans rather than
mirror them.  Money is summed as DECIMAL(18,2); UTC dates come from
``AT TIME ZONE 'UTC'``.
"""

from __future__ import annotations

# Shared steps: which run loaded which path, the Bronze rows, harmonised and
# deduplicated claims, Silver and the daily Gold table.
BASE_CTES = r"""
WITH feed_loads AS (
    SELECT run_id, run_at, feed, pos FROM (
        SELECT run_id, run_at, status, feeds_done,
               unnest(coalesce(feeds, ['clinic_csv', 'clinic_parquet', 'hospital', 'edi_837'])) AS feed,
               generate_subscripts(coalesce(feeds, ['clinic_csv', 'clinic_parquet', 'hospital', 'edi_837']), 1) AS pos
        FROM load_runs)
    WHERE status <> 'stopped' OR pos <= coalesce(feeds_done, 0)
),
paths AS (
    SELECT feed, file_path, min(landed_at) AS first_landed_at
    FROM landing_files WHERE feed IS NOT NULL GROUP BY feed, file_path
),
assigned AS (
    SELECT p.feed, p.file_path, p.first_landed_at,
           (SELECT min(l.run_id) FROM feed_loads l
             WHERE l.feed = p.feed AND l.run_at >= p.first_landed_at) AS run_id
    FROM paths p
),
loaded AS (
    SELECT a.feed, a.file_path, a.first_landed_at, a.run_id, r.run_at
    FROM assigned a JOIN load_runs r USING (run_id)
),
bronze_clinic AS (
    SELECT c.* EXCLUDE (source_format),
           CASE WHEN c.source_format = 'CSV' THEN 'CSV' ELSE 'PARQUET' END AS source_format,
           l.run_id, l.run_at AS _ingested_at, l.feed
    FROM clinic_claim_rows c JOIN loaded l
      ON l.file_path = c.landing_file AND l.first_landed_at = c.landed_at
     AND l.feed = CASE WHEN c.source_format = 'CSV' THEN 'clinic_csv' ELSE 'clinic_parquet' END
),
bronze_hospital AS (
    SELECT h.*, l.run_id, l.run_at AS _ingested_at
    FROM hospital_claim_rows h JOIN loaded l
      ON l.feed = 'hospital' AND l.file_path = h.landing_file AND l.first_landed_at = h.landed_at
),
bronze_edi AS (
    SELECT e.*, l.run_id, l.run_at AS _ingested_at,
           coalesce(CASE WHEN json_valid(e.line) THEN json_type(e.line) = 'OBJECT' END, false) AS is_object
    FROM edi_claim_lines e JOIN loaded l
      ON l.feed = 'edi_837' AND l.file_path = e.landing_file AND l.first_landed_at = e.landed_at
),
h_clinic AS (
    SELECT claim_id AS unified_claim_id, patient_id,
           CASE WHEN regexp_full_match(encounter_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(encounter_date, '%Y-%m-%d') AS DATE) END AS service_date,
           CASE WHEN regexp_full_match(claim_amount, '-?[0-9]+(\.[0-9]+)?')
                THEN CAST(claim_amount AS DOUBLE) END AS total_amount,
           'CLINIC' AS source_system, landing_file, landed_at, _ingested_at,
           feed, encounter_date AS date_text, claim_amount AS amount_text, doctor_id, diagnosis_code, visit_type, run_id
    FROM bronze_clinic
),
h_hospital AS (
    SELECT hospital_claim_id AS unified_claim_id, patient_id,
           CASE WHEN regexp_full_match(admission_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(admission_date, '%Y-%m-%d') AS DATE) END AS service_date,
           total_facility_charges AS total_amount,
           'HOSPITAL' AS source_system, landing_file, landed_at, _ingested_at,
           admission_date AS date_text, facility_id, drg_code, discharge_date, admission_date, total_facility_charges, run_id
    FROM bronze_hospital
),
edi_objects AS (
    SELECT *, json_type(jline, '$.claim_information.total_claim_charge_amount') AS charge_kind
    FROM (SELECT *, CASE WHEN is_object THEN line END AS jline FROM bronze_edi) WHERE is_object
),
h_edi AS (
    SELECT CASE WHEN json_type(jline, '$.claim_information.claim_id') = 'VARCHAR'
                THEN jline ->> '$.claim_information.claim_id' END AS unified_claim_id,
           CASE WHEN json_type(jline, '$.subscriber.patient_id') = 'VARCHAR'
                THEN jline ->> '$.subscriber.patient_id' END AS patient_id,
           CAST(_ingested_at AT TIME ZONE 'UTC' AS DATE) AS service_date,
           CASE WHEN charge_kind IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'INTEGER')
                THEN CAST(jline ->> '$.claim_information.total_claim_charge_amount' AS DOUBLE) END AS total_amount,
           'EDI-837' AS source_system, landing_file, landed_at, _ingested_at, jline AS line, run_id, line_no
    FROM edi_objects
    WHERE json_type(jline, '$.claim_information') = 'OBJECT'
),
unified AS (
    SELECT unified_claim_id, patient_id, service_date, total_amount, source_system, landing_file, landed_at, _ingested_at
    FROM h_clinic
    UNION ALL
    SELECT unified_claim_id, patient_id, service_date, total_amount, source_system, landing_file, landed_at, _ingested_at
    FROM h_hospital
    UNION ALL
    SELECT unified_claim_id, patient_id, service_date, total_amount, source_system, landing_file, landed_at, _ingested_at
    FROM h_edi
),
unified_runs AS (
    SELECT unified_claim_id, patient_id, service_date, total_amount, source_system, landing_file, landed_at, _ingested_at, run_id
    FROM h_clinic
    UNION ALL
    SELECT unified_claim_id, patient_id, service_date, total_amount, source_system, landing_file, landed_at, _ingested_at, run_id
    FROM h_hospital
    UNION ALL
    SELECT unified_claim_id, patient_id, service_date, total_amount, source_system, landing_file, landed_at, _ingested_at, run_id
    FROM h_edi
),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY unified_claim_id, source_system
               ORDER BY _ingested_at DESC NULLS LAST, landed_at DESC NULLS LAST, landing_file DESC NULLS LAST,
                        patient_id DESC NULLS LAST, service_date DESC NULLS LAST, total_amount DESC NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY unified_claim_id, source_system) AS n
    FROM unified
),
latest AS (
    SELECT unified_claim_id, patient_id, service_date, total_amount, source_system, landing_file, landed_at, _ingested_at,
           CASE WHEN unified_claim_id IS NULL THEN 1 ELSE n END AS deliveries
    FROM ranked WHERE unified_claim_id IS NULL OR rn = 1
),
silver AS (
    SELECT unified_claim_id, patient_id, service_date, total_amount, source_system FROM latest
),
daily AS (
    SELECT service_date, source_system, count(unified_claim_id) AS total_claim_count,
           CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue,
           max(total_amount) AS max_single_claim_amount
    FROM silver GROUP BY service_date, source_system
),
patients AS (
    SELECT patient_id, count(unified_claim_id) AS lifetime_visits,
           CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS lifetime_spend,
           min(service_date) AS first_visit_date, max(service_date) AS last_visit_date
    FROM silver GROUP BY patient_id
)
"""

BRONZE_INGEST_ALL_FEEDS = BASE_CTES + """
SELECT l.feed, l.file_path AS landing_file, l.first_landed_at AS landed_at, l.run_id, l.run_at,
       CAST(count(*) AS BIGINT) AS row_count
FROM loaded l JOIN (
    SELECT CASE WHEN source_format = 'CSV' THEN 'clinic_csv' ELSE 'clinic_parquet' END AS feed, landing_file, landed_at
    FROM clinic_claim_rows
    UNION ALL SELECT 'hospital', landing_file, landed_at FROM hospital_claim_rows
    UNION ALL SELECT 'edi_837', landing_file, landed_at FROM edi_claim_lines
) r ON r.feed = l.feed AND r.landing_file = l.file_path AND r.landed_at = l.first_landed_at
GROUP BY ALL
"""

BRONZE_INGEST_CLINIC_CSV = BASE_CTES + """
SELECT claim_id, patient_id, doctor_id, encounter_date, diagnosis_code, claim_amount, visit_type,
       'clinic_csv' AS _source_feed, landing_file AS _ingested_file_name, _ingested_at
FROM bronze_clinic WHERE feed = 'clinic_csv'
"""

BRONZE_INGEST_CLINIC_PARQUET = BASE_CTES + """
SELECT claim_id, patient_id, doctor_id, encounter_date, diagnosis_code, claim_amount, visit_type,
       'clinic_parquet' AS _source_feed, landing_file AS _ingested_file_name, _ingested_at
FROM bronze_clinic WHERE feed = 'clinic_parquet'
"""

BRONZE_INGEST_HOSPITAL = BASE_CTES + """
SELECT hospital_claim_id, patient_id, facility_id, admission_date, discharge_date, drg_code, total_facility_charges,
       'hospital' AS _source_feed, landing_file AS _ingested_file_name, _ingested_at
FROM bronze_hospital
"""

BRONZE_CLINIC_COMBINED = BASE_CTES + """
SELECT claim_id, patient_id, doctor_id, encounter_date, diagnosis_code, claim_amount, visit_type,
       source_format AS _source_format, landing_file AS _ingested_file_name, _ingested_at
FROM bronze_clinic
"""

HARMONISE_CLINIC = BASE_CTES + """
SELECT unified_claim_id, patient_id, service_date, total_amount, source_system, landing_file, landed_at, _ingested_at
FROM h_clinic
"""

HARMONISE_HOSPITAL = BASE_CTES + """
SELECT unified_claim_id, patient_id, service_date, total_amount, source_system, landing_file, landed_at, _ingested_at
FROM h_hospital
"""

HARMONISE_EDI = BASE_CTES + """
SELECT unified_claim_id, patient_id, service_date, total_amount, source_system, landing_file, landed_at, _ingested_at
FROM h_edi
"""

UNIFIED_CLAIMS_UNION = BASE_CTES + "SELECT * FROM unified"

LATEST_CLAIM_PER_KEY = BASE_CTES + "SELECT * FROM latest"

SILVER_UNIFIED_CLAIMS = BASE_CTES + "SELECT * FROM silver"

GOLD_FINANCIAL_SUMMARY_DAILY = BASE_CTES + "SELECT * FROM daily"

GOLD_PATIENT_SUMMARY = BASE_CTES + "SELECT * FROM patients"

LATEST_DAY_METRICS = BASE_CTES + """
SELECT * FROM daily WHERE service_date = (SELECT max(service_date) FROM daily)
"""

DAILY_REVENUE_REPORT = BASE_CTES + """
SELECT service_date, source_system, total_claim_count,
       CAST(round(CAST(total_revenue AS DECIMAL(38,10)), 2) AS DOUBLE) AS total_revenue_usd,
       CAST(round(CAST(max_single_claim_amount AS DECIMAL(38,10)), 2) AS DOUBLE) AS highest_single_claim
FROM daily ORDER BY service_date DESC NULLS LAST, source_system
"""

TOP_PATIENTS_BY_SPEND = BASE_CTES + """
SELECT patient_id, lifetime_visits,
       CAST(round(CAST(lifetime_spend AS DECIMAL(38,10)), 2) AS DOUBLE) AS total_lifetime_spend,
       first_visit_date, last_visit_date
FROM patients ORDER BY lifetime_spend DESC NULLS LAST, patient_id ASC NULLS LAST LIMIT 10
"""

SOURCE_TOTALS = BASE_CTES + """
SELECT source_system, count(*) AS total_claims,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_dollars,
       max(service_date) AS most_recent_service
FROM silver GROUP BY source_system ORDER BY total_claims DESC, source_system
"""

DUPLICATE_CLAIM_KEYS = BASE_CTES + """
SELECT unified_claim_id, source_system, count(*) AS duplicate_count
FROM silver GROUP BY unified_claim_id, source_system HAVING count(*) > 1
"""

DAILY_ACTIVE_PATIENTS = BASE_CTES + """
SELECT service_date, source_system, count(DISTINCT patient_id) AS patients, count(*) AS claims
FROM silver GROUP BY service_date, source_system
"""

MONTHLY_REVENUE_BY_SOURCE = BASE_CTES + """
, m AS (SELECT strftime(service_date, '%Y-%m') AS service_month, * FROM silver)
SELECT service_month, source_system, count(unified_claim_id) AS claim_count,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue, count(DISTINCT patient_id) AS patients
FROM m GROUP BY service_month, source_system
UNION ALL
SELECT service_month, 'ALL', count(unified_claim_id),
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE), count(DISTINCT patient_id)
FROM m GROUP BY service_month
UNION ALL
SELECT 'ALL', 'ALL', count(unified_claim_id),
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE), count(DISTINCT patient_id)
FROM m
"""


def _kept(source_cte: str, tiebreak: str) -> str:
    """Kept deliveries of one harmonised source, with all its carried columns."""
    return f"""(SELECT * EXCLUDE (rn, n), CASE WHEN unified_claim_id IS NULL THEN 1 ELSE n END AS deliveries FROM (
        SELECT *, row_number() OVER (PARTITION BY unified_claim_id
               ORDER BY _ingested_at DESC NULLS LAST, landed_at DESC NULLS LAST, landing_file DESC NULLS LAST,
                        patient_id DESC NULLS LAST, service_date DESC NULLS LAST, total_amount DESC NULLS LAST,
                        {tiebreak}) AS rn,
               count(*) OVER (PARTITION BY unified_claim_id) AS n
        FROM {source_cte}) WHERE unified_claim_id IS NULL OR rn = 1)"""


# Ties left by the delivery order are broken by the source's own fields.
KEPT_CLINIC = _kept(
    "h_clinic",
    "doctor_id DESC NULLS LAST, diagnosis_code DESC NULLS LAST, visit_type DESC NULLS LAST, "
    "date_text DESC NULLS LAST, amount_text DESC NULLS LAST",
)
KEPT_HOSPITAL = _kept(
    "h_hospital",
    "facility_id DESC NULLS LAST, drg_code DESC NULLS LAST, discharge_date DESC NULLS LAST, "
    "admission_date DESC NULLS LAST, total_facility_charges DESC NULLS LAST",
)
KEPT_EDI = _kept("h_edi", "line_no DESC NULLS LAST")

APPROX_CLAIM_AMOUNT_QUANTILES_COUNTS = BASE_CTES + """
SELECT source_system, count(total_amount) AS n FROM silver WHERE total_amount IS NOT NULL GROUP BY source_system
"""

CLINIC_FORMAT_COUNTS = BASE_CTES + """
SELECT source_format AS _source_format, count(*) AS total_records FROM bronze_clinic GROUP BY source_format
"""

CLINIC_AMOUNT_PROFILE = BASE_CTES + r"""
, parsed AS (
    SELECT source_format,
           CASE WHEN regexp_full_match(claim_amount, '-?[0-9]+(\.[0-9]+)?')
                THEN CAST(CAST(claim_amount AS DECIMAL(18,2)) * 100 AS HUGEINT) END AS c
    FROM bronze_clinic
), s AS (
    SELECT source_format, count(*) AS total_records, sum(c) AS total, count(c) AS n,
           count(CASE WHEN c < 0 THEN 1 END) AS negative_claims_count
    FROM parsed GROUP BY source_format
)
SELECT source_format AS _source_format, total_records,
       CASE WHEN n = 0 THEN NULL
            WHEN total >= 0 THEN CAST((2 * total + n) // (2 * n) AS DOUBLE) / 100
            ELSE -CAST((-2 * total + n) // (2 * n) AS DOUBLE) / 100 END AS avg_claim_amount,
       negative_claims_count
FROM s
"""

DISTINCT_CLAIM_IDS = BASE_CTES + """
SELECT DISTINCT 'clinic' AS source, claim_id FROM bronze_clinic
UNION ALL
SELECT DISTINCT 'hospital' AS source, hospital_claim_id AS claim_id FROM bronze_hospital
"""

BRONZE_ROW_COUNTS = BASE_CTES + """
, counts AS (
    SELECT feed, count(*) AS n FROM bronze_clinic GROUP BY feed
    UNION ALL SELECT 'hospital', count(*) FROM bronze_hospital
    UNION ALL SELECT 'edi_837', count(*) FROM bronze_edi
)
SELECT f.feed, CAST(coalesce(sum(c.n), 0) AS BIGINT) AS row_count
FROM (VALUES ('clinic_csv'), ('clinic_parquet'), ('hospital'), ('edi_837')) f(feed)
LEFT JOIN counts c USING (feed) GROUP BY f.feed
"""

BRONZE_LOAD_HISTORY = BASE_CTES + """
, per_file AS (
    SELECT feed, landing_file, run_id, count(*) AS n FROM bronze_clinic GROUP BY ALL
    UNION ALL SELECT 'hospital', landing_file, run_id, count(*) FROM bronze_hospital GROUP BY ALL
    UNION ALL SELECT 'edi_837', landing_file, run_id, count(*) FROM bronze_edi GROUP BY ALL
)
SELECT p.feed, p.run_id, r.run_at, count(*) AS files_added, CAST(sum(p.n) AS BIGINT) AS rows_added
FROM per_file p JOIN load_runs r USING (run_id) GROUP BY p.feed, p.run_id, r.run_at
"""

CLINIC_CLAIM_DETAILS = BASE_CTES + """
SELECT claim_id, patient_id, claim_amount, diagnosis_code, source_format AS _source_format, _ingested_at
FROM bronze_clinic
"""

LANDING_FILE_INVENTORY = """
SELECT file_path, regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS folder,
       regexp_extract(file_path, '[^/]*$', 0) AS file_name,
       arg_max(feed, landed_at) AS feed, arg_max(size_bytes, landed_at) AS size_bytes, max(landed_at) AS landed_at
FROM landing_files GROUP BY file_path
HAVING arg_max(size_bytes, landed_at) <> 0
"""

REWRITTEN_LANDING_FILES = """
SELECT file_path, arg_min(feed, landed_at) AS feed, count(*) AS versions,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       arg_min(size_bytes, landed_at) AS first_size_bytes, arg_max(size_bytes, landed_at) AS last_size_bytes
FROM landing_files GROUP BY file_path HAVING count(*) >= 2
"""

PENDING_LANDING_FILES = BASE_CTES + """
, target AS (SELECT run_id, run_at FROM load_runs WHERE run_id = (SELECT max(run_id) FROM load_runs)),
with_rows AS (
    SELECT DISTINCT feed, landing_file FROM bronze_clinic
    UNION SELECT 'hospital', landing_file FROM bronze_hospital
    UNION SELECT 'edi_837', landing_file FROM bronze_edi
)
SELECT a.feed, a.file_path, a.first_landed_at,
       CAST(floor(epoch_us(t.run_at - a.first_landed_at) / 3600000000) AS BIGINT) AS waiting_hours
FROM assigned a, target t
WHERE a.first_landed_at <= t.run_at
  AND (a.run_id IS NULL OR a.run_id > t.run_id
       OR NOT EXISTS (SELECT 1 FROM with_rows w WHERE w.feed = a.feed AND w.landing_file = a.file_path))
"""

FEED_FRESHNESS_BY_RUN = """
WITH grid AS (
    SELECT r.run_id, r.run_at, f.feed
    FROM load_runs r, (VALUES ('clinic_csv'), ('clinic_parquet'), ('hospital'), ('edi_837')) f(feed)
), last AS (
    SELECT g.run_id, g.run_at, g.feed,
           (SELECT max(l.landed_at) FROM landing_files l WHERE l.feed = g.feed AND l.landed_at <= g.run_at) AS last_arrival
    FROM grid g
)
SELECT run_id, feed, last_arrival,
       CAST(floor(epoch_us(run_at - last_arrival) / 3600000000) AS BIGINT) AS hours_since,
       coalesce(floor(epoch_us(run_at - last_arrival) / 3600000000) > 48, true) AS stale
FROM last
"""

BRONZE_RESTART_AFTER_STOP = BASE_CTES + """
, stopped AS (
    SELECT run_id AS stopped_run_id, run_at AS stopped_at, feed, pos FROM (
        SELECT run_id, run_at, feeds_done,
               unnest(coalesce(feeds, ['clinic_csv', 'clinic_parquet', 'hospital', 'edi_837'])) AS feed,
               generate_subscripts(coalesce(feeds, ['clinic_csv', 'clinic_parquet', 'hospital', 'edi_837']), 1) AS pos
        FROM load_runs WHERE status = 'stopped')
    WHERE pos > coalesce(feeds_done, 0)
), resumed AS (
    SELECT s.*, (SELECT min(l.run_id) FROM feed_loads l WHERE l.feed = s.feed AND l.run_at > s.stopped_at) AS resumed_run_id
    FROM stopped s
), with_rows AS (
    SELECT DISTINCT feed, landing_file, landed_at, run_id FROM bronze_clinic
    UNION SELECT 'hospital', landing_file, landed_at, run_id FROM bronze_hospital
    UNION SELECT 'edi_837', landing_file, landed_at, run_id FROM bronze_edi
)
SELECT stopped_run_id, feed, resumed_run_id,
       (SELECT count(*) FROM with_rows w
         WHERE w.feed = r.feed AND w.run_id = r.resumed_run_id AND w.landed_at <= r.stopped_at) AS files_resumed
FROM resumed r
"""

_FACTS = """
, facts AS (
    SELECT feed, unified_claim_id, patient_id, service_date, total_amount, source_system, landing_file, landed_at,
           _ingested_at, date_text, amount_text IS NOT NULL AS amount_present FROM h_clinic
    UNION ALL
    SELECT 'hospital', unified_claim_id, patient_id, service_date, total_amount, source_system, landing_file, landed_at,
           _ingested_at, date_text, total_amount IS NOT NULL FROM h_hospital
    UNION ALL
    SELECT 'edi_837', unified_claim_id, patient_id, service_date, total_amount, source_system, landing_file, landed_at,
           _ingested_at, NULL, json_type(line, '$.claim_information.total_claim_charge_amount') NOT IN ('NULL')
           AND json_type(line, '$.claim_information.total_claim_charge_amount') IS NOT NULL FROM h_edi
), malformed_lines AS (
    SELECT 'edi_837' AS feed, landing_file FROM bronze_edi WHERE NOT is_object
)
"""

DATA_QUALITY_REPORT = BASE_CTES + _FACTS + """
, base AS (
    SELECT feed, count(*) AS rows, count(*) - count(unified_claim_id) AS null_id,
           count(CASE WHEN date_text IS NOT NULL AND service_date IS NULL THEN 1 END) AS bad_date,
           count(CASE WHEN amount_present AND total_amount IS NULL THEN 1 END) AS bad_amount,
           count(CASE WHEN total_amount < 0 THEN 1 END) AS negative_amount
    FROM facts GROUP BY feed
), reps AS (
    SELECT feed, sum(n - 1) AS repeated_rows FROM (
        SELECT feed, count(*) AS n FROM facts
        GROUP BY feed, unified_claim_id, patient_id, service_date, total_amount, source_system, landing_file, landed_at, _ingested_at)
    GROUP BY feed
), bad AS (SELECT feed, count(*) AS malformed FROM malformed_lines GROUP BY feed)
SELECT f.feed, coalesce(rows, 0) AS rows, coalesce(null_id, 0) AS null_id, coalesce(bad_date, 0) AS bad_date,
       coalesce(bad_amount, 0) AS bad_amount, coalesce(negative_amount, 0) AS negative_amount,
       CAST(coalesce(repeated_rows, 0) AS BIGINT) AS repeated_rows, coalesce(malformed, 0) AS malformed
FROM (VALUES ('clinic_csv'), ('clinic_parquet'), ('hospital'), ('edi_837')) f(feed)
LEFT JOIN base USING (feed) LEFT JOIN reps USING (feed) LEFT JOIN bad USING (feed)
"""

CLAIM_QUARANTINE = BASE_CTES + _FACTS + """
, reasons AS (
    SELECT unified_claim_id, source_system, patient_id, landing_file,
           list_filter([
               CASE WHEN unified_claim_id IS NULL THEN 'null_id' END,
               CASE WHEN patient_id IS NULL THEN 'null_patient' END,
               CASE WHEN date_text IS NOT NULL AND service_date IS NULL THEN 'bad_date' END,
               CASE WHEN service_date IS NULL AND date_text IS NULL THEN 'null_date' END,
               CASE WHEN amount_present AND total_amount IS NULL THEN 'bad_amount' END,
               CASE WHEN total_amount IS NULL AND NOT amount_present THEN 'null_amount' END,
               CASE WHEN total_amount < 0 THEN 'negative_amount' END], lambda x: x IS NOT NULL) AS reasons
    FROM facts
)
SELECT * FROM reasons WHERE len(reasons) > 0
UNION ALL
SELECT NULL, NULL, NULL, landing_file, ['malformed'] FROM malformed_lines
"""

CLAIM_CORRECTIONS_AUDIT = BASE_CTES + """
, ordered AS (
    SELECT *,
           row_number() OVER (PARTITION BY unified_claim_id, source_system
               ORDER BY _ingested_at NULLS FIRST, landed_at NULLS FIRST, landing_file NULLS FIRST,
                        patient_id NULLS FIRST, service_date NULLS FIRST, total_amount NULLS FIRST) AS first_rank,
           row_number() OVER (PARTITION BY unified_claim_id, source_system
               ORDER BY _ingested_at DESC NULLS LAST, landed_at DESC NULLS LAST, landing_file DESC NULLS LAST,
                        patient_id DESC NULLS LAST, service_date DESC NULLS LAST, total_amount DESC NULLS LAST) AS last_rank
    FROM unified WHERE unified_claim_id IS NOT NULL
), keys AS (
    SELECT unified_claim_id, source_system, count(*) AS deliveries
    FROM ordered GROUP BY ALL
    HAVING count(DISTINCT (coalesce(patient_id, '<null>'), coalesce(CAST(service_date AS VARCHAR), '<null>'),
                           coalesce(CAST(total_amount AS VARCHAR), '<null>'))) > 1
)
SELECT k.unified_claim_id, k.source_system, k.deliveries, f.total_amount AS first_amount, l.total_amount AS final_amount,
       CAST(CAST(l.total_amount AS DECIMAL(18,2)) - CAST(f.total_amount AS DECIMAL(18,2)) AS DOUBLE) AS amount_change,
       f.service_date AS first_service_date, l.service_date AS final_service_date
FROM keys k
JOIN ordered f ON f.unified_claim_id = k.unified_claim_id AND f.source_system = k.source_system AND f.first_rank = 1
JOIN ordered l ON l.unified_claim_id = k.unified_claim_id AND l.source_system = k.source_system AND l.last_rank = 1
"""

AMOUNT_RECONCILIATION = BASE_CTES + """
, s AS (SELECT source_system, count(unified_claim_id) AS silver_claims,
               sum(CAST(total_amount AS DECIMAL(18,2))) AS a FROM silver GROUP BY source_system),
d AS (SELECT source_system, sum(total_claim_count) AS daily_claims,
             sum(CAST(total_revenue AS DECIMAL(18,2))) AS a FROM daily GROUP BY source_system),
p AS (SELECT source_system, sum(spend) AS a FROM (
          SELECT source_system, patient_id, sum(CAST(total_amount AS DECIMAL(18,2))) AS spend
          FROM silver GROUP BY source_system, patient_id) GROUP BY source_system)
SELECT s.source_system, s.silver_claims, CAST(s.a AS DOUBLE) AS silver_amount, CAST(d.daily_claims AS BIGINT) AS daily_claims,
       CAST(d.a AS DOUBLE) AS daily_amount, CAST(p.a AS DOUBLE) AS patient_amount,
       (s.a IS NOT DISTINCT FROM d.a AND s.a IS NOT DISTINCT FROM p.a AND s.silver_claims = d.daily_claims) AS matches
FROM s JOIN d USING (source_system) JOIN p USING (source_system)
"""

_STAYS = f"""
, stays AS (
    SELECT *,
           CASE WHEN regexp_full_match(admission_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                THEN CAST(try_strptime(admission_date, '%Y-%m-%d') AS DATE) END AS adm,
           CASE WHEN regexp_full_match(discharge_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                THEN CAST(try_strptime(discharge_date, '%Y-%m-%d') AS DATE) END AS dis
    FROM {KEPT_HOSPITAL}
), classified AS (
    SELECT *, coalesce(adm IS NOT NULL AND dis IS NOT NULL AND dis >= adm, false) AS valid FROM stays
)
"""

HOSPITAL_LENGTH_OF_STAY = BASE_CTES + _STAYS + """
SELECT facility_id, drg_code, count(CASE WHEN valid THEN 1 END) AS stays, count(CASE WHEN NOT valid THEN 1 END) AS invalid_stays,
       avg(CASE WHEN valid THEN dis - adm END) AS avg_los_days, CAST(max(CASE WHEN valid THEN dis - adm END) AS INTEGER) AS max_los_days,
       CAST(sum(CAST(total_facility_charges AS DECIMAL(18,2))) AS DOUBLE) AS total_charges
FROM classified GROUP BY facility_id, drg_code
"""

HOSPITAL_READMISSIONS_30D = BASE_CTES + _STAYS + """
, seq AS (
    SELECT *, lag(unified_claim_id) OVER w AS prior_claim_id, lag(dis) OVER w AS prior_discharge,
           row_number() OVER w AS pos
    FROM classified WHERE valid AND patient_id IS NOT NULL
    WINDOW w AS (PARTITION BY patient_id ORDER BY adm, dis, unified_claim_id NULLS LAST)
)
SELECT patient_id, prior_claim_id, prior_discharge, unified_claim_id AS claim_id, adm AS admission,
       CAST(adm - prior_discharge AS INTEGER) AS days_after, facility_id
FROM seq WHERE pos > 1 AND adm - prior_discharge BETWEEN 0 AND 30
"""

FACILITY_DAILY_CHARGES = BASE_CTES + f"""
SELECT facility_id, service_date AS admission_day, count(*) AS admissions,
       CAST(sum(CAST(total_facility_charges AS DECIMAL(18,2))) AS DOUBLE) AS charges,
       max(total_facility_charges) AS largest_charge
FROM {KEPT_HOSPITAL} GROUP BY facility_id, service_date
"""

DOCTOR_CLAIM_SUMMARY = BASE_CTES + f"""
SELECT doctor_id, count(unified_claim_id) AS claims, count(DISTINCT patient_id) AS patients,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
       min(service_date) AS first_service, max(service_date) AS last_service
FROM {KEPT_CLINIC} GROUP BY doctor_id
"""

CLINIC_VISIT_TYPE_MIX = BASE_CTES + f"""
, k AS (SELECT strftime(service_date, '%Y-%m') AS service_month, visit_type FROM {KEPT_CLINIC})
SELECT service_month, visit_type, count(*) AS claims,
       count(*) / sum(count(*)) OVER (PARTITION BY service_month) AS share
FROM k GROUP BY service_month, visit_type
"""

DIAGNOSIS_CODE_FREQUENCY = BASE_CTES + f"""
, codes AS (
    SELECT 'CLINIC' AS source_system, patient_id, upper(trim(diagnosis_code)) AS code FROM {KEPT_CLINIC}
    UNION ALL
    SELECT 'EDI-837', patient_id, code FROM (
        SELECT patient_id, unnest(list_distinct(list_transform(
                   CAST(json_extract(line, '$.claim_information.diagnosis_codes') AS VARCHAR[]), lambda c: upper(trim(c))))) AS code
        FROM {KEPT_EDI})
)
SELECT source_system, code, count(*) AS claims, count(DISTINCT patient_id) AS patients
FROM codes WHERE code IS NOT NULL AND code <> '' GROUP BY source_system, code
"""

_LINES = f"""
, lines AS (
    SELECT unified_claim_id, service_date, unnest(CAST(json_extract(line, '$.claim_information.service_lines')
               AS STRUCT(line_number BIGINT, procedure_code VARCHAR, unit_price DOUBLE)[]), recursive := true)
    FROM {KEPT_EDI}
)
"""

EDI_SERVICE_LINES = BASE_CTES + _LINES + """
SELECT unified_claim_id, service_date, line_number, procedure_code, unit_price FROM lines
"""

EDI_PROCEDURE_LINE_TOTALS = BASE_CTES + _LINES + """
, t AS (
    SELECT procedure_code, count(*) AS lines, count(DISTINCT unified_claim_id) AS claims,
           sum(CAST(CAST(unit_price AS DECIMAL(18,2)) * 100 AS HUGEINT)) AS total, count(unit_price) AS n
    FROM lines GROUP BY procedure_code
)
SELECT procedure_code, lines, claims, CAST(total AS DOUBLE) / 100 AS billed,
       CASE WHEN n = 0 THEN NULL
            WHEN total >= 0 THEN CAST((2 * total + n) // (2 * n) AS DOUBLE) / 100
            ELSE -CAST((-2 * total + n) // (2 * n) AS DOUBLE) / 100 END AS avg_price
FROM t
"""

PROVIDER_CLAIM_SUMMARY = BASE_CTES + f"""
, k AS (SELECT *, line ->> '$.billing_provider.npi' AS npi, line ->> '$.billing_provider.organization_name' AS org FROM {KEPT_EDI})
SELECT npi, trim(arg_max(org, (landed_at, org))) AS organization_name, count(unified_claim_id) AS claims,
       count(DISTINCT patient_id) AS patients, CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS billed
FROM k GROUP BY npi
"""

EDI_CHARGE_LINE_MISMATCH = BASE_CTES + f"""
, k AS (
    SELECT unified_claim_id, total_amount AS charge,
           CAST(json_extract(line, '$.claim_information.service_lines')
                AS STRUCT(line_number BIGINT, procedure_code VARCHAR, unit_price DOUBLE)[]) AS sl
    FROM {KEPT_EDI} WHERE total_amount IS NOT NULL
), t AS (
    SELECT unified_claim_id, charge,
           coalesce(list_sum(list_transform(sl, lambda x: coalesce(CAST(x.unit_price AS DECIMAL(18,2)), 0))), 0) AS line_total,
           coalesce(len(sl), 0) AS line_count
    FROM k
)
SELECT unified_claim_id, charge, CAST(line_total AS DOUBLE) AS line_total,
       CAST(CAST(charge AS DECIMAL(18,2)) - line_total AS DOUBLE) AS difference, CAST(line_count AS BIGINT) AS line_count
FROM t WHERE abs(CAST(charge AS DECIMAL(18,2)) - line_total) >= 0.01
"""

EDI_PLACE_OF_SERVICE_MIX = BASE_CTES + f"""
SELECT strftime(service_date, '%Y-%m') AS service_month, line ->> '$.claim_information.place_of_service' AS place_of_service,
       count(*) AS claims, CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS billed
FROM {KEPT_EDI} GROUP BY ALL
"""

LATE_ARRIVING_CLAIMS = BASE_CTES + """
SELECT unified_claim_id, source_system, patient_id, service_date, landed_at,
       CAST(CAST(landed_at AT TIME ZONE 'UTC' AS DATE) - service_date AS INTEGER) AS lag_days
FROM latest
WHERE source_system IN ('CLINIC', 'HOSPITAL') AND service_date IS NOT NULL
  AND CAST(landed_at AT TIME ZONE 'UTC' AS DATE) - service_date > 30
"""

PATIENTS_ACROSS_SOURCES = BASE_CTES + """
SELECT patient_id, list_sort(list_distinct(list(source_system))) AS sources, count(unified_claim_id) AS claims,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS spend
FROM silver WHERE patient_id IS NOT NULL GROUP BY patient_id HAVING count(DISTINCT source_system) >= 2
"""

PATIENT_FIRST_VISIT_COHORTS = BASE_CTES + """
, p AS (
    SELECT patient_id, min(service_date) AS first_day, max(service_date) AS last_day
    FROM silver WHERE patient_id IS NOT NULL AND service_date IS NOT NULL GROUP BY patient_id
)
SELECT strftime(first_day, '%Y-%m') AS cohort_month, count(*) AS new_patients,
       count(CASE WHEN strftime(last_day, '%Y-%m') > strftime(first_day, '%Y-%m') THEN 1 END) AS returned,
       count(CASE WHEN strftime(last_day, '%Y-%m') > strftime(first_day, '%Y-%m') THEN 1 END) / count(*) AS return_rate
FROM p GROUP BY cohort_month
"""

PATIENT_RUNNING_SPEND = BASE_CTES + """
, w AS (
    SELECT patient_id, service_date, source_system, unified_claim_id, total_amount,
           row_number() OVER o AS visit_number,
           sum(CAST(total_amount AS DECIMAL(18,2))) OVER (o ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rs
    FROM silver WHERE patient_id IS NOT NULL AND service_date IS NOT NULL
    WINDOW o AS (PARTITION BY patient_id ORDER BY service_date, source_system, unified_claim_id NULLS LAST, total_amount NULLS LAST)
)
SELECT patient_id, service_date, source_system, unified_claim_id, total_amount, visit_number, CAST(rs AS DOUBLE) AS running_spend
FROM w
"""

REVENUE_7DAY_MOVING = BASE_CTES + """
SELECT a.service_date, a.source_system,
       CAST(sum(CAST(b.total_revenue AS DECIMAL(18,2))) AS DOUBLE) AS revenue_7d, CAST(sum(b.total_claim_count) AS BIGINT) AS claims_7d
FROM daily a JOIN daily b ON a.source_system = b.source_system
 AND b.service_date BETWEEN a.service_date - 6 AND a.service_date
WHERE a.service_date IS NOT NULL GROUP BY a.service_date, a.source_system
"""

SILVER_AS_OF_RUN = SILVER_UNIFIED_CLAIMS

# Silver after every run, rebuilt from scratch per run (runs x deliveries rows).
_SILVER_AS_OF_EVERY_RUN = """
, as_of AS (
    SELECT r.run_id AS at_run, u.* EXCLUDE (run_id), u.run_id AS loaded_by
    FROM load_runs r JOIN unified_runs u ON u.run_id <= r.run_id
), ranked_asof AS (
    SELECT *, row_number() OVER (PARTITION BY at_run, unified_claim_id, source_system
               ORDER BY _ingested_at DESC NULLS LAST, landed_at DESC NULLS LAST, landing_file DESC NULLS LAST,
                        patient_id DESC NULLS LAST, service_date DESC NULLS LAST, total_amount DESC NULLS LAST) AS rn
    FROM as_of
), silver_asof AS (
    SELECT at_run, unified_claim_id, source_system, patient_id, service_date, total_amount, loaded_by
    FROM ranked_asof WHERE unified_claim_id IS NULL OR rn = 1
), run_pairs AS (
    SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS prev_run FROM load_runs
), keyed_pairs AS (
    SELECT p.run_id, a.unified_claim_id, a.source_system, a.patient_id, a.service_date, a.total_amount,
           b.unified_claim_id IS NOT NULL AS existed,
           b.unified_claim_id IS NOT NULL AND (a.patient_id IS DISTINCT FROM b.patient_id
               OR a.service_date IS DISTINCT FROM b.service_date OR a.total_amount IS DISTINCT FROM b.total_amount) AS changed
    FROM run_pairs p
    JOIN silver_asof a ON a.at_run = p.run_id AND a.unified_claim_id IS NOT NULL
    LEFT JOIN silver_asof b ON b.at_run = p.prev_run AND b.unified_claim_id = a.unified_claim_id
                            AND b.source_system = a.source_system
)
"""

SILVER_CHANGES_BY_RUN = BASE_CTES + _SILVER_AS_OF_EVERY_RUN + """
SELECT run_id, CASE WHEN existed THEN 'update' ELSE 'insert' END AS change,
       unified_claim_id, source_system, patient_id, service_date, total_amount
FROM keyed_pairs WHERE NOT existed OR changed
UNION ALL
SELECT run_id, 'insert', unified_claim_id, source_system, patient_id, service_date, total_amount
FROM unified_runs WHERE unified_claim_id IS NULL
"""

SILVER_STATE_BY_RUN = BASE_CTES + _SILVER_AS_OF_EVERY_RUN + """
, sizes AS (
    SELECT at_run AS run_id, count(*) AS rows, count(DISTINCT (unified_claim_id, source_system)) FILTER (WHERE unified_claim_id IS NOT NULL) AS keys,
           CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_amount
    FROM silver_asof GROUP BY at_run
), moves AS (
    SELECT run_id, count(*) FILTER (WHERE NOT existed) AS inserted, count(*) FILTER (WHERE changed) AS updated
    FROM keyed_pairs GROUP BY run_id
)
SELECT r.run_id, coalesce(s.rows, 0) AS rows, coalesce(s.keys, 0) AS keys, s.total_amount,
       coalesce(m.inserted, 0) AS inserted, coalesce(m.updated, 0) AS updated
FROM load_runs r LEFT JOIN sizes s USING (run_id) LEFT JOIN moves m USING (run_id)
"""

DIGEST_HISTORY_BY_RUN = BASE_CTES + _SILVER_AS_OF_EVERY_RUN + """
, daily_asof AS (
    SELECT at_run, service_date, source_system, count(unified_claim_id) AS total_claim_count,
           CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue
    FROM silver_asof GROUP BY at_run, service_date, source_system
)
SELECT at_run AS run_id, source_system, service_date AS digest_date, total_claim_count, total_revenue
FROM daily_asof d
WHERE service_date = (SELECT max(service_date) FROM daily_asof x WHERE x.at_run = d.at_run)
"""

# Streamed views must end equal to the batch Gold tables.
STREAMING_DAILY_SUMMARY = GOLD_FINANCIAL_SUMMARY_DAILY
STREAMING_PATIENT_SUMMARY = GOLD_PATIENT_SUMMARY

ARRIVAL_VOLUME_HOURLY = """
WITH counts AS (
    SELECT CASE WHEN source_format = 'CSV' THEN 'clinic_csv' ELSE 'clinic_parquet' END AS feed, landing_file, landed_at,
           count(*) AS n FROM clinic_claim_rows GROUP BY ALL
    UNION ALL SELECT 'hospital', landing_file, landed_at, count(*) FROM hospital_claim_rows GROUP BY ALL
    UNION ALL SELECT 'edi_837', landing_file, landed_at, count(*) FROM edi_claim_lines GROUP BY ALL
)
SELECT f.feed, date_trunc('hour', f.landed_at AT TIME ZONE 'UTC') AS hour, count(*) AS files,
       count(*) FILTER (WHERE c.n IS NULL) AS empty_files, CAST(coalesce(sum(c.n), 0) AS BIGINT) AS rows
FROM landing_files f LEFT JOIN counts c
  ON c.feed = f.feed AND c.landing_file = f.file_path AND c.landed_at = f.landed_at
WHERE f.feed IS NOT NULL
GROUP BY f.feed, hour
"""

FEED_FILE_RECONCILIATION = BASE_CTES + """
, counts AS (
    SELECT CASE WHEN source_format = 'CSV' THEN 'clinic_csv' ELSE 'clinic_parquet' END AS feed, landing_file, landed_at,
           count(*) AS n FROM clinic_claim_rows GROUP BY ALL
    UNION ALL SELECT 'hospital', landing_file, landed_at, count(*) FROM hospital_claim_rows GROUP BY ALL
    UNION ALL SELECT 'edi_837', landing_file, landed_at, count(*) FROM edi_claim_lines GROUP BY ALL
), listed AS (
    SELECT feed, file_path AS landing_file, landed_at, size_bytes FROM landing_files WHERE feed IS NOT NULL
), joined AS (
    SELECT coalesce(l.feed, c.feed) AS feed, coalesce(l.landing_file, c.landing_file) AS landing_file,
           coalesce(l.landed_at, c.landed_at) AS landed_at, l.size_bytes, coalesce(c.n, 0) AS rows,
           l.landing_file IS NOT NULL AS listed
    FROM listed l FULL OUTER JOIN counts c
      ON l.feed = c.feed AND l.landing_file = c.landing_file AND l.landed_at = c.landed_at
)
SELECT j.feed, j.landing_file, j.landed_at,
       row_number() OVER (PARTITION BY j.landing_file ORDER BY j.landed_at) AS version,
       j.size_bytes, CAST(j.rows AS BIGINT) AS rows, j.listed,
       EXISTS (SELECT 1 FROM loaded x WHERE x.feed = j.feed AND x.file_path = j.landing_file
                 AND x.first_landed_at = j.landed_at AND j.rows > 0) AS loaded
FROM joined j
"""

PROVIDER_MONTHLY_TREND = BASE_CTES + f"""
, m AS (
    SELECT line ->> '$.billing_provider.npi' AS npi, strftime(service_date, '%Y-%m') AS service_month,
           count(unified_claim_id) AS claims, sum(CAST(total_amount AS DECIMAL(18,2))) AS billed
    FROM {KEPT_EDI} GROUP BY ALL
)
SELECT m.npi, m.service_month, m.claims, CAST(m.billed AS DOUBLE) AS billed,
       CAST(p.billed AS DOUBLE) AS previous_billed,
       CAST(m.billed - p.billed AS DOUBLE) AS billed_change
FROM m LEFT JOIN m AS p ON p.npi IS NOT DISTINCT FROM m.npi
     AND p.service_month = strftime(CAST(m.service_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
"""

CLAIM_DELIVERY_HISTORY = BASE_CTES + """
, seq AS (
    SELECT unified_claim_id, source_system, _ingested_at, landed_at, landing_file, patient_id, service_date, total_amount,
           row_number() OVER w AS delivery_number,
           lag(patient_id) OVER w AS p0, lag(service_date) OVER w AS d0, lag(total_amount) OVER w AS a0
    FROM unified WHERE unified_claim_id IS NOT NULL
    WINDOW w AS (PARTITION BY unified_claim_id, source_system
                 ORDER BY _ingested_at NULLS FIRST, landed_at NULLS FIRST, landing_file NULLS FIRST,
                          patient_id NULLS FIRST, service_date NULLS FIRST, total_amount NULLS FIRST)
)
SELECT unified_claim_id, source_system, delivery_number, _ingested_at, landed_at, landing_file,
       patient_id, service_date, total_amount,
       CASE WHEN delivery_number > 1 THEN list_filter([
           CASE WHEN patient_id IS DISTINCT FROM p0 THEN 'patient_id' END,
           CASE WHEN service_date IS DISTINCT FROM d0 THEN 'service_date' END,
           CASE WHEN total_amount IS DISTINCT FROM a0 THEN 'total_amount' END], lambda x: x IS NOT NULL) END AS changed
FROM seq
"""
