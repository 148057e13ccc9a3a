"""Plain SQL statements for the release jobs, over the landing tables, used to test them.

They are complete DuckDB queries like those in :mod:`claimflow.plans.sql_statements`.
"""

from __future__ import annotations

from claimflow.plans.sql_statements import BASE_CTES, BRONZE_INGEST_ALL_FEEDS, CLAIM_QUARANTINE

GATED_RELEASE_BY_FILE = f"""
WITH faults AS (SELECT landing_file, count(*) AS n FROM ({CLAIM_QUARANTINE}) GROUP BY landing_file),
files AS (
    SELECT feed, landing_file, row_count, CAST(coalesce(n, 0) AS BIGINT) AS faulty_rows, coalesce(n, 0) / row_count <= 0.03 AS released
    FROM ({BRONZE_INGEST_ALL_FEEDS}) LEFT JOIN faults USING (landing_file)
),
ordered AS (
    SELECT landing_file, unified_claim_id,
           row_number() OVER (PARTITION BY unified_claim_id, source_system
               ORDER BY _ingested_at DESC, landed_at DESC, landing_file DESC,
                        patient_id DESC NULLS LAST, service_date DESC NULLS LAST, total_amount DESC NULLS LAST) AS rn
    FROM ({BASE_CTES} SELECT * FROM unified) WHERE landing_file IN (SELECT landing_file FROM files WHERE released)
),
published AS (SELECT landing_file, count(*) AS n FROM ordered WHERE rn = 1 OR unified_claim_id IS NULL GROUP BY landing_file)
SELECT f.*, CAST(coalesce(p.n, 0) AS BIGINT) AS published_rows FROM files f LEFT JOIN published p USING (landing_file)
"""

# One run of all feeds at the time of the last one, over the latest version of every file.
SILVER_RELOAD_AFTER_RESET = """
WITH load_runs AS (
    SELECT run_id, run_at, CAST(NULL AS VARCHAR[]) AS feeds, 'completed' AS status, CAST(NULL AS BIGINT) AS feeds_done
    FROM main.load_runs ORDER BY run_at DESC, run_id DESC LIMIT 1
),
landing_files AS (
    SELECT feed, file_path, max(landed_at) AS landed_at FROM main.landing_files
    WHERE landed_at <= (SELECT max(run_at) FROM main.load_runs) GROUP BY feed, file_path
),
""" + BASE_CTES.replace("WITH ", "", 1) + "SELECT * FROM silver"

SQL_SESSION_SCHEMA = BASE_CTES + """
SELECT 'bronze' AS current_schema, 'bronze_clinic_claims' AS table_name, count(*) AS row_count FROM bronze_clinic
UNION ALL SELECT 'bronze', 'bronze_hospital_claims', count(*) FROM bronze_hospital
UNION ALL SELECT 'bronze', 'bronze_edi_837_claims', count(*) FROM bronze_edi
"""
