"""DuckDB reference queries for :mod:`wearline.plans.ingestion`."""

from wearline.plans.shared_sql import FEATURE_LIST, PARSED_LINES, readings

INGEST_TELEMETRY_FILES = f"""
SELECT line_id, delivery_id, file_kind, engine_id, cycle_no, {FEATURE_LIST} FROM {PARSED_LINES} WHERE accepted
"""

QUARANTINE_BAD_LINES = f"""
SELECT line_id, delivery_id, file_kind,
       CASE WHEN blank THEN 'blank' WHEN engine_id IS NULL THEN 'bad_engine' WHEN cycle_no IS NULL THEN 'bad_cycle'
            WHEN n_fields < 26 THEN 'short_line' ELSE 'bad_value' END AS issue,
       NOT blank AND NOT accepted AS rejected,
       CASE WHEN accepted THEN n_missing::INT END AS missing_features,
       raw_line
FROM {PARSED_LINES} WHERE NOT accepted OR n_missing > 0
"""

LOAD_RUL_TRUTH = f"""
WITH engines AS (
    SELECT *, row_number() OVER (PARTITION BY delivery_id ORDER BY engine_id) AS entry_no,
           count(*) OVER (PARTITION BY delivery_id) AS n_engines
    FROM (SELECT DISTINCT delivery_id, engine_id FROM {PARSED_LINES} WHERE accepted AND file_kind = 'test')),
files AS (
    SELECT delivery_id, [e FOR e IN [trim(line, ' ' || chr(9) || chr(13)) FOR line IN string_split(file_text, chr(10))]
                         IF e <> ''] AS entries
    FROM delivered_rul),
checked AS (
    SELECT *, CASE WHEN entries IS NULL THEN 'missing_file'
                   WHEN len([e FOR e IN entries IF NOT regexp_full_match(e, '[0-9]{{1,9}}')]) > 0 THEN 'bad_value'
                   WHEN len(entries) <> n_engines THEN 'count_mismatch' ELSE 'ok' END AS status
    FROM engines LEFT JOIN files USING (delivery_id))
SELECT delivery_id, engine_id, entry_no::INT AS entry_no, status,
       CASE WHEN status = 'ok' THEN try_cast(entries[entry_no] AS INT) END AS true_rul,
       CASE WHEN status = 'ok' THEN least(try_cast(entries[entry_no] AS INT), 125) END AS capped_rul
FROM checked
"""

UPSERT_TELEMETRY = f"""
WITH stored AS {readings("train_cycles")},
delivered AS (
    FROM {PARSED_LINES} WHERE accepted AND file_kind IN ('train', 'patch')
    QUALIFY row_number() OVER (PARTITION BY engine_id, cycle_no ORDER BY line_id DESC) = 1)
SELECT engine_id, cycle_no, 'kept' AS change_kind, {FEATURE_LIST}
FROM stored ANTI JOIN delivered USING (engine_id, cycle_no)
UNION ALL
SELECT engine_id, cycle_no, 'updated', {FEATURE_LIST} FROM delivered SEMI JOIN stored USING (engine_id, cycle_no)
UNION ALL
SELECT engine_id, cycle_no, 'inserted', {FEATURE_LIST} FROM delivered ANTI JOIN stored USING (engine_id, cycle_no)
"""
