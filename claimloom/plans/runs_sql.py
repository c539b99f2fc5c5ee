"""DuckDB SQL for the run history reports."""


def _event_per_run_sql(condition: str, direction: str) -> str:
    return f"""(
    SELECT *, if(json_valid(details), details, NULL)::JSON AS parsed FROM run_events WHERE {condition}
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY event_at {direction}, event_id {direction}) = 1)"""


_LATEST_EVENT = _event_per_run_sql("true", "DESC")
_START_EVENT = _event_per_run_sql("status = 'RUNNING'", "ASC")
_COMMIT_EVENT = _event_per_run_sql("status = 'SUCCESS'", "DESC")

RUN_LOG_LATEST_STATUS = f"""
SELECT run_id, l.status, l.mode, s.source_file, s.event_at AS started_at,
       if(l.status IN ('SUCCESS', 'FAILED'), l.event_at, NULL) AS finished_at,
       c.rows_extracted, c.fact_inserted, c.fact_updated, c.fact_unchanged, c.not_in_source,
       CASE (l.parsed -> '$.load_committed')::TEXT WHEN 'true' THEN true WHEN 'false' THEN false END AS load_committed,
       l.error_message
FROM {_LATEST_EVENT} l LEFT JOIN {_START_EVENT} s USING (run_id) LEFT JOIN {_COMMIT_EVENT} c USING (run_id)
"""

_ACTIONS = ("inserted", "updated", "unchanged")
_HAS_INTEGERS = " AND ".join(
    f"coalesce(json_type(t.value, '$.{action}'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')"
    for action in _ACTIONS
)
_ACTION_SUMS = ", ".join(
    f"coalesce(sum((value ->> '$.{action}')::BIGINT), 0)::BIGINT AS {action}"
    for action in _ACTIONS
)

RUN_LOG_TABLE_ACTIVITY = f"""
SELECT date_trunc('month', event_at AT TIME ZONE 'UTC')::DATE AS run_month, mode, table_name, count(*) AS runs, {_ACTION_SUMS}
FROM (
    SELECT event_at, mode, t.key AS table_name, t.value
    FROM {_COMMIT_EVENT} c, json_each(c.parsed, '$.tables') t
    WHERE json_type(c.parsed, '$.tables') = 'OBJECT'
    QUALIFY bool_and(t.type = 'OBJECT' AND {_HAS_INTEGERS}) OVER (PARTITION BY run_id)
)
GROUP BY 1, 2, 3
"""

RUNS_NEEDING_RERUN = f"""
SELECT run_id,
       CASE WHEN l.status = 'FAILED' AND c.event_id IS NOT NULL THEN 'failed_after_commit'
            WHEN l.status = 'FAILED' THEN 'failed_before_commit'
            WHEN l.status = 'SUCCESS' THEN 'post_load_missing' ELSE 'never_finished' END AS reason,
       l.mode, l.event_at AS last_event_at, c.event_id IS NOT NULL AS data_committed
FROM {_LATEST_EVENT} l LEFT JOIN {_COMMIT_EVENT} c USING (run_id)
WHERE l.status IS DISTINCT FROM 'SUCCESS' OR NOT EXISTS (SELECT 1 FROM quality_audit a WHERE a.run_id = l.run_id)
"""
