WITH history AS ${finite_log},
clock AS (SELECT max(logged_at) AS moment FROM monitor_log)
SELECT * FROM ${degradation_checks}
