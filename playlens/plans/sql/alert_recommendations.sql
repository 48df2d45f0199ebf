WITH raised AS ${monitoring_alerts}
SELECT *
FROM (
    VALUES
        ('consider retraining', 'performance_degradation'),
        ('check input quality', 'performance_degradation'),
        ('investigate source changes', 'data_drift'),
        ('assess model update', 'data_drift'),
        ('review confidence thresholds', 'low_confidence'),
        ('analyze low-confidence cases', 'low_confidence'),
        ('continue monitoring', 'none'),
        ('keep data current', 'none')
) AS advice (recommendation, alert_type)
WHERE alert_type IN (SELECT alert_type FROM raised)
    OR alert_type = 'none' AND NOT EXISTS (SELECT * FROM raised)
