SELECT alert_type, severity, count(*) AS alerts, count(*) FILTER (WHERE is_resolved) AS resolved,
    count(*) FILTER (WHERE is_resolved IS NOT true) AS open,
    sum(epoch_us(resolved_time) - epoch_us(alert_time)) FILTER (WHERE is_resolved AND resolved_time >= alert_time)
      / count(*) FILTER (WHERE is_resolved AND resolved_time >= alert_time) / 3600e6 AS avg_hours_to_resolve
FROM alerts GROUP BY alert_type, severity
