-- Per lift experiment treatment, control and incremental ROAS and significance.
WITH e AS (SELECT DISTINCT * FROM experiments),
a AS (SELECT experiment_id,
             coalesce(sum(CASE WHEN arm = 'treatment' THEN revenue END), 0) AS tr, coalesce(sum(CASE WHEN arm = 'treatment' THEN spend END), 0) AS ts,
             coalesce(sum(CASE WHEN arm = 'control' THEN revenue END), 0) AS cr, coalesce(sum(CASE WHEN arm = 'control' THEN spend END), 0) AS cs
      FROM e GROUP BY experiment_id)
SELECT experiment_id, CASE WHEN ts > 0 THEN tr / ts ELSE 0 END AS treatment_roas,
       CASE WHEN cs > 0 THEN cr / cs ELSE 0 END AS control_roas,
       CASE WHEN ts - cs > 0 THEN (tr - cr) / (ts - cs) ELSE 0 END AS incremental_roas,
       1.959963984540054 * sqrt(0.1 * 0.02) AS margin_of_error,
       abs(CASE WHEN ts - cs > 0 THEN (tr - cr) / (ts - cs) ELSE 0 END) > 1.959963984540054 * sqrt(0.1 * 0.02) AS significant
FROM a
