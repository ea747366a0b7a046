-- Per run (cutoff = its first post in either log): raw readings taken by the cutoff, and those
-- among them exported after it.
WITH runs AS (
  SELECT run_id, min(posted_at) AS cutoff FROM (
    SELECT run_id, posted_at FROM model_log
    UNION ALL
    SELECT run_id, posted_at FROM status_log)
  GROUP BY run_id),
counts AS (
  SELECT r.run_id,
    count(*) FILTER (WHERE x.date <= r.cutoff) AS taken_before,
    count(*) FILTER (WHERE x.date <= r.cutoff AND x.ingested_at > r.cutoff) AS missed
  FROM runs r CROSS JOIN readings x
  WHERE x.date IS NOT NULL
  GROUP BY r.run_id)
SELECT r.run_id, r.cutoff, coalesce(c.taken_before, 0) AS taken_before,
  coalesce(c.missed, 0) AS missed,
  CAST(coalesce(c.missed, 0) AS DOUBLE) / NULLIF(coalesce(c.taken_before, 0), 0) AS missed_share
FROM runs r LEFT JOIN counts c USING (run_id)
