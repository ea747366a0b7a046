-- Runs with no successful registration: distinct attempts and the last attempt's outcome.
WITH failed AS (
  SELECT run_id FROM model_log GROUP BY run_id
  HAVING NOT coalesce(bool_or(http_code = 200), false)),
d AS (
  SELECT DISTINCT * FROM model_log WHERE run_id IN (SELECT run_id FROM failed)),
a AS (
  SELECT run_id, count(*) AS attempts FROM d GROUP BY run_id),
last AS (
  SELECT *, row_number() OVER (
    PARTITION BY run_id
    ORDER BY posted_at DESC, http_code IS NOT NULL DESC, http_code DESC NULLS LAST,
      filePath DESC, uid DESC) AS rn
  FROM d)
SELECT l.run_id, l.filePath, l.uid, a.attempts, l.posted_at AS last_posted_at,
  l.http_code AS last_code
FROM last l JOIN a USING (run_id)
WHERE l.rn = 1
