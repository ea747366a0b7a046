-- Per exact model path, the latest successful registration and how many runs registered it.
WITH ok AS (
  SELECT * FROM model_log WHERE http_code = 200),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY filePath ORDER BY posted_at DESC, run_id DESC, uid DESC) AS rn
  FROM ok),
n AS (
  SELECT filePath, count(DISTINCT run_id) AS registrations FROM ok GROUP BY filePath)
SELECT r.filePath, r.uid, r.posted_at, n.registrations
FROM ranked r JOIN n USING (filePath)
WHERE r.rn = 1
