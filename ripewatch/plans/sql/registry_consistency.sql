-- Per registered path: does the latest successful registration name the stored model?
WITH ok AS (
  SELECT * FROM model_log WHERE http_code = 200),
latest AS (
  SELECT filePath, uid FROM (
    SELECT *, row_number() OVER (
      PARTITION BY filePath ORDER BY posted_at DESC, run_id DESC, uid DESC) AS rn
    FROM ok)
  WHERE rn = 1),
stored AS (
  SELECT filePath, uid AS stored_uid FROM (
    SELECT *, row_number() OVER (
      PARTITION BY filePath ORDER BY saved_at DESC NULLS LAST, uid DESC) AS rn
    FROM saved_models)
  WHERE rn = 1)
SELECT l.filePath, l.uid AS registered_uid, s.stored_uid,
  coalesce(l.uid = s.stored_uid, false) AS matches
FROM latest l LEFT JOIN stored s USING (filePath)
