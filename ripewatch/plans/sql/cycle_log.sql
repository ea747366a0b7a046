-- One line per run found in either log: registration and status outcome, and start time.
WITH m AS (SELECT DISTINCT * FROM model_log),
s AS (SELECT DISTINCT * FROM status_log),
runs AS (SELECT run_id FROM m UNION SELECT run_id FROM s),
reg AS (
  SELECT run_id, bool_or(coalesce(http_code = 200, false)) AS registered,
    min(posted_at) AS m_start
  FROM m GROUP BY run_id),
ru AS (
  SELECT run_id, uid FROM (
    SELECT run_id, uid, row_number() OVER (
      PARTITION BY run_id ORDER BY posted_at DESC, uid DESC) AS rn
    FROM m WHERE http_code = 200)
  WHERE rn = 1),
st AS (
  SELECT run_id, count(*) AS statuses, bool_or(coalesce(http_code = 200, false)) AS status_ok,
    min(posted_at) AS s_start
  FROM s GROUP BY run_id)
SELECT runs.run_id, coalesce(reg.registered, false) AS registered, ru.uid,
  coalesce(st.statuses, 0) AS statuses, coalesce(st.status_ok, false) AS status_ok,
  least(reg.m_start, st.s_start) AS started_at
FROM runs LEFT JOIN reg USING (run_id) LEFT JOIN ru USING (run_id) LEFT JOIN st USING (run_id)
