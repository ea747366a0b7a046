-- Per box and day: scored training readings outside the box's usual cluster (newest model).
WITH snapshot AS (
  SELECT _id, date, C2H5OH, C3H8, C4H10, CH4, CO, H2, NH3, NO2, device, ingested_at, firmware, note
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY _id
      ORDER BY ingested_at DESC, date DESC NULLS LAST, C2H5OH DESC NULLS LAST, C3H8 DESC NULLS LAST, C4H10 DESC NULLS LAST, CH4 DESC NULLS LAST, CO DESC NULLS LAST, H2 DESC NULLS LAST, NH3 DESC NULLS LAST, NO2 DESC NULLS LAST, device DESC NULLS LAST, firmware DESC NULLS LAST, note DESC NULLS LAST) AS rn
    FROM readings)
  WHERE rn = 1),
clean AS (
  SELECT _id, date, C2H5OH, C3H8, C4H10, CH4, CO, H2, NH3, NO2
  FROM snapshot
  WHERE C2H5OH IS NOT NULL AND isfinite(C2H5OH)
    AND C3H8 IS NOT NULL AND isfinite(C3H8)
    AND C4H10 IS NOT NULL AND isfinite(C4H10)
    AND CH4 IS NOT NULL AND isfinite(CH4)
    AND CO IS NOT NULL AND isfinite(CO)
    AND H2 IS NOT NULL AND isfinite(H2)
    AND NH3 IS NOT NULL AND isfinite(NH3)
    AND NO2 IS NOT NULL AND isfinite(NO2)),
m AS (
  SELECT * FROM saved_models WHERE saved_at IS NOT NULL
  ORDER BY saved_at DESC, uid DESC LIMIT 1),
pairs AS (
  SELECT clean.*, m.uid, m.channels, m.lower, m.upper FROM clean CROSS JOIN m),
centres AS (
  SELECT DISTINCT uid, centre_index, centre FROM model_centres),
scaled AS (
  SELECT p._id, p.uid, len(p.channels) AS n, p.lower, p.upper,
    list_transform(range(1, len(p.channels) + 1), lambda i:
      (CASE p.channels[i] WHEN 'C2H5OH' THEN p.C2H5OH WHEN 'C3H8' THEN p.C3H8 WHEN 'C4H10' THEN p.C4H10 WHEN 'CH4' THEN p.CH4 WHEN 'CO' THEN p.CO WHEN 'H2' THEN p.H2 WHEN 'NH3' THEN p.NH3 WHEN 'NO2' THEN p.NO2 END - p.lower[i]) / NULLIF(p.upper[i] - p.lower[i], 0)) AS s
  FROM pairs p),
usable AS (
  SELECT *,
    n > 0 AND len(lower) = n AND len(upper) = n
      AND len(list_filter(s, lambda x: x IS NULL)) = 0
      AND NOT EXISTS (SELECT 1 FROM centres c WHERE c.uid = scaled.uid
                      AND (len(c.centre) <> n OR len(list_filter(c.centre, lambda y: y IS NULL)) > 0))
      AS ok
  FROM scaled),
dists AS (
  SELECT u._id, u.uid, c.centre_index,
    list_reduce(list_transform(range(1, u.n + 1), lambda i: (u.s[i] - c.centre[i]) * (u.s[i] - c.centre[i])),
                lambda a, b: a + b) AS d,
    row_number() OVER (PARTITION BY u._id, u.uid ORDER BY
      list_reduce(list_transform(range(1, u.n + 1), lambda i: (u.s[i] - c.centre[i]) * (u.s[i] - c.centre[i])),
                  lambda a, b: a + b), c.centre_index) AS rn
  FROM usable u JOIN centres c ON c.uid = u.uid
  WHERE u.ok),
scored AS (
  SELECT p._id, p.uid, d.centre_index AS cluster, d.d AS sq_dist
  FROM pairs p LEFT JOIN dists d ON d._id = p._id AND d.uid = p.uid AND d.rn = 1),
boxed AS (
  SELECT lower(trim(snapshot.device)) AS device,
    CAST(timezone('UTC', clean.date) AS DATE) AS day, scored.cluster
  FROM scored JOIN clean USING (_id) JOIN snapshot USING (_id)
  WHERE scored.cluster IS NOT NULL),
daily AS (
  SELECT device, day, cluster, count(*) AS n FROM boxed GROUP BY device, day, cluster),
usual AS (
  SELECT device, cluster AS usual_cluster FROM (
    SELECT device, cluster, row_number() OVER (
      PARTITION BY device ORDER BY sum(n) DESC, cluster) AS rn
    FROM daily GROUP BY device, cluster)
  WHERE rn = 1)
SELECT d.device, d.day, u.usual_cluster, CAST(sum(d.n) AS BIGINT) AS readings,
  CAST(sum(CASE WHEN d.cluster <> u.usual_cluster THEN d.n ELSE 0 END) AS BIGINT) AS off_usual,
  sum(CASE WHEN d.cluster <> u.usual_cluster THEN d.n ELSE 0 END) / sum(d.n) AS share
FROM daily d LEFT JOIN usual u ON d.device IS NOT DISTINCT FROM u.device
GROUP BY d.device, d.day, u.usual_cluster
