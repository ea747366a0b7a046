-- Every raw reading scored by the newest archived model; invalid channels score null.
WITH m AS (
  SELECT * FROM saved_models WHERE saved_at IS NOT NULL
  ORDER BY saved_at DESC, uid DESC LIMIT 1),
r AS (
  SELECT *, row_number() OVER () AS rid,
    coalesce(C2H5OH IS NOT NULL AND isfinite(C2H5OH) AND C3H8 IS NOT NULL AND isfinite(C3H8) AND C4H10 IS NOT NULL AND isfinite(C4H10) AND CH4 IS NOT NULL AND isfinite(CH4) AND CO IS NOT NULL AND isfinite(CO) AND H2 IS NOT NULL AND isfinite(H2) AND NH3 IS NOT NULL AND isfinite(NH3) AND NO2 IS NOT NULL AND isfinite(NO2), false) AS valid
  FROM readings),
pairs AS (
  SELECT r.*, m.uid, m.channels, m.lower, m.upper FROM r CROSS JOIN m),
centres AS (
  SELECT DISTINCT uid, centre_index, centre FROM model_centres),
scaled AS (
  SELECT p.rid, p.uid, len(p.channels) AS n, p.lower, p.upper,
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
  SELECT u.rid, u.uid, c.centre_index,
    list_reduce(list_transform(range(1, u.n + 1), lambda i: (u.s[i] - c.centre[i]) * (u.s[i] - c.centre[i])),
                lambda a, b: a + b) AS d,
    row_number() OVER (PARTITION BY u.rid, u.uid ORDER BY
      list_reduce(list_transform(range(1, u.n + 1), lambda i: (u.s[i] - c.centre[i]) * (u.s[i] - c.centre[i])),
                  lambda a, b: a + b), c.centre_index) AS rn
  FROM usable u JOIN centres c ON c.uid = u.uid
  WHERE u.ok),
scored AS (
  SELECT p.rid, p._id, p.ingested_at, p.uid, d.centre_index AS cluster, d.d AS sq_dist
  FROM pairs p LEFT JOIN dists d ON d.rid = p.rid AND d.uid = p.uid AND p.valid AND d.rn = 1)
SELECT _id, ingested_at, cluster, sq_dist FROM scored
