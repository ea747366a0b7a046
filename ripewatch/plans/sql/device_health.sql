-- Per sensor box (trimmed, lower case): readings, documents, rejected readings, time range.
SELECT lower(trim(device)) AS device, count(*) AS readings, count(DISTINCT _id) AS documents,
  count(*) FILTER (WHERE NOT coalesce(C2H5OH IS NOT NULL AND isfinite(C2H5OH) AND C3H8 IS NOT NULL AND isfinite(C3H8) AND C4H10 IS NOT NULL AND isfinite(C4H10) AND CH4 IS NOT NULL AND isfinite(CH4) AND CO IS NOT NULL AND isfinite(CO) AND H2 IS NOT NULL AND isfinite(H2) AND NH3 IS NOT NULL AND isfinite(NH3) AND NO2 IS NOT NULL AND isfinite(NO2), false)) AS rejected,
  min(date) AS first_date, max(date) AS last_date, max(ingested_at) AS last_ingested_at
FROM readings
GROUP BY lower(trim(device))
