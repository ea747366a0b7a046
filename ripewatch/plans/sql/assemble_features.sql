-- The scaled channels of each training row packed into one ordered array.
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
b AS (
  SELECT
    min(C2H5OH) AS lo_C2H5OH, max(C2H5OH) AS hi_C2H5OH,
    min(C3H8) AS lo_C3H8, max(C3H8) AS hi_C3H8,
    min(C4H10) AS lo_C4H10, max(C4H10) AS hi_C4H10,
    min(CH4) AS lo_CH4, max(CH4) AS hi_CH4,
    min(CO) AS lo_CO, max(CO) AS hi_CO,
    min(H2) AS lo_H2, max(H2) AS hi_H2,
    min(NH3) AS lo_NH3, max(NH3) AS hi_NH3,
    min(NO2) AS lo_NO2, max(NO2) AS hi_NO2
  FROM clean),
scaled AS (
  SELECT _id, date,
  (C2H5OH - lo_C2H5OH) / NULLIF(hi_C2H5OH - lo_C2H5OH, 0) AS C2H5OH,
  (C3H8 - lo_C3H8) / NULLIF(hi_C3H8 - lo_C3H8, 0) AS C3H8,
  (C4H10 - lo_C4H10) / NULLIF(hi_C4H10 - lo_C4H10, 0) AS C4H10,
  (CH4 - lo_CH4) / NULLIF(hi_CH4 - lo_CH4, 0) AS CH4,
  (CO - lo_CO) / NULLIF(hi_CO - lo_CO, 0) AS CO,
  (H2 - lo_H2) / NULLIF(hi_H2 - lo_H2, 0) AS H2,
  (NH3 - lo_NH3) / NULLIF(hi_NH3 - lo_NH3, 0) AS NH3,
  (NO2 - lo_NO2) / NULLIF(hi_NO2 - lo_NO2, 0) AS NO2
  FROM clean, b)
SELECT _id, CASE WHEN C2H5OH IS NOT NULL AND C3H8 IS NOT NULL AND C4H10 IS NOT NULL AND CH4 IS NOT NULL AND CO IS NOT NULL AND H2 IS NOT NULL AND NH3 IS NOT NULL AND NO2 IS NOT NULL
    THEN [C2H5OH, C3H8, C4H10, CH4, CO, H2, NH3, NO2] END AS features
FROM scaled
