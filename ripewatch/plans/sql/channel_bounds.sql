-- Per-channel minimum, maximum, range and constant flag of the training rows.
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
tall AS (
  SELECT ch, v FROM clean
  UNPIVOT (v FOR ch IN (C2H5OH, C3H8, C4H10, CH4, CO, H2, NH3, NO2))),
n AS (SELECT count(*) AS rows FROM clean),
channels AS (SELECT unnest(['C2H5OH', 'C3H8', 'C4H10', 'CH4', 'CO', 'H2', 'NH3', 'NO2']) AS channel)
SELECT channel, min(v) AS lo, max(v) AS hi, max(v) - min(v) AS span,
  max(v) - min(v) = 0 AS constant, any_value(n.rows) AS rows
FROM channels LEFT JOIN tall ON tall.ch = channels.channel CROSS JOIN n
GROUP BY channel
