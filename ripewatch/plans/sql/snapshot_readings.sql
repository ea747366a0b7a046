-- One row per _id: the latest exported version, ties by date, channels, device, firmware, note.
WITH snapshot AS (
  SELECT _id, date, C2H5OH, C3H8, C4H10, CH4, CO, H2, NH3, NO2, device, ingested_at, firmware, note
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY _id
      ORDER BY ingested_at DESC, date DESC NULLS LAST, C2H5OH DESC NULLS LAST, C3H8 DESC NULLS LAST, C4H10 DESC NULLS LAST, CH4 DESC NULLS LAST, CO DESC NULLS LAST, H2 DESC NULLS LAST, NH3 DESC NULLS LAST, NO2 DESC NULLS LAST, device DESC NULLS LAST, firmware DESC NULLS LAST, note DESC NULLS LAST) AS rn
    FROM readings)
  WHERE rn = 1)
SELECT * FROM snapshot
