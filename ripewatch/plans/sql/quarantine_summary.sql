-- Rejected raw readings and distinct documents per first failing channel and fault.
WITH r AS (
  SELECT _id,
    CASE
    WHEN C2H5OH IS NULL THEN 'C2H5OH:null' WHEN isnan(C2H5OH) THEN 'C2H5OH:nan' WHEN isinf(C2H5OH) THEN 'C2H5OH:infinite'
    WHEN C3H8 IS NULL THEN 'C3H8:null' WHEN isnan(C3H8) THEN 'C3H8:nan' WHEN isinf(C3H8) THEN 'C3H8:infinite'
    WHEN C4H10 IS NULL THEN 'C4H10:null' WHEN isnan(C4H10) THEN 'C4H10:nan' WHEN isinf(C4H10) THEN 'C4H10:infinite'
    WHEN CH4 IS NULL THEN 'CH4:null' WHEN isnan(CH4) THEN 'CH4:nan' WHEN isinf(CH4) THEN 'CH4:infinite'
    WHEN CO IS NULL THEN 'CO:null' WHEN isnan(CO) THEN 'CO:nan' WHEN isinf(CO) THEN 'CO:infinite'
    WHEN H2 IS NULL THEN 'H2:null' WHEN isnan(H2) THEN 'H2:nan' WHEN isinf(H2) THEN 'H2:infinite'
    WHEN NH3 IS NULL THEN 'NH3:null' WHEN isnan(NH3) THEN 'NH3:nan' WHEN isinf(NH3) THEN 'NH3:infinite'
    WHEN NO2 IS NULL THEN 'NO2:null' WHEN isnan(NO2) THEN 'NO2:nan' WHEN isinf(NO2) THEN 'NO2:infinite'
    END AS reason
  FROM readings)
SELECT reason, count(*) AS rows, count(DISTINCT _id) AS documents
FROM r
WHERE reason IS NOT NULL
GROUP BY reason
