-- The readings projected to the ten model fields, unchanged.
SELECT _id, date, C2H5OH, C3H8, C4H10, CH4, CO, H2, NH3, NO2
FROM readings
