-- Archived models with their centre count and whether they can score readings.
WITH c AS (
  SELECT uid, count(DISTINCT centre_index) AS centres FROM model_centres GROUP BY uid)
SELECT s.uid, s.filePath, s.saved_at, s.k, coalesce(c.centres, 0) AS centres,
  coalesce(
    coalesce(c.centres, 0) >= 1
    AND len(s.channels) = 8
    AND list_sort(s.channels) = ['C2H5OH', 'C3H8', 'C4H10', 'CH4', 'CO', 'H2', 'NH3', 'NO2']
    AND len(s.lower) = 8 AND len(s.upper) = 8
    AND len(list_filter(range(1, 9), lambda i: NOT coalesce(s.upper[i] > s.lower[i], false))) = 0,
    false) AS usable
FROM saved_models s LEFT JOIN c ON c.uid = s.uid
