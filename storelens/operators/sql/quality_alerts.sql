-- Logged results above the mean of the 30 results before them by more than three deviations.
SELECT id, Checktype, result, created_at, expected, deviation
FROM (
  SELECT *, count(*) OVER w AS seen, avg(result) OVER w AS expected, stddev_pop(result) OVER w AS deviation
  FROM logs
  WHERE result IS NOT NULL AND created_at IS NOT NULL
  WINDOW w AS (PARTITION BY Checktype ORDER BY created_at, id ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
)
WHERE seen = 30 AND result > expected + 3 * deviation
