WITH bars AS (
  SELECT ticker, CAST(date AS DATE) AS date,
         CASE WHEN (lower(CAST(open AS VARCHAR)) LIKE '%nan') THEN NULL ELSE open END AS open,
         CASE WHEN (lower(CAST(high AS VARCHAR)) LIKE '%nan') THEN NULL ELSE high END AS high,
         CASE WHEN (lower(CAST(low AS VARCHAR)) LIKE '%nan') THEN NULL ELSE low END AS low,
         CASE WHEN (lower(CAST(close AS VARCHAR)) LIKE '%nan') THEN NULL ELSE close END AS close,
         volume
  FROM daily_bars
),
lastd AS (SELECT ticker, MAX(date) AS last_date FROM bars GROUP BY ticker),
fresh AS (
  SELECT s.ticker, l.last_date,
         CASE WHEN l.last_date IS NULL THEN 'new' WHEN l.last_date < DATE '2027-01-08' THEN 'stale' ELSE 'current' END AS status
  FROM securities s LEFT JOIN lastd l ON s.ticker = l.ticker
),
plan AS (
  SELECT ticker, status, last_date,
         CASE WHEN status = 'new' THEN CAST(DATE '2027-01-09' - INTERVAL 730 DAY AS DATE) ELSE CAST(last_date + INTERVAL 1 DAY AS DATE) END AS start_date
  FROM fresh WHERE status <> 'current'
)
SELECT * FROM plan
