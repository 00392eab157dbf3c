WITH bars AS (
  SELECT ticker, CAST(date AS DATE) AS date,
         CASE WHEN (lower(CAST(open AS VARCHAR)) LIKE '%nan') THEN NULL ELSE open END AS open,
         CASE WHEN (lower(CAST(high AS VARCHAR)) LIKE '%nan') THEN NULL ELSE high END AS high,
         CASE WHEN (lower(CAST(low AS VARCHAR)) LIKE '%nan') THEN NULL ELSE low END AS low,
         CASE WHEN (lower(CAST(close AS VARCHAR)) LIKE '%nan') THEN NULL ELSE close END AS close,
         volume
  FROM daily_bars
),
cov AS (
  SELECT ticker, MIN(date) AS first_date, MAX(date) AS last_date, COUNT(*) AS record_count
  FROM bars GROUP BY ticker
),
flagged AS (
  SELECT ticker, first_date, record_count FROM cov
  WHERE DATE '2027-01-09' - first_date > 60 AND record_count < 220
),
conf AS (
  SELECT DISTINCT ON (request_id, ticker, date) request_id, fetched_at, ticker, date, open, high, low, close, volume
  FROM (
    SELECT request_id, fetched_at, ticker, CAST(bar_time AS DATE) AS date, open,
           CASE WHEN (lower(CAST(high AS VARCHAR)) LIKE '%nan') THEN NULL ELSE high END AS high,
           CASE WHEN (lower(CAST(low AS VARCHAR)) LIKE '%nan') THEN NULL ELSE low END AS low,
           CASE WHEN (lower(CAST(close AS VARCHAR)) LIKE '%nan') THEN NULL ELSE close END AS close,
           CAST(trunc(CASE WHEN (lower(CAST(volume AS VARCHAR)) LIKE '%nan') THEN NULL ELSE volume END) AS BIGINT) AS volume
    FROM vendor_bars WHERE open IS NOT NULL AND NOT (lower(CAST(open AS VARCHAR)) LIKE '%nan')
  )
),
latestv AS (
  SELECT *, COUNT(*) OVER (PARTITION BY ticker, date) AS deliveries FROM conf
  QUALIFY ROW_NUMBER() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, request_id DESC) = 1
),
kept AS (SELECT * FROM bars WHERE ticker NOT IN (SELECT ticker FROM flagged)),
lastd AS (SELECT ticker, MAX(date) AS last_date FROM kept GROUP BY ticker),
fresh AS (
  SELECT s.ticker, l.last_date,
         CASE WHEN l.last_date IS NULL THEN 'new' WHEN l.last_date < DATE '2027-01-08' THEN 'stale' ELSE 'current' END AS status
  FROM securities s LEFT JOIN lastd l ON s.ticker = l.ticker
),
plan AS (
  SELECT ticker, status, last_date,
         CASE WHEN status = 'new' THEN CAST(DATE '2027-01-09' - INTERVAL 730 DAY AS DATE) ELSE CAST(last_date + INTERVAL 1 DAY AS DATE) END AS start_date
  FROM fresh WHERE status <> 'current'
),
appended AS (
  SELECT v.ticker, v.date, v.open, v.high, v.low, v.close, v.volume, v.request_id
  FROM latestv v JOIN plan p ON v.ticker = p.ticker
  WHERE v.date >= p.start_date AND v.date <= DATE '2027-01-09'
)
SELECT ticker, date, open, high, low, close, volume FROM appended
