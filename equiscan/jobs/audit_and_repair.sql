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
)
SELECT ticker, date, open, high, low, close, volume FROM bars WHERE ticker NOT IN (SELECT ticker FROM flagged)
