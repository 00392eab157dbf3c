WITH bars AS (
  SELECT ticker, CAST(date AS DATE) AS date,
         CASE WHEN (lower(CAST(open AS VARCHAR)) LIKE '%nan') THEN NULL ELSE open END AS open,
         CASE WHEN (lower(CAST(high AS VARCHAR)) LIKE '%nan') THEN NULL ELSE high END AS high,
         CASE WHEN (lower(CAST(low AS VARCHAR)) LIKE '%nan') THEN NULL ELSE low END AS low,
         CASE WHEN (lower(CAST(close AS VARCHAR)) LIKE '%nan') THEN NULL ELSE close END AS close,
         volume
  FROM daily_bars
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
)
SELECT k.ticker, k.date, CASE WHEN b.ticker IS NOT NULL THEN 'stored' ELSE 'repeated' END AS reason, k.copies
FROM (SELECT ticker, date, COUNT(*) AS copies FROM conf GROUP BY ticker, date) k
LEFT JOIN (SELECT DISTINCT ticker, date FROM bars) b ON k.ticker = b.ticker AND k.date = b.date
WHERE b.ticker IS NOT NULL OR k.copies > 1
