WITH conf AS (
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
)
SELECT ticker, date, open, high, low, close, volume FROM latestv
WHERE ticker IN (SELECT ticker FROM securities) AND date BETWEEN CAST(DATE '2027-01-09' - INTERVAL 730 DAY AS DATE) AND DATE '2027-01-09'
