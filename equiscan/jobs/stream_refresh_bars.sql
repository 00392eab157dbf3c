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
),
lastd AS (SELECT ticker, MAX(date) AS last_date FROM bars GROUP BY ticker),
rows AS (SELECT * FROM conf WHERE ticker IN (SELECT ticker FROM securities)),
deliv AS (
  SELECT ticker, request_id, MAX(fetched_at) AS at, MAX(date) AS latest FROM rows GROUP BY ticker, request_id
),
marks AS (
  SELECT d.ticker, d.request_id,
         greatest(l.last_date, MAX(d.latest) OVER (PARTITION BY d.ticker ORDER BY d.at, d.request_id
                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS mark
  FROM deliv d LEFT JOIN lastd l ON d.ticker = l.ticker
)
SELECT r.ticker, r.date, r.open, r.high, r.low, r.close, r.volume, r.fetched_at
FROM rows r JOIN marks m ON r.ticker = m.ticker AND r.request_id = m.request_id
WHERE m.mark IS NULL OR r.date > m.mark
