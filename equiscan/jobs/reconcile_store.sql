WITH v AS (
  SELECT ticker, CAST(bar_time AS DATE) AS date,
         CASE WHEN (lower(CAST(close AS VARCHAR)) LIKE '%nan') THEN NULL ELSE close END AS vendor_close
  FROM vendor_bars
  WHERE open IS NOT NULL AND NOT (lower(CAST(open AS VARCHAR)) LIKE '%nan')
  QUALIFY ROW_NUMBER() OVER (PARTITION BY ticker, CAST(bar_time AS DATE) ORDER BY fetched_at DESC, request_id DESC) = 1
),
s AS (
  SELECT ticker, CAST(date AS DATE) AS date,
         CASE WHEN (lower(CAST(close AS VARCHAR)) LIKE '%nan') THEN NULL ELSE close END AS stored_close,
         MAX(CAST(date AS DATE)) OVER (PARTITION BY ticker) AS last_date
  FROM daily_bars
),
both_sides AS (
  SELECT v.ticker, v.date, v.vendor_close, s.stored_close, s.date IS NULL AS absent, l.last_date
  FROM v JOIN (SELECT DISTINCT ticker, last_date FROM s) l ON v.ticker = l.ticker
  LEFT JOIN s ON v.ticker = s.ticker AND v.date = s.date
)
SELECT ticker,
       COUNT(*) FILTER (stored_close IS NOT NULL AND vendor_close IS NOT NULL) AS compared,
       COUNT(*) FILTER (stored_close <> vendor_close) AS differing,
       MIN(date) FILTER (stored_close <> vendor_close) AS first_differing,
       MAX(date) FILTER (stored_close <> vendor_close) AS last_differing,
       arg_max(CASE WHEN vendor_close <> 0 THEN stored_close / vendor_close ELSE -1e300 END, date)
         FILTER (stored_close <> vendor_close) AS last_ratio,
       COUNT(*) FILTER (absent AND date <= last_date) AS missing
FROM both_sides GROUP BY ticker
