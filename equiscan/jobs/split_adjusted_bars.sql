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
latestv AS (
  SELECT *, COUNT(*) OVER (PARTITION BY ticker, date) AS deliveries FROM conf
  QUALIFY ROW_NUMBER() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, request_id DESC) = 1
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
),
appended AS (
  SELECT v.ticker, v.date, v.open, v.high, v.low, v.close, v.volume, v.request_id
  FROM latestv v JOIN plan p ON v.ticker = p.ticker
  WHERE v.date >= p.start_date AND v.date <= DATE '2027-01-09'
),
base AS (
  SELECT ticker, date, open, high, low, close, volume FROM bars
  UNION ALL SELECT ticker, date, open, high, low, close, volume FROM appended
),
rated AS (
  SELECT b.ticker, b.date, b.open, b.open / v.open AS ratio
  FROM base b JOIN latestv v ON b.ticker = v.ticker AND b.date = v.date WHERE b.open > 0 AND v.open > 0
),
steps AS (
  SELECT ticker, date, ratio / LEAD(ratio) OVER w AS f, open / LEAD(open) OVER w AS s
  FROM rated WINDOW w AS (PARTITION BY ticker ORDER BY date)
),
splits AS (SELECT ticker, date, f FROM steps WHERE (f >= 1.2 OR f <= 0.8) AND abs(ln(s / f)) < abs(ln(s))),
factors AS (
  SELECT b.ticker, b.date, product(s.f) AS factor
  FROM base b JOIN splits s ON s.ticker = b.ticker AND s.date >= b.date GROUP BY b.ticker, b.date
),
adjusted AS (
  SELECT b.ticker, b.date, open / COALESCE(factor, 1) AS open, high / COALESCE(factor, 1) AS high,
         low / COALESCE(factor, 1) AS low, close / COALESCE(factor, 1) AS close,
         CASE WHEN factor IS NULL THEN volume ELSE CAST(floor(volume * factor + 0.5) AS BIGINT) END AS volume,
         COALESCE(factor, 1.0) AS split_factor
  FROM base b LEFT JOIN factors f ON f.ticker = b.ticker AND f.date = b.date
)
SELECT ticker, date, open, high, low, close, volume, CAST(split_factor AS DOUBLE) AS split_factor FROM adjusted
