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
),
panel AS (
  SELECT ticker, date, open, high, low, close, volume,
    CASE WHEN COUNT(close) OVER w200 = 200 THEN AVG(close) OVER w200 END AS ma200,
    close * volume AS dollar_volume,
    CASE WHEN COUNT(close * volume) OVER w1 = 1 THEN AVG(close * volume) OVER w1 END AS avg_dollar_volume,
    (CASE WHEN COUNT(high / NULLIF(low + 1e-9, 0)) OVER w20 = 20
          THEN SUM(high / NULLIF(low + 1e-9, 0)) OVER w20 END / 20 - 1) * 100 AS adr_percent,
    (close / NULLIF(CASE WHEN COUNT(low) OVER w21 = 21 THEN MIN(low) OVER w21 END, 0) - 1) * 100 AS gain_1m,
    (close / NULLIF(CASE WHEN COUNT(low) OVER w63 = 63 THEN MIN(low) OVER w63 END, 0) - 1) * 100 AS gain_3m,
    (close / NULLIF(CASE WHEN COUNT(low) OVER w126 = 126 THEN MIN(low) OVER w126 END, 0) - 1) * 100 AS gain_6m
  FROM adjusted
  WINDOW w200 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW),
         w1 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN CURRENT ROW AND CURRENT ROW),
         w20 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w21 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW),
         w63 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 62 PRECEDING AND CURRENT ROW),
         w126 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 125 PRECEDING AND CURRENT ROW)
),
running AS (
  SELECT ticker, date,
    last_value(close IGNORE NULLS) OVER r AS close,
    last_value(ma200 IGNORE NULLS) OVER r AS ma200,
    last_value(avg_dollar_volume IGNORE NULLS) OVER r AS avg_dollar_volume,
    last_value(adr_percent IGNORE NULLS) OVER r AS adr_percent,
    last_value(gain_1m IGNORE NULLS) OVER r AS gain_1m,
    last_value(gain_3m IGNORE NULLS) OVER r AS gain_3m,
    last_value(gain_6m IGNORE NULLS) OVER r AS gain_6m
  FROM panel
  WINDOW r AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
days AS (SELECT DISTINCT date AS scan_date FROM adjusted),
grid AS (SELECT t.ticker, d.scan_date FROM (SELECT DISTINCT ticker FROM adjusted) t, days d),
snap_asof AS (
  SELECT g.scan_date, r.* FROM grid g ASOF JOIN running r ON g.ticker = r.ticker AND r.date <= g.scan_date
),
settings AS (
  SELECT 'adr' || adr || '_ma' || ma || '_bio' || bio AS config, adr, ma, bio
  FROM (VALUES (5), (7), (9)) a(adr), (VALUES ('on'), ('off')) m(ma), (VALUES ('on'), ('off')) b(bio)
),
numbered AS (SELECT ticker, date, close, ROW_NUMBER() OVER (PARTITION BY ticker ORDER BY date) AS bar FROM adjusted),
hc AS (
  SELECT g.config, a.*, (later.close / a.close - 1) * 100 AS later_gain
  FROM snap_asof a JOIN securities s ON a.ticker = s.ticker
  JOIN settings g ON a.adr_percent >= g.adr
    AND (g.bio = 'off' OR s.industry IS NULL OR s.industry <> 'Biotechnology')
    AND (g.ma = 'off' OR a.close >= a.ma200 OR a.ma200 IS NULL)
  JOIN numbered n ON n.ticker = a.ticker AND n.date = a.date
  LEFT JOIN numbered later ON later.ticker = a.ticker AND later.bar = n.bar + 21
  WHERE a.avg_dollar_volume >= 5000000 AND a.close >= 2.0
),
ht AS (
  SELECT config, scan_date, quantile_cont(gain_1m, 0.5) AS t1, quantile_cont(gain_3m, 0.6) AS t3,
         quantile_cont(gain_6m, 0.6) AS t6
  FROM hc GROUP BY config, scan_date
),
marked AS (
  SELECT hc.*, COALESCE(gain_1m >= t1, false) OR COALESCE(gain_3m >= t3, false) OR COALESCE(gain_6m >= t6, false) AS picked
  FROM hc JOIN ht ON hc.config = ht.config AND hc.scan_date = ht.scan_date
),
picks AS (SELECT scan_date, ticker, close FROM marked WHERE picked AND config = 'adr7_maon_bioon'),
dates AS (SELECT scan_date, LAG(scan_date) OVER (ORDER BY scan_date) AS before FROM days),
gains AS (
  SELECT d.scan_date, AVG(a.close / p.close - 1) AS gain,
         COUNT(*) FILTER (NOT EXISTS (SELECT 1 FROM picks q WHERE q.ticker = p.ticker AND q.scan_date = d.scan_date)) AS sold
  FROM dates d JOIN picks p ON p.scan_date = d.before
  JOIN snap_asof a ON a.ticker = p.ticker AND a.scan_date = d.scan_date GROUP BY d.scan_date
),
held AS (
  SELECT d.scan_date, COUNT(*) AS holdings,
         COUNT(*) FILTER (NOT EXISTS (SELECT 1 FROM picks q WHERE q.ticker = p.ticker AND q.scan_date = d.before)) AS bought
  FROM dates d JOIN picks p ON p.scan_date = d.scan_date GROUP BY d.scan_date
),
worth AS (
  SELECT d.scan_date, COALESCE(holdings, 0) AS holdings, COALESCE(bought, 0) AS bought, COALESCE(sold, 0) AS sold,
         COALESCE(gain, 0) AS day_return, product(1 + COALESCE(gain, 0)) OVER (ORDER BY d.scan_date) AS value
  FROM dates d LEFT JOIN gains g ON g.scan_date = d.scan_date LEFT JOIN held h ON h.scan_date = d.scan_date
)
SELECT *, value / GREATEST(1, MAX(value) OVER (ORDER BY scan_date)) - 1 AS drawdown FROM worth
