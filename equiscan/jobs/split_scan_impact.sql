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
both_stores AS (
  SELECT 'raw' AS side, ticker, date, open, high, low, close, volume FROM base
  UNION ALL SELECT 'adjusted', ticker, date, open, high, low, close, volume FROM adjusted
),
panel AS (
  SELECT side, ticker, date, open, high, low, close, volume,
    CASE WHEN COUNT(close) OVER w200 = 200 THEN AVG(close) OVER w200 END AS ma200,
    close * volume AS dollar_volume,
    CASE WHEN COUNT(close * volume) OVER w1 = 1 THEN AVG(close * volume) OVER w1 END AS avg_dollar_volume,
    (CASE WHEN COUNT(high / NULLIF(low + 1e-9, 0)) OVER w20 = 20
          THEN SUM(high / NULLIF(low + 1e-9, 0)) OVER w20 END / 20 - 1) * 100 AS adr_percent,
    (close / NULLIF(CASE WHEN COUNT(low) OVER w21 = 21 THEN MIN(low) OVER w21 END, 0) - 1) * 100 AS gain_1m,
    (close / NULLIF(CASE WHEN COUNT(low) OVER w63 = 63 THEN MIN(low) OVER w63 END, 0) - 1) * 100 AS gain_3m,
    (close / NULLIF(CASE WHEN COUNT(low) OVER w126 = 126 THEN MIN(low) OVER w126 END, 0) - 1) * 100 AS gain_6m
  FROM both_stores
  WINDOW w200 AS (PARTITION BY side, ticker ORDER BY date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW),
         w1 AS (PARTITION BY side, ticker ORDER BY date ROWS BETWEEN CURRENT ROW AND CURRENT ROW),
         w20 AS (PARTITION BY side, ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w21 AS (PARTITION BY side, ticker ORDER BY date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW),
         w63 AS (PARTITION BY side, ticker ORDER BY date ROWS BETWEEN 62 PRECEDING AND CURRENT ROW),
         w126 AS (PARTITION BY side, ticker ORDER BY date ROWS BETWEEN 125 PRECEDING AND CURRENT ROW)
),
snap AS (
  SELECT side, ticker, MAX(date) AS date,
    arg_max(close, CASE WHEN close IS NOT NULL THEN date END) AS close,
    arg_max(ma200, CASE WHEN ma200 IS NOT NULL THEN date END) AS ma200,
    arg_max(avg_dollar_volume, CASE WHEN avg_dollar_volume IS NOT NULL THEN date END) AS avg_dollar_volume,
    arg_max(adr_percent, CASE WHEN adr_percent IS NOT NULL THEN date END) AS adr_percent,
    arg_max(gain_1m, CASE WHEN gain_1m IS NOT NULL THEN date END) AS gain_1m,
    arg_max(gain_3m, CASE WHEN gain_3m IS NOT NULL THEN date END) AS gain_3m,
    arg_max(gain_6m, CASE WHEN gain_6m IS NOT NULL THEN date END) AS gain_6m
  FROM panel GROUP BY side, ticker
),
joined AS (
  SELECT s.*, t.sector, t.industry, t.exchange, t.asset_class
  FROM snap s JOIN securities t ON s.ticker = t.ticker
),
cand AS (
  SELECT * FROM joined
  WHERE avg_dollar_volume >= 5000000 AND adr_percent >= 7.0 AND close >= 2.0
    AND (industry IS NULL OR industry <> 'Biotechnology')
    AND (close >= ma200 OR ma200 IS NULL)
),
thr AS (
  SELECT side, quantile_cont(gain_1m, 0.5) AS t1, quantile_cont(gain_3m, 0.6) AS t3,
         quantile_cont(gain_6m, 0.6) AS t6,
         COUNT(gain_1m) AS n1, COUNT(gain_3m) AS n3, COUNT(gain_6m) AS n6
  FROM cand GROUP BY side
),
sel AS (
  SELECT cand.* FROM cand JOIN thr ON cand.side = thr.side
  WHERE cand.gain_1m >= thr.t1 OR cand.gain_3m >= thr.t3 OR cand.gain_6m >= thr.t6
),
ranked AS (
  SELECT CAST(ROW_NUMBER() OVER (PARTITION BY side ORDER BY gain_1m DESC NULLS LAST, ticker) AS INTEGER) AS rank, *
  FROM sel
)
SELECT COALESCE(r.ticker, a.ticker) AS ticker,
       CASE WHEN a.ticker IS NULL THEN 'false_pick' WHEN r.ticker IS NULL THEN 'missed' ELSE 'kept' END AS outcome,
       COALESCE(r.ticker, a.ticker) IN (SELECT ticker FROM splits) AS was_split,
       r.rank AS raw_rank, a.rank AS adjusted_rank, r.gain_1m AS raw_gain_1m, a.gain_1m AS adjusted_gain_1m
FROM (SELECT * FROM ranked WHERE side = 'raw') r
FULL JOIN (SELECT * FROM ranked WHERE side = 'adjusted') a ON r.ticker = a.ticker
