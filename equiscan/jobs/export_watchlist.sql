WITH bars AS (
  SELECT ticker, CAST(date AS DATE) AS date,
         CASE WHEN (lower(CAST(open AS VARCHAR)) LIKE '%nan') THEN NULL ELSE open END AS open,
         CASE WHEN (lower(CAST(high AS VARCHAR)) LIKE '%nan') THEN NULL ELSE high END AS high,
         CASE WHEN (lower(CAST(low AS VARCHAR)) LIKE '%nan') THEN NULL ELSE low END AS low,
         CASE WHEN (lower(CAST(close AS VARCHAR)) LIKE '%nan') THEN NULL ELSE close END AS close,
         volume
  FROM daily_bars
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
  FROM bars
  WINDOW w200 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW),
         w1 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN CURRENT ROW AND CURRENT ROW),
         w20 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w21 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW),
         w63 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 62 PRECEDING AND CURRENT ROW),
         w126 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 125 PRECEDING AND CURRENT ROW)
),
snap AS (
  SELECT ticker, MAX(date) AS date,
    arg_max(close, CASE WHEN close IS NOT NULL THEN date END) AS close,
    arg_max(ma200, CASE WHEN ma200 IS NOT NULL THEN date END) AS ma200,
    arg_max(avg_dollar_volume, CASE WHEN avg_dollar_volume IS NOT NULL THEN date END) AS avg_dollar_volume,
    arg_max(adr_percent, CASE WHEN adr_percent IS NOT NULL THEN date END) AS adr_percent,
    arg_max(gain_1m, CASE WHEN gain_1m IS NOT NULL THEN date END) AS gain_1m,
    arg_max(gain_3m, CASE WHEN gain_3m IS NOT NULL THEN date END) AS gain_3m,
    arg_max(gain_6m, CASE WHEN gain_6m IS NOT NULL THEN date END) AS gain_6m
  FROM panel GROUP BY ticker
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
  SELECT quantile_cont(gain_1m, 0.5) AS t1, quantile_cont(gain_3m, 0.6) AS t3,
         quantile_cont(gain_6m, 0.6) AS t6,
         COUNT(gain_1m) AS n1, COUNT(gain_3m) AS n3, COUNT(gain_6m) AS n6
  FROM cand
),
sel AS (
  SELECT cand.* FROM cand, thr
  WHERE cand.gain_1m >= thr.t1 OR cand.gain_3m >= thr.t3 OR cand.gain_6m >= thr.t6
),
ranked AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY gain_1m DESC NULLS LAST, ticker) AS INTEGER) AS rank, *
  FROM sel
),
per_class AS (
  SELECT asset_class, string_agg(exchange || ':' || ticker, ',' ORDER BY rank) AS items
  FROM ranked GROUP BY asset_class
)
SELECT 'scan_results_2027-01-09.txt' AS file_name,
       string_agg('###' || asset_class || 's,' || items, ',' ORDER BY asset_class) AS watchlist
FROM per_class HAVING COUNT(*) > 0
