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
days AS (SELECT DISTINCT date AS scan_date FROM bars),
grid AS (SELECT t.ticker, d.scan_date FROM (SELECT DISTINCT ticker FROM bars) t, days d),
snap_asof AS (
  SELECT g.scan_date, r.* FROM grid g ASOF JOIN running r ON g.ticker = r.ticker AND r.date <= g.scan_date
),
settings AS (
  SELECT 'adr' || adr || '_ma' || ma || '_bio' || bio AS config, adr, ma, bio
  FROM (VALUES (5), (7), (9)) a(adr), (VALUES ('on'), ('off')) m(ma), (VALUES ('on'), ('off')) b(bio)
),
numbered AS (SELECT ticker, date, close, ROW_NUMBER() OVER (PARTITION BY ticker ORDER BY date) AS bar FROM bars),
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
)
SELECT g.config, COUNT(DISTINCT scan_date) FILTER (picked) AS scan_days, COUNT(*) FILTER (picked) AS picks,
       COUNT(later_gain) FILTER (picked) AS evaluated, AVG(later_gain) FILTER (picked) AS mean_return,
       AVG(later_gain) AS candidate_mean_return
FROM settings g LEFT JOIN marked m ON g.config = m.config GROUP BY g.config
