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
)
SELECT * FROM panel
