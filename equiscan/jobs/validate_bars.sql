WITH b AS (
  SELECT ticker, CAST(date AS DATE) AS date,
         CASE WHEN (lower(CAST(open AS VARCHAR)) LIKE '%nan') THEN NULL ELSE open END AS open,
         CASE WHEN (lower(CAST(high AS VARCHAR)) LIKE '%nan') THEN NULL ELSE high END AS high,
         CASE WHEN (lower(CAST(low AS VARCHAR)) LIKE '%nan') THEN NULL ELSE low END AS low,
         CASE WHEN (lower(CAST(close AS VARCHAR)) LIKE '%nan') THEN NULL ELSE close END AS close, volume,
         ROW_NUMBER() OVER (PARTITION BY ticker ORDER BY date DESC) - 1 AS later_bars
  FROM daily_bars
)
SELECT ticker, date, rule, open, high, low, close, volume, later_bars
FROM b, (VALUES ('missing'), ('price'), ('range'), ('volume')) r(rule)
WHERE CASE rule WHEN 'missing' THEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL
                WHEN 'price' THEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0
                WHEN 'range' THEN high < low OR open > high OR close > high OR open < low OR close < low
                ELSE volume < 0 END
