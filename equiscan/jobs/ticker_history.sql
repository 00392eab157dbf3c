WITH bars AS (
  SELECT ticker, CAST(date AS DATE) AS date,
         CASE WHEN (lower(CAST(open AS VARCHAR)) LIKE '%nan') THEN NULL ELSE open END AS open,
         CASE WHEN (lower(CAST(high AS VARCHAR)) LIKE '%nan') THEN NULL ELSE high END AS high,
         CASE WHEN (lower(CAST(low AS VARCHAR)) LIKE '%nan') THEN NULL ELSE low END AS low,
         CASE WHEN (lower(CAST(close AS VARCHAR)) LIKE '%nan') THEN NULL ELSE close END AS close,
         volume
  FROM daily_bars
),
listed AS (
  SELECT DISTINCT ticker FROM (SELECT regexp_replace(line, '^[\s\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS ticker FROM ticker_list_lines) WHERE ticker <> ''
)
SELECT b.ticker, b.date, b.open, b.high, b.low, b.close, b.volume, s.sector, s.industry
FROM bars b JOIN securities s ON b.ticker = s.ticker WHERE b.ticker IN (SELECT ticker FROM listed)
