WITH rules AS (
  SELECT ticker, 'symbol' AS rule FROM securities
  WHERE ticker IS NULL OR ticker = '' OR contains(ticker, '$') OR contains(ticker, '.')
     OR regexp_matches(ticker, '[\s\p{Z}]')
  UNION ALL SELECT ticker, 'exchange' FROM securities
  WHERE exchange IS NULL OR exchange NOT IN ('NASDAQ', 'NYSE', 'AMEX')
  UNION ALL SELECT ticker, 'asset_class' FROM securities
  WHERE asset_class IS NULL OR asset_class NOT IN ('Fund', 'Stock')
)
SELECT ticker, rule, COUNT(*) AS rows FROM rules GROUP BY ticker, rule
UNION ALL
SELECT ticker, 'duplicate', COUNT(*) FROM securities GROUP BY ticker HAVING COUNT(*) > 1
