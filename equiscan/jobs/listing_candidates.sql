WITH lines AS (
  SELECT 'nasdaq' AS source, line_no, symbol, 'NASDAQ' AS exchange,
         CASE WHEN etf = 'Y' THEN 'Fund' ELSE 'Stock' END AS asset_class
  FROM nasdaq_directory
  UNION ALL
  SELECT 'other', line_no, act_symbol,
         CASE exchange WHEN 'N' THEN 'NYSE' WHEN 'A' THEN 'AMEX' WHEN 'P' THEN 'AMEX' END,
         CASE WHEN etf = 'Y' THEN 'Fund' ELSE 'Stock' END
  FROM other_directory
)
SELECT source, line_no, symbol AS ticker, exchange, asset_class FROM lines WHERE exchange IS NOT NULL
