WITH lines AS (
  SELECT 'nasdaq' AS source, line_no, symbol, 'NASDAQ' AS exchange,
         CASE WHEN etf = 'Y' THEN 'Fund' ELSE 'Stock' END AS asset_class
  FROM nasdaq_directory
  UNION ALL
  SELECT 'other', line_no, act_symbol,
         CASE exchange WHEN 'N' THEN 'NYSE' WHEN 'A' THEN 'AMEX' WHEN 'P' THEN 'AMEX' END,
         CASE WHEN etf = 'Y' THEN 'Fund' ELSE 'Stock' END
  FROM other_directory
),
winners AS (
  SELECT * FROM lines
  WHERE exchange IS NOT NULL AND symbol IS NOT NULL AND symbol <> ''
    AND NOT (contains(symbol, '$') OR contains(symbol, '.') OR contains(symbol, 'File Creation Time'))
  QUALIFY ROW_NUMBER() OVER (PARTITION BY symbol ORDER BY CASE WHEN source = 'nasdaq' THEN 0 ELSE 1 END, line_no) = 1
),
univ AS (
  SELECT symbol AS ticker, exchange, asset_class, CAST(NULL AS VARCHAR) AS sector, CAST(NULL AS VARCHAR) AS industry
  FROM winners
)
SELECT * FROM univ
