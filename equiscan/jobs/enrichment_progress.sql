WITH st AS (
  SELECT CASE WHEN sector IS NULL OR sector = '' THEN 'missing' WHEN sector = 'N/A' THEN 'none'
              WHEN sector = 'Error' THEN 'error' ELSE 'filled' END AS state,
         asset_class = 'Fund' AS fund
  FROM securities
)
SELECT v.state, COUNT(st.state) AS securities, COUNT(*) FILTER (WHERE st.fund) AS funds
FROM (VALUES ('missing'), ('filled'), ('none'), ('error')) v(state) LEFT JOIN st ON st.state = v.state
GROUP BY v.state
