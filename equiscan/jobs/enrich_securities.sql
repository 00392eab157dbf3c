WITH parsed AS (
  SELECT ticker, fetched_at,
    CASE WHEN NOT ok THEN 'Error'
         WHEN json_type(payload, '$."sector"') IS NULL THEN 'N/A'
         ELSE json_extract_string(payload, '$."sector"') END AS sector,
    CASE WHEN NOT ok THEN 'Error'
         WHEN json_type(payload, '$."industry"') IS NULL THEN 'N/A'
         ELSE json_extract_string(payload, '$."industry"') END AS industry,
    ok
  FROM (
    SELECT DISTINCT ON (ticker, fetched_at) ticker, fetched_at, payload,
      CASE WHEN COALESCE(json_valid(payload), false) THEN json_type(payload) = 'OBJECT' ELSE false END AS ok
    FROM profile_payloads
  )
),
chosen AS (
  SELECT ticker,
    arg_min(struct_pack(sector := sector, industry := industry),
            CASE WHEN sector IS NOT NULL AND sector <> '' THEN fetched_at END) AS first_pair,
    arg_max(struct_pack(sector := sector, industry := industry), fetched_at) AS last_pair
  FROM parsed GROUP BY ticker
)
SELECT s.ticker, s.exchange, s.asset_class,
  CASE WHEN (s.sector IS NULL OR s.sector = '') AND c.ticker IS NOT NULL
       THEN COALESCE(c.first_pair, c.last_pair).sector ELSE s.sector END AS sector,
  CASE WHEN (s.sector IS NULL OR s.sector = '') AND c.ticker IS NOT NULL
       THEN COALESCE(c.first_pair, c.last_pair).industry ELSE s.industry END AS industry
FROM securities s LEFT JOIN chosen c ON s.ticker = c.ticker
