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
)
SELECT * FROM parsed
