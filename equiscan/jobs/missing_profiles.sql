WITH t AS (SELECT * FROM securities)
SELECT ticker FROM t WHERE sector IS NULL OR sector = ''
