WITH lines AS (SELECT line_no, regexp_replace(line, '^[\s\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS ticker FROM ticker_list_lines)
SELECT line_no, ticker FROM lines WHERE ticker <> ''
