-- Records: a dated line and its stripped continuation lines, per file, across page breaks.
WITH c AS (SELECT source_file, line_no, regexp_replace(line, '\r+$', '') AS line FROM ledger_lines),
kept AS (
  SELECT * FROM c
  WHERE NOT (regexp_full_match(line, '\s*') OR starts_with(line, repeat('-', 64)) OR starts_with(line, 'Página:')
             OR starts_with(line, 'EXAMPLE CO') OR starts_with(line, 'Período:') OR starts_with(line, 'Cenário Contábil:')
             OR starts_with(line, 'Data       Histórico'))),
num AS (
  SELECT *, max(CASE WHEN regexp_matches(line, '^[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN line_no END)
              OVER (PARTITION BY source_file ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rl
  FROM kept),
rec AS (
  SELECT source_file, rl AS line_no, max(CASE WHEN line_no = rl THEN line END) AS opening,
         coalesce(string_agg(CASE WHEN line_no <> rl THEN regexp_replace(line, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END, ' ' ORDER BY line_no), '') AS continuation,
         count(*) AS lines
  FROM num WHERE rl IS NOT NULL GROUP BY source_file, rl),
records AS (SELECT source_file, line_no, opening || ' ' || continuation AS record, continuation, CAST(lines AS INTEGER) AS lines FROM rec)
SELECT * FROM records
