-- Ledger lines without blank lines and page furniture (prefixes matched at the first character).
WITH c AS (SELECT source_file, line_no, regexp_replace(line, '\r+$', '') AS line FROM ledger_lines),
kept AS (
  SELECT * FROM c
  WHERE NOT (regexp_full_match(line, '\s*') OR starts_with(line, repeat('-', 64)) OR starts_with(line, 'Página:')
             OR starts_with(line, 'EXAMPLE CO') OR starts_with(line, 'Período:') OR starts_with(line, 'Cenário Contábil:')
             OR starts_with(line, 'Data       Histórico')))
SELECT source_file, line_no, line FROM kept
