-- Why each record outside the entry table did not parse, and its amounts.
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
records AS (SELECT source_file, line_no, opening || ' ' || continuation AS record, continuation, CAST(lines AS INTEGER) AS lines FROM rec),
parsed AS (
  SELECT *, regexp_full_match(record, '^([0-9]{2}/[0-9]{2}/[0-9]{4})\s+(?:(.*\S)\s+)?([0-9]+/[0-9]+/[0-9]+)\s+(\S+)\s+(\S+)\s+(\S+)(?:\s+\S+)*?\s+(-?(?:[0-9]{1,3}(?:\.[0-9]{3})+|[0-9]+)(?:,[0-9]*)?)\s+(-?(?:[0-9]{1,3}(?:\.[0-9]{3})+|[0-9]+)(?:,[0-9]*)?)(?:\s+(.*))?$') AS ok,
         regexp_extract(record, '^([0-9]{2}/[0-9]{2}/[0-9]{4})\s+(?:(.*\S)\s+)?([0-9]+/[0-9]+/[0-9]+)\s+(\S+)\s+(\S+)\s+(\S+)(?:\s+\S+)*?\s+(-?(?:[0-9]{1,3}(?:\.[0-9]{3})+|[0-9]+)(?:,[0-9]*)?)\s+(-?(?:[0-9]{1,3}(?:\.[0-9]{3})+|[0-9]+)(?:,[0-9]*)?)(?:\s+(.*))?$', ['dt', 'descr', 'batch', 'ori', 'est', 'unit', 'deb', 'cred', 'rest']) AS g
  FROM records),
split AS (SELECT *, list_filter(regexp_split_to_array(record, '\s+'), lambda x: x <> '') AS t FROM parsed WHERE NOT ok),
paired AS (
  SELECT *, list_min(list_filter(range(1, len(t)), lambda i: regexp_full_match(t[i], '-?([0-9]{1,3}(\.[0-9]{3})+|[0-9]+),[0-9]{2}') AND regexp_full_match(t[i + 1], '-?([0-9]{1,3}(\.[0-9]{3})+|[0-9]+),[0-9]{2}'))) AS p
  FROM split)
SELECT source_file, line_no,
       CASE WHEN NOT regexp_full_match(t[1], '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN 'date' WHEN p IS NULL THEN 'amounts'
            WHEN len(list_filter(t[2:p - 1], lambda x: regexp_full_match(x, '[0-9]+/[0-9]+/[0-9]+'))) = 0 THEN 'batch' ELSE 'codes' END AS reason,
       TRY_CAST(replace(replace(t[p], '.', ''), ',', '.') AS DECIMAL(18,2)) AS debit, TRY_CAST(replace(replace(t[p + 1], '.', ''), ',', '.') AS DECIMAL(18,2)) AS credit, record
FROM paired
