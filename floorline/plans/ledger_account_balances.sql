-- Each entry with its counter account's running debit, credit and balance, in date (undated first), file and line order.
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
entries AS (
  SELECT source_file, line_no, g.dt AS entry_date_raw, CAST(try_strptime(g.dt, '%d/%m/%Y') AS DATE) AS entry_date,
         g.descr AS description, g.batch AS batch_ref, g.ori AS origin, g.est AS establishment, g.unit AS business_unit,
         TRY_CAST(replace(replace(g.deb, '.', ''), ',', '.') AS DECIMAL(18,2)) AS debit,
         TRY_CAST(replace(replace(g.cred, '.', ''), ',', '.') AS DECIMAL(18,2)) AS credit,
         regexp_replace(g.rest, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS counter_account, continuation
  FROM parsed WHERE ok),
named AS (
  SELECT * REPLACE (CASE WHEN continuation <> '' AND ends_with(counter_account, continuation)
                         THEN rtrim(left(counter_account, length(counter_account) - length(continuation))) ELSE counter_account END AS counter_account)
  FROM entries)
SELECT counter_account, entry_date, source_file, line_no, debit, credit,
       CAST(sum(debit) OVER w AS DECIMAL(28,2)) AS running_debit,
       CAST(sum(credit) OVER w AS DECIMAL(28,2)) AS running_credit,
       CAST(coalesce(sum(debit) OVER w, 0) - coalesce(sum(credit) OVER w, 0) AS DECIMAL(28,2)) AS balance
FROM named
WINDOW w AS (PARTITION BY counter_account ORDER BY entry_date NULLS FIRST, source_file, line_no
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
