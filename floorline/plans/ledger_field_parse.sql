-- Each dated line parsed alone; lines that do not fit the grammar are rejects with only the date text.
WITH c AS (SELECT source_file, line_no, regexp_replace(line, '\r+$', '') AS line FROM ledger_lines),
d AS (SELECT * FROM c WHERE regexp_matches(line, '^[0-9]{2}/[0-9]{2}/[0-9]{4}')),
p AS (
  SELECT *, regexp_full_match(line, '^([0-9]{2}/[0-9]{2}/[0-9]{4})\s+(?:(.*\S)\s+)?([0-9]+/[0-9]+/[0-9]+)\s+(\S+)\s+(\S+)\s+(\S+)(?:\s+\S+)*?\s+(-?(?:[0-9]{1,3}(?:\.[0-9]{3})+|[0-9]+)(?:,[0-9]*)?)\s+(-?(?:[0-9]{1,3}(?:\.[0-9]{3})+|[0-9]+)(?:,[0-9]*)?)(?:\s+(.*))?$') AS ok,
         regexp_extract(line, '^([0-9]{2}/[0-9]{2}/[0-9]{4})\s+(?:(.*\S)\s+)?([0-9]+/[0-9]+/[0-9]+)\s+(\S+)\s+(\S+)\s+(\S+)(?:\s+\S+)*?\s+(-?(?:[0-9]{1,3}(?:\.[0-9]{3})+|[0-9]+)(?:,[0-9]*)?)\s+(-?(?:[0-9]{1,3}(?:\.[0-9]{3})+|[0-9]+)(?:,[0-9]*)?)(?:\s+(.*))?$', ['dt', 'descr', 'batch', 'ori', 'est', 'unit', 'deb', 'cred', 'rest']) AS g
  FROM d)
SELECT source_file, line_no, CASE WHEN ok THEN 'ok' ELSE 'reject' END AS status, substr(line, 1, 10) AS entry_date_raw,
       CASE WHEN ok THEN CAST(try_strptime(g.dt, '%d/%m/%Y') AS DATE) END AS entry_date,
       CASE WHEN ok THEN g.descr END AS description, CASE WHEN ok THEN g.batch END AS batch_ref,
       CASE WHEN ok THEN g.ori END AS origin, CASE WHEN ok THEN g.est END AS establishment,
       CASE WHEN ok THEN g.unit END AS business_unit,
       CASE WHEN ok THEN TRY_CAST(replace(replace(g.deb, '.', ''), ',', '.') AS DECIMAL(18,2)) END AS debit,
       CASE WHEN ok THEN TRY_CAST(replace(replace(g.cred, '.', ''), ',', '.') AS DECIMAL(18,2)) END AS credit,
       CASE WHEN ok THEN regexp_replace(g.rest, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END AS counter_account
FROM p
