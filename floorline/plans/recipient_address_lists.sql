-- Copy header and delivery list per recipient row with a non-empty address.
SELECT recipient, client_slug,
       array_to_string(list_filter(coalesce(cc, []), lambda x: x IS NOT NULL AND x <> ''), ', ') AS cc_header,
       list_concat([recipient], list_filter(coalesce(cc, []), lambda x: x IS NOT NULL AND x <> '')) AS delivery
FROM recipients WHERE recipient <> ''
