-- Each distinct product with its leading-marker category and row count.
SELECT product,
       CASE WHEN starts_with(product, '(RESTRITOS)') THEN 'restricted'
            WHEN starts_with(product, '(NÃO MONITORADO)') THEN 'unmonitored'
            ELSE 'unrestricted' END AS category,
       count(*) AS row_count
FROM observations GROUP BY product
