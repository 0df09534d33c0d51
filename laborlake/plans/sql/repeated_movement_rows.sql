-- Rows, repeated groups and surplus rows per landing month; nothing removed.
SELECT partition_1, CAST(sum(n) AS BIGINT) AS linhas, CAST(sum(CASE WHEN n >= 2 THEN 1 ELSE 0 END) AS BIGINT) AS grupos,
       CAST(sum(CASE WHEN n >= 2 THEN n - 1 ELSE 0 END) AS BIGINT) AS excedentes
FROM (SELECT COLUMNS(*), count(*) AS n FROM movimentacoes GROUP BY ALL) AS g
GROUP BY partition_1
