-- Dimension keys whose rows carry more than one attribute pair.
WITH pairs AS (
    SELECT 'localizacao' AS dimensao, municipio AS k, uf AS a_num, NULL AS a_txt, regiao AS b, count(*) AS n FROM movimentacoes GROUP BY ALL
    UNION ALL
    SELECT 'ocupacao', cbo2002ocupacao, NULL, secao, subclasse, count(*) FROM movimentacoes GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY dimensao, k ORDER BY a_num ASC NULLS FIRST, a_txt ASC NULLS FIRST, b ASC NULLS FIRST) AS rn,
           count(*) OVER (PARTITION BY dimensao, k) AS combinacoes, sum(n) OVER (PARTITION BY dimensao, k) AS linhas
    FROM pairs
)
SELECT dimensao, k AS chave, CAST(combinacoes AS BIGINT) AS combinacoes, CAST(linhas AS BIGINT) AS linhas, CAST(n AS BIGINT) AS linhas_sobrevivente
FROM ranked WHERE rn = 1 AND combinacoes > 1
