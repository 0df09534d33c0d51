-- Hires and distinct hiring occupations per state and year (exact count).
WITH moves AS (
    SELECT *, CASE WHEN competenciamov % 100 BETWEEN 1 AND 12 THEN make_date(CAST(competenciamov // 100 AS BIGINT), CAST(competenciamov % 100 AS BIGINT), 1) END AS data_movimentacao,
           CASE WHEN saldomovimentacao = 1 THEN 1 ELSE 0 END AS admissoes, 1 - CASE WHEN saldomovimentacao = 1 THEN 1 ELSE 0 END AS desligamentos
    FROM movimentacoes
)
SELECT uf, CAST(year(data_movimentacao) AS INTEGER) AS ano, CAST(count(*) AS BIGINT) AS contratacoes,
       CAST(count(DISTINCT cbo2002ocupacao) AS BIGINT) AS ocupacoes_aprox
FROM moves WHERE saldomovimentacao = 1 AND data_movimentacao IS NOT NULL AND uf IS NOT NULL AND cbo2002ocupacao IS NOT NULL
GROUP BY uf, year(data_movimentacao)
