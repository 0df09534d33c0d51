-- Flows per stored state code and month, with the month's rank inside its state.
WITH moves AS (
    SELECT *, CASE WHEN competenciamov % 100 BETWEEN 1 AND 12 THEN make_date(CAST(competenciamov // 100 AS BIGINT), CAST(competenciamov % 100 AS BIGINT), 1) END AS data_movimentacao,
           CASE WHEN saldomovimentacao = 1 THEN 1 ELSE 0 END AS admissoes, 1 - CASE WHEN saldomovimentacao = 1 THEN 1 ELSE 0 END AS desligamentos
    FROM movimentacoes
)
SELECT uf, data_movimentacao, CAST(row_number() OVER (PARTITION BY uf ORDER BY data_movimentacao) - 1 AS INTEGER) AS pos,
       admissoes, desligamentos, saldo
FROM (SELECT uf, data_movimentacao, CAST(sum(admissoes) AS BIGINT) AS admissoes, CAST(sum(desligamentos) AS BIGINT) AS desligamentos,
             CAST(sum(admissoes) - sum(desligamentos) AS BIGINT) AS saldo
      FROM moves WHERE data_movimentacao IS NOT NULL AND uf IS NOT NULL GROUP BY uf, data_movimentacao) AS g
