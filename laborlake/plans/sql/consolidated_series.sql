-- The national series: history stacked with the new-layout monthly balance, positioned by date.
WITH moves AS (
    SELECT *, CASE WHEN competenciamov % 100 BETWEEN 1 AND 12 THEN make_date(CAST(competenciamov // 100 AS BIGINT), CAST(competenciamov % 100 AS BIGINT), 1) END AS data_movimentacao,
           CASE WHEN saldomovimentacao = 1 THEN 1 ELSE 0 END AS admissoes, 1 - CASE WHEN saldomovimentacao = 1 THEN 1 ELSE 0 END AS desligamentos
    FROM movimentacoes
),
national AS (
    SELECT CAST(row_number() OVER (ORDER BY d, side, ord) - 1 AS INTEGER) AS pos, d AS data_movimentacao, CAST(saldo AS BIGINT) AS saldo, origem
    FROM (
        SELECT CAST(substr(data_movimentacao, 1, 10) AS DATE) AS d, saldo, 'historico' AS origem, 0 AS side, unnamed_0 AS ord FROM historico_mensal
        UNION ALL
        SELECT data_movimentacao, sum(admissoes - desligamentos), 'novo', 1, 0 FROM moves WHERE data_movimentacao IS NOT NULL GROUP BY data_movimentacao
    ) AS st
)
SELECT * FROM national
