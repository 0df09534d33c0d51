-- Each state's balance against the same month one year earlier.
WITH moves AS (
    SELECT *, CASE WHEN competenciamov % 100 BETWEEN 1 AND 12 THEN make_date(CAST(competenciamov // 100 AS BIGINT), CAST(competenciamov % 100 AS BIGINT), 1) END AS data_movimentacao,
           CASE WHEN saldomovimentacao = 1 THEN 1 ELSE 0 END AS admissoes, 1 - CASE WHEN saldomovimentacao = 1 THEN 1 ELSE 0 END AS desligamentos
    FROM movimentacoes
),
by_state AS (
    SELECT uf, data_movimentacao, CAST(sum(admissoes) AS BIGINT) AS admissoes, CAST(sum(desligamentos) AS BIGINT) AS desligamentos,
           CAST(sum(admissoes) - sum(desligamentos) AS BIGINT) AS saldo
    FROM moves WHERE data_movimentacao IS NOT NULL AND uf IS NOT NULL GROUP BY uf, data_movimentacao
),
span AS (
    SELECT CAST(unnest(generate_series(CAST(min(data_movimentacao) AS TIMESTAMP), CAST(max(data_movimentacao) AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS m FROM by_state
),
states AS (
    SELECT u.uf, s.m AS data_movimentacao,
           CAST(row_number() OVER (PARTITION BY u.uf ORDER BY s.m) - 1 AS INTEGER) AS pos,
           coalesce(b.admissoes, 0) AS admissoes, coalesce(b.desligamentos, 0) AS desligamentos, coalesce(b.saldo, 0) AS saldo,
           b.uf IS NULL AS preenchido
    FROM (SELECT DISTINCT uf FROM by_state) AS u CROSS JOIN span AS s
    LEFT JOIN by_state AS b ON b.uf = u.uf AND b.data_movimentacao = s.m
)
SELECT uf, pos, data_movimentacao, saldo, CAST(saldo - lag(saldo, 12) OVER (PARTITION BY uf ORDER BY pos) AS BIGINT) AS diferenca FROM states
