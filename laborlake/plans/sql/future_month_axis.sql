-- The 35 months after each series' last month.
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
),
named AS (
    SELECT 'nacional' AS serie, pos, data_movimentacao, saldo FROM national
    UNION ALL
    SELECT CAST(uf AS VARCHAR), pos, data_movimentacao, saldo FROM states
)
SELECT l.serie, CAST(p.passo AS INTEGER) AS passo, CAST(l.m + p.passo AS INTEGER) AS pos,
       CAST(l.last + to_months(CAST(p.passo AS INTEGER)) AS DATE) AS data_movimentacao
FROM (SELECT serie, max(data_movimentacao) AS last, max(pos) AS m FROM named GROUP BY serie) AS l
CROSS JOIN (SELECT unnest(range(1, 36)) AS passo) AS p
