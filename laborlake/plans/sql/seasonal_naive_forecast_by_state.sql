-- Zero-coefficient seasonal ARIMA forecast per state: last month plus last year's change.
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
),
n AS (SELECT uf, count(*) AS n, max(data_movimentacao) AS last FROM states GROUP BY uf),
t AS (
    SELECT n.uf, n.n, n.last, n.n - 3 AS st, unnest(range(n.n - 3, n.n + 35)) AS t FROM n
),
k AS (SELECT *, CAST(ceil((t - st + 1) / 12.0) AS INTEGER) AS k FROM t)
SELECT k.uf, CAST(k.t AS INTEGER) AS pos,
       coalesce(o.data_movimentacao, CAST(k.last + to_months(CAST(k.t - k.n + 1 AS INTEGER)) AS DATE)) AS data_movimentacao,
       CAST(b.saldo + k.k * (l.saldo - p.saldo) AS BIGINT) AS previsao
FROM k
JOIN states AS b ON b.uf = k.uf AND b.pos = k.t - 12 * k.k
JOIN states AS l ON l.uf = k.uf AND l.pos = k.st - 1
JOIN states AS p ON p.uf = k.uf AND p.pos = k.st - 13
LEFT JOIN states AS o ON o.uf = k.uf AND o.pos = k.t
