-- Zero-coefficient seasonal ARIMA forecast of every zero-filled occupation series.
WITH moves AS (
    SELECT *, CASE WHEN competenciamov % 100 BETWEEN 1 AND 12 THEN make_date(CAST(competenciamov // 100 AS BIGINT), CAST(competenciamov % 100 AS BIGINT), 1) END AS data_movimentacao,
           CASE WHEN saldomovimentacao = 1 THEN 1 ELSE 0 END AS admissoes, 1 - CASE WHEN saldomovimentacao = 1 THEN 1 ELSE 0 END AS desligamentos
    FROM movimentacoes
),
by_occ AS (
    SELECT cbo2002ocupacao AS ocupacao_id, data_movimentacao, CAST(sum(admissoes) - sum(desligamentos) AS BIGINT) AS saldo
    FROM moves WHERE data_movimentacao IS NOT NULL GROUP BY 1, 2
),
ospan AS (
    SELECT CAST(unnest(generate_series(CAST(min(data_movimentacao) AS TIMESTAMP), CAST(max(data_movimentacao) AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS m FROM by_occ
),
occs AS (
    SELECT u.ocupacao_id, CAST(row_number() OVER (PARTITION BY u.ocupacao_id ORDER BY s.m) - 1 AS INTEGER) AS pos, s.m AS data_movimentacao,
           coalesce(b.saldo, 0) AS saldo
    FROM (SELECT DISTINCT ocupacao_id FROM by_occ) AS u CROSS JOIN ospan AS s
    LEFT JOIN by_occ AS b ON b.ocupacao_id IS NOT DISTINCT FROM u.ocupacao_id AND b.data_movimentacao = s.m
),
n AS (SELECT ocupacao_id, count(*) AS n, max(data_movimentacao) AS last FROM occs GROUP BY 1),
t AS (SELECT n.ocupacao_id, n.n, n.last, n.n - 3 AS st, unnest(range(n.n - 3, n.n + 35)) AS t FROM n),
k AS (SELECT *, CAST(ceil((t - st + 1) / 12.0) AS INTEGER) AS k FROM t)
SELECT k.ocupacao_id, CAST(k.t AS INTEGER) AS pos,
       coalesce(o.data_movimentacao, CAST(k.last + to_months(CAST(k.t - k.n + 1 AS INTEGER)) AS DATE)) AS data_movimentacao,
       CAST(b.saldo + k.k * (l.saldo - p.saldo) AS BIGINT) AS previsao
FROM k
JOIN occs AS b ON b.ocupacao_id IS NOT DISTINCT FROM k.ocupacao_id AND b.pos = k.t - 12 * k.k
JOIN occs AS l ON l.ocupacao_id IS NOT DISTINCT FROM k.ocupacao_id AND l.pos = k.st - 1
JOIN occs AS p ON p.ocupacao_id IS NOT DISTINCT FROM k.ocupacao_id AND p.pos = k.st - 13
LEFT JOIN occs AS o ON o.ocupacao_id IS NOT DISTINCT FROM k.ocupacao_id AND o.pos = k.t
