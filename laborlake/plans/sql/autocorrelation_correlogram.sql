-- Correlogram of the whole national series at lags 1..n with flat 95% and 99% bands.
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
d AS (SELECT pos, CAST(saldo AS DOUBLE) - (SELECT avg(CAST(saldo AS DOUBLE)) FROM national) AS d FROM national),
den AS (SELECT sum(d * d) AS den, count(*) AS n FROM d),
lags AS (SELECT unnest(range(1, (SELECT n FROM den) + 1)) AS lag)
SELECT CAST(l.lag AS INTEGER) AS lag,
       CASE WHEN (SELECT den FROM den) <> 0 THEN coalesce(sum(a.d * b.d), 0) / (SELECT den FROM den) END AS autocorrelacao,
       1.959964 / sqrt((SELECT n FROM den)) AS banda_95, 2.575829 / sqrt((SELECT n FROM den)) AS banda_99
FROM lags AS l LEFT JOIN d AS a ON true LEFT JOIN d AS b ON b.pos = a.pos - l.lag
GROUP BY l.lag
