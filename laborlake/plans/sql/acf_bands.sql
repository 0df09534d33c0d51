-- Autocorrelation at lags 0-40 of the national series after its first 13 rows, with Bartlett bands.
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
s AS (SELECT pos - 13 AS t, CAST(saldo AS DOUBLE) AS y FROM national WHERE pos >= 13),
d AS (SELECT t, y - (SELECT avg(y) FROM s) AS d FROM s),
den AS (SELECT sum(d * d) AS den, count(*) AS n FROM d),
lags AS (SELECT unnest(range(0, least(40, (SELECT n FROM den) - 1) + 1)) AS lag),
acf AS (
    SELECT l.lag, sum(a.d * b.d) / (SELECT den FROM den) AS acf
    FROM lags AS l JOIN d AS a ON true JOIN d AS b ON b.t = a.t - l.lag
    GROUP BY l.lag
)
SELECT CAST(lag AS INTEGER) AS lag, acf,
       CASE WHEN lag = 0 THEN 0.0 ELSE 1.959964 * sqrt((1 + 2 * coalesce(sum(CASE WHEN lag >= 1 THEN acf * acf ELSE 0 END) OVER (ORDER BY lag ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) / (SELECT n FROM den)) END AS banda
FROM acf
