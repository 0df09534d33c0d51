-- Autocorrelation with Bartlett bands for every state's zero-filled series after its first 13 rows.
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
s AS (SELECT uf, pos - 13 AS t, CAST(saldo AS DOUBLE) AS y FROM states WHERE pos >= 13),
st AS (SELECT uf, avg(y) AS mu, count(*) AS n FROM s GROUP BY uf),
d AS (SELECT s.uf, s.t, s.y - st.mu AS d, st.n FROM s JOIN st USING (uf)),
den AS (SELECT uf, sum(d * d) AS den FROM d GROUP BY uf),
acf AS (
    SELECT a.uf, l.lag, max(a.n) AS n, CASE WHEN max(den.den) <> 0 THEN sum(a.d * b.d) / max(den.den) END AS acf
    FROM d AS a
    JOIN (SELECT unnest(range(0, 41)) AS lag) AS l ON l.lag <= a.n - 1
    JOIN d AS b ON b.uf = a.uf AND b.t = a.t - l.lag
    JOIN den ON den.uf = a.uf
    GROUP BY a.uf, l.lag
)
SELECT uf, CAST(lag AS INTEGER) AS lag, acf,
       CASE WHEN acf IS NULL THEN NULL WHEN lag = 0 THEN 0.0 ELSE 1.959964 * sqrt((1 + 2 * coalesce(sum(CASE WHEN lag >= 1 THEN acf * acf ELSE 0 END) OVER (PARTITION BY uf ORDER BY lag ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) / n) END AS banda
FROM acf
