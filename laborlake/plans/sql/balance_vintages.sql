-- Each movement month's rows and balance as known at the end of every later declaration month.
WITH declared AS (
    SELECT CASE WHEN competenciamov % 100 BETWEEN 1 AND 12 THEN make_date(CAST(competenciamov // 100 AS BIGINT), CAST(competenciamov % 100 AS BIGINT), 1) END AS m,
           CASE WHEN competenciadec % 100 BETWEEN 1 AND 12 THEN make_date(CAST(competenciadec // 100 AS BIGINT), CAST(competenciadec % 100 AS BIGINT), 1) END AS v,
           CASE WHEN saldomovimentacao = 1 THEN 1 ELSE -1 END AS s,
           indicadordeforadoprazo
    FROM movimentacoes
),
valid AS (SELECT * FROM declared WHERE m IS NOT NULL AND v IS NOT NULL)
SELECT mm.m AS data_movimentacao, CAST(g.w AS DATE) AS competencia_declaracao,
       CAST((SELECT count(*) FROM valid AS x WHERE x.m = mm.m AND x.v <= g.w) AS BIGINT) AS linhas,
       CAST(coalesce((SELECT sum(x.s) FROM valid AS x WHERE x.m = mm.m AND x.v <= g.w), 0) AS BIGINT) AS saldo
FROM (SELECT DISTINCT m FROM valid) AS mm,
     LATERAL (SELECT unnest(generate_series(CAST(mm.m AS TIMESTAMP), CAST((SELECT max(v) FROM valid) AS TIMESTAMP), INTERVAL 1 MONTH)) AS w) AS g
