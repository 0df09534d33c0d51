-- Rows, flagged rows and balance per declaration month and delay in months.
WITH declared AS (
    SELECT CASE WHEN competenciamov % 100 BETWEEN 1 AND 12 THEN make_date(CAST(competenciamov // 100 AS BIGINT), CAST(competenciamov % 100 AS BIGINT), 1) END AS m,
           CASE WHEN competenciadec % 100 BETWEEN 1 AND 12 THEN make_date(CAST(competenciadec // 100 AS BIGINT), CAST(competenciadec % 100 AS BIGINT), 1) END AS v,
           CASE WHEN saldomovimentacao = 1 THEN 1 ELSE -1 END AS s,
           indicadordeforadoprazo
    FROM movimentacoes
),
valid AS (SELECT * FROM declared WHERE m IS NOT NULL AND v IS NOT NULL)
SELECT v AS competencia_declaracao,
       CAST((year(v) * 12 + month(v)) - (year(m) * 12 + month(m)) AS INTEGER) AS atraso,
       CAST(count(*) AS BIGINT) AS linhas,
       CAST(sum(CASE WHEN indicadordeforadoprazo = 1 THEN 1 ELSE 0 END) AS BIGINT) AS marcadas,
       CAST(sum(s) AS BIGINT) AS saldo
FROM valid GROUP BY 1, 2
