-- Counts of bronze values the fact build nulls or reads by default rules.
WITH problems AS (
    SELECT 'salario' AS coluna,
           CASE WHEN salario IS NULL THEN 'nulo' WHEN trim(salario) = '' THEN 'vazio'
                WHEN NOT regexp_full_match(trim(replace(salario, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN 'invalido' END AS problema
    FROM movimentacoes
    UNION ALL SELECT 'horascontratuais' AS coluna,
           CASE WHEN horascontratuais IS NULL THEN 'nulo' WHEN trim(horascontratuais) = '' THEN 'vazio'
                WHEN NOT regexp_full_match(trim(replace(horascontratuais, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN 'invalido' END AS problema
    FROM movimentacoes
    UNION ALL SELECT 'competenciamov', CASE WHEN competenciamov IS NULL THEN 'nulo' WHEN NOT (competenciamov % 100 BETWEEN 1 AND 12) THEN 'mes_invalido' END FROM movimentacoes
    UNION ALL SELECT 'competenciadec', CASE WHEN competenciadec IS NULL THEN 'nulo' WHEN NOT (competenciadec % 100 BETWEEN 1 AND 12) THEN 'mes_invalido' END FROM movimentacoes
    UNION ALL SELECT 'saldomovimentacao', CASE WHEN saldomovimentacao IS NULL THEN 'nulo' WHEN saldomovimentacao NOT IN (1, -1) THEN 'fora_de_dominio' END FROM movimentacoes
)
SELECT coluna, problema, CAST(count(*) AS BIGINT) AS linhas FROM problems WHERE problema IS NOT NULL GROUP BY coluna, problema
