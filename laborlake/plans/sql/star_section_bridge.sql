-- Weighted hires and separations per section and year.
WITH codebook AS (
    SELECT aba AS dominio, codigo,
           replace(replace(replace(strip_accents(descricao), 'º', 'o'), 'ª', 'a'), '–', '-') AS rotulo
    FROM (SELECT *, row_number() OVER (PARTITION BY aba, codigo ORDER BY arquivo DESC, linha DESC) AS rn
          FROM planilha_layout) AS ranked
    WHERE rn = 1
),
bridge AS (
    SELECT cbo2002ocupacao AS id, secao, count(*) / sum(count(*)) OVER (PARTITION BY cbo2002ocupacao) AS peso
    FROM movimentacoes GROUP BY cbo2002ocupacao, secao
),
fact AS (
    SELECT cbo2002ocupacao AS id, CAST(year(CASE WHEN competenciamov BETWEEN 100001 AND 999912 AND competenciamov % 100 BETWEEN 1 AND 12 THEN make_date(CAST(competenciamov // 100 AS BIGINT), CAST(competenciamov % 100 AS BIGINT), 1) END) AS VARCHAR) AS ano,
           CASE WHEN saldomovimentacao = 1 THEN 1 ELSE 0 END AS admissao
    FROM movimentacoes
)
SELECT b.secao, f.ano, any_value(c.rotulo) AS rotulo, sum(f.admissao * b.peso) AS admissoes, sum((1 - f.admissao) * b.peso) AS desligamentos
FROM fact AS f JOIN bridge AS b ON f.id IS NOT DISTINCT FROM b.id
LEFT JOIN codebook AS c ON c.dominio = 'secao' AND c.codigo = b.secao
GROUP BY b.secao, f.ano
