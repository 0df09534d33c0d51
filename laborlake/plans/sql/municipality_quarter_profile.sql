-- Flows per year and occupation of the busiest municipality, October to December.
WITH codebook AS (
    SELECT aba AS dominio, codigo,
           replace(replace(replace(strip_accents(descricao), 'º', 'o'), 'ª', 'a'), '–', '-') AS rotulo
    FROM (SELECT *, row_number() OVER (PARTITION BY aba, codigo ORDER BY arquivo DESC, linha DESC) AS rn
          FROM planilha_layout) AS ranked
    WHERE rn = 1
),
fact AS (
    SELECT municipio, cbo2002ocupacao AS ocupacao_id, CASE WHEN competenciamov BETWEEN 100001 AND 999912 AND competenciamov % 100 BETWEEN 1 AND 12 THEN make_date(CAST(competenciamov // 100 AS BIGINT), CAST(competenciamov % 100 AS BIGINT), 1) END AS data_movimentacao,
           CASE WHEN saldomovimentacao = 1 THEN 1 ELSE 0 END AS admissao
    FROM movimentacoes
)
SELECT CAST(year(data_movimentacao) AS VARCHAR) AS ano, ocupacao_id, any_value(c.rotulo) AS ocupacao,
       CAST(sum(admissao) AS BIGINT) AS admissoes, CAST(sum(1 - admissao) AS BIGINT) AS desligamentos, CAST(sum(2 * admissao - 1) AS BIGINT) AS saldo
FROM fact LEFT JOIN codebook AS c ON c.dominio = 'cbo2002ocupacao' AND c.codigo = CAST(ocupacao_id AS VARCHAR)
WHERE month(data_movimentacao) >= 10
  AND municipio = (SELECT municipio FROM movimentacoes WHERE municipio IS NOT NULL GROUP BY municipio ORDER BY count(*) DESC, municipio LIMIT 1)
GROUP BY year(data_movimentacao), ocupacao_id
