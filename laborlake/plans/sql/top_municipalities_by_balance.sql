-- Ten municipalities with the largest yearly balance per year, with names.
WITH codebook AS (
    SELECT aba AS dominio, codigo,
           replace(replace(replace(strip_accents(descricao), 'º', 'o'), 'ª', 'a'), '–', '-') AS rotulo
    FROM (SELECT *, row_number() OVER (PARTITION BY aba, codigo ORDER BY arquivo DESC, linha DESC) AS rn
          FROM planilha_layout) AS ranked
    WHERE rn = 1
),
moves AS (
    SELECT *, CASE WHEN competenciamov % 100 BETWEEN 1 AND 12 THEN make_date(CAST(competenciamov // 100 AS BIGINT), CAST(competenciamov % 100 AS BIGINT), 1) END AS data_movimentacao,
           CASE WHEN saldomovimentacao = 1 THEN 1 ELSE 0 END AS admissoes, 1 - CASE WHEN saldomovimentacao = 1 THEN 1 ELSE 0 END AS desligamentos
    FROM movimentacoes
)
SELECT CAST(y.ano AS INTEGER) AS ano, CAST(y.posicao AS INTEGER) AS posicao, y.municipio, c.rotulo AS municipio_nome, y.saldo, y.admissoes, y.desligamentos
FROM (SELECT *, row_number() OVER (PARTITION BY ano ORDER BY saldo DESC, municipio ASC) AS posicao
      FROM (SELECT year(data_movimentacao) AS ano, municipio, CAST(sum(admissoes) - sum(desligamentos) AS BIGINT) AS saldo,
                   CAST(sum(admissoes) AS BIGINT) AS admissoes, CAST(sum(desligamentos) AS BIGINT) AS desligamentos
            FROM moves WHERE data_movimentacao IS NOT NULL AND municipio IS NOT NULL GROUP BY 1, 2) AS t) AS y
LEFT JOIN codebook AS c ON c.dominio = 'municipio' AND c.codigo = CAST(y.municipio AS VARCHAR)
WHERE y.posicao <= 10
