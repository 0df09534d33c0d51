-- Sheet and code pairs whose folded labels differ between workbook rows.
WITH codebook AS (
    SELECT aba AS dominio, codigo,
           replace(replace(replace(strip_accents(descricao), 'º', 'o'), 'ª', 'a'), '–', '-') AS rotulo
    FROM (SELECT *, row_number() OVER (PARTITION BY aba, codigo ORDER BY arquivo DESC, linha DESC) AS rn
          FROM planilha_layout) AS ranked
    WHERE rn = 1
),
folded AS (
    SELECT aba, codigo, replace(replace(replace(strip_accents(descricao), 'º', 'o'), 'ª', 'a'), '–', '-') AS f FROM planilha_layout
)
SELECT g.aba AS dominio, g.codigo, g.n_linhas, g.n_rotulos, c.rotulo AS rotulo_vencedor
FROM (SELECT aba, codigo, CAST(count(*) AS BIGINT) AS n_linhas,
             CAST(count(DISTINCT f) + max(CASE WHEN f IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_rotulos
      FROM folded GROUP BY aba, codigo) AS g
JOIN codebook AS c ON c.dominio = g.aba AND c.codigo = g.codigo
WHERE g.n_rotulos >= 2
