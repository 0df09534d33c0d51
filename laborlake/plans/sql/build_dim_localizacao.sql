-- Location dimension: labels of the smallest (uf, regiao) pair per municipality.
WITH codebook AS (
    SELECT aba AS dominio, codigo,
           replace(replace(replace(strip_accents(descricao), 'º', 'o'), 'ª', 'a'), '–', '-') AS rotulo
    FROM (SELECT *, row_number() OVER (PARTITION BY aba, codigo ORDER BY arquivo DESC, linha DESC) AS rn
          FROM planilha_layout) AS ranked
    WHERE rn = 1
),
loc_survivor AS (
    SELECT municipio, uf, regiao FROM (
        SELECT municipio, uf, regiao,
               row_number() OVER (PARTITION BY municipio ORDER BY uf ASC NULLS FIRST, regiao ASC NULLS FIRST) AS rn
        FROM movimentacoes) AS r
    WHERE rn = 1
),
dim_loc AS (
    SELECT s.municipio AS localizacao_id, cm.rotulo AS municipio, cu.rotulo AS uf, cr.rotulo AS regiao
    FROM loc_survivor AS s
    LEFT JOIN codebook AS cm ON cm.dominio = 'municipio' AND cm.codigo = CAST(s.municipio AS VARCHAR)
    LEFT JOIN codebook AS cu ON cu.dominio = 'uf' AND cu.codigo = CAST(s.uf AS VARCHAR)
    LEFT JOIN codebook AS cr ON cr.dominio = 'regiao' AND cr.codigo = CAST(s.regiao AS VARCHAR)
)
SELECT * FROM dim_loc
