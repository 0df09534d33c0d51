-- Occupation dimension: labels of the smallest (secao, subclasse) pair per occupation.
WITH codebook AS (
    SELECT aba AS dominio, codigo,
           replace(replace(replace(strip_accents(descricao), 'º', 'o'), 'ª', 'a'), '–', '-') AS rotulo
    FROM (SELECT *, row_number() OVER (PARTITION BY aba, codigo ORDER BY arquivo DESC, linha DESC) AS rn
          FROM planilha_layout) AS ranked
    WHERE rn = 1
),
occ_survivor AS (
    SELECT cbo2002ocupacao, secao, subclasse FROM (
        SELECT cbo2002ocupacao, secao, subclasse,
               row_number() OVER (PARTITION BY cbo2002ocupacao ORDER BY secao ASC NULLS FIRST, subclasse ASC NULLS FIRST) AS rn
        FROM movimentacoes) AS r
    WHERE rn = 1
),
dim_occ AS (
    SELECT s.cbo2002ocupacao AS ocupacao_id, co.rotulo AS ocupacao, cs.rotulo AS secao, cc.rotulo AS subclasse
    FROM occ_survivor AS s
    LEFT JOIN codebook AS co ON co.dominio = 'cbo2002ocupacao' AND co.codigo = CAST(s.cbo2002ocupacao AS VARCHAR)
    LEFT JOIN codebook AS cs ON cs.dominio = 'secao' AND cs.codigo = s.secao
    LEFT JOIN codebook AS cc ON cc.dominio = 'subclasse' AND cc.codigo = CAST(s.subclasse AS VARCHAR)
)
SELECT * FROM dim_occ
