-- Coded values with no label in the codebook, per domain, with their row counts.
WITH codebook AS (
    SELECT aba AS dominio, codigo,
           replace(replace(replace(strip_accents(descricao), 'º', 'o'), 'ª', 'a'), '–', '-') AS rotulo
    FROM (SELECT *, row_number() OVER (PARTITION BY aba, codigo ORDER BY arquivo DESC, linha DESC) AS rn
          FROM planilha_layout) AS ranked
    WHERE rn = 1
),
vals AS (
    SELECT 'municipio' AS dominio, CAST(municipio AS VARCHAR) AS valor FROM movimentacoes
    UNION ALL SELECT 'uf' AS dominio, CAST(uf AS VARCHAR) AS valor FROM movimentacoes
    UNION ALL SELECT 'regiao' AS dominio, CAST(regiao AS VARCHAR) AS valor FROM movimentacoes
    UNION ALL SELECT 'cbo2002ocupacao' AS dominio, CAST(cbo2002ocupacao AS VARCHAR) AS valor FROM movimentacoes
    UNION ALL SELECT 'secao' AS dominio, CAST(secao AS VARCHAR) AS valor FROM movimentacoes
    UNION ALL SELECT 'subclasse' AS dominio, CAST(subclasse AS VARCHAR) AS valor FROM movimentacoes
    UNION ALL SELECT 'categoria' AS dominio, CAST(categoria AS VARCHAR) AS valor FROM movimentacoes
    UNION ALL SELECT 'graudeinstrucao' AS dominio, CAST(graudeinstrucao AS VARCHAR) AS valor FROM movimentacoes
    UNION ALL SELECT 'racacor' AS dominio, CAST(racacor AS VARCHAR) AS valor FROM movimentacoes
    UNION ALL SELECT 'sexo' AS dominio, CAST(sexo AS VARCHAR) AS valor FROM movimentacoes
    UNION ALL SELECT 'tipoempregador' AS dominio, CAST(tipoempregador AS VARCHAR) AS valor FROM movimentacoes
    UNION ALL SELECT 'tipoestabelecimento' AS dominio, CAST(tipoestabelecimento AS VARCHAR) AS valor FROM movimentacoes
    UNION ALL SELECT 'tipomovimentacao' AS dominio, CAST(tipomovimentacao AS VARCHAR) AS valor FROM movimentacoes
    UNION ALL SELECT 'tipodedeficiencia' AS dominio, CAST(tipodedeficiencia AS VARCHAR) AS valor FROM movimentacoes
    UNION ALL SELECT 'indtrabintermitente' AS dominio, CAST(indtrabintermitente AS VARCHAR) AS valor FROM movimentacoes
    UNION ALL SELECT 'indtrabparcial' AS dominio, CAST(indtrabparcial AS VARCHAR) AS valor FROM movimentacoes
    UNION ALL SELECT 'indicadoraprendiz' AS dominio, CAST(indicadoraprendiz AS VARCHAR) AS valor FROM movimentacoes
    UNION ALL SELECT 'origemdainformacao' AS dominio, CAST(origemdainformacao AS VARCHAR) AS valor FROM movimentacoes
    UNION ALL SELECT 'indicadordeforadoprazo' AS dominio, CAST(indicadordeforadoprazo AS VARCHAR) AS valor FROM movimentacoes
    UNION ALL SELECT 'unidadesalariocodigo' AS dominio, CAST(unidadesalariocodigo AS VARCHAR) AS valor FROM movimentacoes
)
SELECT v.dominio, v.valor, CAST(count(*) AS BIGINT) AS linhas, bool_or(c.codigo IS NOT NULL) AS rotulo_nulo
FROM vals AS v LEFT JOIN codebook AS c ON c.dominio = v.dominio AND c.codigo = v.valor
WHERE v.valor IS NOT NULL AND (c.codigo IS NULL OR c.rotulo IS NULL)
GROUP BY v.dominio, v.valor
