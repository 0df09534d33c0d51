-- Old-layout data lines that cannot become a complete typed row, with the reason and failing field.
WITH headers AS (
    SELECT arquivo, string_split(texto, ';') AS hs FROM linhas_antigas WHERE linha = 1
),
checked AS (
    SELECT arquivo, linha, texto, f,
           CASE WHEN texto = '' THEN 0 ELSE len(f) END AS n_campos,
           list_min(list_filter(range(1, 27), lambda i: i NOT IN (17, 20) AND NOT coalesce(regexp_full_match(f[i], '-?[0-9]+'), false))) AS first_bad
    FROM (SELECT *, string_split(texto, ';') AS f FROM linhas_antigas WHERE linha <> 1) AS d
),
flagged AS (
    SELECT *, CASE WHEN texto = '' THEN 'vazia' WHEN n_campos <> 26 THEN 'campos' WHEN first_bad IS NOT NULL THEN 'valor' END AS motivo FROM checked
)
SELECT c.arquivo, c.linha, c.texto, CAST(c.n_campos AS INTEGER) AS n_campos, c.motivo,
       CASE WHEN c.motivo = 'valor' THEN h.hs[c.first_bad] END AS campo
FROM flagged AS c LEFT JOIN headers AS h ON h.arquivo = c.arquivo
WHERE c.motivo IS NOT NULL
