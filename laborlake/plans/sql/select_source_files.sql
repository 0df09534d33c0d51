-- Landed files ingestion takes, their destination and whether they are archives to expand.
WITH q AS (
    SELECT caminho, tamanho, s[-1] AS nome,
           len(s) = 4 AND s[1] = 'new' AND regexp_full_match(s[2], '[0-9]{4}') AND TRY_CAST(s[2] AS INTEGER) BETWEEN 2020 AND 2023 AND contains(s[-1], 'MOV') AS is_new,
           len(s) = 3 AND s[1] = 'old' AND regexp_full_match(s[2], '[0-9]{4}') AND TRY_CAST(s[2] AS INTEGER) BETWEEN 2010 AND 2019 AS is_old
    FROM (SELECT caminho, tamanho, string_split(caminho, '/') AS s FROM arquivos_fonte) AS p
)
SELECT caminho, nome, CASE WHEN is_new THEN 'bronze/' || nome ELSE 'raw/' || nome END AS destino,
       is_old AND suffix(lower(nome), '.7z') AS expandir, tamanho
FROM q WHERE is_new OR is_old
