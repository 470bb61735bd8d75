-- Each write of a feed file once, with its documents as JSON; these are null if the file is broken.
WITH tokens AS (
    SELECT DISTINCT file_id, path, modified_at, content,
        regexp_extract(path, '(?:^|/)(creature|generation|type|move)\.json$', 1) AS feed,
        regexp_extract_all(content, $$(?s)"(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*'|[^'"]+|.$$) AS pieces
    FROM landing_files
), respelled AS (
    SELECT file_id, path, modified_at, feed,
        CASE WHEN regexp_full_match(content, '[ \t\r\n]*') THEN '{}' ELSE array_to_string([
            CASE
                WHEN piece IN ('"', '''') THEN '?'
                WHEN piece[1] IN ('"', '''') THEN '"' || array_to_string([
                    CASE letter WHEN '\''' THEN '''' WHEN '"' THEN '\"' ELSE letter END
                    FOR letter IN regexp_extract_all(piece[2:-2], '(?s)\\.|"|[^"\\]+')
                ], '') || '"'
                ELSE replace(replace(replace(piece, 'None', 'null'), 'True', 'true'), 'False', 'false')
            END FOR piece IN pieces
        ], '') END AS json_text
    FROM tokens
    WHERE feed <> ''
)
SELECT file_id, path, modified_at, feed,
    CASE
        WHEN json_type(parsed) = 'OBJECT' THEN [parsed]
        WHEN json_type(parsed) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(parsed, '$[*]'))
            THEN json_extract(parsed, '$[*]')
    END AS documents
FROM (SELECT *, TRY_CAST(json_text AS JSON) AS parsed FROM respelled)
