-- DuckDB counts edits in bytes, so each pair is first respelled with one byte per character.
WITH unmatched AS (
    SELECT description, line_count FROM unmatched_descriptions
    WHERE reason = 'NO_CLASS' AND description IS NOT NULL
), listed AS (
    SELECT sku,
           nullif(upper(regexp_replace(trim(description, $WS), '[' || $WS || ']+', ' ', 'g')), '')
               AS target
    FROM catalog_refresh_merge
), plausible AS (
    SELECT description, sku, target,
           list_distinct(string_split(description || target, '')) AS alphabet
    FROM unmatched JOIN listed ON length(target) BETWEEN length(description) - 2
        AND length(description) + 2
    WHERE levenshtein(description, target) <= 8
), distances AS (
    SELECT description, sku, levenshtein(
        array_to_string([chr(list_position(alphabet, c)) FOR c IN string_split(description, '')], ''),
        array_to_string([chr(list_position(alphabet, c)) FOR c IN string_split(target, '')], '')
    ) AS edits
    FROM plausible
), nearest AS (
    SELECT * FROM distances WHERE edits <= 2
    QUALIFY edits = min(edits) OVER (PARTITION BY description)
)
SELECT description, line_count, min(sku) AS suggested_sku, min(edits)::INT AS edit_count,
       count(sku) AS tied_skus
FROM unmatched LEFT JOIN nearest USING (description)
GROUP BY ALL
