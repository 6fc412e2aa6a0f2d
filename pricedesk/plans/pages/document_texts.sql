-- The text nodes of each capture or web page, one per line.
WITH nodes AS (
    SELECT archive, id, place, regexp_replace(text, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g') AS node
    FROM markup_pieces
)
SELECT archive, id, coalesce(string_agg(nullif(node, ''), chr(10) ORDER BY place), '') AS text
FROM nodes
GROUP BY archive, id
