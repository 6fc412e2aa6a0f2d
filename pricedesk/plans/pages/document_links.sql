-- The links of each capture or web page. A link runs from its tag to the next opening or closing link tag.
WITH stretches AS (
    SELECT *, count(*) FILTER (regexp_matches(tag, '(?i)^</?a[\s/>]'))
        OVER (PARTITION BY archive, id ORDER BY place) AS stretch
    FROM markup_pieces
), joined AS (
    SELECT archive, id, stretch, first(tag ORDER BY place) AS tag, first(href ORDER BY place) AS href,
        string_agg(text, '' ORDER BY place) AS text
    FROM stretches
    GROUP BY archive, id, stretch
)
SELECT archive, id, (row_number() OVER (PARTITION BY archive, id ORDER BY stretch) - 1)::INT AS pos, href,
    trim(regexp_replace(text, '[\s\x0b\x85\p{Z}]+', ' ', 'g')) AS text
FROM joined
WHERE regexp_matches(tag, '(?i)^<a[\s/>]') AND tag LIKE '%>'
