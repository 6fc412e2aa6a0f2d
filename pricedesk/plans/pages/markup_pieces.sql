-- Captures and web pages cut into tags and stretches of text, the text with its common references decoded.
WITH documents AS (
    SELECT 'capture' AS archive, capture_id AS id, html FROM captures
    UNION ALL
    SELECT 'page', page_id, html FROM pages
), cut AS (
    SELECT archive, id, regexp_extract_all(html, markup) AS tags, string_split_regex(html, markup) AS texts
    FROM (
        SELECT *, '(?is)<!--.*?(?:-->|$)|<script\b.*?(?:</script\s*>|$)|<style\b.*?(?:</style\s*>|$)'
            || '|</?[a-z](?:=\s*"[^"]*"|=\s*''[^'']*''|[^>])*>?|<[!?][^>]*>?' AS markup
        FROM documents
    )
), pieces AS (
    SELECT archive, id, unnest(range(len(texts))) AS place, unnest([''] || tags) AS tag, unnest(texts) AS raw FROM cut
), valued AS (
    SELECT *, list_filter(
        regexp_extract_all(tag, '[^\s=<>/]+(?:\s*=\s*(?:"[^"]*"|''[^'']*''|[^\s>]*))?'),
        lambda attribute: regexp_matches(attribute, '(?i)^href\s*(=|$)')
    )[1] AS href_attribute
    FROM pieces
), decoded AS (
    SELECT archive, id, place, tag, list_transform(
        [raw, regexp_replace(href_attribute, '(?is)^href\s*=?\s*(?:"(.*)"|''(.*)''|(.*))$', '\1\2\3')],
        lambda source: CASE WHEN NOT contains(source, '&') THEN source ELSE array_to_string(list_transform(
            regexp_extract_all(source, '&#?\w+;|&amp|&|[^&]+'),
            lambda part: CASE
                WHEN regexp_full_match(part, '&#[0-9]+;') THEN chr(part[3:-2]::INT)
                WHEN regexp_full_match(part, '&#x[0-9a-fA-F]+;') THEN chr(('0' || part[3:-2])::INT)
                ELSE coalesce(MAP {
                    '&amp;': '&', '&amp': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"', '&nbsp;': chr(160),
                    '&cent;': '¢', '&copy;': '©', '&middot;': '·', '&ndash;': '–'
                }[part], part)
            END
        ), '') END
    ) AS plain
    FROM valued
)
SELECT archive, id, place, tag, plain[1] AS text, plain[2] AS href FROM decoded
