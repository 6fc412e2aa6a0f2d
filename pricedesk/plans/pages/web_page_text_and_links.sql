WITH linked AS (
    SELECT id, count(*) AS n_links, first(href ORDER BY pos) FILTER (href <> '' AND text <> '') AS href
    FROM document_links
    WHERE archive = 'page'
    GROUP BY id
)
SELECT page_id, text, coalesce(n_links, 0)::INT AS n_links,
    if(href LIKE '/%', concat(regexp_extract(url, '(?s)^.*?://[^/?#]*'), href), href) AS first_url
FROM pages
LEFT JOIN document_texts AS texts ON archive = 'page' AND texts.id = page_id
LEFT JOIN linked ON linked.id = page_id
