SELECT run_id, feed_id, run_date, ordinal, category, url, if(looped, NULL, coalesce(final_url, url)) AS current_url,
    CASE WHEN looped THEN 'looped' WHEN final_url = url THEN 'unchanged'
        WHEN NOT looped THEN 'moved' ELSE 'unchecked' END
        AS state
FROM source_manifest
LEFT JOIN resolve_redirects USING (url)
WHERE url IS NOT NULL
