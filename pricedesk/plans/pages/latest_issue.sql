SELECT capture_id, pos, href, issue, is_reissue,
    (row_number() OVER (PARTITION BY capture_id ORDER BY issue DESC, is_reissue DESC, pos))::INT AS place
FROM weekly_links
WHERE hit <= 10 AND href <> ''
