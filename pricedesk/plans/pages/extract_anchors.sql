SELECT id AS capture_id, pos, href, text FROM document_links WHERE archive = 'capture'
