SELECT capture_id, text
FROM captures
LEFT JOIN document_texts ON archive = 'capture' AND id = capture_id
