-- Every capture once.
SELECT DISTINCT * FROM report_pages
