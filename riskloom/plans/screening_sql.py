"""DuckDB reference queries for the upload reports that do not parse file contents."""

ADMITTED_MEDIA_TYPES = """
SELECT adapter, media_type, count(*) AS file_count,
    coalesce(adapter IN (SELECT adapter FROM adapters) AND CASE
        WHEN adapter IN ('container_json', 'dependency_json', 'code_json')
            THEN media_type IN ('application/json', 'json')
        WHEN adapter IN ('code_csv', 'bounty_csv') THEN media_type IN ('text/csv', 'csv')
        WHEN adapter = 'multi_format' THEN media_type IN ('text/csv', 'application/json', 'json')
        WHEN adapter = 'web_xml' THEN lower(media_type) IN ('xml', 'application/xml', 'text/xml', 'application/x-xml')
        ELSE media_type = 'text/csv' END, false) AS admitted
FROM uploads GROUP BY adapter, media_type
"""
