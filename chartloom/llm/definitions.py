"""DuckDB reference queries that the tests use to validate the output of some jobs. Not designed to scale."""

URL_VERDICTS_SQL = """
WITH rules(verdict, suffix, prefix) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
        ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), parsed AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, suffix || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || suffix) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(suffix || prefix) DESC) = 1
"""

STRONG_SECRET_COUNTS_SQL = """
WITH matches AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(
            body, '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 2) AS assigned,
        regexp_extract_all(body, 'AKIA[A-Z0-9]+') AS identifiers,
        regexp_extract_all(body, '[0-9a-f]+') AS digits
    FROM documents
)
SELECT doc_id,
    len([found FOR found IN assigned IF length(found) >= 6]) AS n_assign,
    len([found FOR found IN identifiers IF length(found) >= 20]) AS n_access,
    len([found FOR found IN digits IF length(found) >= 24]) AS n_hex
FROM matches
"""
