WITH RECURSIVE links AS MATERIALIZED (
    SELECT missed_code AS a, given_code AS b FROM code_confusions WHERE 10 * cases >= missed_cases
    UNION SELECT given_code, missed_code FROM code_confusions WHERE 10 * cases >= missed_cases
), reachable AS (
    SELECT a, b FROM links
    UNION SELECT r.a, l.b FROM reachable r JOIN links l ON r.b = l.a
)
SELECT a AS icd10_code, min(b) AS family, count(*) AS family_size,
    (SELECT count(*) FROM links l WHERE l.a = r.a) AS links
FROM reachable r
GROUP BY a
