"""DuckDB reference queries for validating the output of the exact corpus jobs."""

URL_VERDICTS = r"""
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'),
        ('www.example.com', '/en/', 'allow'), ('net', '/es/', 'block'), ('net', '/fr/', 'block')
),
parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN rules
    ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

DOCUMENTS_WITHOUT_BOILERPLATE = r"""
WITH lines AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS bare
    FROM (
        SELECT doc_id, source, pages, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
        FROM (
            SELECT *, string_split(text, chr(10)) AS lines,
                count(*) OVER (PARTITION BY source) AS pages
            FROM documents
        )
    )
),
judged AS (
    SELECT *, bare <> '' AND holders >= 3 AND holders / pages > 0.02 AS is_boilerplate
    FROM (SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, bare) AS holders FROM lines)
),
stripped AS (
    SELECT doc_id, count(*) FILTER (is_boilerplate)::INT AS lines_removed,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_boilerplate), '') AS rest
    FROM judged GROUP BY doc_id
)
SELECT doc_id, rest AS text, lang, source, length(rest) AS n_chars,
    coalesce(lines_removed, 0) AS lines_removed
FROM documents LEFT JOIN stripped USING (doc_id)
"""

EXACT_DUPLICATE_GROUPS = r"""
WITH compared AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
    first_value(doc_id) OVER (PARTITION BY content ORDER BY code_points DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size, doc_id = keep_id AS kept,
    sha256(content) AS text_sha256
FROM compared
"""
