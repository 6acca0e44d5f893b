"""DuckDB queries for the text jobs that can be expressed in SQL. They read from a view named `documents`."""

SOURCE_DIVERGENCE = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
occurrences AS (
    SELECT row_no, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
),
vocabulary AS (
    SELECT lang, term, count(*)::HUGEINT AS n FROM occurrences GROUP BY ALL HAVING count(DISTINCT row_no) >= 3
),
lang_shares AS (
    SELECT lang, term, 1 + 1000000000 * (n + 1) // sum(n + 1) OVER (PARTITION BY lang) AS q FROM vocabulary
),
groups AS (SELECT DISTINCT lang, source FROM docs),
counts AS (
    SELECT lang, source, term, coalesce(own.n, 0)::HUGEINT AS n
    FROM groups JOIN vocabulary USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM occurrences GROUP BY ALL) own USING (lang, source, term)
),
shares AS (SELECT *, 1 + 1000000000 * (n + 1) // sum(n + 1) OVER (PARTITION BY lang, source) AS p FROM counts),
sums AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL
),
items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM groups JOIN (SELECT lang, source AS item FROM groups) USING (lang) LEFT JOIN sums USING (lang, source, item)
    WHERE source <> item
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q
    FROM shares JOIN lang_shares USING (lang, term) WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY items.value DESC, item))::INT AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 200
"""
