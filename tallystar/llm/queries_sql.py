"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

EXACT_COPIES = """
SELECT doc_id, max(doc_id) OVER same_text AS keep_id, count(*) OVER same_text AS group_size,
       doc_id = max(doc_id) OVER same_text AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""

# Only valid for pages that declare no alias.
URL_VERDICTS = """
WITH rules(verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), located AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict,
       NULL::VARCHAR AS alias_rule
FROM located p
LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

TOP_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]'
    )) AS piece
    FROM documents
), starts AS (
    SELECT lang, words, unnest(range(1, len(words) + 1)) AS start
    FROM (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces)
), frequent AS (
    SELECT lang, words[start:start + more] AS words, count(*) AS f
    FROM (SELECT *, unnest(range(least(4, len(words) - start + 1))) AS more FROM starts)
    GROUP BY ALL HAVING f >= 30
), weakest AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, c.f AS a, head.f AS l, tail.f AS r,
           (2000000::HUGEINT * a // (l + r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM frequent) c
    JOIN frequent head ON head.lang = c.lang AND head.words = c.words[:k]
    JOIN frequent tail ON tail.lang = c.lang AND tail.words = c.words[k + 1:]
    QUALIFY 1 = row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k)
)
SELECT *, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank
FROM weakest w JOIN (SELECT lang, count(*) AS n FROM starts GROUP BY lang) USING (lang)
WHERE NOT EXISTS (
    FROM weakest longer
    WHERE longer.lang = w.lang AND longer.phrase != w.phrase AND 100 * longer.a >= 80 * w.a
      AND contains(' ' || longer.phrase || ' ', ' ' || w.phrase || ' ')
)
QUALIFY rank <= 2000
"""
