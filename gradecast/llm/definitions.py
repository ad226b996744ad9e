"""DuckDB reference queries for some of the corpus jobs, over views named after the source tables.

The queries favour clarity over speed. The tests compare each job's output with its reference query.
"""

import string

_LOWERCASE_TEXT_SQL = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"

BENCHMARK_OVERLAP = rf"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
items AS (
    SELECT item_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
           least(len(words), 10) AS n
    FROM benchmark),
item_windows AS (
    SELECT item_id, unnest([words[i : i + n - 1] FOR i IN range(1, len(words) - n + 2)]) AS phrase
    FROM items WHERE n > 0),
doc_windows AS (
    SELECT doc_id, n, unnest(range(1, len(words) - n + 2)) AS start,
           unnest([words[i : i + n - 1] FOR i IN range(1, len(words) - n + 2)]) AS phrase
    FROM docs, (SELECT DISTINCT n FROM items WHERE n > 0)),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + n)) AS place
    FROM doc_windows JOIN item_windows USING (phrase)),
per_doc AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, per_doc.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN per_doc USING (doc_id)
"""

NEAR_DUPLICATES = rf"""
WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i : i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]
    ) AS shingle
    FROM docs WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 75 * (x.n + y.n - common)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM docs
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(other) AS component_id,
       doc_id = min(other) AS kept
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""

# Only valid for URLs without spaces or control characters, which the job would escape.
ARCHIVED_PAGES = """
WITH captures AS (
    SELECT page_id, coalesce(html, '') AS payload, coalesce(nullif(url, ''), 'about:blank') AS uri,
           CASE WHEN strlen(html) >= 1000
                THEN nullif(max(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
    FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to, uri AS target_uri,
       'GET /' || regexp_extract(uri, '//[^/?#]*/?([^#]*)', 1) || ' HTTP/1.1' AS request_line
FROM captures
"""

REPEATED_LINES = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)),
trimmed AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
    FROM lines),
triples AS (
    SELECT doc_id, number AS first_line, lead(number, 2) OVER own AS last_line,
           [content, lead(content) OVER own, lead(content, 2) OVER own] AS triple
    FROM trimmed WHERE content != '' WINDOW own AS (PARTITION BY doc_id ORDER BY number)),
later AS (
    SELECT * FROM triples WHERE last_line IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY triple ORDER BY doc_id, first_line) > 1),
removed AS (
    SELECT DISTINCT doc_id, unnest(range(first_line, last_line + 1)) AS number, true AS gone
    FROM later)
SELECT doc_id, count(number) AS n_lines, count(gone) AS n_lines_removed,
       coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL),
                if(count(number) > 0, '', NULL)) AS text
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (doc_id, number)
GROUP BY doc_id
"""

COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT coalesce(lang, 'und') AS lang,
                 unnest(regexp_split_to_array({_LOWERCASE_TEXT_SQL}, '[.,;:!?\x0A-\x0D]')) AS piece
          FROM documents)),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang),
counts AS (
    SELECT lang, words, count(*) AS f
    FROM (SELECT lang, unnest([words[i : i + k - 1] FOR i IN range(1, len(words) - k + 2)]) AS words
          FROM pieces, range(1, 5) AS sizes(k))
    GROUP BY ALL),
candidates AS (SELECT lang, words, f AS a FROM counts WHERE f >= 30 AND len(words) > 1),
weakest AS (
    SELECT c.lang, c.words, a, head.f AS l, tail.f AS r,
           (2000000::HUGEINT * a // (head.f + tail.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM candidates) c
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[1 : k]
    JOIN counts tail ON tail.lang = c.lang AND tail.words = c.words[k + 1 :]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1),
inner_parts AS (
    SELECT lang, a AS longer,
           unnest([words[i : i + k - 1] FOR i IN range(1, len(words) - k + 2)]) AS part
    FROM candidates, range(2, 4) AS sizes(k) WHERE k < len(words)),
standing AS (
    SELECT *, array_to_string(words, ' ') AS phrase FROM weakest
    ANTI JOIN inner_parts
      ON inner_parts.lang = weakest.lang AND part = words AND 100 * longer >= 80 * a)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM standing JOIN totals USING (lang) QUALIFY rank <= 2000
"""
