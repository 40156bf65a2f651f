"""Brute-force DuckDB SQL equivalents for a subset of :mod:`barflow.llm.queries`."""

from string import ascii_lowercase, ascii_uppercase

NEAR_DUPLICATES = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i : i + 4], ' ')
        FOR i IN range(1, greatest(len(words) - 4, least(len(words), 1)) + 1)
    ]) AS shingles
    FROM split
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id, b.doc_id AS other FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT r.doc_id, l.other FROM reached r JOIN links l ON r.other = l.doc_id
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY ALL) USING (doc_id)
"""

ARCHIVE_ROUND_TRIP = f"""
WITH hashed AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS hex,
        max(page_id) OVER (PARTITION BY payload) AS response_id
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([
        '{ascii_uppercase}234567'[
            1 + (CAST('0x' || substr(hex, 1 + i // 4 * 5, 5) AS INT) >> (15 - i % 4 * 5) & 31)
        ]
        FOR i IN range(32)
    ], '') AS payload_digest,
    CASE WHEN page_id = response_id THEN 'response' ELSE 'revisit' END AS record_type,
    nullif(response_id, page_id) AS refers_to
FROM hashed
"""

COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM (
        SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
            translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '[.,;:!?\x0A-\x0D]'
        )) AS piece
        FROM documents
    )
), frequent AS (
    SELECT lang, phrase, count(*) AS f FROM (
        SELECT lang, unnest([
            array_to_string(words[i : i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)
        ]) AS phrase
        FROM pieces, range(1, 6) sizes(size)
    ) GROUP BY ALL HAVING f >= 100
), candidates AS (
    SELECT lang, phrase, f AS a, string_split(phrase, ' ') AS words
    FROM frequent WHERE len(words) > 1
), cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k FROM candidates c WHERE NOT EXISTS (
        FROM candidates o WHERE o.lang = c.lang AND o.a >= c.a AND o.phrase <> c.phrase
            AND contains(' ' || o.phrase || ' ', ' ' || c.phrase || ' ')
    )
), scored AS (
    SELECT c.lang, c.phrase, a, x.f AS l, y.f AS r, CAST(total AS BIGINT) AS n,
        CAST(1000 * total * a // (CAST(l AS HUGEINT) * r) AS BIGINT) AS score
    FROM cuts c JOIN (SELECT lang, sum(len(words)) AS total FROM pieces GROUP BY lang) USING (lang)
    JOIN frequent x ON x.lang = c.lang AND x.phrase = array_to_string(words[:k], ' ')
    JOIN frequent y ON y.lang = c.lang AND y.phrase = array_to_string(words[k + 1 :], ' ')
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored QUALIFY rank <= 2000
"""

QUALITY_VERDICTS = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [l FOR l IN string_split(body, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
        unnest([words[i : i + 2] FOR i IN range(1, len(words) - 1)]) AS three
    FROM split
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1), range(3) steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    len(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND n_symbols <= 0.25 * n_words AND n_dup_lines - 1 <= 0.3 * len(lines)
        AND word_chars BETWEEN 2 * n_words AND 12 * n_words
        AND len([w FOR w IN words IF w = upper(w) AND w <> lower(w)]) <= 0.6 * n_words
        AND len([w FOR w IN words IF regexp_matches(w, '\pL')]) >= 0.7 * n_words
        AND len([l FOR l IN lines IF regexp_matches(l, '^\s*([-*]\s|[•‣◦▪])')]) <= 0.9 * len(lines)
        AND len([l FOR l IN lines IF regexp_matches(l, '(\.\.\.|…)\s*$')]) - 1 <= 0.3 * len(lines)
        AND len(regexp_extract_all(body, '[\x00-\x08\x0E-\x1F\x7F]')) <= 0.01 * word_chars
        AND len(regexp_extract_all(body, '\x{FFFD}')) <= 0.01 * word_chars AS kept
FROM split LEFT JOIN repeats USING (doc_id)
"""
