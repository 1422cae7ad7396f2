"""Brute-force DuckDB reference queries that compute the exact expected results for corpus job tests."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

BENCHMARK_CONTAMINATION = rf"""
WITH words AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents
), items AS (
    SELECT item_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM benchmark
), windows AS (
    SELECT item_id, least(len(words), 10) AS width, array_to_string(words[start:start + 9], ' ') AS phrase
    FROM items, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS starts(start)
    WHERE len(words) > 0
), widths AS (
    SELECT DISTINCT width FROM windows
), phrases AS (
    SELECT doc_id, width, unnest(starts) AS start,
           unnest([array_to_string(words[start:start + width - 1], ' ') FOR start IN starts]) AS phrase
    FROM (SELECT *, generate_series(1, len(words) - width + 1) AS starts FROM words, widths)
), hits AS (
    SELECT doc_id, count(DISTINCT position) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM phrases JOIN windows USING (width, phrase), unnest(range(start, start + width)) AS positions(position)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM words LEFT JOIN hits USING (doc_id)
"""

NEAR_DUPLICATE_DOCUMENTS = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[start:start + 4], ' ') FOR start IN generate_series(1, greatest(len(words) - 4, 1))]
    ) AS shingle
    FROM words WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), overlapping AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS shared
    FROM shingles AS one JOIN shingles AS other USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM overlapping JOIN sizes AS one ON one.doc_id = a JOIN sizes AS other ON other.doc_id = b
    WHERE 100 * shared >= 75 * (one.n_shingles + other.n_shingles - shared)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM words UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

TOP_COLLOCATIONS = rf"""
WITH clauses AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array({_LOWERCASE_TEXT}, '[.,;:!?\x0A-\x0D]')) AS clause
    FROM documents
), split AS (
    SELECT lang, regexp_extract_all(clause, '[^\x20\x09]+') AS words FROM clauses
), occurrences AS (
    SELECT lang,
           unnest([words[start:start + width - 1] FOR start IN generate_series(1, len(words) - width + 1)]) AS words
    FROM split, generate_series(1, 5) AS widths(width)
), counts AS (
    SELECT lang, words, count(*) AS f FROM occurrences GROUP BY ALL HAVING count(*) >= 100
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM split GROUP BY lang
), inner_parts AS (
    SELECT lang, words[start:stop] AS words, max(f) AS longer_f
    FROM counts, generate_series(1, 5) AS starts(start), generate_series(1, 5) AS stops(stop)
    WHERE start < stop AND stop <= len(words) AND stop - start + 1 < len(words) GROUP BY ALL
), weakest AS (
    SELECT whole.lang, array_to_string(whole.words, ' ') AS phrase, whole.f AS a, head.f AS l, tail.f AS r, n,
           (1000::HUGEINT * a * n // (l::HUGEINT * r))::BIGINT AS score
    FROM counts AS whole JOIN totals USING (lang) LEFT JOIN inner_parts USING (lang, words)
    JOIN generate_series(1, 4) AS cuts(k) ON k < len(whole.words)
    JOIN counts AS head ON head.lang = whole.lang AND head.words = whole.words[:k]
    JOIN counts AS tail ON tail.lang = whole.lang AND tail.words = whole.words[k + 1:]
    WHERE coalesce(longer_f, 0) < whole.f
    QUALIFY row_number() OVER (PARTITION BY whole.lang, phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM weakest QUALIFY rank <= 2000
"""
