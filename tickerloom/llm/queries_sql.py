"""Naive DuckDB reference queries for the corpus jobs, covering the columns expressible in SQL."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_WHITESPACE_TOKENS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+')"
_ALPHANUMERIC_TOKENS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

SIMILAR_DOCUMENTS = f"""
WITH texts AS (SELECT doc_id, {_ALPHANUMERIC_TOKENS} AS words FROM documents),
postings AS (
    SELECT doc_id, size, term, count(*) AS tf
    FROM (SELECT doc_id, len(words) AS size, unnest(words) AS term FROM texts) GROUP BY ALL
), weights AS (
    SELECT term, ln(1 + ((SELECT count(*) FROM texts) - count(*) + 0.5) / (count(*) + 0.5)) AS idf
    FROM postings GROUP BY term
), scores AS (
    SELECT q.doc_id AS query_id, d.doc_id, sum(round(2 ** 32 * idf * d.tf * 2.2 / (
        d.tf + 1.2 * (0.25 + 0.75 * d.size / (SELECT avg(len(words)) FROM texts))
    ))) / 2 ** 32 AS score
    FROM postings q JOIN postings d USING (term) JOIN weights USING (term)
    WHERE q.doc_id % 100 = 0 GROUP BY q.doc_id, d.doc_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id)::INT AS rank,
    doc_id, score
FROM scores QUALIFY rank <= 10
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_WHITESPACE_TOKENS} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(2, len(words) - 1)), lambda i: array_to_string(words[i:i + 2], ' ')
    )) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT one, other FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ) JOIN sizes x ON x.doc_id = one JOIN sizes y ON y.doc_id = other
    WHERE 100 * shared >= 85 * (x.n + y.n - shared)
), reached AS (
    SELECT doc_id, doc_id AS one FROM texts
    UNION SELECT doc_id, other FROM reached JOIN links USING (one)
)
SELECT doc_id, n AS n_shingles, min(one) AS component_id, min(one) = doc_id AS kept,
    count(*) AS component_size
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

EXACT_LICENSE_NOTICES = f"""
WITH texts AS (SELECT doc_id, {_ALPHANUMERIC_TOKENS} AS words FROM documents),
phrases(phrase, label) AS (VALUES
    ('under the mit license', 'mit'), ('apache license version 2', 'apache-2'),
    ('cc by nc', 'cc-by-nc')
), runs AS (
    SELECT doc_id, unnest(range(len(words))) AS place, unnest(list_transform(
        range(len(words)), lambda i: array_to_string(words[i + 1:i + 4], ' ') || ' '
    )) AS run
    FROM texts
), places AS (SELECT doc_id, place, label FROM runs JOIN phrases ON starts_with(run, phrase || ' '))
SELECT doc_id, n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN places USING (doc_id)
GROUP BY doc_id, n_words
"""

EXACT_BENCHMARK_OVERLAP = f"""
WITH texts AS (SELECT doc_id, {_ALPHANUMERIC_TOKENS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_ALPHANUMERIC_TOKENS} AS words FROM benchmark),
windows AS (
    SELECT item, least(10, len(words)) AS width, unnest(list_transform(
        range(1, greatest(2, len(words) - 8)), lambda i: array_to_string(words[i:i + 9], ' ')
    )) AS run
    FROM items WHERE len(words) > 0
), runs AS (
    SELECT doc_id, width, unnest(range(len(words))) AS place, unnest(list_transform(
        range(len(words)), lambda i: array_to_string(words[i + 1:i + width], ' ')
    )) AS run
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM windows)) AS width FROM texts)
), hits AS (
    SELECT doc_id, item, unnest(range(place, place + width)) AS word
    FROM runs JOIN windows USING (width, run)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""
