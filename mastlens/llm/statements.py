"""Reference queries, in DuckDB's dialect, for the reports that can be expressed in SQL. No job runs them."""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents
),
worded AS MATERIALIZED (
    SELECT is_item, id, row_number() OVER () AS row_no, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
),
widths AS (SELECT list(DISTINCT least(len(words), 10)) AS used FROM worded WHERE is_item AND len(words) > 0),
sized AS (SELECT *, unnest(if(is_item, [least(len(words), 10)], (SELECT used FROM widths))) AS width FROM worded),
windows AS (
    SELECT is_item, id, row_no, width, unnest(list_transform(
        range(1, len(words) - width + 2),
        lambda place: {'place': place, 'passage': array_to_string(words[place:place + width - 1], ' ')}
    ), recursive := true)
    FROM sized WHERE width > 0
),
hits AS (
    SELECT d.row_no, i.id::VARCHAR AS item_id, unnest(range(d.place, d.place + d.width)) AS word
    FROM windows d JOIN windows i USING (passage) WHERE i.is_item AND NOT d.is_item
)
SELECT any_value(id) AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM worded LEFT JOIN hits USING (row_no) WHERE NOT is_item GROUP BY row_no
"""

_SHINGLE_COMPONENTS_SQL_TEMPLATE = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
),
shingles AS (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word) OVER along, lead(word, 2) OVER along, lead(word, 3) OVER along) AS shingle
    FROM placed WINDOW along AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n_words - 3, 1)
),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT one, other FROM shared s JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * s.n >= {percent} * (a.n + b.n - s.n)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT r.doc_id, l.other FROM reached r JOIN links l ON l.one = r.other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""
NEAR_DUPLICATE_COMPONENTS_SQL = _SHINGLE_COMPONENTS_SQL_TEMPLATE.format(percent=85)
MINHASH_COMPONENTS_SQL = f"SELECT *, doc_id = component_id AS kept FROM ({_SHINGLE_COMPONENTS_SQL_TEMPLATE.format(percent=80)})"

BENCHMARK_SEARCH_RESULTS_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents
),
counts AS MATERIALIZED (
    SELECT is_item, id, term, count(*) AS tf
    FROM (
        SELECT is_item, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
        FROM texts
    ) GROUP BY ALL
),
lengths AS (SELECT id, sum(tf) AS n FROM counts WHERE NOT is_item GROUP BY id),
norms AS (SELECT id, 25 + (75 * n * count(*) OVER ()) // sum(n) OVER () AS m FROM lengths),
weights AS (
    SELECT term, floor(1000 * ln((2 * (SELECT count(*) FROM lengths) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM counts WHERE NOT is_item GROUP BY term
),
scores AS (
    SELECT item.id AS item_id, doc.id AS doc_id,
        sum(item.tf * w * ((1000000000 * doc.tf) // (1000 * doc.tf + 8 * m)))::BIGINT AS score
    FROM counts item JOIN counts doc USING (term) JOIN weights USING (term) JOIN norms ON norms.id = doc.id
    WHERE item.is_item AND NOT doc.is_item GROUP BY ALL HAVING score > 0
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scores QUALIFY rank <= 10
"""
