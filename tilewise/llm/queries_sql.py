"""DuckDB equivalents of the queries that can be expressed in plain SQL, without indexing or pruning."""

TOP_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id != other.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""

WARC_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), compared AS (
    SELECT *, min(page_id) OVER (PARTITION BY payload_digest) AS first_id,
        payload_bytes >= 100 AND page_id IS DISTINCT FROM first_id AS is_revisit
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(is_revisit, 'revisit', 'response') AS record_type,
    if(is_revisit, first_id, NULL) AS refers_to
FROM compared
"""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, 1 AS copies, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words
    FROM (SELECT DISTINCT doc_id, text FROM documents)
    UNION ALL
    SELECT true, min(item_id), count(*), regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words
    FROM benchmark
    GROUP BY words
), tokens AS (
    SELECT * EXCLUDE (words), unnest(words) AS word, unnest(range(len(words))) AS start, len(words) AS length
    FROM (SELECT row_number() OVER () AS n, * FROM texts)
), windows AS (
    SELECT *, list(word) OVER (PARTITION BY n ORDER BY start ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS ahead
    FROM tokens
), sets AS (
    SELECT DISTINCT n, is_item, id, copies, array_to_string(ahead[:width], ' ') AS shingle
    FROM windows, (SELECT DISTINCT least(length, 5) AS width FROM tokens WHERE is_item)
    WHERE len(ahead) >= width AND (NOT is_item OR width = least(length, 5))
), shingles AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY n) AS size FROM sets
)
SELECT doc.id AS doc_id, item.id AS item_id, item.copies AS item_copies, item.size AS item_shingles,
    count(*) AS shared_shingles, count(*) / item.size AS containment
FROM shingles doc JOIN shingles item USING (shingle)
WHERE item.is_item AND NOT doc.is_item
GROUP BY doc.n, doc.id, item.n, item.id, item.copies, item.size
HAVING 5 * count(*) >= 4 * item.size
"""
