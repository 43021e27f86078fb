"""DuckDB reference queries for cross-checking the corpus queries that can be expressed in SQL."""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scored AS (
    SELECT query.vec_id AS query_id, found.vec_id, list_dot_product(query.vector, found.vector)::BIGINT AS score
    FROM vectors query JOIN vectors found ON query.vec_id % 50 = 0 AND query.vec_id != found.vec_id)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored QUALIFY rank <= 5"""

ARCHIVED_PAGES = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
hashed AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS hex,
        min(page_id) OVER (PARTITION BY payload) AS first_id
    FROM payloads)
SELECT page_id, payload_bytes,
    array_to_string([
        substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
            1 + ((('0x' || substr(hex, 1 + 5 * (n // 4), 5))::BIGINT >> (15 - 5 * (n % 4))) & 31), 1)
        FOR n IN range(32)], '') AS payload_digest,
    if(page_id = first_id, 'response', 'revisit') AS record_type,
    nullif(first_id, page_id) AS refers_to
FROM hashed"""
