"""Independent reference implementations of two queries in DuckDB SQL. Only suitable for small tables."""

EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.93 END
), reached AS (
    SELECT vec_id, vec_id AS origin FROM embeddings
    UNION
    SELECT links.other, reached.origin FROM reached JOIN links USING (vec_id) WHERE reached.origin < links.other
)
SELECT vec_id,
       (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(origin) AS component_id,
       vec_id = min(origin) AS kept
FROM reached
GROUP BY vec_id
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id,
           strlen(coalesce(html, '')) AS payload_bytes,
           unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response_id
    FROM pages
)
SELECT page_id,
       payload_bytes,
       array_to_string(
           ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(bits, start, 5))::INT + 1]
            FOR start IN range(1, 160, 5)],
           ''
       ) AS payload_digest,
       if(page_id = response_id, 'response', 'revisit') AS record_type,
       nullif(response_id, page_id) AS refers_to
FROM payloads
"""
