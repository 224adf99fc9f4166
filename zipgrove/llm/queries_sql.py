"""DuckDB SQL for the corpus queries that SQL can state. The tests compare the two."""

JACCARD_CLASSES = r"""
    WITH RECURSIVE words AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
        FROM documents
    ), placed AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
            len(words) AS total
        FROM words
    ), shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING
        ) AS shingle
        FROM placed QUALIFY place <= greatest(total - 3, 1)
    ), sizes AS MATERIALIZED (
        SELECT doc_id, count(shingle) AS n_shingles
        FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
    ), links AS MATERIALIZED (
        SELECT pair.doc_id, partner FROM (
            SELECT a.doc_id, b.doc_id AS partner, count(*) AS shared
            FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
            GROUP BY ALL
        ) pair
        JOIN sizes a ON a.doc_id = pair.doc_id JOIN sizes b ON b.doc_id = partner
        WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)
    ), reach(doc_id, reached) AS (
        SELECT doc_id, doc_id FROM sizes
        UNION SELECT reach.doc_id, partner FROM reach JOIN links ON links.doc_id = reached
    )
    SELECT doc_id, n_shingles,
        (SELECT min(reached) FROM reach WHERE reach.doc_id = sizes.doc_id) AS component_id,
        (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
    FROM sizes
"""

NEAREST_VECTORS = """
    WITH vectors AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
        FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
    ), scored AS (
        SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
        FROM vectors q JOIN vectors v ON q.vec_id != v.vec_id WHERE q.vec_id % 20 = 0
    )
    SELECT query_id,
        row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
        vec_id, score
    FROM scored QUALIFY rank <= 20
"""

ARCHIVED_PAGES = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
            sha256(coalesce(html, '')) AS payload_digest,
            min(page_id) OVER (PARTITION BY html) AS first_id
        FROM pages
    )
    SELECT page_id, payload_bytes, payload_digest,
        if(payload_bytes >= 100 AND first_id < page_id, 'revisit', 'response') AS record_type,
        if(record_type = 'revisit', first_id, NULL) AS refers_to
    FROM payloads
"""
