"""Reference SQL (DuckDB dialect) for the retrieval jobs with a fixed answer, over the
input tables registered as views under their own names. The nearest-neighbour
statements are brute force: every pair is measured."""

from swellkit.plans.batch_sql import SURF_SCORE

VECTOR_TABLE = """
SELECT e.vec_id, d.source, d.text, e.embedding FROM embeddings e JOIN documents d ON e.vec_id = d.doc_id
"""

_KNN = """
clean AS (
    SELECT vec_id, CAST(embedding AS DOUBLE[]) AS v FROM embeddings
    WHERE embedding IS NOT NULL AND list_count(embedding) = len(embedding)
),
pairs AS (
    SELECT q.vec_id AS query_id, c.vec_id AS neighbour_id,
           sqrt(list_sum(list_transform(list_zip(q.v, c.v), lambda z: (z[1] - z[2]) * (z[1] - z[2])))) AS distance
    FROM clean q JOIN clean c ON q.vec_id <> c.vec_id AND len(q.v) = len(c.v)
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbour_id) AS INTEGER) AS neighbour_rank
    FROM pairs
),
neighbours AS (SELECT query_id, neighbour_rank, neighbour_id, distance FROM ranked WHERE neighbour_rank <= 3)
"""

KNN_JOIN = f"WITH {_KNN} SELECT * FROM neighbours"

ASSEMBLE_CONTEXT = f"""
WITH {_KNN}
SELECT n.query_id, string_agg(d.text, chr(10) || chr(10) ORDER BY n.neighbour_rank) AS context
FROM neighbours n JOIN documents d ON d.doc_id = n.neighbour_id
GROUP BY n.query_id
"""

TABLE_TO_DOCUMENTS = f"""
WITH s AS ({SURF_SCORE})
SELECT 'surf_scores' AS source,
       'Surf Potential Rankings:' || chr(10)
       || string_agg(location_name || ': score ' || CAST(surf_potential_score AS VARCHAR) || ' rank ' || rank || chr(10), ''
                     ORDER BY rank, location_key) AS content
FROM s
"""

LOAD_CORPUS = f"""
SELECT source, content FROM kb_documents
WHERE regexp_matches(source, '^knowledge_base/(guides|research|station_notes)/[^/]+\\.txt$')
UNION ALL
SELECT source, content FROM ({TABLE_TO_DOCUMENTS})
"""
