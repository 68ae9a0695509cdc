"""DuckDB equivalents of the ``queries`` results that SQL can express, over views named after the corpus tables."""


def _shingles(table: str, key: str) -> str:
    return rf"""
    SELECT DISTINCT {key}, unnest([array_to_string(terms[i:i + 4], ' ') FOR i IN range(1, len(terms) - 3)]) AS shingle
    FROM (SELECT {key}, regexp_extract_all(lower(text), '[\pL\pN\pM]+') AS terms FROM {table})"""


# Only valid for benchmark items with at least five words.
SHINGLE_CONTAINMENT = f"""
WITH wanted AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS item_shingles FROM ({_shingles("benchmark", "item_id")})
)
SELECT doc_id, item_id, count(*) AS shared_shingles, item_shingles, count(*) / item_shingles AS containment
FROM ({_shingles("documents", "doc_id")}) JOIN wanted USING (shingle)
GROUP BY doc_id, item_id, item_shingles
HAVING containment >= 0.8
"""
