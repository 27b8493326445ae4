"""DuckDB reference SQL for the queries in `search`, using brute-force search."""

from cellarsync.queries.common_sql import (
    EDITS_CTE,
    HISTORY_CTES,
    FILTER_PREDICATE,
    distance,
    encoded_texts_cte,
    usable,
)

_VECTOR_SEARCH_CTES = f"""
    probes AS MATERIALIZED (
        SELECT *, query_vector AS vector FROM search_probes WHERE {usable("query_vector")}
    ),
    entries AS MATERIALIZED (SELECT * FROM index_entries WHERE {usable("vector")})
"""

TEXT_SEARCH_CTES = f"""
    {HISTORY_CTES},
    {encoded_texts_cte('''
        SELECT description FROM current_wines
        UNION SELECT description FROM marked_wines
        UNION SELECT query_text FROM search_probes
    ''')},
    searchable AS MATERIALIZED (SELECT * FROM encoded WHERE {usable("vector")}),
    probes AS (SELECT * FROM search_probes JOIN searchable ON text = query_text),
    entries AS (SELECT * FROM current_wines JOIN searchable ON text = description)
"""


def top_ten_sql(
    tie_break: str, condition: str = "true", entries: str = "entries"
) -> str:
    return f"""(
        SELECT *,
            row_number() OVER (PARTITION BY probe_id ORDER BY distance, {tie_break})::INT
                AS hit_rank
        FROM (
            SELECT probe_id, e.* EXCLUDE (vector), {distance("p.vector", "e.vector")} AS distance
            FROM probes p JOIN {entries} e ON {condition}
        )
        QUALIFY hit_rank <= 10
    )"""


NEAREST_ENTRY = f"""
    WITH {_VECTOR_SEARCH_CTES} SELECT * EXCLUDE (hit_rank) FROM {top_ten_sql("entry_id")} WHERE hit_rank = 1
"""

VECTOR_TOPK = f"""
    WITH {_VECTOR_SEARCH_CTES}
    SELECT probe_id, hit_rank, entry_id, wine_id, distance FROM {top_ten_sql("entry_id")}
"""

VECTOR_TOPK_FILTERED = f"""
    WITH {_VECTOR_SEARCH_CTES}
    SELECT probe_id, hit_rank, entry_id, wine_id, distance
    FROM {top_ten_sql("entry_id", FILTER_PREDICATE)}
"""

TEXT_SEARCH = f"""
    WITH {TEXT_SEARCH_CTES}
    SELECT probe_id, hit_rank, wine_id, description, distance FROM {top_ten_sql("wine_id")}
"""

SINGLE_TABLE_SEARCH = f"""
    WITH {TEXT_SEARCH_CTES}
    SELECT probe_id, hit_rank, wine_id, country, variety, points, price, distance
    FROM {top_ten_sql("wine_id", FILTER_PREDICATE)}
"""

SINGLE_TABLE_EDIT = f"""
    WITH {HISTORY_CTES}, {EDITS_CTE},
    edited AS (
        SELECT * REPLACE (coalesce(new_description, description) AS description)
        FROM current_wines LEFT JOIN edits USING (wine_id)
    ),
    {encoded_texts_cte("SELECT description FROM edited UNION SELECT query_text FROM search_probes")},
    searchable AS MATERIALIZED (SELECT * FROM encoded WHERE {usable("vector")}),
    probes AS (SELECT * FROM search_probes JOIN searchable ON text = query_text),
    entries AS (SELECT * FROM edited JOIN searchable ON text = description)
    SELECT probe_id, hit_rank, wine_id, country, variety, points, price, distance
    FROM {top_ten_sql("wine_id", FILTER_PREDICATE)}
"""

STALE_SEARCH_HITS = f"""
    WITH {HISTORY_CTES}, {_VECTOR_SEARCH_CTES}
    SELECT probe_id, hit_rank, entry_id, wine_id, distance,
        CASE WHEN c.ts IS NULL THEN 'orphan'
             WHEN c.description = h.description THEN 'fresh'
             ELSE 'stale' END AS freshness
    FROM {top_ten_sql("entry_id")} h LEFT JOIN current_wines c USING (wine_id)
"""

SINGLE_TABLE_MIGRATION = f"""
    WITH {HISTORY_CTES}, {encoded_texts_cte("SELECT description FROM current_wines")}
    SELECT c.wine_id, c.country, c.variety, c.points, c.price, c.description, c.ts, vector,
        CASE WHEN c.description IS NULL THEN 'none'
             WHEN c.description = m.description THEN 'index'
             ELSE 'embedded' END AS vector_source
    FROM current_wines c LEFT JOIN marked_wines m USING (wine_id)
    LEFT JOIN encoded ON text = c.description
"""
