"""DuckDB reference SQL for the queries in `embedding`."""

from cellarsync.queries.common_sql import (
    FILLED_WINE_COLUMNS_SQL,
    HISTORY_CTES,
    encoded_texts_cte,
    usable,
)

INDEX_PROJECTION = f"""
    WITH {HISTORY_CTES} SELECT {FILLED_WINE_COLUMNS_SQL} FROM current_wines WHERE description IS NOT NULL
"""

EMBED_DESCRIPTIONS = f"""
    WITH {HISTORY_CTES}, {encoded_texts_cte("SELECT description FROM current_wines")}
    SELECT wine_id, len(regexp_extract_all(text, '[A-Za-z0-9]+')) AS n_tokens, vector
    FROM current_wines JOIN encoded ON text = description
"""

EMBED_CHANGED = f"""
    WITH {HISTORY_CTES}, {encoded_texts_cte("SELECT description FROM pending_wines")}
    SELECT wine_id, commit_time, vector FROM pending_wines JOIN encoded ON text = description
"""

EMBED_QUERIES = f"""
    WITH {encoded_texts_cte("SELECT query_text FROM search_requests")}
    SELECT request_id, vector, {usable("vector")} AS searchable
    FROM (SELECT DISTINCT request_id, query_text FROM search_requests)
    JOIN encoded ON text = query_text
"""
