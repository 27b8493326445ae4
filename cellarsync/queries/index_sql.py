"""DuckDB reference SQL for the queries in `index`."""

from cellarsync.queries.common_sql import (
    FILLED_WINE_COLUMNS_SQL,
    HISTORY_CTES,
    WINE_COLUMNS_SQL,
    encoded_texts_cte,
    storable_vector_sql,
    usable,
)

_SELECT_ENTRIES = f"SELECT 'entry' AS origin, entry_id AS origin_id, {WINE_COLUMNS_SQL}, vector FROM index_entries"
_VALID_REPLACE_PREDICATE = f"patch_kind = 'replace' AND description IS NOT NULL AND {storable_vector_sql('vector')}"
_QUALIFY_LATEST_PATCH = (
    "QUALIFY row_number() OVER (PARTITION BY wine_id ORDER BY patch_id DESC) = 1"
)

VECTOR_CHECK = f"""
    WITH vectors AS (
        SELECT 'entry' AS origin, entry_id AS origin_id, wine_id, vector FROM index_entries
        UNION ALL
        SELECT 'patch', patch_id, wine_id, vector FROM index_patches WHERE patch_kind = 'replace'
    )
    SELECT DISTINCT origin, origin_id, wine_id,
        CASE WHEN vector IS NULL THEN 'missing'
             WHEN len(vector) <> 384 THEN 'wrong_width'
             WHEN NOT {storable_vector_sql("vector")} THEN 'not_finite'
             ELSE 'zero' END AS problem,
        len(vector)::INT AS n_values
    FROM vectors WHERE NOT {usable("vector")}
"""

INDEX_LOOKUP = """
    SELECT wine_id, count(e.entry_id) > 0 AS in_index, max(e.entry_id) AS entry_id,
        coalesce(arg_max(e.description, e.entry_id), '') AS description
    FROM (SELECT DISTINCT wine_id FROM wine_edits) LEFT JOIN index_entries e USING (wine_id)
    GROUP BY wine_id
"""

TEXT_STATE_FILTER = """
    SELECT entry_id, wine_id, description FROM index_entries
    WHERE regexp_matches(description, '[Rr][Ee][Dd]')
        AND NOT regexp_matches(description, '[Ww][Hh][Ii][Tt][Ee]')
"""

INDEX_ROW_COUNTS = f"""
    WITH {HISTORY_CTES},
    both_sides AS (
        SELECT coalesce(country, 'unknown') AS country, NULL AS indexed_wine
        FROM current_wines WHERE description IS NOT NULL
        UNION ALL SELECT country, wine_id FROM index_entries
    )
    SELECT country, count(*) - count(indexed_wine) AS table_rows, count(indexed_wine) AS index_rows,
        count(DISTINCT indexed_wine) AS index_wines, index_rows - table_rows AS surplus
    FROM both_sides GROUP BY country
"""

STALE_ENTRIES = f"""
    WITH {HISTORY_CTES}
    SELECT entry_id, wine_id, commit_time AS current_commit, commit_time > (FROM mark) AS pending
    FROM index_entries e JOIN current_wines c USING (wine_id)
    WHERE e.description IS DISTINCT FROM c.description
"""

INDEX_AUDIT = f"""
    WITH {HISTORY_CTES},
    expected AS (SELECT {FILLED_WINE_COLUMNS_SQL} FROM marked_wines WHERE description IS NOT NULL),
    judged AS (
        SELECT wine_id,
            CASE WHEN count(entry_id) = 0 THEN 'missing'
                 WHEN count(x.description) = 0 THEN 'orphan'
                 WHEN count(entry_id) > 1 THEN 'duplicate'
                 WHEN bool_or(e.description <> x.description) THEN 'wrong_text'
                 WHEN bool_or(e.country <> x.country OR e.variety <> x.variety
                     OR e.points <> x.points OR e.price <> x.price)
                     THEN 'wrong_fields' END AS finding,
            count(entry_id) AS n_entries
        FROM expected x FULL JOIN index_entries e USING (wine_id) GROUP BY wine_id
    )
    SELECT * FROM judged WHERE finding IS NOT NULL
"""

INDEX_DELETE = """
    SELECT * FROM index_entries
    WHERE wine_id NOT IN (SELECT wine_id FROM index_patches WHERE patch_kind = 'delete')
"""

INDEX_INSERT = f"""
    WITH candidates AS (SELECT * FROM index_patches WHERE {_VALID_REPLACE_PREDICATE} {_QUALIFY_LATEST_PATCH})
    {_SELECT_ENTRIES}
    UNION ALL
    SELECT 'patch', patch_id, {FILLED_WINE_COLUMNS_SQL}, vector
    FROM candidates ANTI JOIN index_entries USING (wine_id)
"""

INDEX_REPLACE = f"""
    WITH deciding AS (
        SELECT * FROM index_patches WHERE patch_kind = 'delete' OR ({_VALID_REPLACE_PREDICATE}) {_QUALIFY_LATEST_PATCH}
    )
    {_SELECT_ENTRIES} ANTI JOIN deciding USING (wine_id)
    UNION ALL
    SELECT 'patch', patch_id, {FILLED_WINE_COLUMNS_SQL}, vector FROM deciding WHERE patch_kind = 'replace'
"""

INDEX_COMPACTION = INDEX_REPLACE

INDEX_REPAIR = f"""
    WITH {HISTORY_CTES},
    expected AS (SELECT {FILLED_WINE_COLUMNS_SQL} FROM current_wines WHERE description IS NOT NULL),
    reusable AS (SELECT * FROM index_entries WHERE {usable("vector")})
    SELECT x.*, vector, entry_id AS kept_entry_id, entry_id IS NULL AS needs_embedding
    FROM expected x LEFT JOIN reusable e ON e.wine_id = x.wine_id AND e.description = x.description
    QUALIFY row_number() OVER (PARTITION BY x.wine_id ORDER BY entry_id DESC) = 1
"""

REEMBED_INDEX = f"""
    WITH {encoded_texts_cte("SELECT description FROM index_entries")}
    SELECT entry_id, {WINE_COLUMNS_SQL}, encoded.vector FROM index_entries JOIN encoded ON text = description
"""
