"""DuckDB SQL equivalents of the queries in `table`."""

from cellarsync.queries.common_sql import EDITS_CTE, HISTORY_CTES, WINE_COLUMNS_SQL

_VERSIONS_CTE = """
    versions AS (
        SELECT * FROM writes
        QUALIFY (ts, commit_time, write_id)
            = max((ts, commit_time, write_id)) OVER (PARTITION BY wine_id ORDER BY commit_time)
    )
"""

SNAPSHOT_READ = (
    f"WITH {HISTORY_CTES} SELECT {WINE_COLUMNS_SQL}, ts, commit_time FROM current_wines"
)

SNAPSHOT_AT_BOOKMARK = (
    f"WITH {HISTORY_CTES} SELECT {WINE_COLUMNS_SQL}, ts, commit_time FROM marked_wines"
)

INCREMENTAL_PULL = (
    f"WITH {HISTORY_CTES} SELECT {WINE_COLUMNS_SQL}, ts, commit_time FROM pending_wines"
)

POINT_LOOKUP = f"{SNAPSHOT_READ} WHERE wine_id = 0"

VERSION_HISTORY = f"""
    WITH {HISTORY_CTES}, {_VERSIONS_CTE}
    SELECT {WINE_COLUMNS_SQL}, ts, commit_time,
        row_number() OVER by_commit AS version_no, lead(commit_time) OVER by_commit AS replaced_at
    FROM versions WINDOW by_commit AS (PARTITION BY wine_id ORDER BY commit_time)
"""

LATE_WRITES = f"""
    WITH {HISTORY_CTES},
    peaks AS (SELECT wine_id, commit_time, max(ts) AS ts FROM writes GROUP BY ALL)
    SELECT w.write_id, w.wine_id, w.commit_time, w.ts,
        max(p.ts) AS stored_ts, max(p.ts) - w.ts AS seconds_behind
    FROM writes w JOIN peaks p ON p.wine_id = w.wine_id AND p.commit_time < w.commit_time
    GROUP BY w.write_id, w.wine_id, w.commit_time, w.ts HAVING w.ts < max(p.ts)
"""

COUNTRY_MOVES = f"""
    WITH {HISTORY_CTES}, {_VERSIONS_CTE}
    SELECT v.wine_id, v.commit_time, old.country AS old_country, v.country AS new_country
    FROM versions v
    ASOF JOIN versions old ON v.wine_id = old.wine_id AND v.commit_time > old.commit_time
    WHERE v.country IS DISTINCT FROM old.country
"""

CHANGE_DIFF = f"""
    WITH {HISTORY_CTES}
    SELECT wine_id, 'wine_' || wine_id AS display_id, p.commit_time, m.ts IS NULL AS is_new,
        m.description[:75] AS old_preview, p.description[:75] AS new_preview,
        m.description IS DISTINCT FROM p.description AS text_changed
    FROM pending_wines p LEFT JOIN marked_wines m USING (wine_id)
"""

PRECOMBINE_BATCHES = f"""
    SELECT commit_time, {WINE_COLUMNS_SQL}, ts, write_id,
        count(*) OVER (PARTITION BY commit_time, wine_id) AS n_writes
    FROM (SELECT DISTINCT * FROM wine_writes)
    QUALIFY row_number()
        OVER (PARTITION BY commit_time, wine_id ORDER BY ts DESC, write_id DESC) = 1
"""

EDIT_ROWS = f"""
    WITH {HISTORY_CTES}, {EDITS_CTE}
    SELECT wine_id, country, variety, points, price, new_description AS description,
        ts + 1000 AS ts, edit_id
    FROM edits JOIN current_wines USING (wine_id)
"""

UPSERT_COMMITS = f"""
    WITH {HISTORY_CTES}
    SELECT {WINE_COLUMNS_SQL}, ts, commit_time,
        CASE WHEN wine_id NOT IN (SELECT wine_id FROM marked_wines) THEN 'inserted'
             WHEN write_id NOT IN (SELECT write_id FROM marked_wines) THEN 'updated'
             ELSE 'kept' END AS outcome
    FROM current_wines
"""

LOG_COMPACTION = f"""
    WITH {HISTORY_CTES}
    SELECT write_id, {WINE_COLUMNS_SQL}, ts, commit_time, true AS is_base FROM marked_wines
    UNION
    SELECT write_id, {WINE_COLUMNS_SQL}, ts, commit_time, false FROM wine_writes
    WHERE commit_time NOT IN (SELECT commit_time FROM commit_timeline WHERE commit_state = 'failed')
        AND commit_time NOT IN (SELECT commit_time FROM commits WHERE commit_time <= (FROM mark))
"""
