"""DuckDB reference SQL for the final results of `streams`, computed in batch over full tables."""

from cellarsync.queries.common_sql import (
    EXPORT_CTES,
    FILLED_WINE_COLUMNS_SQL,
    HISTORY_CTES,
    WINE_COLUMNS_SQL,
    encoded_texts_cte,
)
from cellarsync.queries.index_sql import INDEX_REPLACE
from cellarsync.queries.sync_sql import SYNC_INDEX
from cellarsync.queries.table_sql import SNAPSHOT_READ

STREAM_SYNC = f"""
    WITH {HISTORY_CTES}, {encoded_texts_cte("SELECT description FROM current_wines")}
    SELECT {FILLED_WINE_COLUMNS_SQL}, vector, commit_time FROM current_wines JOIN encoded ON text = description
"""

STREAM_SHARED_BOOKMARK = f"""
    SELECT * RENAME (new_bookmark AS saved_bookmark), 'in_sync' AS poll_status FROM ({SYNC_INDEX})
"""

STREAM_UPSERT = SNAPSHOT_READ

STREAM_CSV_INGEST = (
    f"WITH {EXPORT_CTES} SELECT {WINE_COLUMNS_SQL}, file_name FROM loaded_wines"
)

STREAM_POLL = f"""
    WITH {HISTORY_CTES},
    due AS (SELECT * FROM writes WHERE commit_time > (FROM mark) AND (FROM mark) <> '0')
    SELECT commit_time, count(*) AS n_writes, count(DISTINCT wine_id) AS n_wines, (
        SELECT count(DISTINCT wine_id) FROM due e WHERE e.commit_time <= d.commit_time
    ) AS wines_so_far
    FROM due d GROUP BY commit_time
"""

STREAM_INDEX_PATCHES = INDEX_REPLACE
