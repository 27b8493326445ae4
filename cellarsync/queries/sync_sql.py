"""DuckDB SQL equivalents of the queries in `sync`."""

from cellarsync.queries.common_sql import (
    EDITS_CTE,
    EXPORT_CTES,
    FILLED_WINE_COLUMNS_SQL,
    HISTORY_CTES,
    ORDER_BY_LATEST,
    distance,
    encoded_texts_cte,
    usable,
)
from cellarsync.queries.search_sql import TEXT_SEARCH_CTES, top_ten_sql

_NEXT_BOOKMARK = "coalesce((SELECT max(commit_time) FROM pending_wines), (FROM mark))"

BUILD_INDEX = f"""
    WITH {HISTORY_CTES}, {encoded_texts_cte("SELECT description FROM current_wines")}
    SELECT {FILLED_WINE_COLUMNS_SQL}, vector, (SELECT max(commit_time) FROM commits) AS bookmark
    FROM current_wines JOIN encoded ON text = description
"""

SYNC_INDEX = f"""
    WITH {HISTORY_CTES}, {encoded_texts_cte("SELECT description FROM current_wines")}
    SELECT {FILLED_WINE_COLUMNS_SQL}, vector, commit_time > (FROM mark) AS resynced,
        {_NEXT_BOOKMARK} AS new_bookmark
    FROM current_wines JOIN encoded ON text = description WHERE (FROM mark) <> '0'
"""

SYNC_REUSING_VECTORS = f"""
    WITH {HISTORY_CTES},
    pulled AS (SELECT {FILLED_WINE_COLUMNS_SQL}, commit_time FROM pending_wines),
    indexed AS (SELECT {FILLED_WINE_COLUMNS_SQL} FROM marked_wines WHERE description IS NOT NULL)
    SELECT p.wine_id, commit_time,
        CASE WHEN p.description IS NULL THEN if(i.wine_id IS NULL, 'skip', 'remove')
             WHEN i.wine_id IS NULL THEN 'insert'
             WHEN p.description <> i.description THEN 'reembed'
             WHEN p.country <> i.country OR p.variety <> i.variety
                 OR p.points <> i.points OR p.price <> i.price THEN 'update_fields'
             ELSE 'skip' END AS sync_action
    FROM pulled p LEFT JOIN indexed i ON i.wine_id = p.wine_id WHERE (FROM mark) <> '0'
"""

SYNC_RESTART = f"""
    WITH {HISTORY_CTES},
    runs(run_no, bookmark_read, bookmark_left) AS (
        SELECT 1, bookmark, bookmark FROM mark
        UNION ALL SELECT 2, bookmark, {_NEXT_BOOKMARK} FROM mark
        UNION ALL SELECT 3, {_NEXT_BOOKMARK}, {_NEXT_BOOKMARK}
    )
    SELECT run_no, bookmark_read,
        (SELECT count(*) FROM current_wines WHERE commit_time > bookmark_read) AS rows_pulled,
        bookmark_left,
        (SELECT count(description) FROM current_wines) AS index_rows,
        (SELECT count(description) FROM current_wines) AS index_wines
    FROM runs WHERE (FROM mark) <> '0'
"""

SYNC_VERIFY_GATE = f"""
    WITH {TEXT_SEARCH_CTES},
    indexed AS (
        SELECT 1 AS attempt, wine_id, vector FROM marked_wines JOIN searchable ON text = description
        UNION ALL SELECT 2, wine_id, vector FROM entries
    ),
    pulled AS (
        SELECT unnest([1, 2]) AS attempt, wine_id, vector
        FROM pending_wines JOIN searchable ON text = description
    ),
    checks AS (
        SELECT attempt, wine_id, {distance("p.vector", "i.vector")} AS own_distance,
            coalesce(own_distance = 0, false) AS healthy
        FROM pulled p LEFT JOIN indexed i USING (attempt, wine_id)
    )
    SELECT *, if(bool_and(healthy) OVER (PARTITION BY attempt), {_NEXT_BOOKMARK}, (FROM mark))
        AS bookmark_after
    FROM checks WHERE (FROM mark) <> '0'
"""

SYNC_VERIFY_BY_SEARCH = f"""
    WITH {TEXT_SEARCH_CTES},
    pulled AS (SELECT wine_id, vector FROM pending_wines JOIN searchable ON text = description),
    best AS (
        SELECT p.wine_id, e.wine_id AS found, {distance("p.vector", "e.vector")} AS distance
        FROM pulled p JOIN entries e ON true
        QUALIFY distance = min(distance) OVER (PARTITION BY p.wine_id)
    )
    SELECT wine_id, min(found) AS top_wine_id, distance, bool_or(found = wine_id) AS healthy,
        {_NEXT_BOOKMARK} AS bookmark_after
    FROM best WHERE (FROM mark) <> '0' GROUP BY wine_id, distance
"""

SYNC_EQUALS_REBUILD = f"""
    WITH {HISTORY_CTES},
    stamps AS (
        SELECT list(commit_time ORDER BY commit_time) AS sorted FROM commits HAVING count(*) > 0
    ),
    stops AS (
        SELECT round_no, sorted[ceil(round_no * len(sorted) / 4)::INT] AS through_commit,
            lag(through_commit, 1, '') OVER (ORDER BY round_no) AS previous_commit
        FROM (SELECT sorted, unnest([1, 2, 3, 4]) AS round_no FROM stamps)
    ),
    as_of_stop AS (
        SELECT round_no, commit_time, description
        FROM stops JOIN writes ON commit_time <= through_commit
        QUALIFY row_number() OVER (PARTITION BY round_no, wine_id {ORDER_BY_LATEST}) = 1
    )
    SELECT round_no, through_commit,
        count(*) FILTER (commit_time > previous_commit) AS rows_pulled,
        count(description) AS index_rows,
        coalesce(sum(length(description)), 0)::BIGINT AS text_length,
        0::BIGINT AS mismatches
    FROM stops LEFT JOIN as_of_stop USING (round_no) GROUP BY round_no, through_commit
"""

SEARCH_BEFORE_AFTER_SYNC = f"""
    WITH {TEXT_SEARCH_CTES},
    old_entries AS (SELECT * FROM marked_wines JOIN searchable ON text = description),
    earlier AS {top_ten_sql("wine_id", entries="old_entries")},
    later AS {top_ten_sql("wine_id")}
    SELECT probe_id, wine_id, earlier.hit_rank AS rank_before, later.hit_rank AS rank_after
    FROM earlier FULL JOIN later USING (probe_id, wine_id)
"""

EDIT_AND_SYNC = f"""
    WITH {HISTORY_CTES}, {EDITS_CTE},
    edited AS (SELECT * FROM current_wines LEFT JOIN edits USING (wine_id)),
    {encoded_texts_cte('''
        SELECT coalesce(new_description, description) FROM edited
        UNION SELECT probe_text FROM edited
    ''')},
    searchable AS MATERIALIZED (SELECT * FROM encoded WHERE {usable("vector")}),
    entries AS (
        SELECT wine_id, vector
        FROM edited JOIN searchable ON text = coalesce(new_description, description)
    ),
    probes AS (SELECT wine_id, vector FROM edited JOIN searchable ON text = probe_text),
    best AS (
        SELECT p.wine_id, e.wine_id AS top_wine_id, {distance("p.vector", "e.vector")} AS distance,
            e.wine_id = p.wine_id AS healthy
        FROM probes p JOIN entries e ON true
        QUALIFY row_number()
            OVER (PARTITION BY p.wine_id ORDER BY distance, healthy DESC, e.wine_id) = 1
    )
    SELECT wine_id, 'wine_' || wine_id AS display_id, ts + 1000 AS ts,
        description[:75] AS old_preview, new_description[:75] AS new_preview,
        top_wine_id, distance, healthy
    FROM edited LEFT JOIN best USING (wine_id) WHERE edit_id IS NOT NULL
"""

END_TO_END_RUN = f"""
    WITH {EXPORT_CTES}, {EDITS_CTE},
    edited AS (
        SELECT * REPLACE (coalesce(new_description, description) AS description)
        FROM loaded_wines LEFT JOIN edits USING (wine_id)
    ),
    {encoded_texts_cte("SELECT description FROM edited")}
    SELECT {FILLED_WINE_COLUMNS_SQL}, vector, edit_id IS NOT NULL AS resynced,
        (SELECT count(edit_id) FROM edited) AS pending_before, 0::BIGINT AS pending_after
    FROM edited JOIN encoded ON text = description
"""
