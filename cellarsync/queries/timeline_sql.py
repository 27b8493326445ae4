"""DuckDB SQL equivalents of the queries in `timeline`."""

from cellarsync.queries.common_sql import HISTORY_CTES, ORDER_BY_LATEST

COMMIT_LOG = f"""
    WITH {HISTORY_CTES}
    SELECT commit_time, row_number() OVER (ORDER BY commit_time) AS commit_no, write_kind,
        count(write_id) AS n_writes, count(DISTINCT wine_id) AS n_wines,
        nullif(c.bookmark, '') AS bookmark
    FROM commits c LEFT JOIN writes USING (commit_time) GROUP BY commit_time, write_kind, c.bookmark
"""

COMMIT_OUTCOMES = f"""
    WITH {HISTORY_CTES},
    peaks AS (SELECT wine_id, commit_time, max(ts) AS ts, count(*) AS n FROM writes GROUP BY ALL),
    compared AS (
        SELECT *, (
            SELECT max(ts) FROM peaks e
            WHERE e.wine_id = p.wine_id AND e.commit_time < p.commit_time
        ) AS stored_ts
        FROM peaks p
    )
    SELECT commit_time,
        count(*) FILTER (stored_ts IS NULL) AS inserted,
        count(*) FILTER (ts >= stored_ts) AS updated,
        count(*) FILTER (ts < stored_ts) AS ignored_late,
        (sum(n) - count(*))::BIGINT AS precombined
    FROM compared GROUP BY commit_time
"""

BOOKMARK_READ = f"""
    WITH {HISTORY_CTES}
    SELECT bookmark,
        (SELECT max(commit_time) FROM saves) AS written_commit,
        (SELECT coalesce(max(commit_time), '0') FROM commits) AS latest_commit,
        (SELECT coalesce(max(commit_time), '0') FROM writes) AS latest_data_commit,
        (SELECT count(DISTINCT commit_time) FROM writes WHERE commit_time > bookmark)
            AS commits_behind
    FROM mark
"""

BOOKMARK_WRITE = f"""
    WITH {HISTORY_CTES},
    stages(stage, bookmark, saved) AS (
        SELECT 'start', bookmark, 0 FROM mark
        UNION ALL SELECT 'advanced', coalesce(max(commit_time), '0'), 1 FROM writes
        UNION ALL SELECT 'rewound', bookmark, 2 FROM mark
    )
    SELECT stage, bookmark,
        (SELECT count(*) FROM commits) + saved AS completed_commits,
        (SELECT count(*) FROM current_wines) AS table_rows,
        (SELECT count(*) FROM current_wines WHERE commit_time > bookmark) AS pending_rows
    FROM stages
"""

BOOKMARK_HISTORY = f"""
    WITH {HISTORY_CTES},
    moves AS (
        SELECT commit_time AS saved_at, bookmark,
            lag(bookmark, 1, '0') OVER (ORDER BY commit_time) AS previous_bookmark
        FROM saves
    ),
    as_of_save AS (
        SELECT saved_at, commit_time FROM moves JOIN writes ON commit_time <= bookmark
        QUALIFY row_number() OVER (PARTITION BY saved_at, wine_id {ORDER_BY_LATEST}) = 1
    )
    SELECT saved_at AS commit_time, bookmark, previous_bookmark,
        CASE WHEN bookmark > previous_bookmark THEN 'advance'
             WHEN bookmark = previous_bookmark THEN 'repeat'
             ELSE 'rewind' END AS direction,
        count(*) FILTER (v.commit_time > previous_bookmark) AS rows_covered
    FROM moves LEFT JOIN as_of_save v USING (saved_at)
    GROUP BY saved_at, bookmark, previous_bookmark
"""

POLL_PENDING = f"""
    WITH {HISTORY_CTES}
    SELECT bookmark, if(bookmark = '0', NULL, (SELECT count(*) FROM pending_wines)) AS pending_rows,
        CASE WHEN bookmark = '0' THEN 'no_bookmark'
             WHEN EXISTS (FROM pending_wines) THEN 'pending'
             ELSE 'in_sync' END AS status
    FROM mark
"""

SYNC_LAG = f"""
    WITH {HISTORY_CTES},
    synced AS (
        SELECT commit_time, count(DISTINCT wine_id) AS n_wines, (
            SELECT min(s.commit_time) FROM saves s
            WHERE s.commit_time > w.commit_time AND s.bookmark >= w.commit_time
        ) AS synced_by
        FROM writes w GROUP BY commit_time
    )
    SELECT *, epoch_ms(try_strptime(synced_by, '%Y%m%d%H%M%S%g'))
        - epoch_ms(try_strptime(commit_time, '%Y%m%d%H%M%S%g')) AS lag_ms
    FROM synced
"""

SYNC_COST_BY_DAY = f"""
    WITH {HISTORY_CTES},
    commit_days AS (
        SELECT commit_day, lag(commit_day) OVER (ORDER BY commit_day) AS day_before
        FROM (SELECT DISTINCT commit_time[:8] AS commit_day FROM commits)
    ),
    as_of_day AS (
        SELECT commit_day, wine_id, description, commit_time[:8] = commit_day AS is_fresh
        FROM commit_days JOIN writes ON commit_time[:8] <= commit_day
        QUALIFY row_number() OVER (PARTITION BY commit_day, wine_id {ORDER_BY_LATEST}) = 1
    )
    SELECT d.commit_day,
        count(v.description) AS rebuild_rows,
        count(v.description) FILTER (v.is_fresh) AS sync_rows,
        count(v.description) FILTER (v.is_fresh AND v.description IS DISTINCT FROM old.description)
            AS new_text_rows,
        sync_rows / nullif(rebuild_rows, 0) AS sync_share
    FROM commit_days d
    LEFT JOIN as_of_day v ON v.commit_day = d.commit_day
    LEFT JOIN as_of_day old ON old.commit_day = d.day_before AND old.wine_id = v.wine_id
    GROUP BY d.commit_day
"""

# The exact counts that `backlog_estimate` approximates.
EXACT_BACKLOG = f"""
    WITH {HISTORY_CTES}
    SELECT c.commit_time,
        count(DISTINCT w.commit_time) AS later_commits, count(DISTINCT wine_id) AS wines_after
    FROM commits c LEFT JOIN writes w ON w.commit_time > c.commit_time GROUP BY c.commit_time
"""

SEARCHES_WHILE_BEHIND = f"""
    WITH {HISTORY_CTES},
    requests AS (
        SELECT DISTINCT request_id,
            strftime(make_timestamp(epoch_us(requested_at)), '%Y%m%d%H%M%S%g') AS stamp
        FROM search_requests WHERE requested_at IS NOT NULL
    ),
    marked_requests AS (
        SELECT *, (
            SELECT coalesce(arg_max(bookmark, commit_time), '0')
            FROM saves WHERE commit_time <= stamp
        ) AS bookmark
        FROM requests
    ),
    backlogs AS (
        SELECT stamp, (
            SELECT count(*) FROM writes WHERE commit_time <= stamp AND commit_time > bookmark
        ) AS backlog
        FROM marked_requests
    )
    SELECT stamp[:8] AS request_day, count(*) AS requests,
        count(*) FILTER (backlog > 0) AS requests_behind, max(backlog) AS max_backlog
    FROM backlogs GROUP BY request_day
"""
