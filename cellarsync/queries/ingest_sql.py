"""DuckDB reference SQL for the queries in `ingest`."""

from cellarsync.queries.common_sql import (
    DECIMAL_PATTERN,
    EXPORT_CTES,
    HISTORY_CTES,
    INTEGER_PATTERN,
    WINE_COLUMNS_SQL,
)

CSV_SCAN = f"""
    WITH {EXPORT_CTES}
    SELECT record_id, file_name, fields[1] AS raw_id, fields[2] AS country,
        fields[3] AS description, fields[4] AS designation, fields[5] AS points, fields[6] AS price,
        fields[7] AS province, fields[8] AS variety, fields[9] AS winery
    FROM split_records
"""

CSV_INFER_TYPES = f"""
    WITH {EXPORT_CTES},
    names(place, field_name) AS (
        VALUES (1, 'id'), (2, 'country'), (3, 'description'), (4, 'designation'), (5, 'points'),
            (6, 'price'), (7, 'province'), (8, 'variety'), (9, 'winery')
    ),
    kinds AS (
        SELECT place,
            CASE WHEN fields[place] IS NULL THEN 'null'
                 WHEN fields[place] ~ {INTEGER_PATTERN}
                     AND TRY_CAST(fields[place] AS BIGINT) IS NOT NULL THEN 'whole'
                 WHEN fields[place] ~ {DECIMAL_PATTERN} THEN 'decimal'
                 ELSE 'text' END AS kind
        FROM (SELECT fields, unnest(range(1, 10)) AS place FROM split_records)
    )
    SELECT field_name,
        count(*) FILTER (kind = 'null') AS null_values,
        count(*) FILTER (kind = 'whole') AS whole_values,
        count(*) FILTER (kind = 'decimal') AS decimal_values,
        count(*) FILTER (kind = 'text') AS text_values,
        CASE WHEN text_values > 0 OR whole_values + decimal_values = 0 THEN 'string'
             WHEN decimal_values > 0 THEN 'double'
             ELSE 'bigint' END AS inferred_type
    FROM names LEFT JOIN kinds USING (place) GROUP BY field_name
"""

INGEST_REVIEWS = f"WITH {EXPORT_CTES} SELECT {WINE_COLUMNS_SQL} FROM loaded_wines"

INGEST_REJECTS = f"WITH {EXPORT_CTES} SELECT * FROM rejects"

INGEST_COUNTS = f"""
    WITH {EXPORT_CTES}
    SELECT r.file_name,
        count(*) FILTER (record_id IN (SELECT record_id FROM split_records)) AS records_in,
        count(*) FILTER (reason <> 'superseded') AS dropped,
        count(*) FILTER (reason = 'superseded') AS superseded,
        count(*) FILTER (record_id IN (SELECT record_id FROM loaded_wines)) AS loaded
    FROM review_csv r LEFT JOIN rejects USING (record_id) GROUP BY r.file_name
"""

EXPORT_UPSERT = f"""
    WITH {EXPORT_CTES}, {HISTORY_CTES}
    SELECT x.wine_id, x.country, x.variety, x.points, x.price, x.description,
        if(c.ts IS NULL, 'insert', 'update') AS outcome,
        x.description IS DISTINCT FROM c.description AS text_changed
    FROM loaded_wines x LEFT JOIN current_wines c USING (wine_id)
    WHERE x.description IS DISTINCT FROM c.description
        OR x.country IS DISTINCT FROM c.country
        OR x.variety IS DISTINCT FROM c.variety
        OR x.points IS DISTINCT FROM if(isnan(c.points), NULL, c.points)
        OR x.price IS DISTINCT FROM if(isnan(c.price), NULL, c.price)
"""
