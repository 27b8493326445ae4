"""Shared fragments for the DuckDB reference SQL, written for correctness rather than speed."""

from cellarsync.operators.reviews import HEADER

WINE_COLUMNS_SQL = "wine_id, country, variety, points, price, description"

# DuckDB rejects casts that overflow FLOAT, so map out-of-range values to signed infinity.
_FLOAT_CAST_TEMPLATE = """
    if({0} IS NULL OR isnan({0}), 0, coalesce(TRY_CAST({0} AS FLOAT), {0} * 'inf'::DOUBLE))::FLOAT
"""

FILLED_WINE_COLUMNS_SQL = f"""
    wine_id,
    coalesce(country, 'unknown') AS country,
    coalesce(variety, 'unknown') AS variety,
    {_FLOAT_CAST_TEMPLATE.format("points")} AS points,
    {_FLOAT_CAST_TEMPLATE.format("price")} AS price,
    description
"""

ORDER_BY_LATEST = "ORDER BY ts DESC, commit_time DESC, write_id DESC"

HISTORY_CTES = f"""
    commits AS (SELECT * FROM commit_timeline WHERE commit_state = 'completed'),
    saves AS (SELECT commit_time, bookmark FROM commits WHERE bookmark <> ''),
    mark AS (SELECT coalesce(arg_max(bookmark, commit_time), '0') AS bookmark FROM saves),
    writes AS (
        SELECT DISTINCT * FROM wine_writes WHERE commit_time IN (SELECT commit_time FROM commits)
    ),
    current_wines AS (
        SELECT * FROM writes QUALIFY row_number() OVER (PARTITION BY wine_id {ORDER_BY_LATEST}) = 1
    ),
    marked_wines AS (
        SELECT * FROM writes WHERE commit_time <= (FROM mark)
        QUALIFY row_number() OVER (PARTITION BY wine_id {ORDER_BY_LATEST}) = 1
    ),
    pending_wines AS (SELECT * FROM current_wines WHERE commit_time > (FROM mark))
"""

EDITS_CTE = """
    edits AS (
        SELECT * FROM wine_edits WHERE new_description IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY wine_id ORDER BY edit_id DESC) = 1
    )
"""

INTEGER_PATTERN = "'^ *[+-]?[0-9]+ *$'"
DECIMAL_PATTERN = r"'^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$'"

EXPORT_CTES = f"""
    split_records AS (
        SELECT *, list_transform(
            regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda f: nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '')
        ) AS fields
        FROM review_csv WHERE csv_text NOT IN ('', '{HEADER}')
    ),
    typed_records AS (
        SELECT record_id, file_name, csv_text,
            if(fields[1] ~ {INTEGER_PATTERN}, TRY_CAST(fields[1] AS BIGINT), NULL) AS wine_id,
            fields[2] AS country,
            fields[8] AS variety,
            if(fields[5] ~ {DECIMAL_PATTERN}, TRY_CAST(fields[5] AS DOUBLE), NULL) AS points,
            if(fields[6] ~ {DECIMAL_PATTERN}, TRY_CAST(fields[6] AS DOUBLE), NULL) AS price,
            fields[3] AS description
        FROM split_records
    ),
    loaded_wines AS (
        SELECT * FROM typed_records
        WHERE wine_id IS NOT NULL AND country IS NOT NULL AND description IS NOT NULL
        QUALIFY record_id = max(record_id) OVER (PARTITION BY wine_id)
    ),
    rejects AS (
        SELECT record_id, file_name,
            CASE WHEN wine_id IS NULL THEN 'bad_id'
                 WHEN country IS NULL THEN 'no_country'
                 WHEN description IS NULL THEN 'no_description'
                 ELSE 'superseded' END AS reason,
            csv_text
        FROM typed_records ANTI JOIN loaded_wines USING (record_id)
    )
"""


def storable_vector_sql(vector: str) -> str:
    finite_count = f"len(list_filter({vector}, lambda x: isfinite(x)))"
    return f"coalesce(len({vector}) = 384 AND {finite_count} = 384, false)"


def usable(vector: str) -> str:
    return f"({storable_vector_sql(vector)} AND len(list_filter({vector}, lambda x: x <> 0)) > 0)"


def distance(left: str, right: str) -> str:
    return f"abs(round(1 - list_cosine_similarity({left}::DOUBLE[], {right}::DOUBLE[]), 6))"


def encoded_texts_cte(texts_sql: str) -> str:
    """Build CTEs defining `encoded(text, vector)` for the texts selected by `texts_sql`."""
    return f"""
        texts AS (SELECT DISTINCT text FROM ({texts_sql}) AS given(text) WHERE text IS NOT NULL),
        digests AS (
            SELECT text, md5(lower(unnest(regexp_extract_all(text, '[A-Za-z0-9]+')))) AS digest
            FROM texts
        ),
        sums AS (
            SELECT text, ('0x' || digest[1:8])::BIGINT % 384 AS place,
                sum(if(digest[9] < '8', 1, -1))::DOUBLE AS total
            FROM digests GROUP BY text, place HAVING total <> 0
        ),
        sparse AS (
            SELECT text, map_from_entries(list((place, total))) AS totals,
                sqrt(sum(total * total)) AS norm
            FROM sums GROUP BY text
        ),
        encoded AS MATERIALIZED (
            SELECT text,
                list_transform(range(384), lambda p: coalesce(totals[p] / norm, 0))::FLOAT[]
                    AS vector
            FROM texts LEFT JOIN sparse USING (text)
        )
    """


FILTER_PREDICATE = """
    (p.country IS NULL OR e.country = p.country)
    AND (p.variety IS NULL OR e.variety = p.variety)
    AND (p.min_points IS NULL
        OR (e.points::DOUBLE >= p.min_points AND NOT isnan(e.points) AND NOT isnan(p.min_points)))
    AND (p.max_price IS NULL
        OR (e.price::DOUBLE <= p.max_price AND NOT isnan(e.price) AND NOT isnan(p.max_price)))
"""
