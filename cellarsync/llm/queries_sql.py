"""Brute-force DuckDB reference SQL for the corpus queries that have exact expected results."""

_WORDS_SQL = r"regexp_extract_all(lower(coalesce(text, '')), '[^\x20\x09-\x0D]+')"
_NORMALIZED_WORDS_SQL = rf"""
    list_filter(
        list_transform({_WORDS_SQL}, lambda w: regexp_replace(w, '[^\pL\pN]', '', 'g')),
        lambda w: w <> '')
"""

NEAR_DUPLICATE_CLASSES = f"""
    WITH RECURSIVE shingles AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
        FROM (
            SELECT DISTINCT doc_id,
                unnest(list_transform(range(1, greatest(2, len(w) - 3)), lambda i: w[i:i + 4])) AS s
            FROM (SELECT doc_id, {_WORDS_SQL} AS w FROM documents)
        )
    ),
    links AS MATERIALIZED (
        SELECT a.doc_id, b.doc_id AS other FROM shingles a JOIN shingles b USING (s)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
    ),
    reached AS (
        SELECT * FROM links
        UNION SELECT r.doc_id, l.other FROM reached r JOIN links l ON r.other = l.doc_id
    )
    SELECT doc_id, class_id, count(*) - 1 AS n_links
    FROM links JOIN (SELECT doc_id, min(other) AS class_id FROM reached GROUP BY ALL) USING (doc_id)
    GROUP BY ALL
"""

BENCHMARK_CONTAMINATION = f"""
    WITH own AS (
        SELECT doc_id, len(w) AS n, unnest(w) AS word, unnest(range(len(w))) AS place
        FROM (SELECT doc_id, {_NORMALIZED_WORDS_SQL} AS w FROM documents)
    ),
    items AS (
        SELECT item_id, len(w) AS n, unnest(w) AS word, unnest(range(len(w))) AS place
        FROM (SELECT item_id, {_NORMALIZED_WORDS_SQL} AS w FROM benchmark)
    ),
    lined_up AS (
        SELECT doc_id, item_id, d.place - i.place AS shift, i.n, d.n AS own_n, list(i.place) AS same
        FROM own d JOIN items i USING (word) GROUP BY ALL
        HAVING count(*) >= least(11, i.n - 2 * i.n // 13)
    ),
    found AS (
        SELECT doc_id, item_id,
            list_filter(
                range(greatest(0, -shift), least(n, own_n - shift) - 12),
                lambda s: len(list_filter(same, lambda p: p BETWEEN s AND s + 12)) >= 11
            ) AS starts,
            if(n < 13 AND shift BETWEEN 0 AND own_n - n,
                n, list_max(starts) + 13 - list_min(starts)) AS n_words
        FROM lined_up
    )
    SELECT doc_id, count(n_words) > 0 AS contaminated, count(DISTINCT item_id) AS n_items,
        coalesce(max(n_words), 0)::INT AS longest_overlap
    FROM documents LEFT JOIN (FROM found WHERE n_words IS NOT NULL) USING (doc_id) GROUP BY doc_id
"""

DOCUMENTS_WITHOUT_BOILERPLATE = r"""
    WITH lines AS (
        SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS bare
        FROM (
            SELECT doc_id, source, page, unnest(l) AS line, unnest(range(len(l))) AS place
            FROM (SELECT *, md5(text) AS page, string_split(text, chr(10)) AS l FROM documents)
        )
    ),
    pages AS (
        SELECT source, md5(text) AS page, floor(ln(nullif(length(text), 0)) / ln(1.25)) AS size,
            list_distinct(regexp_extract_all(text, '[^\x20\x09-\x0D]+')) AS words,
            count(*) OVER (PARTITION BY source) AS total
        FROM (SELECT DISTINCT source, text FROM documents)
    ),
    held AS (
        SELECT source, page, size, bare
        FROM (SELECT DISTINCT source, page, bare FROM lines WHERE bare <> '')
        JOIN pages USING (source, page)
        WINDOW same AS (PARTITION BY source, bare)
        QUALIFY count(*) OVER same >= 5 AND 500 * count(*) OVER same > total
    ),
    pairs AS (
        SELECT DISTINCT source, page,
            first(page) OVER (PARTITION BY source, bare, size ORDER BY n DESC, page DESC) AS model
        FROM (SELECT *, count(*) OVER (PARTITION BY source, page) AS n FROM held)
    ),
    copies AS (
        SELECT own.source, own.page
        FROM pairs JOIN pages own USING (source, page)
        JOIN pages other ON other.source = own.source AND other.page = model
        WHERE own.page <> model AND len(own.words) > 0
            AND 4 * len(list_intersect(own.words, other.words)) >= 3 * len(own.words)
    ),
    originals AS (
        SELECT source, page, count(*) OVER (PARTITION BY source) AS total
        FROM pages ANTI JOIN copies USING (source, page)
    ),
    boilerplate AS (
        SELECT source, bare, true AS is_cut
        FROM held JOIN originals USING (source, page) GROUP BY source, bare, total
        HAVING count(*) >= 5 AND 500 * count(*) > total
    ),
    rewritten AS (
        SELECT doc_id, count(is_cut) AS n_cut,
            coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (is_cut IS NULL), '') AS rest
        FROM lines LEFT JOIN boilerplate USING (source, bare) GROUP BY doc_id
    )
    SELECT doc_id, source, rest AS text, coalesce(n_cut, 0)::INT AS n_lines_dropped
    FROM documents LEFT JOIN rewritten USING (doc_id)
"""
