import math
import os
from collections import Counter, defaultdict
from hashlib import md5
from urllib.parse import urlsplit

from pyspark.sql.functions import col, lit

from cellarsync.llm import queries, queries_sql
from cellarsync.llm.line_dedup import (
    drop_boilerplate_lines,
    extract_host,
    extract_visible_text,
)
from cellarsync.llm.rows import read_corpus_table
from cellarsync.operators import bitmaps
from cellarsync.session import create_small_df
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    assert_no_python_udfs,
    to_multiset,
    make_document,
    documents,
    edited,
    generate_text,
    run_corpus_sql,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import assert_same_table


def reference_boilerplate(texts: set[str]) -> set[str]:
    lines = {text: set(map(str.strip, text.split("\n"))) - {""} for text in texts}

    def find_frequent_lines(pages: set[str]) -> set[str]:
        line_counts = Counter(line for text in pages for line in lines[text])
        return {
            line for line, n in line_counts.items() if n >= 5 and 500 * n > len(pages)
        }

    frequent = find_frequent_lines(texts)
    representatives = {}
    near_duplicates = set()
    ranked = sorted(
        texts, key=lambda t: (len(lines[t] & frequent), md5(t.encode()).digest())
    )
    for text in reversed(ranked):
        words = set(split_on_whitespace(text))
        for line in lines[text] & frequent:
            representative = representatives.setdefault(
                (line, int(math.log(len(text), 1.25))), text
            )
            if representative != text and 4 * len(
                words & set(split_on_whitespace(representative))
            ) >= 3 * len(words):
                near_duplicates.add(text)
    return frequent & find_frequent_lines(texts - near_duplicates)


def test_sample_corpus_matches_sql_without_python_udfs(spark, sample_dir):
    cleaned_df = queries.documents_without_boilerplate(spark, sample_dir)
    assert_no_python_udfs(cleaned_df)
    actual = cleaned_df.toArrow()
    assert any(actual["n_lines_dropped"].to_pylist())
    assert_same_table(
        actual, run_corpus_sql(queries_sql.DOCUMENTS_WITHOUT_BOILERPLATE, sample_dir)
    )


def test_line_frequency_is_computed_per_host(spark, monkeypatch):
    monkeypatch.setattr(bitmaps, "BITMAP_WORDS", 1)
    texts_by_host = {
        "most": ["menu\na\n\nmenu\nb", " menu\r\n\nc", "menu", "d\n"],
        "half": ["menu\nmenu\nmenu", "menu\ne", "f", "g"],
        "single": ["menu"],
        None: ["menu"] * 3,
    }
    rows = [
        make_document(1, text, source=host)
        for host, texts in texts_by_host.items()
        for text in texts
    ]
    cleaned_df = drop_boilerplate_lines(
        documents(spark, rows), col("source"), "doc_id", 0.5, 2
    )
    expected = [
        ("most", "a\n\nb", 2),
        ("most", "\nc", 1),
        ("most", "", 1),
        ("most", "d\n", 0),
    ]
    expected += [(host, text, 0) for _, text, _, host, _ in rows if host != "most"]
    assert to_multiset(
        cleaned_df.select("source", "text", "n_lines_dropped")
    ) == to_multiset(expected)


def test_removes_only_footer_from_edge_case_rows(spark):
    def has_footer(text, source) -> bool:
        return text is not None and source is not None

    rows = [
        (n, f"{t}\nfooter" if has_footer(t, s) else t, *r, s, c)
        for n, t, *r, s, c in EDGE_CASE_ROWS
    ]
    corpus = with_conflicting_columns(documents(spark, rows)).withColumn(
        "n_lines_dropped", lit("clash")
    )
    expected = [
        (*row, *CONFLICTING_COLUMNS, has_footer(row[1], row[3]))
        for row in EDGE_CASE_ROWS
    ]
    assert to_multiset(drop_boilerplate_lines(corpus, col("source"))) == to_multiset(
        expected
    )


def test_removes_only_host_footer_from_duplicate_groups(spark):
    def make_paragraphs(*sizes: int) -> str:
        return "\n".join(
            generate_text(100 + size, size).replace("\n", " ") for size in sizes
        )

    body = generate_text(99, 400)
    few_lines = make_paragraphs(130, 140, 150)
    titled = make_paragraphs(5, 400)
    duplicate_groups = {
        "exact": [body] * 20,
        "edited in most lines": [edited(few_lines, seed, 3) for seed in range(20)],
        "only the title equal": [edited(titled, seed, 3) for seed in range(20)],
        "extended": [
            body,
            *(f"{body}\n{generate_text(200 + n, 60)}" for n in range(19)),
        ],
        "two groups": [
            edited(text, n, 3) for n in range(10) for text in (body, body[:1500])
        ],
    }
    unique_texts = [generate_text(n, 10 + 10 * n) for n in range(40)]
    expected = [
        (host, text, 1)
        for host, group in duplicate_groups.items()
        for text in group + unique_texts
    ]
    rows = [
        make_document(n, f"{t}\nfooter", source=host)
        for n, (host, t, _) in enumerate(expected)
    ]
    cleaned_df = drop_boilerplate_lines(documents(spark, rows), col("source"))
    assert to_multiset(
        cleaned_df.select("source", "text", "n_lines_dropped")
    ) == to_multiset(expected)


def test_default_thresholds_drop_line_on_five_of_1000_pages_but_not_four(spark):
    texts = [generate_text(n, 20) + "\nquote" * (n < 4) for n in range(1000)]
    rows = [
        make_document(n, text + "\nnotice" * (n % 200 == 0))
        for n, text in enumerate(texts)
    ]
    cleaned_df = drop_boilerplate_lines(documents(spark, rows), col("source"))
    assert to_multiset(cleaned_df.select("doc_id", "text")) == to_multiset(
        enumerate(texts)
    )


def test_handles_empty_input(spark):
    assert drop_boilerplate_lines(documents(spark, []), col("source")).collect() == []


def test_extracts_host_and_visible_text(spark):
    html = '<script>"<p>"</script><h1>A <b>red</b></h1><!-- ad --><P class="x">dry<br/>wine'
    rows = [
        ("HTTPS://me@Shop.Example.org:80/a?b=c@d", html),
        ("no url", ""),
        (None, None),
    ]
    pages_df = create_small_df(spark, rows, "url string, html string")
    actual = pages_df.select(
        extract_host(col("url")), extract_visible_text(col("html"))
    ).collect()
    assert actual == [
        ("shop.example.org", "A red\ndry\nwine"),
        (None, ""),
        (None, None),
    ]


def test_web_page_boilerplate_removal_matches_reference(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    pages_df = read_corpus_table(spark, data_dir, "pages")
    extracted = pages_df.select(
        "page_id", "url", extract_visible_text(col("html"))
    ).collect()
    rows = [
        (page_id, urlsplit(url).hostname, text.split("\n"))
        for page_id, url, text in extracted
    ]
    texts_by_host = defaultdict(set)
    for _, host, lines in rows:
        texts_by_host[host].add("\n".join(lines))
    boilerplate = {
        (host, line)
        for host, texts in texts_by_host.items()
        for line in reference_boilerplate(texts)
    }
    expected = []
    for page_id, host, lines in rows:
        content_lines = [
            line for line in lines if (host, line.strip()) not in boilerplate
        ]
        expected.append(
            (page_id, host, "\n".join(content_lines), len(lines) - len(content_lines))
        )
    assert boilerplate and to_multiset(
        queries.pages_without_boilerplate(spark, data_dir)
    ) == to_multiset(expected)
