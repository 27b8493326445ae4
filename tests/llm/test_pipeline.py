import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cellarsync.llm.rows import read_corpus_table
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    to_multiset,
    make_document,
    documents,
    edited,
    edge_case_documents,
    reference_token_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_rows


def test_each_stage_consumes_previous_stage_output(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        corpus_pipeline, "new_workspace", lambda spark, purpose: str(tmp_path)
    )
    pieces_df = corpus_pipeline.run(spark, sample_dir)
    corpus = pq.read_table(f"{sample_dir}/documents.parquet")
    tables = [
        corpus,
        *(pq.read_table(tmp_path / name) for name, _ in corpus_pipeline.STAGES[:-1]),
    ]
    assert all(table.schema.types == corpus.schema.types for table in tables)
    assert all(table.column_names == corpus.column_names for table in tables)
    raw, filtered, stripped, deduplicated, decontaminated = (
        {row["doc_id"]: row["text"] for row in table.to_pylist()} for table in tables
    )

    assert filtered.items() < raw.items()
    for label in read_rows(sample_dir, "labels"):
        assert label["doc_id"] in filtered or not label["quality"]
    assert stripped.keys() <= filtered.keys() and stripped != filtered
    assert decontaminated.items() < deduplicated.items() < stripped.items()
    assert len(set(deduplicated.values())) == len(deduplicated)
    benchmark_items = [row["text"] for row in read_rows(sample_dir, "benchmark")]
    assert not any(
        item in text for item in benchmark_items for text in decontaminated.values()
    )
    token_counts_df = pieces_df.groupBy("doc_id").sum("length")
    assert to_multiset(token_counts_df) == to_multiset(
        (n, len(reference_token_ids(text, 1)) // 4)
        for n, text in decontaminated.items()
    )


def test_every_stage_handles_edge_case_rows(spark, tiny_dir):
    sample_df = read_corpus_table(spark, tiny_dir, "documents").filter("doc_id > 8")
    corpus = with_conflicting_columns(sample_df).union(edge_case_documents(spark))
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        filtered_df = stage(spark, corpus, tiny_dir)
        assert filtered_df.dtypes == corpus.dtypes
        assert set(to_multiset(filtered_df.select(*CONFLICTING_COLUMNS))) == {
            tuple(CONFLICTING_COLUMNS)
        }
    assert pack_stage(spark, edge_case_documents(spark), tiny_dir).filter(
        "start = 0"
    ).count() == len(EDGE_CASE_ROWS)


def test_drops_boilerplate_only_documents_but_keeps_empty_documents(spark):
    texts = [f"menu\n{generate_text(n)}" for n in range(5)] + ["menu\n", "", None]
    corpus = documents(spark, [make_document(*item) for item in enumerate(texts)])
    expected = [make_document(n, generate_text(n)) for n in range(5)] + [
        make_document(6, ""),
        make_document(7, None),
    ]
    assert to_multiset(
        corpus_pipeline.strip_boilerplate(spark, corpus, "")
    ) == to_multiset(expected)


@pytest.mark.parametrize("n_edits", [0, 3])
def test_deduplicates_large_cluster_to_one_intact_document(spark, n_edits):
    originals = [generate_text(n, 500) for n in range(61)]
    texts = originals + [edited(originals[0], seed, n_edits) for seed in range(30)]
    corpus = documents(
        spark, [make_document(n, f"menu\n{text}") for n, text in enumerate(texts)]
    )
    stripped = corpus_pipeline.strip_boilerplate(spark, corpus, "").collect()
    assert to_multiset(stripped) == to_multiset(
        make_document(*item) for item in enumerate(texts)
    )
    deduplicated_df = corpus_pipeline.keep_one_of_each_class(
        spark, documents(spark, stripped), ""
    )
    assert to_multiset(deduplicated_df) == to_multiset(
        make_document(*item) for item in enumerate(originals)
    )


def test_handles_empty_inputs(spark, tiny_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet", "benchmark.parquet"):
        pq.write_table(pq.read_table(f"{tiny_dir}/{name}")[:0], tmp_path / name)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
