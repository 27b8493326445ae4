"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir), where `docs` is the previous stage's output and `sf_dir` is
the input table directory. Every stage but the last preserves the columns of `docs`, including extra
columns of any name. All stages process texts of any length without truncation and return an empty
result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from cellarsync.llm.decontamination import drop_contaminated
from cellarsync.llm.jaccard_join import drop_near_duplicates
from cellarsync.llm.line_dedup import drop_boilerplate_lines
from cellarsync.llm.queries import fit_quality_classifier, pack_and_list_pieces
from cellarsync.llm.rows import read_corpus_table
from cellarsync.llm.settings import configure_arrow_batch_size
from cellarsync.session import create_session, new_workspace


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on `labels`.

    If there are no labels, all documents are rejected. Null text is scored as an empty string.
    Duplicate rows and rows with null ids are scored normally.
    """
    configure_arrow_batch_size(spark)
    return fit_quality_classifier(
        docs, read_corpus_table(spark, sf_dir, "labels")
    ).accepted(docs)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that are frequent within a source, and drop documents left blank as a result.

    `n_chars` is recomputed from the cleaned text. Rows with no lines removed, such as those with no
    text or source, pass through unchanged. Exact and near duplicates count as one page, so their
    text is preserved for the deduplication stage that follows.
    """
    pages_df = docs.select("doc_id", "source", "text", struct("*").alias("row"))
    cleaned_df = drop_boilerplate_lines(pages_df, col("source"))
    has_dropped_lines = col("n_lines_dropped") > 0
    n_chars = length("text").cast(docs.schema["n_chars"].dataType)
    updated_row = (
        col("row").withField("text", col("text")).withField("n_chars", n_chars)
    )
    output_row = when(has_dropped_lines, updated_row).otherwise(col("row"))
    filtered_df = cleaned_df.filter(~has_dropped_lines | col("text").rlike(r"\S"))
    return filtered_df.select(output_row.alias("row")).select("row.*")


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id per cluster.

    Null and blank texts form a single cluster. Rows with a null id are kept.
    """
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text overlaps a `benchmark` item. Rows with null or empty text are kept."""
    configure_arrow_batch_size(spark)
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences and return each piece with its ids. Null text counts as empty."""
    configure_arrow_batch_size(spark)
    return pack_and_list_pieces(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", strip_boilerplate),
    ("jaccard_join", keep_one_of_each_class),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each stage's output to the shared directory."""
    workspace = new_workspace(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{workspace}/{name}")
        docs = spark.read.parquet(f"{workspace}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--data", required=True, help="a folder with the input tables")
    parser.add_argument(
        "--output", required=True, help="a new folder for the pieces, as Parquet"
    )
    args = parser.parse_args()
    run(create_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
