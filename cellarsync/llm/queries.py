"""Corpus jobs with production settings, each run over the full tables in a data directory.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality),
`benchmark` (item_id, text) and `pages` (page_id, url, html), each as `<name>.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit

from cellarsync.llm.chat_digests import digest_transcripts
from cellarsync.llm.chat_format import format_conversations
from cellarsync.llm.decontamination import flag_contaminated
from cellarsync.llm.jaccard_join import jaccard_join
from cellarsync.llm.line_dedup import (
    drop_boilerplate_lines,
    extract_host,
    extract_visible_text,
)
from cellarsync.llm.packing import pack_documents, explode_pieces
from cellarsync.llm.quality_classifier import ACCEPTANCE_THRESHOLD, QualityClassifier
from cellarsync.llm.quality_rules import apply_quality_rules
from cellarsync.llm.reply_trees import build_reply_chains
from cellarsync.llm.rows import read_corpus_table, text_or_empty
from cellarsync.llm.secret_scan import SecretScanner, find_frequent_words
from cellarsync.llm.settings import configure_arrow_batch_size
from cellarsync.llm.sharding import ShardTree, write_shards
from cellarsync.llm.token_files import TokenFiles
from cellarsync.llm.tokenizing import DocumentEncoder, resolve_tokenizer_path
from cellarsync.session import new_workspace

VOCABULARY = "word_bpe_49k.json"
STREAM_END_ID = 2
SEQUENCE_END_ID = 1
SHARD_COUNT = 8

# Exclude language and source so that a document's origin does not affect its score.
QUALITY_METADATA = ("floor(log2(n_chars))",)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document and flag those whose labels were held out from training."""
    documents = _read_documents(spark, data_dir)
    classifier = fit_quality_classifier(
        documents, read_corpus_table(spark, data_dir, "labels")
    )
    predicted = (col("score") >= ACCEPTANCE_THRESHOLD).cast("int").alias("predicted")
    scored = classifier.scored(documents)
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of direct matches."""
    return jaccard_join(_read_documents(spark, data_dir)).drop("n_rows")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that leak a benchmark item."""
    documents = _read_documents(spark, data_dir)
    return flag_contaminated(documents, read_corpus_table(spark, data_dir, "benchmark"))


def token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, length and checksum."""
    documents = _read_documents(spark, data_dir)
    encoder = DocumentEncoder.from_file(
        spark, resolve_tokenizer_path(VOCABULARY), STREAM_END_ID
    )
    tokenized = TokenFiles.write(
        documents, encoder, new_workspace(spark, "tokens")
    ).documents()
    return tokenized.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to shards and read back each document's shard assignment and checksum.

    `grown_shard` is the document's assignment if one more shard were added.
    """
    text_bytes = text_or_empty().cast("binary")
    digests = {
        "size": length(text_bytes).cast("bigint") + 1,
        "text_crc32": crc32(text_bytes),
    }
    documents = _read_documents(spark, data_dir)
    tree = ShardTree.regular(SHARD_COUNT)
    expanded_tree = ShardTree.regular(SHARD_COUNT + 1)
    sharded = write_shards(
        documents, tree, new_workspace(spark, "shards"), ties=[*digests.values()]
    )
    return sharded.withColumns(digests).select(
        "doc_id",
        *digests,
        lit("key").alias("law"),
        "shard",
        "slot",
        expanded_tree.shard_of(col("doc_id")).alias("grown_shard"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into training sequences and return the position of each document piece."""
    return pack_and_list_pieces(_read_documents(spark, data_dir)).drop("ids")


def outlier_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether they are typical of its language and source."""
    return apply_quality_rules(_read_documents(spark, data_dir))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines from each document, using `source` as its host."""
    documents = _read_documents(spark, data_dir).select("doc_id", "source", "text")
    return drop_boilerplate_lines(documents, col("source"))


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's visible text and remove per-host boilerplate (menus, notices, footers)."""
    pages = read_corpus_table(spark, data_dir, "pages").select(
        "page_id",
        extract_host(col("url")).alias("host"),
        extract_visible_text(col("html")).alias("text"),
    )
    return drop_boilerplate_lines(pages, col("host"), id_column="page_id")


def fit_quality_classifier(
    documents: DataFrame, labels: DataFrame
) -> QualityClassifier:
    """Train on 75% of the labels, holding out the rest for evaluation."""
    return QualityClassifier.fit(
        documents, labels.filter(~_is_held_out()), QUALITY_METADATA
    )


def pack_and_list_pieces(documents: DataFrame) -> DataFrame:
    """Pack `documents` in the shared directory and return each piece's token ids and checksum."""
    spark = documents.sparkSession
    encoder = DocumentEncoder.from_file(
        spark, resolve_tokenizer_path(VOCABULARY), SEQUENCE_END_ID
    )
    pieces = explode_pieces(
        pack_documents(documents, encoder, new_workspace(spark, "sequences"))
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def train_and_scan_secrets(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Train a secret scanner on labelled `findings` and scan `documents`, using `source` as the path."""
    scanner = SecretScanner.fit(findings, find_frequent_words(documents))
    return scanner.scan(documents, col("source"))


def format_and_digest_turns(turns: DataFrame) -> DataFrame:
    """Format a chat log (conv_id, turn, role, text) and return digests of the parsed transcripts."""
    configure_arrow_batch_size(turns.sparkSession)
    return digest_transcripts(format_conversations(build_reply_chains(turns))).drop(
        "branch"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    configure_arrow_batch_size(spark)
    return read_corpus_table(spark, data_dir, "documents")


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
