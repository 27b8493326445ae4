"""Generate embeddings for wine descriptions and search queries."""

from pyspark.sql import DataFrame, SparkSession

from cellarsync.functions.encoders import DEFAULT_ENCODER, Encoder
from cellarsync.functions.text import token_count
from cellarsync.functions.vectors import is_usable
from cellarsync.operators.audit import build_expected_entries
from cellarsync.operators.embedding import filter_indexable, with_vectors
from cellarsync.schemas import KEY
from cellarsync.sources.inputs import read_input
from cellarsync.sources.models import read_sentence_model
from cellarsync.sources.write_log import WriteLog


def index_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metadata stored with each vector, with nulls filled and numbers cast to float.

    Searches filter on these fields, avoiding a join back to the table.
    """
    return build_expected_entries(WriteLog.open(spark, data_dir).snapshot())


def embed_descriptions(
    spark: SparkSession, data_dir: str, encoder: Encoder = DEFAULT_ENCODER
) -> DataFrame:
    """Return the embedding and token count of each current description."""
    wines = with_vectors(
        filter_indexable(WriteLog.open(spark, data_dir).snapshot()), encoder=encoder
    )
    return wines.select(KEY, token_count("description").alias("n_tokens"), "vector")


def embed_with_sentence_model(
    spark: SparkSession, data_dir: str, model_dir: str
) -> DataFrame:
    """Embed each current description with the pretrained sentence model in `model_dir`."""
    encoder = read_sentence_model(spark, model_dir)
    return embed_descriptions(spark, data_dir, encoder).drop("n_tokens")


def embed_changed(
    spark: SparkSession, data_dir: str, encoder: Encoder = DEFAULT_ENCODER
) -> DataFrame:
    """Embed only the descriptions committed after the bookmark.

    Model inference is the expensive part of a sync, so other rows are filtered out first.
    """
    log = WriteLog.open(spark, data_dir)
    changes = filter_indexable(log.changes_since(log.bookmark()))
    return with_vectors(changes, encoder=encoder).select(KEY, "commit_time", "vector")


def embed_queries(
    spark: SparkSession, data_dir: str, encoder: Encoder = DEFAULT_ENCODER
) -> DataFrame:
    """Embed each search request's text and flag whether its vector is usable for search.

    `encoder` must match the one used for descriptions, or the distances are meaningless.
    """
    requests = read_input(spark, data_dir, "search_requests").filter(
        "query_text IS NOT NULL"
    )
    texts = requests.select("request_id", "query_text").distinct()
    encoded = with_vectors(texts, "query_text", encoder)
    return encoded.select("request_id", "vector", is_usable().alias("searchable"))
