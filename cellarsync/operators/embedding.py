"""Convert table rows to index rows: fill missing fields and embed the text on the executors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from cellarsync.functions.encoders import DEFAULT_ENCODER, EncodeFn, Encoder
from cellarsync.functions.matrices import to_vectors
from cellarsync.functions.pieces import iter_chunks
from cellarsync.schemas import VECTOR_WIDTH
from cellarsync.session import get_parallelism

# Placeholder stored in the index for a null country or variety.
UNKNOWN = "unknown"


def fill_missing_fields(rows: DataFrame) -> DataFrame:
    """Fill nulls and NaNs in the structured fields and cast numbers to float for the index."""
    string_exprs = {
        name: f"coalesce({name}, '{UNKNOWN}')" for name in ("country", "variety")
    }
    numeric_exprs = {
        name: f"float(coalesce(nanvl({name}, 0), 0))" for name in ("points", "price")
    }
    return rows.withColumns(
        {name: expr(sql) for name, sql in (string_exprs | numeric_exprs).items()}
    )


def filter_indexable(rows: DataFrame) -> DataFrame:
    """Keep rows with a non-null description. Empty descriptions are still indexed."""
    return rows.filter("description IS NOT NULL")


def embed_text(text: Column | str, encoder: Encoder = DEFAULT_ENCODER) -> Column:
    """Return the embedding of each text, or null for null input.

    The model is loaded once per task, and texts are deduplicated within each chunk. The job fails
    unless the model returns finite vectors of the index's dimension.
    """

    @arrow_udf("array<float>")
    def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = encoder.load()
        for chunk in iter_chunks(batches):
            texts = chunk.dictionary_encode()
            matrix = _encode_and_validate(
                encode, texts.dictionary.to_pylist(), encoder.batch_size
            )
            yield to_vectors(matrix).take(texts.indices)

    # Mark as nondeterministic so the optimizer never duplicates the UDF in a filter on its result.
    return embed.asNondeterministic()(text)


def _encode_and_validate(
    encode: EncodeFn, texts: list[str], batch_size: int
) -> np.ndarray:
    matrix = np.empty((len(texts), VECTOR_WIDTH), dtype=np.float32)
    for start in range(0, len(texts), batch_size):
        target = matrix[start : start + batch_size]
        vectors = np.asarray(encode(texts[start : start + batch_size]))
        if vectors.shape != target.shape:
            raise ValueError(
                f"the encoder returned shape {vectors.shape}, not {target.shape}"
            )
        target[:] = vectors
    if not np.isfinite(matrix).all():
        raise ValueError("the encoder returned a value that is not finite")
    return matrix


def with_vectors(
    rows: DataFrame, text: str = "description", encoder: Encoder = DEFAULT_ENCODER
) -> DataFrame:
    """Add or replace the `vector` column with the embedding of `text`.

    Repartitions first for expensive encoders: Spark sizes partitions by bytes, so a small change
    set would otherwise run as a few long tasks.
    """
    if encoder.is_costly:
        rows = rows.repartition(get_parallelism(rows.sparkSession))
    return rows.withColumn("vector", embed_text(text, encoder))


def index_rows(versions: DataFrame, encoder: Encoder = DEFAULT_ENCODER) -> DataFrame:
    """Convert table rows to index rows. A null description yields a null vector (a delete)."""
    return with_vectors(fill_missing_fields(versions), encoder=encoder)
