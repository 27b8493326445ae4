from pyspark.sql.functions import xxhash64

from cellarsync.llm.rows import sample_by_hash
from cellarsync.llm.settings import (
    ARROW_BATCH_BYTES,
    ARROW_BATCH_BYTES_KEY,
    configure_arrow_batch_size,
)


def test_sample_by_hash_returns_rows_with_smallest_hashes(spark):
    df = spark.range(20_000)
    assert sample_by_hash(df, 50, "id").collect() == df.orderBy(xxhash64("id")).take(50)
    assert sample_by_hash(spark.range(7), 50, "id").count() == 7


def test_arrow_batch_size_respects_session_override(spark):
    session = spark.newSession()
    configure_arrow_batch_size(session)
    assert session.conf.get(ARROW_BATCH_BYTES_KEY) == str(ARROW_BATCH_BYTES)
    session.conf.set(ARROW_BATCH_BYTES_KEY, "1g")
    configure_arrow_batch_size(session)
    assert session.conf.get(ARROW_BATCH_BYTES_KEY) == "1g"
