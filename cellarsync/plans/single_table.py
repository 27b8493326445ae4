"""A keyed table that stores each wine's vector inline, so there is no separate index to sync.

The trade-off is that every writer must run the embedding model and every search scans all vectors.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from cellarsync.functions.encoders import DEFAULT_ENCODER, Encoder
from cellarsync.operators import updates
from cellarsync.operators.embedding import with_vectors
from cellarsync.operators.keyed import never_broadcast
from cellarsync.operators.search import knn_search
from cellarsync.schemas import FIELDS, KEY, VECTOR_WIDTH
from cellarsync.session import checkpoint_df
from cellarsync.sources.keyed_table import COUNTRY_LAYOUT, KeyedTable
from cellarsync.sources.vector_index import VectorIndex

# `vector_source` is 'embedded', 'index' (copied from an existing index) or 'none'.
_VECTOR_TYPES = {"vector": "array<float>", "vector_source": "string"}

# Use salting instead of range partitioning, which would run the model twice.
_LAYOUT = replace(COUNTRY_LAYOUT, salt=f"pmod(hash({KEY}), 8)")


@dataclass(frozen=True)
class SearchableTable:
    spark: SparkSession
    path: str
    encoder: Encoder = DEFAULT_ENCODER

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(self.spark, self.path, _VECTOR_TYPES, _LAYOUT)

    def load(self, wines: DataFrame) -> str:
        """Overwrite the table with `wines`, one row per wine. Null text gets a null vector."""
        return self.table.load(self._embedded(wines))

    def migrate(self, wines: DataFrame, index: VectorIndex) -> str:
        """Like `load`, but reuse vectors from `index` where the key and description match.

        The table is published only if every wine is read back, with a full-width vector if it has
        a description.
        """
        index.require_encoder(self.encoder)
        stored_vectors = never_broadcast(
            index.entries.select(KEY, "description", "vector")
        )
        joined = checkpoint_df(wines.join(stored_vectors, [KEY, "description"], "left"))
        reused = joined.filter("vector IS NOT NULL").withColumn(
            "vector_source", lit("index")
        )
        rows = reused.unionByName(self._embedded(joined.filter("vector IS NULL")))
        width_constraint = (
            f"array_size(vector) <=> if(description IS NULL, NULL, {VECTOR_WIDTH})"
        )
        return self.table.load(rows, wines.count(), width_constraint)

    def edit(self, edits: DataFrame) -> str | None:
        """Commit each existing wine's latest edit, updating its text and vector atomically."""
        rows = updates.build_edited_rows(edits, self.table.snapshot_for(edits))
        return self.table.upsert(
            checkpoint_df(self._embedded(rows)), defer_rewrite=True
        )

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the `k` nearest wines for each query, with their current field values."""
        return knn_search(
            self.table.snapshot().select(KEY, *FIELDS, "vector"), queries, k
        )

    def _embedded(self, wines: DataFrame) -> DataFrame:
        vector_source = expr("if(description IS NULL, 'none', 'embedded')")
        return with_vectors(wines, encoder=self.encoder).withColumn(
            "vector_source", vector_source
        )
