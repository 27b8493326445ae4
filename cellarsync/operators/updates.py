"""Convert edits and new exports into complete rows that supersede the stored ones on upsert."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, lit

from cellarsync.operators.keyed import latest_per_key
from cellarsync.schemas import FIELDS, KEY, WINE_COLUMNS

# Added to the current version's `ts` to get the edited row's `ts`.
EDIT_TS_STEP = 1000


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest edit with a non-null description for each wine."""
    return latest_per_key(
        edits.filter("new_description IS NOT NULL"), order=["edit_id"]
    )


def build_edited_rows(edits: DataFrame, current: DataFrame) -> DataFrame:
    """Return each edited wine's current row with its new description. Unknown wines are ignored."""
    return (
        get_latest_edits(edits)
        .join(current, KEY)
        .selectExpr(
            KEY,
            *FIELDS,
            "new_description AS description",
            f"ts + {EDIT_TS_STEP} AS ts",
            "edit_id",
        )
    )


def detect_export_changes(
    export: DataFrame,
    current: DataFrame,
    load_time: int,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return exported wines that are new or differ from `current`, treating NaN as null.

    Their `ts` is the load time, or the stored `ts` plus one if a writer's clock ran ahead.
    """
    compared_columns = [
        "country",
        "variety",
        "nanvl(points, NULL)",
        "nanvl(price, NULL)",
        "description",
    ]
    compared_columns += [name for name in extra_columns if name in current.columns]
    values_struct = f"struct({', '.join(compared_columns)})"
    stored = current.selectExpr(KEY, "ts AS stored_ts", f"{values_struct} AS stored")
    return (
        export.join(stored, KEY, "left")
        .filter(f"{values_struct} IS DISTINCT FROM stored")
        .select(
            *WINE_COLUMNS,
            *extra_columns,
            greatest(lit(load_time), "stored_ts", expr("try_add(stored_ts, 1)")).alias(
                "ts"
            ),
            expr("if(stored_ts IS NULL, 'insert', 'update')").alias("outcome"),
            expr("description IS DISTINCT FROM stored.description").alias(
                "text_changed"
            ),
        )
    )


def classify_upsert_outcomes(after: DataFrame, before: DataFrame) -> DataFrame:
    """Add an `outcome` column to the post-upsert snapshot: 'inserted', 'updated' or 'kept'."""
    previous_commits = before.selectExpr(KEY, "commit_time AS earlier_commit")
    return after.join(previous_commits, KEY, "left").selectExpr(
        *after.columns,
        """CASE WHEN earlier_commit IS NULL THEN 'inserted'
                WHEN earlier_commit != commit_time THEN 'updated'
                ELSE 'kept' END AS outcome""",
    )
