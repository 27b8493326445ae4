"""Parse, validate and deduplicate the records of the CSV review export.

Input is one row per record, with `record_id`, `file_name` and `csv_text`. Records are deduplicated
by wine id, keeping the one with the highest `record_id`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    from_csv,
    inline_outer,
    isnull,
    when,
)

from cellarsync.functions.text import parse_decimal, parse_integer
from cellarsync.operators.keyed import latest_per_key, salted_join
from cellarsync.schemas import KEY, WINE_COLUMNS
from cellarsync.session import checkpoint_with_metrics, checkpoint_df

# The export's header line. Its first field, the wine id, has no name.
HEADER = ",country,description,designation,points,price,province,variety,winery"
CSV_FIELDS = ("raw_id", *HEADER.split(",")[1:])
CSV_SCHEMA = ", ".join(f"{name} string" for name in CSV_FIELDS)

# Quotes are escaped only by doubling them.
CSV_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

_REVIEW_COLUMNS = (*WINE_COLUMNS, "record_id", "file_name")
_VALUE_KINDS = ("null", "whole", "decimal", "text")


def filter_data_records(records: DataFrame) -> DataFrame:
    """Filter out empty records and header lines."""
    return records.filter(_is_data_record())


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each record into nine string columns, with empty fields as null. Skip headers."""
    return _split_csv_fields(filter_data_records(records)).drop("csv_text")


def clean_reviews(records: DataFrame) -> DataFrame:
    """Return each wine's latest record that has an id, a country and a description."""
    return _get_latest_valid_records(_validate_records(records))


def clean_reviews_with_counts(records: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the `clean_reviews` result, the input record count and the invalid record count.

    The parsed records are checkpointed, so reusing the result does not parse them again.
    """
    validated = _validate_records(filter_data_records(records)).select(
        *_REVIEW_COLUMNS, "reason"
    )
    checkpointed, (n_read, n_invalid) = checkpoint_with_metrics(
        validated, count("*"), count("reason")
    )
    return _get_latest_valid_records(checkpointed), n_read, n_invalid


def count_outcomes_by_file(records: DataFrame) -> DataFrame:
    """Count each file's records by outcome: dropped, superseded by a later record, or loaded."""
    per_wine = (
        _validate_records(records)
        .groupBy("file_name", expr(f"if(reason IS NULL, {KEY}, NULL)").alias(KEY))
        .agg(count_if("holds_data").alias("n"), F.max("record_id").alias("last_record"))
    )
    is_latest = col("last_record") == F.max("last_record").over(Window.partitionBy(KEY))
    return (
        per_wine.withColumn("wins", col(KEY).isNotNull() & is_latest)
        .groupBy("file_name")
        .agg(
            F.sum("n").alias("records_in"),
            expr(f"sum(if({KEY} IS NULL, n, 0))").alias("dropped"),
            expr(f"sum(if({KEY} IS NULL, 0, n)) - count_if(wins)").alias("superseded"),
            count_if("wins").alias("loaded"),
        )
    )


def find_rejected_records(records: DataFrame) -> DataFrame:
    """Return the raw records excluded from a load, each with its rejection reason."""
    validated = checkpoint_df(
        _validate_records(records)
        .filter("holds_data")
        .select("record_id", KEY, "reason")
    )
    valid = validated.filter("reason IS NULL").drop("reason")
    duplicate_keys = (
        valid.groupBy(KEY)
        .agg(
            F.min("record_id").alias("first_record"),
            F.max("record_id").alias("last_record"),
        )
        .filter("first_record < last_record")
    )
    superseded = (
        salted_join(valid, duplicate_keys, [KEY], spread_by="record_id")
        .filter("record_id < last_record")
        .selectExpr("record_id", "'superseded' AS reason")
    )
    reasons = validated.filter("reason IS NOT NULL").drop(KEY).unionByName(superseded)
    return records.join(reasons, "record_id").select(
        "record_id", "file_name", "reason", "csv_text"
    )


def infer_types(parsed_records: DataFrame) -> DataFrame:
    """Count each parsed field's values by kind and infer the narrowest type that fits."""
    kinds = parsed_records.select(
        *(_value_kind(name).alias(name) for name in CSV_FIELDS)
    )
    counts_sql = ", ".join(_kind_counts_sql(name) for name in CSV_FIELDS)
    return (
        kinds.selectExpr(f"array({counts_sql}) AS fields")
        .selectExpr("inline(fields)")
        .selectExpr(
            "*",
            """CASE WHEN text_values > 0 OR whole_values + decimal_values = 0 THEN 'string'
                    WHEN decimal_values > 0 THEN 'double'
                    ELSE 'bigint' END AS inferred_type""",
        )
    )


def _value_kind(name: str) -> Column:
    return (
        when(isnull(name), "null")
        .when(isnull(parse_decimal(name)), "text")
        .when(isnull(parse_integer(name)), "decimal")
        .otherwise("whole")
    )


def _kind_counts_sql(name: str) -> str:
    counts = ", ".join(
        f"count_if({name} = '{kind}') AS {kind}_values" for kind in _VALUE_KINDS
    )
    return f"struct('{name.removeprefix('raw_')}' AS field_name, {counts})"


def _get_latest_valid_records(validated: DataFrame) -> DataFrame:
    valid = validated.filter("reason IS NULL").select(*_REVIEW_COLUMNS)
    return latest_per_key(valid, order=["record_id"])


def _is_data_record() -> Column:
    return ~col("csv_text").isin("", HEADER)


def _split_csv_fields(records: DataFrame) -> DataFrame:
    # Expand the struct with a generator so downstream filters don't re-parse the record per field.
    fields = from_csv("csv_text", CSV_SCHEMA, CSV_OPTIONS)
    return records.select("*", inline_outer(array(fields)))


def _validate_records(records: DataFrame) -> DataFrame:
    """Parse records into typed columns and add `reason`: the first failed check, or null."""
    typed = _split_csv_fields(records).withColumns(
        {
            KEY: parse_integer("raw_id"),
            "points": parse_decimal("points"),
            "price": parse_decimal("price"),
            "holds_data": _is_data_record(),
        }
    )
    return typed.selectExpr(
        "*",
        f"""CASE WHEN {KEY} IS NULL THEN 'bad_id'
                 WHEN country IS NULL THEN 'no_country'
                 WHEN description IS NULL THEN 'no_description' END AS reason""",
    )
