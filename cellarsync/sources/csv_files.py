"""Read a directory of CSV files as one row per record.

In multiline mode, Spark's CSV reader processes each file in a single task. This module instead
reads files as lines, in splits, and reassembles the lines of each record. That works because only
a line with an odd number of quotes can open or close a multiline record.
"""

import csv
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    from_csv,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    row_number,
    sort_array,
    struct,
    when,
)

from cellarsync.operators.reviews import CSV_FIELDS, CSV_OPTIONS, HEADER
from cellarsync.session import checkpoint_df

# Two stray quotes could turn a whole file into one record. A read fails if the total size of the
# splits that lie entirely inside one quoted field exceeds this limit.
MAX_QUOTED_BYTES = 64 << 20

_SPLIT = ["path", "split_start"]

# Distinguishes a header, which must include the `description` field, from a data record.
_NAMES_FIELDS = re.compile(r',"?description"?(,|\Z)')


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Return the `record_id`, `file_name` and `csv_text` of every record.

    IDs increase by file name and position. All files must share the same header. If it is not the
    standard header, fields are mapped to the standard order by name, and the first field is treated
    as the wine ID.
    """
    records = checkpoint_df(_assemble_records(spark.read.text(path, lineSep="\n")))
    first = records.orderBy("record_id").first()
    if (
        first is None
        or first.csv_text == HEADER
        or not _NAMES_FIELDS.search(first.csv_text)
    ):
        return records
    return records.withColumn("csv_text", _reorder_csv_fields(first.csv_text))


def _assemble_records(text: DataFrame) -> DataFrame:
    lines = text.select(
        "value",
        "_metadata.file_name",
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("position"),
        expr("""(octet_length(value) - octet_length(replace(value, '"'))) & 1""").alias(
            "odd"
        ),
    )
    split_window = Window.partitionBy(*_SPLIT).orderBy("position")
    numbered_lines = lines.join(_compute_split_offsets(lines), _SPLIT).select(
        "value",
        "file_name",
        "path",
        "odd",
        (col("lines_before") + row_number().over(split_window)).alias("record_id"),
        (col("odd_before") + F.sum("odd").over(split_window) - col("odd")).alias(
            "odd_before"
        ),
    )
    is_multiline = expr("odd = 1 OR odd_before & 1 = 1")
    multiline_df = (
        numbered_lines.filter(is_multiline)
        .groupBy("path", "file_name", expr("odd_before DIV 2"))
        .agg(sort_array(collect_list(struct("record_id", "value"))).alias("lines"))
        .select(
            expr("lines[0].record_id"), "file_name", array_join("lines.value", "\n")
        )
    )
    single_line_df = numbered_lines.filter(~is_multiline).select(
        "record_id", "file_name", "value"
    )
    return single_line_df.union(multiline_df).select(
        "record_id", "file_name", regexp_replace("value", r"\r\z", "").alias("csv_text")
    )


def _compute_split_offsets(lines: DataFrame) -> DataFrame:
    """Count the lines preceding each split in all files and the odd-quote lines in its own file."""
    splits = lines.groupBy(*_SPLIT).agg(
        count("*").alias("n"),
        F.sum("odd").alias("n_odd"),
        F.sum(octet_length("value") + 1).alias("size"),
    )
    offsets = splits.selectExpr(
        *_SPLIT,
        "if(n_odd = 0, size, 0) AS unbroken",
        "sum(n) OVER (ORDER BY path, split_start) - n AS lines_before",
        """if(sum(n_odd) OVER (PARTITION BY path) & 1 = 0,
              sum(n_odd) OVER (PARTITION BY path ORDER BY split_start) - n_odd,
              raise_error('a quote is never closed in ' || path)) AS odd_before""",
    )
    quoted_bytes = (
        "(odd_before & 1) * sum(unbroken) OVER (PARTITION BY path, odd_before)"
    )
    size_error = "raise_error('a quoted field is implausibly long in ' || path)"
    size_check = f"if({quoted_bytes} <= {MAX_QUOTED_BYTES}, odd_before, {size_error}) AS odd_before"
    return offsets.selectExpr(*_SPLIT, "lines_before", size_check)


def _reorder_csv_fields(header: str) -> Column:
    field_names = [CSV_FIELDS[0], *next(csv.reader([header]))[1:]]
    schema = ", ".join(f"field_{i} string" for i in range(len(field_names)))
    parsed = from_csv("csv_text", schema, CSV_OPTIONS)

    def quote_field(name: str) -> Column:
        if name not in field_names:
            return lit("")
        escaped = replace(
            parsed[f"field_{field_names.index(name)}"], lit('"'), lit('""')
        )
        return concat_ws("", lit('"'), escaped, lit('"'))

    return (
        when(col("csv_text") == header, HEADER)
        .when(col("csv_text") == "", "")
        .otherwise(concat_ws(",", *map(quote_field, CSV_FIELDS)))
    )
