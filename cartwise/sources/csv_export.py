"""The basket export as CSV files, read with a declared schema.

``<folder>/<table>.csv`` is a file or a folder of part files, each with a
header.  Fields with commas, quotes or line breaks are quoted and inner quotes
doubled; an empty field is null and ``""`` is empty text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.sources.raw import RAW_TABLES, RawTables

LINE_SCHEMA = "order_id bigint, product_id bigint, add_to_cart_order smallint, reordered smallint"
CSV_SCHEMAS = {
    "departments": "department_id bigint, department string",
    "aisles": "aisle_id bigint, aisle string",
    "products": "product_id bigint, product_name string, aisle_id bigint, department_id bigint",
    "shop_orders": "order_id bigint, user_id bigint, eval_set string, order_number smallint, order_dow smallint, "
                   "order_hour_of_day smallint, days_since_prior_order string",
    "order_products_prior": LINE_SCHEMA,
    "order_products_train": LINE_SCHEMA,
}
MALFORMED = "_malformed_row"
# Stands for null while parsing, so that a quoted empty field stays empty text.
NO_VALUE = "\x00"


def read_typed_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows of a CSV with header, plus file_name and the raw text of malformed rows.

    A row is malformed if its number of fields differs from the schema's or an
    integer column holds anything but an integer that fits; its raw text is then in
    ``_malformed_row``, which is null for all other rows.
    """
    return (
        spark.read.schema(f"{schema}, {MALFORMED} string")
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", MALFORMED)
        .option("multiLine", True)
        .option("lineSep", "\n")
        .option("escape", '"')
        .option("nullValue", NO_VALUE)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
        .withColumn("file_name", F.col("_metadata.file_path"))
    )


def stage_csv_export(spark: SparkSession, csv_dir: str, out_dir: str) -> tuple[RawTables, DataFrame]:
    """Parse all six CSVs once and store them under ``out_dir``.

    Returns the well-formed rows as raw tables, and the malformed ones with
    table_name, file_name and raw_text, which are also written to
    ``<out_dir>/malformed_rows``.
    """
    good, bad = {}, None
    for name in RAW_TABLES:
        path = f"{out_dir}/parsed/{name}"
        read_typed_csv(spark, f"{csv_dir.rstrip('/')}/{name}.csv", CSV_SCHEMAS[name]).write.mode("overwrite").parquet(path)
        parsed = spark.read.parquet(path)
        good[name] = parsed.where(F.col(MALFORMED).isNull()).drop(MALFORMED, "file_name")
        rows = parsed.where(F.col(MALFORMED).isNotNull()).select(
            F.lit(name).alias("table_name"), "file_name", F.col(MALFORMED).alias("raw_text")
        )
        bad = rows if bad is None else bad.unionByName(rows)
    bad.write.mode("overwrite").parquet(f"{out_dir}/malformed_rows")
    return RawTables(**good), spark.read.parquet(f"{out_dir}/malformed_rows")
