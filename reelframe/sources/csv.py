"""Catalog delivered as CSV.

A delivery is a headed UTF-8 file with every non-null field double-quoted
and inner quotes doubled; fields may hold commas, tabs and newlines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelframe import schema as S
from reelframe.functions import list_literal
from reelframe.sources import store

# Whole-field texts that stand for a missing value in a delivered CSV.
NA_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "-NaN", "-nan", "NULL",
             "null", "None", "<NA>", "#N/A", "#NA")

CORRUPT = "_corrupt_record"


def read_catalog_csv(spark: SparkSession, path: str, schema: T.StructType = S.RAW_SCHEMA,
                     multiline: bool = True) -> tuple[DataFrame, DataFrame]:
    """Read a CSV delivery with a declared schema.

    Returns (rows, rejected): rows holds the parsed records with missing-value
    tokens turned into null; rejected holds the raw text of records that did
    not fit the schema, so they can be counted or quarantined instead of
    silently dropped; write or collect them (a bare count() would prune
    every column but the corrupt-record one, which Spark refuses on a raw
    scan).  multiline=True is needed when fields hold newlines; it
    makes each file one split, so large deliveries should arrive as many
    files.
    """
    read_schema = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType(), True)])
    parsed = (
        spark.read.schema(read_schema)
        .option("header", True)
        .option("multiLine", multiline)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("nullValue", None)
        .option("emptyValue", "")
        .option("enforceSchema", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    # A raw scan cannot be queried for the corrupt-record column alone, so
    # the first declared column is kept beside it.
    rejected = parsed.filter(F.col(CORRUPT).isNotNull()).select(schema.fields[0].name, CORRUPT)
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            c = F.when(c.isin(*NA_TOKENS), F.lit(None)).otherwise(c)
        cols.append(c.alias(field.name))
    rows = parsed.filter(F.col(CORRUPT).isNull()).select(*cols)
    return rows, rejected


def receive_catalog_csv(spark: SparkSession, path: str, quarantine: str,
                        schema: T.StructType = S.RAW_SCHEMA) -> DataFrame:
    """The parsed rows of a CSV delivery; the raw text of records that don't
    fit the schema is saved as the table at quarantine, to be mended."""
    rows, rejected = read_catalog_csv(spark, path, schema)
    store.save(rejected, quarantine)
    return rows


def write_catalog_csv(df: DataFrame, path: str) -> None:
    """Write a catalog as a headed CSV delivery: every field quoted, inner
    quotes doubled, surrounding whitespace kept.  Arrays are written as
    bracketed list literals and dates as ISO text, so text readers can
    restore them (see operators.columns.parse_tag_list)."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.ArrayType):
            c = list_literal(c)
        elif not isinstance(field.dataType, T.StringType):
            c = c.cast("string")
        cols.append(c.alias(field.name))
    (df.select(*cols).write.option("header", True).option("quoteAll", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def split_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of a CSV delivery with their original text: file, record
    (its number in the file, from 0, the header) and text.

    Files are read by lines, so one large file is shared by many tasks.  A line
    break belongs to a field where the number of quotes before it is odd; the
    counts of earlier parts of a file are added to those of each part.
    """
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"),
                     F.monotonically_increasing_id().alias("line"), "value")
             .withColumn("quotes", F.length("value") - F.length(F.replace("value", F.lit('"'))))).checkpoint()
    so_far = Window.partitionBy("file", "part").orderBy("line")
    lines = lines.withColumn("odd", F.sum("quotes").over(so_far) % 2)
    parts = lines.groupBy("file", "part").agg(
        (F.sum("quotes") % 2).alias("odd_after"), F.count_if(F.col("odd") == 0).alias("ends_even"), F.count_if(F.col("odd") == 1).alias("ends_odd"))
    earlier = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("flip", F.coalesce(F.sum("odd_after").over(earlier), F.lit(0)) % 2)
    ends = F.when(F.col("flip") == 0, F.col("ends_even")).otherwise(F.col("ends_odd"))
    parts = parts.withColumn("ends", ends).select("file", "part", "flip", F.coalesce(F.sum("ends").over(earlier), F.lit(0)).alias("before"))
    # One row per part of a file.
    placed = lines.join(F.broadcast(parts), ["file", "part"]).withColumn("end", (F.col("odd") == F.col("flip")).cast("int"))
    number = F.col("before") + F.coalesce(F.sum("end").over(so_far.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    own = F.array_sort(F.collect_list(F.struct("part", "line", "value")))
    return (placed.withColumn("record", number).groupBy("file", "record").agg(own.alias("own"))
            .select("file", "record", F.array_join("own.value", "\n").alias("text")))


def intake(records: DataFrame, schema: T.StructType = S.RAW_SCHEMA) -> tuple[DataFrame, DataFrame]:
    """Parse the records of split_records(): (accepted, quarantined).

    accepted has the schema's columns, missing-value tokens as null.
    quarantined has the first field, reason and the record's text; reason is
    'field_count' where the number of fields is wrong, else 'bad_number' where
    a number can't be read.  Each record but the header is in one of them.
    """
    # Commas outside quoted fields; doubled quotes look like two fields side by side.
    fields = F.length(F.regexp_replace(F.regexp_replace("text", '"[^"]*+"', ""), "[^,]", "")) + 1
    read = T.StructType([*schema.fields, T.StructField(CORRUPT, T.StringType())])
    options = {"quote": '"', "escape": '"', "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "emptyValue": "",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "maxCharsPerColumn": "-1"}
    parsed = (records.filter((F.col("record") > 0) & (F.col("text") != ""))
              .select("text", fields.alias("n"), F.from_csv("text", read.simpleString()[7:-1].replace(":", " "), options).alias("r")))
    reason = F.when(F.col("n") != len(schema), "field_count").when(F.col(f"r.{CORRUPT}").isNotNull(), "bad_number")

    def value(field: T.StructField) -> Column:
        c = F.col(f"r.{field.name}")
        if isinstance(field.dataType, T.StringType):
            c = F.when(c.isin(*NA_TOKENS), F.lit(None)).otherwise(c)
        return c.alias(field.name)

    judged = parsed.withColumn("reason", reason)
    return (judged.filter("reason IS NULL").select(*map(value, schema.fields)),
            judged.filter("reason IS NOT NULL").select(value(schema.fields[0]), "reason", "text"))


def take_in(spark: SparkSession, path: str, base: str, schema: T.StructType = S.RAW_SCHEMA) -> DataFrame:
    """Take in a CSV delivery: save its accepted records as the table
    base/accepted and the others with their text as base/quarantined, for
    return to the sender.  Returns the quarantined records' ids and reasons."""
    accepted, quarantined = intake(split_records(spark, path), schema)
    store.save(accepted, f"{base}/accepted")
    store.save(quarantined, f"{base}/quarantined")
    return store.load(spark, f"{base}/quarantined").select(schema.fields[0].name, "reason")
