"""Reading landed inputs with explicit schemas.

Every reader takes a path (any Spark-readable location: a file, a folder or a
glob) and returns a DataFrame with the schema in :mod:`touchline.schemas`.
Fields not in the schema are never read, so Parquet inputs only decode the
columns a job uses.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from touchline import schemas

#: Schema of each landed table, by its stored name.
TABLE_SCHEMAS: dict[str, StructType] = {
    "match_docs": schemas.MATCH_DOC,
    "player_docs": schemas.PLAYER_DOC,
    "team_docs": schemas.TEAM_DOC,
    "feed_pages": schemas.FEED_PAGE,
    "league_list": schemas.LEAGUE,
    "quality_checks": schemas.QUALITY_CHECK,
    "team_watchlist": schemas.TEAM_WATCHLIST,
    "player_watchlist": schemas.PLAYER_WATCHLIST,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a landed table ``name`` stored as Parquet under ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read landed table ``name`` (Parquet) from ``data_dir`` with its schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def _read(spark: SparkSession, path: str, schema: StructType, fmt: str) -> DataFrame:
    """``json``: a record, or an array of records, on every line.  ``json_document``: one record or array for each file, on any number of lines.

    A record that can't be read fails the job instead of becoming a row of
    NULLs.  So does a file that goes on after its one document.
    """
    if fmt == "json":
        return spark.read.schema(schema).option("mode", "FAILFAST").json(path)
    if fmt == "json_document":
        # In brackets, a second document is an error; the parser would skip it otherwise.
        text = F.concat(F.lit("["), "value", F.lit("]"))
        parsed = lambda kind: F.from_json(text, kind, {"mode": "FAILFAST"})
        records = F.when(F.col("value").rlike(r"^\s*\["), F.flatten(parsed(ArrayType(ArrayType(schema))))).otherwise(parsed(ArrayType(schema)))
        return spark.read.text(path, wholetext=True).where(F.col("value").rlike(r"\S")).select(F.inline(records))
    return spark.read.schema(schema).format(fmt).load(path)


def scan_matches(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """Match documents, one row per document."""
    return _read(spark, path, schemas.MATCH_DOC, fmt)


def scan_players(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """Player documents; an array gives one row per season record."""
    return _read(spark, path, schemas.PLAYER_DOC, fmt)


def scan_teams(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """Team documents; objects and arrays both read."""
    return _read(spark, path, schemas.TEAM_DOC, fmt)


def scan_id_list(spark: SparkSession, path: str, column: str) -> DataFrame:
    """A headed one-column CSV of ids (a team or player watch list)."""
    schema = StructType.fromJson(
        {"type": "struct", "fields": [{"name": column, "type": "long", "nullable": True, "metadata": {}}]}
    )
    return spark.read.schema(schema).option("header", True).csv(path)


def scan_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Records of JSON files in any of the usual layouts, which may be mixed: columns of ``schema``, ``file`` and ``unreadable``.

    A file holds objects or arrays on single lines, or one object or array on
    several.  A document on several lines neither starts nor ends with a
    complete line, so the first and last line tell which it is; only its lines
    are brought together.  What doesn't parse, or doesn't fit ``schema``, is not
    dropped: its text stands in ``unreadable``, which is null for all other rows.
    """
    place = F.struct("_metadata.file_block_start", F.monotonically_increasing_id().alias("line"))
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"), place.alias("place")).where(F.col("value").rlike(r"\S"))

    def complete(text) -> Column:
        # In brackets, text after the first value is an error; the parser would skip it otherwise.
        parsed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")
        return F.when(F.ltrim(text).rlike(r"^[\[{]") & (F.size(parsed) == 1), parsed[0])

    # Only names of files are broadcast, which Spark's driver lists anyhow; the text of single lines never moves.
    ends = lines.groupBy("file").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    edges = lines.join(F.broadcast(ends), "file").where(F.col("place").isin(F.col("first"), F.col("last")))
    documents = F.broadcast(edges.groupBy("file").agg(F.bool_or(complete(F.col("value")).isNotNull()).alias("by_line")).where(~F.col("by_line")).select("file"))
    together = lines.join(documents, "file", "left_semi").groupBy("file").agg(F.array_sort(F.collect_list(F.struct("place", "value"))).alias("lines"))
    text = F.array_join("lines.value", "\n")
    by_line = complete(text).isNull() & F.forall("lines.value", lambda v: F.ltrim(v).rlike(r"^[\[{]"))
    documents_text = together.select("file", F.explode(F.when(by_line, F.col("lines.value")).otherwise(F.array(text))).alias("value"))
    texts = lines.join(documents, "file", "left_anti").select("file", "value").unionByName(documents_text)

    value = complete(F.col("value"))
    members = F.transform(F.coalesce(F.try_variant_get(value, "$", "array<variant>"), F.array(value)), lambda v: F.struct(F.to_json(v).alias("text"), F.lit(True).alias("good")))
    rejected = F.array(F.struct(F.col("value").alias("text"), F.lit(False).alias("good")))
    # All in the generator: an expression beside it would parse the whole document again for each of its records.
    records = texts.select("file", F.explode(F.when(value.isNotNull(), members).otherwise(rejected)).alias("m")).select("file", "m.*")
    with_text = StructType([*schema.fields, StructField("_unreadable", StringType())])
    record = F.when(F.col("good"), F.from_json("text", with_text, {"columnNameOfCorruptRecord": "_unreadable"}))
    parsed = records.select("file", "text", record.alias("r"))
    return parsed.select(*(F.col("r")[f.name].alias(f.name) for f in schema.fields), "file", F.when(F.col("r").isNull(), F.col("text")).otherwise(F.col("r._unreadable")).alias("unreadable"))
