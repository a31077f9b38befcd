"""Check table spec documents before they reach the catalog.

A spec is a UTF-8 JSON object naming ``database_name``, ``table_name``,
``s3_location`` and ``columns`` (objects with ``Name`` and ``Type``).  JSON
parsing and the structural checks run as Spark expressions over all specs;
column types are checked once per distinct type text by Spark's own type
parser.
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.functions.parse import parse_to

SPEC_SCHEMA = (
    "database_name string, table_name string, s3_location string, "
    "columns array<struct<Name: string, Type: string>>"
)
REQUIRED = ("database_name", "table_name", "s3_location", "columns")

# Type names that need no parser, with the name Spark prints for each.
PLAIN_TYPES = {
    "boolean": "boolean", "tinyint": "tinyint", "smallint": "smallint", "int": "int", "integer": "int", "bigint": "bigint",
    "float": "float", "real": "float", "double": "double", "string": "string", "binary": "binary", "date": "date",
}


# Types that a text column may turn out to have, narrowest first.
CANDIDATES = {"int": T.IntegerType(), "bigint": T.LongType(), "double": T.DoubleType(), "date": T.DateType()}


def propose_columns(feed: DataFrame, share: float = 0.9) -> DataFrame:
    """``(position, column_name, column_type, converting_share)`` for a feed of text columns.

    The type is the first of int, bigint, double and date to which at least ``share``
    of the column's values convert by the strict rules of ``functions.parse``, else
    string.  NULLs are no values, repeats count.  One aggregation, combined before it is
    shuffled, counts for all columns and types at once.
    """
    counts = []
    for i, c in enumerate(feed.columns):
        converts = {t: F.count(parse_to(F.col(f"`{c}`"), kind)) for t, kind in CANDIDATES.items()}
        counts += [n.alias(f"{t}_{i}") for t, n in converts.items()] + [F.count(F.col(f"`{c}`")).alias(f"string_{i}")]
    found = feed.agg(*counts)

    def proposal(i: int, name: str) -> Column:
        total = F.col(f"string_{i}")
        fits = F.array(*[F.struct(F.lit(t).alias("t"), F.try_divide(F.col(f"{t}_{i}"), total).alias("s")) for t in (*CANDIDATES, "string")])
        best = F.get(F.filter(fits, lambda f: (f.s >= share) | (f.t == "string")), F.lit(0))
        return F.struct(F.lit(i + 1).alias("position"), F.lit(name).alias("column_name"), best["t"].alias("column_type"), best["s"].alias("converting_share"))

    return found.select(F.inline(F.array(*[proposal(i, c) for i, c in enumerate(feed.columns)])))


def spec_document(columns: DataFrame, database: str, table: str, location: str) -> DataFrame:
    """One row, ``value``: the JSON spec of a table with the proposed columns."""
    ordered = F.array_sort(F.collect_list(F.struct("position", F.col("column_name").alias("Name"), F.col("column_type").alias("Type"))))
    fields = [F.lit(v).alias(k) for k, v in (("database_name", database), ("table_name", table), ("s3_location", location))]
    bare = F.transform(ordered, lambda c: F.struct(c.Name, c.Type))
    return columns.agg(F.to_json(F.struct(*fields, bare.alias("columns"))).alias("value"))


def read_spec_documents(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Spec documents stored as files: one row per file, ``spec_path`` and ``body`` (UTF-8 text)."""
    docs = spark.read.option("wholetext", True).option("recursiveFileLookup", recursive).text(path)
    return docs.select(F.col("_metadata.file_path").alias("spec_path"), F.col("value").alias("body"))


def parse_specs(specs: DataFrame, body: str = "body") -> DataFrame:
    """Adds ``spec`` (the parsed object, NULL fields when absent or of another
    type) and ``json_ok``: the whole text is one JSON object."""
    text = F.regexp_replace(F.col(body), "^\ufeff", "")
    strict = {"allowSingleQuotes": "false"}
    # A parser stops after the first value; inside an array, whatever follows it
    # is an error or a second element.
    alone = F.from_json(F.concat(F.lit('{"a":['), text, F.lit("\n]}")), "map<string,array<map<string,string>>>", strict)
    ok = (F.size(alone) == 1) & (F.size(alone["a"]) == 1) & alone["a"][0].isNotNull()
    return specs.withColumn("spec", F.from_json(text, SPEC_SCHEMA, strict)).withColumn("json_ok", F.coalesce(ok, F.lit(False)))


def spark_type(spark: SparkSession, text: str | None) -> T.DataType | None:
    """The type Spark SQL reads from ``text``, or None if it rejects it."""
    if text is None:
        return None
    try:
        return spark.range(0).select(F.lit(None).cast(text).alias("t")).schema["t"].dataType
    except (PySparkException, ValueError):
        return None


def type_table(spark: SparkSession, specs: DataFrame) -> DataFrame:
    """Each distinct column type text with its normalised Spark type, NULL if rejected.

    Plain names are judged by an expression.  The other distinct texts go one by
    one through Spark's own parser.
    """
    texts = specs.select(F.explode("spec.columns.Type").alias("type_text")).where("type_text IS NOT NULL").distinct()
    plain = F.create_map(*[F.lit(x) for pair in PLAIN_TYPES.items() for x in pair])
    named = texts.withColumn("spark_type", plain[F.lower("type_text")])
    parsed = []
    for r in named.where("spark_type IS NULL").toLocalIterator():
        t = spark_type(spark, r.type_text)
        parsed.append((r.type_text, None if t is None else t.simpleString().lower()))
    others = spark.createDataFrame(parsed, "type_text string, spark_type string")
    return named.where("spark_type IS NOT NULL").unionByName(others)


def validate_specs(spark: SparkSession, specs: DataFrame, path: str = "spec_path", body: str = "body") -> DataFrame:
    """Specs with ``status``: the first failing check, or ``ok``.

    ``invalid_json``, ``missing_field``, ``no_columns``, ``unknown_type``,
    then ``duplicate_table`` when a smaller ``path`` passing every check
    names the same database and table (case-insensitive).
    """
    parsed = parse_specs(specs, body)
    types = type_table(spark, parsed.where("json_ok"))
    cols = parsed.select(path, F.posexplode_outer("spec.columns").alias("pos", "c")).where("pos IS NOT NULL")
    bad_types = (
        cols.join(types, cols["c.Type"] == types["type_text"], "left")
        .where(F.col("spark_type").isNull())
        .select(path)
        .distinct()
    )
    missing = F.lit(False)
    for f in REQUIRED:
        missing = missing | F.col(f"spec.{f}").isNull()
    flagged = parsed.join(bad_types.withColumn("_bad_type", F.lit(True)), path, "left")
    status = (
        F.when(~F.col("json_ok"), "invalid_json")
        .when(missing, "missing_field")
        .when(F.size("spec.columns") == 0, "no_columns")
        .when(F.coalesce(F.col("_bad_type"), F.lit(False)), "unknown_type")
    )
    checked = flagged.withColumn("_status", status)
    # The first passing spec of each database and table, by an aggregation
    # rather than a window, so one name repeated by many specs stays cheap.
    name = [F.lower("spec.database_name").alias("_db"), F.lower("spec.table_name").alias("_tb")]
    firsts = (
        checked.where(F.col("_status").isNull())
        .groupBy(*name)
        .agg(F.min(path).alias("_first"))
    )
    keyed = checked.select("*", *name)
    out = keyed.join(firsts, ["_db", "_tb"], "left").withColumn(
        "status",
        F.coalesce(
            F.col("_status"),
            F.when(F.col("_first") < F.col(path), F.lit("duplicate_table")),
            F.lit("ok"),
        ),
    )
    return out.select(path, "status", "spec")
