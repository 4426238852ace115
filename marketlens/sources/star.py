"""Stored star tables: one folder per table, one partition per load.

A load appends its new rows under ``load_id=<id>``. Spark commits each
table's write as a whole, so a table either holds a load's rows or none of
them; together with insert-only loads this makes a rerun or a resumed load
add nothing twice.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from marketlens.schemas import RAW_SCHEMAS, STAR_TABLES

LOAD_COLUMN = "load_id"


_SCHEMAS: dict[str, str] = {}


def _star_schema_json(spark: SparkSession, table: str) -> str:
    if table not in _SCHEMAS:
        _SCHEMAS[table] = _derive_schema_json(spark, table)
    return _SCHEMAS[table]


def _derive_schema_json(spark: SparkSession, table: str) -> str:
    from marketlens.plans.warehouse import Warehouse, build_warehouse
    from marketlens.plans.staging import stage
    from marketlens.sources.raw import ORDINAL_FILE, ORDINAL_ROW, RawTables

    def empty(name: str) -> DataFrame:
        schema = RAW_SCHEMAS[name]
        if name == "mkt_geolocation":
            schema = T.StructType(schema.fields + [
                T.StructField(ORDINAL_FILE, T.StringType()),
                T.StructField(ORDINAL_ROW, T.LongType())])
        return spark.createDataFrame([], schema)

    wh: Warehouse = build_warehouse(stage(RawTables(empty)))[1]
    return wh.table(table).schema.json()


def star_schema(spark: SparkSession, table: str) -> T.StructType:
    """Stored schema of a star table (load stamps and helper ids included),
    derived once from the load plan over empty extracts."""
    return T.StructType.fromJson(json.loads(_star_schema_json(spark, table)))


def read_star_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A stored star table; a table never written reads as empty."""
    schema = star_schema(spark, table)
    full = T.StructType(schema.fields + [T.StructField(LOAD_COLUMN, T.StringType())])
    try:
        df = spark.read.schema(full).parquet(f"{root}/{table}")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        df = spark.createDataFrame([], full)
    return df.drop(LOAD_COLUMN)


def append_star_table(df: DataFrame, root: str, table: str, load_id: str) -> None:
    """Append one load's rows to a star table."""
    (df.withColumn(LOAD_COLUMN, F.lit(load_id)).write.mode("append")
     .partitionBy(LOAD_COLUMN).parquet(f"{root}/{table}"))


def create_star_table(spark: SparkSession, root: str, table: str,
                      comments: dict[str, str] | None = None, replace: bool = False) -> None:
    """Create an empty star table carrying its schema and column comments.

    The table gets an ``load_id=init`` partition holding one empty Parquet
    file, whose footer keeps the schema and comments. An existing table is
    kept unless ``replace`` is set, which first empties the table path with
    Spark's overwrite.
    """
    fields = []
    for f in star_schema(spark, table).fields:
        meta = dict(f.metadata)
        if comments and f.name in comments:
            meta["comment"] = comments[f.name]
        fields.append(T.StructField(f.name, f.dataType, True, meta))
    schema = T.StructType(fields)
    path = f"{root}/{table}"
    if replace:
        full = T.StructType(fields + [T.StructField(LOAD_COLUMN, T.StringType())])
        (spark.createDataFrame([], full).write.mode("overwrite").partitionBy(LOAD_COLUMN)
         .parquet(path))
    spark.createDataFrame([], schema).coalesce(1).write.mode("ignore").parquet(
        f"{path}/{LOAD_COLUMN}=init")


def read_star(spark: SparkSession, root: str):
    """All nine stored star tables as a Warehouse."""
    from marketlens.plans.warehouse import Warehouse

    return Warehouse(lambda t: read_star_table(spark, root, t))


def query_star(spark: SparkSession, root: str, sql: str, params: dict | None = None) -> DataFrame:
    """The result of an SQL query over the stored star tables, which it reads by name.

    ``:name`` in the query stands for the value of ``params["name"]``. Spark binds
    values to the parsed query, so quotes or SQL words in a value are only text; a
    parameter without a value is an error. The names are views for the length of the
    call; a view of the session's own that has one of these names is put back.
    """
    hidden = {t: spark.table(t) for t in STAR_TABLES if _is_temporary(spark, t)}
    try:
        for table in STAR_TABLES:
            read_star_table(spark, root, table).createOrReplaceTempView(table)
        return spark.sql(sql, args=params or {})
    finally:
        for table in STAR_TABLES:
            spark.catalog.dropTempView(table)
        for table, df in hidden.items():
            df.createOrReplaceTempView(table)


def _is_temporary(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name) and spark.catalog.getTable(name).isTemporary


__all__ = ["STAR_TABLES", "append_star_table", "create_star_table", "query_star", "read_star",
           "read_star_table", "star_schema"]
