"""Exported analysis artifacts: customer segments, cluster profiles, item
similarity, association rules, recommendations and popular products."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Schema of each artifact kind.
ARTIFACT_SCHEMAS: dict[str, str] = {
    "customer_segments": "customer_id string, recency int, frequency bigint, "
                         "monetary decimal(20,2), customer_state string, "
                         "customer_city string, cluster int, segment_name string",
    "cluster_profiles": "cluster int, recency_mean double, recency_median double, "
                        "frequency_mean double, frequency_median double, "
                        "monetary_mean double, monetary_median double, "
                        "monetary_sum double, size bigint",
    "similarity": "product_a string, product_b string, similarity double",
    "rules": "product_a string, product_b string, support double, "
             "confidence_a_to_b double, confidence_b_to_a double, lift double, "
             "pair_count bigint, category_a string, category_b string",
    "recommendations": "customer_id string, rank int, product_id string, category string, "
                       "score double, method string",
    "popular_products": "product_id string, unique_customers bigint, purchase_count bigint, "
                        "category string",
}


def write_artifact(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write an artifact (Parquet by default; CSV with a header on request)."""
    writer = df.write.mode("errorifexists")
    if fmt == "csv":
        (writer.option("header", True).option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).csv(path))
    else:
        writer.format(fmt).save(path)


def read_artifact(spark: SparkSession, path: str, kind: str, fmt: str = "parquet",
                  missing_ok: bool = True) -> DataFrame:
    """Read an artifact back with its schema; a missing one is an empty table."""
    schema = ARTIFACT_SCHEMAS[kind]
    reader = spark.read.schema(schema)
    try:
        if fmt == "csv":
            return reader.option("header", True).csv(path)
        return reader.format(fmt).load(path)
    except AnalysisException as err:
        if missing_ok and ("PATH_NOT_FOUND" in str(err) or "does not exist" in str(err)):
            return spark.createDataFrame([], schema)
        raise
