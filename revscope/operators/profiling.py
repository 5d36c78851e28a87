"""Dataset profiling: schema, sizes and previews of the inputs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def input_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each table, with the table's row and column counts.

    Column metadata comes from the schemas; row counts are distributed
    aggregates joined on the table name, so no count passes through the driver.
    """
    spark = next(iter(tables.values())).sparkSession
    schema_rows = [
        (name, field.name, i + 1, field.dataType.simpleString(), len(df.schema.fields))
        for name, df in tables.items()
        for i, field in enumerate(df.schema.fields)
    ]
    columns = spark.createDataFrame(
        schema_rows, "table_name string, column_name string, position int, column_type string, n_columns int"
    )
    counts = reduce(
        DataFrame.unionByName,
        [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
         for name, df in tables.items()],
    )
    out = columns.join(counts, "table_name", "inner")
    return out.select("table_name", "column_name", "position", "column_type", "n_rows", "n_columns")


def preview_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """At most ``n`` rows of ``df``, for inspection."""
    return df.limit(n)


# Reference SQL (DuckDB, over the input tables as views) stating the result;
# the tests compare the operator with it.

INPUT_PROFILE_SQL = """
WITH sizes AS (
    SELECT 'reviews' AS table_name, count(*) AS n_rows FROM reviews UNION ALL
    SELECT 'products', count(*) FROM products UNION ALL
    SELECT 'retailer_reviews', count(*) FROM retailer_reviews
),
cols AS (
    SELECT table_name, column_name, CAST(ordinal_position AS INTEGER) AS position,
        CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
            WHEN 'INTEGER' THEN 'int' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'BIGINT[]' THEN 'array<bigint>'
            ELSE lower(data_type) END AS column_type,
        CAST(count(*) OVER (PARTITION BY table_name) AS INTEGER) AS n_columns
    FROM information_schema.columns WHERE table_name IN ('reviews', 'products', 'retailer_reviews')
)
SELECT c.table_name, c.column_name, c.position, c.column_type, s.n_rows, c.n_columns
FROM cols c JOIN sizes s ON s.table_name = c.table_name"""
