"""Transfer of warehouse tables to and from a relational database over JDBC.

Spark's JDBC writer has no conflict clause, so ``export_table`` first anti-joins
the batch against the keys already in the database and appends only new rows;
a rerun adds nothing. ``read_table`` reads in parallel, one partition per
hex digit of the key's last character group, which spreads UUID keys evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanhouse import schemas

HEX_DIGITS = "0123456789abcdef"


def key_predicates(key: str) -> list[str]:
    """One WHERE clause per hex digit at position 20 of a UUID-shaped key, plus NULL keys."""
    return [f"SUBSTR({key}, 20, 1) = '{h}'" for h in HEX_DIGITS] + [
        f"({key} IS NULL OR SUBSTR({key}, 20, 1) NOT IN ({', '.join(repr(h) for h in HEX_DIGITS)}))"
    ]


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str], key: str = "_id") -> DataFrame:
    """Read a database table in 17 parallel key ranges."""
    return spark.read.jdbc(url, table, predicates=key_predicates(key), properties=properties)


def table_exists(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> bool:
    try:
        spark.read.jdbc(url, f"(SELECT 1 AS one FROM {table} WHERE 1 = 0) probe", properties=properties).schema
        return True
    except Exception as err:  # the driver reports a missing table as a generic SQL error
        if "exist" in str(err).lower() or "not found" in str(err).lower():
            return False
        raise


def export_table(
    df: DataFrame, url: str, table: str, keys: list[str], properties: dict[str, str], partitions: int = 8
) -> None:
    """Append the rows whose key the database table does not hold yet."""
    spark = df.sparkSession
    if table_exists(spark, url, table, properties):
        stored = spark.read.jdbc(url, f"(SELECT {', '.join(keys)} FROM {table}) stored_keys", properties=properties)
        df = df.join(stored, keys, "left_anti")
    df.repartition(partitions).write.jdbc(url, table, mode="append", properties={**properties, "batchsize": "5000"})


def export_warehouse(tables: dict[str, DataFrame], url: str, properties: dict[str, str]) -> dict[str, DataFrame]:
    """Write the five tables, parents first, and return what the database now holds."""
    out = {}
    for name in schemas.TABLES:
        export_table(tables[name], url, name, schemas.TABLE_KEY[name], properties)
        out[name] = read_table(tables[name].sparkSession, url, name, properties, schemas.TABLE_KEY[name][0])
    return out
