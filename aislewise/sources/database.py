"""Import and export a catalog over JDBC."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from aislewise.schemas import CATALOG_TABLES, SchemaError, id_column
from aislewise.sources.catalog import Catalog


def read_database(
    spark: SparkSession,
    url: str,
    properties: Mapping[str, str] | None = None,
    connections: int = 8,
) -> Catalog:
    """Read the four tables over JDBC, each partitioned into up to `connections` id ranges.

    The JDBC driver must be on Spark's classpath. `properties` holds connection properties such as
    `user` and `password`. The tables should not be modified while they are being read.
    """
    jdbc_props = dict(properties or {})
    return Catalog(
        *(
            _read_jdbc_table(spark, url, table, jdbc_props, connections)
            for table in CATALOG_TABLES
        )
    )


def write_database(
    catalog: Catalog,
    url: str,
    properties: Mapping[str, str] | None = None,
    connections: int = 8,
) -> None:
    """Create and populate the four tables over JDBC, using up to `connections` connections each.

    Fails if a table already exists. The export is not atomic across tables, so write to a new
    database and point readers at it afterwards.
    """
    for table, df in catalog.tables().items():
        writer = df.write.option("numPartitions", connections)
        writer.jdbc(url, table, "errorifexists", dict(properties or {}))


def _read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    connections: int,
) -> DataFrame:
    schema = CATALOG_TABLES[table]
    columns = spark.read.jdbc(url, table, properties=properties).columns
    columns_by_lowercase = {name.lower(): name for name in columns}
    if missing := [name for name in schema.names if name not in columns_by_lowercase]:
        raise SchemaError(f"{table}: missing columns: {', '.join(missing)}")

    # Push MIN/MAX down to the database, which can use its index; Spark would fetch every id.
    id_col = columns_by_lowercase[id_column(table)]
    quoted = (
        f"`{id_col}`"
        if url.startswith(("jdbc:mysql", "jdbc:mariadb"))
        else f'"{id_col}"'
    )
    bounds_query = (
        f"(SELECT MIN({quoted}) AS first_id, MAX({quoted}) AS last_id FROM {table}) ids"
    )
    min_id, max_id = spark.read.jdbc(url, bounds_query, properties=properties).first()
    df = spark.read.jdbc(
        url,
        table,
        id_col,
        min_id or 0,
        (max_id or 0) + 1,
        connections,
        properties=properties,
    )
    # Cast because databases use narrower id types, and some store booleans as small integers.
    return df.select(
        [col(field.name).cast(field.dataType).alias(field.name) for field in schema]
    )
