"""Source tables read from a MySQL or MariaDB medical-record database.

Spark's JDBC source reads each table.  Fact tables are split into
``num_partitions`` parallel range reads on their integer row id, so no single
task pulls a whole fact table; dictionary tables are small and read in one
query.  ``voided = 0`` and other simple filters are pushed into the SQL sent
to the database.  ``fetchsize`` bounds the rows a task buffers per round trip.

The database's JDBC driver must be on the Spark classpath.  For MySQL and
MariaDB add ``zeroDateTimeBehavior=convertToNull`` (MySQL Connector/J) or
the equivalent option of the MariaDB driver to the URL, so that zero dates
arrive as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from concept_usage.schema import FACT_TABLES, SOURCE_TABLE_NAMES, TABLE_COLUMNS, TABLE_NAMES, conform
from concept_usage.sources.tables import SourceTables

DEFAULT_FETCHSIZE = 1000

# Integer row id of each fact table, used to split its read into ranges.
FACT_ROW_IDS: dict[str, str] = {"obs": "obs_id", "clinical_orders": "order_id"}


def jdbc_options(
    url: str,
    user: str | None = None,
    password: str | None = None,
    *,
    no_password: bool = False,
    fetchsize: int = DEFAULT_FETCHSIZE,
    driver: str | None = None,
) -> dict[str, str]:
    """Reader options shared by every JDBC scan.

    Having no password differs from having an empty one: ``password=None``
    or ``no_password=True`` sends no password at all, ``password=''`` sends
    an empty one.
    """
    if fetchsize < 1:
        raise ValueError("fetchsize must be at least 1")
    options = {"url": url, "fetchsize": str(fetchsize), "preferTimestampNTZ": "true"}
    if user is not None:
        options["user"] = user
    if password is not None and not no_password:
        options["password"] = password
    if driver is not None:
        options["driver"] = driver
    return options


def jdbc_table_scan(
    spark: SparkSession,
    url: str,
    table: str,
    user: str | None = None,
    password: str | None = None,
    *,
    no_password: bool = False,
    fetchsize: int = DEFAULT_FETCHSIZE,
    driver: str | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """One source table (by its name here) read over JDBC, conformed.

    Only the declared columns are selected, so the SQL sent to the database
    names just those.  With ``partition_column`` and bounds the read is split
    into ``num_partitions`` range queries that run in parallel tasks.
    """
    options = jdbc_options(url, user, password, no_password=no_password, fetchsize=fetchsize, driver=driver)
    options["dbtable"] = SOURCE_TABLE_NAMES.get(table, table)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        options.update(
            partitionColumn=partition_column,
            lowerBound=str(lower_bound),
            upperBound=str(upper_bound),
            numPartitions=str(num_partitions),
        )
    raw = spark.read.format("jdbc").options(**options).load()
    return conform(raw, table)


def jdbc_query_scan(
    spark: SparkSession,
    url: str,
    sql: str,
    user: str | None = None,
    password: str | None = None,
    *,
    no_password: bool = False,
    fetchsize: int = DEFAULT_FETCHSIZE,
    driver: str | None = None,
) -> DataFrame:
    """The result of one SQL statement run at the database.

    Column names come from the result.  Rows are fetched ``fetchsize`` at a
    time.  The statement runs as one task, so use it for results that are
    already aggregated at the source.
    """
    options = jdbc_options(url, user, password, no_password=no_password, fetchsize=fetchsize, driver=driver)
    options["query"] = sql
    return spark.read.format("jdbc").options(**options).load()


def read_jdbc_tables(
    spark: SparkSession,
    url: str,
    user: str | None = None,
    password: str | None = None,
    *,
    no_password: bool = False,
    fetchsize: int = DEFAULT_FETCHSIZE,
    driver: str | None = None,
    fact_partitions: int | None = None,
) -> SourceTables:
    """All nine source tables over JDBC.

    Fact tables are split by row id into ``fact_partitions`` ranges (default:
    the session's default parallelism); their bounds come from one
    ``min``/``max`` query per table.  Dictionary tables are read whole.
    Each table is opened on first use, so a run that needs no data (an
    export whose target exists) sends no query.
    """
    common = dict(user=user, password=password, no_password=no_password, fetchsize=fetchsize, driver=driver)

    def fact_loader(table: str) -> DataFrame:
        row_id = FACT_ROW_IDS[table]
        source = SOURCE_TABLE_NAMES.get(table, table)
        bounds = jdbc_query_scan(
            spark, url, f"SELECT MIN({row_id}) AS lo, MAX({row_id}) AS hi FROM {source}", **common
        ).first()
        if bounds is None or bounds["lo"] is None:
            return jdbc_table_scan(spark, url, table, **common)
        return jdbc_table_scan(
            spark,
            url,
            table,
            **common,
            partition_column=row_id,
            lower_bound=int(bounds["lo"]),
            upper_bound=int(bounds["hi"]) + 1,
            num_partitions=fact_partitions or spark.sparkContext.defaultParallelism,
        )

    frames = {
        table: (
            (lambda table=table: fact_loader(table))
            if table in FACT_TABLES
            else (lambda table=table: jdbc_table_scan(spark, url, table, **common))
        )
        for table in TABLE_NAMES
    }
    return SourceTables(**frames)


__all__ = [
    "DEFAULT_FETCHSIZE",
    "FACT_ROW_IDS",
    "TABLE_COLUMNS",
    "jdbc_options",
    "jdbc_query_scan",
    "jdbc_table_scan",
    "read_jdbc_tables",
]
