"""JDBC and Spark catalog sinks for publishing scored customers."""

import logging
import time
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronmap.workspace import is_single_process, materialise

JDBC_URL_SETTING = "spark.patronmap.jdbc.url"
JDBC_OPTION_PREFIX = "spark.patronmap.jdbc.option."
EMBEDDED_URL = "jdbc:derby:memory:patronmap;create=true"
ROWS_PER_INSERT = 1000
MAX_LOAD_ATTEMPTS = 3

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JdbcTable:
    """A database table accessed over JDBC. `connections` limits the number of concurrent connections."""

    url: str = field(repr=False)
    name: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def publish(self, rows: DataFrame, key: str = "customer_id") -> DataFrame:
        """Replace the table, regardless of its existing schema, and read it back.

        Rows are loaded into a staging table that is swapped in within a single transaction, so
        an interrupted run leaves the previous table intact.
        """
        spark = rows.sparkSession
        rows = materialise(rows)
        row_count, min_key, max_key = rows.agg(
            F.count("*"), F.min(key), F.max(key)
        ).first()
        staging = f"{self.name}_staging"
        self._load(rows, staging, row_count)
        self._swap_in(spark, staging)
        published = spark.read.jdbc(
            self.url,
            f"(SELECT * FROM {self.name}) published",
            column=key,
            lowerBound=min_key or 0,
            upperBound=max_key or 0,
            numPartitions=self.connections,
            properties=dict(self.properties),
        )
        return materialise(published)

    def _load(self, rows: DataFrame, staging: str, expected_count: int) -> None:
        """Load the staging table, retrying on a row count mismatch: a task rerun after commit inserts duplicates."""
        writer = rows.write.options(
            batchsize=ROWS_PER_INSERT,
            numPartitions=self.connections,
            createTableColumnTypes=", ".join(
                f"{name} {dtype}" for name, dtype in rows.dtypes
            ),
        )
        for _ in range(MAX_LOAD_ATTEMPTS):
            writer.jdbc(self.url, staging, "overwrite", dict(self.properties))
            with self._transaction(rows.sparkSession) as connection:
                result_set = connection.createStatement().executeQuery(
                    f"SELECT COUNT(*) FROM {staging}"
                )
                if result_set.next() and result_set.getLong(1) == expected_count:
                    return
        raise RuntimeError(
            f"Could not load exactly {expected_count} rows into {staging}; {self.name} is unchanged"
        )

    def _swap_in(self, spark: SparkSession, staging: str) -> None:
        rename_sql = (
            "RENAME TABLE {} TO {}"
            if self.url.startswith("jdbc:derby")
            else "ALTER TABLE {} RENAME TO {}"
        )
        with self._transaction(spark) as connection:
            statement = connection.createStatement()
            if self._exists(connection):
                statement.executeUpdate(f"DROP TABLE {self.name}")
            statement.executeUpdate(
                rename_sql.format(staging, self.name.rpartition(".")[2])
            )

    def _exists(self, connection) -> bool:
        metadata = connection.getMetaData()
        stored_name = (
            self.name.upper()
            if metadata.storesUpperCaseIdentifiers()
            else self.name.lower()
        )
        schema, _, table = stored_name.rpartition(".")
        matches = metadata.getTables(
            None, schema or connection.getSchema(), table, None
        )
        while matches.next():
            if matches.getString("TABLE_NAME") == table:
                matches.close()
                return True
        return False

    @contextmanager
    def _transaction(self, spark: SparkSession) -> Iterator:
        properties = spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        finally:
            connection.rollback()
            connection.close()


@dataclass(frozen=True)
class CatalogTable:
    """A Spark catalog view over files in the warehouse directory, for deployments without a database."""

    name: str

    def publish(self, rows: DataFrame) -> DataFrame:
        """Write the rows to a new version folder, point the view at it, and read it back.

        The view is redefined in a single catalog update, so an interrupted run leaves the previous version
        intact. Older versions remain in timestamped folders until they are expired.
        """
        spark = rows.sparkSession
        sql_args = {"name": self.name}
        location = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{self.name}_versions/{time.time_ns()}"
        rows.write.parquet(location)
        if (
            spark.catalog.tableExists(self.name)
            and spark.catalog.getTable(self.name).tableType != "VIEW"
        ):
            spark.sql("DROP TABLE IDENTIFIER(:name)", sql_args)
        ddl_command = "ALTER" if spark.catalog.tableExists(self.name) else "CREATE"
        spark.sql(
            f"{ddl_command} VIEW {self.name} AS SELECT * FROM parquet.`{location.replace('`', '``')}`"
        )
        return spark.sql("SELECT * FROM IDENTIFIER(:name)", sql_args)


SqlTable = JdbcTable | CatalogTable


def get_sql_table(
    spark: SparkSession,
    name: str,
    url: str | None = None,
    options: Mapping[str, str] | None = None,
) -> SqlTable:
    """Return the named table in the database at `url`, which defaults to `spark.patronmap.jdbc.url`.

    Connection `options`, such as `user` and `password`, are merged over `spark.patronmap.jdbc.option.*`.
    If no database is configured, a single-process session falls back to a process-local, in-memory
    Derby database. A cluster uses the Spark catalog instead, since executors could not reach Derby.
    """
    url = url or spark.conf.get(JDBC_URL_SETTING, None)
    if url:
        settings = {
            key: value
            for key, value in spark.conf.getAll.items()
            if key.startswith(JDBC_OPTION_PREFIX)
        }
        defaults = {
            key.removeprefix(JDBC_OPTION_PREFIX): value
            for key, value in settings.items()
        }
        return JdbcTable(url, name, {**defaults, **(options or {})})
    if not is_single_process(spark):
        return CatalogTable(name)
    log.warning(
        "No database is set, so %s is kept in memory and ends with this process", name
    )
    # Derby would otherwise leave a log file in the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return JdbcTable(EMBEDDED_URL, name)
