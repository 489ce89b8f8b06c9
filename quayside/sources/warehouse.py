"""Read and write SQL warehouse tables from the executors over JDBC."""

from __future__ import annotations

import atexit
import logging
import shutil
import tempfile
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import count

from quayside.session import materialize, materialize_with_metrics, is_local_mode

logger = logging.getLogger(__name__)

URL_SETTING = "spark.quayside.warehouse.url"


@dataclass(frozen=True)
class Warehouse:
    """A JDBC warehouse client. ``options`` accepts any Spark JDBC option, such as ``user`` or ``batchsize``."""

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def replace(
        self,
        table: str,
        rows: DataFrame,
        column_types: str | None = None,
        max_attempts: int = 3,
    ) -> int:
        """Overwrite the table and return the row count. Types not in ``column_types`` come from the DataFrame schema.

        If an executor is lost after its task commits, the retried task inserts duplicates. To detect this, the row
        count is validated in the warehouse and the load is retried on a mismatch.
        """
        rows, metrics = materialize_with_metrics(rows, size=count("*"))
        expected = metrics["size"]
        for _ in range(max_attempts):
            self._load(table, rows, column_types)
            (actual,) = self._single_row(f"SELECT COUNT(*) AS n FROM {table}")
            if actual == expected:
                return expected
            logger.warning(
                "%s holds %d rows instead of %d; loading it again",
                table,
                actual,
                expected,
            )
        raise RuntimeError(
            f"Could not load exactly {expected} rows into {table} in {max_attempts} attempts"
        )

    def create(self, table: str, like: DataFrame) -> None:
        """Create an empty table with the schema of ``like`` if it does not exist."""
        like.limit(0).write.format("jdbc").mode("ignore").options(
            **self.options, url=self.url, dbtable=table
        ).save()

    def replace_by(self, table: str, rows: DataFrame, key_column: str) -> int:
        """Atomically delete existing rows that share a non-null ``key_column`` value with ``rows`` and insert ``rows``.

        The rows are loaded into ``<table>_staging`` and then applied in a single transaction. The replacement is
        idempotent for non-null keys. Returns the number of rows loaded.

        The distinct keys are loaded into ``<table>_staging_keys``, because the warehouse may otherwise scan the whole
        staging table once per target row.
        """
        staging_table = f"{table}_staging"
        keys_table = f"{table}_staging_keys"
        rows = materialize(rows)
        row_count = self.replace(staging_table, rows)
        self.replace(
            keys_table, rows.select(f"`{key_column.replace('`', '``')}`").distinct()
        )
        quoted_key = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(key_column)
        self._transact(
            [
                f"DELETE FROM {table} WHERE {quoted_key} IN (SELECT {quoted_key} FROM {keys_table})",
                f"INSERT INTO {table} SELECT * FROM {staging_table}",
            ]
        )
        return row_count

    def read(
        self,
        table: str,
        partition_column: str | None = None,
        bounds: tuple[object, object] | None = None,
    ) -> DataFrame:
        """Read a table, in parallel if given a date or numeric ``partition_column`` and its approximate ``bounds``."""
        reader = self._reader().option("dbtable", table)
        if partition_column and bounds and all(bound is not None for bound in bounds):
            lower, upper = map(str, bounds)
            reader = reader.options(
                partitionColumn=partition_column,
                lowerBound=lower,
                upperBound=upper,
                numPartitions=self.connections,
            )
        return reader.load()

    def _load(self, table: str, rows: DataFrame, column_types: str | None) -> None:
        type_options = {"createTableColumnTypes": column_types} if column_types else {}
        options = {
            "batchsize": "10000",
            "numPartitions": self.connections,
            **self.options,
            **type_options,
        }
        rows.write.format("jdbc").mode("overwrite").options(
            **options, url=self.url, dbtable=table
        ).save()

    def _transact(self, statements: Sequence[str]) -> None:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for option, value in self.options.items():
            properties.setProperty(option, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _reader(self) -> DataFrameReader:
        options = {"preferTimestampNTZ": "true", "fetchsize": "10000", **self.options}
        return self.spark.read.format("jdbc").options(**options, url=self.url)

    def _single_row(self, query: str) -> tuple:
        return tuple(self._reader().option("query", query).load().first())


def get_configured_warehouse(spark: SparkSession) -> Warehouse:
    """Return the warehouse at the JDBC URL in ``spark.quayside.warehouse.url``, or an embedded one if it is unset."""
    url = spark.conf.get(URL_SETTING, None)
    return Warehouse(spark, url) if url else get_embedded_warehouse(spark)


def get_embedded_warehouse(spark: SparkSession) -> Warehouse:
    """Return a Derby warehouse embedded in the Spark process, for running jobs locally. It does not open a port.

    Tables may be larger than the heap, so they are stored in a temporary directory that is removed at exit.
    """
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Executors on a cluster cannot reach an embedded database; set {URL_SETTING}."
        )
    # Derby would otherwise write a log file into the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    temp_dir = tempfile.mkdtemp(prefix="quayside-warehouse-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    # Disable predicate pushdown because Derby cannot compare unbounded text (CLOB) columns.
    return Warehouse(
        spark,
        f"jdbc:derby:{temp_dir}/database;create=true",
        {"pushDownPredicate": "false"},
    )
