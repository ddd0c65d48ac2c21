"""Reading and writing SQL database tables over JDBC."""

import logging
import uuid
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tripyard.schemas import TIMESTAMP_NTZ
from tripyard.sources.storage import generate_unique_name

URL_SETTING = "spark.tripyard.jdbc.url"
TIMES_SETTING = "spark.tripyard.jdbc.times"
PROPERTY_PREFIX = "spark.tripyard.jdbc.property."

_JDBC_BATCH_SIZE = 10_000
_MAX_ATTEMPTS = 3

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Database:
    """A JDBC connection. ``properties`` holds the credentials and any other connection settings.

    ``connections`` limits the number of concurrent JDBC tasks. JDBC converts timestamps using the
    JVM's time zone, so ``times`` controls how ``TIMESTAMP_NTZ`` values are transferred:

    - ``cast``: sent as strings, which the database casts to and from timestamp columns.
    - ``text``: stored as strings, for databases that cannot represent every such value.
    - ``jdbc``: converted by JDBC, which is lossless only if all JVMs run in UTC.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    times: str = "cast"

    def __post_init__(self) -> None:
        if self.times not in ("cast", "text", "jdbc"):
            raise ValueError(f"times must be cast, text or jdbc, not {self.times!r}")

    def append(self, df: DataFrame, table: str) -> None:
        """Append rows by column name, creating a missing table with columns in alphabetical order.

        Tasks commit independently, and a task lost just after its commit is retried, which would
        duplicate rows. Each call therefore writes to its own staging table, which is copied to the
        target in one transaction only if its row count matches the input. The append is atomic
        and no row is appended twice.
        """
        df = _cast_timestamps_to_string(df) if self.times == "text" else df
        self._write(df.select(*sorted(df.columns)).limit(0), table)
        expected_count = df.count()
        if not any(
            self._append_once(df, expected_count, table) for _ in range(_MAX_ATTEMPTS)
        ):
            raise RuntimeError(
                f"tasks kept writing rows twice; nothing was appended to {table}"
            )

    def read(
        self,
        spark: SparkSession,
        table: str,
        schema: StructType,
        partition_column: str = "id",
    ) -> DataFrame:
        """Read the ``schema`` columns in parallel by ranges of the integer ``partition_column``."""

        def create_reader():
            return spark.read.format("jdbc").options(
                **self.properties, url=self.url, fetchsize=_JDBC_BATCH_SIZE
            )

        column = self._quoted(spark, partition_column)
        bounds_query = (
            f"SELECT min({column}) AS low, max({column}) AS high FROM {table}"
        )
        lower_bound, upper_bound = (
            create_reader().option("query", bounds_query).load().first()
        )
        select_list = self._select_list(spark, schema, "CAST({} AS VARCHAR(32))")
        reader = create_reader().options(
            dbtable=f"(SELECT {select_list} FROM {table}) stored",
            preferTimestampNTZ=True,
            partitionColumn=partition_column,
            lowerBound=lower_bound or 0,
            upperBound=upper_bound or 0,
            numPartitions=self.connections,
        )
        return reader.load().select(
            *(col(f.name).cast(f.dataType).alias(f.name) for f in schema)
        )

    def _append_once(self, df: DataFrame, expected_count: int, table: str) -> bool:
        spark = df.sparkSession
        staging_table = f"{table}_{uuid.uuid4().hex[:8]}"
        column_list = ", ".join(self._quoted(spark, name) for name in df.columns)
        select_list = self._select_list(
            spark, df.schema, "CAST(CAST({} AS VARCHAR(32)) AS TIMESTAMP)"
        )
        df = _cast_timestamps_to_string(df) if self.times == "cast" else df
        self._write(df.limit(0), staging_table, "error")
        try:
            self._write(df, staging_table)
            count_check = f"(SELECT count(*) FROM {staging_table}) = {expected_count}"
            insert_sql = f"INSERT INTO {table} ({column_list}) SELECT {select_list} FROM {staging_table} WHERE {count_check}"
            return self._execute(spark, insert_sql) == expected_count
        finally:
            self._execute(spark, f"DROP TABLE {staging_table}")

    def _select_list(
        self, spark: SparkSession, schema: StructType, cast_template: str
    ) -> str:
        """Build a quoted SELECT list, applying ``cast_template`` to timestamps in ``cast`` mode."""
        expressions = {name: self._quoted(spark, name) for name in schema.names}
        for name in _timestamp_columns(schema) if self.times == "cast" else ():
            expressions[name] = (
                f"{cast_template.format(expressions[name])} AS {expressions[name]}"
            )
        return ", ".join(expressions.values())

    def _write(self, df: DataFrame, table: str, mode: str = "append") -> None:
        writer = df.write.options(
            numPartitions=self.connections, batchsize=_JDBC_BATCH_SIZE
        )
        writer.jdbc(self.url, table, mode, dict(self.properties))

    def _execute(self, spark: SparkSession, statement: str) -> int:
        """Execute a statement in its own transaction and return the number of affected rows."""
        java = spark.sparkContext._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.properties))
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            return connection.createStatement().executeLargeUpdate(statement)

    def _quoted(self, spark: SparkSession, name: str) -> str:
        dialects = spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects
        return dialects.get(self.url).quoteIdentifier(name)


def get_session_database(spark: SparkSession) -> Database:
    """Return the database at ``spark.tripyard.jdbc.url``, or a new embedded one if it is unset.

    Each ``spark.tripyard.jdbc.property.<name>`` setting, such as a user or password, is passed as a
    connection property.
    """
    settings = spark.conf.getAll
    if URL_SETTING not in settings:
        return create_embedded_database(spark)
    property_keys = [key for key in settings if key.startswith(PROPERTY_PREFIX)]
    properties = {
        key.removeprefix(PROPERTY_PREFIX): settings[key] for key in property_keys
    }
    return Database(
        settings[URL_SETTING], properties, times=settings.get(TIMES_SETTING, "cast")
    )


def create_embedded_database(spark: SparkSession) -> Database:
    """Create an empty in-memory Derby database in the session's JVM for testing. It opens no port.

    Other processes cannot access it, so it works only when executors share that JVM (local mode).
    Timestamps are stored as strings because Derby cannot represent times that fall in a daylight
    saving gap of the JVM's time zone.
    """
    log.warning(
        "using an embedded database that only this process sees; set %s", URL_SETTING
    )
    # Prevent Derby from writing a log file to the working directory.
    properties = spark.sparkContext._jvm.java.lang.System.getProperties()
    properties.putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return Database(
        f"jdbc:derby:memory:{generate_unique_name()};create=true", times="text"
    )


def _timestamp_columns(schema: StructType) -> list[str]:
    return [f.name for f in schema if f.dataType == TIMESTAMP_NTZ]


def _cast_timestamps_to_string(df: DataFrame) -> DataFrame:
    timestamp_cols = _timestamp_columns(df.schema)
    return df.withColumns({name: col(name).cast("string") for name in timestamp_cols})
