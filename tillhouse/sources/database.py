"""JDBC access to a relational database, such as the PostgreSQL instance that serves dashboards.

Executors read and write rows in parallel. Only DDL and truncation run over a single
connection.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import MissingSettingError, require_settings
from tillhouse.operators.frames import conform_to_schema
from tillhouse.schema import DIM_COUNTRY, FACT_SALES, Field, Table
from tillhouse.sources import scratch

SETTINGS_PREFIX = "spark.tillhouse.database."
BATCH_ROWS = 20_000
DEFAULT_CONNECTIONS = 8

_EMBEDDED_URL = "jdbc:derby:memory:"
_EMBEDDED_LOG_PROPERTY = "derby.stream.error.method"
_DATABASE_DROPPED_SQLSTATE = "08006"


class Database:
    """A JDBC database client. Non-embedded databases require a user and a password."""

    def __init__(
        self,
        spark: SparkSession,
        url: str | None,
        user: str | None = None,
        password: str | None = None,
        connections: int = DEFAULT_CONNECTIONS,
    ):
        is_embedded = bool(url) and url.startswith("jdbc:derby:") and "//" not in url
        self.credentials = {} if is_embedded else {"user": user, "password": password}
        require_settings(url=url, **self.credentials)
        self.spark = spark
        self.url = url
        self.connections = connections

    @classmethod
    def from_session(cls, spark: SparkSession, url: str | None = None) -> Database:
        """Create a client from `spark.tillhouse.database.*`; `url` overrides the configured URL."""

        def get_setting(name: str, default: str | None = None) -> str | None:
            return spark.conf.get(SETTINGS_PREFIX + name, default)

        connections = int(get_setting("connections", str(DEFAULT_CONNECTIONS)))
        url = url or get_setting("url")
        try:
            return cls(
                spark, url, get_setting("user"), get_setting("password"), connections
            )
        except MissingSettingError as error:
            raise MissingSettingError(
                *(SETTINGS_PREFIX + name for name in error.names)
            ) from None

    def execute(self, statements: Iterable[str]) -> None:
        """Run statements in one transaction."""
        connection = _connect(self.spark, self.url, self.credentials)
        try:
            connection.setAutoCommit(False)
            jdbc_statement = connection.createStatement()
            for statement in statements:
                jdbc_statement.execute(statement)
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    def table_names(self) -> set[str]:
        """Return the lowercase names of the tables in the connection's current schema."""
        connection = _connect(self.spark, self.url, self.credentials)
        try:
            result_set = connection.getMetaData().getTables(
                connection.getCatalog(), connection.getSchema(), "%", None
            )
            names = set()
            while result_set.next():
                names.add(result_set.getString("TABLE_NAME").lower())
            return names
        finally:
            connection.close()

    def declarations(
        self, tables: Iterable[Table]
    ) -> set[tuple[str, str, str, str | None]]:
        """Return (table, column, kind, referenced table) for each declared key and lookup index."""
        connection = _connect(self.spark, self.url, self.credentials)
        try:
            metadata = connection.getMetaData()
            declared = set()
            normalize_case = (
                str.upper if metadata.storesUpperCaseIdentifiers() else str.lower
            )
            for table in tables:
                table_ref = (
                    connection.getCatalog(),
                    connection.getSchema(),
                    normalize_case(table.name),
                )
                for (column,) in _iter_result_rows(
                    metadata.getPrimaryKeys(*table_ref), "COLUMN_NAME"
                ):
                    declared.add((table.name, column, "primary_key", None))
                foreign_keys = _iter_result_rows(
                    metadata.getImportedKeys(*table_ref),
                    "FKCOLUMN_NAME",
                    "PKTABLE_NAME",
                )
                declared.update(
                    (table.name, column, "foreign_key", parent)
                    for column, parent in foreign_keys
                )
                for (column,) in _iter_result_rows(
                    metadata.getIndexInfo(*table_ref, True, True), "COLUMN_NAME"
                ):
                    if column != table.key:
                        declared.add((table.name, column, "unique", None))
                for (column,) in _iter_result_rows(
                    metadata.getIndexInfo(*table_ref, False, True), "COLUMN_NAME"
                ):
                    if column in lookup_columns(table):
                        declared.add((table.name, column, "index", None))
            return declared
        finally:
            connection.close()

    def query(self, sql: str) -> DataFrame:
        """Push a query down to the database and return its result. Intended for small results."""
        return self._reader().option("query", sql).load()

    def read(self, table: Table) -> DataFrame:
        """Read a table over parallel connections, partitioned by primary key range."""
        key = _quote_identifier(table.key)
        bounds = self.query(
            f"SELECT MIN({key}) AS low, MAX({key}) AS high FROM {table.name}"
        )
        min_key, max_key = bounds.first()
        reader = self._reader().option("dbtable", table.name)
        if min_key is not None:
            n_partitions = min(self.connections, 1 + (max_key - min_key) // BATCH_ROWS)
            reader = reader.options(
                partitionColumn=table.key,
                lowerBound=min_key,
                upperBound=max_key,
                numPartitions=n_partitions,
            )
        return conform_to_schema(reader.load(), table)

    def insert(self, table: Table, df: DataFrame) -> None:
        """Append rows in batches, one transaction per task."""
        subsets = [conform_to_schema(df, table)]
        # Some databases reject the untyped null that Spark binds for a text column, but all
        # accept an insert that omits the column.
        for name in (field.name for field in table.fields if not field.required):
            non_null = [subset.where(F.isnotnull(name)) for subset in subsets]
            subsets = non_null + [
                subset.where(F.isnull(name)).drop(name) for subset in subsets
            ]
        for subset in subsets:
            subset.write.format("jdbc").options(
                url=self.url,
                dbtable=table.name,
                batchsize=BATCH_ROWS,
                numPartitions=self.connections,
                **self.credentials,
            ).mode("append").save()

    def _reader(self):
        reader = self.spark.read.format("jdbc")
        return reader.options(url=self.url, fetchsize=BATCH_ROWS, **self.credentials)


def create_table_sql(table: Table, with_constraints: bool) -> str:
    """Build the table's DDL with its primary key; `with_constraints` adds unique and foreign keys."""
    definitions = [_column_sql(field) for field in table.fields]
    definitions.append(f"PRIMARY KEY ({_quote_identifier(table.key)})")
    if with_constraints and table.natural_key:
        definitions.append(f"UNIQUE ({_quote_identifier(table.natural_key)})")
    if with_constraints:
        definitions += [
            f"FOREIGN KEY ({_quote_identifier(parent.key)}) REFERENCES {parent.name} ON DELETE RESTRICT"
            for parent in table.dimensions
        ]
    return f"CREATE TABLE {table.name} ({', '.join(definitions)})"


def lookup_columns(table: Table) -> list[str]:
    """Return the fact columns to index: dimension keys (country for sales only) and `invoice_no`."""
    keys = [d.key for d in table.dimensions if d != DIM_COUNTRY or table == FACT_SALES]
    return [*keys, "invoice_no"] if keys else []


def create_indexes_sql(fact: Table) -> list[str]:
    return [
        f"CREATE INDEX {fact.name}_by_{column} ON {fact.name} ({_quote_identifier(column)})"
        for column in lookup_columns(fact)
    ]


def control_totals_sql(table: Table) -> str:
    """Build a query for the table's row count, key sum and, for fact tables, total amount."""
    aggregates = {
        "row_count": "SUM(CAST(1 AS BIGINT))",
        "key_sum": f"SUM(CAST({_quote_identifier(table.key)} AS DECIMAL(31,0)))",
    }
    if "total_amount" in table.columns:
        aggregates["amount_sum"] = (
            f"SUM(CAST({_quote_identifier('total_amount')} AS DECIMAL(31,2)))"
        )
    columns = ", ".join(
        f"COALESCE({sql}, 0) AS {_quote_identifier(name)}"
        for name, sql in aggregates.items()
    )
    return f"SELECT {columns} FROM {table.name}"


@contextmanager
def temporary_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a new in-memory Derby database, dropped on exit, for testing loads without a server.

    It runs in the driver JVM, so a session with separate executors must configure a database URL.
    """
    if not scratch.is_local_mode(spark):
        raise MissingSettingError(SETTINGS_PREFIX + "url")
    # Derby would otherwise leave a log file in the working directory.
    properties = getattr(spark._jvm, "java.lang.System").getProperties()
    properties.putIfAbsent(
        _EMBEDDED_LOG_PROPERTY, "java.io.OutputStream.nullOutputStream"
    )
    url = _EMBEDDED_URL + uuid.uuid4().hex
    _connect(spark, f"{url};create=true", {}).close()
    try:
        yield Database(spark, url)
    finally:
        try:
            _connect(spark, f"{url};drop=true", {})
        except Py4JJavaError as error:
            # Derby reports a successful drop as an exception with this SQLSTATE.
            if error.java_exception.getSQLState() != _DATABASE_DROPPED_SQLSTATE:
                raise


def _connect(spark: SparkSession, url: str, credentials: Mapping[str, str]):
    properties = getattr(spark._jvm, "java.util.Properties")()
    for name, value in credentials.items():
        properties.setProperty(name, value)
    return getattr(spark._jvm, "java.sql.DriverManager").getConnection(url, properties)


def _iter_result_rows(result_set, *columns: str) -> Iterator[tuple[str, ...]]:
    while result_set.next():
        yield tuple((result_set.getString(column) or "").lower() for column in columns)


def _column_sql(field: Field) -> str:
    sql_type = (
        f"VARCHAR({field.max_length})" if field.type == "string" else field.type.upper()
    )
    default = "" if field.default is None else f" DEFAULT {str(field.default).upper()}"
    return f"{_quote_identifier(field.name)} {sql_type}{default}{' NOT NULL' if field.required else ''}"


def _quote_identifier(name: str) -> str:
    return f'"{name}"'
