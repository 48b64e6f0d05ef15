"""JDBC database access. Executors transfer the data; the driver only issues statements."""

import datetime
import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, IntegralType

from tillwise.errors import ConfigurationError, MissingTableError
from tillwise.runtime.scratch import materialize

ROWS_PER_ROUND_TRIP = "10000"

_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")
# Match quoted text, comments and :: casts first, so their colons aren't parsed as parameters.
_PARAMETER_PATTERN = re.compile(
    r"""'[^']*'|"[^"]*"|--[^\n]*|/\*.*?\*/|::|:(?P<name>[A-Za-z_]\w*)""", re.S
)


def validate_identifier(name: str) -> str:
    """Check that ``name`` is safe as a SQL identifier and as a folder name, and return it."""
    if not _IDENTIFIER_PATTERN.fullmatch(name):
        raise ConfigurationError(
            f"{name!r} is not a plain name of letters, digits and underscores"
        )
    return name


@dataclass(frozen=True)
class Database:
    """A JDBC URL and connection properties. ``connections`` caps the parallel tasks per table."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def table_names(self, schema: str) -> set[str]:
        """Return the lowercase names of the tables and views in a schema."""
        with self._connection() as connection:
            metadata = connection.getMetaData()
            schema_name = (
                schema.upper()
                if metadata.storesUpperCaseIdentifiers()
                else schema.lower()
            )
            pattern = validate_identifier(schema_name).replace(
                "_", metadata.getSearchStringEscape() + "_"
            )
            result_set = metadata.getTables(None, pattern, "%", None)
            names = set()
            while result_set.next():
                names.add(result_set.getString("TABLE_NAME").lower())
            return names

    def existing_table(self, schema: str, table: str) -> str:
        """Return a table's qualified name, or raise `MissingTableError` if it does not exist."""
        if validate_identifier(table).lower() not in self.table_names(schema):
            raise MissingTableError(
                f"table {schema}.{table} is missing from the database"
            )
        return f"{schema}.{table}"

    def read(self, table: str, **options: Any) -> DataFrame:
        """Read a table or a parenthesised subquery.

        Predicate pushdown is disabled so that the database's collation cannot affect filters.
        """
        properties = {
            "fetchsize": ROWS_PER_ROUND_TRIP,
            "preferTimestampNTZ": "true",
            **self.properties,
        }
        reader = self.spark.read.options(pushDownPredicate=False, **options)
        return reader.jdbc(self.url, table, properties=properties)

    def read_in_ranges(self, table: str) -> DataFrame:
        """Read a table, partitioning on its first non-constant integer or date column, if any."""
        df = self.read(table)
        candidate_columns = (
            f.name
            for f in df.schema
            if isinstance(f.dataType, (IntegralType, DateType))
        )
        for name in candidate_columns:
            column = self.quoted(name)
            bounds_query = f"(SELECT MIN({column}) AS low, MAX({column}) AS high FROM {table}) bounds"
            lower_bound, upper_bound = self.read(bounds_query).first()
            if lower_bound != upper_bound:
                return self.read(
                    table,
                    partitionColumn=name,
                    lowerBound=lower_bound,
                    upperBound=upper_bound,
                    numPartitions=self.connections,
                )
        return df

    def answer(
        self, statement: str, parameters: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Run a query in the database's SQL dialect, binding ``:name`` parameters.

        Spark's JDBC reader cannot bind parameters, so the result is written to a staging table in
        the user's default schema. Executors read that table in parallel, and it is then dropped.
        """
        staging_table = f"answer_{uuid.uuid4().hex}"
        with self._connection() as connection:
            sql, _ = _to_positional_parameters(statement, parameters or {})
            metadata = connection.prepareStatement(sql).getMetaData()
            if metadata is None or not metadata.getColumnCount():
                raise ConfigurationError("the statement is not a query")
            positions = range(1, metadata.getColumnCount() + 1)
            column_names = [
                metadata.getColumnLabel(position).lower() for position in positions
            ]
            columns_ddl = ", ".join(
                f"c{i} {_get_column_type(metadata, i)}" for i in positions
            )
        self.execute(f"CREATE TABLE {staging_table} ({columns_ddl})")
        try:
            self.execute(f"INSERT INTO {staging_table} {statement}", parameters)
            return materialize(self.read_in_ranges(staging_table)).toDF(*column_names)
        finally:
            self.execute(f"DROP TABLE {staging_table}")

    def append(self, df: DataFrame, table: str) -> None:
        """Insert ``df`` from the executors, creating the table if it is missing."""
        properties = {"batchsize": ROWS_PER_ROUND_TRIP, **self.properties}
        writer = df.write.option("numPartitions", self.connections)
        writer.jdbc(self.url, table, mode="append", properties=properties)

    def execute(
        self, statement: str, parameters: Mapping[str, Any] | None = None
    ) -> int:
        """Run and commit one statement in the database's SQL dialect; see `transaction`."""
        with self.transaction() as execute:
            return execute(statement, parameters)

    @contextmanager
    def transaction(self) -> Iterator[Callable[..., int]]:
        """Yield a function that runs statements in one transaction, committed on success.

        The function binds ``:name`` parameters and returns the number of affected rows.
        """
        with self._connection() as connection:

            def execute(
                statement: str, parameters: Mapping[str, Any] | None = None
            ) -> int:
                sql, values = _to_positional_parameters(statement, parameters or {})
                prepared = connection.prepareStatement(sql)
                for position, value in enumerate(values, start=1):
                    prepared.setObject(position, self._jdbc_value(value))
                return prepared.executeUpdate()

            connection.setAutoCommit(False)
            try:
                yield execute
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def quoted(self, column: str) -> str:
        """Quote a column name for the database's SQL dialect."""
        return self._dialect().quoteIdentifier(column)

    def _dialect(self) -> Any:
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    @contextmanager
    def _connection(self) -> Iterator[Any]:
        """Connect through Spark's connection factory, so that the same driver JARs are found."""
        jvm = self.spark._jvm
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            self.url, "unused", jvm.PythonUtils.toScalaMap(dict(self.properties))
        )
        connection = self._dialect().createConnectionFactory(options).apply(-1)
        try:
            yield connection
        finally:
            connection.close()

    def _jdbc_value(self, value: Any) -> Any:
        java_sql = self.spark._jvm.java.sql
        if isinstance(value, datetime.datetime):
            return java_sql.Timestamp.valueOf(value.strftime("%Y-%m-%d %H:%M:%S.%f"))
        if isinstance(value, datetime.date):
            return java_sql.Date.valueOf(value.isoformat())
        return value


def _get_column_type(metadata: Any, position: int) -> str:
    """Return a result column's DDL type in the database's SQL dialect."""
    name = metadata.getColumnTypeName(position).upper()
    precision = metadata.getPrecision(position)
    if not 0 < precision < 2**31 - 1:
        return name
    if name in ("DECIMAL", "NUMERIC", "NUMBER"):
        return f"{name}({precision}, {metadata.getScale(position)})"
    return f"{name}({precision})" if name.endswith(("CHAR", "CHAR2")) else name


def _to_positional_parameters(
    statement: str, parameters: Mapping[str, Any]
) -> tuple[str, list[Any]]:
    """Replace each ``:name`` with ``?`` and return the SQL with its ordered bind values."""
    names = [
        match["name"]
        for match in _PARAMETER_PATTERN.finditer(statement)
        if match["name"]
    ]
    unbound = sorted(set(names).difference(parameters))
    if unbound:
        raise ConfigurationError(f"no value for parameter {', '.join(unbound)}")
    sql = _PARAMETER_PATTERN.sub(
        lambda match: "?" if match["name"] else match[0], statement
    )
    return sql, [parameters[name] for name in names]
