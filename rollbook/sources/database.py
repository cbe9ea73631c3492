"""JDBC source for the administration database."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import DateType, DecimalType, IntegralType, StructType

from rollbook.sources.quantiles import build_partition_predicates

_MAX_PARTITION_COLUMNS = 4


@dataclass(frozen=True)
class RangePartitioning:
    """Partitions a read into equal ranges of a numeric or date column, without profiling the data.

    The bounds only set the partition stride. Out-of-range rows and nulls go to the first or last
    partition.
    """

    column: str
    low: int | str
    high: int | str


@dataclass(frozen=True)
class Database:
    """JDBC connection settings, all supplied by the caller.

    ``options`` holds Spark JDBC options, such as ``user`` and ``password``. ``tables`` maps logical
    names to database tables or views where they differ. Tables with ID columns are read over at
    most ``connections`` connections, partitioned by quantiles to stay balanced when IDs are skewed.
    This costs a few aggregate queries. Tables in ``splits`` use the given partitioning instead.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    tables: Mapping[str, str] = field(default_factory=dict)
    splits: Mapping[str, RangePartitioning] = field(default_factory=dict)
    connections: int = 8

    def read(
        self, spark: SparkSession, name: str, year: int | None = None
    ) -> DataFrame:
        """Read a table. Subsequent filters and projections are pushed down to the database.

        ``year`` does not filter the result. It only selects the rows used to balance partitions.
        """
        table = self.tables.get(name, name)
        if partitioning := self.splits.get(name):
            return self._scan(
                spark,
                table,
                partitionColumn=partitioning.column,
                lowerBound=partitioning.low,
                upperBound=partitioning.high,
                numPartitions=self.connections,
            )
        unpartitioned = self._scan(spark, table)
        if self.connections == 1 or not (
            columns := _choose_partition_columns(unpartitioned.schema)
        ):
            return unpartitioned

        def run_query(query: str) -> list[Row]:
            return self._scan(spark, f"({query}) measured").collect()

        dialect = getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self.url
        )
        quoted = {
            column.lower(): dialect.quoteIdentifier(column)
            for column in unpartitioned.columns
        }
        from_clause = table
        if year is not None and "school_year" in quoted:
            from_clause = f"{table} WHERE {quoted['school_year']} = {int(year)}"
        predicates = build_partition_predicates(
            run_query, from_clause, [quoted[c] for c in columns], self.connections
        )
        return self._scan(spark, table, predicates)

    def _scan(
        self,
        spark: SparkSession,
        table: str,
        predicates: list[str] | None = None,
        **partition_options: int | str,
    ) -> DataFrame:
        options = {
            "fetchsize": 10_000,
            "preferTimestampNTZ": "true",
            **self.options,
            **partition_options,
        }
        return spark.read.options(**options).jdbc(
            self.url, table, predicates=predicates
        )


def _choose_partition_columns(schema: StructType) -> list[str]:
    """Choose partition columns, preferring IDs, then dates, then other exact numeric columns.

    Tables without ID columns are assumed not to grow, so they are not partitioned.
    """

    def get_columns_of_type(*types: type) -> list[str]:
        return [
            column.name.lower()
            for column in schema
            if isinstance(column.dataType, types)
        ]

    id_columns = [
        name
        for name in get_columns_of_type(IntegralType, DecimalType)
        if name.endswith("_id")
    ]
    ranked = dict.fromkeys(
        id_columns
        + get_columns_of_type(DateType)
        + get_columns_of_type(DecimalType)
        + get_columns_of_type(IntegralType)
    )
    return list(ranked)[:_MAX_PARTITION_COLUMNS] if id_columns else []
