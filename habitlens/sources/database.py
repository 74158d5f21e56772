"""Parallel reads of the app's tables over JDBC."""

from __future__ import annotations

import string
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from habitlens.sources.schemas import COLUMNS, check_schema, get_column_types


@dataclass(frozen=True)
class Database:
    """A JDBC source and its connection settings.

    ``properties`` holds the user, the password and other JDBC options. ``tables`` maps logical
    table names to source tables, or to aliased subqueries that rename or cast their columns.
    ``text_ids`` indicates that user IDs are strings.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    tables: Mapping[str, str] = field(default_factory=dict)
    connections: int = 16
    text_ids: bool = False

    def scan(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a table's declared columns over parallel connections, partitioned by its key."""
        relation = self.tables.get(table, table)
        key, key_type = next(iter(get_column_types(table, self.text_ids).items()))
        if key_type == "string":
            df = self._read(
                spark, relation, predicates=_build_partition_predicates(key)
            )
        else:
            bounds_query = (
                f"(SELECT MIN({key}) AS low, MAX({key}) AS high FROM {relation}) bounds"
            )
            lower_bound, upper_bound = self._read(spark, bounds_query).first()
            df = self._read(
                spark,
                relation,
                column=key,
                lowerBound=lower_bound or 0,
                upperBound=upper_bound or 0,
                numPartitions=self.connections,
            )
        source_columns = [name.lower() for name in df.columns]
        df = df.toDF(*source_columns).select(
            *(name for name in COLUMNS[table] if name in source_columns)
        )
        check_schema(table, df, self.text_ids)
        return df

    def _read(
        self, spark: SparkSession, relation: str, **partition_options: object
    ) -> DataFrame:
        properties = {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            **self.properties,
        }
        return spark.read.jdbc(
            self.url, relation, properties=properties, **partition_options
        )


def _build_partition_predicates(key: str) -> list[str]:
    """Build disjoint predicates covering all values of a string key in any dialect or collation."""
    suffix_predicates = [f"{key} LIKE '%{digit}'" for digit in string.digits + "abcdef"]
    return [
        *suffix_predicates,
        f"{key} IS NULL OR NOT ({' OR '.join(suffix_predicates)})",
    ]
