"""Sources that read tables by name."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carrel.model import OPTIONAL_TABLES, SPECS, TABLES
from carrel.runtime.paths import exists


class Source(Protocol):
    """Interface for reading tables by name from a Parquet folder, a database or a warehouse layer."""

    def has(self, table: str) -> bool: ...

    def read(self, table: str) -> DataFrame: ...


@dataclass(frozen=True)
class ParquetFolder:
    """A folder that stores each table as a file or folder named ``<table>.parquet``.

    Tables are read with their declared schema, which avoids a schema inference job per table. With ``as_found``, the
    schema is inferred from the files, which replication needs to detect new columns. Jobs that process all tables
    skip the optional ones listed in ``withheld``.
    """

    spark: SparkSession
    folder: str
    as_found: bool = False
    withheld: frozenset[str] = frozenset()

    def _location(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def has(self, table: str) -> bool:
        return table not in self.withheld and exists(self.spark, self._location(table))

    def read(self, table: str) -> DataFrame:
        reader = self.spark.read
        if table in SPECS and not self.as_found:
            reader = reader.schema(SPECS[table].schema)
        return reader.parquet(self._location(table))


def relational_tables(source: Source) -> list[str]:
    """Return the lending tables expected in a source, parent tables first. Only optional tables may be missing."""
    return [
        table for table in TABLES if table not in OPTIONAL_TABLES or source.has(table)
    ]


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few metadata rows, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
