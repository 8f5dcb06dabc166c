"""Look up tables by name in the session catalog or a directory of Parquet tables."""

import logging
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallywatch.storage.folders import list_directory, exists

log = logging.getLogger(__name__)

_SUFFIX = ".parquet"


def namespace_of(name: str) -> str | None:
    """Return a table's namespace: ``a.b`` for ``a.b.c``, or None for an unqualified name."""
    return name.rpartition(".")[0] or None


class Warehouse:
    """Resolves table names.

    If ``data_dir`` is set, an unqualified name resolves to ``<data_dir>/<name>.parquet``, which may
    be a single file or a directory. All other lookups use the session catalog.
    """

    def __init__(self, spark: SparkSession, data_dir: str | None = None):
        self.spark = spark
        self.folder = data_dir

    def path(self, name: str) -> str:
        """Return the table's path in the warehouse directory."""
        return f"{self.folder}/{name}{_SUFFIX}"

    def table(self, name: str) -> DataFrame:
        """Read a table by name, raising an error if it cannot be read."""
        if self._in_folder(namespace_of(name)):
            return self.spark.read.parquet(self.path(name))
        return self.spark.table(name)

    def find(self, name: str) -> DataFrame | None:
        """Read a table by name, or return None if it is missing or unreadable."""
        if self._in_folder(namespace_of(name)) and not exists(
            self.spark, self.path(name)
        ):
            return None
        try:
            return self.table(name)
        except AnalysisException as error:
            log.info("Table %s was not found: %s", name, error.getCondition())
        except Py4JJavaError as error:
            log.warning(
                "Table %s cannot be read: %s", name, error.java_exception.getMessage()
            )
        return None

    def open_first(self, candidates: Sequence[str]) -> tuple[str, DataFrame]:
        """Return the name and DataFrame of the first readable candidate.

        If none is readable, raise ValueError listing the names tried and the available tables.
        """
        for name in candidates:
            df = self.find(name)
            if df is not None:
                log.info("Reading from table %s", name)
                return name, df
        raise ValueError(
            f"No readable table. Tried: {', '.join(candidates)}. "
            f"Existing tables: {', '.join(self.tables_near(candidates)) or 'none'}."
        )

    def namespaces(self) -> list[str]:
        """List the namespaces in the session's current catalog."""
        return sorted(
            row.namespace for row in self.spark.sql("SHOW NAMESPACES").collect()
        )

    def tables(self, namespace: str | None = None) -> list[str]:
        """List a namespace's tables as names accepted by :meth:`table`; empty if it is unknown."""
        if self._in_folder(namespace):
            names = list_directory(self.spark, self.folder)
            return [
                name.removesuffix(_SUFFIX) for name in names if name.endswith(_SUFFIX)
            ]
        if namespace is None:
            return sorted(
                row.tableName for row in self.spark.sql("SHOW TABLES").collect()
            )
        try:
            tables_df = self.spark.sql(
                "SHOW TABLES IN IDENTIFIER(:name)", {"name": namespace}
            )
        except AnalysisException:
            return []
        table_names = [
            row.tableName for row in tables_df.collect() if not row.isTemporary
        ]
        return [f"{namespace}.{name}" for name in sorted(table_names)]

    def tables_near(self, candidates: Sequence[str]) -> list[str]:
        """List the tables in the default namespace and in each candidate's namespace."""
        namespaces = dict.fromkeys([None, *map(namespace_of, candidates)])
        return [name for namespace in namespaces for name in self.tables(namespace)]

    def _in_folder(self, namespace: str | None) -> bool:
        return self.folder is not None and namespace is None


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a warehouse directory without transforming it."""
    return Warehouse(spark, data_dir).table(name)
