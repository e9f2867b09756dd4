"""Warehouse tables in a schema of Spark's catalog, readable by name from any SQL client.

The tables are ordinary Parquet tables.  New data is written to a folder of its
own, and only then is the table pointed to it, so a reader never sees a
half-written table and a job that dies part way leaves the old rows in place.

A table is either *whole*, each write replacing the last, or loaded in
*batches*, one partition each.  A batch's partitions are added once all its
tables are written and it is marked complete; readers of ``TableStore.table``
see only complete batches.  Replacing a batch points its partition elsewhere.

Names outlive the session if its catalog does, as with a Hive metastore.  A
single writer per schema is assumed.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The table whose partitions, numbered in order of completion, name the complete batches.
COMPLETED = "completed_batches"


def _text(value: str) -> str:
    """A value as a SQL text literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


class TableStore:
    """Tables stored below ``root`` and named in ``schema``, by default one of the root's own."""

    def __init__(self, spark: SparkSession, root: str, schema: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema or "warehouse_" + hashlib.sha256(self.root.encode()).hexdigest()[:12]
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{self.schema}` LOCATION {_text(self.root)}")
        # Written but not yet shown: (table, batch, path, columns).
        self._pending: list[tuple[str, str | None, str, T.StructType]] = []

    def full_name(self, name: str) -> str:
        return f"`{self.schema}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.schema}.{name}")

    def define_view(self, name: str, query: str) -> None:
        """Store a view under a name; ``{schema}`` in its query stands for this schema."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.full_name(name)} AS {query.replace('{schema}', f'`{self.schema}`')}")

    # -- writing ------------------------------------------------------------
    def _write(self, items: dict[str, DataFrame], batch: str | None) -> dict[str, DataFrame]:
        """Write every table to a new folder, concurrently, and return them as read back."""
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        paths = {name: f"{self.root}/{name}/{version}" for name in items}
        with ThreadPoolExecutor(max_workers=min(8, len(items))) as pool:
            list(pool.map(lambda name: items[name].write.parquet(paths[name]), items))
        self._pending.extend((name, batch, paths[name], df.schema) for name, df in items.items())
        return {name: self.spark.read.schema(df.schema).parquet(paths[name]) for name, df in items.items()}

    def _write_by_table(self, rows: DataFrame, tables: dict[str, list[str]], batch: str | None) -> None:
        """Write rows once, each to the table that its column ``table`` names."""
        path = f"{self.root}/{'-'.join(tables)}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        rows.write.partitionBy("table").parquet(path)
        self._pending.extend((name, batch, f"{path}/table={name}", rows.select(*columns).schema) for name, columns in tables.items())

    def _create(self, name: str, columns: str, path: str, partitioned: str = "") -> None:
        self.spark.sql(f"CREATE TABLE {self.full_name(name)} ({columns}) USING parquet {partitioned} LOCATION {_text(path)}")

    def _show(self, name: str, batch: str | None, path: str, schema: T.StructType) -> None:
        """Point a table, or its partition for a batch, to newly written rows."""
        table, plain = self.full_name(name), T.StructType([T.StructField(f.name, f.dataType) for f in schema])
        if batch is None:
            if self.exists(name) and self.spark.table(table).dtypes != self.spark.createDataFrame([], plain).dtypes:
                self.spark.sql(f"DROP TABLE {table}")  # the columns changed; the files stay
            if self.exists(name):
                self.spark.sql(f"ALTER TABLE {table} SET LOCATION {_text(path)}")
            else:
                self._create(name, plain.toDDL(), path)
            return
        if not self.exists(name):
            self._create(name, plain.add("batch", "string").toDDL(), f"{self.root}/{name}", "PARTITIONED BY (batch)")
        part = f"PARTITION (batch={_text(batch)})"
        self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {part} LOCATION {_text(path)}")
        self.spark.sql(f"ALTER TABLE {table} {part} SET LOCATION {_text(path)}")

    def _show_pending(self, batch: str | None, names: Iterable[str] | None = None) -> None:
        for item in [p for p in self._pending if p[1] == batch and (names is None or p[0] in names)]:
            self._show(*item)
            self._pending.remove(item)

    # -- whole tables -------------------------------------------------------
    def replace(self, name: str, df: DataFrame, defer: bool = False) -> DataFrame:
        """Write ``df`` as the new rows of table ``name`` and return it as read back.

        With ``defer`` other readers see it only after ``publish``.
        """
        return self.replace_all({name: df}, defer)[name]

    def replace_all(self, tables: dict[str, DataFrame], defer: bool = False) -> dict[str, DataFrame]:
        """Replace several independent tables, written concurrently and shown when all are complete."""
        written = self._write(tables, None)
        if not defer:
            self._show_pending(None, tables)
        return written

    def replace_by_table(self, rows: DataFrame, tables: dict[str, list[str]]) -> dict[str, DataFrame]:
        """Replace several tables by rows that are computed and written once.

        The column ``table`` names each row's table, ``tables`` gives every table's columns.
        """
        self._write_by_table(rows, tables, None)
        self._show_pending(None, tables)
        return {name: self.table(name) for name in tables}

    def publish(self) -> None:
        """Show all deferred tables, one right after the other."""
        self._show_pending(None)

    def reload(self, name: str, declared: T.StructType, rows: DataFrame) -> DataFrame:
        """Empty a declared table and refill it from ``rows``, matched to columns by name.

        The declared column order and types are kept.  A value that does not
        fit its type, or a NULL in a NOT NULL column, fails the write, and the
        table keeps its previous contents.
        """
        cols = []
        for f in declared.fields:
            value = F.col(f"`{f.name}`").cast(f.dataType)
            if not f.nullable:
                value = F.when(value.isNotNull(), value).otherwise(
                    F.raise_error(F.lit(f"NULL in NOT NULL column {name}.{f.name}")).cast(f.dataType)
                )
            cols.append(value.alias(f.name))
        return self.replace(name, rows.select(*cols))

    def table(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """A whole table, or the rows of all complete batches; an empty one of ``schema`` if it doesn't exist."""
        if not self.exists(name):
            if schema is None:
                raise LookupError(f"no table {name} in schema {self.schema}")
            return self.spark.createDataFrame([], schema)
        rows = self.spark.table(self.full_name(name))
        if "batch" not in rows.columns:
            return rows
        partial = {b for (b,) in self._partitions(name)}.difference(self.completed_batches())
        return (rows.where(~F.col("batch").isin(*partial)) if partial else rows).drop("batch")

    # -- batches --------------------------------------------------------------
    def _partitions(self, name: str) -> list[tuple[str, ...]]:
        if not self.exists(name):
            return []
        found = self.spark.sql(f"SHOW PARTITIONS {self.full_name(name)}").collect()  # a row for each batch
        return [tuple(unquote(part.split("=", 1)[1]) for part in r[0].split("/")) for r in found]

    def put_batches(self, tables: dict[str, DataFrame], batch: str) -> dict[str, DataFrame]:
        """Write one batch of several tables concurrently; it is shown by ``mark_complete``."""
        self._pending = [p for p in self._pending if not (p[1] == batch and p[0] in tables)]
        return self._write(tables, batch)

    def put_batch_by_table(self, rows: DataFrame, tables: dict[str, list[str]], batch: str) -> None:
        """Write one batch of several tables, as ``replace_by_table`` does; it is shown by ``mark_complete``."""
        self._pending = [p for p in self._pending if not (p[1] == batch and p[0] in tables)]
        self._write_by_table(rows, tables, batch)

    def put_batch(self, name: str, batch: str, df: DataFrame) -> DataFrame:
        return self.put_batches({name: df}, batch)[name]

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Add ``df`` to table ``name``, creating it if absent, and return it as read back; the same rows given again are added again."""
        batch = uuid.uuid4().hex
        added = self.put_batch(name, batch, df)
        self.mark_complete(batch)
        return added

    def batch_table(self, name: str, batch: str) -> DataFrame:
        """One complete batch of a table."""
        return self.spark.table(self.full_name(name)).where(F.col("batch") == batch).drop("batch")

    def batches_of(self, name: str, prefix: str) -> list[str]:
        """A table's complete batches whose names begin so."""
        done = set(self.completed_batches())
        return sorted(b for (b,) in self._partitions(name) if b in done and b.startswith(prefix))

    def mark_complete(self, batch: str, instead_of: dict[str, list[str]] | None = None) -> None:
        """Show everything written for a batch, and take those that it replaces out of the given tables; their files stay."""
        self._show_pending(batch)
        for name, earlier in (instead_of or {}).items():
            for b in earlier:
                self.spark.sql(f"ALTER TABLE {self.full_name(name)} DROP IF EXISTS PARTITION (batch={_text(b)})")
        done = self._completed()
        if not done:
            if not self.exists(COMPLETED):
                self._create(COMPLETED, "nothing int, number int, batch string", f"{self.root}/{COMPLETED}", "PARTITIONED BY (number, batch)")
        if batch not in done:
            self.spark.sql(f"ALTER TABLE {self.full_name(COMPLETED)} ADD PARTITION (number={len(done) + 1}, batch={_text(batch)})")

    def _completed(self) -> list[str]:
        """The complete batches in order of completion."""
        return [b for _, b in sorted((int(n), b) for n, b in self._partitions(COMPLETED))]

    def completed_batches(self) -> list[str]:
        return sorted(self._completed())

    def last_completed(self) -> str | None:
        """The batch completed last, whatever its name."""
        return (self._completed() or [None])[-1]
