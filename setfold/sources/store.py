"""A store of tables that changes in whole steps.

A step writes its rows to fresh folders first and then publishes one small file that lists the
folders of every table. Readers follow the latest such file, so they see all of a step or none of
it. A run that is killed leaves at most folders that nothing refers to; doing it again is safe.

A merge writes only the rows that changed. They stand in for the stored rows of the same key until
there are many such layers; then a merge writes the whole table anew. Appended rows are layers too,
beside the stored ones.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from setfold.sources.tables import SharedFiles

MOST_LAYERS = 8


class TableStore:
    """The tables stored under one folder of a shared file system."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._steps = SharedFiles(spark, f"{self.folder}/steps")

    def version(self) -> int:
        """The number of the latest step, 0 before the first."""
        return max([int(name) for name in self._steps.names() if name.isdigit()], default=0)

    def _tables(self, version: int) -> dict:
        return json.loads(self._steps.read(f"{version:010d}")) if version else {}

    def names(self) -> list[str]:
        """The tables of the latest step."""
        return sorted(self._tables(self.version()))

    def read(self, name: str) -> DataFrame:
        """The current rows of a table. What was read stays readable after later steps."""
        return self._read(self._tables(self.version())[name])

    def _read(self, table: dict) -> DataFrame:
        reader = self.spark.read.schema(table["schema"]).format(table.get("format", "parquet"))
        layers = [reader.load(f"{self.folder}/{layer}") for layer in table["layers"]]
        rows = layers[0]
        for layer in layers[1:]:
            old = rows.join(layer.select(*table["key"]), table["key"], "left_anti") if table["key"] else rows
            rows = old.unionByName(layer)
        return rows

    def draft(self, rows: DataFrame) -> DataFrame:
        """``rows`` written to a fresh folder that no step refers to, and read back: for what a step reads more than once."""
        return self.spark.read.schema(rows.schema).parquet(f"{self.folder}/{self._write('draft', rows)}")

    def commit(
        self,
        replace: dict[str, DataFrame] | None = None,
        merge: dict[str, tuple[DataFrame, str]] | None = None,
        texts: dict[str, DataFrame] | None = None,
        append: dict[str, DataFrame] | None = None,
    ) -> int:
        """One step: tables to ``replace`` wholly, rows to ``merge`` by the named key column, rows to ``append``. Returns its number.

        ``texts`` are replaced too, but written as one text file of the lines in their single column, in the order of the rows.

        Merged rows have the columns of the stored table and one row per key, which must not be null. A table is either merged
        or appended to. The step fails if another one was published since it began.
        """
        version = self.version()
        tables = self._tables(version)
        for name, rows in (replace or {}).items():
            tables[name] = {"schema": _ddl(rows), "key": None, "layers": [self._write(name, rows)]}
        for name, lines in (texts or {}).items():
            tables[name] = {"schema": "value STRING", "key": None, "format": "text", "layers": [self._write(name, lines.coalesce(1), "text")]}
        changes = [(name, rows, [key]) for name, (rows, key) in (merge or {}).items()]
        for name, rows, key in [*changes, *((name, rows, None) for name, rows in (append or {}).items())]:
            table = tables[name]
            if len(table["layers"]) > 1 and table["key"] != key:
                raise ValueError(f"{name} cannot be both merged and appended to")
            layer = self._write(name, rows.select(*self._read(table).columns))
            table = tables[name] = {**table, "key": key, "layers": [*table["layers"], layer]}
            if len(table["layers"]) > MOST_LAYERS:
                table["layers"] = [self._write(name, self._read(table))]
        if not self._steps.write(f"{version + 1:010d}", json.dumps(tables)):
            raise RuntimeError(f"another step was published in {self.folder} meanwhile")
        return version + 1

    def _write(self, name: str, rows: DataFrame, kind: str = "parquet") -> str:
        layer = f"tables/{name}-{uuid.uuid4().hex}"
        rows.write.format(kind).save(f"{self.folder}/{layer}")
        return layer


def _ddl(rows: DataFrame) -> str:
    return ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in rows.schema)
