"""Landing text files into typed columns whose types the files themselves decide.

Each column has the narrowest type that all its values landed so far fit. The
types are kept beside the table, one set for each load. When later values do not
fit, the column's type widens; rows of earlier loads are not written again but
read as the wider type. A typed value is stored with its text only where the text
is spelt in another way, so every value can be read as the file had it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from storelens.functions.values import FITS, as_text, holds_value, read_as
from storelens.runtime import path_exists

TEXT = "string"
_TYPES_SCHEMA = ("column_name string, previous_type string, value_type string, misfit_rows long, "
                 "held boolean, fitting array<string>, load string")


class TypedTable:
    """A table of landed rows under ``path``. ``columns`` are the files' text
    columns; others keep the type they come with."""

    def __init__(self, spark: SparkSession, path: str, columns: Sequence[str]):
        self.spark, self.path, self.columns = spark, path, list(columns)
        self._known: dict[str, dict] | None = None
        # Built once: putting together this many columns takes longer than a small load.
        number = lambda test: F.count(F.when(test, F.lit(1)))
        self._counts = [F.struct(number(holds_value(c)).alias("held"), *(number(holds_value(c) & fits(c)).alias(t) for t, fits in FITS.items())).alias(c)
                        for c in self.columns]

    def types(self) -> DataFrame:
        """What each load made of each column's type, and how many of the load's
        rows did not fit the type before."""
        return self.spark.read.schema(_TYPES_SCHEMA).json(f"{self.path}/types")

    def _loads(self) -> dict[str, dict]:
        """Types by load: a few figures for each load and column. One writer at a
        time is assumed, so they are read once."""
        if self._known is None:
            self._known = {}
            if path_exists(self.spark, f"{self.path}/types"):
                for row in self.types().collect():
                    self._known.setdefault(row["load"], {})[row["column_name"]] = row.asDict()
        return self._known

    def load(self, rows: DataFrame, name: str) -> None:
        """Land ``rows`` as the load ``name``. Loads come in the order of their
        names; one that was stopped can be repeated under its name."""
        earlier = {load: types for load, types in self._loads().items() if load < name}
        before = earlier[max(earlier)] if earlier else {}
        counts = rows.agg(*self._counts).first()
        types = []
        for c in self.columns:
            old, now = before.get(c), counts[c]
            fitting = [t for t in (old["fitting"] if old else FITS) if now[t] == now["held"]]
            held = bool(now["held"]) or bool(old and old["held"])
            previous = old["value_type"] if old else None
            misfits = None if previous is None else 0 if previous == TEXT else now["held"] - now[previous]
            types.append({"column_name": c, "previous_type": previous, "value_type": (fitting or [TEXT])[0] if held else None,
                          "misfit_rows": misfits, "held": held, "fitting": fitting})
        value_type = {t["column_name"]: t["value_type"] for t in types}
        rows.select(*(self._stored(c, value_type[c]) for c in self.columns), *(f"`{c}`" for c in rows.columns if c not in self.columns)) \
            .write.mode("overwrite").parquet(f"{self.path}/rows/load={name}")
        self.spark.createDataFrame(types, _TYPES_SCHEMA.rpartition(",")[0]).coalesce(1).write.mode("overwrite").json(f"{self.path}/types/load={name}")
        self._known[name] = {t["column_name"]: t for t in types}

    @staticmethod
    def _stored(c: str, value_type: str | None):
        if value_type in (None, TEXT):
            return F.col(c)
        value = read_as(F.col(c), value_type)
        return F.struct(value.alias("value"), F.when(~as_text(value, value_type).eqNullSafe(F.col(c)), F.col(c)).alias("text")).alias(c)

    def read(self) -> DataFrame:
        """All rows, each column as its current type."""
        loads = self._loads()
        current = {c: row["value_type"] for c, row in loads[max(loads)].items()}
        alike: dict[tuple, list[str]] = {}
        for load, types in sorted(loads.items()):
            alike.setdefault(tuple(types[c]["value_type"] for c in self.columns), []).append(load)
        table = None
        for stored, names in alike.items():
            part = self.spark.read.parquet(*(f"{self.path}/rows/load={name}" for name in names))
            part = part.withColumns({c: self._as_current(c, was, current[c]) for c, was in zip(self.columns, stored, strict=True)})
            table = part if table is None else table.unionByName(part, allowMissingColumns=True)
        return table

    @staticmethod
    def _as_current(c: str, stored: str | None, current: str | None):
        if stored in (None, TEXT):
            return F.col(c) if current in (None, TEXT) else read_as(F.col(c), current)
        if stored == current:
            return F.col(c)["value"]
        text = F.coalesce(F.col(c)["text"], as_text(F.col(c)["value"], stored))
        return text if current == TEXT else read_as(text, current)
