"""Loading the source tables with their declared schemas.

Operators never read files. They receive a :class:`Tables` object and ask it for the
DataFrames they need, so the same operator runs over a folder of Parquet files, over
catalog tables or over small frames a test builds in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from storelens.sources import schemas


class SchemaMismatch(ValueError):
    """A stored table's columns or types differ from its declared schema."""


def _describe(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(name: str, found: StructType, declared: StructType) -> None:
    """Raise :class:`SchemaMismatch` unless ``found`` has the declared columns and types.

    Nullability is not compared: files written by other tools mark columns nullable or not
    at will, and every declared column is nullable anyway.
    """
    have, want = _describe(found), _describe(declared)
    if have != want:
        missing = [c for c in want if c not in have]
        extra = [c for c in have if c not in want]
        raise SchemaMismatch(
            f"table {name!r} does not match its declared schema; "
            f"expected but absent: {missing}; present but not declared: {extra}"
        )


def _open(spark: SparkSession, location: str, name: str) -> tuple[DataFrame, str]:
    """Table ``name`` under ``location`` (``name.parquet`` or a ``name`` folder) and its path."""
    base = location.rstrip("/")
    for candidate in (f"{base}/{name}.parquet", f"{base}/{name}"):
        try:
            return spark.read.parquet(candidate), candidate
        except AnalysisException:
            continue
    raise FileNotFoundError(f"no table {name!r} under {location!r}")


def table_path(spark: SparkSession, location: str, name: str) -> str:
    """The path of table ``name`` under ``location``: ``name.parquet`` or a ``name`` folder."""
    return _open(spark, location, name)[1]


def read_table(
    spark: SparkSession,
    location: str,
    name: str,
    schema: StructType | None = None,
    check: bool = True,
) -> DataFrame:
    """Scan one stored table with its declared schema.

    With ``check`` the file footers are compared with the declared schema first, so a file
    whose columns or types drifted fails loudly instead of being read as nulls; the checked
    scan is then used as it is. Without ``check`` the declared schema is imposed on the scan.
    """
    declared = schema if schema is not None else schemas.SOURCES.get(name)
    found, path = _open(spark, location, name)
    if declared is None:
        return found
    if check:
        check_schema(name, found.schema, declared)
        return found
    return spark.read.schema(declared).parquet(path)


#: Invoice lines that one task takes up, which bounds its memory however many there are.
LINES_PER_TASK = 250_000


def tasks_for(lines: DataFrame) -> int:
    """How many tasks should share ``lines``, a stored table whose rows are counted cheaply.

    Lines compress so well that partitions sized by their bytes would hold millions of them.
    """
    return lines.count() // LINES_PER_TASK + 1


def distinct_lines(invoiceline: DataFrame) -> DataFrame:
    """Invoice lines with repeated deliveries removed: one row per InvoiceLineId.

    Copies of a line are equal in every column, so one row per id is kept. The lines are dealt
    out by invoice, of which no task holds more than its share, so that joins and sums by
    InvoiceId that follow need no further shuffle.
    """
    return invoiceline.repartition(tasks_for(invoiceline), "InvoiceId").dropDuplicates(["InvoiceId", "InvoiceLineId"])


class Tables:
    """The source tables an operator may read, loaded on first use.

    ``Tables.at(spark, folder)`` reads Parquet tables from a folder; ``Tables(frames)`` wraps
    DataFrames that already exist (catalog tables, test frames, stream micro-batches).
    """

    def __init__(
        self,
        frames: Mapping[str, DataFrame] | None = None,
        loader: Callable[[str], DataFrame] | None = None,
    ) -> None:
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._loader = loader

    @classmethod
    def at(cls, spark: SparkSession, location: str, check: bool = True) -> "Tables":
        return cls(loader=lambda name: read_table(spark, location, name, check=check))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self._loader is None:
                raise KeyError(f"no table {name!r}")
            self._frames[name] = self._loader(name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        try:
            return self[name]
        except KeyError as missing:
            raise AttributeError(name) from missing

    def replace(self, **frames: DataFrame) -> "Tables":
        """A copy in which the given tables are replaced, the rest still loaded lazily."""
        copy = Tables(self._frames, self._loader)
        copy._frames.update(frames)
        if "invoiceline" in frames:
            copy._frames.pop(_DISTINCT_LINES, None)
        return copy

    def lines(self) -> DataFrame:
        """Invoice lines with repeated deliveries removed (see :func:`distinct_lines`).

        Built once per ``Tables``, so every use in one plan is the same subplan and its
        exchange is reused.
        """
        if _DISTINCT_LINES not in self._frames:
            self._frames[_DISTINCT_LINES] = distinct_lines(self.invoiceline)
        return self._frames[_DISTINCT_LINES]

    def with_distinct_lines(self, lines: DataFrame) -> "Tables":
        """A copy whose de-duplicated invoice lines are ``lines`` (already one row per id),
        e.g. a materialised copy shared by several jobs of one run."""
        copy = Tables(self._frames, self._loader)
        copy._frames[_DISTINCT_LINES] = lines
        return copy


_DISTINCT_LINES = "__distinct_lines"
