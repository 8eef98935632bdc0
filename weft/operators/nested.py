"""Set, remove and read struct fields at dotted paths.

``update_nested(df, [("car.engine.power", F.lit(150)), ...])`` rebuilds each
struct on a path from its fields, so:

* a replaced field keeps its position and takes the new value's type;
* a new field goes last in its struct;
* a NULL struct on the path becomes a struct whose other fields are NULL;
* missing levels are created, and a non-struct field on the path (an array
  included: arrays are never entered) is replaced by a new struct;
* a path without a dot adds or replaces a top-level column;
* updates apply in order, each one seeing the schema left by the last.

Field names follow ``spark.sql.caseSensitive``. The work is one projection
per update, planned on the driver from the schema; no data is read to plan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType


def _same(a: str, b: str, case_sensitive: bool) -> bool:
    return a == b if case_sensitive else a.lower() == b.lower()


def _set(current: Column | None, dtype: DataType | None, segments: list[str], value: Column,
         case_sensitive: bool) -> Column:
    if not segments:
        return value
    name, rest = segments[0], segments[1:]
    if isinstance(dtype, StructType) and current is not None:
        fields: list[Column] = []
        found = False
        for field in dtype.fields:
            if not found and _same(field.name, name, case_sensitive):
                found = True
                fields.append(_set(current.getField(field.name), field.dataType, rest, value,
                                   case_sensitive).alias(field.name))
            else:
                fields.append(current.getField(field.name).alias(field.name))
        if not found:
            fields.append(_set(None, None, rest, value, case_sensitive).alias(name))
        return F.struct(*fields)
    return F.struct(_set(None, None, rest, value, case_sensitive).alias(name))


def set_path(df: DataFrame, path: str, value: Column) -> DataFrame:
    """Set one dotted ``path`` of ``df`` to ``value``."""
    case_sensitive = df.sparkSession.conf.get("spark.sql.caseSensitive", "false").lower() == "true"
    segments = path.split(".")
    top = segments[0]
    existing = next((f for f in df.schema.fields if _same(f.name, top, case_sensitive)), None)
    if len(segments) == 1:
        return df.withColumn(existing.name if existing else top, value)
    if existing is None:
        return df.withColumn(top, _set(None, None, segments[1:], value, case_sensitive))
    rebuilt = _set(F.col(f"`{existing.name}`"), existing.dataType, segments[1:], value, case_sensitive)
    return df.withColumn(existing.name, rebuilt)


def update_nested(df: DataFrame, updates: Iterable[tuple[str, Column]] | dict[str, Column]) -> DataFrame:
    """Apply ``(path, value)`` updates in order; see the module notes."""
    items = updates.items() if isinstance(updates, dict) else updates
    for path, value in items:
        df = set_path(df, path, value)
    return df


def _removals(struct: StructType, paths: list[list[str]], case_sensitive: bool) -> tuple[list[str], bool]:
    """The dotted paths to drop below ``struct``, and whether that leaves it
    no field. A struct left empty is given as one path, not field by field."""
    drops: list[str] = []
    gone = 0
    for field in struct.fields:
        below = [p[1:] for p in paths if p and _same(p[0], field.name, case_sensitive)]
        name = f"`{field.name.replace('`', '``')}`"
        inner, emptied = ([], False)
        if [] not in below and isinstance(field.dataType, StructType):
            inner, emptied = _removals(field.dataType, below, case_sensitive)
        if [] in below or emptied:
            gone += 1
            drops.append(name)
        else:
            drops += [f"{name}.{path}" for path in inner]
    return drops, bool(gone) and gone == len(struct.fields)


def remove_nested(df: DataFrame, paths: Iterable[str]) -> DataFrame:
    """Remove the fields at dotted ``paths`` from the type and from every row.

    All other fields keep their name, type, order and value, and a NULL struct
    stays NULL. A path that leads to no field changes nothing; a struct that
    would lose its last field goes too. The order of the paths does not matter.
    A name without a dot is a top-level column. Arrays are not entered.
    """
    case_sensitive = df.sparkSession.conf.get("spark.sql.caseSensitive", "false").lower() == "true"
    wanted = [path.split(".") for path in paths]
    kept = []
    for field in df.schema.fields:
        column = StructType([field])
        drops, emptied = _removals(column, wanted, case_sensitive)
        if emptied:
            continue
        name = f"`{field.name.replace('`', '``')}`"
        value = F.col(name)
        if drops:
            value = value.dropFields(*[path.removeprefix(f"{name}.") for path in drops]).alias(field.name)
        kept.append(value)
    return df.select(*kept)


def select_paths(df: DataFrame, paths: Iterable[str], names: Iterable[str] | None = None) -> DataFrame:
    """Read dotted paths into flat columns named by their last segment (or by
    ``names``); a NULL struct anywhere on a path gives NULL."""
    paths = list(paths)
    names = list(names) if names is not None else [p.split(".")[-1] for p in paths]
    return df.select(*[F.col(p).alias(n) for p, n in zip(paths, names)])
