"""Conforming landed rows to a declared table layout.

A :class:`Layout` says what the columns of a table are called, where they come from, their types and the values
they may hold.  :func:`conform_table` turns it into one projection of casts and bounds, one step for the rules
between columns, and as few further steps as the derived columns need.  Rows always stay; what doesn't conform
becomes NULL.  The same layout gives the counts of what was changed, which Spark gathers while the
table is written (:func:`conformance_report`).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from dugout.functions.numeric import between_or_null, count_where, lenient_double, lenient_int, nan_to_null, try_cast

#: Gives the conformed value of a column by its name.
Values = Callable[[str], Column]


@dataclass(frozen=True)
class Field:
    """A column: its type, the column or struct field it lands in if that has another name, and its inclusive bounds."""

    name: str
    type: str
    source: str | None = None
    bounds: tuple[float, float] | None = None
    required: bool = False

    @property
    def landed(self) -> str:
        return self.source or self.name


@dataclass(frozen=True)
class Rule:
    """Columns that become NULL together when any of the named checks on them fails."""

    columns: tuple[str, ...]
    checks: dict[str, Callable[[Values], Column]]


@dataclass(frozen=True)
class Derived:
    """A column made from the columns it ``needs``, which may be derived ones too."""

    name: str
    needs: tuple[str, ...]
    make: Callable[[], Column]


@dataclass(frozen=True)
class Layout:
    """``keep_others`` keeps landed columns that no field names."""

    key: tuple[str, ...]
    fields: tuple[Field, ...]
    rules: tuple[Rule, ...] = ()
    derived: tuple[Derived, ...] = ()
    keep_others: bool = True


def _coerced(value: Column, landed: str, wanted: str) -> Column:
    """The value as the wanted type; what can't be read as that is NULL."""
    if landed in ("double", "float"):
        value = nan_to_null(value)
    if landed == wanted:
        return value
    if landed == "string" and wanted in ("int", "bigint"):
        return lenient_int(value, wanted)
    return lenient_double(value) if (landed, wanted) == ("string", "double") else try_cast(value, wanted)


def _present(rows: DataFrame, layout: Layout) -> list[tuple[Field, str]]:
    """Fields whose landed column exists, with its type.  A column that has the new name already is taken as it is."""
    names = set(rows.columns)
    found = [Field(f.name, f.type, None, f.bounds, f.required) if f.name in names else f for f in layout.fields
             if f.name in names or f.landed.split(".")[0] in names]
    types = rows.select(*[F.col(f.landed).alias(f.name) for f in found]).dtypes
    return list(zip(found, (t for _, t in types)))


def derivation_order(known: Iterable[str], derived: Sequence[Derived]) -> tuple[list[list[Derived]], dict[str, list[str]]]:
    """Steps in which columns can be derived from the ``known`` ones, and for each that can't be, the inputs it lacks.

    A column may be declared before those that it needs."""
    known, steps, left = set(known), [], list(derived)
    while ready := [d for d in left if known.issuperset(d.needs)]:
        steps.append(ready)
        left = [d for d in left if d not in ready]
        known |= {d.name for d in ready}
    return steps, {d.name: sorted(set(d.needs) - known) for d in left}


def derive_columns(rows: DataFrame, derived: Sequence[Derived]) -> DataFrame:
    """Add the derived columns whose inputs exist."""
    for step in derivation_order(rows.columns, derived)[0]:
        rows = rows.withColumns({d.name: d.make() for d in step})
    return rows


def conform_table(rows: DataFrame, layout: Layout, seen: Observation | None = None) -> DataFrame:
    """Rows with the columns of ``layout``; columns that haven't landed are left out, a missing key column is an error.

    With ``seen``, the next action on the result also counts what conforming changes."""
    present = _present(rows, layout)
    if lacking := set(layout.key) - {f.name for f, _ in present} - set(rows.columns):
        raise ValueError(f"no column for key part {', '.join(sorted(lacking))}")
    if seen is not None:
        rows = rows.observe(seen, F.count(F.lit(1)).alias("rows_in|*"), *_counts(present, layout))
    conformed = {f.landed: _value(f, t).alias(f.name) for f, t in present}
    others = []
    for name, kind in rows.dtypes if layout.keep_others else ():
        others.append(conformed.pop(name) if name in conformed else nan_to_null(name).alias(name) if kind in ("double", "float") else F.col(name))
    rows = rows.select(*others, *conformed.values())
    for rule in layout.rules:
        if set(rule.columns) <= set(rows.columns):
            broken = _broken(rule, F.col)
            rows = rows.withColumns({c: F.when(~broken, F.col(c)) for c in rule.columns})
    return derive_columns(rows, layout.derived)


def _value(field: Field, landed: str) -> Column:
    value = _coerced(F.col(field.landed), landed, field.type)
    return between_or_null(value, *field.bounds) if field.bounds else value


def _broken(rule: Rule, value: Values) -> Column:
    """Whether any check fails; checks on NULLs don't."""
    found = F.lit(False)
    for check in rule.checks.values():
        found = found | F.coalesce(check(value), F.lit(False))
    return found


def _counts(present: list[tuple[Field, str]], layout: Layout) -> list[Column]:
    """Counts over landed rows of what conforming turns into NULL, named ``check|column``."""
    values = {f.name: _value(f, t) for f, t in present}
    counts = {}
    for f, t in present:
        read = _coerced(F.col(f.landed), t, f.type)
        if t != f.type or t in ("double", "float"):
            counts[f"coercion|{f.name}"] = F.col(f.landed).isNotNull() & read.isNull()
        if f.bounds:
            counts[f"bound|{f.name}"] = read.isNotNull() & ~read.between(*f.bounds)
        if f.required:
            counts[f"null|{f.name}"] = values[f.name].isNull()
    for rule in layout.rules:
        if set(rule.columns) <= values.keys():
            counts |= {f"{name}|{','.join(rule.columns)}": check(values.__getitem__) for name, check in rule.checks.items()}
    return [count_where(broken).alias(name) for name, broken in counts.items()]


def conformance_report(rows: DataFrame, layout: Layout, stage: Callable[[Observation], DataFrame], path: str) -> DataFrame:
    """Write the table that ``stage`` makes from ``rows`` to ``path`` and return what was counted meanwhile.

    ``stage`` gets the observation to pass to :func:`conform_table`.  One row per check and column: ``rows_in`` and
    ``rows_out``, ``coercion``, ``bound`` and rule violations, ``null`` in required columns, ``missing`` for fields that
    haven't landed and ``missing_input`` for columns that can't be derived (with the inputs they lack)."""
    landed, written = Observation(), Observation()
    stage(landed).observe(written, F.count(F.lit(1)).alias("rows_out|*")).write.parquet(path)
    found = [(*name.split("|"), n) for seen in (landed, written) for name, n in seen.get.items()]
    present = {f.name for f, _ in _present(rows, layout)}
    found += [("missing", f.name, 1) for f in layout.fields if f.name not in present]
    known = present | (set(rows.columns) if layout.keep_others else set())
    found += [("missing_input", f"{name} <- {','.join(lacks)}", 1) for name, lacks in derivation_order(known, layout.derived)[1].items()]
    return rows.sparkSession.createDataFrame(found, "check string, column string, violations bigint")


def align_to_schema(df: DataFrame, schema: StructType, blank_to_null: bool = True) -> DataFrame:
    """One projection onto ``schema``: missing columns become typed NULLs,
    extra columns are dropped, columns come in schema order and are cast to
    the declared types; empty text becomes NULL."""
    present = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name in present:
            c = F.col(f"`{f.name}`")
            if blank_to_null and isinstance(f.dataType, StringType):
                c = F.nullif(c.cast("string"), F.lit(""))
            cols.append(c.cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)
