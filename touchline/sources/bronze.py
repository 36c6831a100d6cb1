"""The Bronze record schema and the checks that compare raw JSON lines with it.

Lines are parsed once into Spark's VARIANT type (``try_parse_json``), which keeps the kind of
every value, so type checks run as built-in expressions with no Python in the loop.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COUNTER_GROUPS = {
    "substitutes": ["in", "out"],
    "goals": ["total", "assists", "conceded", "saves"],
    "shots": ["total", "on"],
    "penalty": ["scored", "missed", "saved", "won", "commited"],
    "passes": ["total", "key", "accuracy"],
    "dribbles": ["attempts", "success", "past"],
    "duels": ["total", "won"],
    "tackles": ["total", "interceptions", "blocks"],
    "fouls": ["committed", "drawn"],
    "cards": ["yellow", "red"],
}


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


def _element_type() -> T.StructType:
    long, text = T.LongType(), T.StringType()
    groups = [
        ("team", _struct([("id", long), ("name", text)])),
        ("league", _struct([("id", long), ("name", text), ("season", long), ("country", text)])),
        (
            "games",
            _struct([("appearences", long), ("lineups", long), ("minutes", long), ("position", text), ("rating", text)]),
        ),
    ]
    groups += [(g, _struct([(f, long) for f in fs])) for g, fs in _COUNTER_GROUPS.items()]
    # Order of groups as records carry them.
    order = ["team", "league", "games", "substitutes", "goals", "shots", "penalty", "passes", "dribbles", "duels",
             "tackles", "fouls", "cards"]
    by_name = dict(groups)
    return _struct([(g, by_name[g]) for g in order])


def record_schema() -> T.StructType:
    """The merged schema of one landing record (player plus statistics), as Bronze stores it."""
    long, text = T.LongType(), T.StringType()
    player = _struct(
        [("id", long), ("name", text), ("firstname", text), ("lastname", text), ("age", long), ("height", text),
         ("weight", text), ("nationality", text), ("injured", T.BooleanType())]
    )
    return _struct([("player", player), ("statistics", T.ArrayType(_element_type(), True))])


def bronze_schema() -> T.StructType:
    """Record schema plus the rescue and bookkeeping columns."""
    fields = list(record_schema().fields) + [
        T.StructField("_rescued_data", T.StringType(), True),
        T.StructField("_source_file", T.StringType(), True),
        T.StructField("_run_ts", T.TimestampNTZType(), True),
        T.StructField("_ingested_at", T.TimestampNTZType(), True),
    ]
    return T.StructType(fields)


def known_leaf_types() -> list[tuple[str, str]]:
    """``(field_path, type)`` for every leaf of the record schema: 'player.x' and 'statistics.g.x'."""
    out = []
    rec = record_schema()
    for f in rec["player"].dataType.fields:
        out.append((f"player.{f.name}", f.dataType.simpleString()))
    for g in rec["statistics"].dataType.elementType.fields:
        for f in g.dataType.fields:
            out.append((f"statistics.{g.name}.{f.name}", f.dataType.simpleString()))
    return out


# Kind checks on VARIANT values ----------------------------------------------------------------


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row: the value is bound to a lambda
    variable, so an expensive expression (a JSON parse) is not repeated at every reference."""
    return F.element_at(F.transform(F.array(value), body), 1)

INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_missing_or_null(v: Column) -> Column:
    return v.isNull() | F.is_variant_null(v)


def _as_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>")


def _as_array(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>")


def _field(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "variant")


def _mismatch_of(dtype: T.DataType):
    # A one-argument function: Spark reads a second lambda parameter as the element index.
    return lambda child: mismatch(child, dtype)


def mismatch(v: Column, dtype: T.DataType) -> Column:
    """True when the VARIANT value ``v`` has a kind the schema type does not accept.
    NULL and missing values never mismatch; numbers where text is expected are fine; an object or
    array where a scalar is expected, or a scalar where an object or array is expected, mismatch."""
    if isinstance(dtype, T.StructType):
        not_object = _as_object(v).isNull()
        inner = None
        for f in dtype.fields:
            m = let(_field(v, f.name), _mismatch_of(f.dataType))
            inner = m if inner is None else (inner | m)
        return F.when(_is_missing_or_null(v), F.lit(False)).when(not_object, F.lit(True)).otherwise(inner)
    if isinstance(dtype, T.ArrayType):
        arr = _as_array(v)
        inner = F.exists(arr, lambda e: mismatch(e, dtype.elementType))
        return F.when(_is_missing_or_null(v), F.lit(False)).when(arr.isNull(), F.lit(True)).otherwise(inner)
    def scalar(kind: Column) -> Column:
        if isinstance(dtype, T.LongType):
            bad = ~kind.isin(*INTEGER_KINDS)
        elif isinstance(dtype, T.BooleanType):
            bad = kind != F.lit("BOOLEAN")
        else:
            bad = kind.startswith("OBJECT") | kind.startswith("ARRAY")
        return F.when(kind.isNull() | (kind == F.lit("VOID")), F.lit(False)).otherwise(bad)

    return let(_kind(v), scalar)


def _wrapped(line: Column) -> Column:
    """The line as the first element of a VARIANT array. A parser stops behind the first value; here, more
    text behind it breaks the array or gives it more elements."""
    return F.try_parse_json(F.concat(F.lit("["), line, F.lit(",0]")))


def _holds_object(wrapped: Column) -> Column:
    """Whether the line in ``wrapped`` is one JSON object. The elements are read as structs of a field that no
    record has: an object gives an empty struct, anything else NULL, and no value is copied."""
    elements = F.try_variant_get(wrapped, "$", "array<struct<` `:boolean>>")
    return let(elements, lambda e: F.coalesce((F.size(e) == 2) & F.get(e, F.lit(0)).isNotNull(), F.lit(False)))


def is_object(line: Column) -> Column:
    """True when the line is one complete JSON object; white space around it is allowed."""
    return _holds_object(_wrapped(line))


def parsed(line: Column) -> Column:
    """The line as a VARIANT, NULL unless it is one complete JSON object."""
    return let(_wrapped(line), lambda w: F.when(_holds_object(w), F.try_variant_get(w, "$[0]", "variant")))


def _text_only(dtype: T.DataType) -> T.DataType | None:
    """The part of a schema made of text leaves (and the structs and arrays holding them)."""
    if isinstance(dtype, T.StructType):
        kept = [T.StructField(f.name, t, True) for f in dtype.fields if (t := _text_only(f.dataType)) is not None]
        return T.StructType(kept) if kept else None
    if isinstance(dtype, T.ArrayType):
        inner = _text_only(dtype.elementType)
        return T.ArrayType(inner, True) if inner is not None else None
    return dtype if isinstance(dtype, T.StringType) else None


def _text_mismatch(v: Column, dtype: T.DataType) -> Column:
    """An object or array where text is expected, below structs and arrays of the schema."""
    if isinstance(dtype, T.StructType):
        out = None
        for f in dtype.fields:
            m = let(_field(v, f.name), _text_mismatch_of(f.dataType))
            out = m if out is None else (out | m)
        return F.coalesce(out, F.lit(False))
    if isinstance(dtype, T.ArrayType):
        return F.coalesce(F.exists(_as_array(v), _text_mismatch_of(dtype.elementType)), F.lit(False))
    kind = _kind(v)
    return F.coalesce(kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.lit(False))


def _text_mismatch_of(dtype: T.DataType):
    return lambda child: _text_mismatch(child, dtype)


# Spark's JSON reader keeps the raw line in the column for corrupt records when a number, boolean, object or
# array field holds a value of another kind.
_CHECKED_SCHEMA = T.StructType([*record_schema().fields, T.StructField("_corrupt", T.StringType(), True)])
_CHECKED_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}


def _reader_rejects(line: Column) -> Column:
    return F.from_json(line, _CHECKED_SCHEMA, _CHECKED_OPTIONS)["_corrupt"].isNotNull()


def record_mismatch(v: Column, line: Column | None = None) -> Column:
    """True when a parsed record holds a value of the wrong kind for the record schema.
    With the raw ``line``, the JSON reader checks the typed fields and VARIANT kinds are read
    only for text fields; without it every field is checked on the VARIANT."""
    if line is None:
        return let(v, lambda x: mismatch(x, record_schema()))
    text = _text_only(record_schema())
    return _reader_rejects(line) | let(v, lambda x: _text_mismatch(x, text))


def _maybe_nested_text(value: Column, dtype: T.DataType) -> Column:
    """True when a text of a typed record begins like a JSON object or array. The JSON reader puts such values
    into text fields as they stand, so without one there is no :func:`_text_mismatch`."""
    if isinstance(dtype, T.StructType):
        return reduce(or_, [_maybe_nested_text(value[f.name], f.dataType) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return F.coalesce(F.exists(value, lambda e: _maybe_nested_text(e, dtype.elementType)), F.lit(False))
    return F.coalesce(value.startswith("{") | value.startswith("["), F.lit(False))


def lines_to_records(lines: DataFrame, line_col: str = "line", schema: T.StructType | None = None) -> DataFrame:
    """Typed record columns for JSON-object lines; ``_rescued_data`` keeps the raw line when a
    value had the wrong kind (that value is NULL in its field). Other lines are left out."""
    line, text = F.col(line_col), _text_only(record_schema())
    read = lines.filter(is_object(line)).withColumn("_read", F.from_json(line, _CHECKED_SCHEMA, _CHECKED_OPTIONS))
    nested = F.when(_maybe_nested_text(F.col("_read"), text), let(parsed(line), _text_mismatch_of(text)))
    rescued = F.when(F.col("_read._corrupt").isNotNull() | F.coalesce(nested, F.lit(False)), line)
    typed = F.from_json(line, schema, {"mode": "PERMISSIVE"}) if schema else F.col("_read").dropFields("_corrupt")
    return read.withColumns({"_rec": typed, "_rescued_data": rescued}).drop("_read")
