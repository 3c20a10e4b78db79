"""Landed JSON lines: validation, parsing and schema discovery.

Landed sale files are held one row per line (file name, line number, landing
time, body).  A line *counts* when its body is exactly one complete JSON
object; empty bodies, non-JSON text, objects cut off mid-way, trailing
garbage and JSON values that are not objects are diverted to quarantine.

Validity uses Spark's native JSON parser (``from_json``).  That parser
stops after the first complete value, so ``{}}`` would pass on its own; the
body is therefore parsed inside an array followed by a sentinel element, and
only a two-element array whose second element is the sentinel proves that the
body was consumed to its end.

Field types of an undeclared body are discovered with
``schema_of_variant_agg``, a distributed aggregate, so no line ever leaves
the JVM.
"""

from __future__ import annotations

import json
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Marker appended after the body; it cannot be produced by a body that the
# parser stopped reading early.
_SENTINEL = "tiercast:end-of-line:7f3a9c"

META_COLUMNS = ("file_name", "line_no", "landed_at")


def _parts(body: Column) -> Column:
    """The text of each value up to the sentinel, null where one is no JSON."""
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return F.from_json(F.concat(F.lit("["), body, F.lit(f',"{_SENTINEL}"]')), "array<string>", strict)


def object_variant(body="body") -> Column:
    """The body as a VARIANT when it is one complete JSON object, else null.
    An object that repeats a key has no VARIANT."""
    body = F.col(body) if isinstance(body, str) else body
    return F.when(is_json_object(body), F.try_parse_json(body))


def is_json_object(body="body") -> Column:
    """True when the body is exactly one complete JSON object."""
    body = F.col(body) if isinstance(body, str) else body
    parts = _parts(body)
    whole = body.rlike(r"^[ \t\r\n]*\{") & (F.size(parts) == 2) & (F.try_element_at(parts, F.lit(2)) == F.lit(_SENTINEL))
    return F.coalesce(whole & F.try_element_at(parts, F.lit(1)).isNotNull(), F.lit(False))


def bad_line_reason(body="body") -> Column:
    """'empty' for empty or blank bodies, 'unparseable' for anything else
    that is not one complete object, null for a good line."""
    body = F.col(body) if isinstance(body, str) else body
    return F.when(body.isNull() | (F.trim(body, F.lit(" \t\r\n")) == F.lit("")), F.lit("empty")).when(
        ~is_json_object(body), F.lit("unparseable")
    )


def quarantine(lines: DataFrame, body: str = "body") -> DataFrame:
    """Bad lines with their metadata, body unchanged, and ``reason``."""
    return lines.withColumn("reason", bad_line_reason(body)).where(F.col("reason").isNotNull())


def parse_lines(lines: DataFrame, schema: T.StructType | str, body: str = "body") -> DataFrame:
    """Good lines parsed against a declared schema.

    One row per good line: the metadata columns, then the schema's fields.
    A field that is absent, null or of the wrong type is null; unknown
    fields are ignored.
    """
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    meta = [c for c in META_COLUMNS if c in lines.columns]
    good = lines.where(is_json_object(body)).withColumn("__v", F.try_parse_json(body))
    # The last value of a repeated key counts, and VARIANT refuses such objects.
    plain = F.from_json(F.col(body), schema)
    fields = [F.when(F.col("__v").isNull(), plain.getField(f.name)).otherwise(_typed(_member(F.col("__v"), f.name), f.dataType)) for f in schema.fields]
    return good.select(*meta, *[c.alias(f.name) for c, f in zip(fields, schema.fields)])


def number_field(name: str, body: str = "body") -> Column:
    """The top-level field ``name`` of a good line where it is a number, else null."""
    value = F.try_parse_json(body)
    typed = F.when(value.isNull(), F.from_json(body, f"`{name}` double").getField(name)).otherwise(_typed(_member(value, name), T.DoubleType()))
    return F.when(is_json_object(body), typed)


def _member(value: Column, name: str) -> Column:
    quoted = name.replace("\\", "\\\\").replace("'", "\\'")
    return F.try_variant_get(value, f"$['{quoted}']", "variant")


def _typed(value: Column, kind: T.DataType) -> Column:
    """``value`` as ``kind`` if that is what it was written as, else null."""
    written = F.schema_of_variant(value)
    if isinstance(kind, T.StructType):
        members = [_typed(_member(value, f.name), f.dataType).alias(f.name) for f in kind.fields]
        return F.when(written.startswith("OBJECT<"), F.struct(*members))
    if isinstance(kind, T.StringType):
        fits = written == "STRING"
    elif isinstance(kind, T.BooleanType):
        fits = written == "BOOLEAN"
    elif isinstance(kind, T.IntegralType):
        fits = written == "BIGINT"
    elif isinstance(kind, T.NumericType):
        fits = written.rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)")
    else:
        fits = F.lit(True)
    return F.when(fits, F.try_variant_get(value, "$", kind.simpleString()))


# ------------------------------------------------------------- schema discovery

_DECIMAL = re.compile(r"DECIMAL\(\d+,\s*\d+\)")


def _variant_type_to_ddl(text: str) -> str:
    """Turn a ``schema_of_variant`` type string into Spark DDL: objects
    become structs and all non-integral numbers become doubles."""
    out = text.replace("OBJECT<", "STRUCT<")
    out = _DECIMAL.sub("DOUBLE", out)
    out = re.sub(r"\bFLOAT\b", "DOUBLE", out)
    return out


def _holds(kind: T.DataType, part: type[T.DataType]) -> bool:
    """Whether ``kind`` is, or has somewhere inside, a type ``part``."""
    if isinstance(kind, T.StructType):
        return any(_holds(f.dataType, part) for f in kind.fields)
    return _holds(kind.elementType, part) if isinstance(kind, T.ArrayType) else isinstance(kind, part)


def discover_fields(lines: DataFrame, load: str, body: str = "body") -> dict[int, T.StructType | SchemaChanged]:
    """For each value of the column ``load``, the top-level fields of its good
    lines, in the order in which they tend to appear in the objects.

    One distributed aggregate merges the types of each field in each load.  A
    field that is null throughout is left out, since it does not say what type
    it has.  Where a field has more than one type, the load gets the error
    that says so instead of fields.
    """
    objects = lines.select(F.col(load).alias("load"), object_variant(body).alias("v"), F.json_object_keys(body).alias("keys"))
    members = objects.lateralJoin(objects.sparkSession.tvf.variant_explode_outer(F.col("v").outer()))
    place = F.array_position("keys", F.col("key"))
    merged = members.groupBy("load", "key").agg(F.schema_of_variant_agg("value").alias("type"), F.sum(place).alias("places"), F.count("key").alias("n")).collect()
    total, count = Counter(), Counter()
    for r in merged:
        total[r["key"]] += r["places"] or 0
        count[r["key"]] += r["n"]
    found: dict[int, T.StructType | SchemaChanged] = {}
    for r in sorted(merged, key=lambda r: (r["load"], total[r["key"]] / max(count[r["key"]], 1), r["key"] or "")):
        fields = found.setdefault(r["load"], T.StructType([]))
        if r["key"] is None or isinstance(fields, SchemaChanged):
            continue
        kind = T._parse_datatype_string(_variant_type_to_ddl(r["type"]))
        if _holds(kind, T.VariantType):
            found[r["load"]] = SchemaChanged(f"field {r['key']!r} arrived with more than one type")
            continue
        if isinstance(kind, T.StructType):
            kind = T.StructType([m for m in kind.fields if not _holds(m.dataType, T.NullType)])
        if not _holds(kind, T.NullType) and kind != T.StructType([]):
            fields.add(r["key"], kind, True)
    return found


class SchemaChanged(Exception):
    """A field arrived with a type that conflicts with the stored one."""


def _compatible(stored: T.DataType, seen: T.DataType) -> bool:
    if stored == seen:
        return True
    # A whole number in a column already known to hold fractions is fine.
    if isinstance(stored, T.DoubleType) and isinstance(seen, T.LongType):
        return True
    if isinstance(stored, T.StructType) and isinstance(seen, T.StructType):
        s = {f.name: f.dataType for f in stored.fields}
        return all(f.name not in s or _compatible(s[f.name], f.dataType) for f in seen.fields)
    return False


def widen(stored: T.StructType, seen: T.StructType) -> T.StructType:
    """Stored schema plus the new fields of ``seen`` as nullable columns at
    the end.  Raises ``SchemaChanged`` when a known field changes type.
    Nested structs gain new members the same way."""
    known = {f.name: f for f in stored.fields}
    out = list(stored.fields)
    for f in seen.fields:
        if f.name not in known:
            out.append(T.StructField(f.name, f.dataType, True))
            continue
        old = known[f.name].dataType
        if not _compatible(old, f.dataType):
            raise SchemaChanged(f"field {f.name!r} changed type from {old.simpleString()} to {f.dataType.simpleString()}")
        if isinstance(old, T.StructType) and isinstance(f.dataType, T.StructType):
            idx = out.index(known[f.name])
            out[idx] = T.StructField(f.name, widen(old, f.dataType), True)
    return T.StructType(out)


def schema_json(schema: T.StructType) -> str:
    return schema.json()


def schema_from_json(text: str) -> T.StructType:
    return T.StructType.fromJson(json.loads(text))


__all__ = [
    "META_COLUMNS",
    "object_variant",
    "is_json_object",
    "bad_line_reason",
    "quarantine",
    "parse_lines",
    "number_field",
    "discover_fields",
    "SchemaChanged",
    "widen",
    "schema_json",
    "schema_from_json",
]
