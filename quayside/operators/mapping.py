"""Mappings: the declared kind of each field of an index, and the typing of text documents by it."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, create_map, lit, trim, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from quayside.functions.numbers import parse_float, parse_integer
from quayside.functions.text import is_blank
from quayside.functions.times import parse_time

KIND_KEY = "kind"


class FieldKind(NamedTuple):
    """How a kind is stored, and how trimmed text becomes such a value or else null. Text kinds have no parser."""

    data_type: DataType
    parse: Callable[[Column], Column] | None = None


KINDS = {
    "keyword": FieldKind(StringType()),
    "text": FieldKind(StringType()),
    "integer": FieldKind(IntegerType(), parse_integer),
    "long": FieldKind(LongType(), lambda text: parse_integer(text, "bigint")),
    "float": FieldKind(FloatType(), parse_float),
    "double": FieldKind(DoubleType(), lambda text: parse_float(text, "double")),
    "date": FieldKind(TimestampNTZType(), parse_time),
    "boolean": FieldKind(
        BooleanType(), lambda text: when(text.isin("true", "false"), text == "true")
    ),
}


def mapping_to_schema(mapping: Mapping[str, str]) -> StructType:
    """The schema for a mapping (field → kind). Each field's metadata keeps its kind, so the index remembers it."""
    unknown = sorted(set(mapping.values()) - set(KINDS))
    if unknown:
        raise ValueError(f"Unknown field kinds {unknown}; choose from {sorted(KINDS)}")
    return StructType(
        [
            StructField(name, KINDS[kind].data_type, metadata={KIND_KEY: kind})
            for name, kind in mapping.items()
        ]
    )


def schema_to_mapping(schema: StructType) -> dict[str, str]:
    """The inverse of `schema_of`. Fields without a declared kind are left out."""
    return {
        field.name: field.metadata[KIND_KEY]
        for field in schema
        if KIND_KEY in field.metadata
    }


def get_field_kind(field: StructField) -> str:
    """The kind declared for a field, or else the first kind that is stored as its type."""
    kinds = (name for name, kind in KINDS.items() if kind.data_type == field.dataType)
    kind = field.metadata.get(KIND_KEY) or next(kinds, None)
    if kind is None:
        raise ValueError(f"No field kind can hold {field.simpleString()}")
    return kind


def apply_mapping(documents: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Give each mapped column its kind, and type the text columns that the mapping declares as something else.

    Blank text becomes null. So does text that does not fit, whose field is then also named in the sorted ``errors``
    array. The map ``raw`` keeps those columns as they came.
    """
    declared = mapping_to_schema(mapping)
    is_text = {
        field.name
        for field in documents.schema
        if isinstance(field.dataType, StringType)
    }
    parsers = {
        name: KINDS[kind].parse
        for name, kind in sorted(mapping.items())
        if name in is_text
    }
    parsed = {name: parse(trim(name)) for name, parse in parsers.items() if parse}

    def conformed(name: str) -> Column:
        if name not in mapping:
            return col(name)
        field = declared[name]
        return (
            parsed.get(name, col(name))
            .cast(field.dataType)
            .alias(name, metadata=field.metadata)
        )

    raw = create_map(
        *[part for name in parsed for part in (lit(name), col(name))]
    ).cast("map<string,string>")
    typed = documents.select(*map(conformed, documents.columns), raw.alias("raw"))
    refused = [
        when(col(name).isNull() & ~is_blank(col("raw")[name]), name) for name in parsed
    ]
    return typed.withColumn(
        "errors", array_compact(array(*refused).cast("array<string>"))
    )
