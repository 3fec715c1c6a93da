"""Strict parsing of JSON payloads against a declared schema.

By default, `from_json` is too permissive for monetary data: it coerces the string "4.99" to a number and an object
to a string, and ignores trailing content after the closing brace. Three preprocessing steps make it strict:

- Insert a space after every unescaped quote. After a closing quote it is insignificant whitespace, but after an
  opening quote it tags the string. All values are then parsed as text, and only JSON strings start with a space.
- Quote decimal amounts without that tag, so they keep full precision and are never converted to a double.
- Append an end sentinel, which parses at the expected position only if the payload is one complete value.

As a result, a field is accepted only if it has its declared JSON type, and an invalid field never affects another.
"""

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    StringType,
    StructType,
)

from subledger.functions.text import quoted

_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'rejected'
)"""

# Shorter numbers round-trip through a double without losing precision.
_LONG_NUMBER_PATTERN = r"(?=[-+.0-9eE]{16})-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]{1,3})?(?![.0-9eE])"


def evaluate_once(expression: str) -> str:
    """Wrap a SQL expression so that it is evaluated only once per row.

    Spark inlines a column's expression into every filter on it, which would parse the same JSON repeatedly.
    It cannot inline the output of a generator, even one that yields a single row.
    """
    return f"explode(array({expression}))"


def with_parsed_json(
    df: DataFrame, column: str, schema: StructType, name: str = "doc"
) -> DataFrame:
    """Parse the JSON string in `column` into the column `name`. Use `json_field` to extract typed values.

    The parsed column is null unless the input is exactly one complete JSON object.
    """
    tagged_json = rf"""replace(replace(`{column}`, '"', '" '), '\\" ', '\\"')"""
    if amount_keys := "|".join(map(re.escape, _iter_amount_keys(schema))):
        pattern = quoted(rf'(" (?:{amount_keys})" \s*:\s*)({_LONG_NUMBER_PATTERN})')
        tagged_json = f"""regexp_replace({tagged_json}, {pattern}, '$1"$2"')"""
    wrapped_json = f"""concat('{{"parts":[', {tagged_json}, ',{{"end":true}}]}}')"""
    parts_type = f"array<struct<{_build_raw_schema(schema)}, end: boolean>>"
    # `from_json` also rejects valid JSON with a type mismatch, such as a number in place of an object. Reparse those
    # few payloads one nesting level at a time, which rejects only malformed JSON.
    fallback_expr = f"""transform(
        transform(array(from_json(rejected, 'parts array<string>, rejected string', {_STRICT_JSON_OPTIONS})),
            whole -> if(whole.rejected IS NULL, whole.parts, NULL))[0],
        part -> {_parse_nested_json("part", schema, end=True)})"""
    wrapper_schema = quoted(f"parts {parts_type}, rejected string")
    return (
        df.selectExpr(
            "*",
            f"inline(array(from_json({wrapped_json}, {wrapper_schema}, {_STRICT_JSON_OPTIONS})))",
        )
        .selectExpr(
            "* EXCEPT (parts, rejected)",
            f"if(rejected IS NULL, parts, {fallback_expr}) AS parts",
        )
        .selectExpr(
            "* EXCEPT (parts)",
            f"{evaluate_once('if(get(parts, 1).end, get(parts, 0), NULL)')} AS {name}",
        )
    )


def json_field(
    document: str, schema: StructType, path: str, as_type: DataType | None = None
) -> str:
    """Build SQL to extract a dotted `path` as its declared type, or `as_type` if given. A mismatch yields null."""
    data_type = schema
    for key in path.split("."):
        data_type = data_type[key].dataType
    return _cast_to_type(json_subdocument(document, path), as_type or data_type)


def json_subdocument(document: str, path: str) -> str:
    """Build SQL to extract the object or array at a dotted `path` as a document or an array of documents."""
    return document + "".join(f".` {key}`" for key in path.split("."))


def _cast_to_type(value: str, data_type: DataType) -> str:
    match data_type:
        case ArrayType():
            return f"transform({value}, item -> {_cast_to_type('item', data_type.elementType)})"
        case StructType():
            field_exprs = (
                f"'{name}', {json_field(value, data_type, name)}"
                for name in data_type.names
            )
            return f"if({value} IS NULL, NULL, named_struct({', '.join(field_exprs)}))"
        case StringType():
            return f"if(startswith({value}, ' '), substring({value}, 2), NULL)"
        case BooleanType():
            return f"CASE {value} WHEN 'true' THEN true WHEN 'false' THEN false END"
        case _:
            return f"if(startswith({value}, ' '), NULL, try_cast({value} AS {data_type.simpleString()}))"


def _parse_nested_json(text: str, data_type: DataType, end: bool = False) -> str:
    """Build SQL to parse valid JSON one nesting level at a time. Object or array type mismatches yield null."""
    match data_type:
        case ArrayType():
            item_expr = _parse_nested_json("item", data_type.elementType)
            return f"if(startswith({text}, '['), transform(from_json({text}, 'array<string>'), item -> {item_expr}), NULL)"
        case StructType():
            string_fields = [f"` {name}` string" for name in data_type.names] + [
                "end string"
            ] * end
            field_exprs = [
                f"' {f.name}', {_parse_nested_json(f'level.` {f.name}`', f.dataType)}"
                for f in data_type
            ]
            field_exprs += ["'end', level.end = 'true'"] * end
            level_expr = f"array(from_json({text}, {quoted(', '.join(string_fields))}))"
            struct_expr = f"transform({level_expr}, level -> named_struct({', '.join(field_exprs)}))[0]"
            return f"if(startswith({text}, '{{'), {struct_expr}, NULL)"
        case _:
            return text


def _iter_amount_keys(data_type: DataType) -> Iterator[str]:
    if isinstance(data_type, ArrayType):
        yield from _iter_amount_keys(data_type.elementType)
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield from (
                [field.name]
                if isinstance(field.dataType, DecimalType)
                else _iter_amount_keys(field.dataType)
            )


def _build_raw_schema(schema: StructType) -> str:
    """Build a DDL field list with the nesting of `schema`, space-prefixed field names and string leaf types."""

    def to_raw_type(data_type: DataType) -> str:
        if isinstance(data_type, ArrayType):
            return f"array<{to_raw_type(data_type.elementType)}>"
        return (
            f"struct<{_build_raw_schema(data_type)}>"
            if isinstance(data_type, StructType)
            else "string"
        )

    return ", ".join(
        f"` {field.name}`: {to_raw_type(field.dataType)}" for field in schema
    )
