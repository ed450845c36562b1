"""Parse and update JSON strings that may be malformed or contain duplicate keys."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches a string literal, a bracket or comma, or a run of any other characters.
_TOKEN = r'"(?:[^"\\]++|\\.)*+"|[\[\]{},]|[^"\[\]{},]++'


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one well-formed JSON value.

    Spark's parsers return partial results for truncated documents and ignore trailing text. To detect both, the text
    is parsed as the first element of a two-element array. The second is a sentinel: the text's own hash, which the
    text cannot embed to close the array early.
    """
    sentinel = F.xxhash64(text).cast("string")
    items = F.from_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]")),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return F.slice(items, 2, 2).eqNullSafe(F.array(sentinel))


def read_json(text: Column, schema: str) -> Column:
    """Parse a JSON string with the given schema, returning null if it is malformed.

    Values that do not match their declared type become null, although any value can be read as a string. For
    duplicate keys, the last value is used.
    """
    return F.from_json(F.when(is_json(text), text), schema, _STRICT_JSON_OPTIONS)


def json_field(text: Column, name: str) -> Column:
    """Extract a top-level field of any type as a string, or null if it is missing or the JSON is malformed."""
    return read_json(text, f"struct<{name}:string>")[name]


def set_json_fields(text: Column, fields: Mapping[str, Column]) -> Column:
    """Upsert top-level fields of a JSON object, preserving the rest verbatim. Non-objects are treated as ``{}``."""

    def should_keep(member: Column) -> Column:
        return ~F.get(
            F.json_object_keys(F.concat(F.lit("{"), member, F.lit("}"))), 0
        ).isin(*fields)

    preserved = F.transform(
        F.filter(_members(text), should_keep),
        lambda member: F.concat(member, F.lit(",")),
    )
    updates = F.to_json(
        F.struct(*(value.alias(name) for name, value in fields.items())),
        {"ignoreNullFields": "false"},
    )
    return F.concat(F.lit("{"), F.concat_ws("", preserved), F.substr(updates, F.lit(2)))


def _members(text: Column) -> Column:
    """Split a JSON object on its top-level commas into raw ``"key": value`` strings."""
    body = F.regexp_extract(F.when(is_json(text), text), r"(?s)\A\s*\{(.*)\}", 1)

    def consume_token(acc: Column, token: Column) -> Column:
        depth = (
            acc["depth"]
            + token.isin("{", "[").cast("int")
            - token.isin("}", "]").cast("int")
        )
        # Well-formed JSON never contains a raw NUL, so it is a safe delimiter.
        delimited = F.concat(
            acc["marked"], F.when((token == ",") & (depth == 0), "\0").otherwise(token)
        )
        return F.struct(depth.alias("depth"), delimited.alias("marked"))

    initial = F.struct(F.lit(0).alias("depth"), F.lit("").alias("marked"))
    return F.split(
        F.aggregate(
            F.regexp_extract_all(body, F.lit(_TOKEN), 0), initial, consume_token
        )["marked"],
        "\0",
    )
