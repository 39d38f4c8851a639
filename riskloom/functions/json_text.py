"""Strict parsing of untrusted JSON."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    sha2,
    size,
    struct,
    transform,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_json_object(text: Column, field_names: Iterable[str]) -> Column:
    """Parse the named fields to a struct of strings; null unless ``text`` is exactly one object.

    Spark's parser ignores trailing content after the first value, so the input is wrapped in an
    array between two sentinel objects. The sentinels hold the input's own SHA-256, which it cannot
    contain, so an injection that closes the array and opens another is detected.
    """
    fields_ddl = ", ".join(f"`{name}` string" for name in (*field_names, "_seal"))
    schema = f"items array<struct<{fields_ddl}>>, corrupt string"

    def parse_wrapped(digest: Column) -> Column:
        sentinel = concat(lit('{"_seal":"'), digest, lit('"}'))
        wrapped = concat(
            lit('{"items":['), sentinel, lit(","), text, lit(","), sentinel
        )
        parsed = from_json(concat(wrapped, lit("]}")), schema, _STRICT_JSON_OPTIONS)
        return struct(parsed.alias("parsed"), digest.alias("seal"))

    def extract_payload(result: Column) -> Column:
        items = result["parsed"]["items"]
        corrupt = result["parsed"]["corrupt"]
        first_ok, last_ok = (
            get(items, index)["_seal"] == result["seal"] for index in (0, 2)
        )
        return when(
            corrupt.isNull() & (size(items) == 3) & first_ok & last_ok, get(items, 1)
        )

    # Transforming a single-element array evaluates the value once, however often it is referenced.
    return transform(transform(array(sha2(text, 256)), parse_wrapped), extract_payload)[
        0
    ]
