"""Strict parsing of untrusted JSON text.

Spark's parser ignores content after the first value, reformats numbers, and returns both strings and objects as text.
Injecting markers before parsing, including a random sentinel that producers cannot guess, works around all three.
"""

import secrets
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    map_keys,
    regexp_replace,
    substr,
    transform,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_KEY = secrets.token_hex(6)
_STRING_TAG = "'"

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
# Each match is anchored to the end of the previous one, so malformed input fails fast and is never rescanned.
_NEXT_STRING = rf'\G([^"]*+)"({_STRING_BODY})"'
_NEXT_NUMBER = rf'\G((?:"{_STRING_BODY}"|[^"\d-]++)*+)({_NUMBER})(?=\s*+[,}}\]])'


def parse_object_fields(text: Column, field_names: Iterable[str]) -> Column:
    """Parse top-level fields into a struct, or null if ``text`` is not a single JSON object. See ``field_text``."""
    fields_ddl = ", ".join(
        f"`{name}`: string" for name in (*field_names, _SENTINEL_KEY)
    )
    quoted = regexp_replace(text, _NEXT_NUMBER, f'$1"{_SENTINEL_KEY}$2{_SENTINEL_KEY}"')
    parsed = from_json(
        _wrap_with_sentinel(quoted),
        f"array<struct<{fields_ddl}>>",
        _STRICT_JSON_OPTIONS,
    )
    return _unwrap_single_value(parsed)


def field_text(field: Column) -> Column:
    """Return a ``parse_object_fields`` field as text: strings unescaped, other values as JSON with numbers verbatim."""
    return when(
        field.contains(_SENTINEL_KEY),
        regexp_replace(field, f'"?{_SENTINEL_KEY}(.+?){_SENTINEL_KEY}"?', "$1"),
    ).otherwise(field)


def object_keys(text: Column) -> Column:
    """Return the top-level keys, or null if ``text`` is not a single JSON object."""
    parsed = from_json(
        _wrap_with_sentinel(text), "array<map<string, string>>", _STRICT_JSON_OPTIONS
    )
    return map_keys(_unwrap_single_value(parsed))


def parse_document(text: Column, *field_names: str) -> Column:
    """Like ``as_object``, but parse a full document of any size. For duplicate keys, the last value is used.

    Members are *tagged values*: JSON text whose first character identifies the type. Read them with the helpers below.
    """
    tagged = regexp_replace(text, _NEXT_STRING, f'$1"{_STRING_TAG}$2"')
    parsed = from_json(
        _wrap_with_sentinel(tagged),
        f"array<struct<{_tagged_fields_ddl(field_names)}, `{_SENTINEL_KEY}`: string>>",
        _STRICT_JSON_OPTIONS,
    )
    return _unwrap_single_value(parsed)


def as_object(value: Column, *field_names: str) -> Column:
    """Parse the named members of a tagged value into a struct for ``get_member``, or null if it is not an object."""
    return when(
        value.startswith("{"),
        from_json(value, f"struct<{_tagged_fields_ddl(field_names)}>"),
    )


def get_member(members: Column, name: str) -> Column:
    """Return a member's tagged value, or null if it is missing or JSON ``null``."""
    return members[_STRING_TAG + name]


def as_list(value: Column) -> Column:
    """Return the elements of a tagged value, or null if it is not an array."""
    return when(value.startswith("["), from_json(value, "array<string>"))


def as_string(value: Column) -> Column:
    """Return a tagged value as text, or null if it is not a string."""
    return when(value.startswith(_STRING_TAG), substr(value, lit(2)))


def as_number(value: Column) -> Column:
    """Return a tagged value as a double, or null if it is not a number. ``true`` and ``"1"`` are not coerced."""
    return value.try_cast("double")


def _tagged_fields_ddl(field_names: Iterable[str]) -> str:
    return ", ".join(f"`{_STRING_TAG}{name}`: string" for name in field_names)


def _wrap_with_sentinel(text: Column) -> Column:
    # An array forces the parser past the first value. The sentinel is at index 1 only if exactly one value precedes it.
    return concat(lit("["), text, lit(f',{{"{_SENTINEL_KEY}":"end"}}]'))


def _unwrap_single_value(parsed: Column) -> Column:
    # Bind the parsed array to a lambda variable so the text is parsed only once for both references.
    return transform(
        array(parsed),
        lambda values: when(get(values, 1)[_SENTINEL_KEY].isNotNull(), values[0]),
    )[0]
