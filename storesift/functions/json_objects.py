"""Strict JSON object parsing in the JVM, independent of the session configuration.

On its own, `from_json` coerces numbers to strings, continues past malformed members and ignores
content after the first value, so it would accept truncated and concatenated lines. This module
requires the input to be exactly one object. Every string in it is prefixed with a marker
character, so a member's JSON type can still be identified after it is parsed as a string.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from storesift.functions.basics import WHITE_SPACE, ColumnOrName, bind

# With the default parser limits, long strings, long numbers or deep nesting invalidate the input.
NO_LIMITS = dict.fromkeys(
    ["maxStringLen", "maxNumLen", "maxNestingDepth"], str(2**31 - 1)
)

_OPTIONS = NO_LIMITS | {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_CHECKSUM_FIELD = "_seal"
# No other JSON value begins with this letter.
_STRING_MARKER = "s"
_REST_OF_STRING = r'(?:[^"\\]++|\\.)*+"'
_STRING = f'"{_REST_OF_STRING}'
# Matches the start of an object, or of an array that contains an object or another array.
_NESTED = rf'\s*+(?:\{{|\[(?:{_STRING}|[^"\[\]{{]++)*+[\[{{])'
_UP_TO_NESTED_VALUE = rf'\G(?:{_STRING}|[^":]++|:(?!{_NESTED}))*+:'


def is_single_object(text: ColumnOrName) -> Column:
    """Check whether `text` is exactly one valid JSON object.

    The input is parsed as the first element of an array whose second element holds its checksum.
    The checksum is only read back there if the object is well-formed with no trailing content.
    """
    checksum = F.xxhash64(text).cast("string")
    wrapped = F.concat(
        F.lit("["), text, F.lit(f',{{"{_CHECKSUM_FIELD}":"'), checksum, F.lit('"}]')
    )
    parsed_checksums = F.from_json(
        wrapped, f"array<struct<{_CHECKSUM_FIELD}: string>>", _OPTIONS
    )[_CHECKSUM_FIELD]
    starts_with_brace = F.ltrim(text, F.lit(WHITE_SPACE)).startswith("{")
    return starts_with_brace & F.slice(parsed_checksums, 2, 2).eqNullSafe(
        F.array(checksum)
    )


def parse_object(text: ColumnOrName, names: Sequence[str]) -> Column:
    """Parse the top-level members `names` into a struct; null unless `text` is exactly one object.

    Duplicate keys keep their last value. Decode the members with the functions below.
    """
    marked = F.regexp_replace(text, f'"({_REST_OF_STRING})', f'"{_STRING_MARKER}$1')
    # Move nested values under a key outside the schema, so the parser skips them at any depth.
    flat_json = F.regexp_replace(marked, _UP_TO_NESTED_VALUE, '$0{},"":')
    parsed = F.from_json(
        flat_json,
        ", ".join(f"`{_STRING_MARKER}{name}` string" for name in names),
        _OPTIONS,
    )
    output_fields = ", ".join(f"`{name}`: string" for name in names)
    return F.when(is_single_object(text), parsed.cast(f"struct<{output_fields}>"))


def is_absent(member: Column) -> Column:
    """Check whether a member is missing or a JSON null."""
    return member.isNull()


def as_string(member: Column) -> Column:
    """Return the member if it is a JSON string, otherwise null."""
    return F.when(member.startswith(_STRING_MARKER), F.substr(member, F.lit(2)))


def as_integer(member: Column) -> Column:
    """Return the member if it is a JSON integer that fits in 64 bits, otherwise null."""
    return F.when(member.rlike(r"^-?[0-9]+\z"), member.try_cast("bigint"))


def as_strings(member: Column) -> Column:
    """Return the member if it is a JSON array containing only strings, otherwise null."""
    items = F.from_json(
        F.when(member.startswith("["), member), "array<string>", _OPTIONS
    )
    strings = F.transform(items, as_string)
    return bind(strings, lambda values: F.when(F.forall(values, F.isnotnull), values))
