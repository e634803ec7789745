"""URL handling per RFC 3986, implemented as built-in expressions that run in the JVM.

No URL is rejected as invalid: crawls collect arbitrary text, and none of it may fail a job.
A query is represented as an ordered `array<struct<name, value>>`, called pairs, because a map
would lose the order and any duplicate names.

Parsing a URL is expensive, and most URLs are already in canonical form. The functions
therefore check for that first, and decode and rebuild only the others.
"""

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from storesift.functions.basics import (
    ColumnOrName,
    bind,
    built_once,
    regexp_extract_or_null,
    trimmed,
)

_SCHEME = r"(?:[^:/?#]++:)?+"
_ORIGIN = _SCHEME + r"(?://[^/?#]*+)?+"
_HOST = r"//(?:[^/?#]*@)?+(\[[^\]/?#]*+\]|[^:/?#]++)"
_STRAY_PERCENT = r"%(?![0-9A-Fa-f]{2})"
# Java decodes an encoded surrogate as one invalid character, whereas Unicode specifies three.
_SURROGATE_START = r"%[Ee][Dd](?=%[AaBb])"
_HAS_DOT_SEGMENT = r"(?:^|/)\.\.?(?:/|\z)"
# Matches URLs with a lowercase scheme, no dot segments, and no empty query or fragment.
_TIDY_URL = r"(?s)^[a-z]++:(?:/(?!\.)[^/?#]*+)*+(?:\?[^#]++)?+(?:#.++)?+\z"

# Java matches an explicit character list several times faster than the equivalent ranges.
_UNRESERVED = string.ascii_letters + string.digits + "_.~-"
_NAME = rf"[{_UNRESERVED}]++="
_VALUE = rf"(?:[+{_UNRESERVED}]++|%(?:2[1-9A-CF]|3[A-F]))*+"
# Matches queries that are already in the form `encode_pairs` produces.
_STANDARD_QUERY = rf"^{_NAME}{_VALUE}(?:&{_NAME}{_VALUE})*+\z"
_STANDARD_WITHOUT_REPEATS = rf"^(?:({_NAME}){_VALUE}&(?!\1))*+{_NAME}{_VALUE}\z"


def scheme(url: ColumnOrName) -> Column:
    """Return the lowercase scheme, or an empty string if absent."""
    return F.lower(F.regexp_extract(url, r"^([^:/?#]++):", 1))


def authority(url: ColumnOrName) -> Column:
    """Return the user, host and port as written, or an empty string if absent."""
    return F.regexp_extract(url, rf"^{_SCHEME}//([^/?#]*+)", 1)


def host(url: ColumnOrName) -> Column:
    """Return the lowercase host without user or port, or null if absent."""
    return F.lower(regexp_extract_or_null(url, rf"^{_SCHEME}{_HOST}"))


def path(url: ColumnOrName) -> Column:
    """Return the path, including any `;params`."""
    return F.regexp_extract(url, rf"^{_ORIGIN}([^?#]*+)", 1)


def query(url: ColumnOrName) -> Column:
    """Return the query string without its `?`, or an empty string if absent."""
    return F.regexp_extract(url, r"^[^?#]*+\?([^#]*+)", 1)


def fragment(url: ColumnOrName) -> Column:
    """Return the text after the first `#`, or an empty string if absent."""
    return F.regexp_extract(url, r"(?s)#(.*+)", 1)


def split_params(full_path: ColumnOrName) -> tuple[Column, Column]:
    """Split a path into path and params at the first `;` of its last segment."""
    pattern = r"(?s)^((?:.*/)?+[^;]*+);?(.*+)"
    return F.regexp_extract(full_path, pattern, 1), F.regexp_extract(
        full_path, pattern, 2
    )


def is_in_domain(host_name: Column, domain: str) -> Column:
    """Check whether a host is `domain` or one of its subdomains."""
    return F.concat(F.lit("."), host_name).endswith(f".{domain}")


def query_pairs(url: ColumnOrName, keep_empty: bool = True) -> Column:
    """Parse a URL's query into decoded pairs, preserving any `%` that is not a valid escape."""
    pairs = _decode_query(query(url))
    return pairs if keep_empty else F.filter(pairs, lambda pair: pair["value"] != "")


def first_value(pairs: Column, name: str) -> Column:
    """Return the value of the first pair with the given name, or null if absent."""
    return F.get(F.filter(pairs, lambda pair: pair["name"] == name), 0)["value"]


def encode_pairs(pairs: ColumnOrName) -> Column:
    """Encode pairs as a query, leaving letters, digits and `_.-~` as is and spaces as `+`."""
    encoded_pairs = F.transform(
        pairs,
        lambda pair: F.concat_ws(
            "=", F.url_encode(pair["name"]), F.url_encode(pair["value"])
        ),
    )
    return _to_rfc3986(F.array_join(encoded_pairs, "&"))


def group_by_name(pairs: ColumnOrName) -> Column:
    """Group pairs into one array per name, in order of first occurrence."""
    return bind(
        pairs,
        lambda all_pairs: F.transform(
            F.array_distinct(all_pairs["name"]),
            lambda name: F.filter(all_pairs, lambda pair: pair["name"] == name),
        ),
    )


def last_value_per_name(pairs: ColumnOrName) -> Column:
    """Deduplicate pairs by name, keeping each name's first position and last value."""

    def deduplicate(all_pairs: Column) -> Column:
        has_duplicates = F.size(F.array_distinct(all_pairs["name"])) < F.size(all_pairs)
        last_pairs = F.transform(
            group_by_name(all_pairs), lambda group: F.element_at(group, -1)
        )
        return F.when(has_duplicates, last_pairs).otherwise(all_pairs)

    return bind(pairs, deduplicate)


def with_query(url: ColumnOrName, pairs: Column) -> Column:
    """Return the URL with its entire query replaced by `pairs`."""
    return bind(url, lambda value: _with_query_text(value, encode_pairs(pairs)))


def set_params(url: ColumnOrName, params: Mapping[str, Column | str]) -> Column:
    """Upsert `params` into a URL's query. Their names must not require escaping.

    An existing name keeps its position and has its values replaced. New names are appended.
    Other parameters are kept if non-empty, with duplicate names grouped at their first position.
    """

    def get_param_name(encoded_pair: Column) -> Column:
        return F.substring_index(encoded_pair, "=", 1)

    def merge_params(encoded_pairs: Column) -> Column:
        def format_param(name: Column) -> Column:
            overrides = [
                F.when(name == key, F.concat(F.lit(f"{key}="), _encode(F.lit(value))))
                for key, value in params.items()
            ]
            existing = F.filter(
                encoded_pairs, lambda pair: get_param_name(pair) == name
            )
            return F.coalesce(*overrides, F.array_join(existing, "&"))

        names = F.array_union(
            F.transform(encoded_pairs, get_param_name), F.lit(list(params))
        )
        return F.array_join(F.transform(names, format_param), "&")

    def normalise_query(text: Column) -> Column:
        return F.when(text.rlike(_STANDARD_QUERY), text).otherwise(
            encode_pairs(_decode_query(text))
        )

    def rewrite_url(value: Column) -> Column:
        encoded_pairs = F.split(bind(query(value), normalise_query), "&")
        non_empty = F.filter(
            encoded_pairs, lambda pair: F.substring_index(pair, "=", -1) != ""
        )
        return _with_query_text(value, bind(non_empty, merge_params))

    return bind(url, rewrite_url)


@built_once
def url_key(url: ColumnOrName) -> Column:
    """Return a canonical key shared by equivalent URLs, or an empty string for null.

    The key ignores the case of the scheme and authority, parameter order and escaping,
    and the fragment. A URL without a scheme or host is returned unchanged.
    """

    def canonicalise(value: Column) -> Column:
        def build_key(origin: Column) -> Column:
            key = F.concat(
                F.lower(origin),
                F.lit("/"),
                F.regexp_extract(value, rf"^{_ORIGIN}/([^?#]*+)", 1),
                _with_question_mark(bind(query(value), _sort_query)),
            )
            return F.when(origin != "", key).otherwise(value)

        return bind(
            F.regexp_extract(value, rf"^[^:/?#]++:{_HOST}[^/?#]*+", 0), build_key
        )

    # A nullable join key would be evaluated a second time for the join's null check.
    return F.coalesce(bind(url, canonicalise), F.lit(""))


@built_once
def resolve(base: ColumnOrName, link: ColumnOrName) -> Column:
    """Trim `link` and resolve it against the `base` URL."""

    def to_absolute(relative: Column) -> Column:
        def normalise(url: Column) -> Column:
            has_own_path = relative.rlike(r"^[^?#]")
            has_dot_segments = has_own_path & path(url).rlike(_HAS_DOT_SEGMENT)
            resolved = F.when(has_dot_segments, _remove_dot_segments(url)).otherwise(
                url
            )
            rebuilt = bind(
                resolved, lambda value: _with_query_text(value, query(value))
            )
            return F.when(url.rlike(_TIDY_URL), url).otherwise(rebuilt)

        return bind(F.concat(_inherited_prefix(base, relative), relative), normalise)

    return bind(trimmed(link), to_absolute)


def _inherited_prefix(base: ColumnOrName, link: Column) -> Column:
    """Return the prefix of `base` needed to make `link` absolute."""

    def extract_prefix(pattern: str) -> Column:
        return F.regexp_extract(base, f"^{pattern}", 0)

    lacks_path = F.rlike(base, F.lit(rf"^{_SCHEME}//[^/?#]*+(?!/)"))
    base_dir = F.concat(
        extract_prefix(_ORIGIN + r"(?:[^?#]*/)?"), F.when(lacks_path, "/").otherwise("")
    )
    return (
        F.when(link.rlike(r"^[^:/?#]++:"), "")
        .when(link.startswith("//"), extract_prefix(_SCHEME))
        .when(link.startswith("/"), extract_prefix(_ORIGIN))
        .when(link.startswith("?"), extract_prefix(r"[^?#]*+"))
        .when(link.rlike(r"^[^#]"), base_dir)
        .otherwise(extract_prefix(r"[^#]*+"))
    )


def _remove_dot_segments(url: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_extract(acc, r"(?s)^(.*)/", 1)
        return F.when(segment == "/..", parent).otherwise(F.concat(acc, segment))

    terminated_path = F.regexp_replace(path(url), r"(?:^|/)\.\.?\z", "$0/")
    segments = F.split(
        F.regexp_replace(terminated_path, r"^(?:\.\.?/)++", ""), r"(?=/)"
    )
    return F.concat(
        F.regexp_extract(url, rf"^{_ORIGIN}", 0),
        F.aggregate(F.array_remove(segments, "/."), F.lit(""), apply_segment),
        F.regexp_extract(url, r"(?s)[?#].*+", 0),
    )


def _decode_query(text: Column) -> Column:
    def decode_pair(parts: Column) -> Column:
        value = F.coalesce(F.get(parts, 1), F.lit(""))
        return F.struct(
            F.url_decode(parts[0]).alias("name"), F.url_decode(value).alias("value")
        )

    escaped = F.regexp_replace(text, _STRAY_PERCENT, "%25")
    encoded_pairs = F.array_remove(
        F.split(F.regexp_replace(escaped, _SURROGATE_START, "%FF"), "&"), ""
    )
    return F.transform(
        F.transform(encoded_pairs, lambda pair: F.split(pair, "=", 2)), decode_pair
    )


def _sort_query(text: Column) -> Column:
    # Unlike "=", a newline sorts before every character allowed in a canonical name.
    sorted_pairs = F.sort_array(F.split(F.replace(text, F.lit("="), F.lit("\n")), "&"))
    sorted_query = F.replace(F.array_join(sorted_pairs, "&"), F.lit("\n"), F.lit("="))

    def normalise_if_needed(candidate: Column) -> Column:
        is_canonical = candidate.rlike(_STANDARD_WITHOUT_REPEATS) & ~text.contains("\n")
        reencoded = encode_pairs(F.sort_array(_decode_query(text)))
        return F.when(is_canonical, candidate).otherwise(reencoded)

    return bind(sorted_query, normalise_if_needed)


def _encode(text: Column) -> Column:
    return _to_rfc3986(F.url_encode(text))


def _to_rfc3986(encoded: Column) -> Column:
    """Escape `*` and unescape `~`, because `url_encode` follows an older standard."""
    return F.replace(
        F.replace(encoded, F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~")
    )


def _with_question_mark(text: Column) -> Column:
    return bind(
        text,
        lambda value: F.when(value == "", "").otherwise(F.concat(F.lit("?"), value)),
    )


def _with_query_text(url: Column, text: Column) -> Column:
    """Replace the query string, lowercase the scheme, and drop an empty query or fragment."""
    return F.concat(
        F.lower(F.regexp_extract(url, rf"^{_SCHEME}", 0)),
        F.regexp_extract(url, rf"^{_SCHEME}([^?#]*+)", 1),
        _with_question_mark(text),
        F.regexp_extract(url, r"(?s)#.++", 0),
    )
