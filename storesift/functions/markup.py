"""Declarative extraction from HTML columns.

A `Field` defines what to extract. Fields can be nested, and `read` turns one into a typed column:

    offer = record(id=attribute("", "data-offer"), name=plain("h2"))
    games.select(read("products", each(".offer", offer)))

Each page is indexed once, regardless of the number of fields. Selectors may use type, `*`, `#id`,
`.class`, `[attr]`, `[attr*='v']`, `:last-child`, `:not(#id)` and the descendant combinator.
The empty selector matches the enclosing element.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from storesift.functions.basics import ColumnOrName
from storesift.functions.css import parse_selector
from storesift.functions.tag_index import TagIndex, lists

# Pages are indexed in chunks of roughly this size to limit memory use per task.
BYTES_PER_INDEX = 8 << 20


@dataclass(frozen=True)
class Field:
    """A Spark data type and a vectorised function that extracts one value per scope element."""

    data_type: DataType
    read: Callable[[TagIndex, np.ndarray], pa.Array]


def attribute(css: str, name: str) -> Field:
    """Extract attribute `name` from the first match that has it, with entities decoded."""
    selector = parse_selector(css)

    def extract(index: TagIndex, scopes: np.ndarray) -> pa.Array:
        parent_indices, matches = index.select(selector, scopes)
        values = index.attribute(matches, name.lower())
        valid_parent_indices = parent_indices[np.asarray(values.is_valid())]
        return _first_per_parent(valid_parent_indices, len(scopes), values.drop_null())

    return Field(StringType(), extract)


def texts(css: str) -> Field:
    """Extract the direct child text nodes of all matches, untrimmed and with entities decoded."""
    selector = parse_selector(css)

    def extract(index: TagIndex, scopes: np.ndarray) -> pa.Array:
        parent_indices, nodes = index.own_texts(*index.select(selector, scopes))
        return lists(parent_indices, len(scopes), nodes)

    return Field(ArrayType(StringType()), extract)


def text(css: str) -> Field:
    """Extract the first text node that `texts` would return. Text in child elements is excluded."""
    selector = parse_selector(css)

    def extract(index: TagIndex, scopes: np.ndarray) -> pa.Array:
        parent_indices, nodes = index.own_texts(*index.select(selector, scopes))
        return _first_per_parent(parent_indices, len(scopes), nodes)

    return Field(StringType(), extract)


def html(css: str) -> Field:
    """Extract the unmodified outer HTML of the first match."""
    return first(css, Field(StringType(), TagIndex.source))


def plain(css: str = "", without: Sequence[str] = ()) -> Field:
    """Extract the first match's text, collapsing whitespace and excluding matches of `without`."""
    exclusions = [parse_selector(excluded_css) for excluded_css in without]
    return first(
        css,
        Field(
            StringType(), lambda index, matches: index.plain_text(matches, exclusions)
        ),
    )


def count(css: str) -> Field:
    """Count the matching elements."""
    selector = parse_selector(css)

    def count_matches(index: TagIndex, scopes: np.ndarray) -> pa.Array:
        parent_indices, _ = index.select(selector, scopes)
        return pa.array(np.bincount(parent_indices, minlength=len(scopes)))

    return Field(LongType(), count_matches)


def first(css: str, field: Field) -> Field:
    """Extract `field` from the first match, or null if nothing matches."""
    selector = parse_selector(css)

    def extract(index: TagIndex, scopes: np.ndarray) -> pa.Array:
        parent_indices, matches = index.select(selector, scopes)
        parent_indices, first_indices = np.unique(parent_indices, return_index=True)
        return _first_per_parent(
            parent_indices, len(scopes), field.read(index, matches[first_indices])
        )

    return Field(field.data_type, extract)


def each(css: str, field: Field) -> Field:
    """Extract `field` from every match into an array, in document order."""
    selector = parse_selector(css)

    def extract(index: TagIndex, scopes: np.ndarray) -> pa.Array:
        parent_indices, matches = index.select(selector, scopes)
        return lists(parent_indices, len(scopes), field.read(index, matches))

    return Field(ArrayType(field.data_type), extract)


def record(**fields: Field) -> Field:
    """Combine named fields into a struct."""

    def extract(index: TagIndex, scopes: np.ndarray) -> pa.Array:
        columns = [field.read(index, scopes) for field in fields.values()]
        return pa.StructArray.from_arrays(columns, list(fields))

    struct_fields = [
        StructField(name, field.data_type) for name, field in fields.items()
    ]
    return Field(StructType(struct_fields), extract)


def findings(fields: Sequence[Field]) -> Field:
    """Combine one or more text fields into a nested array, with one array of strings per field.

    Unlike with `record`, the schema does not grow with the number of fields.
    """

    def to_list_array(values: pa.Array) -> pa.Array:
        if pa.types.is_list(values.type):
            return values
        return lists(np.flatnonzero(values.is_valid()), len(values), values.drop_null())

    def extract(index: TagIndex, scopes: np.ndarray) -> pa.Array:
        values_by_field = pa.concat_arrays(
            [to_list_array(field.read(index, scopes)) for field in fields]
        )
        scope_order = (
            np.arange(len(values_by_field)).reshape(len(fields), len(scopes)).T.ravel()
        )
        parent_indices = np.repeat(np.arange(len(scopes)), len(fields))
        return lists(parent_indices, len(scopes), values_by_field.take(scope_order))

    return Field(ArrayType(ArrayType(StringType())), extract)


def read(source: ColumnOrName, field: Field) -> Column:
    """Extract `field` from an HTML column with an Arrow UDF. Null input returns null."""

    @F.arrow_udf(field.data_type)
    def read_markup(pages: pa.Array) -> pa.Array:
        return read_pages(pages, field)

    return read_markup(source)


def plain_text(source: ColumnOrName) -> Column:
    """Convert an HTML fragment to text, replacing tags with spaces and collapsing whitespace."""
    return read(source, plain())


def read_pages(pages: pa.Array, field: Field) -> pa.Array:
    """Extract `field` from one batch of pages. Also useful for testing a new field."""

    def read_chunk(start: int, stop: int) -> pa.Array:
        index = TagIndex(pages[start:stop].drop_null())
        return field.read(index, index.roots)

    pages = pages.cast(pa.string())
    chunk_ids = (
        np.cumsum(pc.binary_length(pages).fill_null(0).to_numpy()) // BYTES_PER_INDEX
    )
    chunk_offsets = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(pages)]
    values = pa.concat_arrays(
        [read_chunk(*bounds) for bounds in pairwise(chunk_offsets)]
    )
    return _first_per_parent(np.flatnonzero(pages.is_valid()), len(pages), values)


def _first_per_parent(
    parent_indices: np.ndarray, count: int, values: pa.Array
) -> pa.Array:
    """Return the first value, or null, for each of `count` parents.

    `values` must be sorted by parent index.
    """
    offsets = parent_indices.searchsorted(np.arange(count + 1))
    return values.take(pa.array(offsets[:-1], mask=np.diff(offsets) == 0))
