"""An array-backed index of the HTML tags in a batch of pages, used by `markup`.

Spark's XPath functions need well-formed XML, which web pages are not, so this step runs in NumPy
and Arrow. No DOM tree is built. Tags are numbered in document order across all pages, an element
is identified by the index of its start tag, and its descendants are found by binary search.
Python loops only handle the special cases: comments, scripts, unclosed tags and entities.
"""

import html.entities
import re
import sys
from collections import Counter
from collections.abc import Callable, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from storesift.functions.css import CompoundSelector

# The HTML elements that have neither content nor an end tag.
VOID_ELEMENTS = (
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Arrow regex patterns, evaluated once per distinct tag.
_VALUE = r"""=\s*(?:"[^"]*"|'[^']*'|[^\s>"'][^\s>]*\s)"""
_OPENING = rf"^<[a-zA-Z](?:[^=>]|{_VALUE})*?"
_WHOLE_TAG = rf"""^</[a-zA-Z][^>]*>$|{_OPENING}(?:=\s*(?:[^\s>"'][^\s>]*)?)?>$"""
_RAW_TEXT_TAG = r"(?i)^<(?:script|style)[\s/>]"

# Matches a tag, comment or declaration, plus any raw text after it. Every branch also matches at
# the end of a truncated page, which avoids backtracking.
_MARKUP = re.compile(
    rb"""(?P<tag>
      <(?: (?P<raw>script|style)(?=[\s/>]) | [a-z] )
        (?: [^>=]++ | =\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+) )*+ >?
      | <!--(?: -?> | .*?(?:--!?>|\Z) )
      | <[/!?][^>]*+>?
    ) (?(raw) (?: [^<]++ | <(?!/(?P=raw)[\s/>]) )*+ )""",
    re.VERBOSE | re.IGNORECASE | re.DOTALL,
)
_ENTITY = re.compile(r"&(?:#[xX]?[0-9a-fA-F]+;?|([0-9a-zA-Z]+[;=]?))")
_ENTITY_IN_TEXT = re.compile(
    r"&#(?:0*([0-9]{1,8})[0-9]*|[xX]([0-9a-fA-F]+));?|&[0-9a-zA-Z]+;?"
)


class TagIndex:
    """An index of the tags in non-null pages. An unclosed element ends where its parent does.

    `roots` holds one root element per page. Methods with multiple results per scope return the
    parent indices (each result's position in `scopes`) and a flat array of the results.
    """

    def __init__(self, pages: pa.StringArray):
        # Token 2n is tag n, and token 2n + 1 is the text after it. Empty tags separate the pages.
        self._pieces = _tokenise_html(pa.concat_arrays([pages]))
        # Most tags repeat across a site's pages, so dictionary-encode them to parse each only once.
        encoded = self._pieces[::2].dictionary_encode()
        self._tags = encoded.dictionary
        self._codes = np.asarray(encoded.indices, np.intp)
        self._values, self._fitting = {}, {}

        # These arrays have one entry per distinct tag and are indexed through `_codes`.
        complete_tags = pc.if_else(_matches(self._tags, _WHOLE_TAG), self._tags, None)
        self._names = pc.ascii_lower(_extract(complete_tags, r"^</?(?P<name>[^\s/>]+)"))
        is_end = _matches(complete_tags, "^</")
        self._is_start = np.asarray(complete_tags.is_valid()) & ~is_end
        self._is_raw = _matches(complete_tags, _RAW_TEXT_TAG)
        is_void = self._is_named(*VOID_ELEMENTS)

        # `_signs` and `_ends` have one entry per tag occurrence.
        name_ids = self._names.dictionary_encode().indices.fill_null(-1).to_numpy() + 1
        self._signs = np.where(is_end, -name_ids, name_ids * ~is_void)[self._codes]
        page_boundaries = np.flatnonzero(_matches(self._tags, "^$")[self._codes])
        self._ends = _match_end_tags(self._signs, page_boundaries)
        self.roots = page_boundaries[:-1]

    def select(
        self, selector: Sequence[CompoundSelector], scopes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the matches in each scope, in document order. An empty selector matches the scope."""
        parent_indices = np.arange(len(scopes))
        matches = scopes
        for compound in selector:
            # Skip elements nested in an earlier match, as they would only produce duplicates.
            max_end_keys = _running_max(self._keys(parent_indices, self._ends[matches]))
            is_outermost = self._keys(parent_indices, matches) >= max_end_keys[:-1]
            candidates = self._elements_that_fit(compound)
            ranges = candidates.searchsorted(
                [matches[is_outermost] + 1, self._ends[matches[is_outermost]]]
            )
            range_indices, positions = _expand_ranges(*ranges)
            parent_indices = parent_indices[is_outermost][range_indices]
            matches = candidates[positions]
        return parent_indices, matches

    def attribute(self, elements: np.ndarray, name: str) -> pa.StringArray:
        """Return each element's value for the attribute, or null if it is missing."""
        return (
            self._attribute_values(name).take(self._codes[elements]).dictionary_decode()
        )

    def source(self, elements: np.ndarray) -> pa.StringArray:
        """Return each element's outer HTML."""
        stops = 2 * self._ends[elements] + self._is_closed(elements)
        parent_indices, token_indices = _expand_ranges(2 * elements, stops)
        return pc.binary_join(
            lists(parent_indices, len(elements), self._pieces.take(token_indices)), ""
        )

    def own_texts(
        self, parent_indices: np.ndarray, elements: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Return the elements' direct child text nodes, in document order per parent index."""
        # Direct text nodes follow the tags that leave the nesting depth equal to the element's.
        key_ranges = self._keys(
            self._depths[elements], np.array([elements, self._ends[elements]])
        )
        range_indices, positions = _expand_ranges(
            *self._by_depth.searchsorted(key_ranges)
        )
        parent_indices = parent_indices[range_indices]
        tags = self._by_depth[positions] % len(self._codes)
        tags = tags[np.lexsort([tags, parent_indices])]
        raw_texts = self._pieces.take(2 * tags + 1)
        texts = pc.if_else(
            self._is_raw[self._codes[tags]],
            raw_texts,
            _decode_entities(raw_texts, _decode_text),
        )
        is_non_empty = pc.binary_length(texts).to_numpy() > 0
        return parent_indices[is_non_empty], texts.filter(is_non_empty)

    def plain_text(
        self, elements: np.ndarray, exclusions: Sequence[list[CompoundSelector]]
    ) -> pa.StringArray:
        """Return each element's text, collapsing whitespace and skipping matches of `exclusions`."""
        parent_indices, tags = _expand_ranges(elements, self._ends[elements])
        is_included = ~self._is_raw[self._codes[tags]]
        keys = self._keys(parent_indices, tags)
        for selector in exclusions:
            excluded_parents, excluded = self.select(selector, elements)
            max_end_keys = _running_max(
                self._keys(excluded_parents, self._ends[excluded])
            )
            is_included &= (
                keys
                >= max_end_keys[
                    self._keys(excluded_parents, excluded).searchsorted(
                        keys, side="right"
                    )
                ]
            )
        nodes = lists(
            parent_indices[is_included],
            len(elements),
            self._pieces.take(2 * tags[is_included] + 1),
        )
        texts = pc.ascii_trim(
            _decode_entities(pc.binary_join(nodes, " "), _decode_text), " \t\r\n"
        )
        return pc.replace_substring_regex(texts, r"[ \t\r\n]{2,}|[\t\r\n]", " ")

    def _elements_that_fit(self, compound: CompoundSelector) -> np.ndarray:
        if compound not in self._fitting:
            is_match = self._is_start & (
                self._is_named(compound.tag) if compound.tag else True
            )
            for attribute, pattern, should_match in compound.conditions:
                values = self._attribute_values(attribute)
                matches_pattern = np.append(_matches(values.dictionary, pattern), False)
                is_match &= (
                    matches_pattern[values.indices.fill_null(-1).to_numpy()]
                    == should_match
                )
            matches = np.flatnonzero(is_match[self._codes])
            self._fitting[compound] = (
                matches[self._is_last_child(matches)]
                if compound.last_child
                else matches
            )
        return self._fitting[compound]

    def _attribute_values(self, name: str) -> pa.DictionaryArray:
        if name not in self._values:
            self._values[name] = _extract_attribute(self._tags, name)
        return self._values[name]

    def _keys(self, groups: np.ndarray, tags: np.ndarray) -> np.ndarray:
        """Build composite integer keys that sort by group, then by document order."""
        return groups * len(self._codes) + tags

    def _is_named(self, *names: str) -> np.ndarray:
        return np.asarray(pc.is_in(self._names, pa.array(names)))

    def _is_closed(self, elements: np.ndarray) -> np.ndarray:
        """Check whether each element is closed by its own tag rather than implicitly."""
        return self._signs[self._ends[elements]] == -self._signs[elements]

    def _is_last_child(self, elements: np.ndarray) -> np.ndarray:
        """Check whether each element's parent or page ends before a sibling element starts."""
        is_start = self._is_start[self._codes]
        is_boundary = is_start.copy()
        is_boundary[self._ends[is_start]] = is_boundary[self._ends[self.roots]] = True
        tags = np.flatnonzero(is_boundary)
        return ~is_start[
            tags[tags.searchsorted(self._ends[elements] + self._is_closed(elements))]
        ]

    @cached_property
    def _depths(self) -> np.ndarray:
        """The number of open elements after each tag."""
        is_opening = self._signs > 0
        return np.cumsum(
            is_opening - np.bincount(self._ends[is_opening], minlength=len(is_opening))
        )

    @cached_property
    def _by_depth(self) -> np.ndarray:
        return np.sort(self._keys(self._depths, np.arange(len(self._codes))))


def lists(
    parent_indices: np.ndarray, num_parents: int, values: pa.Array
) -> pa.ListArray:
    """Group `values` into one list per parent. The values must be sorted by parent index."""
    return pa.ListArray.from_arrays(
        parent_indices.searchsorted(np.arange(num_parents + 1)), values
    )


def _tokenise_html(pages: pa.StringArray) -> pa.StringArray:
    """Split the pages into alternating tag and text tokens without copying their bytes."""
    _, offsets_buffer, data = pages.buffers()
    page_offsets = np.frombuffer(offsets_buffer, np.int32, len(pages) + 1)

    def build_tokens(starts: np.ndarray, stops: np.ndarray) -> pa.StringArray:
        token_offsets = np.append(
            np.column_stack([starts, stops]), page_offsets[-1]
        ).astype(np.int32)
        return pa.StringArray.from_buffers(
            len(token_offsets) - 1, pa.py_buffer(token_offsets), data
        )

    # Fast path: nearly every tag runs from a "<" to the next angle bracket.
    characters = np.frombuffer(data, np.uint8, page_offsets[-1])
    brackets = np.flatnonzero((characters == ord("<")) | (characters == ord(">")))
    opening_indices = np.flatnonzero(characters[brackets] == ord("<"))
    starts = brackets[opening_indices]
    page_ends = np.repeat(page_offsets[1:], np.diff(starts.searchsorted(page_offsets)))
    stops = np.minimum(
        np.append(brackets, page_offsets[-1])[opening_indices + 1] + 1, page_ends
    )
    candidates = build_tokens(starts, stops)[::2].dictionary_encode()
    distinct = candidates.dictionary
    is_regular = _matches(distinct, _WHOLE_TAG) & ~_matches(distinct, _RAW_TEXT_TAG)

    # Slow path: match the remaining candidates one by one. A match may consume later brackets.
    match_ends, match_end = stops.copy(), 0
    irregular = np.flatnonzero(~is_regular[candidates.indices.to_numpy()])
    for tag, start, page_end in zip(
        irregular.tolist(), starts[irregular].tolist(), page_ends[irregular].tolist()
    ):
        if start >= match_end:
            match = _MARKUP.match(data, start, page_end)
            stops[tag], match_end = (
                (match.end("tag"), match.end()) if match else (start, start)
            )
        match_ends[tag] = match_end
    is_tag = (stops > starts) & (starts >= _running_max(match_ends)[:-1])
    insert_at = starts[is_tag].searchsorted(page_offsets)
    return build_tokens(
        np.insert(starts[is_tag], insert_at, page_offsets),
        np.insert(stops[is_tag], insert_at, page_offsets),
    )


def _match_end_tags(
    signed_name_ids: np.ndarray, page_boundaries: np.ndarray
) -> np.ndarray:
    """Return the index of the tag at which each element ends.

    `signed_name_ids` holds each tag's name id: positive for start tags, negative for end tags.
    """
    ends = np.arange(len(signed_name_ids))
    ends[page_boundaries[:-1]] = page_boundaries[1:]
    is_pending = signed_name_ids != 0
    is_pending[page_boundaries] = True
    pending = np.flatnonzero(is_pending)
    # Remove innermost pairs in bulk while there are many. This can fully resolve well-formed pages.
    while True:
        name_ids = signed_name_ids[pending]
        pairs = np.flatnonzero((name_ids[:-1] > 0) & (name_ids[:-1] == -name_ids[1:]))
        if 50 * len(pairs) < len(pending):
            break
        ends[pending[pairs]] = pending[pairs + 1]
        pending = np.delete(pending, np.append(pairs, pairs + 1))

    stack, open_counts = [], Counter()
    for tag, name_id in zip(pending.tolist(), name_ids.tolist()):
        if name_id > 0:
            stack.append((tag, name_id))
            open_counts[name_id] += 1
        while stack and (name_id == 0 or open_counts[-name_id]):
            start, start_name_id = stack.pop()
            open_counts[start_name_id] -= 1
            ends[start] = tag
            if start_name_id == -name_id:
                break
    return ends


def _extract_attribute(tags: pa.StringArray, name: str) -> pa.DictionaryArray:
    """Extract each tag's first value for an attribute, with entities decoded; null if missing."""
    value = r"""\s*=\s*(?P<value>"[^"]*|'[^']*|[^\s>]*)"""
    pattern = rf"{_OPENING}(?:[\s/]|{_VALUE})(?i:{re.escape(name)})(?:{value}|[\s/>])"
    # Filter first: matching is much cheaper than extracting, and most tags lack the attribute.
    encoded = _extract(
        pc.if_else(_matches(tags, pattern), tags, None), pattern
    ).dictionary_encode()
    raw_values = encoded.dictionary
    unquoted = pc.if_else(
        _matches(raw_values, "^[\"']"),
        pc.utf8_slice_codeunits(raw_values, 1),
        raw_values,
    )
    return pa.DictionaryArray.from_arrays(
        encoded.indices, _decode_entities(unquoted, _decode_attribute)
    )


def _expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and values."""
    sizes = np.maximum(stops - starts, 0)
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts + sizes - np.cumsum(sizes))[range_indices],
    )


def _running_max(values: np.ndarray) -> np.ndarray:
    """Return the running maximum, starting from 0, so that entry n covers the first n values."""
    return np.maximum.accumulate(np.append(0, values))


def _matches(texts: pa.Array, pattern: str) -> np.ndarray:
    return np.asarray(pc.match_substring_regex(texts, pattern).fill_null(False))


def _extract(texts: pa.Array, pattern: str) -> pa.StringArray:
    return pc.struct_field(pc.extract_regex(texts, pattern), 0)


def _decode_entities(
    texts: pa.StringArray, decode: Callable[[str], str]
) -> pa.StringArray:
    has_ampersand = _matches(texts, "&")
    distinct = texts.filter(has_ampersand).cast(pa.binary()).dictionary_encode()
    decoded = [
        decode(text.decode(errors="replace"))
        for text in distinct.dictionary.to_pylist()
    ]
    return pc.replace_with_mask(
        texts, has_ampersand, pa.array(decoded, pa.string()).take(distinct.indices)
    )


def _decode_text(text: str) -> str:
    """Decode HTML5 entities in text.

    On its own, `html.unescape` fails on long numeric references and drops control characters.
    """

    def decode(entity: re.Match) -> str:
        source, decimal, hexadecimal = entity.group(0, 1, 2)
        if not decimal and not hexadecimal:
            return html.unescape(source)
        code_point = min(
            int(decimal) if decimal else int(hexadecimal, 16), sys.maxunicode + 1
        )
        return html.unescape(f"&#{code_point};") or chr(code_point)

    return _ENTITY_IN_TEXT.sub(decode, text)


def _decode_attribute(value: str) -> str:
    """Decode entities in an attribute, preserving query parameters like `&copy=1` and `&region`."""

    def decode(entity: re.Match) -> str:
        source, name = entity.group(0, 1)
        return html.entities.html5.get(name, source) if name else _decode_text(source)

    return _ENTITY.sub(decode, value)
