"""Parse JSON documents stored in a string column.

Records are parsed to VARIANT: its paths are case-sensitive, it distinguishes a null key from a missing one,
and a type mismatch affects only that field. A VARIANT is limited to 128 MiB, so the levels above a
report's records are parsed with an explicit schema instead, which also skips all unused keys.

Whether a document is malformed never depends on its size, depth, or key and string lengths. Input rejected by the fast
path goes through `sanitize_json` and is reparsed level by level. Only that fallback can classify it as malformed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import chain
from typing import Literal, NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.expressions import with_value
from riskloom.functions.text import ColumnOrName, first_non_empty, null_text

WHITE_SPACE = " \t\r\n"
_STRING_END = r'(?:[^"\\]++|\\.)*+"'
_WELL_FORMED_STRING = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'

# VARIANTs are built recursively, so deeper nesting would overflow the stack.
MAX_VARIANT_DEPTH = 3000
# Limits on nesting depth and key length enforced by `sanitize_json`.
MAX_SANITIZED_DEPTH = 900
MAX_KEY_CHARS = 20_000

# Matches up to and including the next oversized key. String literals are skipped as a unit.
_NEXT_LONG_KEY = rf'\G((?:[^"]++|"{_STRING_END}(?!\s*+:)|"(?:[^"\\]|\\.){{0,{MAX_KEY_CHARS}}}+")*+){_WELL_FORMED_STRING}'
_THROUGH_NEXT_BRACKET = rf'\G(?:[^"\[\]{{}}]++|"{_STRING_END})*+.'
# Matches up to and including the next numeric value.
_NEXT_NUMBER = (
    rf'(?s)\G((?:"{_STRING_END}|[^"0-9-]++)*+)'
    r"(-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+)(?=\s*+[,\]}])"
)

# Strict JSON with no length limits.
UNLIMITED = str(2**31 - 1)
PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": UNLIMITED,
    "maxNumLen": UNLIMITED,
    "maxNestingDepth": str(MAX_VARIANT_DEPTH),
    "columnNameOfCorruptRecord": "fault",
}


@dataclass(frozen=True)
class RecordLayout:
    """The location of a report's records and the condition a document must meet to match this layout.

    Records are the elements of the array under `key`, or of the top-level array. If `inner` is set, each element
    has a nested array of records, which inherit the element's `inherit` field as a string. `needs` specifies
    whether a match requires the array, just the key with any value, or just a top-level object.
    """

    key: str | None = None
    inner: str | None = None
    inherit: str | None = None
    needs: Literal["array", "key", "object"] = "array"

    @property
    def schema(self) -> str:
        if self.inner:
            return f"array<struct<`{self.inherit}` variant, `{self.inner}` array<variant>>>"
        return "array<variant>"

    @property
    def sealed_form(self) -> str:
        """A JSON template matching `schema`, with a `%s` placeholder for a sentinel."""
        return f'[{{"{self.inherit}":%s}}]' if self.inner else "[%s]"

    def flattened(self, elements: Column) -> Column:
        """Flatten a value of `schema` into records, each with its `node` and inherited `parent` string."""
        if not self.inner:
            return _as_records(elements, null_text())
        groups = F.transform(
            elements,
            lambda group: _as_records(group[self.inner], _as_text(group[self.inherit])),
        )
        return F.flatten(F.array_compact(groups))


class LayoutSection(NamedTuple):
    """The result of matching a document against one layout. `elements` has the layout's schema, or is null."""

    fits: Column
    has_key: Column
    elements: Column


def report(text: ColumnOrName, layouts: Mapping[str, RecordLayout]) -> Column:
    """Parse a report of any size into its first matching `layout` (null if none) and its `records`.

    Returns null for malformed JSON. A record's node is null only if it is too large for a VARIANT.
    """

    def select_first_match(sections: Mapping[str, LayoutSection]) -> Column:
        candidates = (
            F.when(
                matches,
                F.struct(
                    F.lit(name).alias("layout"),
                    layouts[name].flattened(elements).alias("records"),
                ),
            )
            for name, (matches, _, elements) in sections.items()
        )
        return F.coalesce(
            *candidates, F.expr("named_struct('layout', NULL, 'records', NULL)")
        )

    return parse_sections(text, layouts, select_first_match)


def parse_sections(
    text: ColumnOrName,
    layouts: Mapping[str, RecordLayout],
    func: Callable[[Mapping[str, LayoutSection]], Column],
) -> Column:
    """Parse a report into one `LayoutSection` per layout and apply `func`. Return null for malformed JSON."""

    def parse_with_fallback(value: Column) -> Column:
        fast_result = with_value(
            F.xxhash64(value),
            lambda sentinel: _parse_with_schema(value, sentinel, layouts),
        )
        return F.coalesce(
            fast_result,
            _if_not_null(
                _add_string_prefix(sanitize_json(value)),
                lambda prefixed: _parse_by_level(prefixed, layouts),
            ),
        )

    def get_section(result: Column, name: str) -> LayoutSection:
        has_key = result[f"has_{name}"]
        elements = result[name]
        conditions = {
            "array": F.isnotnull(elements),
            "key": has_key,
            "object": result["is_object"],
        }
        return LayoutSection(conditions[layouts[name].needs], has_key, elements)

    parsed = with_value(F.ltrim(text, F.lit(WHITE_SPACE)), parse_with_fallback)
    return _if_not_null(
        parsed,
        lambda result: func({name: get_section(result, name) for name in layouts}),
    )


def document(text: ColumnOrName, schema: str = "variant") -> Column:
    """Parse JSON as `schema`. Return null unless it is exactly one value of that type and fits in a VARIANT."""

    def parse_variant(value: ColumnOrName) -> Column:
        return _parse_single_value(value, F.xxhash64(text), "%s", "variant")

    # Shorter input cannot exceed the depth or key length limits.
    fallback = F.when(
        F.octet_length(text) > MAX_VARIANT_DEPTH, parse_variant(sanitize_json(text))
    )
    return F.try_variant_get(F.coalesce(parse_variant(text), fallback), "$", schema)


def sanitize_json(text: ColumnOrName) -> Column:
    """Rewrite JSON to fit Spark's parser limits. Valid input stays valid; other input stays malformed or becomes null.

    Keys longer than `MAX_KEY_CHARS` become '', and objects and arrays deeper than `MAX_SANITIZED_DEPTH` become null.
    Syntax is validated before truncation by a parse that skips all values and so cannot overflow the stack.
    """

    def validate_and_truncate(with_short_keys: Column) -> Column:
        wrapped = fill_template('{"value":%s,"end":true}', with_short_keys)
        syntax_check = F.from_json(
            wrapped,
            "end boolean, fault string",
            PARSER_OPTIONS | {"maxNestingDepth": UNLIMITED},
        )
        return F.when(
            with_value(
                syntax_check, lambda result: result["end"] & F.isnull(result["fault"])
            ),
            _truncate_depth(with_short_keys),
        )

    return with_value(
        F.regexp_replace(text, _NEXT_LONG_KEY, '$1""'), validate_and_truncate
    )


def quote_numbers(text: ColumnOrName) -> Column:
    """Quote JSON numbers to preserve their original formatting, which parsing would discard."""
    return F.regexp_replace(text, _NEXT_NUMBER, '$1"$2"')


def children(text: ColumnOrName) -> Column:
    """Return the direct children of an object or array of any size, or null for scalars and malformed JSON.

    Each child has a `key` (null for array elements) and either a scalar `value` or `nested` object or array JSON.
    """

    def build_child(key: Column, raw: Column) -> Column:
        is_nested = raw.startswith("{") | raw.startswith("[")
        is_string = raw.startswith("s")
        return F.struct(
            F.substr(key, F.lit(2)).alias("key"),
            F.when(is_string, F.substr(raw, F.lit(2)))
            .when(~is_nested, raw)
            .alias("value"),
            F.when(is_nested, _strip_string_prefix(raw)).alias("nested"),
        )

    def deduplicate_members(entries: Column) -> Column:
        indexed_keys = F.transform(
            entries,
            lambda entry, index: F.struct(
                entry["key"].alias("key"), index.alias("place")
            ),
        )
        last_occurrences = with_value(
            F.sort_array(indexed_keys),
            lambda keys: F.filter(
                keys,
                lambda entry, index: ~entry["key"].eqNullSafe(
                    F.get(keys, index + 1)["key"]
                ),
            ),
        )
        return F.transform(
            last_occurrences,
            lambda entry: build_child(
                entry["key"], F.get(entries, entry["place"])["value"]
            ),
        )

    def parse_children(prefixed: Column) -> Column:
        members = F.map_entries(
            _parse_single_value(
                prefixed, F.xxhash64(text), '{"_seal":%s}', "map<string, string>"
            )
        )
        elements = _parse_single_value(
            prefixed, F.xxhash64(text), "[%s]", "array<string>"
        )
        array_children = F.transform(
            elements, lambda raw: build_child(null_text(), raw)
        )
        return F.when(
            prefixed.startswith("{"), with_value(members, deduplicate_members)
        ).when(prefixed.startswith("["), array_children)

    return with_value(
        _add_string_prefix(sanitize_json(F.ltrim(text, F.lit(WHITE_SPACE)))),
        parse_children,
    )


def get_text_at(node: ColumnOrName, path: str) -> Column:
    """Return the string at a dotted path, or null if the value is missing, null or under a non-object."""
    return F.try_variant_get(node, f"$.{path}", "string")


def coalesce_text_fields(
    node: ColumnOrName, paths: Mapping[str, tuple[str, ...]]
) -> dict[str, Column]:
    """Map each field name to the first non-empty string among its paths, defaulting to ''."""
    return {
        name: first_non_empty(
            *(get_text_at(node, path) for path in candidates), default=""
        )
        for name, candidates in paths.items()
    }


def is_object(node: ColumnOrName) -> Column:
    return F.isnotnull(F.try_variant_get(node, "$", "struct<>"))


def is_non_empty_object(node: ColumnOrName) -> Column:
    """Return whether the node is an object with at least one key."""
    members = F.try_variant_get(node, "$", "map<string, struct<>>")
    return F.coalesce(F.size(members) > 0, F.lit(False))


def is_sentinel(node: Column, sentinel: Column) -> Column:
    return F.try_variant_get(node, "$", "bigint").eqNullSafe(sentinel)


def fill_template(template: str, value: Column) -> Column:
    """Substitute `value` for each `%s` in `template`. Return null if `value` is null."""
    first, *rest = map(F.lit, template.split("%s"))
    return F.concat(
        first,
        *chain.from_iterable((value.cast("string"), fragment) for fragment in rest),
    )


def _parse_single_value(
    text: ColumnOrName, sentinel: Column, sentinel_template: str, schema: str
) -> Column:
    """Parse JSON as `schema`. Return null unless it is exactly one value matching the schema."""
    return _parse_with_sentinels(
        text, sentinel, sentinel_template, schema, lambda value: value
    )


def _parse_with_sentinels(
    text: ColumnOrName, sentinel: Column, sentinel_template: str, schema: str, func
) -> Column:
    """Parse JSON between two sentinels (numbers it cannot contain) and apply `func`. Spark's parser stops after the
    first value and would accept `{} junk`; both sentinels are adjacent to the result only if the input is one value.
    """
    sentinel_json = fill_template(sentinel_template, sentinel)
    wrapped = F.concat(
        F.lit('{"trio":['),
        sentinel_json,
        F.lit(","),
        text,
        F.lit(","),
        sentinel_json,
        F.lit("]}"),
    )

    def validate_and_unwrap(parsed: Column) -> Column:
        first, value, last = (F.get(parsed["trio"], index) for index in range(3))
        sentinels_match = first.cast("string").contains(
            sentinel.cast("string")
        ) & last.cast("string").contains(sentinel.cast("string"))
        return F.when(F.isnull(parsed["fault"]) & sentinels_match, func(value))

    return with_value(
        F.from_json(wrapped, f"trio array<{schema}>, fault string", PARSER_OPTIONS),
        validate_and_unwrap,
    )


def _build_sections(
    layouts: Mapping[str, RecordLayout], root_is_object: Column | bool, find_section
) -> Column:
    """Build a struct of all sections. `find_section` maps a `RecordLayout` to its `(has_key, elements)` pair."""
    fields = [F.lit(root_is_object).alias("is_object")]
    for name, layout in layouts.items():
        has_key, elements = find_section(layout) or (F.lit(False), F.lit(None))
        fields += [has_key.alias(f"has_{name}"), elements.alias(name)]
    return F.struct(*fields)


def _parse_with_schema(
    text: Column, sentinel: Column, layouts: Mapping[str, RecordLayout]
) -> Column:
    """Parse in a single pass (the fast path). Schema mismatches are rejected just like malformed JSON."""
    keyed_layouts = [layout for layout in layouts.values() if layout.key]
    candidates = (
        [
            F.when(
                text.startswith("{"),
                _parse_object_with_schema(text, sentinel, layouts, keyed_layouts),
            )
        ]
        if keyed_layouts
        else []
    )
    if array_layout := next(
        (layout for layout in layouts.values() if not layout.key), None
    ):

        def build_array_sections(elements: Column) -> Column:
            return _build_sections(
                layouts,
                False,
                lambda layout: layout == array_layout and (F.lit(True), elements),
            )

        array_sections = _parse_with_sentinels(
            text,
            sentinel,
            array_layout.sealed_form,
            array_layout.schema,
            build_array_sections,
        )
        candidates.append(F.when(text.startswith("["), array_sections))
    return F.coalesce(*candidates)


def _parse_object_with_schema(
    text: Column,
    sentinel: Column,
    layouts: Mapping[str, RecordLayout],
    keyed_layouts: list[RecordLayout],
) -> Column:
    """Parse a top-level object. An explicit schema cannot distinguish missing keys from null ones, so each key is
    prepended with a sentinel placeholder, which the document's own value overrides if present.
    """
    placeholders = fill_template(
        "{"
        + ",".join(f'"{layout.key}":{layout.sealed_form}' for layout in keyed_layouts),
        sentinel,
    )
    comma = F.when(text.rlike(rf"\A\{{[{WHITE_SPACE}]*+\}}"), "").otherwise(",")
    with_placeholders = F.concat(placeholders, comma, F.substr(text, F.lit(2)))
    fields = ", ".join(f"`{layout.key}` {layout.schema}" for layout in keyed_layouts)

    def build_object_sections(members: Column) -> Column:
        def find_section(layout: RecordLayout) -> tuple[Column, Column]:
            first = F.get(members[layout.key], 0)
            has_key = ~is_sentinel(
                first[layout.inherit] if layout.inner else first, sentinel
            )
            return has_key, F.when(has_key, members[layout.key])

        return _build_sections(
            layouts, True, lambda layout: layout.key and find_section(layout)
        )

    return _parse_with_sentinels(
        with_placeholders,
        sentinel,
        '{"_seal":%s}',
        f"struct<_seal variant, {fields}>",
        build_object_sections,
    )


def _parse_by_level(prefixed: Column, layouts: Mapping[str, RecordLayout]) -> Column:
    """Parse each level into raw strings (the fallback path), so a type mismatch affects only that value."""

    def parse_level(raw: Column, bracket: str, schema: str) -> Column:
        return F.when(raw.startswith(bracket), F.from_json(raw, schema, PARSER_OPTIONS))

    def parse_node(raw: Column) -> Column:
        wrapped = fill_template(
            "[%s]", F.coalesce(_strip_string_prefix(raw), F.lit("null"))
        )
        parsed = F.get(F.from_json(wrapped, "array<variant>", PARSER_OPTIONS), 0)
        return F.when(
            raw.startswith("s"), F.substr(raw, F.lit(2)).try_cast("variant")
        ).otherwise(parsed)

    def parse_elements(raw: Column, layout: RecordLayout) -> Column:
        def build_group(members: Column) -> Column:
            nodes = F.transform(
                parse_level(members[f"s{layout.inner}"], "[", "array<string>"),
                parse_node,
            )
            return F.struct(
                parse_node(members[f"s{layout.inherit}"]).alias(layout.inherit),
                nodes.alias(layout.inner),
            )

        def parse_group(raw_group: Column) -> Column:
            return with_value(
                parse_level(
                    raw_group,
                    "{",
                    f"`s{layout.inherit}` string, `s{layout.inner}` string",
                ),
                build_group,
            )

        return F.transform(
            parse_level(raw, "[", "array<string>"),
            parse_group if layout.inner else parse_node,
        )

    def build_document_sections(raw: Column) -> Column:
        def find_section(
            members: Column, layout: RecordLayout
        ) -> tuple[Column, Column]:
            if not layout.key:
                return prefixed.startswith("["), parse_elements(raw, layout)
            last_match = F.try_element_at(
                F.filter(members, lambda member: member["key"] == f"s{layout.key}"),
                F.lit(-1),
            )
            return F.isnotnull(last_match), parse_elements(last_match["value"], layout)

        root_members = F.map_entries(parse_level(raw, "{", "map<string, string>"))
        return with_value(
            root_members,
            lambda members: _build_sections(
                layouts,
                prefixed.startswith("{"),
                lambda layout: find_section(members, layout),
            ),
        )

    return _parse_with_sentinels(
        prefixed, F.xxhash64(prefixed), "%s", "string", build_document_sections
    )


def _truncate_depth(text: Column) -> Column:
    """Replace objects and arrays nested deeper than `MAX_SANITIZED_DEPTH` with null."""

    def update_state(state: Column, chunk: Column) -> Column:
        opens, closes = (
            chunk.endswith(square) | chunk.endswith(curly)
            for square, curly in ("[{", "]}")
        )
        depth = state["depth"]
        boundaries = state["edges"]
        offset = state["offset"] + F.octet_length(chunk)
        boundary = F.when(opens & (depth == MAX_SANITIZED_DEPTH), offset - 1).when(
            closes & (depth == MAX_SANITIZED_DEPTH + 1), offset
        )
        updated_boundaries = F.when(F.isnull(boundary), boundaries).otherwise(
            F.concat(boundaries, F.array(boundary))
        )
        return F.struct(
            depth + opens.cast("int") - closes.cast("int"), offset, updated_boundaries
        )

    def join_retained_ranges(boundaries: Column, content: Column) -> Column:
        def extract_range(index: Column) -> Column:
            start = F.get(boundaries, index)
            stop = F.coalesce(F.get(boundaries, index + 1), F.length(content))
            return F.substr(content, start + 1, stop - start).cast("string")

        return F.array_join(
            F.transform(
                F.sequence(F.lit(0), F.size(boundaries) - 1, F.lit(2)), extract_range
            ),
            "null",
        )

    initial_state = F.expr(
        "CAST(struct(0, 0, array(0)) AS struct<depth int, offset int, edges array<int>>)"
    )
    chunks = F.regexp_extract_all(text, F.lit(_THROUGH_NEXT_BRACKET), 0)
    return F.aggregate(
        chunks,
        initial_state,
        update_state,
        lambda state: with_value(
            text.cast("binary"), lambda raw: join_retained_ranges(state["edges"], raw)
        ),
    )


def _add_string_prefix(text: Column) -> Column:
    """Temporarily prefix every string with `s` so it cannot be mistaken for nested JSON when read as raw text."""
    return F.regexp_replace(text, f'"({_STRING_END})', '"s$1')


def _strip_string_prefix(text: Column) -> Column:
    return F.regexp_replace(text, f'"s({_STRING_END})', '"$1')


def _if_not_null(value: Column, func) -> Column:
    return with_value(
        value, lambda bound_value: F.when(F.isnotnull(bound_value), func(bound_value))
    )


def _as_text(node: Column) -> Column:
    return F.try_variant_get(node, "$", "string")


def _as_records(nodes: Column, parent: Column) -> Column:
    return F.transform(
        nodes, lambda node: F.struct(node.alias("node"), parent.alias("parent"))
    )
