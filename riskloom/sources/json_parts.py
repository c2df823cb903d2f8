"""Split JSON reports of any size into `parts`, so that no task has to load an entire report.

1. Outline each block independently. A prefix scan over the outlines resolves the quote state and nesting stack at each
   block, which identifies a comma between records to split on.
2. Wrap each split in the levels that are open at its boundaries and parse it as a standalone document.
   The file is well-formed if and only if all of its splits are.
3. Use window functions over the per-split metadata to resolve cross-split state: the layout, the last occurrence of
   duplicate keys, the value a group's records inherit (which may appear anywhere in the group), and record numbering.

Records, strings and values nested deeper than `MAX_SPLIT_DEPTH` are never split. Only metadata rows are shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.expressions import evaluate_once
from riskloom.sources.files import map_blocks, read_ranges
from riskloom.sources.json_outline import MAX_SPLIT_DEPTH, OUTLINE_SCHEMA, outline_block
from riskloom.sources.json_text import (
    WHITE_SPACE,
    RecordLayout,
    LayoutSection,
    fill_template,
    is_sentinel,
    parse_sections,
)
from riskloom.sources.parts import (
    PART_COLUMNS,
    preceding_rows,
    file_window,
    sum_preceding,
)
from riskloom.storage.workspace import materialize

# The path from the document root to an object or array. Each level is an opening bracket followed by its key.
JsonPath = tuple[str, ...]


def split_json_files(
    files_df: DataFrame, layouts: Mapping[str, RecordLayout]
) -> DataFrame:
    """Split files (`upload_id`, `path`, `size_bytes`) into parts for a reader that supports `layouts`.

    Splits containing only unused keys are dropped. A file that matches no layout yields one part that also matches none.
    """
    metadata_df = _add_cross_split_context(
        _probe_layouts(_compute_split_ranges(files_df, layouts), layouts)
    )
    by_file = Window.partitionBy("upload_id")
    metadata_df = metadata_df.withColumns(
        {
            "broken": F.bool_or(F.isnull("layout")).over(by_file),
            "chosen": F.min(F.expr("IF(deciding.fits, layout, NULL)")).over(by_file),
        }
    )
    read_condition = "layout = chosen AND (start = deciding.start OR (start > deciding.start AND continues))"
    metadata_df = metadata_df.withColumn(
        "is_read", F.expr("chosen IS NOT NULL AND NOT broken")
    )
    parts_df = metadata_df.where(
        f"IF(is_read, {read_condition}, start = 0 AND coalesce(layout, 0) = 0)"
    )

    def when_readable(value: Column, fallback_sql: str) -> Column:
        return F.when(F.col("is_read"), value).otherwise(F.expr(fallback_sql))

    head, tail = _build_head_and_tail(layouts)
    retained_count = F.expr("records - IF(superseded, last_records, 0)")
    parts_df = parts_df.withColumns(
        {
            "stop": when_readable(F.col("stop"), "0"),
            "head": when_readable(head, "IF(broken, '', 'null')"),
            "tail": when_readable(tail, "''"),
            "records_before": sum_preceding(retained_count, file_window("start")),
            "file_records": F.sum(retained_count).over(by_file),
            "is_first": F.row_number().over(file_window("start")) == 1,
        }
    )
    return materialize(parts_df.select(*files_df.columns, *PART_COLUMNS))


def _compute_split_ranges(
    files_df: DataFrame, layouts: Mapping[str, RecordLayout]
) -> DataFrame:
    """Return the byte ranges between split-point commas, with the nesting stack `before` and `after` each range."""
    keys = {
        key for layout in layouts.values() for key in (layout.key, layout.inner) if key
    }
    blocks_df = map_blocks(files_df, partial(outline_block, keys=keys), OUTLINE_SCHEMA)
    offset_window = file_window("offset")
    outline = F.get(
        "outlines", (sum_preceding("quotes", offset_window) % 2).cast("int")
    )
    blocks_df = blocks_df.withColumn("outline", outline).select(
        *files_df.columns, "offset", "outline.*"
    )
    blocks_df = blocks_df.withColumn(
        "depth", sum_preceding(F.expr("opens - closes"), offset_window)
    )

    # Rebuild the stack from the most recently opened level at each depth.
    openers = (
        F.expr(f"get(opened, try_cast({level} - depth + closes AS int))")
        for level in range(MAX_SPLIT_DEPTH)
    )
    levels = F.array(
        *(
            F.last(opener, ignorenulls=True).over(preceding_rows(offset_window))
            for opener in openers
        )
    )
    stack_sql = f"IF(depth - closes_by_comma BETWEEN 1 AND {MAX_SPLIT_DEPTH}, slice(levels, 1, depth - closes_by_comma), NULL)"
    blocks_df = blocks_df.withColumn("levels", levels).withColumn(
        "stack", F.expr(stack_sql)
    )
    can_split = F.isnotnull("stack")
    for json_path in (_get_layout_paths(layout)[-1] for layout in layouts.values()):
        can_split &= ~(
            _is_under_path("stack", json_path) & (F.size("stack") > len(json_path))
        )

    file_start = F.when(
        F.col("offset") == 0,
        F.expr("struct(0L AS start, CAST(array() AS array<string>) AS before)"),
    )
    start_after_comma = F.when(
        can_split, F.expr("struct(comma + 1 AS start, stack AS before)")
    )
    starts_df = blocks_df.select(
        *files_df.columns,
        F.inline(F.array_compact(F.array(file_start, start_after_comma))),
    )
    return materialize(
        starts_df.withColumns(
            {
                "stop": F.coalesce(
                    F.lead("start").over(file_window("start")) - 1, "size_bytes"
                ),
                "after": F.coalesce(
                    F.lead("before").over(file_window("start")), F.array()
                ),
            }
        )
    )


def _probe_layouts(
    splits_df: DataFrame, layouts: Mapping[str, RecordLayout]
) -> DataFrame:
    """Return an `_extract_layout_metadata` row per split and `layout` index, or one null row for a malformed split.

    Sentinels represent the content of earlier splits. A sentinel missing after parsing was overwritten by a duplicate key.
    """
    placeholders = {}
    for layout in layouts.values():
        parent_template = f'"{layout.inherit}":%s'
        templates = (
            [f"{{{parent_template}}},", f'{parent_template},"{layout.inner}":[%s],']
            if layout.inner
            else []
        )
        placeholders |= {
            json_path: fill_template(template, F.col("seal"))
            for json_path, template in zip(
                _get_layout_paths(layout), [*templates, "%s,"]
            )
        }

    def extract_metadata(sections: Mapping[str, LayoutSection]) -> Column:
        return F.array(
            *(
                _extract_layout_metadata(layouts[name], section)
                for name, section in sections.items()
            )
        )

    # Each comma removed at a split point must have separated two values.
    trimmed = F.btrim("text", F.lit(WHITE_SPACE))
    has_dangling_comma = (
        F.left(trimmed, F.lit(1)).isin("", "]", "}")
        | trimmed.endswith("[")
        | trimmed.endswith("{")
    )
    wrapped_json = F.concat(
        _build_opening_json("before", placeholders),
        "text",
        _build_closing_json("after", {}),
    )
    text_df = evaluate_once(read_ranges(splits_df), seal=F.xxhash64("start", "text"))
    parsed_df = evaluate_once(
        text_df,
        found=F.when(
            ~has_dangling_comma, parse_sections(wrapped_json, layouts, extract_metadata)
        ),
    )
    return parsed_df.select(
        *splits_df.columns, F.posexplode_outer("found").alias("layout", "facts")
    ).select("*", "facts.*")


def _extract_layout_metadata(layout: RecordLayout, section: LayoutSection) -> Column:
    """Summarize a split's content for one layout, including how its first and last groups relate to adjacent splits."""

    def matches_sentinel(node: Column) -> Column:
        return is_sentinel(node, F.col("seal"))

    def count_elements(nodes: Column) -> Column:
        return F.coalesce(F.array_size(nodes), F.lit(0))

    def get_parent_json(group: Column) -> Column:
        return F.coalesce(F.to_json(group[layout.inherit]), F.lit("null"))

    elements = section.elements
    null_string = F.lit(None).cast("string")
    is_continuation = matches_sentinel(
        F.get(elements, 0)[layout.inherit] if layout.inner else F.get(elements, 0)
    )
    metadata = {
        "fits": section.fits,
        "continues": is_continuation,
        "states_key": section.has_key & ~is_continuation,
        "records": count_elements(elements) - is_continuation.cast("int"),
        "restates_inner": F.lit(False),
        "restated_parent": null_string,
        "opened_parent": null_string,
        "last_records": F.lit(0),
    }
    if layout.inner:
        group_path = _get_layout_paths(layout)[1]
        first_group = F.get(elements, 1)
        last_group = F.try_element_at(elements, F.lit(-1))
        starts_in_group = is_continuation & _is_under_path("before", group_path)
        in_single_group = starts_in_group & (count_elements(elements) == 2)
        preserves_inner = starts_in_group & matches_sentinel(
            F.get(first_group[layout.inner], 0)
        )
        record_count = F.aggregate(
            elements,
            F.lit(0),
            lambda acc, group: acc + count_elements(group[layout.inner]),
        )
        metadata |= {
            "records": F.coalesce(record_count, F.lit(0)) - preserves_inner.cast("int"),
            "restates_inner": starts_in_group & ~preserves_inner,
            "restated_parent": F.when(
                starts_in_group & ~matches_sentinel(first_group[layout.inherit]),
                get_parent_json(first_group),
            ),
            "opened_parent": F.when(
                _is_under_path("after", group_path) & ~in_single_group,
                get_parent_json(last_group),
            ),
            "last_records": count_elements(last_group[layout.inner])
            - (preserves_inner & in_single_group).cast("int"),
        }
    return F.struct(*(value.alias(name) for name, value in metadata.items()))


def _add_cross_split_context(metadata_df: DataFrame) -> DataFrame:
    """Add the columns that depend on other splits of the same file.

    `deciding` is the split with the last occurrence of the layout's key. `parent` is the value inherited by records in
    the group where a split starts. For the group where it ends, `later_parent` is any parent value set by a later split,
    and `superseded` indicates that a later duplicate key overwrites the records read so far.
    """
    split_window = file_window("start", "layout")
    by_layout, by_group = (
        Window.partitionBy("upload_id", "layout", *extra_keys)
        for extra_keys in ([], ["group_no"])
    )
    deciding_split = F.expr("IF(states_key OR start = 0, struct(start, fits), NULL)")
    metadata_df = metadata_df.repartition("upload_id").withColumns(
        {
            "deciding": F.max(deciding_split).over(by_layout),
            "group_no": F.count("opened_parent").over(preceding_rows(split_window)),
            "first_parent": F.last("opened_parent", ignorenulls=True).over(
                preceding_rows(split_window)
            ),
        }
    )
    metadata_df = metadata_df.withColumns(
        {
            "last_parent": F.max_by(
                "restated_parent", F.expr("nvl2(restated_parent, start, NULL)")
            ).over(by_group),
            "last_inner": F.max(F.expr("IF(restates_inner, start, -1)")).over(by_group),
        }
    )
    return metadata_df.withColumns(
        {
            "parent": F.coalesce("last_parent", "first_parent"),
            "later_parent": F.lead("last_parent").over(split_window),
            "superseded": F.lead("last_inner", default=-1).over(split_window)
            > F.col("start"),
        }
    )


def _build_head_and_tail(layouts: Mapping[str, RecordLayout]) -> tuple[Column, Column]:
    """Build the prefix and suffix that make a split a standalone report. For duplicate keys, the last value wins."""
    leading_members = {}
    trailing_members = {}
    null_overrides = []
    for layout_index, layout in enumerate(layouts.values()):
        if layout.inner:
            group_path = _get_layout_paths(layout)[1]
            parent_template = f'"{layout.inherit}":%s'
            leading_members[group_path] = fill_template(
                f"{parent_template},", F.col("parent")
            )
            inner_override = F.when(F.col("superseded"), f',"{layout.inner}":null')
            trailing_members[group_path] = F.concat_ws(
                "",
                fill_template(f",{parent_template}", F.col("later_parent")),
                inner_override,
            )
        if layout.key and layout.needs == "array":
            null_overrides.append(
                F.when(F.col("layout") > layout_index, f',"{layout.key}":null')
            )
    if null_overrides:
        trailing_members["{",] = F.concat_ws("", *null_overrides)
    return _build_opening_json("before", leading_members), _build_closing_json(
        "after", trailing_members
    )


def _get_layout_paths(layout: RecordLayout) -> list[JsonPath]:
    """Return the path to a layout's array and, for grouped layouts, the paths to a group and its inner array."""
    outer_path = ("{", f"[{layout.key}") if layout.key else ("[",)
    return (
        [outer_path, (*outer_path, "{"), (*outer_path, "{", f"[{layout.inner}")]
        if layout.inner
        else [outer_path]
    )


def _is_under_path(stack_col: str, json_path: JsonPath) -> Column:
    return F.slice(stack_col, 1, len(json_path)) == F.lit(list(json_path))


def _members_to_insert(
    stack_col: str, depth: Column, members: Mapping[JsonPath, Column]
) -> list[Column]:
    return [
        F.when(
            (depth == len(json_path) - 1) & _is_under_path(stack_col, json_path), text
        )
        for json_path, text in members.items()
    ]


def _build_opening_json(
    stack_col: str, leading_members: Mapping[JsonPath, Column]
) -> Column:
    def open_level(level: Column, depth: Column) -> Column:
        key = F.when(
            F.get(stack_col, depth - 1).startswith("{"),
            fill_template('"%s":', F.substr(level, F.lit(2))),
        )
        return F.concat_ws(
            "",
            key,
            F.left(level, F.lit(1)),
            *_members_to_insert(stack_col, depth, leading_members),
        )

    return F.array_join(F.transform(stack_col, open_level), "")


def _build_closing_json(
    stack_col: str, trailing_members: Mapping[JsonPath, Column]
) -> Column:
    def close_level(level: Column, depth: Column) -> Column:
        bracket = F.when(level.startswith("{"), "}").otherwise("]")
        return F.concat_ws(
            "", *_members_to_insert(stack_col, depth, trailing_members), bracket
        )

    return F.array_join(F.reverse(F.transform(stack_col, close_level)), "")
