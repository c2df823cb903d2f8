"""Parse XML documents stored in a string column.

`from_xml` accepts text after the root element, rejects internal entities and keeps only the last repeated child, so it
can neither validate a file nor parse it losslessly. The standard library's parser is used instead to validate each file
and produce a flat list of `nodes`, without resolving external entities. All node selection uses Spark expressions.

As Python objects, the nodes take many times the size of the file, so a worker holds them for only one file at a time.
Its remaining memory use scales with the Arrow batch size, which `riskloom.session.enforce_arrow_batch_limit` caps.
"""

from __future__ import annotations

from collections.abc import Sequence
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from riskloom.functions.expressions import with_value

NODES_SCHEMA = "array<struct<name string, parent int, depth int, children array<int>, text string, start int, stop int>>"


def nodes(body: Column, strict: bool = False) -> Column:
    """Return a file's elements and attributes in document order, root first, or null for malformed XML.

    An attribute is a child named `@name`. `parent` and `children` are indices into this array. An element's `text` is
    the text before its first child element, and `start` and `stop` are the byte offsets of its markup. Names are kept
    as written; with `strict`, namespaces are resolved and an unbound prefix or undefined entity counts as malformed.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(NODES_SCHEMA))

    def parse_nodes(content: bytes) -> list[tuple] | None:
        parsed_nodes, open_elements, text_buffer = [], [], None

        def add_node(name, chunks):
            parent = open_elements[-1] if open_elements else None
            if open_elements:
                parsed_nodes[parent][3].append(len(parsed_nodes))
            parsed_nodes.append(
                [
                    name,
                    parent,
                    len(open_elements),
                    [],
                    chunks,
                    parser.CurrentByteIndex,
                    None,
                ]
            )

        def start_element(name, attributes):
            nonlocal text_buffer
            add_node(name, text_buffer := [])
            open_elements.append(len(parsed_nodes) - 1)
            for key, value in attributes.items():
                add_node(f"@{key}", [value])

        def end_element(name):
            nonlocal text_buffer
            offset = parser.CurrentByteIndex
            is_self_closing = text_buffer == [] and content.endswith(b"/>", 0, offset)
            parsed_nodes[open_elements.pop()][6] = (
                offset if is_self_closing else content.find(b">", offset) + 1
            )
            text_buffer = None

        def reject_entity(*entity):
            raise expat.ExpatError("undefined entity")

        parser = expat.ParserCreate("utf-8", "}" if strict else None)
        parser.buffer_text = True
        parser.StartElementHandler, parser.EndElementHandler = (
            start_element,
            end_element,
        )
        parser.CharacterDataHandler = (
            lambda chunk: text_buffer is None or text_buffer.append(chunk)
        )
        if strict:
            parser.ExternalEntityRefHandler = parser.SkippedEntityHandler = (
                reject_entity
            )
        try:
            parser.Parse(content, True)
        except expat.ExpatError:
            return None
        finally:
            # Break the parser-handler reference cycle, which would keep the nodes alive until garbage collection.
            parser = None
        return [
            (*fields, "".join(chunks), start, stop)
            for *fields, chunks, start, stop in parsed_nodes
        ]

    @F.arrow_udf(NODES_SCHEMA)
    def xml_nodes(files: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [pa.array([parse_nodes(file.as_py() or b"")], arrow_type) for file in files]
        )

    return xml_nodes(body.cast("binary"))


def records(body: Column, tag: Column, paths: Sequence[str]) -> Column:
    """Return the `texts` at `paths` and the `markup` of each `tag` child of the root, or null for malformed XML.

    A path such as `a/b` or `a/@name` follows the first matching child at each step. Missing paths yield ''.
    """

    def extract_records(file_nodes: Column, content: Column) -> Column:
        def find_children(index: Column, name: Column) -> Column:
            return F.filter(
                F.get(file_nodes, index)["children"],
                lambda child: F.get(file_nodes, child)["name"] == name,
            )

        def build_record(index: Column) -> Column:
            def get_text_at(path: Column) -> Column:
                target_index = F.aggregate(
                    F.split(path, "/"),
                    index,
                    lambda parent, step: F.get(find_children(parent, step), 0),
                )
                return F.coalesce(F.get(file_nodes, target_index)["text"], F.lit(""))

            start, stop = (
                F.get(file_nodes, index)[field] for field in ("start", "stop")
            )
            markup = F.substr(content, start + 1, stop - start).cast("string")
            return F.struct(
                F.transform(F.lit(list(paths)), get_text_at).alias("texts"),
                markup.alias("markup"),
            )

        return F.transform(find_children(F.lit(0), tag), build_record)

    return with_value(
        nodes(body, True),
        lambda file_nodes: with_value(
            body.cast("binary"), lambda raw: extract_records(file_nodes, raw)
        ),
    )


def leaves(body: Column) -> Column:
    """Return the `path` and `value` of every attribute and leaf element, or null for malformed XML.

    Paths join names with '/' from the root, keeping namespace prefixes as written; attributes appear as `@name`.
    `record` is the value's longest ancestor path that repeats under a single parent element anywhere in the file.
    """

    def extract_leaves(file_nodes: Column) -> Column:
        def build_path(node: Column) -> Column:
            def prepend_parent(acc: Column, _: Column) -> Column:
                parent = F.get(file_nodes, acc["parent"])
                return F.struct(
                    parent["parent"], F.concat_ws("/", parent["name"], acc["name"])
                )

            initial = F.struct(
                node["parent"].alias("parent"), node["name"].alias("name")
            )
            return F.aggregate(
                F.array_repeat(F.lit(0), node["depth"]),
                initial,
                prepend_parent,
                lambda acc: acc["name"],
            )

        def find_repeated_paths(siblings: Column) -> Column:
            def is_second_occurrence(node: Column, index: Column) -> Column:
                return (node == F.get(siblings, index - 1)) & ~node.eqNullSafe(
                    F.get(siblings, index - 2)
                )

            return F.array_distinct(
                F.transform(F.filter(siblings, is_second_occurrence), build_path)
            )

        def build_leaf(path: Column, value: Column, repeated_paths: Column) -> Column:
            record_path = F.array_max(
                F.filter(
                    repeated_paths,
                    lambda prefix: path.startswith(F.concat(prefix, F.lit("/"))),
                )
            )
            return F.struct(
                record_path.alias("record"), path.alias("path"), value.alias("value")
            )

        def build_leaves(repeated_paths: Column) -> Column:
            leaf_nodes = F.filter(
                file_nodes, lambda node: is_leaf_node(file_nodes, node)
            )
            return F.transform(
                leaf_nodes,
                lambda node: with_value(
                    build_path(node),
                    lambda path: build_leaf(path, node["text"], repeated_paths),
                ),
            )

        sibling_keys = F.transform(
            file_nodes,
            lambda node: F.struct(
                *(node[key].alias(key) for key in ("parent", "name", "depth"))
            ),
        )
        return with_value(
            with_value(F.sort_array(sibling_keys), find_repeated_paths), build_leaves
        )

    return with_value(nodes(body), extract_leaves)


def is_leaf_node(file_nodes: Column, node: Column) -> Column:
    """Return whether a node has no child elements. Attributes come first, so only the last child is checked."""
    last_child = F.get(file_nodes, F.try_element_at(node["children"], F.lit(-1)))
    return F.coalesce(last_child["name"].startswith("@"), F.lit(True))
