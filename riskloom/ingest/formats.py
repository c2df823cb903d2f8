"""Format-specific column expressions for the ingest pipeline.

One instance is shared by all adapters that read its format; the `handler` column selects each row's adapter.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from itertools import chain
from typing import ClassVar

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.adapters.spec import Adapter, CsvReader, JsonReader, XmlReader
from riskloom.functions.expressions import build_case_expression, with_value
from riskloom.functions.text import first_non_empty, null_text, or_default
from riskloom.operators.conform import Fields
from riskloom.schemas import SOURCE_FIELDS
from riskloom.sources import csv_text, json_text, xml_text


class FileFormat(ABC):
    """Base class for parsing a file body into records and their raw fields."""

    name: ClassVar[str]
    calls_python: ClassVar[bool] = False

    def __init__(self, adapters: Sequence[Adapter]):
        self.adapters = {adapter.name: adapter for adapter in adapters}
        self.readers = {
            adapter.name: reader
            for adapter in adapters
            for reader in adapter.readers
            if reader.format == self.name
        }
        self.opened = f"{self.name}_file"

    @abstractmethod
    def open(self, body: Column) -> Column:
        """Parse a file for validation, returning null if it is malformed. `opened` names the result column."""

    def layout(self) -> Column:
        """Return the file's layout name, or null if its adapter does not recognise the layout."""
        return F.lit(self.name)

    def missing_columns(self) -> Column:
        """Return the required columns that are missing from the file."""
        return F.expr("CAST(array() AS array<string>)")

    def too_large(self) -> Column:
        """Return whether any record in the file exceeds the size limit."""
        return F.lit(False)

    def carried(self) -> dict[str, Column]:
        """Return the lightweight file-level metadata columns needed to parse each record."""
        return {}

    @abstractmethod
    def records(self) -> Column:
        """Return an accepted file's records as an array."""

    @abstractmethod
    def values(self, record: Column) -> Column:
        """Return the raw text of a record's fields as an array in `SOURCE_FIELDS` order."""

    @abstractmethod
    def content(self, record: Column) -> Column:
        """Return a record as text for the rejects table."""


class CsvFormat(FileFormat):
    name = "csv"

    def open(self, body: Column) -> Column:
        styles = {name: reader.header_style for name, reader in self.readers.items()}
        headers = F.transform(
            csv_text.header(body),
            lambda cell: build_case_expression(
                "handler", styles, lambda style: style(cell)
            ),
        )
        return F.when(~csv_text.is_broken(body), headers)

    def missing_columns(self) -> Column:
        required = {
            name: (reader.headers, self._required(name, reader))
            for name, reader in self.readers.items()
        }
        return F.array_except(
            build_case_expression(
                "handler", required, lambda spec: _required_headers(*spec)
            ),
            self.opened,
        )

    def carried(self) -> dict[str, Column]:
        headers = build_case_expression(
            "handler",
            {name: reader.headers for name, reader in self.readers.items()},
            _field_headers,
        )
        return {
            "places": F.transform(
                headers,
                lambda header: F.array_position(self.opened, header).cast("int") - 1,
            )
        }

    def records(self) -> Column:
        return F.filter(csv_text.lines("body"), lambda _, index: index > 0)

    def values(self, record: Column) -> Column:
        raw_values = csv_text.get_fields_at(record, "places")

        def add_derived_fields(derive) -> Column:
            if derive is None:
                return raw_values
            return with_value(
                raw_values,
                lambda values: _as_array((cells := _as_fields(values)) | derive(cells)),
            )

        return build_case_expression(
            "handler",
            {name: reader.derive for name, reader in self.readers.items()},
            add_derived_fields,
        )

    def content(self, record: Column) -> Column:
        return record

    def _required(self, adapter_name: str, reader: CsvReader) -> list[str]:
        fields = reader.headers or self.adapters[adapter_name].rules.kind.columns
        return [field for field in fields if field not in reader.optional]


class JsonFormat(FileFormat):
    name = "json"

    def open(self, body: Column) -> Column:
        def parse_report(reader: JsonReader) -> Column:
            return json_text.report(
                body, {layout.name: layout.records for layout in reader.layouts}
            )

        return build_case_expression("handler", self.readers, parse_report)

    def layout(self) -> Column:
        return F.col(f"{self.opened}.layout")

    def too_large(self) -> Column:
        return F.expr(f"exists({self.opened}.records, record -> record.node IS NULL)")

    def records(self) -> Column:
        return F.col(f"{self.opened}.records")

    def values(self, record: Column) -> Column:
        def extract_fields(node: Column) -> Column:
            def extract_by_layout(reader: JsonReader) -> Column:
                extractors = {layout.name: layout.fields for layout in reader.layouts}
                return build_case_expression(
                    "layout",
                    extractors,
                    lambda extract: _as_array(extract(node, record["parent"])),
                )

            return build_case_expression("handler", self.readers, extract_by_layout)

        return with_value(record["node"], extract_fields)

    def content(self, record: Column) -> Column:
        return F.to_json(record["node"])


class XmlFormat(FileFormat):
    name = "xml"
    calls_python = True

    def __init__(self, adapters: Sequence[Adapter]):
        super().__init__(adapters)
        self.paths = sorted(
            {
                path
                for reader in self.readers.values()
                for path in chain(*reader.paths.values())
            }
        )

    def open(self, body: Column) -> Column:
        # Spark evaluates Python UDFs even in unmatched CASE branches, so pass null for non-XML files.
        tag = build_case_expression(
            "handler", {name: reader.tag for name, reader in self.readers.items()}
        )
        return xml_text.records(
            F.when(F.col("format") == self.name, body), tag, self.paths
        )

    def records(self) -> Column:
        return F.col(self.opened)

    def values(self, record: Column) -> Column:
        def get_text_at(path: str) -> Column:
            return F.get(record["texts"], self.paths.index(path))

        def coalesce_text_fields(reader: XmlReader) -> Column:
            return _as_array(
                {
                    name: first_non_empty(*map(get_text_at, paths), default="")
                    for name, paths in reader.paths.items()
                }
            )

        return build_case_expression("handler", self.readers, coalesce_text_fields)

    def content(self, record: Column) -> Column:
        return record["markup"]


def get_file_formats(adapters: Sequence[Adapter]) -> dict[str, FileFormat]:
    """Return only the formats these adapters read, keeping unused formats out of the query plan."""
    formats = (CsvFormat(adapters), JsonFormat(adapters), XmlFormat(adapters))
    return {
        file_format.name: file_format for file_format in formats if file_format.readers
    }


def _as_array(fields: Fields) -> Column:
    null_value = null_text()
    return F.array(*(fields.get(name, null_value) for name in SOURCE_FIELDS))


def _as_fields(values: Column) -> dict[str, Column]:
    return {name: F.get(values, index) for index, name in enumerate(SOURCE_FIELDS)}


def _field_headers(declared: Mapping[str, str] | None) -> Column:
    if declared is None:
        return F.array(*(f"source_headers.{field}" for field in SOURCE_FIELDS))
    return _as_array({field: F.lit(header) for field, header in declared.items()})


def _required_headers(
    declared: Mapping[str, str] | None, fields: Sequence[str]
) -> Column:
    if declared is None:
        return F.array(
            *(
                or_default(f"source_headers.{field}", f"<none mapped to {field}>")
                for field in fields
            )
        )
    return F.lit([declared[field] for field in fields])
