"""Adapter specification: a tool's export formats, field mappings and cleaning rules."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column

from riskloom.operators.conform import Fields, ConformRules
from riskloom.sources.csv_text import exact_name
from riskloom.sources.json_text import RecordLayout


@dataclass(frozen=True)
class CsvReader:
    """Reader configuration for a CSV export.

    `headers` maps each field to its source column name after `header_style` is applied. If None, the mapping
    comes from the tool's row in the adapter catalog. All fields are required except those in `optional`.
    `derive` takes the raw values keyed by field and returns the derived fields as string columns.
    """

    format: ClassVar[str] = "csv"

    headers: Mapping[str, str] | None
    optional: tuple[str, ...] = ()
    header_style: Callable[[Column], Column] = exact_name
    derive: Callable[[Fields], Fields] | None = None
    media_types: tuple[str, ...] = ("text/csv",)
    any_case: bool = False

    def fields(self, cells: Fields) -> Fields:
        """Merge a record's raw values with its derived fields. Derived fields take precedence."""
        return {**cells, **self.derive(cells)} if self.derive else cells


@dataclass(frozen=True)
class JsonLayout:
    """A JSON report layout. `fields` takes a record's node and the string inherited from its parent."""

    name: str
    records: RecordLayout
    fields: Callable[[Column, Column], Fields]


@dataclass(frozen=True)
class JsonReader:
    """Reader configuration for a JSON export. The first matching layout is used."""

    format: ClassVar[str] = "json"

    layouts: tuple[JsonLayout, ...]
    media_types: tuple[str, ...] = ("application/json", "json")
    any_case: bool = False


@dataclass(frozen=True)
class XmlReader:
    """Reader configuration for XML with one `tag` element per record. Each field uses its first non-empty path."""

    format: ClassVar[str] = "xml"

    tag: str
    paths: Mapping[str, tuple[str, ...]]
    media_types: tuple[str, ...] = (
        "xml",
        "application/xml",
        "text/xml",
        "application/x-xml",
    )
    any_case: bool = True


Reader = CsvReader | JsonReader | XmlReader


@dataclass(frozen=True, eq=False)
class Adapter:
    """Ingestion configuration for a tool, with at most one reader per format, selected by the file's media type."""

    name: str
    category: str | None
    readers: tuple[Reader, ...]
    rules: ConformRules

    @property
    def from_catalog(self) -> bool:
        """Whether this adapter handles every catalog entry with a header mapping, instead of matching by tool name."""
        return any(
            isinstance(reader, CsvReader) and reader.headers is None
            for reader in self.readers
        )
