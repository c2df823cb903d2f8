"""Ingest pipeline for on-disk files of any size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.adapters.spec import XmlReader
from riskloom.functions.expressions import group_names_by_option, is_one_of
from riskloom.ingest.core import ACCEPTED, Ingest
from riskloom.ingest.formats import JsonFormat
from riskloom.session import whole_file_bytes
from riskloom.sources.csv_parts import split_csv_files
from riskloom.sources.csv_text import balance_quotes
from riskloom.sources.files import read_whole_files
from riskloom.sources.json_parts import split_json_files
from riskloom.sources.parts import read_parts, single_parts
from riskloom.storage.workspace import materialize


class FileIngest(Ingest):
    """An `Ingest` whose `run` takes uploads with `path` and `size_bytes` instead of a body.

    CSV and JSON files larger than `whole_file_bytes` are split into parts and processed in parallel, like small
    uploads. The output matches an unsplit read, except that `body` is null for large rejected files.
    An XML file is always read by a single task.
    """

    def run(self, uploads: DataFrame) -> DataFrame:
        # Run XML adapters separately; otherwise the XML branch of the plan would also read every other file.
        xml_adapters = [
            adapter
            for adapter in self.adapters
            if any(isinstance(reader, XmlReader) for reader in adapter.readers)
        ]
        other_adapters = [
            adapter for adapter in self.adapters if adapter not in xml_adapters
        ]
        if (
            not (xml_adapters and other_adapters)
            and uploads.where(_is_large(uploads)).isEmpty()
        ):
            return super().run(read_whole_files(uploads))

        parts = self.parts(uploads)
        has_xml = is_one_of(
            "coalesce(handler, '')", (adapter.name for adapter in xml_adapters)
        )
        groups = (
            [(xml_adapters, has_xml), (other_adapters, ~has_xml)]
            if xml_adapters and other_adapters
            else [(self.adapters, F.lit(True))]
        )
        results = (
            Ingest(adapters, self.catalog, self.registered_only, self.only_layout).run(
                _read_part_bodies(parts.where(predicate))
            )
            for adapters, predicate in groups
        )
        rows = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), results
        )
        file_level_cols = {
            "record_no": F.expr(
                "IF(record_no = 0, 0, int(records_before + record_no))"
            ),
            "records_in": F.expr(
                f"IF(verdict = '{ACCEPTED}', coalesce(int(file_records), records_in), 0)"
            ),
            "body": F.when(~_is_large(uploads), F.col("body")),
        }
        rows = rows.where("is_first OR record_no > 0").withColumns(file_level_cols)
        return rows.drop("is_first", "records_before", "file_records")

    def parts(self, uploads: DataFrame) -> DataFrame:
        """Return all file parts with their `handler` and `format`, scanning for split points only when needed."""
        files = materialize(
            self.route(uploads).select(*uploads.columns, "handler", "format")
        )
        is_large = _is_large(files)
        needs_split = is_large & F.expr("(format IN ('csv', 'json')) IS TRUE")
        skip_read = is_large & F.isnull("format")
        parts = [
            single_parts(
                files.where(~needs_split),
                F.when(skip_read, 0).otherwise(F.col("size_bytes")),
            )
        ]
        large_files = files.where(needs_split)
        format_handlers = {
            tuple(row)
            for row in large_files.select("format", "handler").distinct().collect()
        }
        if any(file_format == "csv" for file_format, _ in format_handlers):
            parts.append(split_csv_files(large_files.where("format = 'csv'")))
        readers = {
            name: json_reader
            for name, json_reader in JsonFormat(self.adapters).readers.items()
            if ("json", name) in format_handlers
        }
        for names, reader in group_names_by_option(readers):
            layouts = {layout.name: layout.records for layout in reader.layouts}
            parts.append(
                split_json_files(
                    large_files.where("format = 'json'").where(
                        is_one_of("handler", names)
                    ),
                    layouts,
                )
            )
        return reduce(DataFrame.union, parts)


def _is_large(files: DataFrame) -> Column:
    return F.col("size_bytes") > whole_file_bytes(files.sparkSession)


def _read_part_bodies(parts: DataFrame) -> DataFrame:
    is_split_csv = (F.col("format") == "csv") & _is_large(parts)
    body = F.when(is_split_csv, balance_quotes("body")).otherwise(F.col("body"))
    return read_parts(parts).withColumn("body", body).drop("handler", "format")
