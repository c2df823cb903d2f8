"""The ingest pass: from uploaded files of any mix of tools to conformed records.

    route -> screen -> split into records -> conform

All CSV and JSON adapters share one scan of the file bodies. XML has its own, so that no other file waits
for a Python worker. Each file is parsed once, and no step needs a shuffle. The steps keep no state, so
they run on a stream as they do on a table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.adapters import ALL_ADAPTERS, BY_NAME
from riskloom.adapters.spec import Adapter
from riskloom.functions.expressions import (
    build_case_expression,
    evaluate_once,
    is_one_of,
)
from riskloom.functions.text import null_text, translate_value
from riskloom.ingest.formats import get_file_formats
from riskloom.operators.conform import Conformer, Fields
from riskloom.operators.sizing import broadcast_if_small, repartition_for_parallelism
from riskloom.schemas import SOURCE_FIELDS
from riskloom.session import enforce_arrow_batch_limit

ACCEPTED = "accepted"

# Verdicts on refused files, in the order in which they are tested, and what they mean.
REJECTION_REASONS = {
    "unknown_adapter": "no such adapter is registered",
    "media_type": "the adapter does not admit the media type",
    "broken": "the file is blank or not well-formed",
    "missing_columns": "required columns are missing",
    "unknown_layout": "the document has no layout that the adapter knows",
    "too_large": "the file is well-formed, but a single record of it exceeds 128 MiB",
}


class RejectedFileError(ValueError):
    """A strict load met a file that it cannot accept."""


class Ingest:
    """The pass for a set of adapters. Each method takes uploads and includes the steps before it.

    The `catalog` of registered adapters supplies categories and header mappings. With `registered_only`,
    even a built-in adapter needs a row there. With `only_layout`, accepted files of another layout give no
    rows at all, so they are left for a later load.
    """

    def __init__(
        self,
        adapters: Sequence[Adapter] = ALL_ADAPTERS,
        catalog: DataFrame | None = None,
        registered_only: bool = True,
        only_layout: str | None = None,
    ):
        self.adapters = tuple(
            adapter
            for adapter in adapters
            if catalog is not None or not adapter.from_catalog
        )
        self.catalog = catalog
        self.registered_only = registered_only
        self.only_layout = only_layout

    def route(self, uploads: DataFrame) -> DataFrame:
        """Add each upload's `category`, the `handler` that reads it and the `format` it is read as.

        `handler` is null for an unknown adapter and `format` for a media type that is not admitted. No
        file is opened.
        """
        categories = {
            adapter.name: adapter.category
            for adapter in self.adapters
            if not adapter.from_catalog
        }
        handler = F.when(is_one_of("adapter", categories), F.col("adapter"))
        if self.catalog is None:
            uploads = uploads.withColumn(
                "category", translate_value("adapter", categories).cast("string")
            )
        else:
            uploads = uploads.join(broadcast_if_small(self.catalog), "adapter", "left")
            mapped = {
                adapter.rules.kind.plugin_type: adapter.name
                for adapter in self.adapters
                if adapter.from_catalog
            }
            by_mapping = (
                translate_value("plugin_type", mapped) if mapped else null_text()
            )
            has_own_code = is_one_of("adapter", {**BY_NAME, **categories}) & F.isnull(
                "source_headers"
            )
            handler = F.when(has_own_code, handler).otherwise(by_mapping)
            if self.registered_only:
                handler = F.when(F.isnotnull("plugin_type"), handler)
        return uploads.withColumn("handler", handler).withColumn(
            "format", self._columns(uploads).admitted_format
        )

    def screen(self, uploads: DataFrame) -> DataFrame:
        """Open each file and add its `verdict`, its `layout` and, if it is refused, the `refusal` in words."""
        columns = self._columns(uploads)
        routed = self.route(
            repartition_for_parallelism(uploads, "upload_id")
            if len(self.adapters) > 1
            else uploads
        )
        inspected = evaluate_once(columns.open(routed), **columns.inspection)
        judged = inspected.withColumn("verdict", columns.verdict).withColumn(
            "refusal", columns.refusal
        )
        if self.only_layout:
            judged = judged.where(
                (F.col("verdict") != ACCEPTED) | (F.col("layout") == self.only_layout)
            )
        return judged.drop("missing_columns", "too_large")

    def split(self, uploads: DataFrame) -> DataFrame:
        """One row for each file (`record_no` 0) and one for each record of an accepted file.

        `raw_fields` reads a record's fields, and `record` holds it whole under the name of its format.
        Only a refused file keeps its `body`. `records_in` is the number of records that the reader found in the file.
        """
        columns = self._columns(uploads)
        files = (
            self.screen(uploads)
            .withColumns(columns.unpacked)
            .selectExpr("*", "size(records) AS records_in")
        )
        rows = files.selectExpr(
            "*", "posexplode_outer(array_prepend(records, NULL)) AS (record_no, record)"
        )
        return evaluate_once(rows, raw=columns.values).drop(
            "records", "source_headers", *columns.opened
        )

    def run(self, uploads: DataFrame) -> DataFrame:
        """Conform the records too. Every file and every record gives one row, whose `table` says what it is.

        A file goes to 'receipts' or, if refused, to 'quarantine'; a record to 'findings', 'checks' or, if
        dropped, to 'rejects'. The uploads' own columns are on all rows.
        """
        columns = self._columns(uploads)
        keep = [
            *uploads.columns,
            "category",
            "handler",
            "verdict",
            "refusal",
            "layout",
            "records_in",
        ]
        conformed = columns.conformer.apply(
            self.split(uploads), [*keep, "record_no", "record"]
        )
        return conformed.withColumns(columns.destination).drop("handler", "record")

    def _columns(self, uploads: DataFrame) -> _IngestExpressions:
        return _get_ingest_expressions(
            uploads.sparkSession.sparkContext.applicationId, self.adapters
        )


def raw_fields() -> Fields:
    """The raw text of each field on a row of `Ingest.split`."""
    return {
        name: F.expr(f"get(raw, {index})") for index, name in enumerate(SOURCE_FIELDS)
    }


@lru_cache(maxsize=32)
def _get_ingest_expressions(
    application_id: str, adapters: tuple[Adapter, ...]
) -> _IngestExpressions:
    """Building the expressions takes thousands of calls into the JVM, so an application does it once."""
    return _IngestExpressions(adapters)


class _IngestExpressions:
    def __init__(self, adapters: Sequence[Adapter]):
        self.adapters = adapters
        self.formats = get_file_formats(adapters)

    @cached_property
    def admitted_format(self) -> Column:
        def first_admitting(gates) -> Column:
            return F.coalesce(
                *(
                    F.when(
                        is_one_of(
                            "lower(media_type)" if any_case else "media_type",
                            media_types,
                        ),
                        name,
                    )
                    for name, media_types, any_case in gates
                )
            )

        gates = {
            adapter.name: [
                (reader.format, reader.media_types, reader.any_case)
                for reader in adapter.readers
            ]
            for adapter in self.adapters
        }
        return F.when(
            F.isnotnull("handler"),
            build_case_expression("handler", gates, first_admitting),
        )

    @cached_property
    def opened(self) -> dict[str, Column]:
        body, read_as = F.col("body"), F.col("format")
        return {
            form.opened: F.when(read_as == name, form.open(body))
            for name, form in self.formats.items()
        }

    def open(self, routed: DataFrame) -> DataFrame:
        """Add the `opened` columns, on a separate branch of the plan for each format that calls Python."""
        if any(form.calls_python for form in self.formats.values()):
            routed = enforce_arrow_batch_limit(routed)
        apart = [
            form
            for form in self.formats.values()
            if form.calls_python and len(self.formats) > 1
        ]
        if not apart:
            return evaluate_once(routed, **self.opened)
        together = {
            form.opened: self.opened[form.opened]
            for form in self.formats.values()
            if form not in apart
        }
        is_apart = is_one_of("coalesce(format, '')", (form.name for form in apart))
        opened = evaluate_once(routed.where(~is_apart), **together)
        for form in apart:
            # Unlike the format, the adapter is a stored column, so the scan can skip by it.
            files = routed.where(
                is_one_of("adapter", form.readers) & (F.col("format") == form.name)
            )
            branch = evaluate_once(files, **{form.opened: self.opened[form.opened]})
            opened = opened.unionByName(branch, allowMissingColumns=True)
        return opened

    @cached_property
    def inspection(self) -> dict[str, Column]:
        return {
            "layout": build_case_expression(
                "format", self.formats, lambda form: form.layout()
            ),
            "missing_columns": build_case_expression(
                "format", self.formats, lambda form: form.missing_columns()
            ),
            "too_large": build_case_expression(
                "format", self.formats, lambda form: form.too_large()
            ),
        }

    @cached_property
    def verdict(self) -> Column:
        return (
            F.when(F.isnull("handler"), "unknown_adapter")
            .when(F.isnull("format"), "media_type")
            .when(
                build_case_expression(
                    "format", self.formats, lambda form: F.isnull(form.opened)
                ),
                "broken",
            )
            .when(F.expr("size(missing_columns) > 0"), "missing_columns")
            .when(F.isnull("layout"), "unknown_layout")
            .when(F.col("too_large"), "too_large")
            .otherwise(ACCEPTED)
        )

    @cached_property
    def refusal(self) -> Column:
        names = F.expr(
            "IF(verdict = 'missing_columns', ': ' || array_join(missing_columns, ', '), '')"
        )
        return F.concat(translate_value("verdict", REJECTION_REASONS), names)

    @cached_property
    def unpacked(self) -> dict[str, Column]:
        """Zipping the formats' arrays, of which at most one is filled, lets one explode serve them all."""
        arrays = (
            F.coalesce(
                F.when(
                    F.expr(f"verdict = '{ACCEPTED}' AND format = '{name}'"),
                    form.records(),
                ),
                F.array(),
            )
            for name, form in self.formats.items()
        )
        return {
            "records": F.arrays_zip(
                *(array.alias(name) for name, array in zip(self.formats, arrays))
            ),
            "body": F.expr(f"IF(verdict = '{ACCEPTED}', NULL, body)"),
            **{
                name: column
                for form in self.formats.values()
                for name, column in form.carried().items()
            },
        }

    @cached_property
    def values(self) -> Column:
        values = build_case_expression(
            "format",
            self.formats,
            lambda form: form.values(F.col(f"record.{form.name}")),
        )
        return F.when(F.expr("record_no > 0"), values)

    @cached_property
    def conformer(self) -> Conformer:
        return Conformer(
            raw_fields(), {adapter.name: adapter.rules for adapter in self.adapters}
        )

    @cached_property
    def destination(self) -> dict[str, Column]:
        table = (
            F.when(F.expr(f"verdict != '{ACCEPTED}'"), "quarantine")
            .when(F.expr("record_no = 0"), "receipts")
            .when(F.isnotnull("reason"), "rejects")
            .otherwise(
                build_case_expression(
                    "handler",
                    {
                        adapter.name: adapter.rules.kind.table
                        for adapter in self.adapters
                    },
                )
            )
        )
        content = F.coalesce(
            *(
                form.content(F.col(f"record.{name}"))
                for name, form in self.formats.items()
            )
        )
        return {"content": content, "table": table}
