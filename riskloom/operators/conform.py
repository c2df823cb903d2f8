"""Conform raw text fields to the finding or check schema, and tag invalid records with a drop reason."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.expressions import (
    build_case_expression,
    evaluate_once,
    is_one_of,
)
from riskloom.functions.labels import drop_reason
from riskloom.functions.network import port_number
from riskloom.functions.text import (
    LINE_BREAK,
    first_non_empty,
    mark_line_breaks,
    null_text,
)
from riskloom.schemas import NULL_DEFAULTS, FREE_TEXT_FIELDS, RecordSchema

Fields = Mapping[str, Column]


@dataclass(frozen=True)
class ConformRules:
    """Rules for conforming one tool's records.

    `read_label` maps the raw risk or status to one of `kind.labels`; any other result marks the record
    as invalid. `defaults` overrides `NULL_DEFAULTS`.
    """

    kind: RecordSchema
    read_label: Callable[[Column], Column] = F.upper
    line_break: str = LINE_BREAK
    defaults: Mapping[str, str] = field(default_factory=dict)


def conform(
    records: DataFrame,
    fields: Fields,
    rules: ConformRules,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Return each record's `passthrough_cols`, conformed schema columns, raw `label` and drop `reason`.

    `fields` maps field names to raw text columns; missing fields are treated as null. No rows are filtered
    out: `reason` is null for valid records and otherwise explains why the record should be dropped.
    """
    return Conformer(fields, {"": rules}).apply(records, passthrough_cols)


def kept(conformed_df: DataFrame) -> DataFrame:
    """Return the valid records from the output of `conform`, without the `label` and `reason` columns."""
    return conformed_df.where("reason IS NULL").drop("label", "reason")


class Conformer:
    """Conforms records from multiple tools, selecting each record's rules by its `handler` column."""

    def __init__(self, fields: Fields, rules: Mapping[str, ConformRules]):
        null_col = null_text()
        self._rules = rules
        self._raw = {
            name: fields.get(name, null_col)
            for rule in rules.values()
            for name in rule.kind.columns
        }

        raw_label = F.col("raw_label")
        level = F.col("level")
        self._label = self._by_tool(lambda rule: rule.kind.label_field, self._raw.get)
        self._level = self._by_tool(
            lambda rule: rule.read_label, lambda read_label: read_label(raw_label)
        )
        is_valid = self._by_tool(
            lambda rule: rule.kind.labels, lambda labels: is_one_of("level", labels)
        )
        self._output = [
            *(self._conformed(name, level).alias(name) for name in self._raw),
            first_non_empty(raw_label).alias("label"),
            F.when(is_valid, None).otherwise(drop_reason(raw_label)).alias("reason"),
        ]

    def apply(self, records: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
        labelled_df = evaluate_once(
            records.withColumn("raw_label", self._label), level=self._level
        )
        return labelled_df.select(*passthrough_cols, *self._output)

    def _conformed(self, name: str, level: Column) -> Column:
        raw = self._raw[name]
        if name == "port":
            return port_number(raw)
        if name in ("risk", "status"):
            return self._by_tool(
                lambda rule: rule.kind.label_field == name,
                {True: level, False: F.upper(raw)}.get,
            )
        if name in FREE_TEXT_FIELDS:
            raw = mark_line_breaks(raw, self._by_tool(lambda rule: rule.line_break))
        return F.coalesce(
            raw,
            self._by_tool(lambda rule: rule.defaults.get(name, NULL_DEFAULTS[name])),
        )

    def _by_tool(
        self,
        get_setting: Callable[[ConformRules], object],
        build_expr: Callable = F.lit,
    ) -> Column:
        return build_case_expression(
            "handler",
            {name: get_setting(rule) for name, rule in self._rules.items()},
            build_expr,
        )
