"""Tests that split and whole-file reads return the same rows. Reports are synthetic, some deliberately malformed."""

from __future__ import annotations

import csv
import json
from random import Random

import pytest
from pyspark.sql import functions as F

from riskloom.adapters import CODE_JSON, CONTAINER_JSON, MULTI_FORMAT, VULN_CSV
from riskloom.ingest.core import Ingest, RejectedFileError
from riskloom.ingest.exports import read_export_records, load_csv_export
from riskloom.ingest.in_parts import FileIngest
from riskloom.schemas import FINDING
from riskloom.session import PART_BYTES, WHOLE_FILE_BYTES
from riskloom.sources.files import as_uploads, list_files
from riskloom.storage.store import Store
from tests.awkward import EXPORT_HEADERS, EXPORT_COLUMNS, EdgeCaseGenerator
from tests.helpers import assert_rows, collect_rows

COMPARED_COLUMNS = [
    "path",
    "verdict",
    "layout",
    "records_in",
    "record_no",
    "table",
    "reason",
    "content",
    *FINDING.columns,
]
HEADER = ",".join(EXPORT_HEADERS)
# String values that could be mistaken for the surrounding JSON syntax.
SYNTAX_LIKE_STRINGS = ["a,b", '"', "\\", '\\"],[{', '"Results":[', "}]}", "é,😀", ""]


class JsonReportGenerator(Random):
    """Build random JSON reports as raw strings, so keys can be duplicated, reordered and escaped."""

    def listed(self, factory, length_bound: int) -> str:
        return (
            "["
            + self.choice([",", " ,\n"]).join(
                factory() for _ in range(self.randrange(length_bound))
            )
            + "]"
        )

    def members(self, **factories) -> str:
        keys = [*factories, *self.choices(list(factories), k=self.choice([0, 0, 1, 2]))]
        self.shuffle(keys)
        encoded_keys = (
            key if self.random() < 0.9 else f"\\u{ord(key[0]):04x}{key[1:]}"
            for key in keys
        )
        return (
            "{"
            + ", ".join(
                f'"{text}" :{self.mostly(factories[key])}'
                for key, text in zip(keys, encoded_keys)
            )
            + "}"
        )

    def mostly(self, factory) -> str:
        return (
            factory()
            if self.random() < 0.9
            else self.choice(["null", "7", '"[{}]"', "{}", "[]", '{"a": [1, 2]}'])
        )

    def text(self) -> str:
        return json.dumps(
            f"{self.choice(SYNTAX_LIKE_STRINGS)}{self.randrange(1000)}",
            ensure_ascii=False,
        )

    def unread(self) -> str:
        return self.listed(lambda: self.listed(self.text, 4), 5)

    def records(self) -> str:
        def make_record() -> str:
            name_fields = dict.fromkeys(["PkgName", "name", "check_id"], self.text)
            return self.members(
                Severity=lambda: '"LOW"', risk=lambda: '"HIGH"', **name_fields
            )

        return self.listed(lambda: self.mostly(make_record), 6)

    def report(self, adapter: str) -> str:
        def make_group() -> str:
            return self.members(
                Target=self.text, Vulnerabilities=self.records, Packages=self.unread
            )

        layouts = {
            "container_json": [
                *[
                    lambda: self.members(
                        Results=lambda: self.listed(lambda: self.mostly(make_group), 5),
                        x=self.unread,
                    )
                ]
                * 4,
                lambda: self.members(
                    Results=lambda: self.listed(make_group, 3),
                    vulnerabilities=self.records,
                ),
            ],
            "code_json": [
                lambda: self.members(results=self.records, errors=self.unread)
            ]
            * 2,
            "multi_format": [
                self.records,
                lambda: self.members(items=self.records, x=self.unread),
            ],
        }
        return self.choice(
            [*layouts[adapter], lambda: self.members(x=self.unread, y=self.records)]
        )()

    def damaged(self, text: str) -> str:
        pos = self.choice([i for i, char in enumerate(text) if char in '{}[],"'])
        mutated_prefix = text[:pos] + self.choice(
            ["", ",", text[pos] + ",", "," + text[pos], "]", "}"]
        )
        return self.choice(
            [
                *[mutated_prefix + text[pos + 1 :]] * 4,
                text[:pos],
                f"{text}, {{}}",
                f"{text} junk",
            ]
        )


def assert_split_matches_whole(
    spark, folder, with_settings, adapters, bodies: dict[str, str], part_bytes: int
) -> list:
    for name, body in bodies.items():
        (folder / name).write_bytes(body.encode())
    adapter = F.regexp_extract("path", r"-(\w+)\.\w+\z", 1)
    uploads = as_uploads(list_files(spark, str(folder)), "").withColumn(
        "adapter", adapter
    )
    bodies_df = spark.createDataFrame(
        [(f"file:{folder}/{name}", body) for name, body in bodies.items()],
        ["path", "body"],
    )
    whole_file_rows = collect_rows(
        Ingest(adapters).run(uploads.join(bodies_df, "path")).select(COMPARED_COLUMNS)
    )
    with_settings({PART_BYTES: str(part_bytes), WHOLE_FILE_BYTES: "20"})
    assert_rows(
        FileIngest(adapters).run(uploads).select(COMPARED_COLUMNS), whole_file_rows
    )
    return whole_file_rows


def is_json(text: str) -> bool:
    try:
        json.loads(text)
    except ValueError:
        return False
    return True


@pytest.mark.parametrize(
    ("adapters", "part_bytes"),
    [([CONTAINER_JSON], 7), ([CONTAINER_JSON, CODE_JSON, MULTI_FORMAT], 150)],
)
def test_split_json_read_matches_whole_file_read(
    spark, tmp_path, with_settings, adapters, part_bytes
):
    generator = JsonReportGenerator(part_bytes)
    bodies = {}
    for i in range(150):
        adapter = generator.choice(adapters).name
        text = generator.report(adapter)
        bodies[f"{i}-{adapter}.json"] = generator.damaged(text) if i % 3 == 0 else text
    rows = assert_split_matches_whole(
        spark, tmp_path, with_settings, adapters, bodies, part_bytes
    )

    malformed_files = {
        path.rpartition("/")[2] for path, verdict, *_ in rows if verdict == "broken"
    }
    assert malformed_files == {
        name for name, body in bodies.items() if not is_json(body)
    }
    assert (
        len(malformed_files) > 30
        and sum(row[COMPARED_COLUMNS.index("table")] == "findings" for row in rows)
        > 100
    )


@pytest.mark.parametrize("part_bytes", [5, 200])
def test_split_csv_read_matches_whole_file_read(
    spark, tmp_path, with_settings, part_bytes
):
    generator = EdgeCaseGenerator(part_bytes)
    fragments = [
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\r\n",
        "\r",
        "x",
        " ",
        "é",
        "\ufeff",
        "\n,High,h,1,",
        ',"a\nb",',
    ]
    files = [
        *(generator.csv_file(EXPORT_COLUMNS) for _ in range(30)),
        *(
            HEADER + "\n" + "".join(generator.choices(fragments, k=120))
            for _ in range(100)
        ),
        "\n" * 500 + f'"two\nlines",{HEADER}\n' + "x,,Low,h\n" * 50,
        " \n" * 200,
    ]
    bodies = {f"{i}-vuln_csv.csv": body for i, body in enumerate(files)}
    rows = assert_split_matches_whole(
        spark, tmp_path, with_settings, [VULN_CSV], bodies, part_bytes
    )
    assert {"findings", "rejects", "quarantine"} <= {
        row[COMPARED_COLUMNS.index("table")] for row in rows
    }


def test_single_line_report_is_split_into_bounded_parts(spark, tmp_path, with_settings):
    entries = [
        {"VulnerabilityID": str(i), "Severity": "LOW", "Links": ["a", "b"]}
        for i in range(5000)
    ]
    report = {
        "Unread": [entries],
        "Results": [{"Vulnerabilities": entries, "Target": "named last"}],
    }
    (tmp_path / "fleet.json").write_text(json.dumps(report))
    with_settings({PART_BYTES: "10000", WHOLE_FILE_BYTES: "20000"})
    uploads = as_uploads(list_files(spark, str(tmp_path)), CONTAINER_JSON.name)
    ingest = FileIngest([CONTAINER_JSON])
    parts = ingest.parts(uploads).collect()
    assert len(parts) > 30 and max(part.stop - part.start for part in parts) < 20_000
    assert all("named last" in part.head + part.tail for part in parts)


@pytest.fixture
def export(tmp_path, with_settings):
    with_settings({PART_BYTES: "300"})
    with open(tmp_path / "all.csv", "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file)
        writer.writerow(["Record No", *EXPORT_HEADERS])
        for i in range(100):
            evidence = f'Record No,{HEADER}\r\n{i},,High,"forged"\n' * (i % 7)
            writer.writerow(
                [
                    i,
                    "",
                    "None" if i % 10 == 0 else "Low",
                    "db",
                    22,
                    "n",
                    "d",
                    "s",
                    evidence,
                    "",
                ]
            )
    return tmp_path / "all.csv"


def test_export_is_partitioned_on_record_boundaries(spark, export):
    keys = {"record_no": "bigint"}
    result = load_csv_export(Store(spark), str(export), VULN_CSV, keys)
    assert result.counts == {"read": 100, "stored": 90, "dropped": 10}
    evidence_template = 'Record No,{}\r <br/> {},,High,"forged" <br/> '
    expected = [
        (i, evidence_template.format(HEADER, i) * (i % 7)) for i in range(100) if i % 10
    ]
    assert_rows(result.rows.select("record_no", "evidence"), expected)
    partition_counts = (
        read_export_records(spark, str(export), VULN_CSV, keys)
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert max(row["count"] for row in partition_counts.collect()) <= 60


@pytest.mark.parametrize(
    ("damage", "reason"),
    [
        (lambda content: content + b'100,,Low,"cut of', "not well-formed"),
        (lambda content: content + b"100,,Low,h\xf6st\r\n", "not well-formed"),
        (lambda content: content.replace(b"Risk", b"Rank", 1), "missing: risk"),
    ],
)
def test_rejected_export_stores_nothing(spark, export, damage, reason):
    export.write_bytes(damage(export.read_bytes()))
    store = Store(spark)
    with pytest.raises(RejectedFileError, match=f"all.csv: .*{reason}"):
        load_csv_export(store, str(export), VULN_CSV, {})
    assert store.published_commits() == []
