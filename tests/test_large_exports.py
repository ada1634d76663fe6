"""Export files read in blocks by many tasks give the rows that were written."""

from __future__ import annotations

import csv
import random
from collections import Counter

import pytest

from tillwright.sources.staging import EXPORT_COLUMNS, EXPORT_HEADER, load_staging_csv


def write_export(path, rows, line_end):
    """RFC 4180: fields with commas, quotes or line breaks quoted; None empty, empty text as two quotes."""
    def field(value):
        if value is None:
            return ""
        if value == "" or any(c in value for c in ',"\n\r'):
            return '"' + value.replace('"', '""') + '"'
        return value
    lines = [",".join(map(field, row)) for row in (EXPORT_HEADER, *rows)]
    path.write_bytes("".join(line + line_end for line in lines).encode())


def made_up_rows(seed, n):
    """Invented sales lines whose descriptions hold quotes, commas and runs of line breaks."""
    r = random.Random(seed)
    pieces = ["RED MUG", ",", '"', "\n", "\n\n", " ", "é", '","', '"\n"', "1,2"]
    return [(str(i), r.choice([None, "", "85123A"]), "".join(r.choices(pieces, k=r.randrange(6))) or None,
             "6", " 2010-12-01 08:26:00 ", r.choice(["2.55", None]), None, r.choice(["France", "", '"\n']))
            for i in range(n)]


@pytest.fixture
def small_blocks(spark):
    names = {"spark.sql.files.maxPartitionBytes": "3000", "spark.sql.files.openCostInBytes": "0"}
    old = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in old.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_blocks_give_the_written_rows(spark, tmp_path, small_blocks, line_end):
    files = {"a.csv": made_up_rows(1, 700), "b.csv": made_up_rows(2, 400), "short.csv": made_up_rows(3, 3),
             "header_only.csv": []}
    for name, rows in files.items():
        write_export(tmp_path / name, rows, line_end)
    expected = Counter((*row, name) for name, rows in files.items() for row in rows)
    for split_above in (1000, 0, 1 << 30):
        found = load_staging_csv(spark, str(tmp_path), split_above)
        assert found.columns == [*EXPORT_COLUMNS, "source_file"]
        assert Counter(map(tuple, found.collect())) == expected


def test_a_field_longer_than_a_block(spark, tmp_path, small_blocks):
    rows = [("1", "A", "line\n" * 3000, "1", "d", "1", "c", "x"), ("2", "B", "b", "1", "d", "1", "c", "x")]
    write_export(tmp_path / "long.csv", rows, "\n")
    found = load_staging_csv(spark, str(tmp_path / "long.csv"), 0)
    assert sorted(map(tuple, found.collect())) == [(*row, "long.csv") for row in rows]


def test_a_large_file_is_read_by_several_tasks(spark, tmp_path, small_blocks):
    write_export(tmp_path / "a.csv", made_up_rows(4, 700), "\n")
    text = spark.read.option("lineSep", "\n").text(str(tmp_path))
    assert text.select("_metadata.file_block_start").distinct().count() > 5
    with open(tmp_path / "a.csv", newline="", encoding="utf-8") as file:
        assert load_staging_csv(spark, str(tmp_path), 0).count() == sum(1 for _ in csv.reader(file)) - 1
