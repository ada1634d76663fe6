"""Streaming jobs over invented export files (all lines are made up for the test).

Files arrive in two waves; the second run resumes from the saved
progress.  A replayed batch (its commit removed, as after a crash) must
leave every result unchanged.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from tillwright.operators.views import RFM_COLUMNS, rfm_scores
from tillwright.sources.staging import load_staging_csv

HEADER = "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country\n"
WAVE_ONE = {
    "retail_20100105_000.csv": [
        '5001,A1,"MUG, RED",2,2010-01-05 09:00:00,2.50,101,United Kingdom',
        "5001,B2,LAMP,1,2010-01-05 09:00:00,10.00,101,United Kingdom",
        '5002,A1,"SAID ""HI"" MUG",1,1/5/2010 10:30,2.50,102,France',
        "5003,A1,MUG,1,2010-01-05 11:00:00,free,103,France",
    ],
    "retail_20100106_000.csv": [
        "5004,C3,CANDLE,3,2010-01-06 09:00:00,1.20,,United Kingdom",
        'C5005,A1,MUG,-1,2010-01-06 10:00:00,2.50,101,""',
        "5006,B2,LAMP,2,2010-01-06 12:00:00,10.00,104,Germany ",
        "5007,B2,LAMP,1,2010-01-06 12:00:00,10.00,105,",
    ],
}
WAVE_TWO = {
    "retail_20100301_000.csv": [
        "5006,A1,MUG,4,2010-01-06 12:00:00,2.50,104,Germany ",
        "5008,A1,MUG,1,2010-03-01 09:00:00,2.50,101,United Kingdom",
        "5008,A1,MUG,1,2010-03-01 09:00:00,2.50,101,United Kingdom",
    ],
    "retail_20100302_000.csv": [
        "5009,D4,BAG,n/a,2010-03-02 09:00:00,0.40,106,Spain",
        "5010,D4,BAG,10,2010-03-02 09:00:00,0.40,106,Spain",
    ],
}


def _land(folder: str, files: dict[str, list[str]], start: int) -> None:
    os.makedirs(folder, exist_ok=True)
    for i, (name, lines) in enumerate(sorted(files.items())):
        path = os.path.join(folder, name)
        with open(path, "w", encoding="utf-8") as f:
            f.write(HEADER + "\n".join(lines) + "\n")
        os.utime(path, (start + i, start + i))


@pytest.fixture()
def folders():
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return root, os.path.join(root, "landing")


def _all_lines(spark, root):
    everything = os.path.join(root, "all")
    _land(everything, {**WAVE_ONE, **WAVE_TWO}, 1_000)
    return load_staging_csv(spark, everything)


def _replay_last_batch(checkpoint: str) -> None:
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def test_csv_reader_keeps_text(spark, folders):
    root, _ = folders
    rows = {(r.invoice, r.stock_code): r for r in _all_lines(spark, root).collect()}
    assert rows[("5001", "A1")].description == "MUG, RED"
    assert rows[("5002", "A1")].description == 'SAID "HI" MUG'
    assert rows[("5004", "C3")].customer_id is None
    assert rows[("C5005", "A1")].country == ""
    assert rows[("5006", "B2")].country == "Germany "
    assert rows[("5002", "A1")].source_file == "retail_20100105_000.csv"
    assert len(_all_lines(spark, root).collect()) == 13


GUESTS = {"retail_20091231_000.csv": ["4999,A1,MUG,2,2009-12-31 09:00:00,2.50,,United Kingdom"]}
