import csv
import random
import re

import pytest

from roadgrade.accidents import HEADERS
from roadgrade.learning import DecisionTree
from roadgrade.plans import serving
from roadgrade.sources.store import Table
from roadgrade.streaming.runner import Pace
from tests.support import query, rows

# All CSV lines in this file are synthetic, and many are deliberately malformed.
HEADER = ",".join(HEADERS)


def make_csv_record(accident_id, severity="2", start="2020-01-01"):
    return ",".join([accident_id, severity, start] + [""] * 44)


def write(path, *lines, end="\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + end for line in lines).encode())


def make_random_line(rng):
    def make_random_text():
        return "".join(rng.choices([*'a ,"\\#é\t\0\ufeff', "NA"], k=rng.randrange(4)))

    int_field = rng.choice(
        [
            "1",
            "+2",
            "-007",
            "",
            "None",
            "2147483647",
            "2147483648",
            "-2147483648",
            "1.0",
            " 1",
        ]
    )
    float_field = rng.choice(
        [
            "1",
            "-1.5",
            ".5",
            "5.",
            "1e3",
            "1E-2",
            "NaN",
            "n/a",
            "",
            "1d",
            "Infinity",
            ".",
        ]
    )
    bool_field = rng.choice(["true", "FALSE", "tRuE", "False", "null", "", "yes"])
    fields = [
        make_random_text(),
        int_field,
        float_field,
        bool_field,
        make_random_text(),
    ]
    return ",".join(
        '"' + field.replace('"', '""') + '"' if rng.random() < 0.6 else field
        for field in fields
    )


@pytest.fixture
def export_dir(tmp_path):
    csv_dir = tmp_path / "exports"
    write(
        csv_dir / "a.csv",
        HEADER,
        make_csv_record("A-1"),
        "",
        make_csv_record("A-1"),
        make_csv_record("A-2", "high"),
        "A-3,2",
        make_csv_record('A"4'),
    )
    write(
        csv_dir / "b.csv",
        make_csv_record("not a header"),
        make_csv_record("A-5", start="soon"),
    )
    return csv_dir


@pytest.mark.parametrize("layout", ["mixed", "inferred"])
def test_end_to_end_pipeline_accepts_quoted_line_breaks(
    spark, tmp_path, monkeypatch, layout
):
    monkeypatch.setattr(
        "roadgrade.accidents.CONTENDERS", {"tree": DecisionTree(max_depth=1)}
    )
    lines = (
        f'"report\n{i}",{i % 2 + 1},QV,{"NS"[i % 2]},2020-01-02,2020-01-01'
        for i in range(50)
    )
    write(
        tmp_path / "a.csv",
        "Description,Severity,State,Wind_Direction,End_Time,Start_Time",
        *lines,
    )
    report_df = serving.best_model_from_exports(spark, str(tmp_path), layout=layout)
    assert rows(report_df.select("n_train", "n_test", "accuracy")) == [(40, 10, 1.0)]
