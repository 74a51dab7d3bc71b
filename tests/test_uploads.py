"""Uploaded CSV extracts, with fields made up for the tests."""

import datetime as dt
import re

import pytest

from lapsewatch.session import output_root
from lapsewatch.sources import uploads

NOTES = ["plain", 'with "quotes", and commas', "two\nlines", " spaces kept ", "-", "NA", "", None]


@pytest.fixture(scope="module")
def extract(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("uploads") / "sales.csv")
    rows = [(str(i), NOTES[i % 8], f"{1 + i % 28:02d}/{1 + i % 12}/2024" if i % 9 else None, "2024-03-01 10:00:00.5" if i % 2 else "1/2/2024",
             "2024-01-05" if i < 40 else "soon", ["1", "1.0", "1e0", "+2", None][i % 5], None, ["x", "y"][i % 2]) for i in range(120)]
    df = spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in ["id", "free text", "day", "moment", "promised", "ratio", "void", "flag"]))
    df.coalesce(1).write.csv(path, header=True, quote='"', escape='"', emptyValue="", nullValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    return path


def test_profile_and_types_of_an_extract(spark, extract):
    got = {r["column"]: tuple(r)[2:] for r in uploads.profile_uploads(spark, {"sales": extract}).collect()}
    assert got == {
        "id": (120, 0, 120, "numeric"), "free text": (120, 45, 5, "categorical"), "day": (120, 14, len({i % 84 for i in range(120) if i % 9}), "datetime"), "moment": (120, 0, 2, "datetime"),
        "promised": (120, 0, 2, "text"), "ratio": (120, 24, 2, "numeric"), "void": (120, 120, 0, "text"), "flag": (120, 0, 2, "categorical"),
    }


def test_an_extract_is_profiled_from_its_distinct_values(spark, extract):
    rows = uploads.read_extract(spark, extract)
    profile = uploads.profile_extract(rows, "sales")
    assert any("/upload_values/" in f for f in profile.inputFiles())
    # rows are never sorted by their values to find the first that is no date
    assert not re.search(r"SortAggregate\(key=\[column#\d+, value#", profile._jdf.queryExecution().executedPlan().toString())


def test_an_extract_is_read_for_its_values_and_its_typed_table_only(spark, extract):
    rows = uploads.read_extract(spark, extract)
    values = uploads.extract_values(rows, "sales")
    facts = uploads.column_facts(values)
    # the first rows show that "promised" begins with dates, so the profile needs no other look at the extract
    assert "Scan csv" not in uploads.profile_extract(rows, "sales", values, facts)._jdf.queryExecution().toString()
    assert {r["column"] for r in facts if r["timed"]} == {"moment"}


@pytest.mark.parametrize("dates,kind", [(19, "categorical"), (20, "text")])
def test_first_values_may_come_late_and_in_any_part(spark, tmp_path, dates, kind):
    # the second part is larger and read first; its one text comes after all dates of the first part
    parts = [[None] * 2100 + ["2024-01-05"] * dates, ["soon"] + [None] * 4000]
    folder = tmp_path / "late.csv"
    folder.mkdir()
    for i, part in enumerate(parts):
        (folder / f"part-{i}.csv").write_text("id,due\n" + "".join(f"{j},{v or ''}\n" for j, v in enumerate(part)))
    got = {r["column"]: r["semantic"] for r in uploads.profile_extract(uploads.read_extract(spark, str(folder)), "late").collect()}
    assert got == {"id": "numeric", "due": kind}


def test_an_extract_without_rows(spark, tmp_path):
    (tmp_path / "none.csv").write_text("id,due\n")
    assert uploads.profile_uploads(spark, {"none": str(tmp_path / "none.csv")}).count() == 0


def test_typed_table_keeps_texts_and_times(spark, extract):
    rows = uploads.read_extract(spark, extract)
    typed = uploads.typed_extract(rows, {"id": "numeric", "day": "datetime", "moment": "datetime", "free text": "categorical"})
    assert dict(typed.dtypes) | {"void": "string"} == {
        "id": "double", "free text": "string", "day": "date", "moment": "timestamp_ntz", "promised": "string", "ratio": "string", "void": "string", "flag": "string"}
    by_id = {int(r["id"]): r for r in typed.collect()}
    assert [by_id[i]["free text"] for i in range(8)] == NOTES[:5] + [None] * 3
    assert by_id[1]["moment"] == dt.datetime(2024, 3, 1, 10, 0, 0, 500000) and by_id[2]["moment"] == dt.datetime(2024, 2, 1)
    assert by_id[14]["day"] == dt.date(2024, 3, 15)


def test_other_files_are_refused(spark):
    with pytest.raises(ValueError, match="not a .csv file"):
        uploads.read_extract(spark, output_root(spark) + "/sales.xlsx")
