"""Column selection by type, date coercion, inferred CSV reads and folder loading."""

from __future__ import annotations

import datetime as dt

from supplylens.plans.profiling import coerce_date_columns, select_by_type
from supplylens.sources.csv_ingest import list_csv_files, load_csv_directory, read_csv_inferred


def test_select_by_type_and_coerce_dates(spark):
    df = spark.createDataFrame([("A", 1, 2.5, "2024-01-31", "2024-02-01 10:00:00", "x"),
                                ("B", 2, None, "not a date", None, "y")],
                               "code string, n int, v double, `出荷日付` string, created_timestamp string, note string")
    assert select_by_type(df, "numeric").columns == ["n", "v"]
    assert select_by_type(df, "categorical").columns == ["code", "出荷日付", "created_timestamp", "note"]
    out = coerce_date_columns(df)
    rows = out.orderBy("code").collect()
    assert rows[0]["出荷日付"] == dt.datetime(2024, 1, 31) and rows[1]["出荷日付"] is None
    assert rows[0].created_timestamp == dt.datetime(2024, 2, 1, 10)
    assert out.schema["note"].dataType.simpleString() == "string"


def test_inferred_read_and_folder_loading(spark, tmp_path):
    folder = tmp_path / "drop"
    folder.mkdir()
    # made-up extracts for the test
    (folder / "a.csv").write_text("\ufeffid,qty,when\n007,3,2024-01-02\n008,5,2024-01-03\n", encoding="utf-8")
    (folder / "b.csv").write_text("name,price\nシート,1200\n", encoding="utf-8")
    (folder / "notes.txt").write_text("not a csv\n", encoding="utf-8")
    files = list_csv_files(spark, str(folder))
    assert [f.rsplit("/", 1)[-1] for f in files] == ["a.csv", "b.csv"]
    inferred = read_csv_inferred(spark, files[0])
    assert inferred.columns == ["id", "qty", "when"]
    assert dict(inferred.dtypes)["qty"] == "int"
    frames, report = load_csv_directory(spark, str(folder))
    assert sorted(frames) == ["a.csv", "b.csv"]
    assert {r.file_name: (r.encoding, r.rows) for r in report.collect()} == {"a.csv": ("UTF-8", 2),
                                                                           "b.csv": ("UTF-8", 1)}
