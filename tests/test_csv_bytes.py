"""CSV files as other programs write them, byte by byte."""

from __future__ import annotations

from supplylens.sources.csv_ingest import ingest_bronze_csv, load_csv_folder, read_csv_inferred


def test_rows_with_a_wrong_number_of_fields_go_to_quarantine(spark, tmp_path):
    (tmp_path / "o.csv").write_bytes(b"order_id,order_timestamp,location_id,customer_id\n"
                                     b"O1,2024-01-02 03:04:05,P01,D1\nO2,2024-01-02 03:04:05,P01\n"
                                     b"O3,2024-01-02 03:04:05,P01,D1,extra\n")
    counts = ingest_bronze_csv(spark, {"order_header": str(tmp_path / "o.csv")}, f"{tmp_path}/good", f"{tmp_path}/bad")
    row = counts.first()
    assert (row.rows_read, row.rows_written, row.rows_quarantined) == (3, 1, 2)
    reasons = {r.reason for r in spark.read.parquet(f"{tmp_path}/bad/order_header").collect()}
    assert reasons == {"cast failed: number of fields"}


def test_windows_japanese_files_load(spark, tmp_path):
    (tmp_path / "w.csv").write_bytes("code,name\n1,㈱東京①\n".encode("cp932"))
    frames, report = load_csv_folder(spark, [str(tmp_path / "w.csv")])
    assert [(r.file_name, r.status) for r in report.collect()] == [("w.csv", "loaded")]
    assert frames["w.csv"].first().name == "㈱東京①"


HEADER = b"order_id,order_timestamp,location_id,customer_id\n"


def test_each_file_of_a_folder_is_bound_by_its_own_header(spark, tmp_path):
    folder = tmp_path / "orders [new]"
    folder.mkdir()
    (folder / "a.csv").write_bytes(HEADER + b"O1,2024-01-02 03:04:05,P01,D1\n")
    (folder / "b 1.csv").write_bytes(b"\xef\xbb\xbfcustomer_id,location_id,order_id,order_timestamp,note\r\nD2,P02,O2,2024-01-03 00:00:00,x\r\n")
    (folder / "c.csv").write_bytes(b"")
    counts = ingest_bronze_csv(spark, {"order_header": str(folder)}, f"{tmp_path}/good", f"{tmp_path}/bad").first()
    assert (counts.rows_read, counts.rows_written, counts.rows_quarantined) == (2, 2, 0)
    rows = spark.read.parquet(f"{tmp_path}/good/order_header").collect()
    assert {(r.order_id, r.location_id, r.customer_id) for r in rows} == {("O1", "P01", "D1"), ("O2", "P02", "D2")}


def test_quoted_line_breaks_stay_in_their_field(spark, tmp_path):
    (tmp_path / "o.csv").write_bytes(HEADER + b'O1,2024-01-02 03:04:05,P01,"D\n1"\n"O\n""2""",2024-01-02 03:04:05,P01,D2\n')
    counts = ingest_bronze_csv(spark, {"order_header": str(tmp_path / "o.csv")}, f"{tmp_path}/good", f"{tmp_path}/bad").first()
    assert (counts.rows_read, counts.rows_written, counts.rows_quarantined) == (2, 2, 0)
    rows = spark.read.parquet(f"{tmp_path}/good/order_header").collect()
    assert {(r.order_id, r.customer_id) for r in rows} == {("O1", "D\n1"), ('O\n"2"', "D2")}
    assert read_csv_inferred(spark, str(tmp_path / "o.csv")).count() == 2


def test_the_bytes_decide_on_the_encoding(spark, tmp_path):
    made = {
        "mark.csv": "code,name\n007,a\ufffdb\n".encode(),  # a replacement character that the file really holds
        "sjis.csv": "コード,名前\n12,表示\n".encode("shift_jis"),
        "broken.csv": b"code,name\n1,\xff\xfe\xfd\x80\n",  # made up: no text in any of the encodings
        "empty.csv": b"",
    }
    for name, data in made.items():
        (tmp_path / name).write_bytes(data)
    frames, report = load_csv_folder(spark, [str(tmp_path / name) for name in made])
    told = {r.file_name: (r.encoding, r.rows, r.columns) for r in report.collect()}
    assert told == {"mark.csv": ("UTF-8", 1, 2), "sjis.csv": ("Shift_JIS", 1, 2), "broken.csv": (None, None, None),
                    "empty.csv": (None, None, None)}
    assert [tuple(r) for r in frames["mark.csv"].collect()] == [("007", "a\ufffdb")]
    assert [tuple(r) for r in frames["sjis.csv"].collect()] == [(12, "表示")]


def test_inferred_types(spark, tmp_path):
    (tmp_path / "t.csv").write_bytes(b"i,l,d,b,day,at,s,none,i\n1,1,1,true,2024-01-02,2024-01-02,1,,5\n-2,99999999999,.5,FALSE,2024-02-29,2024-01-02 03:04:05,x,,6\n")
    frame = read_csv_inferred(spark, str(tmp_path / "t.csv"))
    assert [(f.name, f.dataType.simpleString()) for f in frame.schema.fields] == [
        ("i0", "int"), ("l", "bigint"), ("d", "double"), ("b", "boolean"), ("day", "date"), ("at", "timestamp_ntz"),
        ("s", "string"), ("none", "string"), ("i8", "int")]


def test_each_type_takes_in_the_narrower_ones_of_its_kind(spark, tmp_path):
    (tmp_path / "t.csv").write_bytes(b"a,b,c,d,e,f,g\n1,1,2024-01-02,1.5e-3,2024-02-30,true,007\n3000000000,2.5,2024-01-02 03:04,7,2024-02-28,1,8\n")
    frame = read_csv_inferred(spark, str(tmp_path / "t.csv"))
    assert [f.dataType.simpleString() for f in frame.schema.fields] == [
        "bigint", "double", "timestamp_ntz", "double", "string", "string", "string"]
    (tmp_path / "breaks.csv").write_bytes(b'a,b,c\n"false\n","2024-01-02\n","12\n"\n')
    frame = read_csv_inferred(spark, str(tmp_path / "breaks.csv"))
    assert [f.dataType.simpleString() for f in frame.schema.fields] == ["boolean", "date", "int"]


def test_clean_files_are_parsed_once(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for n in range(24):  # enough files for several tasks in each pass; made up for the test
        (tmp_path / "in" / f"{n}.csv").write_bytes(b"order_id,line_number\nO-%d,1\n" % n)
    spark.sparkContext.setJobGroup("parsed-once", "")
    summary = ingest_bronze_csv(spark, {"order_item": str(tmp_path / "in")}, f"{tmp_path}/out", f"{tmp_path}/bad")
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("parsed-once") for s in tracker.getJobInfo(job).stageIds]
    spark.sparkContext.setJobGroup("", "")
    assert sum(s.numCompletedTasks > 1 for s in stages if s) == 2  # one pass over the lines, one over the rows
    assert [tuple(r) for r in summary.collect()] == [("order_item", 24, 24, 0)]
