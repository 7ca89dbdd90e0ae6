"""Tests for reading and writing CSV files. All malformed lines are synthetic."""

import csv
import gzip

import pytest

from riskloom.operators.columns import MissingColumnsError
from riskloom.plans import deliveries, dictionary
from riskloom.sources import csv_lines
from riskloom.sources.csv_deliveries import (
    MULTI_LINE_SETTING,
    MalformedCsvError,
    read_csv_with_rejects,
    read_csv,
)
from riskloom.sources.csv_files import read_csv_columns, write_csv
from riskloom.sources.small_tables import create_local_dataframe
from riskloom.sources.tables import read_table
from tests.odd_rows import EDGE_CASE_STRINGS
from tests.support import INF, NAN, collect_sorted_rows

HEADER = ",".join(deliveries.INPUT_SCHEMA)


@pytest.fixture
def tiny_file_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.fixture(
    params=[False, True], ids=["one line per record", "line breaks allowed"]
)
def multi_line(spark, request):
    spark.conf.set(MULTI_LINE_SETTING, request.param)
    yield
    spark.conf.unset(MULTI_LINE_SETTING)


@pytest.mark.parametrize("broken", ['7,"unclosed,1', '7,str"ay,1', "7,long,1,more"])
def test_malformed_line_raises_or_is_rejected_without_affecting_valid_rows(
    spark, tmp_path, multi_line, broken
):
    lines = [f"{n},plain,{n}" for n in range(3_000)]
    path = tmp_path / "table.csv"
    path.write_text(
        "\n".join(["id,text,v", *lines[:20], broken, *lines[20:], '-1,"a,b",0'])
    )
    with pytest.raises(MalformedCsvError, match=f"table.csv.*{broken}"):
        read_table(spark, str(tmp_path), "table")
    accepted_df, rejected_df = read_csv_with_rejects(spark, str(path), {})
    assert collect_sorted_rows(accepted_df) == [
        (-1, "a,b", 0),
        *((n, "plain", n) for n in range(3_000)),
    ]
    assert [row.line for row in rejected_df.collect()] == [broken]


def test_readers_resolve_columns_from_each_file_header(spark, tmp_path):
    (tmp_path / "one [1].csv").write_text("\ufeffid,a,b\n1,10,20\n")
    (tmp_path / "two.csv.gz").write_bytes(gzip.compress(b"id,b,a\n2,21,11\n"))
    (tmp_path / "void.csv").touch()
    assert collect_sorted_rows(read_csv(spark, str(tmp_path))) == [
        (1, 10, 20),
        (2, 11, 21),
    ]
    assert collect_sorted_rows(
        read_csv_columns(spark, str(tmp_path), "a int, id int")
    ) == [(10, 1), (11, 2)]
    (tmp_path / "three.csv").write_text("id,b\n3,many\n")
    with pytest.raises(MissingColumnsError, match="three.csv.*: a"):
        read_csv_with_rejects(spark, str(tmp_path), {}, required=["a"])
    _, rejected_df = read_csv_with_rejects(spark, str(tmp_path), {"b": "bigint"})
    assert [row[1:] for row in rejected_df.collect()] == [
        ("3,many", "a value of b that is no bigint")
    ]


def test_export_overwrites_previous_output_with_standard_csv(spark, tmp_path):
    schema = "id int, `a, b` string, v double"
    path = tmp_path / "export"
    rows = [(1, ' x, "y" ', INF), (2, "nan", -INF), (3, None, NAN), (4, "#", 0.1 + 0.2)]
    write_csv(create_local_dataframe(spark, [(9, "old", 0.0)], schema), str(path))
    written_df = write_csv(
        create_local_dataframe(spark, rows, schema).coalesce(1), str(path)
    )
    assert collect_sorted_rows(written_df) == [*rows[:2], (3, None, None), rows[3]]
    (part_file,) = path.glob("*.csv")
    assert list(csv.reader(part_file.read_text().splitlines()))[:4] == [
        ["id", "a, b", "v"],
        ["1", ' x, "y" ', "inf"],
        ["2", "nan", "-inf"],
        ["3", "", ""],
    ]
    assert collect_sorted_rows(read_csv_columns(spark, str(path), "v double, id long"))[
        0
    ] == (-INF, 2)
    with pytest.raises(MissingColumnsError, match="absent"):
        read_csv_columns(spark, str(path), "absent int")


def test_edge_case_strings_round_trip(spark, tmp_path):
    rows = list(
        enumerate(
            [*EDGE_CASE_STRINGS, "lone\rreturn", "ends\r", '"', "\\", '\\"', " ", "\t"]
        )
    )
    df = create_local_dataframe(spark, rows, "id int, text string")
    assert collect_sorted_rows(write_csv(df, str(tmp_path / "export"))) == rows


@pytest.mark.parametrize("multi_line", [True], indirect=True)
def test_schema_inference_handles_null_markers_and_multiline_values(
    spark, tmp_path, multi_line
):
    path = tmp_path / "delivery.csv"
    path.write_bytes(
        b'ID,Rate,Note,Void,Code\r\n1,inf,"a\nb",NA,01\r\nN/A,-1e3,7,,02\r\n'
    )
    df = read_csv(spark, str(path), text_columns=["code"])
    assert df.dtypes == [
        ("id", "bigint"),
        ("rate", "double"),
        ("note", "string"),
        ("void", "double"),
        ("code", "string"),
    ]
    assert collect_sorted_rows(df) == [
        (1, INF, "a\nb", None, "01"),
        (None, -1000.0, "7", None, "02"),
    ]


def test_cp1252_data_dictionary_is_decoded_and_audited(spark, tmp_path, caplog):
    header = "entry_id,table_name,column_name,description"
    text = f'{header}\n2,t,a,"café €, “x”\ny"\n1,,a, b \n3,t,,\n4,t,"",\n'
    (tmp_path / "notes.csv").write_bytes(text.encode("cp1252"))
    with caplog.at_level("INFO", "riskloom"):
        entries_df = dictionary.read_dictionary(spark, str(tmp_path / "notes.csv"))
        audited_df = dictionary.audit_dictionary(entries_df)
    assert collect_sorted_rows(audited_df) == [
        (1, None, "a", " b ", False),
        (2, "t", "a", "café €, “x”\ny", True),
        (3, "t", None, None, False),
        (4, "t", None, None, True),
    ]
    assert "4 entries" in caplog.text and "2 repeat" in caplog.text


def test_cp1252_export_writes_expected_bytes(spark, tmp_path):
    text = "é€Ÿ\x81\x80工😀"
    df = create_local_dataframe(spark, [(text,)], "t string")
    write_csv(df.coalesce(1), str(tmp_path / "out"), "cp1252")
    (part_file,) = (tmp_path / "out").glob("*.csv")
    assert part_file.read_bytes() == f"t\n{text}\n".encode("cp1252", errors="replace")


def test_directory_ingestion_quarantines_invalid_lines(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_text(
        f'{HEADER}\n1,0,F,"a, b",-5,inf\n\n2,0,F,"open\n3,NA\n'
    )
    (tmp_path / "in/b.csv").write_text(f"{HEADER}\n4,1,M,x,-5,lots\n")
    output_dir = str(tmp_path / "out")
    deliveries.ingest_files(spark, str(tmp_path / "in"), output_dir)

    accepted_df = read_table(spark, output_dir, deliveries.ACCEPTED_TABLE)
    assert collect_sorted_rows(accepted_df.select(*deliveries.INPUT_SCHEMA)) == [
        (1, 0, "F", "a, b", -5, INF, None, None),
        (3, *[None] * 7),
    ]
    rejected_df = read_table(spark, output_dir, deliveries.REJECTED_TABLE)
    assert collect_sorted_rows(
        rejected_df.selectExpr("right(file_name, 5)", "line")
    ) == [
        ("a.csv", '2,0,F,"open'),
        ("b.csv", "4,1,M,x,-5,lots"),
    ]


@pytest.mark.parametrize("cap", [None, 700])
def test_records_keep_file_order_across_splits(spark, tmp_path, tiny_file_splits, cap):
    row_counts = {"big.csv": 1500, "few.csv": 3}
    for name, row_count in row_counts.items():
        (tmp_path / name).write_text(
            "\n".join([HEADER, *map(str, range(1, row_count + 1))])
        )
    lines_df = csv_lines.read_lines(spark, str(tmp_path))
    limited_df = csv_lines.limit_records_per_file(
        lines_df, deliveries.INPUT_SCHEMA, cap, ids_per_run=128
    )
    assert collect_sorted_rows(
        limited_df.selectExpr("right(file_name, 7)", "record_no", "int(line)")
    ) == [
        (name, n, n)
        for name, row_count in row_counts.items()
        for n in range(1, min(row_count, cap or row_count) + 1)
    ]


def test_read_table_limits_to_first_rows(spark, tmp_path, tiny_file_splits):
    (tmp_path / "Ids.CSV").write_text("\n".join(["id", *map(str, range(1500, 0, -1))]))
    limited_df = read_table(spark, str(tmp_path), "ids", first_rows=600)
    assert collect_sorted_rows(limited_df) == [(n,) for n in range(901, 1501)]


def test_numeric_table_round_trips_losslessly_via_arrow(spark, tmp_path, capsys):
    values = [
        1.0,
        -3.0,
        0.1 + 0.2,
        5e-324,
        1.7976931348623157e308,
        1e15,
        float("inf"),
        float("-inf"),
        None,
    ]
    rows = [(2**62 + n, value) for n, value in enumerate(values)]
    df = create_local_dataframe(
        spark, [(0, float("nan")), *rows], "id long, value double"
    )
    df = df.toDF("id", 'a.`b`, "é" \\ ')
    written_df = write_csv(df.coalesce(1), str(tmp_path))
    assert written_df.dtypes == df.dtypes and collect_sorted_rows(written_df) == [
        (0, None),
        *rows,
    ]
    (lines,) = (
        part_file.read_text().splitlines() for part_file in tmp_path.glob("*.csv")
    )
    assert lines[:3] == ['id,"a.`b`, ""é"" \\ "', "0,", f"{2**62},1.0"]
    assert [line.split(",")[1] for line in lines[-3:]] == ["inf", "-inf", ""]
    written_df.explain()
    assert "MapInArrow" in capsys.readouterr().out
