"""Tests for delimited file readers. All data is synthetic, and malformed lines are intentional."""

import gzip

import pytest
from pyspark.sql.functions import col, unix_micros

from reelrank import schemas
from reelrank.functions.fields import parse_epoch
from reelrank.sources.archive import restore_files
from reelrank.sources.delimited import (
    MalformedLineError,
    detect_format,
    get_malformed_lines,
    read_movies,
    read_ratings,
)
from reelrank.sources.layouts import RATINGS_DAT
from tests.compare import rows
from tests.files import MOVIES_CSV, RATING_HEADER, RATINGS_CSV, write_file


def test_csv_titles_are_unquoted_and_genres_are_lists(spark, tmp_path):
    assert rows(
        read_movies(
            spark, write_file(tmp_path / "movies.csv", MOVIES_CSV), strict=True
        ).rows
    ) == [
        (1, "Harbor, The (1994)", ["Drama", "War"]),
        (2, 'Say "Hi" (2001)', ["Comedy", "Drama"]),
        (3, "Café Noir (2001)", ["(no genres listed)"]),
        (4, "Unseen (1999)", ["Drama"]),
    ]


def test_dat_titles_extend_to_last_delimiter(spark, tmp_path):
    text = '2::Café::Comedy\r\n3::"Quoted" (1980)::Drama\n\n4::A::B::War\n5::"Whole"::War\n6::::War'
    result = read_movies(
        spark, write_file(tmp_path / "m.dat", text.encode("latin-1")), strict=True
    )
    titles = [title for _, title, _ in rows(result.rows)]
    assert titles == ["Café", '"Quoted" (1980)', "A::B", "Whole", ""]


def test_encoding_is_configurable_and_invalid_bytes_are_quarantined(spark, tmp_path):
    line = "1,Café €,War".encode("cp1252")
    path = write_file(tmp_path / "movies.csv", b"header\n" + line)
    assert rows(read_movies(spark, path, encoding="cp1252").rows, "title") == [
        ("Café €",)
    ]
    assert rows(read_movies(spark, path).rejects, "reason", "content") == [
        ("encoding", line)
    ]
    with pytest.raises(ValueError, match="single-byte"):
        read_movies(spark, path, encoding="utf-16")


def test_rejects_include_file_name_line_number_and_content(spark, tmp_path):
    write_file(tmp_path / "a b+c%.csv", RATING_HEADER + "1,2,3,4\n\n1,2,NaN,4\r\n")
    write_file(
        tmp_path / "later" / "packed.csv.gz",
        gzip.compress(b"5,5,5,5\n1,2,3,soon\n6,6,1,6"),
    )
    result = read_ratings(spark, str(tmp_path))
    assert rows(result.rows, "userid") == [(1,), (6,)]
    assert rows(result.rejects) == [
        ("ratings.csv", "a b+c%.csv", 4, "rating", b"1,2,NaN,4\r"),
        ("ratings.csv", "packed.csv.gz", 2, "timestamp", b"1,2,3,soon"),
    ]
    with pytest.raises(MalformedLineError, match="line 4: bad rating"):
        read_ratings(spark, str(tmp_path), strict=True)


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    lines = [
        f"{line_no},1,3,0" if line_no % 97 else "junk" for line_no in range(1, 2001)
    ]
    small_partition_session = spark.newSession()
    small_partition_session.conf.set("spark.sql.files.maxPartitionBytes", 1500)
    result = read_ratings(
        small_partition_session, write_file(tmp_path / "ratings.csv", "\n".join(lines))
    )
    assert rows(result.lines, "line_no", "userid") == [
        (line_no, line_no if line_no % 97 else None) for line_no in range(2, 2001)
    ]


def test_readers_and_quarantine_handle_byte_order_mark_consistently(spark, tmp_path):
    bom_line = "\N{BYTE ORDER MARK}1::1::5::0"
    lines = [
        (1, "a.dat", 1, bom_line),
        (2, "a.dat", 2, "2::1::5::0"),
        (3, "b.dat", 1, "3::1::5::0"),
    ]
    archive = spark.createDataFrame(lines, schemas.TEXT_LINES)
    reject_columns = "file_name", "line_no", "reason", "content"
    expected = rows(get_malformed_lines(archive, RATINGS_DAT), *reject_columns)
    assert expected == [("a.dat", 1, "id", bom_line.encode())]
    write_file(tmp_path / "plain" / "a.dat", f"{bom_line}\n2::1::5::0")
    write_file(tmp_path / "plain" / "b.dat", "3::1::5::0")
    for path in (
        f"{tmp_path}/plain",
        restore_files(archive, f"{tmp_path}/restored.dat"),
    ):
        result = read_ratings(spark, path)
        assert rows(result.rejects, *reject_columns) == expected
        assert rows(result.rows, "userid") == [(2,), (3,)]


def test_parses_epoch_seconds_with_microsecond_precision(spark):
    expected_micros = {
        "1000000000": 1_000_000_000_000_000,
        "253402300799.999999": 253_402_300_799_999_999,
        "253402300799.9999996": None,
        "-62135596800.000001": None,
        "0.0000006": 1,
        " -1.5e0 ": -1_500_000,
        "0" * 50 + "7": 7_000_000,
        "1." + "3" * 60: 1_333_333,
        "1e-999999999": 0,
        "1e999999999": None,
        "Infinity": None,
        "0x10": None,
    }
    input_df = spark.createDataFrame(
        [(text,) for text in expected_micros], "text string"
    )
    assert (
        dict(input_df.select("text", unix_micros(parse_epoch(col("text")))).collect())
        == expected_micros
    )


def test_detects_format_from_file_extension(spark, tmp_path):
    for name in (
        "one/a.CSV",
        "one/_SUCCESS",
        "mixed/a.csv",
        "mixed/b.dat",
        "ratings.txt",
    ):
        write_file(tmp_path / name, RATINGS_CSV)
    assert detect_format(spark, f"{tmp_path}/one") == "csv"
    assert detect_format(spark, f"{tmp_path}/mixed/*.dat") == "dat"
    for invalid_path in ("mixed", "ratings.txt", "missing"):
        with pytest.raises(ValueError):
            detect_format(spark, f"{tmp_path}/{invalid_path}")
