"""Tests for reading, extracting and auditing CSV exports. The malformed records are synthetic."""

import gzip

from tests.builders import at, count_rows, make_export_csv, listed, make_raw_tweets
from tweetlens.plans.audit import audit_exports
from tweetlens.sources.exports import extract_exports, read_exports
from tweetlens.support.session import create_small_df

VALID_RECORD = {
    "index": -1,
    "tweetid": 2**63 - 1,
    "location": "  padded ",
    "text": 'a "quote", a comma,\n\na break, 😀 and a backslash\\',
    "tweetcreatedts": at(hours=23, microseconds=250_000),
}

MALFORMED_CSV = (
    make_export_csv(
        [
            VALID_RECORD,
            VALID_RECORD | {"followers": 2**31},
            VALID_RECORD | {"tweetcreatedts": "2024-02-30 10:00:00"},
            {"index": 4},
        ]
    )
    + '\n5,,""\n'
    + f"6{',' * 10}2024-03-01 00:00:00{',' * 8}surplus\n"
)


def write_landing_files(spark, landing_dir, contents):
    extract_exports(
        create_small_df(
            spark, list(contents.items()), "file_id bigint, content string"
        ),
        str(landing_dir),
    )
    return str(landing_dir)


def test_records_round_trip_regardless_of_header_and_compression(spark, tmp_path):
    content = make_export_csv([VALID_RECORD]).replace("tweetid", "renamed")
    (tmp_path / "a.csv").write_text(content, encoding="utf-8")
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(content.encode()))
    (tmp_path / "notes.txt").write_text("not\nan\nexport\n")
    assert count_rows(read_exports(spark, f"{tmp_path}/*.csv*")) == count_rows(
        make_raw_tweets(spark, [VALID_RECORD, VALID_RECORD])
    )


def test_timestamps_without_offset_default_to_utc(spark, tmp_path):
    expected = {
        "2024-03-01 07:00:00.5": at(hours=7, seconds=0.5),
        "2024-03-01T07:00:00Z": at(hours=7),
        "2024-03-01 07:00:00+02:00": at(hours=5),
        "2024-03-01 00:00:00.1234567891": at(microseconds=123_456),
        "2024-03-0107:41:20": None,
        "2024-03-01 24:00:00": None,
        "2024-03-01 07:0": None,
        "2024": None,
    }
    source = write_landing_files(
        spark,
        tmp_path,
        {
            1: make_export_csv(
                {"text": timestamp, "extractedts": timestamp} for timestamp in expected
            )
        },
    )
    assert dict(listed(read_exports(spark, source), "text", "extractedts")) == expected


def test_parses_only_in_range_ascii_integers(spark, tmp_path):
    expected = {
        "+7": 7,
        "-007": -7,
        "2147483647": 2**31 - 1,
        **dict.fromkeys(["2147483648", "١٢", "1.0", " 1", "1e3"]),
    }
    source = write_landing_files(
        spark,
        tmp_path,
        {
            1: make_export_csv(
                {"text": number, "followers": number} for number in expected
            )
        },
    )
    assert dict(listed(read_exports(spark, source), "text", "followers")) == expected


def test_exports_are_extracted_byte_for_byte(spark, tmp_path):
    contents = {1: MALFORMED_CSV, -2: "", 3: "no line feed"}
    landing_dir = tmp_path / "with space"
    write_landing_files(spark, landing_dir, contents)
    actual = {path.name: path.read_bytes() for path in landing_dir.iterdir()}
    assert actual == {
        f"export_{file_id}.csv": content.encode()
        for file_id, content in contents.items()
    }


def test_malformed_records_retain_parseable_fields(spark, tmp_path):
    expected = [
        VALID_RECORD,
        VALID_RECORD,
        VALID_RECORD | {"tweetcreatedts": None},
        {"index": 4},
        {"index": 5},
    ]
    expected.append({"index": 6, "tweetcreatedts": at()})
    source = write_landing_files(
        spark, tmp_path, {1: MALFORMED_CSV, 2: "", 3: make_export_csv([])}
    )
    assert count_rows(read_exports(spark, source)) == count_rows(
        make_raw_tweets(spark, expected)
    )


def test_audit_counts_and_quarantines_invalid_records(spark, tmp_path):
    contents = {
        1: MALFORMED_CSV,
        2: make_export_csv([VALID_RECORD, {"index": 1}, {"index": 1}]),
    }
    source = write_landing_files(spark, tmp_path / "in", contents)
    quarantine = str(tmp_path / "out")
    assert sorted(listed(audit_exports(spark, source, quarantine).drop("path"))) == [
        (1, 6, 4, 3, 5, 3),
        (2, 3, 0, 2, 2, 1),
    ]
    reason_counts = count_rows(spark.read.parquet(quarantine), "file_id", "reason")
    assert reason_counts == {
        (1, "malformed"): 2,
        (1, "malformed, undated"): 2,
        (1, "undated"): 1,
        (2, "undated"): 2,
    }
