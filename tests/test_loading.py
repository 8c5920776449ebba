"""Tests for loading text files and archives, using synthetic and deliberately corrupted data."""

import zipfile
from datetime import UTC, datetime

import pyarrow as pa
import pytest

from stargauge.plans import loading
from stargauge.plans.loading import CATALOGUE_MEMBER, RATINGS_MEMBER
from stargauge.sources import archives, delimited, files, stores, unzip
from tests.comparison import assert_same_rows
from tests.made_up import BAD_RATING_LINES, zipped


def at(seconds: int) -> datetime:
    return datetime.fromtimestamp(seconds, UTC)


def write_files(path, contents: dict[str, str | bytes]) -> str:
    path.mkdir()
    for name, content in contents.items():
        (path / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(path)


def test_rating_lines_are_parsed_or_quarantined(spark, tmp_path):
    contents = {
        "a.dat": " 01::2::3.50::60 \r\n1::2::3.5::60\n\n",
        "b.dat": '1::2::3\n "1::2::3::4',
    }
    source = write_files(tmp_path / "in", contents)
    tables = loading.load_ratings(spark, source, str(tmp_path / "out"))

    assert_same_rows(tables["ratings"], [(1, 2, 3.5, at(60))] * 2)
    rejected = [("field_count", "1::2::3"), ("bad_value", ' "1::2::3::4')]
    assert_same_rows(tables["quarantine"], rejected)


def test_all_malformed_lines_are_quarantined(spark, tmp_path):
    source = write_files(tmp_path / "in", {"bad.dat": "\n".join(BAD_RATING_LINES)})
    tables = loading.load_ratings(spark, source, str(tmp_path / "out"))

    assert tables["ratings"].isEmpty()
    non_blank_lines = [(line,) for line in BAD_RATING_LINES if line.strip(" ")]
    assert_same_rows(tables["quarantine"].select("bad_line"), non_blank_lines)


def test_catalogue_lines_are_split_on_first_two_delimiters(spark, tmp_path):
    source = write_files(
        tmp_path / "in", {"m.dat": '1::a: b::c::d\nx::a\n\n 02 :: "É", y ::A|B\n'}
    )
    items = loading.load_items(spark, source, str(tmp_path / "out"))["items"]

    expected = [
        (1, "a: b", "c::d"),
        (None, "a", ""),
        (None, "", ""),
        (2, ' "É", y ', "A|B"),
    ]
    assert_same_rows(items, expected)


def test_deduplication_keeps_latest_item_across_files_and_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    corrections = "".join(
        f"{item}::take {rev}::G\n" for rev in range(400) for item in (1, 2)
    )
    source = write_files(
        tmp_path / "in", {"1.dat": corrections, "2.dat": "2::final::H\n"}
    )

    lines = delimited.read_lines(session, source)
    assert lines.rdd.getNumPartitions() > 2
    latest = delimited.get_latest_items(delimited.parse_item_lines(lines))
    assert_same_rows(latest, [(1, "take 399", "G"), (2, "final", "H")])


def test_facts_keep_unmatched_ratings_and_count_rejected_lines(spark, tmp_path):
    ratings = write_files(tmp_path / "r", {"r.dat": "1::5::4::0\n1::6::2::0\njunk\n\n"})
    catalogue = write_files(
        tmp_path / "m", {"m.dat": "5::Old::A\n5::New::B\nid::title::genres\n"}
    )
    tables = loading.load_facts(spark, ratings, catalogue, str(tmp_path / "out"))

    assert_same_rows(
        tables["facts"], [(1, 5, 4, at(0), "New", "B"), (1, 6, 2, at(0), None, None)]
    )
    assert_same_rows(
        tables["line_counts"], [("ratings", 1, 2, 1), ("catalogue", 0, 2, 1)]
    )


def test_each_archive_is_joined_to_its_own_catalogue_or_skipped_entirely(
    spark, tmp_path
):
    valid = {
        RATINGS_MEMBER: "1::5::4::0\r\nbad\r\n1::6::2::0",
        CATALOGUE_MEMBER: "5::A::x\r\n5::É\r\n",
    }
    incomplete = {CATALOGUE_MEMBER: "5::B::y", f"backup/{RATINGS_MEMBER}": "9::9::1::0"}
    contents = {
        "first one.zip": zipped(valid),
        "second.zip": zipped(
            {**incomplete, RATINGS_MEMBER: "2::5::3::0\n"}, zipfile.ZIP_STORED
        ),
        "incomplete.zip": zipped(incomplete),
        "cut.zip": zipped(valid)[:-30],
        "altered.zip": zipped(valid, zipfile.ZIP_STORED).replace(b"5::A", b"6::A"),
        "notes.txt": "not an archive",
    }
    source = write_files(tmp_path / "in", contents)
    tables = loading.load_exports(spark, source, str(tmp_path / "out"))

    assert_same_rows(
        tables["facts"],
        [
            ("first one.zip", 1, 5, 4, at(0), "É", ""),
            ("first one.zip", 1, 6, 2, at(0), None, None),
            ("second.zip", 2, 5, 3, at(0), "B", "y"),
        ],
    )
    corrupt = [("cut.zip", "unreadable"), ("altered.zip", "unreadable")]
    assert_same_rows(
        tables["skipped"], [("incomplete.zip", "missing_member"), *corrupt]
    )


def test_chunked_extraction_preserves_all_lines_in_order(spark, tmp_path):
    lines = [f"{i}::霧{'é' * (i % 9)}" if i % 7 else "" for i in range(3000)]
    source = write_files(
        tmp_path / "in", {"big.zip": zipped({"m": "\r\n".join(lines)})}
    )
    archives_df = archives.read_archives(spark, source)
    members = archives.extract_members(archives_df, ["m"], chunk_bytes=100)

    assert members.chunks.count() > 100
    assert [
        row.line for row in members.lines("m").orderBy("position").collect()
    ] == lines


def test_archives_are_loaded_or_reported_regardless_of_name_or_size(spark, tmp_path):
    valid = zipped({RATINGS_MEMBER: "1::5::4::0", CATALOGUE_MEMBER: "5::A::x"})
    source = write_files(
        tmp_path / "in", {"UPPER.ZIP": valid, "é+ 5%.zip": valid, "empty.zip": b""}
    )
    # ZIP allows arbitrary leading bytes, so pad with a sparse region that uses no disk space.
    with open(tmp_path / "in" / "very large.zip", "wb") as sparse_file:
        sparse_file.seek(2**31 + 1)
        sparse_file.write(valid)
    tables = loading.load_exports(spark, source, str(tmp_path / "out"))

    loaded = ["UPPER.ZIP", "é+ 5%.zip", "very large.zip"]
    assert_same_rows(
        tables["facts"], [(name, 1, 5, 4, at(0), "A", "x") for name in loaded]
    )
    assert_same_rows(tables["skipped"], [("empty.zip", "unreadable")])


@pytest.mark.parametrize("way", ["whole", "streamed", "unknown store"])
def test_viewfs_archives_give_same_result_in_every_read_mode(
    spark, tmp_path, monkeypatch, way
):
    valid = zipped({"m": "first\nsecond"}, zipfile.ZIP_STORED)
    corrupt = {"cut.zip": valid[:-30], "altered.zip": valid.replace(b"first", b"worst")}
    corrupt |= {"stub.zip": b"PK", "empty.zip": b"", "headless.zip": valid[9:]}
    write_files(
        tmp_path / "in", {"a b.zip": valid, "other.zip": zipped({"n": ""}), **corrupt}
    )
    session = spark.newSession()
    mount_table = way.replace(" ", "-")
    session.conf.set(
        f"fs.viewfs.mounttable.{mount_table}.link./exports", (tmp_path / "in").as_uri()
    )
    if way == "unknown store":
        monkeypatch.setattr(stores, "CONFIGURABLE_SCHEMES", ())

    size_limit = len(valid) if way == "whole" else 0
    archives_df = archives.read_archives(
        session, f"viewfs://{mount_table}/exports", size_limit
    )
    assert archives_df.where("content IS NULL").count() == (
        6 if way == "streamed" else 0
    )
    members = archives.extract_members(archives_df, ["m"])
    lines = members.lines("m").drop("position")
    assert_same_rows(lines, [("a b.zip", "first"), ("a b.zip", "second")])
    skipped = dict.fromkeys(corrupt, "unreadable") | {"other.zip": "missing_member"}
    assert_same_rows(members.skipped(), skipped.items())


def test_unreachable_streamed_archive_fails_the_job(spark, tmp_path):
    source = write_files(tmp_path / "in", {"a.zip": zipped({"m": "line"})})
    archives_df = archives.read_archives(spark, source, max_whole=0)
    unreachable_df = archives_df.selectExpr(
        "archive_name", "content", "uri || '.gone' AS uri"
    )

    with pytest.raises(Exception, match="StorageError: cannot open"):
        archives.extract_members(unreachable_df, ["m"])


@pytest.mark.parametrize("fault", ["timeout", "short read"])
def test_read_failures_are_not_treated_as_corruption(fault):
    class FlakyReader(pa.BufferReader):
        reads_left = 1000

        def read_at(self, size, offset):
            self.reads_left -= 1
            if self.reads_left == -1 and fault == "timeout":
                raise TimeoutError
            return super().read_at(size - (self.reads_left == -1), offset)

    def read_rows(reader: FlakyReader) -> list[dict]:
        return list(
            unzip.iter_archive_rows(stores.SeekableStream(reader, "a.zip"), ["m"], 100)
        )

    content = zipped({"m": "line"})
    assert read_rows(healthy := FlakyReader(content)) == [
        {"member": "m", "chunk_no": 0, "text": "line"}
    ]
    for successful_reads in range(FlakyReader.reads_left - healthy.reads_left):
        (failing := FlakyReader(content)).reads_left = successful_reads
        with pytest.raises(stores.StorageError):
            read_rows(failing)


def test_s3_options_use_session_settings_with_per_bucket_overrides(spark):
    session = spark.newSession()
    # The access keys and region are dummy values.
    s3a_conf = {
        "access.key": "general",
        "bucket.b.access.key": "own",
        "endpoint.region": "north",
    }
    for name, value in s3a_conf.items():
        session.conf.set(f"fs.s3a.{name}", value)

    settings = files.get_hadoop_settings(session, stores.SETTING_PREFIXES)
    assert stores.get_s3_options("b", settings) == {
        "access_key": "own",
        "region": "north",
    }
    assert stores.get_s3_options("c", settings)["access_key"] == "general"
