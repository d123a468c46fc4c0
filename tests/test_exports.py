"""Reading CSV exports. All files here are made up for the test, and many are damaged on purpose."""

import csv
import io
import random
from functools import partial
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from postlens.sources import csv_records, drop_folder
from postlens.sources.archive import unpack_files
from postlens.sources.csv_records import READ_BYTES, OversizedRecord, split_records
from postlens.sources.drop_folder import DropFolder
from postlens.sources.exports import ExportFormat
from postlens.sources.tables import literal_table
from tests.support import sorted_rows, rows, write_files

ARCHIVE_SCHEMA = "file_path string, content string"
FILES = {
    "a/site_posts_042.csv": '\ufeff\r\ndate,title,post_text\r\n\r\nd,"x,\r\n\r\n""y""",\\\r\nNA, null ,""',
    "b [1]/site_posts_a+б %20.csv": "post_text,brand,likes,title,date\ntext,wrong,5,t,d\nshort,\n \n1,2,3,4,5,6\n",
    "site_posts_bare.csv": "date,title,post_text",
    "site_posts_blank.csv": "\ufeff\n\r\n",
    "site_posts_body.csv": "Date,title,body\n1,2,3\n",
    "site_posts_zero.csv": "",
    "SITE_POSTS_X.CSV": "date,title,post_text\n1,2,3\n",
}
EXPECTED_REPORT = [
    ("a/site_posts_042.csv", "ok", "", 2, 0),
    ("b [1]/site_posts_a+б %20.csv", "ok", "", 1, 3),
    ("site_posts_bare.csv", "ok", "", 0, 0),
    ("site_posts_blank.csv", "empty", "", None, None),
    ("site_posts_body.csv", "missing_columns", "date,post_text", None, None),
    ("site_posts_zero.csv", "empty", "", None, None),
    ("SITE_POSTS_X.CSV", "ignored", "", None, None),
]
FIELD_STRATEGY = st.text(alphabet='аb ,"\n\r\\😀', max_size=6)


def as_csv(records, **dialect) -> str:
    buffer = io.StringIO(newline="")
    csv.writer(buffer, **dialect).writerows([("date", "title", "post_text"), *records])
    return buffer.getvalue()


def with_record_numbers(records) -> list[tuple]:
    return [
        (record_no, *(field or None for field in record))
        for record_no, record in enumerate(records, 1)
    ]


@pytest.fixture
def drop(spark, tmp_path) -> DropFolder:
    return DropFolder(spark, write_files(tmp_path / "drop folder", FILES))


@pytest.fixture(params=[0, 3 * READ_BYTES // 1000], ids=["small", "large"])
def padding(request) -> list[str]:
    """Return either no records or enough valid 1 KB records to make a file exceed the read buffer."""
    return [f"d,padding,{'x' * 1000}\n"] * request.param


def test_fields_are_mapped_by_header_and_preserved_verbatim(drop):
    posts = rows(
        drop.read().posts(),
        "brand",
        "record_no",
        "date",
        "title",
        "post_text",
        "source",
        "extra_columns",
    )

    assert posts == [
        ("042", 1, "d", 'x,\r\n\r\n"y"', "\\", None, {}),
        ("042", 2, "NA", " null ", None, None, {}),
        ("a+б %20", 1, "d", "t", "text", None, {"brand": "wrong", "likes": "5"}),
    ]


def test_reports_status_for_every_file(drop):
    assert rows(drop.read_all().file_report().drop("brand")) == sorted_rows(
        EXPECTED_REPORT
    )


def test_quarantine_lists_rejected_files_and_records_with_reasons(
    spark, drop, tmp_path
):
    drop.read_all().quarantine(str(tmp_path / "quarantine"))

    rejects = spark.read.parquet(str(tmp_path / "quarantine"))
    assert rows(
        rejects.filter("reason = 'wrong_cell_count'"), "record_no", "detail", "record"
    ) == [
        (2, "2 cells, expected 5", "short,"),
        (3, "1 cells, expected 5", " "),
        (4, "6 cells, expected 5", "1,2,3,4,5,6"),
    ]
    rejected_files = [
        (path, status, missing)
        for path, status, missing, _, _ in EXPECTED_REPORT
        if status != "ok"
    ]
    assert rows(
        rejects.filter("record_no = 0"), "file_path", "reason", "detail"
    ) == sorted_rows(rejected_files)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    records=st.lists(
        st.tuples(FIELD_STRATEGY, FIELD_STRATEGY, FIELD_STRATEGY),
        min_size=20,
        max_size=40,
    )
)
def test_csv_writer_output_round_trips(spark, tmp_path_factory, records):
    dialects = [
        {},
        {"quoting": csv.QUOTE_ALL},
        {"quoting": csv.QUOTE_ALL, "lineterminator": "\n"},
    ]
    files = [
        (f"site_posts_{n}.csv", as_csv(records, **dialect))
        for n, dialect in enumerate(dialects)
    ]

    posts = (
        DropFolder(spark, write_files(tmp_path_factory.mktemp("drop"), dict(files)))
        .read()
        .posts()
    )

    assert rows(posts, "record_no", "date", "title", "post_text") == sorted_rows(
        with_record_numbers(records) * len(files)
    )


@pytest.mark.parametrize("read_bytes", [1, 7, 1000])
def test_records_can_span_multiple_reads(read_bytes):
    rng = random.Random(1)
    records = [
        ["".join(rng.choices('аb ,"\n', k=rng.choice([0, 5, 40]))) for _ in range(3)]
        for _ in range(200)
    ]
    records[100][1] = "строка\n" * 500

    _, *actual = split_records(io.BytesIO(as_csv(records).encode()), read_bytes)

    assert list(csv.reader(map(bytes.decode, actual))) == records


@settings(deadline=None, max_examples=500)
@given(
    st.text(alphabet='a,"\r\n', max_size=40).map(str.encode),
    st.integers(1, 9),
    st.sampled_from([8, 100]),
)
def test_splitting_is_independent_of_read_size_even_for_malformed_files(
    content, read_bytes, max_bytes
):
    unchunked, chunked = (
        list(split_records(io.BytesIO(content), size, max_bytes))
        for size in (100, read_bytes)
    )

    assert chunked == unchunked


@settings(deadline=None, max_examples=2000)
@given(
    st.text(alphabet='a,"\r\n', max_size=40).map(str.encode),
    st.integers(1, 12),
    st.integers(2, 5),
)
def test_size_limit_preserves_record_boundaries(content, max_bytes, scan_bytes):
    with patch.object(csv_records, "_SCAN_BYTES", scan_bytes):
        actual = list(split_records(io.BytesIO(content), max_bytes=max_bytes))

    expected = list(split_records(io.BytesIO(content)))
    assert [isinstance(record, OversizedRecord) for record in actual] == [
        len(record) > max_bytes for record in expected
    ]
    assert [
        content[rec.start :][: rec.size] if isinstance(rec, OversizedRecord) else rec
        for rec in actual
    ] == expected


def test_oversized_record_is_quarantined_without_emitting_partial_posts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        drop_folder, "split_records", partial(split_records, max_bytes=64)
    )
    records = [
        ("1", "a", "b"),
        ("2", "a", "x" * 200),
        ("3", "a", "b"),
        ("4", "a", "p,q,r\n" * 30),
        ("5", "a", "b"),
    ]
    files = {
        "site_posts_a.csv": as_csv(records),
        "site_posts_b.csv": f"date,title,post_text,{'x' * 64}\n6,a,b,c",
    }

    exports = DropFolder(spark, write_files(tmp_path, files)).read()

    assert rows(exports.posts(), "date", "record_no") == [("1", 1), ("3", 3), ("5", 5)]
    unquoted_offset, quoted_offset = (
        files["site_posts_a.csv"].index(prefix) for prefix in ("2,a", "4,a")
    )
    assert rows(exports.rejects(), "brand", "record_no", "reason", "detail") == [
        ("a", 2, "too_long", f"204 bytes from byte {unquoted_offset}"),
        ("a", 4, "too_long", f"186 bytes from byte {quoted_offset}"),
        ("b", 0, "too_long", "85 bytes from byte 0"),
        ("b", 1, "missing_columns", "date,title,post_text"),
    ]


def test_unclosed_quote_does_not_consume_remaining_records():
    content = b'a,"open\n' + b"a,b\n" * 100 + b'a,"closed\n"'

    assert list(split_records(io.BytesIO(content), 16, 64)) == [
        b'a,"open',
        *[b"a,b"] * 100,
        b'a,"closed\n"',
    ]


def test_reads_large_field_of_quotes_and_newlines(spark, tmp_path):
    record = ("d", '"\n' * 500_000, "b")
    drop = DropFolder(
        spark, write_files(tmp_path, {"site_posts_a.csv": as_csv([record])})
    )

    assert rows(drop.read().posts(), "date", "title", "post_text") == [record]


def test_quoting_and_encoding_errors_are_isolated_per_file(spark, tmp_path, padding):
    header = "date,title,post_text\n"
    write_files(
        tmp_path,
        {"site_posts_a.csv": f'{header}d,5" disk,b\nd,"open\n' + "".join(padding)},
    )
    write_files(tmp_path, {"site_posts_b.csv": f"x,x,{header}1,2,d,t,b"})
    (tmp_path / "site_posts_c.csv").write_bytes(header.encode() + b"d,\xff,b\n")

    assert rows(DropFolder(spark, str(tmp_path)).read().posts(), "brand", "title") == [
        ("a", '5" disk'),
        *[("a", "padding")] * len(padding),
        ("b", "t"),
        ("c", "\ufffd"),
    ]


def test_reads_file_with_colon_in_name(spark, tmp_path, padding):
    content = "".join(["date,title,post_text\n", *padding, "d,t,b"])
    drop = DropFolder(
        spark, write_files(tmp_path, {"site_posts_re:store.csv": content})
    )

    assert rows(drop.read().posts(), "brand") == [("re:store",)] * (len(padding) + 1)


def test_reads_all_subfolders_and_valid_record_counts_match_posts(spark, tmp_path):
    subfolders = [
        "run1",
        "_retry",
        ".run2/_again",
        *(f"wide/{day}/{run}" for day in range(200) for run in "ab"),
    ]
    files = {
        f"{subfolder}/site_posts_a.csv": "date,title,post_text\nd,t,b\nbad"
        for subfolder in subfolders
    }
    drop = DropFolder(spark, write_files(tmp_path, files))

    assert rows(drop.read().posts(), "file_path") == sorted_rows(zip(files))
    assert rows(
        drop.read_all().file_report(), "file_path", "good_records"
    ) == sorted_rows((path, 1) for path in files)


def test_typed_columns_are_cast_and_invalid_values_become_null(spark, tmp_path):
    values = [" +7 ", "-2147483648", "2147483648", "1.5", "\t3", "NA", "", "٣"]
    content = "likes,date,title,post_text,rating\n" + "".join(
        f"0.5,d,t,b,{value}\n" for value in values
    )
    export_format = ExportFormat(
        typed_columns={"rating": "int", "likes": "double", "views": "long"}
    )

    posts = (
        DropFolder(
            spark, write_files(tmp_path, {"site_posts_a.csv": content}), export_format
        )
        .read()
        .posts()
    )

    assert [rating for _, rating in rows(posts, "record_no", "rating")] == [
        7,
        -(2**31),
        *[None] * 6,
    ]
    assert rows(posts, "likes", "views", "extra_columns") == [(0.5, None, {})] * 8
    with pytest.raises(ValueError, match="brand"):
        ExportFormat(typed_columns={"brand": "int"})


def test_raises_when_folder_is_missing_or_has_no_exports(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="does not exist"):
        DropFolder(spark, str(tmp_path / "absent")).read()
    with pytest.raises(FileNotFoundError, match=r"site_posts_\*\.csv"):
        DropFolder(spark, write_files(tmp_path, {"notes.csv": "a\n"})).read()


def test_archive_is_unpacked_byte_for_byte(spark, tmp_path):
    assert unpack_files(
        literal_table(spark, ARCHIVE_SCHEMA, FILES.items()), str(tmp_path)
    ) == len(FILES)

    assert {name: (tmp_path / name).read_bytes().decode() for name in FILES} == FILES


def test_unpack_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PythonException, match="leads out of the folder"):
        unpack_files(
            literal_table(spark, ARCHIVE_SCHEMA, [("../outside.csv", "")]),
            str(tmp_path / "drop"),
        )
