"""Round-trip tests for the WARC archive. All pages and records are synthetic."""

import gzip
from base64 import b32encode
from hashlib import sha1
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pricedesk.llm.queries import warc_round_trip
from pricedesk.llm.warc import Archive, field
from pricedesk.llm.warc_files import read_warc_files, write_warc_files
from tests.comparing import assert_rows, collect_sorted_rows
from tests.llm.corpora import prose, read_stored_rows, with_clashing_columns

FORGED_RECORD = (
    "é\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nRefers-To-Page-ID: 5\r\n\r\n"
)
PAGES = [
    (1, "http://a/", "same"),
    *[(3, "http://b/", "same")] * 2,
    (None, None, "same"),
    (4, "http://c/\r\nPage-ID: 9", FORGED_RECORD),
    (5, "http://d/", None),
    (6, "", ""),
    (7, "http://e/", prose(1, 300_000)),
]


def pages(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(list(rows), "page_id long, url string, html string")
    )


def expected_record(page_id, html, refers_to=None):
    payload = (html or "").encode()
    record_type = "response" if refers_to is None else "revisit"
    return (
        page_id,
        len(payload),
        b32encode(sha1(payload).digest()).decode(),
        record_type,
        refers_to,
    )


def test_edge_case_pages_round_trip(spark, tmp_path, out_dir):
    pages(spark, PAGES).write.parquet(str(tmp_path / "pages.parquet"))
    expected = [
        expected_record(1, "same", 3),
        expected_record(3, "same"),
        expected_record(3, "same", 3),
        expected_record(None, "same", 3),
    ]
    expected += [
        expected_record(4, FORGED_RECORD),
        expected_record(5, "", 6),
        expected_record(6, ""),
        expected_record(7, PAGES[-1][2]),
    ]
    assert_rows(warc_round_trip(spark, str(tmp_path), out_dir), expected)
    assert Archive.read(spark, out_dir).payloads.count() == 4


def test_records_are_well_formed_and_small_payloads_get_no_revisit_records(spark):
    headers_by_id = {}
    for record, payload in (
        Archive.of_pages(pages(spark, PAGES), min_bytes=1).records().collect()
    ):
        header, _, body = bytes(record).partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (
            version == "WARC/1.1"
            and body[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        )
        assert body[:-4].partition(b"\r\n\r\n")[2] == (
            payload if fields["WARC-Type"] == "response" else b""
        )
        headers_by_id[fields["WARC-Record-ID"]] = fields
    targets = [
        headers_by_id[fields["WARC-Refers-To"]]
        for fields in headers_by_id.values()
        if fields["WARC-Type"] == "revisit"
    ]
    assert len(headers_by_id) == len(PAGES)
    assert [(fields["Page-ID"], fields["WARC-Type"]) for fields in targets] == [
        ("3", "response")
    ] * 3


def test_records_round_trip_through_warc_files(spark, out_dir):
    records_df = Archive.of_pages(pages(spark, PAGES)).records()
    assert (
        write_warc_files(records_df, out_dir, file_bytes=1000)
        == len(list(Path(out_dir).glob("*.warc.gz")))
        > 1
    )
    assert_rows(
        Archive.of_records(read_warc_files(spark, out_dir)).records(),
        collect_sorted_rows(records_df),
    )


def test_external_records_round_trip_byte_for_byte(spark, tmp_path, tmp_path_factory):
    records = [
        b"WARC/1.0\r\nwarc-type:  resource\r\nX-Odd: \xff\r\ncontent-length: 6\r\n\r\n\0\r\n\r\n\xfe\r\n\r\n",
        b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Refers-To: <urn:elsewhere>\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(records[0]))
    archive_dir = str(tmp_path_factory.mktemp("archive"))
    Archive.of_records(read_warc_files(spark, str(tmp_path))).write(archive_dir)
    result_df = (
        Archive.read(spark, archive_dir)
        .records()
        .select("*", field(F.col("record"), "WARC-Type"))
    )
    assert_rows(
        result_df,
        [
            *[(records[0], b"\0\r\n\r\n\xfe", "resource")] * 2,
            (records[1], None, "revisit"),
        ],
    )


def test_rejects_truncated_file(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(
        b"WARC/1.1\r\nContent-Length: 60\r\n\r\nshort\r\n\r\n"
    )
    with pytest.raises(Exception, match="does not end where its length says"):
        read_warc_files(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    "damage", [lambda df: df.withColumn("payload", F.lit(b"x")), lambda df: df.limit(0)]
)
def test_detects_corrupt_or_missing_payload(spark, damage):
    archive = Archive.of_pages(pages(spark, PAGES[:1]))
    with pytest.raises(Exception, match="missing or damaged payload"):
        archive._replace(payloads=damage(archive.payloads)).records().select(
            "record"
        ).collect()


def test_deduplicates_payload_shared_by_thousands_of_pages(spark, tmp_path, out_dir):
    rows = [
        (page_id, "http://a/", str(page_id) if page_id % 2 else "same")
        for page_id in range(6001)
    ]
    pages(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))
    expected = [
        expected_record(
            page_id, html, 6000 if html == "same" and page_id < 6000 else None
        )
        for page_id, _, html in rows
    ]
    assert_rows(warc_round_trip(spark, str(tmp_path), out_dir), expected)
    assert Archive.read(spark, out_dir).payloads.count() == 3001


def test_empty_input(spark, out_dir):
    Archive.of_pages(pages(spark, [])).write(out_dir)
    assert Archive.read(spark, out_dir).records().collect() == []


def test_query_on_sample_data(spark, sample_dir):
    rows = sorted(read_stored_rows(sample_dir, "pages", "page_id", "html"))
    max_id_by_html = {html or "": page_id for page_id, html in rows}
    expected = [
        expected_record(
            page_id,
            html,
            (
                None
                if max_id_by_html[html or ""] == page_id
                else max_id_by_html[html or ""]
            ),
        )
        for page_id, html in rows
    ]
    assert_rows(warc_round_trip(spark, sample_dir), expected)
