"""Tests use synthetic GPX documents, some of which are intentionally malformed."""

import io
from xml.etree import ElementTree

import pytest

from paceline.plans import tracks
from paceline.sources.gpx import (
    audit_uploads,
    parse_indexed_points,
    parse_gpx,
    read_gpx_folder,
)
from paceline.sources.tables import read_table
from paceline.sources.text_files import read_text_files, write_text_files
from paceline.tracks.points import index_points
from tests.samples import gpx
from tests.support import assert_same_rows, timestamp_at, make_df, collect_sorted_tuples

FILES_SCHEMA = "file_name string, file_text string"

EDGE_CASE_FILE_NAMES = [
    "a b.gpx",
    "c+d,e.gpx",
    "90% f%20g.gpx",
    "бег [1]{2}?#.gpx",
    "_a.gpx",
    ".b.gpx",
    "7:30.gpx",
]

MIXED_DIALECT_GPX = """<g:gpx xmlns:g="urn:example:gpx" xmlns:x="urn:example:sensors">
<g:metadata><g:time>2001-01-01T00:00:00Z</g:time></g:metadata>
<g:wpt lat="9" lon="9"/><g:rte><g:rtept lat="9" lon="9"/></g:rte>
<!-- <trkpt lat="9" lon="9"/> --><g:desc><![CDATA[<trkpt lat="9" lon="9"/>]]></g:desc>
<g:trk><g:trkseg><g:trkpt lon='7.5'\r\n lat = '1'>
  <g:ele> 200.5 </g:ele><!-- </g:trkpt> --><g:time>2021-06-01T12:00:01+02:00</g:time>
  <g:extensions><x:TrackPointExtension><x:hr>140</x:hr><x:cad>85</x:cad></x:TrackPointExtension>
  </g:extensions>
</g:trkpt ></g:trkseg><g:trkseg>
<trkpt lat="2" lon="east" note="a>b"><ele>n/a</ele><time>2021-06-01T10:00:02</time>
  <extensions><hr>1</hr><time>2001-01-01T00:00:00Z</time></extensions></trkpt>
<trkpt lat="3"/><trkpt></trkpt>
</g:trkseg></g:trk></g:gpx>"""


def test_parse_gpx_extracts_only_trackpoints_across_dialects(spark):
    points_df = parse_gpx(make_df(spark, FILES_SCHEMA, [("a.gpx", MIXED_DIALECT_GPX)]))
    assert collect_sorted_tuples(points_df.drop("activity")) == [
        (timestamp_at(1), 1.0, 7.5, 200.5, 140, 85),
        (timestamp_at(2), 2.0, None, None, None, None),
        (None, 3.0, None, None, None, None),
        (None, None, None, None, None, None),
    ]


@pytest.mark.parametrize("large_bytes", [600, 10**6])
def test_parse_indexed_points_matches_index_points_for_small_and_large_files(
    spark, large_bytes
):
    texts = {
        "a.gpx": MIXED_DIALECT_GPX * 2,
        "b.gpx": gpx([3, 1]) + gpx([2]),
        "c.gpx": "",
    }
    files_df = make_df(
        spark,
        f"{FILES_SCHEMA}, file_bytes long",
        [(n, t, len(t)) for n, t in texts.items()],
    )
    assert_same_rows(
        parse_indexed_points(files_df, large_bytes), index_points(parse_gpx(files_df))
    )


def test_parse_gpx_recovers_complete_points_from_truncated_files(spark):
    document = gpx([1, 2, 3])
    files = [(f"{length:04d}", document[:length]) for length in range(len(document))]
    counts = dict(
        collect_sorted_tuples(
            parse_gpx(make_df(spark, FILES_SCHEMA, files)).groupBy("activity").count()
        )
    )
    assert [counts.get(name, 0) for name, _ in files] == [
        t.count("</trkpt>") for _, t in files
    ]


def test_read_gpx_folder_preserves_names_and_reads_only_top_level_gpx_files(
    spark, tmp_path
):
    for subfolder in ("older", "_inbox.gpx"):
        (tmp_path / subfolder).mkdir()
    for name in [*EDGE_CASE_FILE_NAMES, "x.GPX", "x.gpx.bak", "_x.txt", "older/x.gpx"]:
        (tmp_path / name).write_text(gpx([1]))
    (tmp_path / "binary.gpx").write_bytes(bytes(range(256)))
    assert collect_sorted_tuples(read_gpx_folder(spark, str(tmp_path)), "activity") == [
        (name,) for name in sorted(EDGE_CASE_FILE_NAMES)
    ]


def test_text_files_round_trip(spark, tmp_path):
    files = [(name, f"{name}\r\nü\n") for name in EDGE_CASE_FILE_NAMES] + [
        ("é 1.gpx", ""),
        ("_2.gpx", ""),
    ]
    output_dir = str(tmp_path / "drop 100%")
    write_text_files(make_df(spark, FILES_SCHEMA, files), output_dir)
    expected = [(name, text, len(text.encode())) for name, text in sorted(files)]
    assert (
        collect_sorted_tuples(
            read_text_files(spark, output_dir, ".gpx", keep_empty=True)
        )
        == expected
    )


def test_write_text_files_limits_arrow_batch_size(spark, tmp_path, monkeypatch):
    files_df = spark.range(200, numPartitions=1).selectExpr(
        "concat(id, '.gpx') AS file_name",
        "repeat(string(nullif(id, 0) % 10), 100000) AS file_text",
    )
    map_in_arrow = type(files_df).mapInArrow
    max_batch_bytes = 3_000_000

    def check_batch_size(batch):
        if batch.nbytes > max_batch_bytes:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")
        return batch

    def map_with_size_check(df, func, schema):
        return map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(type(files_df), "mapInArrow", map_with_size_check)
    write_text_files(files_df, str(tmp_path))
    assert sorted(file.stat().st_size for file in tmp_path.iterdir()) == [
        0,
        *[100_000] * 199,
    ]


def test_audit_reports_status_of_latest_upload(spark):
    uploads = [
        ("blank.gpx", timestamp_at(0), gpx([1])),
        ("blank.gpx", timestamp_at(1), " \n"),
        ("blank.gpx", timestamp_at(1), " \n"),
        ("cut.gpx", timestamp_at(0), gpx([1, 2])[:-30]),
        ("notes.txt", timestamp_at(0), gpx([1])),
        ("null.gpx", timestamp_at(0), None),
        ("ok.gpx", timestamp_at(0), MIXED_DIALECT_GPX),
        ("trackless.gpx", timestamp_at(0), gpx([])),
    ]
    assert collect_sorted_tuples(
        audit_uploads(make_df(spark, "gpx_files", uploads))
    ) == [
        ("blank.gpx", 2, "empty", 0, 0),
        ("cut.gpx", 1, "malformed", 1, 0),
        ("notes.txt", 1, "skipped", 0, 0),
        ("null.gpx", 1, "empty", 0, 0),
        ("ok.gpx", 1, "ok", 4, 3),
        ("trackless.gpx", 1, "no_points", 0, 0),
    ]


def test_audit_of_sample_uploads_matches_xml_parser(spark, tables):
    def audit_with_xml_parser(name, text):
        if not name.endswith(".gpx") or not (text or "").strip():
            return "empty" if name.endswith(".gpx") else "skipped", 0
        point_count = 0
        try:
            for _, element in ElementTree.iterparse(io.StringIO(text)):
                point_count += element.tag.endswith("trkpt")
        except ElementTree.ParseError:
            return "malformed", point_count
        return "ok" if point_count else "no_points", point_count

    latest_texts = {
        name: text
        for name, _, text in collect_sorted_tuples(
            read_table(spark, tables, "gpx_files")
        )
    }
    actual = collect_sorted_tuples(
        tracks.gpx_file_audit(spark, tables), "file_name", "status", "points"
    )
    assert actual == [
        (name, *audit_with_xml_parser(name, text))
        for name, text in latest_texts.items()
    ]
