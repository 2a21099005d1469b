"""Tests for WARC fixity checks. All pages and archive corruption in this file are synthetic."""

import gzip
import hashlib
import re
from datetime import datetime
from itertools import accumulate

import pytest

from tests.llm.samples import generate_text, table, with_clashing_columns
from tests.support import assert_same_rows, rows
from tillstar.errors import InputError
from tillstar.llm.fixity import MerkleTrees, audit_replica, build_trees, find_mismatches
from tillstar.llm.warc import index_records, build_resource_records, write_archives

PAGES_SCHEMA = "page_id long, url string, html string"
RANGE_SIZES = (1 << 10, 1 << 13)


def record(number: int, content: bytes | None = None) -> bytes:
    content = (
        generate_text(number, 30).encode() + b"\xff\x00" if content is None else content
    )
    header = f"WARC/1.0\r\nWARC-Record-ID: <{number}>\r\nContent-Length: {len(content)}\r\n\r\n"
    return header.encode() + content + b"\r\n\r\n"


def parse_warc_records(data: bytes) -> list[tuple[int, dict, bytes]]:
    """Parse records sequentially by Content-Length into ``(offset, headers, content)`` tuples."""
    records, offset = [], 0
    while offset < len(data):
        start = data.index(b"\r\n\r\n", offset) + 4
        headers = dict(
            re.findall(r"\r\n([\w-]+): ([^\r]*)", data[offset:start].decode())
        )
        end = start + int(headers["Content-Length"])
        assert data.startswith(b"WARC/1.1\r\n", offset) and data.startswith(
            b"\r\n\r\n", end
        )
        records.append((offset, headers, data[start:end]))
        offset = end + 4
    return records


def build_archive_trees(
    spark, archive_dir, files: dict[str, list[bytes]]
) -> MerkleTrees:
    archive_dir.mkdir()
    for name, records in files.items():
        (archive_dir / name).parent.mkdir(exist_ok=True)
        (archive_dir / name).write_bytes(b"".join(records))
    return build_trees(
        index_records(spark, str(archive_dir), salvage=True), RANGE_SIZES
    )


@pytest.mark.parametrize("compress", [False, True])
def test_written_archives_contain_all_pages_and_are_indexed_correctly(
    spark, tmp_path, compress
):
    embedded_warc = (b"see " + record(1, b"x") + record(2, b"y")).decode() + " WARC/1."
    pages = [
        (1, "http://a.test/x y\r\n", "é"),
        (None, None, None),
        (2, "u", embedded_warc),
        (3, "u", ""),
    ]
    pages += [
        (3, "u", ""),
        (4, "http://a.test/WARC/1.1", generate_text(0, 300_000)),
        (5, "u", "end"),
    ]
    pages_df = with_clashing_columns(table(spark, pages, PAGES_SCHEMA)).coalesce(1)
    write_archives(
        build_resource_records(pages_df, datetime(2025, 3, 1)),
        str(tmp_path / "a"),
        compress,
    )

    (part_file,) = (tmp_path / "a").glob("part-*")
    data = (
        gzip.decompress(part_file.read_bytes()) if compress else part_file.read_bytes()
    )
    offsets, headers, contents = zip(*parse_warc_records(data))
    assert list(contents) == [(html or "").encode() for *_, html in pages]
    target_uris = [header["WARC-Target-URI"] for header in headers]
    assert target_uris[:2] == ["http://a.test/x%20y%0D%0A", "about:blank"]
    assert (
        headers[0]["WARC-Block-Digest"]
        == f"sha256:{hashlib.sha256(contents[0]).hexdigest()}"
    )
    index = rows(index_records(spark, str(tmp_path / "a")).drop("digest", "target_uri"))
    spans = zip(offsets, [*offsets[1:], len(data)], headers)
    assert index == [
        (part_file.name, start, end - start, header["WARC-Record-ID"])
        for start, end, header in spans
    ]


def test_index_is_independent_of_input_splits(spark, tmp_path, settings):
    records = [record(n) for n in range(60)]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    settings({"spark.sql.files.maxPartitionBytes": "701"})
    offsets = accumulate(map(len, records), initial=0)
    expected = [
        (offset, len(data), hashlib.sha256(data).digest())
        for offset, data in zip(offsets, records)
    ]
    assert (
        rows(index_records(spark, str(tmp_path)), "offset", "length", "digest")
        == expected
    )


def test_merkle_comparison_traverses_only_the_corrupted_branch(
    spark, tmp_path, store, as_on_a_cluster
):
    records = [record(n) for n in range(200)]
    corrupted = [*records[:150], records[150].replace(b"\xff", b"\xfe"), *records[151:]]
    original = build_archive_trees(
        spark, tmp_path / "one", {"a.warc": records, "old days/a.warc": records}
    )
    original.publish(store)
    trusted = MerkleTrees.published(store)
    replica = build_archive_trees(
        spark, tmp_path / "two", {"a.warc": corrupted, "old days/a.warc": records}
    )
    assert [level.count() for level in find_mismatches(trusted, replica)] == [
        1,
        1,
        1,
        1,
    ]
    assert rows(
        audit_replica(trusted, replica), "archive", "finding", "offset", "record_id"
    ) == [
        ("a.warc", "altered", sum(map(len, records[:150])), "<150>"),
        ("old days/a.warc", "intact", 0, None),
    ]
    with pytest.raises(InputError):
        find_mismatches(trusted, MerkleTrees(replica.levels, (1, 2)))


def test_audit_classifies_each_corruption_type(spark, tmp_path):
    a, b, c = map(record, range(3))
    cases = {
        "cut": ([a, b[:-9]], [("altered", "<1>"), ("missing", "<2>")]),
        "lost": ([a, c], [("missing", "<1>"), ("moved", "<2>")]),
        "grown": ([a, b, c, record(3)], [("unexpected", "<3>")]),
        "swapped": ([b, a, c], [("moved", "<0>"), ("moved", "<1>")]),
        "length": ([a, re.sub(rb"h: \d", b"h: 9", b), c], [("altered", "<1>")]),
        "marker": ([a, b"X" + b[1:], c], [("altered", "<0>"), ("missing", "<1>")]),
        "emptied": ([], [("missing", f"<{n}>") for n in range(3)]),
        "repeated": ([a, b, c, c], [("unexpected", "<2>")]),
        "junk": (
            [b"?\n", a, b, c],
            [("unexpected", None), *(("moved", f"<{n}>") for n in "012")],
        ),
        "opened": ([a, b, c, b"WARC/1."], [("altered", "<2>")]),
        "whole": ([a, b, c], [("intact", None)]),
    }
    trusted = build_archive_trees(
        spark, tmp_path / "one", {f"{name}.warc": [a, b, c] for name in cases}
    )
    replica = build_archive_trees(
        spark,
        tmp_path / "two",
        {f"{name}.warc": records for name, (records, _) in cases.items()},
    )
    expected = [
        (f"{name}.warc", *finding)
        for name, (_, findings) in cases.items()
        for finding in findings
    ]
    assert_same_rows(
        rows(audit_replica(trusted, replica), "archive", "finding", "record_id"),
        expected,
    )


def test_truncated_gzip_file_is_audited_up_to_the_truncation(spark, tmp_path):
    members = [gzip.compress(record(n)) for n in range(6)]
    trusted = build_archive_trees(spark, tmp_path / "one", {"a.warc.gz": members})
    replica = build_archive_trees(
        spark, tmp_path / "two", {"a.warc.gz": [*members[:4], members[4][:-40]]}
    )
    actual = rows(audit_replica(trusted, replica), "finding", "record_id")
    assert actual == [("altered", "<3>"), ("missing", "<4>"), ("missing", "<5>")]


def test_audit_returns_no_rows_for_empty_input(spark, tmp_path):
    archive_dir = str(tmp_path / "a")
    write_archives(
        build_resource_records(table(spark, [], PAGES_SCHEMA), datetime(2025, 3, 1)),
        archive_dir,
    )
    trees = build_trees(index_records(spark, archive_dir))
    assert rows(audit_replica(trees, trees)) == []
