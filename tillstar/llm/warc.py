"""Write WARC web archives (ISO 28500) and index the records of existing ones with their digests.

Spark's text reader splits files at each line that starts with a record marker. As a result, large
uncompressed files are read in parallel, no task holds more than one record at a time, and a corrupt
header does not hide later records. Only a small metadata row per record is shuffled.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.columns import column
from tillstar.sources.files import SharedPath, relative_file_name
from tillstar.sources.scratch import materialize

_MARKER, _BLANK_LINE = "WARC/1.", "\r\n\r\n"
_RECORD_DELIMITER = f"\n{_MARKER}"
_JOIN_BYTES = 1 << 20


def build_resource_records(
    pages: DataFrame,
    captured_at: datetime,
    id_column: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Return each page's ID and serialized ``record``; :func:`write_archives` adds the terminator.

    ``captured_at`` must be in UTC. Null content becomes empty, a null URL becomes ``about:blank``,
    and whitespace in URLs is percent-encoded. Record IDs are derived from the page ID, URL and
    content, so duplicate rows produce identical records. Other columns are ignored.
    """
    target_uri = F.coalesce(column(url), F.lit("about:blank"))
    for character in " \t\r\n":
        target_uri = F.replace(
            target_uri, F.lit(character), F.lit(f"%{ord(character):02X}")
        )
    content = F.coalesce(column(html).cast("binary"), F.lit(b""))
    rows = pages.select(column(id_column), target_uri, content, F.sha2(content, 256))
    rows = rows.toDF("id", "address", "content", "digest")
    record_hash = F.md5(
        F.concat_ws(" ", F.col("id").cast("string"), "address", "digest")
    )
    uuid = F.regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-8$3-8$4-$5"
    )
    fields = {
        "WARC-Type": F.lit("resource"),
        "WARC-Record-ID": F.concat(F.lit("<urn:uuid:"), uuid, F.lit(">")),
        "WARC-Date": F.lit(f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": F.col("address"),
        "WARC-Block-Digest": F.concat(F.lit("sha256:"), "digest"),
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.octet_length("content").cast("string"),
    }
    header_parts = [
        part for key, value in fields.items() for part in (F.lit(f"\r\n{key}: "), value)
    ]
    header = F.concat(F.lit(f"{_MARKER}1"), *header_parts, F.lit(_BLANK_LINE))
    record = F.concat(header.cast("binary"), "content")
    return rows.select(F.col("id").alias(id_column), record.alias("record"))


def write_archives(records: DataFrame, location: str, compress: bool = False) -> None:
    """Write each partition's records, in order, as ``part-<number>.warc`` or ``.warc.gz``.

    The output folder must not already exist. An empty DataFrame produces one empty file.
    """
    writer = records.select(F.col("record").cast("string")).write.option(
        "maxRecordsPerFile", 0
    )
    writer.text(
        location, compression="gzip" if compress else "none", lineSep=_BLANK_LINE
    )
    folder = SharedPath(records.sparkSession, location)
    for name in folder.names():
        if name.startswith("part-"):
            archive = f"part-{name.split('-')[1]}.warc" + ".gz" * compress
            if not (folder / name).move_to(folder / archive):
                raise OSError(f"Cannot rename {folder / name} to {archive}")


def index_records(
    spark: SparkSession, location: str, salvage: bool = False
) -> DataFrame:
    """Return one row per record in the ``.warc`` and ``.warc.gz`` files under ``location``.

    Columns are ``archive`` (relative path), ``offset`` and ``length`` (uncompressed bytes),
    ``digest`` (SHA-256), ``record_id`` and ``target_uri``. Bytes outside any record get a row with
    a null ID or are included in an adjacent record; only a leading byte order mark is skipped.
    A record's content may embed other records. An unreadable gzip file raises an error naming the
    file. With ``salvage``, it is instead truncated within the last record before the corruption,
    which an audit then detects.
    """
    fragments = materialize(
        _with_offsets(materialize(_read_fragments(spark, location, salvage)))
    )
    binned = fragments.withColumn("stretch", F.floor(F.col("offset") / _JOIN_BYTES))
    in_range = binned.join(
        _find_records_with_embedded_markers(fragments), ["archive", "stretch"]
    ).filter((F.col("offset") >= F.col("start")) & (F.col("offset") < F.col("end")))
    fragments_to_merge = materialize(
        in_range.groupBy(*fragments.columns).agg(F.min("start").alias("start"))
    )
    sorted_digests = F.sort_array(
        F.collect_list(F.struct("offset", F.hex("digest").alias("digest")))
    )
    merged_records = fragments_to_merge.groupBy("archive", "start").agg(
        F.sum("length").alias("length"),
        F.unhex(F.sha2(F.array_join(sorted_digests["digest"], ""), 256)).alias(
            "digest"
        ),
        *[F.min_by(name, "offset").alias(name) for name in ("record_id", "target_uri")],
    )
    unsplit_records = fragments.drop("declared").join(
        fragments_to_merge, ["archive", "offset"], "left_anti"
    )
    return unsplit_records.unionByName(
        merged_records.withColumnRenamed("start", "offset")
    )


def _read_fragments(spark: SparkSession, location: str, salvage: bool) -> DataFrame:
    """Read delimited fragments with their ``length`` (delimiter included) and ``declared`` size."""
    raw_fragments = spark.read.option("ignoreCorruptFiles", salvage).text(
        location,
        lineSep=_RECORD_DELIMITER,
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    data = F.col("value").cast("binary")
    prefix = F.when(F.col("value").startswith(_MARKER), b"").otherwise(_MARKER.encode())
    suffix = F.when(F.col("value").endswith("\n"), b"").otherwise(b"\n")
    header = F.concat(prefix.cast("string"), F.substring_index("value", _BLANK_LINE, 1))

    def extract_field(name: str, pattern: str = r"[^\r\n]*") -> Column:
        value = F.regexp_extract(F.col("header"), rf"(?i)\r\n{name}: *({pattern})", 1)
        return F.nullif(value, F.lit(""))

    rows = raw_fragments.select(
        relative_file_name(spark, location).alias("archive"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        (F.length(data) + len(_RECORD_DELIMITER)).alias("length"),
        F.unhex(F.sha2(F.concat(prefix, data, suffix), 256)).alias("digest"),
        header.alias("header"),
    )
    framing_bytes = F.octet_length("header") + 2 * len(_BLANK_LINE)
    return rows.withColumns(
        {
            "declared": extract_field("Content-Length", "[0-9]{1,15}").cast("long")
            + framing_bytes,
            "record_id": extract_field("WARC-Record-ID"),
            "target_uri": extract_field("WARC-Target-URI"),
        }
    ).drop("header")


def _with_offsets(fragments: DataFrame) -> DataFrame:
    """Compute byte offsets from a running sum per file split plus the sizes of earlier splits."""
    length = F.col("length")
    split_keys = ["archive", "split"]
    split_sizes = fragments.groupBy(*split_keys).agg(F.sum(length).alias("size"))
    archive_window = Window.partitionBy("archive")
    split_sizes = split_sizes.withColumns(
        {
            "before": F.sum("size").over(archive_window.orderBy("split"))
            - F.col("size"),
            "total": F.sum("size").over(archive_window) - len(_RECORD_DELIMITER),
        }
    )
    running_length = F.sum(length).over(
        Window.partitionBy(*split_keys).orderBy("place")
    )
    with_totals = fragments.withColumn("within", running_length).join(
        split_sizes, split_keys
    )
    # A delimiter's marker belongs to the next fragment, and the last fragment has no delimiter.
    raw_end = F.col("before") + F.col("within") - len(_MARKER)
    offset = F.greatest(raw_end - length, F.lit(0))
    end = F.least(raw_end, "total")
    return with_totals.select(
        "archive",
        offset.alias("offset"),
        (end - offset).alias("length"),
        *["digest", "record_id", "target_uri", "declared"],
    )


def _find_records_with_embedded_markers(fragments: DataFrame) -> DataFrame:
    """Return the ``start`` and ``end`` of records whose content contains a record marker.

    Each record gets one row per range-join bin (``stretch``) it spans. A declared length is
    trusted only if it ends exactly on a fragment boundary.
    """
    start, end = F.col("start"), F.col("end")
    declared_ranges = fragments.filter("declared > length").selectExpr(
        "archive", "offset AS start", "offset + declared AS end"
    )
    fragment_ends = fragments.selectExpr("archive", "offset + length AS end")
    bins = F.sequence(F.floor(start / _JOIN_BYTES), F.floor(end / _JOIN_BYTES))
    valid_ranges = declared_ranges.join(fragment_ends, ["archive", "end"], "left_semi")
    return valid_ranges.withColumn("stretch", F.explode(bins))
