"""Record boundary detection and field parsing for CSV files read in parallel.

Quoted values may contain line breaks, so a task that starts mid-file cannot tell where a record
begins. However, each line independently defines a state transition: whether it ends inside or
outside quotes, for either starting state. Composing these transitions over the lines of a split,
and then over the splits of a file, resolves the quote state of every line. Only this transition
metadata and the lines of multiline records are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tillstar.errors import InputError
from tillstar.functions.columns import fully_matches
from tillstar.sources.files import relative_file_name
from tillstar.sources.scratch import materialize

# If unset, charToEscapeQuoteEscaping defaults to NUL, which is then dropped from quoted values.
DOUBLED_QUOTES = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

# A quote that is still unclosed after this many lines is treated as malformed input.
MAX_RECORD_LINES = 100_000

# A field that starts with a quote must close it. In unquoted fields, quotes are literal characters.
_ANY_FIELD = '(?:"((?:[^"]++|"")*+)"|(?!"))([^,]*+)'
# Fields that ``from_csv`` parses correctly: no text after a closing quote, and no U+FFFF.
_REGULAR_FIELD = r'(?:"(?:[^"\uffff]++|"")*+"|(?!")[^,\uffff]*+)'
_SPLIT = ["path", "split"]


def scan_lines(
    reader: DataFrameReader | DataStreamReader, location: str, files: Sequence[str] = ()
) -> DataFrame:
    """Read lines with their ``path`` and ``split`` from ``files``, or all files at ``location``.

    Returned paths are relative to ``location``.
    """
    lines = reader.text(list(files) or location, lineSep="\n", recursiveFileLookup=True)
    return lines.select(
        relative_file_name(lines.sparkSession, location).alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        "value",
    )


def strip_carriage_return(text: Column) -> Column:
    """Drop the carriage return that is left of a Windows line end."""
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def assemble_records(scanned_df: DataFrame) -> DataFrame:
    """Assemble scanned lines into records with ``path``, ``text`` and the sort key ``place``."""
    lines = materialize(scanned_df.withColumn("slot", F.monotonically_increasing_id()))
    records_df = lines.select(
        "path", F.struct("split", "slot").alias("place"), "slot", "value"
    )
    if not lines.filter(_has_quote() & _has_unclosed_quote(F.col("value"))).isEmpty():
        multiline_df = _find_multiline_records(lines)
        parts = F.sort_array(F.collect_list(F.struct("place", "value")))["value"]
        merged = records_df.join(multiline_df, "slot").groupBy("path", "record")
        merged = merged.agg(
            F.min("place").alias("place"), F.array_join(parts, "\n").alias("value")
        )
        records_df = records_df.join(multiline_df, "slot", "left_anti").unionByName(
            merged, True
        )
    return records_df.select(
        "path", "place", strip_carriage_return(F.col("value")).alias("text")
    )


def parse_fields(text: Column, field_names: Sequence[str]) -> Column:
    """Parse a record into a struct of strings; null for too many fields or an unclosed quote."""

    def build_record_pattern(field_pattern: str) -> str:
        return f"{field_pattern}(?:,{field_pattern}){{0,{len(field_names) - 1}}}+"

    schema = ", ".join(f"{name} string" for name in field_names)
    return F.when(
        fully_matches(text, build_record_pattern(_REGULAR_FIELD)),
        F.from_csv(text, schema, DOUBLED_QUOTES),
    ).when(
        fully_matches(text, build_record_pattern(_ANY_FIELD)),
        _parse_irregular_fields(text, field_names),
    )


def _parse_irregular_fields(text: Column, field_names: Sequence[str]) -> Column:
    """Parse the rare records that ``from_csv`` mishandles, e.g. reading ``"ab"c`` as ``abc``."""
    terminated_text = F.concat(text, F.lit(","))
    pattern = F.lit(f"{_ANY_FIELD},")
    values = F.zip_with(
        F.regexp_extract_all(terminated_text, pattern, 1),
        F.regexp_extract_all(terminated_text, pattern, 2),
        lambda quoted, unquoted: F.concat(
            F.replace(quoted, F.lit('""'), F.lit('"')), unquoted
        ),
    )

    def to_struct(fields: Column) -> Column:
        return F.struct(
            *[F.get(fields, i).alias(name) for i, name in enumerate(field_names)]
        )

    return F.transform(F.array(values), to_struct)[0]


def _has_quote() -> Column:
    return F.col("value").contains('"')


def _has_unclosed_quote(text: Column) -> Column:
    return ~fully_matches(text, f"{_ANY_FIELD}(?:,{_ANY_FIELD})*+")


def _find_multiline_records(lines: DataFrame) -> DataFrame:
    """Map each line (``slot``) of a multiline record to that record's first slot (``record``)."""
    split_window = Window.partitionBy(*_SPLIT).orderBy("slot", "stage")
    file_window = Window.partitionBy("path").orderBy("split")
    transitions_df = materialize(_accumulate_transitions(_steps(lines), split_window))
    split_states_df = _accumulate_transitions(
        transitions_df.filter("stage = 2"), file_window
    )
    begins_inside = (
        F.lag("if_outside", 1, False).over(file_window).alias("begins_inside")
    )
    resolved_df = transitions_df.join(
        split_states_df.select(*_SPLIT, begins_inside), _SPLIT
    ).withColumn("inside", F.expr("if(begins_inside, if_inside, if_outside)"))

    in_quotes, slot = F.col("inside"), F.col("slot")
    record_start = F.when(in_quotes & ~F.lag(in_quotes).over(split_window), slot)
    bounds_df = resolved_df.withColumns(
        {"opens": record_start, "until": F.lead(slot).over(split_window)}
    )
    bounds_df = bounds_df.withColumn("record", F.last("opens", True).over(split_window))
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    carried_record = F.last("record", True).over(preceding_window).alias("carried")
    spans_df = bounds_df.filter(in_quotes).join(
        bounds_df.filter("stage = 2").select(*_SPLIT, carried_record), _SPLIT
    )
    span_slots = F.explode(F.sequence(slot, "until")).alias("slot")
    multiline_df = spans_df.select(
        span_slots, F.coalesce("record", "carried").alias("record")
    )
    multiline_df = materialize(multiline_df.distinct())
    if (
        not multiline_df.groupBy("record")
        .count()
        .filter(F.col("count") > MAX_RECORD_LINES)
        .isEmpty()
    ):
        raise InputError(f"A quote is not closed within {MAX_RECORD_LINES} lines")
    return multiline_df


def _steps(lines: DataFrame) -> DataFrame:
    """Compute each line's quote state transition.

    ``if_outside`` and ``if_inside`` indicate whether the line ends inside quotes for each starting
    state. Lines without a quote preserve the state and are omitted. Stages 0 and 2 are sentinel
    rows marking the start and end of a split.
    """
    value = F.col("value")
    end_states = _has_unclosed_quote(value), _has_unclosed_quote(
        F.concat(F.lit('"'), value)
    )
    transitions_df = lines.filter(_has_quote()).select(
        *_SPLIT, "slot", F.lit(1), *end_states
    )
    bounds_df = lines.groupBy(*_SPLIT).agg(
        F.array(F.min("slot"), F.max("slot")).alias("ends")
    )
    sentinels_df = bounds_df.select(*_SPLIT, F.posexplode("ends"))
    sentinels_df = sentinels_df.select(
        *_SPLIT, "col", 2 * F.col("pos"), F.lit(False), F.lit(True)
    )
    return transitions_df.union(sentinels_df).toDF(
        *_SPLIT, "slot", "stage", "if_outside", "if_inside"
    )


def _accumulate_transitions(transitions_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each transition with the composition of all transitions up to and including it.

    A transition preserves the state, toggles it, or resets it to a constant. The result depends on
    the last reset and the parity of the toggles after it.
    """
    if_outside = F.col("if_outside")
    if_inside = F.col("if_inside")
    parity = F.col("odd")
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    parity_df = transitions_df.withColumn(
        "odd", F.count_if(if_outside & ~if_inside).over(running_window) % 2 == 1
    )
    last_reset = F.last(
        F.when(if_outside == if_inside, if_outside != parity), True
    ).over(running_window)
    start_states = {"if_outside": False, "if_inside": True}
    end_states = {
        name: F.coalesce(last_reset, F.lit(state)) != parity
        for name, state in start_states.items()
    }
    return parity_df.withColumns(end_states).drop("odd")
