"""CSV readers for fixed-schema dimension files and variable-schema probe files.

Both are read as text lines so that every file remains splittable across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_position,
    bool_or,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    forall,
    get,
    isnull,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from offerlake.functions.csv_cells import (
    continues_open_record,
    closes_multiline_record,
    has_unclosed_quote,
    split_cells,
)
from offerlake.functions.text import blank_to_null
from offerlake.operators.costly import with_expensive_columns
from offerlake.operators.joins import HotKeys, join_skewed
from offerlake.operators.sequences import with_preceding_aggregates
from offerlake.workspace import materialize_as_table, self_cleaning


def read_csv_lines(
    spark: SparkSession, path: str, line_end: str | None = None
) -> DataFrame:
    """Read UTF-8 files as ``line_id``, ``file_name`` and ``line_text``, numbered in file order.

    To avoid shuffling lines, each split is numbered locally and offset by the preceding line count.
    """
    lines = materialize_as_table(
        spark.read.text(path, lineSep=line_end).select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("row"),
            col("value").alias("line_text"),
        )
    )
    # The offsets have one row per split, so the global window and broadcast stay small.
    split_keys = ["file_name", "split"]
    running_count = F.sum(count("*")).over(Window.orderBy(*split_keys))
    offsets = lines.groupBy(*split_keys).agg(
        (running_count - F.max("row")).alias("shift")
    )
    offsets = spark.createDataFrame(offsets.toArrow())
    line_id = (col("row") + col("shift")).alias("line_id")
    return lines.join(broadcast(offsets), split_keys).select(
        line_id, "file_name", "line_text"
    )


@self_cleaning
def read_csv_cells(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    *,
    record_lines: int = 10_000,
) -> DataFrame:
    """Read the given CSV columns as strings, with a ``row_seq`` column that preserves file order.

    Empty cells become null, and quoted cells may contain line breaks. All files must have the same
    header, or the read fails. A line whose quote is not properly closed within ``record_lines``
    lines is returned as ``unread_line`` with null cells; subsequent lines are parsed normally.
    """
    lines = read_csv_lines(spark, path, line_end="\n")
    text = regexp_replace("line_text", r"\r\z", "")
    first_line = F.min(when(text != "", struct("line_id", text.alias("text"))))
    files = lines.groupBy("file_name").agg(
        first_line["line_id"].alias("header_id"),
        split_cells(first_line["text"]).alias("header"),
        bool_or(has_unclosed_quote("line_text")).alias("has_open_quotes"),
    )
    files = files.dropna().collect()
    header = files[0].header if files else list(columns)
    if any(file.header != header for file in files) or not set(columns) <= set(header):
        raise ValueError(
            f"The files in {path} need one header, with {', '.join(columns)}."
        )
    if any(file.has_open_quotes for file in files):
        lines = _merge_multiline_records(lines, record_lines)

    data = lines.filter(
        (text != "") & ~col("line_id").isin([file.header_id for file in files])
    )
    is_parseable = ~has_unclosed_quote("line_text")
    cells = (
        blank_to_null(get("cells", header.index(name))).alias(name) for name in columns
    )
    return with_expensive_columns(
        data, cells=when(is_parseable, split_cells(text))
    ).select(
        col("line_id").alias("row_seq"),
        *cells,
        when(isnull("cells"), text).alias("unread_line"),
    )


def parse_csv_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse each line using its file's header; return the records and the rejected lines.

    A record has ``line_id``, ``file_name``, the sorted ``field_names`` and their ``field_values``.
    Missing cells become null, extra cells are dropped, and duplicate header names resolve to the
    last occurrence. A line with an unclosed quote is rejected; if that line is the header, the
    whole file is rejected.
    """
    lines = lines.filter(col("line_text") != "")
    joined = join_skewed(
        lines, _parse_headers(lines), ["file_name"], "inner", spread_by="line_id"
    )
    reason = when(has_unclosed_quote("line_text"), "unclosed_quote").when(
        col("header_broken"), "unreadable_header"
    )
    joined = joined.withColumn("reason", reason)
    rejected = joined.filter(col("reason").isNotNull()).select(*lines.columns, "reason")

    data = joined.filter(col("reason").isNull() & (col("line_id") > col("header_id")))
    values = transform("field_places", lambda index: get("cells", index))
    records = with_expensive_columns(data, cells=split_cells("line_text")).select(
        "line_id", "file_name", "field_names", values.alias("field_values")
    )
    return records, rejected


def _parse_headers(lines: DataFrame) -> DataFrame:
    first_lines = lines.groupBy("file_name").agg(
        F.min("line_id").alias("header_id"),
        min_by("line_text", "line_id").alias("header"),
    )
    cells = col("header_cells")
    names = sort_array(array_distinct(cells))

    def find_last_index(name: Column) -> Column:
        return (size(cells) - array_position(reverse(cells), name)).cast("int")

    return first_lines.withColumn("header_cells", split_cells("header")).select(
        "file_name",
        "header_id",
        has_unclosed_quote("header").alias("header_broken"),
        names.alias("field_names"),
        transform(names, find_last_index).alias("field_places"),
    )


def _merge_multiline_records(lines: DataFrame, record_lines: int) -> DataFrame:
    """Merge each multiline record into a single row that keeps its first ``line_id``."""
    spans = _find_quoted_spans(lines).filter(
        col("last_id") - col("first_id") < record_lines
    )
    line_ids = explode(sequence("first_id", "last_id"))
    span_lines = spans.select("first_id", line_ids.alias("line_id"))
    parts = sort_array(collect_list(struct("line_id", "line_text"))).alias("parts")
    inner_lines = F.slice("parts.line_text", 2, size("parts") - 2)
    records = materialize_as_table(
        lines.join(span_lines, "line_id")
        .groupBy("first_id")
        .agg(parts)
        .filter(forall(inner_lines, continues_open_record))
    )
    merged_ids = records.select(explode("parts.line_id").alias("line_id"))
    single_lines = lines.join(merged_ids, "line_id", "left_anti").select(
        "line_id", "line_text"
    )
    return single_lines.union(
        records.select("first_id", array_join("parts.line_text", "\n"))
    )


def _find_quoted_spans(lines: DataFrame) -> DataFrame:
    """Return the ``first_id`` and ``last_id`` of each multiline quoted span.

    Most lines that open or close a quote set the quote state regardless of its previous value. The
    rest can do either, so they toggle it. The state before a line is derived from the last line
    that set it and the number of toggles since, so no task has to scan a file from the start.
    """
    opens = has_unclosed_quote("line_text")
    closes = closes_multiline_record("line_text")
    continues = continues_open_record("line_text")
    flags = materialize_as_table(
        lines.filter(opens | closes)
        .withColumns({"opens": opens, "closes": closes, "continues": continues})
        .drop("line_text")
    )
    hot_keys = HotKeys.of(flags, ["file_name"])

    def add_state(df: DataFrame, **aggregates: dict[str, Column]) -> DataFrame:
        return with_preceding_aggregates(
            df, ["file_name"], ["line_id"], hot=hot_keys, **aggregates
        )

    opens = col("opens")
    closes = col("closes")
    flips = col("flips")
    flags = add_state(flags, totals={"flips": (opens & closes).cast("long")})
    flags = add_state(
        flags, latest={"settled": when(opens != closes, opens.cast("long") + flips)}
    )
    in_quotes = (zeroifnull("settled") + flips) % 2 == 1
    starts_span = opens & ~(in_quotes & (closes | col("continues")))
    flags = add_state(flags, latest={"first_id": when(starts_span, col("line_id"))})
    return flags.filter(in_quotes & closes).select(
        "first_id", col("line_id").alias("last_id")
    )
