"""Read CSV files as numbered records, in parallel even within a single file.

Spark's CSV reader is unsuitable for a landing zone. In multiline mode it reads each file in one task,
it parses both empty and missing fields as null, and it does not number records. This module reads
each input split as lines. Whether a split starts inside a quoted field is unknown during the scan, so
both cases are tracked, and a cumulative pass over one summary row per split resolves the actual
state. Only the lines of multiline records are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions.text import is_full_match
from landfall.operators.frames import estimate_size_bytes
from landfall.operators.joins import fits_broadcast
from landfall.sources.files import read_head
from landfall.sources.scratch import materialize
from landfall.sources.shipping import ship_library

HEADER_ROW = 1

_IN_QUOTES = '(?:[^"]++|"")*+'
# A quote starts a quoted field only as the field's first character; anywhere else it is a literal.
_FIELD = f'(?:"{_IN_QUOTES}"|(?!"))[^,]*+'
_CLOSED_RECORD = f"{_FIELD}(?:,{_FIELD})*+"
_LINE_ENDS = ("\n", "\r", "\r\n")
_SPLIT_KEY = ["file_name", "split_start"]
_HEAD_BYTES = 1 << 16
_QUOTE_STATE_SCHEMA = "line_no long, inside_if_closed boolean, inside_if_open boolean, records_if_closed long, records_if_open long"


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read files or directories as lines, each with its line terminator, file name and split offset."""
    text_df = spark.read.text(list(paths), lineSep="\n")
    split_bytes = spark._jconf.filesMaxPartitionBytes()
    if estimate_size_bytes(text_df) <= split_bytes or not (
        cr_files := _find_cr_delimited_files(spark, paths, split_bytes)
    ):
        return _lines(text_df, "\n")
    is_cr_delimited = F.col("_metadata.file_name").isin(cr_files)
    cr_text_df = spark.read.text(list(paths), lineSep="\r").filter(is_cr_delimited)
    return _lines(text_df.filter(~is_cr_delimited), "\n").union(
        _lines(cr_text_df, "\r")
    )


def _find_cr_delimited_files(
    spark: SparkSession, paths: Sequence[str], split_bytes: int
) -> list[str]:
    """Find multi-split files whose first lines mostly end in a bare CR. These must be split on CR instead of LF."""
    large_files_df = (
        spark.read.format("binaryFile")
        .load(list(paths))
        .filter(F.col("length") > split_bytes)
    )
    files = large_files_df.select("_metadata.file_name", "path").collect()
    heads = ((name, read_head(spark, path, _HEAD_BYTES)) for name, path in files)
    return [name for name, head in heads if head.count(b"\r") > 2 * head.count(b"\n")]


def _lines(text_df: DataFrame, separator: str) -> DataFrame:
    terminated = F.concat("value", F.lit(separator))
    has_other_ending = F.col("value").contains("\r" if separator == "\n" else "\n")
    lines = F.when(
        has_other_ending, F.split(terminated, r"(?<=\n|\r(?!\n))(?!\z)")
    ).otherwise(F.array(terminated))
    encoded_name = F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    return text_df.select(
        F.url_decode(encoded_name).alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.explode(lines).alias("line"),
    )


def to_records(lines_df: DataFrame) -> DataFrame:
    """Parse unshuffled ``read_lines`` output into ``file_name``, ``record_no`` and ``fields``.

    The header is record 1. Records end with LF, CR or CRLF, and empty lines outside quotes are skipped.
    A file that ends inside a quoted field fails the job, since its remaining record boundaries are ambiguous.
    """
    numbered_df = _assign_record_numbers(lines_df)
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("split_start", "line_no", "line"))
    )
    multiline_df = (
        numbered_df.filter(~F.col("whole"))
        .groupBy("file_name", "record_no")
        .agg(F.array_join(sorted_lines["line"], "").alias("line"))
    )
    records_df = (
        numbered_df.filter("whole")
        .select(*multiline_df.columns)
        .unionByName(multiline_df)
    )
    return records_df.withColumn("line", F.rtrim("line", F.lit("\r\n"))).select(
        "file_name", "record_no", _split_fields("line").alias("fields")
    )


def _assign_record_numbers(lines_df: DataFrame) -> DataFrame:
    """Assign each line its record number and flag whether it is a complete record."""
    ship_library(lines_df.sparkSession)
    line = F.col("line")
    has_quote = line.contains('"')
    flagged_df = lines_df.withColumns(
        {
            "has_text": ~line.isin(*_LINE_ENDS),
            "opens": has_quote & ~is_full_match(line, _CLOSED_RECORD),
            "stays_open": ~has_quote
            | ~is_full_match(F.concat(F.lit('"'), line), _CLOSED_RECORD),
        }
    )
    line_states_df = materialize(
        flagged_df.mapInArrow(
            _track_split_quote_states,
            f"{flagged_df.schema.toNullable().toDDL()}, {_QUOTE_STATE_SCHEMA}",
        )
    )
    splits_df = materialize(_resolve_split_boundaries(line_states_df))

    def resolve_column(name: str) -> Column:
        return F.when(F.col("split_inside"), F.col(f"{name}_if_open")).otherwise(
            F.col(f"{name}_if_closed")
        )

    record_no = F.col("records_before") + resolve_column("records")
    is_complete = ~resolve_column("inside") & ~F.col("opens")
    return (
        line_states_df.join(
            F.broadcast(splits_df) if fits_broadcast(splits_df) else splits_df,
            _SPLIT_KEY,
        )
        .filter(resolve_column("inside") | F.col("has_text"))
        .select(
            *_SPLIT_KEY,
            "line_no",
            record_no.alias("record_no"),
            "line",
            is_complete.alias("whole"),
        )
    )


def _compute_quote_states(
    initial_states: np.ndarray, opens: np.ndarray, stays_open: np.ndarray
) -> np.ndarray:
    """Compute the in-quotes state before each line and after the last, with one row per initial state.

    ``opens`` indicates whether a line ends inside quotes if it starts outside, ``stays_open`` if it starts inside.
    A line preserves, toggles or resets the state, so each state is the last reset value with later toggles applied.
    """
    toggle_parity = np.logical_xor.accumulate(opens & ~stays_open)
    last_reset_index = np.maximum.accumulate(
        np.where(opens == stays_open, np.arange(len(opens)), -1)
    )
    return np.hstack(
        [
            initial_states,
            np.where(
                last_reset_index < 0,
                initial_states,
                (opens ^ toggle_parity)[last_reset_index],
            )
            ^ toggle_parity,
        ]
    )


def _track_split_quote_states(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Append the ``_QUOTE_STATE_SCHEMA`` columns in scan order, avoiding the shuffle a window would require."""
    split_key = None
    for batch in batches:
        key_changes = (
            pc.not_equal(batch[name][1:], batch[name][:-1]) for name in _SPLIT_KEY
        )
        for start, end in pairwise(
            [0, *np.flatnonzero(pc.or_(*key_changes)) + 1, len(batch)]
        ):
            lines = batch[start:end]
            if split_key != (
                split_key := [lines[name][0].as_py() for name in _SPLIT_KEY]
            ):
                line_count = 0
                in_quotes = np.array([[False], [True]])
                record_counts = np.zeros((2, 1), np.int64)
            has_text, opens, stays_open = (
                np.asarray(lines[name]) for name in ("has_text", "opens", "stays_open")
            )
            in_quotes = _compute_quote_states(in_quotes[:, -1:], opens, stays_open)
            record_counts = record_counts[:, -1:] + np.cumsum(
                has_text & ~in_quotes[:, :-1], axis=1
            )
            state_columns = [
                np.arange(line_count, line_count := line_count + len(lines)),
                *in_quotes[:, :-1],
                *record_counts,
            ]
            yield pa.record_batch(
                [*lines.columns, *state_columns],
                [*lines.schema.names, *_QUOTE_STATE_SCHEMA.split()[::2]],
            )


def _ends_inside_quotes(starts_in_quotes: Column) -> Column:
    return F.when(starts_in_quotes, F.col("stays_open")).otherwise(F.col("opens"))


def _resolve_split_boundaries(line_states_df: DataFrame) -> DataFrame:
    """Determine whether each split starts inside quotes and how many records in its file start before it.

    Like a single line, a split preserves, toggles or resets the quote state.
    """
    splits_df = line_states_df.groupBy(*_SPLIT_KEY).agg(
        F.max_by(_ends_inside_quotes(F.col("inside_if_closed")), "line_no").alias(
            "opens"
        ),
        F.max_by(_ends_inside_quotes(F.col("inside_if_open")), "line_no").alias(
            "stays_open"
        ),
        *(F.max(name).alias(name) for name in ("records_if_closed", "records_if_open")),
    )
    file_window = Window.partitionBy("file_name").orderBy("split_start")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    opens, stays_open, toggle_count, in_quotes = map(
        F.col, ("opens", "stays_open", "flips", "inside")
    )
    last_reset = F.last(
        F.when(opens == stays_open, opens.cast("long") + toggle_count), ignorenulls=True
    ).over(preceding_window)
    split_states_df = splits_df.withColumn(
        "flips", F.count_if(opens & ~stays_open).over(preceding_window)
    )
    split_states_df = split_states_df.withColumn(
        "inside", (F.coalesce(last_reset, F.lit(0)) + toggle_count) % 2 == 1
    )
    record_count = F.when(in_quotes, F.col("records_if_open")).otherwise(
        F.col("records_if_closed")
    )
    is_unterminated = F.lead("split_start").over(
        file_window
    ).isNull() & _ends_inside_quotes(in_quotes)
    error = F.raise_error(
        F.concat(F.lit("A quoted field is never closed in "), "file_name")
    )
    return split_states_df.select(
        *_SPLIT_KEY,
        F.when(is_unterminated, error).otherwise(in_quotes).alias("split_inside"),
        (F.sum(record_count).over(file_window) - record_count).alias("records_before"),
    )


@cache
def _split_fields(name: str) -> Column:
    record = F.col(name)
    quoted_pattern = f'(?s)\\A"({_IN_QUOTES})"(.*)'

    def unquote(field: Column) -> Column:
        content = F.replace(
            F.regexp_extract(field, quoted_pattern, 1), F.lit('""'), F.lit('"')
        )
        return F.when(
            field.startswith('"'),
            F.concat(content, F.regexp_extract(field, quoted_pattern, 2)),
        ).otherwise(field)

    fields = F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"))
    return F.when(record.contains('"'), F.transform(fields, unquote)).otherwise(
        F.split(record, ",")
    )
