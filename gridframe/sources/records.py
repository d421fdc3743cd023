"""Read CSV files of any size in parallel input splits while preserving line numbers.

Spark's text source divides a file into splits, called *blocks* here. Only a line's position within its block is known,
so the lines of each block are counted, and a prefix sum over a file's blocks converts positions to line numbers.

A quoted field may contain line breaks, so a block may start inside one. Lines with quotes are therefore evaluated for
both initial states, and a second pass over the results, one row per block, determines which state applies. Only flags
and line numbers are sorted for this. The step is skipped if no line ends inside quotes.

Files are UTF-8 with an optional byte-order mark and LF or CRLF line endings. The first record is the header, and the
delimiter is ``;`` if the header's first line contains one.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from gridframe.functions.csv_text import (
    DELIMITERS,
    ends_in_quotes,
    is_well_quoted,
    split_fields,
)
from gridframe.functions.documents import with_pushdown_barrier
from gridframe.session import release_staged, stage, stage_and_count
from gridframe.sources.fields import Field, cast_fields

# Quotes spanning more lines than this are treated as unbalanced, and the lines are parsed as separate records.
MAX_RECORD_LINES = 10_000
BLOCK_KEY = ["file_path", "block"]

_LINE_KEY = ["file_path", "line_no"]


class RecordScan(NamedTuple):
    """The result of scanning a set of CSV files.

    ``records`` has ``file_path``, ``block``, each record's starting ``line_no``, the requested fields,
    ``unreadable`` (see :func:`fields.cast_fields`) and ``is_empty``, which is true if every field in the line is empty.
    ``malformed`` has the rejected records, with their ``reason``. ``absent_columns`` has each ``heading`` missing from
    a file and whether it is ``required``, in which case the file was skipped.
    """

    records: DataFrame
    malformed: DataFrame
    absent_columns: DataFrame

    def with_all(self, *required_columns: str) -> RecordScan:
        """Return a copy of the scan with the records that are null in any required column moved to ``malformed``."""
        reason = F.coalesce(
            *(
                F.when(F.isnull(column), f"unreadable {column}")
                for column in required_columns
            )
        )
        record_json = F.to_json(
            F.struct(*self.records.drop(*BLOCK_KEY, "line_no", "is_empty").columns)
        )
        rejected = self.records.filter(reason.isNotNull()).select(
            *_LINE_KEY, record_json, reason
        )
        return self._replace(
            records=self.records.filter(reason.isNull()),
            malformed=self.malformed.union(rejected),
        )


def scan_records(
    spark: SparkSession,
    paths: Sequence[str],
    fields: Sequence[Field],
    names: str = r"\.csv\z",
    max_record_lines: int = MAX_RECORD_LINES,
) -> RecordScan:
    """Read the files at or under ``paths`` whose file name matches the regular expression ``names``.

    Columns are matched to ``fields`` using each file's own header. Extra columns and blank lines are ignored.
    An unclosed quote invalidates only the line it appears on.
    """
    has_open_quote_sql = " OR ".join(
        ends_in_quotes("line", delimiter) for delimiter in DELIMITERS
    )
    lines, open_quote_count = stage_and_count(
        _lines(spark, paths, names), "lines", has_open_quote_sql
    )
    if open_quote_count:
        records, layouts = _merge_multiline_records(lines, fields, max_record_lines)
    else:
        layouts = stage(_with_layout(_compute_block_offsets(lines), fields), "layouts")
        records = _with_line_numbers(lines, layouts)
    parsed = stage(_parse_records(records.filter("is_usable"), fields), "records")
    release_staged(lines)
    return RecordScan(
        parsed.filter("reason IS NULL").drop("reason", "line"),
        parsed.filter("reason IS NOT NULL").select(
            "file_path", "line_no", "line", "reason"
        ),
        layouts.filter("block = 0").selectExpr("file_path", "inline(absent)"),
    )


def read_numbered_lines(
    spark: SparkSession, paths: Sequence[str], names: str
) -> DataFrame:
    """Read each physical ``line``, regardless of quoting, with ``file_path``, ``line_no`` and the ``header`` fields."""
    lines = stage(_lines(spark, paths, names), "lines")
    blocks = _compute_block_offsets(lines).withColumn(
        "header", _strip_carriage_return("header")
    )
    blocks = stage(
        blocks.withColumn("headings", F.expr(split_fields("header"))), "blocks"
    )
    numbered_lines = _with_line_numbers(lines, blocks).withColumn(
        "line", _strip_carriage_return("line")
    )
    return numbered_lines.selectExpr(
        *_LINE_KEY, "line", "headings AS header", "has_semicolons"
    )


def _decode_uri(uri_column: str) -> Column:
    return F.url_decode(F.replace(uri_column, F.lit("+"), F.lit("%2B")))


def _strip_carriage_return(column: str) -> Column:
    return F.expr(
        rf"IF(endswith({column}, '\r'), left({column}, length({column}) - 1), {column})"
    )


def _lines(spark: SparkSession, paths: Sequence[str], names: str) -> DataFrame:
    """Read each ``line`` with its ``block`` and ``place``, an ID that is consecutive within the block."""
    raw_lines = spark.read.text(list(paths), lineSep="\n", recursiveFileLookup=True)
    return raw_lines.filter(_decode_uri("_metadata.file_name").rlike(names)).select(
        _decode_uri("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.make_valid_utf8("value").alias("line"),
    )


def _file_window() -> WindowSpec:
    return Window.partitionBy("file_path").orderBy("block")


def _compute_block_offsets(lines: DataFrame) -> DataFrame:
    """Compute each block's offset (``shift``) from ``place`` to line number, with its file's first line as ``header``."""
    block_stats = lines.groupBy(*BLOCK_KEY).agg(
        F.expr("count(*) AS size"),
        F.expr("min(place) AS first"),
        F.expr("min_by(IF(block = 0, line, NULL), place) AS header"),
    )
    offset = F.sum("size").over(_file_window()) - F.col("size") - F.col("first") + 1
    blocks = block_stats.select(
        *BLOCK_KEY,
        offset.alias("shift"),
        F.first("header").over(_file_window()).alias("header"),
    )
    return blocks.selectExpr("*", "contains(header, ';') AS has_semicolons")


def _with_line_numbers(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    lines_with_offsets = lines.select(*BLOCK_KEY, "place", "line").join(
        blocks.drop("header"), BLOCK_KEY
    )
    return lines_with_offsets.withColumn("line_no", F.col("place") + F.col("shift"))


def _propagate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose the quote-state transitions of consecutive lines or blocks over ``window``.

    On input, ``ends_0`` says whether a row ends inside quotes if it starts outside, and ``ends_1`` if it starts inside.
    On output, both are cumulative up to and including that row. Each transition resets, flips or preserves the state,
    so the result is the state at the last reset, flipped once for every flip since.
    """
    flip_count = F.sum(F.expr("int(ends_0 AND NOT ends_1)")).over(window)
    last_reset = F.last(
        F.expr("IF(ends_0 = ends_1, int(ends_0) + flips, NULL)"), ignorenulls=True
    ).over(window)
    end_states = {
        f"ends_{state}": F.expr(f"(coalesce(fixed, {state}) + flips) % 2 = 1")
        for state in (0, 1)
    }
    return (
        transitions.withColumn("flips", flip_count)
        .withColumn("fixed", last_reset)
        .withColumns(end_states)
        .drop("flips", "fixed")
    )


def _find_multiline_spans(lines: DataFrame) -> DataFrame:
    """Return the ``first_line`` and ``last_line`` of each record with a quoted field that spans multiple lines.

    A line that is not a valid continuation of a quoted field always starts a new record.
    """
    block_window = Window.partitionBy(*BLOCK_KEY).orderBy("line_no")
    continuation_sql = """concat('"', line)"""
    transitions = (
        lines.filter(F.col("line").contains('"'))
        .selectExpr(
            "*",
            f"{ends_in_quotes('line')} AS ends_0",
            f"{ends_in_quotes(continuation_sql)} AS stays",
        )
        .selectExpr("*", f"stays OR {is_well_quoted(continuation_sql)} AS can_resume")
        .selectExpr(
            *BLOCK_KEY,
            "line_no",
            "can_resume",
            "ends_0",
            "IF(can_resume, stays, ends_0) AS ends_1",
        )
    )
    continuation_flags = {
        f"resumes_{state}": F.lag(f"ends_{state}", default=bool(state)).over(
            block_window
        )
        & F.col("can_resume")
        for state in (0, 1)
    }
    record_starts = {
        f"starts_{state}": F.max(F.expr(f"IF(resumes_{state}, NULL, line_no)")).over(
            block_window
        )
        for state in (0, 1)
    }
    line_states = stage(
        _propagate_quote_state(transitions, block_window)
        .withColumns(continuation_flags)
        .withColumns(record_starts),
        "quotes",
    )

    block_end_aggs = (
        F.max_by(name, "line_no").alias(name)
        for name in ("ends_0", "ends_1", *record_starts)
    )
    local_start_sql = "IF(began_inside, starts_1, starts_0)"
    preceding_window = _file_window().rowsBetween(Window.unboundedPreceding, -1)
    block_start_states = (
        _propagate_quote_state(
            line_states.groupBy(*BLOCK_KEY).agg(*block_end_aggs), _file_window()
        )
        .withColumn("began_inside", F.lag("ends_0", default=False).over(_file_window()))
        .select(
            *BLOCK_KEY,
            "began_inside",
            F.max(F.expr(local_start_sql))
            .over(preceding_window)
            .alias("earlier_start"),
        )
    )
    return (
        line_states.join(block_start_states, BLOCK_KEY)
        .filter("IF(began_inside, resumes_1 AND NOT ends_1, resumes_0 AND NOT ends_0)")
        .selectExpr(
            "file_path",
            f"coalesce({local_start_sql}, earlier_start) AS first_line",
            "line_no AS last_line",
        )
    )


def _merge_multiline_records(
    lines: DataFrame, fields: Sequence[Field], max_record_lines: int
) -> tuple[DataFrame, DataFrame]:
    """Merge multiline records and return all records, numbered by their first line, along with the block layouts."""
    blocks = stage(_compute_block_offsets(lines), "blocks")
    spans = _find_multiline_spans(_with_line_numbers(lines, blocks)).filter(
        f"last_line - first_line < {max_record_lines}"
    )
    span_lines = spans.selectExpr(
        "file_path", "first_line", "explode(sequence(first_line, last_line)) AS line_no"
    )
    span_lines = stage(span_lines, "members")
    multiline_records = stage(
        _with_line_numbers(lines, blocks)
        .join(span_lines, _LINE_KEY)
        .groupBy("file_path", "first_line")
        .agg(F.expr("sort_array(collect_list(struct(block, place, line))) AS parts"))
        .withColumn("line", F.array_join("parts.line", "\n"))
        .selectExpr(
            "* EXCEPT (parts)", "parts[0].block AS block", "parts[0].place AS place"
        ),
        "records",
    )
    multiline_headers = multiline_records.filter("first_line = 1").select(
        "file_path", "line"
    )
    blocks_with_headers = (
        blocks.join(multiline_headers, "file_path", "left")
        .withColumn("header", F.coalesce("line", "header"))
        .drop("line")
    )
    layouts = stage(_with_layout(blocks_with_headers, fields), "layouts")
    single_line_records = _with_line_numbers(lines, layouts).join(
        span_lines, _LINE_KEY, "left_anti"
    )
    return (
        single_line_records.unionByName(_with_line_numbers(multiline_records, layouts)),
        layouts,
    )


def _with_layout(blocks: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Replace each block's header with its column count (``width``), field ``positions`` and ``absent`` fields."""
    positions = [
        (
            F.lit(field.heading)
            if isinstance(field.heading, int)
            else F.array_position("header", field.title).cast("int")
        )
        for field in fields
    ]
    missing_fields = (
        F.when(
            position == 0,
            F.struct(
                F.lit(field.title).alias("heading"),
                F.lit(field.required).alias("required"),
            ),
        )
        for field, position in zip(fields, positions)
    )
    layout = {
        "width": F.size("header"),
        "positions": F.array(*positions),
        "absent": F.array_compact(F.array(*missing_fields)),
    }
    return (
        blocks.withColumn("header", _strip_carriage_return("header"))
        .withColumn(
            "header",
            F.transform(
                F.expr(split_fields("header")), lambda heading: F.trim(heading)
            ),
        )
        .withColumns(layout)
        .selectExpr(
            "* EXCEPT (header)",
            "NOT array_contains(absent.required, true) AS is_usable",
        )
    )


def _parse_records(records: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Parse the records after the header into typed values. Malformed records get a ``reason`` and keep their ``line``."""
    reason_sql = f"""CASE WHEN NOT {is_well_quoted("line")} THEN 'broken quoting'
        WHEN size(texts) != width THEN 'wrong field count' END"""
    raw_records = (
        records.filter(r"line_no > 1 AND trim(BOTH ' \t\r' FROM line) != ''")
        .withColumn("line", _strip_carriage_return("line"))
        .withColumn("texts", with_pushdown_barrier(F.expr(split_fields("line"))))
        .withColumn("reason", F.expr(reason_sql))
        .selectExpr(
            *BLOCK_KEY,
            "line_no",
            "reason",
            "IF(reason IS NULL, NULL, line) AS line",
            "array_max(texts) = '' AS is_empty",
            *(
                f"get(texts, positions[{index}] - 1) AS {field.name}"
                for index, field in enumerate(fields)
            ),
        )
    )
    return cast_fields(raw_records, fields)
