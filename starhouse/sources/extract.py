"""Delivered source files, as text lines, parsed into typed bronze rows.

The source systems deliver comma-separated files with one header line. A
line becomes a row when it has the header's field count, every non-empty
field converts to its column's type and no text value is wider than the
layout allows; otherwise it is rejected with a reason and kept for
quarantine. Quotes are ordinary characters, so a quoted comma splits a field
(and the line is rejected for its field count).

Parsing is a staged projection per table over the line table: a narrow,
fully parallel map with no shuffle. Lines come from a table of delivered
lines or from the delivery folder itself (``read_delivery_files``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructType, TimestampNTZType

from starhouse.config import materialize
from starhouse.schemas import BRONZE, SOURCE_FILES, SOURCE_HEADERS, TEXT_WIDTH

# Byte-order mark some source systems put before the header line.
BOM = "\ufeff"
# Reject reasons, in the order they are tested.
REASONS = ("field_count", "type", "width")

_INTEGER = r"^ *[+-]?[0-9]+ *\z"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"


def file_name(path: Column) -> Column:
    """Final path segment of a delivered file."""
    return F.substring_index(path, "/", -1)


def line_body(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.char_length(line) - 1)).otherwise(line)


def parse_field(raw: Column, kind) -> tuple[Column, Column]:
    """(typed value, converts) for one text field; an empty field is NULL and always converts."""
    value = F.nullif(raw, F.lit(""))
    if isinstance(kind, (IntegerType, LongType)):
        typed = F.when(value.rlike(_INTEGER), F.trim(value).try_cast(kind))
    elif isinstance(kind, DateType):
        typed = F.when(value.rlike(_DATE), F.try_to_date(value, "yyyy-MM-dd"))
    elif isinstance(kind, TimestampNTZType):
        # A date alone means midnight. The pattern fixes the shape and clock ranges and
        # try_to_date the calendar date, so the conversion below cannot fail.
        padded = F.when(F.char_length(value) == 10, F.concat(value, F.lit(" 00:00:00"))).otherwise(value)
        valid = value.rlike(_TIMESTAMP) & F.try_to_date(F.substring(value, 1, 10), "yyyy-MM-dd").isNotNull()
        typed = F.when(valid, F.to_timestamp_ntz(padded, F.lit("yyyy-MM-dd HH:mm:ss")))
    elif isinstance(kind, StringType):
        typed = value
    else:
        raise TypeError(f"no text conversion for {kind}")
    return typed, value.isNull() | typed.isNotNull()


def _value_col(i: int) -> str:
    return f"_sh_v{i}"


def _typed_col(i: int) -> str:
    return f"_sh_t{i}"


def parse_lines(lines: DataFrame, schema: StructType, width: int = TEXT_WIDTH) -> DataFrame:
    """Parse data lines into typed columns plus a reject reason (see ``parse_lines_observed``)."""
    return parse_lines_observed(lines, schema, width)[0]


def parse_lines_observed(
    lines: DataFrame, schema: StructType, width: int = TEXT_WIDTH
) -> tuple[DataFrame, Observation]:
    """Parse data lines (header and empty lines already removed) into typed columns plus a reject reason.

    Input columns: extract_file, line_no, line. Output: those three, one
    column per schema field (NULL for rejected lines) and ``reason`` (NULL for
    lines that load; else the first failing rule of field_count, type, width).

    The work is staged (fields, then text values, then typed values, then the
    reason) so every intermediate value is computed once per line and the
    generated code stays small enough to compile. The returned observation
    counts loaded and rejected lines once an action has run; recording it
    also keeps later filters on ``reason`` above the parse, so the optimizer
    does not inline the whole parse into a filter evaluated per line.
    """
    expected = len(schema.fields)
    keep = ["extract_file", "line_no", "line"]
    split = lines.select(*keep, F.split(line_body(F.col("line")), ",", -1).alias("_sh_fields"))
    counted = split.select(*keep, "_sh_fields", (F.size("_sh_fields") == F.lit(expected)).alias("_sh_count_ok"))
    values = counted.select(
        *keep,
        "_sh_count_ok",
        *[
            F.when(F.col("_sh_count_ok"), F.nullif(F.element_at("_sh_fields", i + 1), F.lit(""))).alias(_value_col(i))
            for i in range(expected)
        ],
    )
    typed = values.select(
        *keep,
        "_sh_count_ok",
        *[F.col(_value_col(i)) for i in range(expected)],
        *[_convert(F.col(_value_col(i)), f.dataType).alias(_typed_col(i)) for i, f in enumerate(schema.fields)],
    )
    type_ok = _all([F.col(_value_col(i)).isNull() | F.col(_typed_col(i)).isNotNull() for i in range(expected)])
    widths = [
        F.coalesce(F.char_length(F.col(_typed_col(i))) <= F.lit(width), F.lit(True))
        for i, f in enumerate(schema.fields)
        if isinstance(f.dataType, StringType)
    ]
    reason = (
        F.when(~F.col("_sh_count_ok"), F.lit("field_count"))
        .when(~type_ok, F.lit("type"))
        .when(~_all(widths) if widths else F.lit(False), F.lit("width"))
    )
    parsed = typed.select(
        *keep,
        *[F.col(_typed_col(i)).alias(f.name) for i, f in enumerate(schema.fields)],
        reason.alias("reason"),
    )
    counts = Observation()
    observed = parsed.observe(
        counts,
        F.count_if(F.col("reason").isNull()).alias("loaded"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    )
    return observed, counts


def _convert(value: Column, kind) -> Column:
    """Typed value of one non-empty text field, NULL when it does not convert."""
    typed, _ = parse_field(value, kind)
    return typed


def _all(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def target_table(extract_file: Column) -> Column:
    """Bronze table a delivered file feeds (by its final path segment); NULL for unknown files."""
    names = F.create_map(*[x for f, t in SOURCE_FILES.items() for x in (F.lit(f), F.lit(t))])
    return F.try_element_at(names, file_name(extract_file))


def _is_data_line() -> Column:
    return (F.col("line_no") > 1) & (line_body(F.col("line")) != F.lit(""))


def data_lines(lines: DataFrame, source_file: str) -> DataFrame:
    """Data lines of every delivered file named ``source_file``: header skipped, empty lines ignored."""
    return lines.where((file_name(F.col("extract_file")) == F.lit(source_file)) & _is_data_line())


def parse_source_file(lines: DataFrame, source_file: str) -> DataFrame:
    """Parsed lines of one source file (all extract folders) with the bronze layout of its table."""
    return parse_lines(data_lines(lines, source_file), BRONZE[SOURCE_FILES[source_file]])


def good_rows(parsed: DataFrame, schema: StructType) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*schema.fieldNames())


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("extract_file", "line_no", "line", "reason")


def csv_ingest(lines: DataFrame, source_file: str) -> DataFrame:
    """Typed rows of the well-formed lines of ``source_file`` across all extract folders."""
    table = SOURCE_FILES[source_file]
    return good_rows(parse_source_file(lines, source_file), BRONZE[table])


def judge_lines(lines: DataFrame, width: int = TEXT_WIDTH) -> DataFrame:
    """All data lines with the table they feed, their fields and the reject reason (NULL if they load).

    The lines of all source files are read once: which type a field must have depends on
    its place and on the table that its file feeds. Reasons are those of ``parse_lines``.
    """
    table = F.col("target_table")
    keep = ["extract_file", "line_no", "line", "target_table", "fields"]
    field_counts = F.create_map(*[x for t in SOURCE_FILES.values() for x in (F.lit(t), F.lit(len(BRONZE[t])))])
    split = (
        lines.where(_is_data_line())
        .withColumn("target_table", target_table(F.col("extract_file")))
        .where(table.isNotNull())
        .withColumn("fields", F.split(line_body(F.col("line")), ",", -1))
    )
    places = range(max(len(BRONZE[t]) for t in SOURCE_FILES.values()))
    values = split.select(
        *keep,
        (F.size("fields") == F.try_element_at(field_counts, table)).alias("_sh_count_ok"),
        *[F.get("fields", F.lit(i)).alias(_value_col(i)) for i in places],
    )
    wrong_type, too_wide = F.lit(False), F.lit(False)
    for i in places:
        tables_by_type = {}
        for name in SOURCE_FILES.values():
            if i < len(BRONZE[name]):
                tables_by_type.setdefault(BRONZE[name][i].dataType, []).append(name)
        for kind, names in tables_by_type.items():
            value = F.col(_value_col(i))
            if isinstance(kind, StringType):
                too_wide = too_wide | (table.isin(names) & (F.coalesce(F.char_length(value), F.lit(0)) > width))
            else:
                wrong_type = wrong_type | (table.isin(names) & ~parse_field(value, kind)[1])
    reason = (
        F.when(~F.col("_sh_count_ok"), F.lit("field_count")).when(wrong_type, F.lit("type")).when(too_wide, F.lit("width"))
    )
    judged = values.select(*keep, reason.alias("reason"))
    # Counting the lines keeps the filter on the reason above the projections, so they aren't repeated inside it.
    return judged.observe(Observation(), F.count(F.lit(1)).alias("lines"))


def typed_rows(judged: DataFrame, table: str) -> DataFrame:
    """The judged lines that load into ``table``, as its typed rows."""
    good = judged.where((F.col("target_table") == F.lit(table)) & F.col("reason").isNull())
    return good.select(*[parse_field(F.get("fields", F.lit(i)), f.dataType)[0].alias(f.name) for i, f in enumerate(BRONZE[table])])


def quarantine(lines: DataFrame, width: int = TEXT_WIDTH) -> DataFrame:
    """Every line a strict load rejects, across all source files, with its reason."""
    return rejected_lines(judge_lines(lines, width))


def header_report(lines: DataFrame) -> DataFrame:
    """Per delivered file: data lines, empty lines and whether line 1 is the expected header.

    The header compares case-insensitively after removing one leading byte-order
    mark and one trailing carriage return; a file without line 1 fails.
    """
    body = line_body(F.col("line"))
    expected = F.create_map(*[x for f, h in SOURCE_HEADERS.items() for x in (F.lit(f), F.lit(h.upper()))])
    name = file_name(F.col("extract_file"))
    head_ok = F.coalesce(F.upper(_strip_bom(body)) == F.try_element_at(expected, name), F.lit(False))
    return lines.groupBy("extract_file").agg(
        F.count_if(F.col("line_no") > 1).alias("data_lines"),
        F.count_if((F.col("line_no") > 1) & (body == F.lit(""))).alias("empty_lines"),
        F.coalesce(F.max(F.when(F.col("line_no") == 1, head_ok)), F.lit(False)).alias("header_ok"),
    )


def _strip_bom(c: Column) -> Column:
    return F.when(c.startswith(BOM), F.substring(c, 2, 2_147_483_647)).otherwise(c)


def read_delivery_files(spark, folder: str, file_glob: str = "*.csv") -> DataFrame:
    """Delivered text files under ``folder`` (searched recursively) as (extract_file, line_no, line).

    Lines split at line feeds only, so a carriage return before the line feed
    stays in the line (the parser drops one); Spark's text reader removes a
    byte-order mark at the start of a file. Line numbers are 1-based per
    file and are computed without sending a file to one task: every file split
    ("chunk") is counted, a running total over the chunks of each file gives
    the chunk's first line number, and a line adds its position inside the
    chunk (rows of a chunk are read in order).
    """
    raw = (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", file_glob)
        .text(folder)
    )
    lines = raw.select(
        F.col("_metadata.file_path").alias("extract_file"),
        F.col("_metadata.file_block_start").alias("_sh_chunk"),
        F.monotonically_increasing_id().alias("_sh_pos"),
        F.col("value").alias("line"),
    )
    chunks = lines.groupBy("extract_file", "_sh_chunk").agg(
        F.min("_sh_pos").alias("_sh_first"), F.count(F.lit(1)).alias("_sh_n")
    )
    before = Window.partitionBy("extract_file").orderBy("_sh_chunk")
    offsets = chunks.select(
        "extract_file", "_sh_chunk", "_sh_first", (F.sum("_sh_n").over(before) - F.col("_sh_n")).alias("_sh_offset")
    )
    numbered = lines.join(offsets, ["extract_file", "_sh_chunk"])
    return numbered.select(
        "extract_file",
        (F.col("_sh_offset") + F.col("_sh_pos") - F.col("_sh_first") + F.lit(1)).cast("long").alias("line_no"),
        "line",
    )


class RejectLimitExceeded(ValueError):
    """More lines were rejected than the read allows."""


def csv_ingest_file(spark, path: str, schema: StructType, max_errors: int = 0, width: int = TEXT_WIDTH) -> DataFrame:
    """Typed rows of one delivered CSV file (or folder of files) with a fixed schema; never inferred.

    Line 1 of each file is the header; empty lines are ignored. Lines that do
    not parse are rejected; more than ``max_errors`` rejects raise
    ``RejectLimitExceeded`` before any row is returned. The rows are written to
    the checkpoint folder once, so the reject count and the returned rows come
    from the same parse.
    """
    lines = read_delivery_files(spark, path, file_glob="*")
    parsed = materialize(parse_lines(lines.where(_is_data_line()), schema, width))
    rejected = parsed.where(F.col("reason").isNotNull()).count()
    if rejected > max_errors:
        raise RejectLimitExceeded(f"{rejected} lines of {path} were rejected; at most {max_errors} allowed")
    return good_rows(parsed, schema)
