"""Read and parse CSV exports of panels, where each file has its own header.

Exports differ in their columns and column order, and malformed lines must be quarantined with a
rejection reason. Spark's CSV reader assumes one header for all files, so files are read as text
into `(line_id, file_id, line_no, line)` and each line is joined to its own file's header.
Fields are comma-separated. Quotes are treated as literals unless the `Dialect` enables quoting.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.functions.cells import within
from panelwise.functions.names import quoted
from panelwise.operators.lookup import GroupLookup
from panelwise.operators.ranking import running_totals
from panelwise.schema import CSV_HEADERS, LAB_VALUES, LONG_TAILED, REQUIRED_COLUMNS
from panelwise.sources.storage import checkpoint

# Tokens parsed as null, and the pattern for a valid decimal number.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "null")
NUMBER_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
# Matches a field and its trailing comma: double-quoted (inner quotes doubled) or unquoted.
QUOTED_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


@dataclass(frozen=True)
class Dialect:
    """CSV parsing options: whether fields may be `quoted`, and which extra columns to load.

    Extra `measures` are parsed as numbers, and extra `texts` are kept as strings. Each column is
    named after its header and is null for files that do not contain it.
    """

    quoted: bool = False
    measures: Sequence[str] = ()
    texts: Sequence[str] = ()


UNQUOTED = Dialect()


@dataclass(frozen=True)
class Stage:
    """A processing stage's required columns, and its outcome if some or all are missing."""

    name: str
    needs: tuple[str, ...]
    without_some: str = "skip"
    without_all: str = "skip"


STAGES = (
    Stage("clean", REQUIRED_COLUMNS, without_some="fail", without_all="fail"),
    Stage("clip", LAB_VALUES, without_some="partial"),
    Stage("de_ritis", ("sgpt", "sgot")),
    Stage("ag_calculated", ("tp", "alb")),
    Stage("log", LONG_TAILED, without_some="partial"),
    Stage("scale", ("selector",)),
    Stage("evaluate", ("selector",)),
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or a folder of files as numbered lines. Raises if the path does not exist.

    IDs start at 0 and are ordered by file name and line, so they do not depend on how Spark splits
    the files, and a large file is still read in parallel.
    """
    split_keys = ["_file", "_start"]
    raw_lines = checkpoint(
        spark.read.text(path, lineSep="\n").select(
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_start"),
            F.monotonically_increasing_id().alias("_order"),
            F.col("value").alias("line"),
        )
    )
    split_stats = raw_lines.groupBy(*split_keys).agg(
        F.count("*").alias("lines"),
        (F.col("_start") == 0).cast("int").alias("files"),
        F.min("_order").alias("_first"),
    )
    file_offsets = running_totals(split_stats, ["lines"], ["_start"], by=["_file"])
    file_offsets = file_offsets.withColumnRenamed(
        "lines_before", "_before_in_file"
    ).drop("lines_total")
    offsets = running_totals(file_offsets, ["lines", "files"], split_keys).selectExpr(
        *split_keys,
        "lines_before - _first AS _id_shift",
        "_before_in_file - _first + 1 AS _number_shift",
        "files_before + files - 1 AS file_id",
    )
    # The width estimate allows 1 KB per file path.
    return (
        GroupLookup(offsets, split_keys, width=128)
        .attach(raw_lines)
        .selectExpr(
            "_order + _id_shift AS line_id",
            "file_id",
            "_order + _number_shift AS line_no",
            "line",
        )
    )


def join_quoted_lines(lines: DataFrame) -> DataFrame:
    """Merge each multiline quoted record into one row, keeping the ID of its first line.

    A line starts inside a quoted field if an odd number of quotes precede it in its file. This is
    a running total, so a large file is still read in parallel, unlike with Spark's multiline reader.
    """
    quote_count = F.length("line") - F.length(F.replace("line", F.lit('"')))
    with_counts = lines.withColumn("quotes", quote_count)
    with_counts = running_totals(with_counts, ["quotes"], ["line_no"], ["file_id"])
    with_counts = checkpoint(
        with_counts.withColumn("opens", 1 - F.col("quotes_before") % 2)
    )
    is_complete_record = (F.col("opens") == 1) & (F.col("quotes") % 2 == 0)
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"]
    multiline_records = (
        running_totals(
            with_counts.filter(~is_complete_record), ["opens"], ["line_no"], ["file_id"]
        )
        .groupBy("file_id", F.col("opens_before") + F.col("opens"))
        .agg(
            *(F.min(name).alias(name) for name in ("line_id", "line_no")),
            F.array_join(sorted_lines, "\n").alias("line"),
        )
    )
    columns = ["line_id", "file_id", "line_no", "line"]
    return (
        with_counts.filter(is_complete_record)
        .select(columns)
        .union(multiline_records.select(columns))
    )


def parse_lines(lines: DataFrame, dialect: Dialect = UNQUOTED) -> DataFrame:
    """Return one row per record with its `status`, plus typed values if `'ok'` or raw text if not.

    A record is rejected with `'missing_column'` if its file lacks a required column, with
    `'extra_fields'` if it has more fields than the header, and with `'bad_number'` if a numeric
    field is neither a finite decimal nor a missing value. Values are not cleaned.
    """
    if dialect.quoted:
        lines = join_quoted_lines(lines)
    headers = CSV_HEADERS | {
        header: header for header in (*dialect.measures, *dialect.texts)
    }
    column_index = {name: i for i, name in enumerate(headers)}
    numeric_indices = [
        i for name, i in column_index.items() if name not in ("gender", *dialect.texts)
    ]
    positions = [
        F.array_position("names", header).cast("int").alias(f"_place_{i}")
        for i, header in enumerate(headers.values())
    ]
    raw_df = _split_data_lines(
        lines, _parse_headers(lines, dialect), *positions, dialect=dialect
    ).withColumns(
        {
            f"_text_{i}": F.get("fields", F.col(f"_place_{i}") - 1)
            for i in column_index.values()
        }
    )
    fields = {i: F.col(f"_text_{i}") for i in column_index.values()}
    raw_df = raw_df.withColumns(
        {f"_text_{i}": _null_if_missing(field) for i, field in fields.items()}
    )
    typed_df = raw_df.withColumns(
        {
            f"_typed_{i}": _parse_number(field) if i in numeric_indices else field
            for i, field in fields.items()
        }
    )
    bad_number_sql = " OR ".join(
        f"(_text_{i} IS NOT NULL AND _typed_{i} IS NULL)" for i in numeric_indices
    )
    status = (
        F.when(
            F.least(*(f"_place_{column_index[name]}" for name in REQUIRED_COLUMNS))
            == 0,
            "missing_column",
        )
        .when(F.size("fields") > F.col("width"), "extra_fields")
        .when(F.expr(bad_number_sql), "bad_number")
        .otherwise("ok")
    )
    return typed_df.withColumn("status", status).selectExpr(
        "line_id",
        "file_id",
        "status",
        *(
            f"IF(status = 'ok', _typed_{i}, NULL) AS {quoted(name)}"
            for name, i in column_index.items()
        ),
        "IF(status = 'ok', NULL, line) AS line",
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Count missing, numeric and text values per file and column, and infer the column's type.

    A column is `'string'` if it has any text or no rows. It is `'integer'` only if every value is a
    number without a decimal point or exponent. Lines with more fields than the header are ignored.
    """
    headers = checkpoint(_parse_headers(lines))
    field = F.col("field")
    counts = (
        _split_data_lines(lines, headers)
        .filter(F.size("fields") <= F.col("width"))
        .select(
            "file_id", "fields", F.explode(F.sequence(F.lit(1), "width")).alias("place")
        )
        .withColumn("field", _null_if_missing(F.try_element_at("fields", "place")))
        .groupBy("file_id", "place")
        .agg(
            F.count_if(field.isNull()).alias("n_missing"),
            F.count(_parse_number(field)).alias("n_numbers"),
            F.count(field).alias("n_present"),
            F.count_if(field.rlike("[.eE]")).alias("n_fractional"),
        )
    )
    n_text = F.col("n_present") - F.col("n_numbers")
    inferred_type = (
        F.when((n_text > 0) | (F.col("n_missing") + F.col("n_present") == 0), "string")
        .when(F.col("n_missing") + F.col("n_fractional") == 0, "integer")
        .otherwise("double")
    )
    return (
        headers.select("file_id", F.posexplode("names").alias("place", "column_name"))
        .withColumn("place", F.col("place") + 1)
        .join(counts, ["file_id", "place"], "left")
        .fillna(0)
        .withColumns({"n_text": n_text, "inferred_type": inferred_type})
        .drop("n_present", "n_fractional")
    )


def check_headers(lines: DataFrame) -> DataFrame:
    """Report the missing required headers (`absent`) and the `outcome` per file and stage."""

    def check_stage(stage: Stage) -> Column:
        missing_headers = F.array_except(
            F.lit([CSV_HEADERS[name] for name in stage.needs]), "names"
        )
        outcome = (
            F.when(F.size(missing_headers) == 0, "run")
            .when(F.size(missing_headers) < len(stage.needs), stage.without_some)
            .otherwise(stage.without_all)
        )
        return F.struct(
            F.lit(stage.name).alias("stage"),
            F.array_join(missing_headers, ",").alias("absent"),
            outcome.alias("outcome"),
        )

    return _parse_headers(lines).select(
        "file_id", F.inline(F.array(*map(check_stage, STAGES)))
    )


def _drop_empty_lines(lines: DataFrame) -> DataFrame:
    """Drop empty lines and add `text`, the line without a leading BOM or trailing carriage return."""
    is_empty = F.col("line").isin("", "\r", "\ufeff", "\ufeff\r")
    return lines.filter(~is_empty).withColumn(
        "text", F.regexp_replace("line", r"\A\ufeff|\r\z", "")
    )


def _split_fields(text: Column, dialect: Dialect) -> Column:
    if not dialect.quoted:
        return F.split(text, ",")

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.like('"%"'), unescaped).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(text, F.lit(",")), F.lit(QUOTED_FIELD_PATTERN)
    )
    return F.transform(fields, unquote)


def _parse_headers(lines: DataFrame, dialect: Dialect = UNQUOTED) -> DataFrame:
    first_line = F.min(F.struct("line_no", "line_id", "text")).alias("first")
    return (
        _drop_empty_lines(lines)
        .groupBy("file_id")
        .agg(first_line)
        .withColumn("names", _split_fields(F.col("first.text"), dialect))
        .selectExpr("file_id", "first.line_id AS header_id", "names")
    )


def _split_data_lines(
    lines: DataFrame,
    headers: DataFrame,
    *header_exprs: Column,
    dialect: Dialect = UNQUOTED,
) -> DataFrame:
    """Split data lines into `fields`, and attach the header `width` and numeric `header_exprs`."""
    layouts = headers.select(
        "file_id", "header_id", F.size("names").alias("width"), *header_exprs
    )
    return (
        GroupLookup(layouts, ["file_id"])
        .attach(_drop_empty_lines(lines))
        .filter(F.col("line_id") != F.col("header_id"))
        # Wrap the split in a generator so it runs once and is not inlined into later filters.
        .withColumn("fields", F.explode(F.array(_split_fields(F.col("text"), dialect))))
    )


def _null_if_missing(field: Column) -> Column:
    return F.when(~field.isin(*NULL_TOKENS), field)


def _parse_number(field: Column) -> Column:
    return F.when(field.rlike(NUMBER_PATTERN), within(field.try_cast("double")))
