"""Folders of raw CSV export files, read into typed listing columns.

Exports differ in column order and extra columns, so each file's header binds its fields by
name. The text is scanned once and stored with the place of each line in the scan; line numbers and
headers are both taken from this stored copy, so they do not depend on how a later job, perhaps on
another number of cores, would split the files. Each file split counts its lines, and a small table
of splits turns the counts into offsets: even a very large file is numbered by many tasks.

Spark's own CSV parser splits the lines. A line that does not fit its file's header stops
:func:`csv_scan` with an error that names file and line; :func:`load_exports` loads all other lines
and keeps these in a table of their own. Quoted fields that span lines need ``multiline=True``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.config import LISTING_COLUMNS, LISTING_TYPES, NULL_TOKENS
from martkit.sources.storage import qualified
from martkit.sources.tables import Published, publish_table, work_table

EXTRA_COLUMNS: tuple[str, ...] = ("notes",)
FLAGS = {"true": True, "True": True, "false": False, "False": False}
DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"

#: A line with more commas than this cannot be loaded.
MAX_COMMAS = 100_000
PARSER = {"quote": '"', "escape": '"', "maxColumns": str(MAX_COMMAS + 3)}
#: Appended to a line as its last field. A one-line record cannot hold a line break, so this field shows
#: where the record ends, and an open quote swallows it.
END = "\n"
#: Complete fields, each after its comma. What is left of a line begins with an open quote, if there is one.
COMPLETE = r',(?:"(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+|(?=,|$))'


@dataclass(frozen=True)
class ExportScan:
    """The stored records of export files and one row per file split.

    ``records`` has ``__path``, ``__block`` (where the split starts), ``__seq`` and either ``line`` or, for
    records that may span lines, ``__fields``. ``splits`` has the line offset and the header's names.
    """

    records: DataFrame
    splits: DataFrame
    root: str
    columns: Sequence[str] = LISTING_COLUMNS

    def files(self) -> DataFrame:
        """Each file's ``file_name``, ``header_columns``, ``missing_columns`` (by name) and ``data_rows``."""
        lacking = F.array_sort(F.array_except(F.array(*map(F.lit, self.columns)), "header_columns"))
        files = self.splits.groupBy("__path").agg(
            F.first("__names").alias("header_columns"), (F.sum("__n") - 1).cast("bigint").alias("data_rows")
        )
        name = relative_name(F.col("__path"), self.root).alias("file_name")
        return files.select(name, "header_columns", lacking.alias("missing_columns"), "data_rows")

    def check_headers(self) -> None:
        """Raise ``ValueError('Missing columns ...')`` if any file lacks one of the columns.

        What comes back is one row, the set of missing names, whatever the number of files.
        """
        found = self.files().agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("missing_columns"))))).first()[0]
        if found:
            raise ValueError(f"Missing columns: {list(found)}")


def text_scan(lines: DataFrame) -> DataFrame:
    """A text reader's lines with their file, split start and place in the scan."""
    return lines.select(
        F.col("_metadata.file_path").alias("__path"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__seq"),
        F.col("value").alias("line"),
    )


def store_scan(lines: DataFrame, root: str, columns: Sequence[str] = LISTING_COLUMNS) -> ExportScan:
    """Store the lines of :func:`text_scan` and find the header and line offset of every split."""
    lines = work_table(lines, "export-lines")
    splits = split_table(lines, "line")
    width = int(splits.agg(F.max(_commas("__head"))).first()[0] or 0) + 1
    parsed = splits.withColumn("__parsed", F.explode(F.array(_parsed(F.col("__head"), width))))
    fields = F.array(*[F.col(f"__parsed._{i}") for i in range(width + 1)])
    names = F.slice(fields, 1, F.greatest(F.array_position(fields, END).cast("int") - 1, F.lit(0)))
    return ExportScan(lines, work_table(parsed.withColumn("__names", names).drop("__parsed", "__head"), "export-splits"), root, columns)


def scan_exports(
    spark: SparkSession, folder: str, columns: Sequence[str] = LISTING_COLUMNS, multiline: bool = False,
    within: str = "", pattern: str = "*.csv",
) -> ExportScan:
    """Scan all matching files under ``folder`` (recursively) once, or only those of its subfolder ``within``.

    With ``multiline`` a quoted field may hold line breaks: each file is read by one task, and
    ``line_no`` counts records instead of lines.
    """
    root = qualified(spark, folder)
    folder = f"{folder.rstrip('/')}/{within}"
    options = {"recursiveFileLookup": "true", "pathGlobFilter": pattern}
    lines = text_scan(spark.read.options(**options).text(folder))
    if not multiline:
        return store_scan(lines, root, columns)
    heads = lines.where("__block = 0").groupBy("__path").agg(F.min_by("line", "__seq").alias("head"))
    width = int(heads.agg(F.max(_commas("head"))).first()[0] or 0) + 1
    reader = spark.read.options(**options, **PARSER, multiLine="true").schema(_strings(width))
    found = reader.csv(folder).select(
        F.col("_metadata.file_path").alias("__path"), F.lit(0).cast("bigint").alias("__block"),
        F.monotonically_increasing_id().alias("__seq"), F.array(*[f"_{i}" for i in range(width + 1)]).alias("__fields"),
    )
    records = work_table(found, "export-records")
    splits = split_table(records, "__fields").withColumn("__names", F.filter("__head", lambda name: name.isNotNull()))
    return ExportScan(records, work_table(splits.drop("__head"), "export-splits"), root, columns)


def split_table(records: DataFrame, content: str) -> DataFrame:
    """One row per file split: record count, offset in its file, first scan id and the file's header.

    One aggregate over the scan gives each split's count, first id and first record; one window per
    file over these few rows turns the counts into offsets and hands the first record of the file's
    first split (the header) to every split of the file.
    """
    per_split = records.groupBy("__path", "__block").agg(
        F.count(F.lit(1)).alias("__n"), F.min("__seq").alias("__first"), F.min_by(content, "__seq").alias("__start")
    )
    in_file = Window.partitionBy("__path").orderBy("__block")
    earlier = F.sum("__n").over(in_file.rowsBetween(Window.unboundedPreceding, -1))
    return per_split.select(
        "__path", "__block", "__n", "__first", F.coalesce(earlier, F.lit(0)).alias("__offset"),
        F.first("__start").over(in_file).alias("__head"),
    )


def _commas(line: str) -> Column:
    return F.length(line) - F.length(F.replace(F.col(line), F.lit(",")))


def _strings(width: int) -> str:
    """Schema of ``width`` text fields and one more."""
    return ", ".join(f"_{i} string" for i in range(width + 1))


def _parsed(line: Column, width: int) -> Column:
    """The first ``width`` + 1 fields of a line, with ``END`` after its own."""
    few = F.length(line) - F.length(F.replace(line, F.lit(","))) <= MAX_COMMAS
    return F.when(few, F.from_csv(F.concat(line, F.lit(f',"{END}"')), _strings(width), PARSER))


def relative_name(path_col: Column, root: str) -> Column:
    """File path relative to the export root, as ``exports/DATE/catalog-N.csv``."""
    prefix = root.rstrip("/") + "/"
    return F.when(
        path_col.startswith(prefix), F.substring(path_col, len(prefix) + 1, 1 << 30)
    ).otherwise(path_col)


def _typed(name: str, text: Column, typed: bool) -> Column:
    """A field's value in its column's type; text that is no value of that type gives NULL."""
    kind = LISTING_TYPES[name].typeName() if typed and name in LISTING_TYPES else "string"
    if kind == "string":
        return text
    if kind == "boolean":
        value = F.lit(None).cast("boolean")
        for word, flag in FLAGS.items():
            value = F.when(text == word, F.lit(flag)).otherwise(value)
        return value
    number = F.when(text.rlike(DECIMAL), text.try_cast("double"))
    return number.try_cast("bigint") if kind == "long" else number


def read_fields(
    scan: ExportScan, extra: Sequence[str] = EXTRA_COLUMNS, null_tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Every data record with its typed values and, if it cannot be loaded, the ``reason`` and its ``line``.

    Reasons are ``open_quote`` (a quoted field never closes), ``field_count`` (other than the header's)
    and ``bad_value`` (text that is no decimal number or flag where the column needs one); the first that
    applies is given. Of records that may span lines only surplus fields count, and ``line`` is null.
    Missing-value tokens become NULL in every column; counts keep their integer part. Other text is
    kept exactly. Records join the small table of file splits, which Spark broadcasts.
    """
    columns = scan.columns
    wanted = [*columns, *extra]
    position = [(F.array_position("__names", F.lit(c)).cast("int") - 1).alias(f"__p{i}") for i, c in enumerate(wanted)]
    info = scan.splits.select("__path", "__block", "__first", "__offset", F.size("__names").alias("__width"), *position)
    number = (F.col("__offset") + F.col("__seq") - F.col("__first")).cast("bigint")
    data = scan.records.join(info, ["__path", "__block"]).withColumn("line_no", number).where("line_no >= 1")
    end = F.get("__fields", F.col("__width"))
    if "line" in data.columns:
        width = int(scan.splits.agg(F.max(F.size("__names"))).first()[0] or 0)
        # Inside a generator the parser runs once per line: the optimizer cannot copy it into every
        # column that uses a field.
        data = data.withColumn("__parsed", F.explode(F.array(_parsed(F.col("line"), width))))
        data = data.withColumn("__fields", F.array(*[f"__parsed._{i}" for i in range(width + 1)]))
        opened = F.regexp_replace(F.concat(F.lit(","), "line"), COMPLETE, "").startswith(',"')
        misfit = F.when(~end.eqNullSafe(END), F.when(opened, "open_quote").otherwise("field_count"))
    else:
        data = data.withColumn("line", F.lit(None).cast("string"))
        misfit = F.when(end.isNotNull(), "field_count")
    tokens = list(null_tokens)
    texts = []
    for i in range(len(wanted)):
        value = F.get("__fields", F.col(f"__p{i}"))
        texts.append(F.when(value.isin(tokens), F.lit(None).cast("string")).otherwise(value).alias(f"__t{i}"))
    file_name = relative_name(F.col("__path"), scan.root).alias("file_name")
    data = data.select(file_name, "line_no", "line", misfit.alias("__misfit"), *texts)
    typed = [_typed(c, F.col(f"__t{i}"), i < len(columns)).alias(c) for i, c in enumerate(wanted)]
    wrong = F.lit(False)
    for i, name in enumerate(columns):
        if name in LISTING_TYPES and LISTING_TYPES[name].typeName() != "string":
            wrong = wrong | (F.col(f"__t{i}").isNotNull() & typed[i].isNull())
    reason = F.coalesce("__misfit", F.when(wrong, "bad_value"))
    return data.select("file_name", "line_no", F.when(reason.isNotNull(), F.col("line")).alias("line"), reason.alias("reason"), *typed)


def _sound(rows: DataFrame) -> DataFrame:
    """The rows of :func:`read_fields`, with an error in place of the first one that cannot be loaded."""
    message = F.concat(
        F.lit("malformed line "), F.col("line_no").cast("string"), F.lit(" of "), F.col("file_name"),
        F.lit(": "), F.col("reason"),
    )
    # As a filter the check stays in the plan whichever columns are used.
    fine = F.when(F.col("reason").isNull(), F.lit(True)).otherwise(F.raise_error(message).cast("boolean"))
    return rows.where(fine).drop("line", "reason")


def csv_scan(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str] = LISTING_COLUMNS,
    extra: Sequence[str] = EXTRA_COLUMNS,
    null_tokens: Sequence[str] = NULL_TOKENS,
    check: bool = True,
    multiline: bool = False,
    within: str = "",
) -> DataFrame:
    """Read a folder of CSV exports (recursively) into typed listing rows.

    One row per data line of every file, keyed by ``file_name`` and ``line_no``; with
    ``check`` a file lacking one of ``columns`` raises before any row is read. With ``multiline``
    quoted fields may hold line breaks, which come back as written, and ``line_no`` counts records.
    ``within`` names a subfolder to read alone; file names stay relative to ``folder``.
    """
    scan = scan_exports(spark, folder, columns, multiline, within)
    if check:
        scan.check_headers()
    return _sound(read_fields(scan, extra, null_tokens))


def csv_scan_with_files(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The rows of :func:`csv_scan`, and the names of all files with a header, rows or not."""
    scan = scan_exports(spark, folder)
    scan.check_headers()
    return _sound(read_fields(scan)), scan.files().select("file_name")


def load_exports(spark: SparkSession, folder: str, table: str, quarantine: str) -> tuple[Published, Published]:
    """Load every good line of a folder's exports into ``table``, and all others into ``quarantine``.

    The quarantine table has ``file_name``, ``line_no``, ``reason`` (see :func:`read_fields`) and the ``line`` as
    it stands in the file. Every data line is in exactly one of the two. The text is parsed once, and
    each table appears when it is complete. A header without a listing column raises before that.
    """
    scan = scan_exports(spark, folder)
    scan.check_headers()
    rows = work_table(read_fields(scan), "parsed-exports")
    return (
        publish_table(rows.where("reason IS NULL").drop("line", "reason"), table),
        publish_table(rows.where("reason IS NOT NULL").select("file_name", "line_no", "reason", "line"), quarantine),
    )


def export_layouts(spark: SparkSession, folder: str, columns: Sequence[str] = LISTING_COLUMNS) -> DataFrame:
    """One row per export file: its header columns, how they differ from ``columns``,
    and its number of data rows.

    ``standard_order`` is true when the header starts with ``columns`` in that order;
    ``extra_columns`` and ``missing_columns`` compare the header with ``columns`` as
    sets. Exports from producers with another layout show up here before their rows are
    bound by name.
    """
    wanted = F.array(*[F.lit(c) for c in columns])
    names = F.col("header_columns")
    return scan_exports(spark, folder, columns).files().select(
        "file_name", "header_columns", (F.slice(names, 1, len(columns)) == wanted).alias("standard_order"),
        F.array_except(names, wanted).alias("extra_columns"), "missing_columns", "data_rows",
    )
