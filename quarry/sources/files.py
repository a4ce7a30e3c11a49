"""File sources and sinks: text, CSV, JSON, Parquet, and output layout.

Writers never delete their inputs and refuse a target equal to the source.
Outputs that must be a single file are written in parallel first and then
concatenated on the file system (see :func:`write_single_csv`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from quarry.functions.text import double_text
from quarry.operators.windows import running_totals


# -- file system helpers (Hadoop FileSystem through the JVM) ---------------------------


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, p = _fs_path(spark, path)
    return fs.exists(p)


def _qualified(spark: SparkSession, path: str) -> str:
    fs, p = _fs_path(spark, path)
    return fs.makeQualified(p).toString().rstrip("/")


def same_location(spark: SparkSession, a: str, b: str) -> bool:
    """Whether two paths name the same location once qualified."""
    return _qualified(spark, a) == _qualified(spark, b)


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Data files directly or below ``path`` (names not starting with ``_`` or ``.``)."""
    fs, p = _fs_path(spark, path)
    out = []
    it = fs.listFiles(p, True)
    while it.hasNext():
        st = it.next()
        name = st.getPath().getName()
        if not name.startswith(("_", ".")):
            out.append(st.getPath().toString())
    return sorted(out)


# -- readers ------------------------------------------------------------------------


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (column ``value``); ``path`` may be a glob."""
    return spark.read.text(path)


def read_csv(
    spark: SparkSession,
    path: str,
    header: bool = True,
    mode: str = "DROPMALFORMED",
    sep: str = ",",
    schema: str | None = None,
    keep_empty_strings: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """CSV with every column as text (header names, else ``_c0``..), or typed by ``schema``.

    With ``DROPMALFORMED`` the reader's column pruning is switched off, so
    the rows dropped do not depend on which columns a query reads.  With
    ``keep_empty_strings`` a quoted empty field stays ``''`` and only an
    unquoted empty field is NULL (by default both are NULL).  ``multi_line``
    allows line breaks within quoted fields, but then a file can't be split: one
    task reads it whole.
    """
    reader = (
        spark.read.option("header", header)
        .option("mode", mode)
        .option("sep", sep)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("columnPruning", mode.upper() != "DROPMALFORMED")
    )
    if keep_empty_strings:
        reader = reader.option("nullValue", "\u0000")
    if schema:
        reader = reader.schema(ddl_schema(spark, schema))
    return reader.csv(path)


def ddl_schema(spark: SparkSession, ddl: str) -> StructType:
    """Schema from DDL text; line breaks inside the text are allowed."""
    text = " ".join(line.strip() for line in ddl.splitlines() if line.strip())
    return spark.createDataFrame([], text).schema


def read_csv_ddl(
    spark: SparkSession,
    path: str,
    ddl: str,
    sep: str = ",",
    timestamp_format: str = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    multi_line: bool = False,
) -> DataFrame:
    """Header-less delimited text typed by a schema given as DDL text.

    Leading and trailing spaces of values are kept.  Quoted fields may span
    lines with ``multi_line``, at the cost of one task per file.
    """
    return (
        spark.read.schema(ddl_schema(spark, ddl))
        .option("sep", sep)
        .option("header", False)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", timestamp_format)
        .csv(path)
    )


def query_files(spark: SparkSession, fmt: str, path: str, select_sql: str) -> DataFrame:
    """Run ``select_sql`` with ``{src}`` standing for the files at ``path``.

    For example ``query_files(spark, "parquet", p, "SELECT a, count(*) FROM {src} GROUP BY a")``
    runs SQL straight over the files (``parquet.`<path>```), with no table
    registered.
    """
    if fmt not in {"parquet", "csv", "json", "orc", "text"}:
        raise ValueError(f"unsupported format {fmt}")
    src = f"{fmt}.`{path}`"
    return spark.sql(select_sql.format(src=src))


def read_json(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """JSON lines; the schema is inferred from the text unless given."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.json(path)


# -- writers ---------------------------------------------------------------------------


def _guard_target(spark: SparkSession, df: DataFrame, target: str) -> None:
    """Refuse a target that is an input, or a folder above one; looks up each input folder once."""
    files = df.inputFiles()
    folders = {f.rpartition("/")[0] for f in files}
    own, name = _qualified(spark, target), target.rstrip("/").rpartition("/")[2]
    inputs = [f"{_qualified(spark, folder)}/" for folder in folders]
    inputs += [_qualified(spark, f) + "/" for f in files if f.endswith(f"/{name}")]
    for src in inputs:
        if src.startswith(own + "/"):
            raise ValueError(f"target {target} is (or holds) an input of the data being written")


def as_text_columns(df: DataFrame) -> DataFrame:
    """Every column as text; doubles in shortest round-trip form with a fraction digit."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (DoubleType, FloatType)):
            cols.append(double_text(F.col(f.name).cast("double")).alias(f.name))
        else:
            cols.append(F.col(f.name).cast("string").alias(f.name))
    return df.select(*cols)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write Parquet, refusing a target that holds one of the inputs."""
    _guard_target(df.sparkSession, df, path)
    df.write.mode(mode).parquet(path)


def write_csv(df: DataFrame, path: str, sep: str = "|", header: bool = True, mode: str = "errorifexists") -> None:
    """Delimited text, a header line in every part, quoting where needed.

    Pass ``mode="overwrite"`` to replace an existing target folder.
    """
    _guard_target(df.sparkSession, df, path)
    (
        as_text_columns(df)
        .write.mode(mode)
        .option("sep", sep)
        .option("header", header)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv_text(spark: SparkSession, path: str, sep: str = ",", header: bool = True) -> DataFrame:
    """Read CSV written by the writers here: all columns text, NULL and '' kept apart.

    The writers put NULL as an empty unquoted field and '' as ``""``.  The
    reader's NULL marker is set to a character that cannot occur in the text,
    so only the unquoted empty field becomes NULL and ``""`` stays ''.

    A file of any size is read by many tasks.  Where values hold line breaks,
    the lines of each row are put together first.
    """
    options = {
        "sep": sep, "nullValue": "\u0000", "escape": '"',
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    }
    lines = spark.read.option("lineSep", "\n").text(path)
    # The plain reader takes each line as a row and skips blank ones.
    apart = (_open_quotes("value") == 1) | F.col("value").rlike(r"\A[\x00-\x20]*\z")
    if lines.where(apart).isEmpty():
        return spark.read.options(**options).option("header", header).option("lineSep", "\n").csv(path)
    names = spark.read.options(**options).option("header", header).option("multiLine", True).csv(path).columns
    schema = ", ".join(f"`{name.replace('`', '``')}` STRING" for name in names)
    rows = _quoted_rows(lines, header)
    return rows.select(F.from_csv("value", schema, options | {"multiLine": "true"}).alias("row")).select("row.*")


def _open_quotes(line: str) -> Column:
    """1 if a line opens or closes a quoted value that spans lines, else 0."""
    return F.length(F.regexp_replace(line, '[^"]', "")) % 2


def _quoted_rows(lines: DataFrame, header: bool) -> DataFrame:
    """The rows of CSV files as text (``value``), put together from their lines; empty lines between rows are skipped."""
    place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block")]
    placed = lines.select("value", *place, F.monotonically_increasing_id().alias("at"))
    order = [F.col("block"), F.col("at")]
    marked = running_totals(placed, ["file"], order, {"quotes": _open_quotes("value")}).drop("quotes_total")
    starts = (F.col("quotes") % 2 == 0).cast("int")
    numbered = running_totals(marked, ["file"], order, {"before": starts}).withColumn("row", F.col("before") + starts)
    parts = F.array_sort(F.collect_list(F.struct("block", "at", "value")))
    rows = numbered.groupBy("file", "row").agg(F.array_join(parts["value"], "\n").alias("value"))
    return rows.where((F.col("row") > int(header)) & (F.col("value") != ""))


def write_single_csv(df: DataFrame, target_file: str, sep: str = ",") -> str:
    """Write exactly one CSV file with one header line at ``target_file``.

    The rows are written in parallel as header-less parts into a new staging
    folder beside the target (named after it, with a random suffix); then
    the header and the parts, in order, are streamed into the target through
    the Hadoop ``FileSystem`` of the JVM, holding one copy buffer at a time
    (no rows pass through Python or a single task).  The input is never
    deleted; the staging folder, made by this call, is removed after the copy.
    """
    import uuid

    spark = df.sparkSession
    _guard_target(spark, df, target_file)
    if path_exists(spark, target_file):
        raise ValueError(f"{target_file} exists")
    parent, _, name = target_file.rstrip("/").rpartition("/")
    staging = f"{parent}/_{name}.parts-{uuid.uuid4().hex[:12]}"
    text = as_text_columns(df)
    (
        text.write.mode("errorifexists")
        .option("sep", sep)
        .option("header", False)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(staging)
    )
    header = sep.join(_csv_field(c, sep) for c in text.columns) + "\n"
    jvm = spark.sparkContext._jvm
    fs, target = _fs_path(spark, target_file)
    out = fs.create(target, False)
    try:
        out.write(bytearray(header.encode("utf-8")))
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        for part in data_files(spark, staging):
            pfs, pp = _fs_path(spark, part)
            stream = pfs.open(pp)
            try:
                jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, out, conf, False)
            finally:
                stream.close()
    finally:
        out.close()
    sfs, sp = _fs_path(spark, staging)
    sfs.delete(sp, True)
    return target_file


def _csv_field(value: str, sep: str) -> str:
    if any(ch in value for ch in (sep, '"', "\n", "\r")) or value != value.strip():
        return '"' + value.replace('"', '""') + '"'
    return value


def compact_files(
    spark: SparkSession, source: str, target: str, fmt: str, n_files: int, balanced: bool = True
) -> DataFrame:
    """Rewrite the files at ``source`` as exactly ``n_files`` files at ``target``.

    By default a round-robin repartition to ``n_files`` (an explicit count,
    which the adaptive planner keeps) balances rows across the output files.
    ``balanced=False`` merges input partitions without a shuffle
    (``coalesce``): cheaper, but file sizes follow the input layout and the
    count is at most ``n_files``.  The source is never deleted; a target
    equal to the source is refused.  Returns the compacted data read back.
    """
    if same_location(spark, source, target):
        raise ValueError("target must differ from the source")
    df = spark.read.format(fmt).load(source)
    merged = df.repartition(n_files) if balanced else df.coalesce(n_files)
    merged.write.mode("errorifexists").format(fmt).save(target)
    return spark.read.schema(df.schema).format(fmt).load(target)


def write_partitioned(
    df: DataFrame, path: str, cols: Sequence[str], mode: str = "append", writers: int | None = None
) -> None:
    """Append ``df`` under ``col=value`` folders, one file per partition value per write.

    Rows are first hash-partitioned by the partition columns into
    ``writers`` tasks (default: the session's shuffle partitions), so each
    value is written by exactly one task and the folders are written in
    parallel; the explicit count keeps adaptive execution from merging the
    writer tasks of a small input into one.  A very hot value makes one large
    file; set ``maxRecordsPerFile`` on the writer where file size matters
    more than the file count.
    """
    n = writers or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df.repartition(n, *cols).write.mode(mode).partitionBy(*cols).parquet(path)
