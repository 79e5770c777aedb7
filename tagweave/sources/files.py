"""Files on storage: choose the reader from the extension, and read many at once.

* :func:`read_path` reads one table from a ``.parquet``, ``.csv`` or
  ``.xlsx`` path (extension compared in lower case; anything else raises).
* :func:`read_csv_file` reads CSV files with one of four row policies:
  ``strict`` (a malformed record fails the job), ``lenient`` (a given
  schema, misfit cells null, surplus fields cut), ``strings`` (every column
  as text, no inference) and ``skip_bad`` (records with surplus fields
  dropped, short ones padded).
* :func:`read_file_set` loads every file under a folder with the
  ``binaryFile`` source as (upload_id, file_name, content) rows, so the
  upload jobs (encoding and delimiter detection, status per file,
  annotation per file) apply to files on storage unchanged.
"""

from __future__ import annotations

import os
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagweave.session import ship_package, staged
from tagweave.sinks.csv import READ_OPTIONS
from tagweave.sources.uploads import DELIMITERS, parsed

CSV_POLICIES = ("strict", "lenient", "strings", "skip_bad")


class UnsupportedFileError(ValueError):
    """A path whose extension no reader handles."""


def extension(path: str) -> str:
    base = os.path.basename(path.rstrip("/"))
    return base.rsplit(".", 1)[1].lower() if "." in base else ""


def read_csv_file(spark: SparkSession, path: str, policy: str = "lenient", schema: T.StructType | str | None = None,
                  sep: str = ",", encoding: str = "UTF-8") -> DataFrame:
    """CSV files with a header, double-quote quoting and quoted line breaks."""
    if policy not in CSV_POLICIES:
        raise ValueError(f"policy must be one of {CSV_POLICIES}")
    opts = dict(READ_OPTIONS)
    opts.update({"sep": sep, "encoding": encoding, "nullValue": ""})
    reader = spark.read.options(**opts)
    if policy == "strict":
        reader = reader.option("mode", "FAILFAST")
        return (reader.schema(schema) if schema else reader.option("inferSchema", "true")).csv(path)
    if policy == "strings":
        return reader.option("inferSchema", "false").csv(path)
    if policy == "lenient":
        return (reader.schema(schema) if schema else reader.option("inferSchema", "true")).csv(path)
    if schema is None:
        raise ValueError("skip_bad needs the schema of the header's columns")
    st = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    # One column too many: records without it are the ones that misfit, and are kept as _record.
    wide = T.StructType([*st.fields, T.StructField("_surplus", T.StringType()), T.StructField("_record", T.StringType())])
    rows = reader.option("columnNameOfCorruptRecord", "_record").schema(wide).csv(path)
    separators = F.regexp_count(F.regexp_replace("_record", '"[^"]*"', ""), F.lit(re.escape(sep)))
    return rows.where(F.col("_surplus").isNull() & (separators < len(st.fields))).drop("_surplus", "_record")


def detect_csv(spark: SparkSession, path: str) -> dict[str, str]:
    """Encoding and delimiter of CSV files, as options of :func:`read_csv_file`.

    The encoding is UTF-8 if every line is valid, else Latin-1.  The delimiter
    is the first of comma, semicolon, pipe and tab in the header; else space
    if all records then have as many fields as the header; else comma.
    """
    lines = spark.read.text(path)
    encoding = "UTF-8" if lines.where(~F.is_valid_utf8("value")).isEmpty() else "ISO-8859-1"
    records = spark.read.options(**{**READ_OPTIONS, "header": "false", "encoding": encoding})
    for sep in DELIMITERS:
        if len(records.option("sep", sep).csv(path).columns) > 1:
            return {"sep": sep, "encoding": encoding}
    fields = records.option("sep", " ").csv(path).columns
    if len(fields) > 1:
        schema = ", ".join(f"{c} string" for c in [*fields, "_record"])
        misfits = records.option("columnNameOfCorruptRecord", "_record").schema(schema).csv(path)
        if misfits.where(F.col("_record").isNotNull()).first() is None:
            return {"sep": " ", "encoding": encoding}
    return {"sep": ",", "encoding": encoding}


def read_file_set(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """Every file below ``folder`` as (upload_id, file_name, path, content).

    upload_id is a 64-bit hash of the full path, stable across runs.  Empty
    files are included (with empty content) so that they are reported.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(folder).select("path", "content")
    empty = _empty_files(spark, folder, glob)
    if empty:
        files = files.unionByName(spark.createDataFrame([(p, b"") for p in empty], "path string, content binary"))
    return files.select(F.xxhash64("path").alias("upload_id"),
                        F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"), "path", "content")


def _empty_files(spark: SparkSession, folder: str, glob: str | None) -> list[str]:
    """Paths of zero-length files below ``folder``, which Spark's file scans skip.

    Listing is metadata only, done where Spark lists files for any scan.
    """
    import fnmatch

    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = []
    it = fs.listFiles(root, True)
    while it.hasNext():
        st = it.next()
        name = st.getPath().getName()
        if st.getLen() == 0 and not name.startswith((".", "_")) and (glob is None or fnmatch.fnmatch(name, glob)):
            out.append(st.getPath().toString())
    return out


def read_xlsx_file(spark: SparkSession, path: str) -> DataFrame:
    """The first sheet of one workbook as a table: first row header, cells as stored, all text."""
    from tagweave.sources.uploads import parse_uploads, records_long

    parsed = parse_uploads(read_file_set(spark, path))
    status = parsed.select("parsed.status", "parsed.reason", "parsed.header").first()
    if status is None or status.status != "ok":
        raise UnsupportedFileError(f"{path}: {status.reason if status else 'no such file'}")
    header = [h if h is not None else f"_c{i}" for i, h in enumerate(status.header)]
    rows = records_long(parsed)
    return rows.select(*[F.col("values")[i].alias(h) for i, h in enumerate(header)])


def read_path(spark: SparkSession, path: str, **csv_options) -> DataFrame:
    """One table from a path, by its extension.

    The encoding and delimiter of CSV files are detected where not given.
    """
    ext = extension(path)
    if ext == "parquet":
        return spark.read.parquet(path)
    if ext == "csv":
        if not {"sep", "encoding"} <= csv_options.keys():
            csv_options = {**detect_csv(spark, path), **csv_options}
        return read_csv_file(spark, path, **csv_options)
    if ext == "xlsx":
        return read_xlsx_file(spark, path)
    raise UnsupportedFileError(f"unsupported extension: {path}")


#: Names of a column with texts to annotate, in lower case.
TEXT_COLUMNS = ("text", "comment", "body", "message text")


def combine_csv_folder(spark: SparkSession, folder: str, text_names: Sequence[str] = TEXT_COLUMNS,
                       id_name: str = "id") -> tuple[DataFrame, DataFrame]:
    """All CSV files below a folder as one table of texts, and a report of the files.

    Encoding and delimiter are detected for each file, and columns are found by name, so files may differ in
    both and in the order of their columns.  A quote that is never closed runs to the end of its file.

    The table has path, row_index (from 1), id and text.  The text comes from the leftmost column whose
    name, lower-cased and without white space around it, is one of ``text_names``; the id from the leftmost one
    named exactly ``id_name``, as written, null without one.  An empty field is null, a quoted one ''.
    The report has path, status, reason, encoding, delimiter, text_column and n_rows: empty files and files
    without a text column are failed and give no rows.

    Files are parsed once and staged; each has to fit into a task.
    """
    ship_package(spark)
    files = read_file_set(spark, folder, glob="*.[cC][sS][vV]")
    found = files.select("path", parsed("file_name", "content", quote_to_end=True).alias("file"))
    bare = F.transform("file.header", lambda name: F.lower(F.regexp_replace(
        F.coalesce(name, F.lit("")), r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", "")))
    places = F.filter(F.transform(bare, lambda name, i: F.when(name.isin(*text_names), i)), lambda i: i.isNotNull())
    read = staged(found.withColumns({
        "text_at": F.get(places, F.lit(0)),
        "id_at": F.array_position("file.header", F.lit(id_name)).cast("int") - 1}), "csv-folder")
    rows = read.where("text_at is not null").select("path", "text_at", "id_at", F.posexplode("file.records").alias("at", "fields")).select(
        "path", (F.col("at") + 1).cast("long").alias("row_index"),
        F.when(F.col("id_at") >= 0, F.get("fields", F.col("id_at"))).alias("id"), F.get("fields", F.col("text_at")).alias("text"))
    usable = F.col("text_at").isNotNull()
    report = read.select(
        "path", F.when(usable, "ok").otherwise("failed").alias("status"),
        F.when(~usable, F.coalesce("file.reason", F.lit("no text column"))).alias("reason"),
        "file.encoding", "file.delimiter", F.get("file.header", F.col("text_at")).alias("text_column"),
        F.when(usable, F.size("file.records")).otherwise(0).cast("long").alias("n_rows"))
    return rows, report
