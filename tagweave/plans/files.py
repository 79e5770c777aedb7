"""Jobs over raw uploaded files and file outputs.

Uploads are parsed once per file (see :mod:`tagweave.sources.uploads`); the
jobs below project, explode and aggregate the parsed struct in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagweave.operators import reshape
from tagweave.operators.annotate import extract_entities, spread, spread_by
from tagweave.operators.labels import label_column_name
from tagweave.plans.annotation import FILE_LABELS, PATTERN_LABELS, DEFAULT_THRESHOLD, pattern_extractor
from tagweave.session import scratch_path, staged
from tagweave.sinks.csv import read_csv, write_csv
from tagweave.sinks.folders import make_output_folders, output_folder, write_per_file
from tagweave.sinks.xlsx import exported_file, read_sheet_columns, read_xlsx_folder, truncate_texts, write_fitted_workbooks, write_xlsx
from tagweave.sources import uploads as U
from tagweave.sources.tables import read_table

FILE_THRESHOLD = 0.3
TYPED_COLUMNS = ["date", "id", "rating", "text"]


def uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "uploads")


def parsed_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.parse_uploads(uploads(spark, data_dir))


def _csv_only(df: DataFrame) -> DataFrame:
    return df.where(U.extension_format(F.col("file_name")) == "csv")


def read_by_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reader chosen from each upload's last extension, lower-cased; content untouched."""
    fmt = U.extension_format(F.col("file_name"))
    return uploads(spark, data_dir).select(
        "upload_id", "file_name", fmt.alias("format"),
        F.when(fmt.isNotNull(), F.lit("ok")).otherwise(F.lit("unsupported extension")).alias("status"))


READ_BY_EXTENSION_SQL = r"""
SELECT upload_id, file_name,
  CASE WHEN lower(regexp_extract(file_name, '\.([^.]*)$', 1)) IN ('csv', 'xlsx')
       THEN lower(regexp_extract(file_name, '\.([^.]*)$', 1)) END AS format,
  CASE WHEN lower(regexp_extract(file_name, '\.([^.]*)$', 1)) IN ('csv', 'xlsx')
       THEN 'ok' ELSE 'unsupported extension' END AS status
FROM uploads
"""


def csv_strict_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict scan: valid UTF-8, comma, every record as wide as the header."""
    p = _csv_only(parsed_uploads(spark, data_dir))
    n = F.col("parsed.strict_rows")
    return p.select("upload_id", F.when(n.isNotNull(), F.lit("ok")).otherwise(F.lit("failed")).alias("status"),
                    n.alias("n_rows"))


def csv_encoding_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTF-8 (with or without a byte-order mark) or Latin-1, and the first header field."""
    p = _csv_only(parsed_uploads(spark, data_dir))
    return p.select("upload_id", F.col("parsed.encoding").alias("encoding"),
                    F.col("parsed.had_bom").alias("had_bom"), F.col("parsed.first_column").alias("first_column"))


def csv_delimiter_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detected delimiter and header width of every CSV upload."""
    p = _csv_only(parsed_uploads(spark, data_dir))
    return p.select("upload_id", F.col("parsed.delimiter").alias("delimiter"),
                    F.col("parsed.n_columns").alias("n_columns"))


def _csv_records(spark: SparkSession, data_dir: str, pad: bool = True) -> DataFrame:
    return U.records_long(_csv_only(parsed_uploads(spark, data_dir)), pad=pad)


def csv_lenient_typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of CSV uploads with header id, text, date, rating, typed; misfit cells null."""
    recs = _csv_records(spark, data_dir).where(
        F.array_sort(F.col("header")) == F.array(*[F.lit(c) for c in TYPED_COLUMNS]))
    id_s, date_s, rating_s = U.column_value("id"), U.column_value("date"), U.column_value("rating")
    day = F.regexp_extract(date_s, r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?: [0-9]{1,2}:[0-9]{2}(?::[0-9]{2}(?:[.][0-9]+)?)?)?$", 1)
    return recs.select(
        "upload_id", "row_index",
        F.when(id_s.rlike("^[0-9]+$"), id_s.try_cast("int")).alias("id"),
        U.column_value("text").alias("text"),
        F.when(day != "", day.try_cast("date")).alias("date"),
        F.when(rating_s.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), rating_s.try_cast("double")).alias("rating"))


def csv_all_strings_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of CSV uploads with id and text columns, every cell as read."""
    recs = _csv_records(spark, data_dir).where(
        F.array_contains("header", "id") & F.array_contains("header", "text"))
    return recs.select("upload_id", "row_index", U.column_value("id").alias("id"),
                       U.column_value("text").alias("text"))


def csv_skip_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records no wider than the header, padded; row_index keeps gaps of dropped ones."""
    recs = _csv_records(spark, data_dir).where(F.col("n_fields") <= F.size("header"))
    return recs.select("upload_id", "row_index", F.size("header").alias("n_header"), "values")


def xlsx_first_sheet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank cells of the first sheet of every XLSX upload, as stored."""
    p = parsed_uploads(spark, data_dir).where(U.extension_format(F.col("file_name")) == "xlsx")
    return p.select("upload_id", F.explode("parsed.cells").alias("c")).select(
        "upload_id", "c.row_no", "c.col_no", "c.value")


def unreadable_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """XLSX uploads that cannot be opened."""
    p = parsed_uploads(spark, data_dir)
    return p.where(F.col("parsed.reason") == "unreadable workbook").select("upload_id", "file_name")


def read_upload_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """One long table of cells of every readable upload: row, column, column name, value."""
    recs = U.records_long(parsed_uploads(spark, data_dir))
    cells = recs.select("upload_id", "row_index", "header", F.posexplode("values").alias("_i", "value"))
    return cells.select("upload_id", "row_index", (F.col("_i") + 1).cast("int").alias("column_index"),
                        F.element_at("header", (F.col("_i") + 1).cast("int")).alias("column_name"), "value")


def _failure() -> Column:
    """Why a parsed upload cannot be annotated; null if it can."""
    header = F.coalesce(F.col("parsed.header"), F.array().cast("array<string>"))
    return (F.when(F.col("parsed.format").isNull(), F.lit("unsupported extension"))
            .when(F.col("n_bytes") == 0, F.lit("empty file"))
            .when(F.col("parsed.reason") == "unreadable workbook", F.lit("unreadable workbook"))
            .when(~F.array_contains(header, "text"), F.lit("no text column")))


def upload_status(parsed: DataFrame) -> DataFrame:
    """Per upload: ok or failed, the first reason, and the data row count when ok."""
    reason = _failure()
    return parsed.select(
        "upload_id", "file_name", F.when(reason.isNull(), F.lit("ok")).otherwise(F.lit("failed")).alias("status"),
        reason.alias("reason"),
        F.when(reason.isNull(), F.size("parsed.records").cast("long")).alias("n_rows"))


def upload_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every upload could be read and annotated, with the reason when not."""
    return upload_status(parsed_uploads(spark, data_dir))


def annotate_uploads(parsed: DataFrame, extractor, labels: list[str], threshold: float) -> DataFrame:
    """Data rows of readable uploads with a 'text' column, annotated, one column per label."""
    recs = U.records_long(parsed.where(_failure().isNull()))
    rows = recs.select("upload_id", "file_name", "row_index", U.column_value("text").alias("text"))
    ann = extract_entities(rows, "text", extractor, labels, threshold)
    return reshape.to_wide(ann, "entities", labels)


def annotate_files(files: DataFrame, extractor, labels: list[str], threshold: float, output_dir: str) -> DataFrame:
    """Annotate the text column of every readable file and keep outputs and failures per file.

    ``files`` holds (upload_id, file_name, content) rows: the uploads table,
    or files on storage from :func:`tagweave.sources.files.read_file_set`.
    Each file's annotated rows go to ``<stem>_entities_output`` below
    ``output_dir`` as CSV (an empty folder for a file without rows), and a
    status row per file (ok, or failed with its reason) to
    ``output_dir/_status``; a failed file never stops the others.  Files are
    parsed once and texts annotated once; both tables are staged.  Returns the
    annotated rows.
    """
    parsed = staged(U.parse_uploads(files), "parsed-files")
    out = staged(annotate_uploads(parsed, extractor, labels, threshold), "annotated-files")
    write_per_file(out, "file_name", output_dir)
    status = upload_status(parsed)
    make_output_folders(status.where("status = 'ok' and n_rows = 0"), "file_name", output_dir)
    status.write.mode("overwrite").parquet(output_dir.rstrip("/") + "/_status")
    return out


def annotate_file_set(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every readable upload's text column annotated with the file pattern labels.

    Outputs and status rows are written below ``output_dir``, or a fresh
    folder below the checkpoint root (see :func:`annotate_files`).
    """
    target = output_dir or scratch_path(spark, "file-set")
    return annotate_files(uploads(spark, data_dir), pattern_extractor(spark, data_dir), FILE_LABELS,
                          FILE_THRESHOLD, target)


def outputs_per_source_file(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Annotated posts written into one folder per source file, named after its stem."""
    df = spread_by(read_table(spark, data_dir, "posts"), "source_file", "post_id")
    ext = pattern_extractor(spark, data_dir)
    ann = reshape.to_wide(extract_entities(df, "text", ext, PATTERN_LABELS, DEFAULT_THRESHOLD), "entities",
                          PATTERN_LABELS)
    target = output_dir or scratch_path(spark, "outputs-per-source-file")
    summary = write_per_file(ann, "source_file", target)
    return summary.select("source_file", "folder", "n_rows")


__all__ = ["annotate_file_set", "output_folder"]


# --------------------------------------------------------------------------
# Round trips and file folders
# --------------------------------------------------------------------------

def csv_roundtrip_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV to ``path`` and read it back with the same schema."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema)


def xlsx_roundtrip_table(pairs: DataFrame, path: str) -> DataFrame:
    """Export (post_id, text) to workbooks under ``path`` and read them back.

    Texts over the cell limit are cut and flagged in a ``truncated`` column
    written alongside them.
    """
    flagged = truncate_texts(pairs, ["text"], flag="truncated")
    write_xlsx(flagged, path, text_columns=["text"])
    schema = T.StructType([T.StructField("post_id", T.LongType()), T.StructField("text", T.StringType()),
                           T.StructField("truncated", T.BooleanType())])
    return read_xlsx_folder(pairs.sparkSession, path, schema)


def annotate_csv_folder(spark: SparkSession, data_dir: str, input_dir: str, output_dir: str | None = None,
                        labels: list[str] | None = None, threshold: float = FILE_THRESHOLD) -> DataFrame:
    """Annotate every row of the CSV files under ``input_dir`` with the file pattern labels.

    Files are laid out one folder per source file (``source_file=<name>``), so
    the source file comes from partition discovery.  With ``output_dir``,
    each file's annotated rows are written as CSV and as XLSX into
    ``<stem>_entities_output``, both from one staged table, and the rows whose text was cut into ``cut``.
    """
    labels = labels or FILE_LABELS
    schema = "post_id bigint, ingested_at timestamp, text string"
    rows = spread_by(read_csv(spark, input_dir, schema, basePath=input_dir), "source_file", "post_id")
    ann = extract_entities(rows, "text", pattern_extractor(spark, data_dir), labels, threshold)
    out = reshape.to_wide(ann, "entities", labels).select(
        "source_file", "post_id", "ingested_at", "text", *[label_column_name(l) for l in labels])
    if output_dir:
        out = staged(out, "annotated-rows")
        write_per_file(out, "source_file", output_dir + "/csv")
        cut = write_xlsx(out.withColumn("_folder", output_folder(F.col("source_file"))).drop("source_file"),
                         output_dir + "/xlsx", folder_column="_folder")
        cut.write.parquet(output_dir + "/cut")
    return out


def export_fitted_workbooks(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Each source file's annotated posts as workbooks with readable columns; returns what the columns hold, read back.

    The workbooks lie below ``output_dir/workbooks``; ``output_dir/cut`` has the rows whose text was cut.
    """
    out = output_dir or scratch_path(spark, "fitted-workbooks")
    posts = spread(read_table(spark, data_dir, "posts").select("source_file", "post_id", "text"))
    found = extract_entities(posts, "text", pattern_extractor(spark, data_dir), PATTERN_LABELS, DEFAULT_THRESHOLD)
    rows = staged(reshape.to_wide(found, "entities", PATTERN_LABELS), "fitted-rows")
    write_fitted_workbooks(rows, "source_file", f"{out}/workbooks").write.parquet(f"{out}/cut")
    return read_sheet_columns(spark, f"{out}/workbooks").groupBy(
        exported_file("path").alias("source_file"), "column_no", "column_name").agg(
        F.sum("n_rows").alias("n_rows"), F.max("longest").alias("longest"), F.max("width").alias("width"))
