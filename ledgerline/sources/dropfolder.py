"""The CSV drop folder: listing, pending files, admission, header contract and records.

The folder arrives as a binary file listing, one row per file with its whole content
(``spark.read.format("binaryFile")`` gives exactly this). Each file is parsed inside the JVM
with regular expressions and higher-order array functions on its own row, so the work is
spread over files and no file passes through Python or the Spark driver. Files above the size
limit are rejected before they are parsed, which bounds the memory one row can need.

CSV rules: comma separator; a field that starts with a double quote may hold commas, line
breaks and doubled quotes (read as one quote); quotes inside other fields are plain text; LF or CRLF line ends; a leading byte-order mark is
dropped; the first record is the header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.schemas import INPUT_COLUMNS, MAX_FILE_BYTES, TEMPLATE_NAME

# One field. Only a quote at its start opens a quoted section, which runs to its closing quote
# or to the end of the text; quotes elsewhere are ordinary characters.
_FIELD = r'(?:"(?:[^"]++|"")*+(?:"[^,\n]*+|\z)|[^",\n][^,\n]*+|)'

# One record: fields up to a line feed or the end of the text.
_RECORD = rf"(?!\z)((?:{_FIELD},)*+{_FIELD})(?:\n|\z)"

_BOM = "﻿"

#: What identifies a file of the listing.
FILE_KEY = ["path", "length", "modification_time"]

REASONS = [
    "too_large",
    "bad_encoding",
    "no_header",
    "unclosed_quote",
    "extra_value",
    "missing_columns",
]


def file_name(folder: str) -> Column:
    """The part of ``path`` after the folder prefix."""
    return F.substring(F.col("path"), len(folder) + 1, 1 << 30)


def folder_files(files: DataFrame, folder: str) -> DataFrame:
    """Listing rows a load considers: top-level ``.csv`` files (any case), not the template."""
    folder = folder if folder.endswith("/") else folder + "/"
    name = file_name(folder)
    return files.where(
        F.col("path").startswith(folder)
        & ~name.contains("/")
        & F.lower(name).endswith(".csv")
        & (name != TEMPLATE_NAME)
    )


def drop_folder_listing(files: DataFrame, folder: str) -> DataFrame:
    """(path, length, modification_time) of the CSV files a load considers."""
    return folder_files(files, folder).select(*FILE_KEY)


def pending(files: DataFrame, manifest: DataFrame, folder: str) -> DataFrame:
    """Considered files (with content) that no manifest row names with the same identity.

    A file is identified by path, length and modification time, so a new file saved
    under an old name is pending again. Repeated manifest rows change nothing. The manifest is
    matched with the listing's keys alone, so however long it is, no contents are shuffled for it.
    """
    considered = folder_files(files, folder)
    return considered.join(_pending_keys(considered, manifest), FILE_KEY, "left_semi")


def _pending_keys(considered: DataFrame, manifest: DataFrame) -> DataFrame:
    return considered.select(*FILE_KEY).join(manifest.select(*FILE_KEY), FILE_KEY, "left_anti")


def pending_files(files: DataFrame, manifest: DataFrame, folder: str) -> DataFrame:
    """(path, length, modification_time) of pending files."""
    return _pending_keys(folder_files(files, folder), manifest)


def _split_records(body: Column) -> Column:
    """Records of a file body, without line ends; a final line feed ends the last record."""
    recs = F.regexp_extract_all(body, F.lit(_RECORD), 1)
    return F.transform(recs, lambda r: F.regexp_replace(r, r"\r\z", ""))


def _unquote(f: Column) -> Column:
    """A field's value: its quoted section, doubled quotes read as one, and what follows it."""
    inner = F.regexp_extract(f, r'\A"((?:[^"]++|"")*+)', 1)
    rest = F.regexp_extract(f, r'(?s)\A"(?:[^"]++|"")*+"(.*)\z', 1)
    return F.when(f.startswith('"'), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), rest)).otherwise(f)


def _split_fields(record: Column) -> Column:
    fields = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1)
    return F.transform(fields, _unquote)


def _body(content: Column) -> Column:
    """File content as text, without a leading byte-order mark (bytes kept as they are)."""
    text = content.cast("string")
    return F.when(text.startswith(_BOM), F.substring(text, 2, 1 << 30)).otherwise(text)


def parse_files(files: DataFrame, max_bytes: int = MAX_FILE_BYTES) -> DataFrame:
    """Judge and parse each file row.

    Adds ``reason`` (the first rejecting rule, NULL for an accepted file), ``header``
    (array of names) and ``rows`` (array of records, each an array of fields, the header
    excluded). Parsing only happens for files that pass the size, encoding and quote
    checks; the others get NULL arrays. Each stage is its own projection, so the decoded
    text and the parsed arrays are computed once per file.
    """
    staged = files.withColumn("_body", _body(F.col("content")))
    body = F.col("_body")
    quotes = F.length(body) - F.length(F.replace(body, F.lit('"'), F.lit("")))
    pre = (
        F.when(F.col("length") > max_bytes, "too_large")
        .when(~F.is_valid_utf8(body), "bad_encoding")
        .when(body == "", "no_header")
        .when(quotes % 2 == 1, "unclosed_quote")
    )
    staged = staged.withColumn("_pre", pre)
    staged = staged.withColumn(
        "_parsed",
        F.when(F.col("_pre").isNull(), F.transform(_split_records(body), _split_fields)),
    ).drop("_body")
    staged = staged.withColumns(
        {"header": F.get(F.col("_parsed"), 0), "rows": F.slice(F.col("_parsed"), 2, 1 << 30)}
    ).drop("_parsed")
    widest = F.aggregate(
        F.transform("rows", lambda r: F.size(r)), F.lit(0), lambda acc, x: F.greatest(acc, x)
    )
    required = F.array(*[F.lit(c) for c in INPUT_COLUMNS])
    missing = F.size(F.array_except(required, F.col("header"))) > 0
    reason = (
        F.when(F.col("_pre").isNotNull(), F.col("_pre"))
        .when(widest > F.size("header"), "extra_value")
        .when(missing, "missing_columns")
    )
    return staged.withColumn("reason", reason).drop("_pre")


def file_admission(parsed: DataFrame, keep: tuple[str, ...] = ("path",)) -> DataFrame:
    """(path, status, reason): 'accepted' with NULL reason, or 'rejected' and why."""
    status = F.when(F.col("reason").isNull(), "accepted").otherwise("rejected")
    return parsed.select(*keep, status.alias("status"), "reason")


def header_contract(files: DataFrame) -> DataFrame:
    """Required columns a file's header lacks and the extra names it has, both sorted.

    Covers files whose content is valid UTF-8 and has a first record, whatever their size.
    """
    staged = files.withColumn("_body", _body(F.col("content")))
    body = F.col("_body")
    first = F.regexp_extract(body, _RECORD, 1)
    header = _split_fields(F.regexp_replace(first, r"\r\z", ""))
    required = F.array(*[F.lit(c) for c in INPUT_COLUMNS])
    usable = staged.where(F.is_valid_utf8(body) & (body != ""))
    named = usable.select("path", header.alias("header"))
    return named.select(
        "path",
        F.array_sort(F.array_except(required, "header")).alias("missing_columns"),
        F.array_sort(F.array_except("header", required)).alias("extra_columns"),
    )


def csv_records(parsed: DataFrame) -> DataFrame:
    """One row per data record of each accepted file, the nine columns taken by name.

    record_no is 2 for the first data record and rises by one per record, however many
    lines it spans. Empty cells and cells missing from a short record are ''.
    """
    accepted_rows = F.when(F.col("reason").isNull(), F.col("rows"))
    exploded = parsed.select("path", "header", F.posexplode(accepted_rows).alias("pos", "fields"))
    cols = []
    for c in INPUT_COLUMNS:
        at = F.array_position(F.col("header"), c).cast("int")
        value = F.when(at > 0, F.try_element_at(F.col("fields"), at))
        cols.append(F.coalesce(value, F.lit("")).alias(c))
    return exploded.select(
        "path", (F.col("pos") + 2).cast("bigint").alias("record_no"), *cols
    )


def read_listing(spark, folder: str) -> DataFrame:
    """List a real drop folder as (path, modification_time, length, content).

    Uses Spark's ``binaryFile`` source, which reads the top level of the folder only; the
    folder rules (``.csv`` in any case, no template) are applied by ``folder_files``. Paths
    come back as URIs (for example ``file:/...``), so pass the folder in the same form to
    the functions above.
    """
    listing = spark.read.format("binaryFile").load(folder)
    return listing.select(
        "path",
        F.col("modificationTime").alias("modification_time"),
        "length",
        "content",
    )
