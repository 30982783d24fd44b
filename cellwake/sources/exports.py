"""Read and parse probe export files: CSV or JSON lines, many of them malformed.

Spark's built-in CSV and JSON readers are too lenient for quarantining bad records: they coerce
dates to timestamps and numbers to strings, and ignore trailing content after an object. Files are
therefore read as text and each field is validated against the declared record schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwake.sources import workspace
from cellwake.sources.schemas import RECORD_COLUMNS

ID_COLUMNS = ("record_id", "user_id", "cell_id")

# A CSV field is either quoted, with embedded quotes doubled, or extends to the next comma.
# Possessive quantifiers prevent backtracking, so matching stays linear in the line length.
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|(?!")[^,]*+)'
_CSV_LINE_PATTERN = r"\A" + ",".join([_CSV_FIELD_PATTERN] * len(RECORD_COLUMNS)) + r"\z"
_CSV_HEADER_PATTERN = (
    r"\A" + ",".join(f'(?:{name}|"{name}")' for name in RECORD_COLUMNS) + r"\z"
)
_JSON_RECORD_SCHEMA = (
    "STRUCT<" + ", ".join(f"{name}: VARIANT" for name in RECORD_COLUMNS) + ">"
)
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)\z"
)
_HASHED_NAME_PATTERN = r"\A~[0-9a-f]{64}\z"
# Escaping can triple the length of a name, and file systems limit names to 255 bytes.
_MAX_NAME_BYTES = 80


def encode_folder_name(file_name: Column) -> Column:
    """Return an export's partition folder name: its file name, hashed if too long or hash-like.

    In a hashed folder, every line is prefixed with the URL-encoded original name and a space.
    """
    needs_hash = (F.octet_length(file_name) > _MAX_NAME_BYTES) | file_name.rlike(
        _HASHED_NAME_PATTERN
    )
    return F.when(needs_hash, F.concat(F.lit("~"), F.sha2(file_name, 256))).otherwise(
        file_name
    )


def _export_metadata_columns() -> list[Column]:
    """Return the ``file_name``, ``fmt`` and ``landed_ts`` columns of each input file's export.

    An export is either a single file, whose extension determines its format, or a folder of part
    files under ``fmt=.../file_name=...``.
    """
    path = F.col("_metadata.file_path")

    def percent_decode(encoded: Column) -> Column:
        return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))

    def extract_partition_value(key: str) -> Column:
        # The value is escaped twice: once as a partition folder name and once as a URI.
        value = percent_decode(
            percent_decode(F.regexp_extract(path, f".*/{key}=([^/]*)/", 1))
        )
        value = F.when(value == "__HIVE_DEFAULT_PARTITION__", "").otherwise(value)
        return F.when(path.rlike("/fmt=[^/]*/file_name=[^/]*/[^/]*$"), value)

    file_name = percent_decode(F.col("_metadata.file_name"))
    extension = F.lower(F.regexp_extract(file_name, r"\.(\w+?)(\.gz|\.bz2|\.zst)?$", 1))
    return [
        F.coalesce(extract_partition_value("file_name"), file_name).alias("file_name"),
        F.coalesce(extract_partition_value("fmt"), extension).alias("fmt"),
        F.col("_metadata.file_modification_time").alias("landed_ts"),
    ]


def list_exports(spark: SparkSession, folder: str) -> DataFrame:
    """List export files under ``folder`` without opening them; parts use their partition name."""
    files_df = spark.read.load(folder, format="binaryFile", recursiveFileLookup=True)
    return files_df.select(*_export_metadata_columns())


def read_export_lines(
    spark: SparkSession, folder: str, stream: bool = False, line_sep: str | None = None
) -> DataFrame:
    """Read the exports under ``folder`` as one ``raw_line`` per row, with export metadata."""
    if stream:
        workspace.ensure_folder(spark, folder)
    reader = spark.readStream if stream else spark.read
    lines_df = reader.text(folder, lineSep=line_sep, recursiveFileLookup=True)
    name_and_line = F.when(
        F.col("file_name").rlike(_HASHED_NAME_PATTERN), F.split("raw_line", " ", 2)
    )
    return lines_df.select(
        *_export_metadata_columns(), F.col("value").alias("raw_line")
    ).withColumns(
        {
            "file_name": F.coalesce(
                F.try_url_decode(F.get(name_and_line, 0)), "file_name"
            ),
            "raw_line": F.coalesce(F.get(name_and_line, 1), "raw_line"),
        }
    )


def _parse_csv_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if its quoting is malformed."""

    def unquote(field: Column) -> Column:
        inner = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), inner).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit("," + _CSV_FIELD_PATTERN)
    )
    simple_split = F.when(~line.contains('"'), F.split(line, ","))
    return simple_split.when(
        line.rlike(_CSV_LINE_PATTERN), F.transform(raw_fields, unquote)
    )


def _parse_json_with_hash(line: Column) -> Column:
    """Parse the line and its hash as a two-element JSON array, to detect trailing content.

    The parser stops after the first value. The hash is the second element only if the line
    contains exactly one JSON value.
    """
    return F.try_parse_json(
        F.concat(F.lit("["), line, F.lit(","), F.xxhash64(line), F.lit("]"))
    )


def _split(lines_df: DataFrame) -> DataFrame:
    """Add the five fields as strings, plus ``fits`` (well-formed) and ``typed`` (valid types)."""
    line = F.col("raw_line")
    is_csv = F.col("fmt") == "csv"
    is_json = F.col("fmt") == "json"
    is_single_value = F.try_variant_get("json", "$[1]", "long") == F.xxhash64(line)
    members = F.try_variant_get("json", "$[0]", _JSON_RECORD_SCHEMA)
    has_valid_types, string_cols = F.lit(True), {}
    for i, name in enumerate(RECORD_COLUMNS):
        csv_field = F.get("fields", i)
        json_field = F.col("members")[name]
        expected_type = "BIGINT" if name in ID_COLUMNS else "STRING"
        has_valid_types &= json_field.isNull() | F.schema_of_variant(json_field).isin(
            "VOID", expected_type
        )
        string_cols[name] = F.when(csv_field != "", csv_field).otherwise(
            json_field.try_cast("string")
        )
    is_well_formed = F.size("fields").eqNullSafe(len(RECORD_COLUMNS)) | F.isnotnull(
        "members"
    )
    return (
        lines_df.withColumn("json", F.when(is_json, _parse_json_with_hash(line)))
        .withColumn("members", F.when(is_single_value, members))
        .withColumn("fields", F.when(is_csv, _parse_csv_fields(line)))
        .withColumns({"fits": is_well_formed, "typed": has_valid_types, **string_cols})
    )


def _strict_cast(col_name: str, pattern: str, to_type: str) -> Column:
    return F.when(F.col(col_name).rlike(pattern), F.col(col_name).try_cast(to_type))


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse raw lines, adding the record columns, a ``status`` and a rejection ``reason``.

    The status is ``skipped`` for blank lines and CSV headers, ``rejected`` for lines that do not
    parse to a correctly typed record with a ``record_id``, and ``accepted`` otherwise. For
    duplicate JSON keys the last value is used; this function configures the session to allow them.
    """
    lines_df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    line = F.col("raw_line")
    parsed_cols = {
        name: _strict_cast(name, _INTEGER_PATTERN, "long") for name in ID_COLUMNS
    }
    parsed_cols["ts"] = _strict_cast("ts", _TIMESTAMP_PATTERN, "timestamp")
    reason = (
        F.when(~F.col("fmt").isin("csv", "json"), "unknown_format")
        .when(~F.col("fits"), "malformed")
        .when(~F.col("typed"), "wrong_type")
        .when(F.isnull("record_id"), "no_record_id")
    )
    for name, value in parsed_cols.items():
        reason = reason.when(F.isnotnull(name) & value.isNull(), f"bad_{name}")
    is_header = (F.col("fmt") == "csv") & line.rlike(_CSV_HEADER_PATTERN)
    is_skipped = line.isNull() | (F.trim(line) == "") | is_header
    status = (
        F.when(is_skipped, "skipped")
        .when(F.isnull("reason"), "accepted")
        .otherwise("rejected")
    )
    return (
        _split(lines_df)
        .withColumns({"reason": F.when(~is_skipped, reason), **parsed_cols})
        .select(*lines_df.columns, *RECORD_COLUMNS, status.alias("status"), "reason")
    )
