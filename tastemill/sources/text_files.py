"""Read and write directories of input text files.

Each input is a plain file, or a ``file_name=<name>`` partition directory of part files when it is too
large for one task to write. Long names are split across nested directories: ``file_name_1=<more>``, etc.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Split on line feeds only, so a stray carriage return stays part of its line.
TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
BYTE_ORDER_MARK = "\ufeff"
EMPTY_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
MAX_NAME_CHARS_PER_FOLDER = 220
# File system limit on name length. Longer names are truncated and suffixed with their hash.
MAX_FILE_NAME_LENGTH = 255


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines under ``path`` as ``file_name, raw_line`` rows."""
    return _with_file_name(
        spark.read.format("text")
        .options(**TEXT_OPTIONS)
        .schema("value string")
        .load(path)
    )


def read_lines_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream ``file_name, raw_line`` rows from files as they arrive under ``path``."""
    return _with_file_name(
        spark.readStream.format("text")
        .options(**TEXT_OPTIONS)
        .schema("value string")
        .load(path)
    )


def write_lines(lines: DataFrame, path: str) -> None:
    """Write archived ``file_name, raw_line`` rows as text partitioned by file name, without shuffling the lines."""
    line = F.col("raw_line")
    # Readers strip a byte order mark at the start of a part file, so prepend a newline to preserve it.
    text = F.when(
        line.startswith(BYTE_ORDER_MARK), F.concat(F.lit("\n"), line)
    ).otherwise(line)
    name = F.col("file_name")
    name = F.when(
        F.length(name) > MAX_FILE_NAME_LENGTH,
        F.concat(name.substr(1, MAX_FILE_NAME_LENGTH), F.md5(name)),
    ).otherwise(name)
    # Use "~" instead of "%" so the name is not escaped again as a partition value or in a URI.
    escaped_name = _replace_literal(
        _replace_literal(F.url_encode(name), "*", "~2A"), "%", "~"
    )
    max_length = (
        lines.select("file_name")
        .distinct()
        .agg(F.max(F.length(escaped_name)))
        .first()[0]
        or 1
    )
    partition_cols = {
        f"file_name_{level}" if level else "file_name": escaped_name.substr(
            offset + 1, MAX_NAME_CHARS_PER_FOLDER
        )
        for level, offset in enumerate(range(0, max_length, MAX_NAME_CHARS_PER_FOLDER))
    }
    lines.select("file_name", text.alias("value")).withColumns(
        partition_cols
    ).write.partitionBy(*partition_cols).text(path)


def _with_file_name(df: DataFrame) -> DataFrame:
    path = F.col("_metadata.file_path")
    parent_dir = F.substring_index(F.substring_index(path, "/", -2), "/", 1)
    multipart_name = F.regexp_replace(
        F.substring_index(path, "/file_name=", -1), r"/file_name_\d+=|/[^/]*$", ""
    )
    escaped_name = F.when(
        parent_dir.startswith("file_name="), F.substring_index(parent_dir, "=", -1)
    )
    escaped_name = escaped_name.when(
        parent_dir.rlike(r"^file_name_\d+="), multipart_name
    )
    url_encoded_name = _replace_literal(
        _replace_literal(escaped_name, EMPTY_PARTITION_VALUE, ""), "~", "%"
    )
    name = F.url_decode(
        F.coalesce(
            url_encoded_name,
            _replace_literal(F.substring_index(path, "/", -1), "+", "%2B"),
        )
    )
    return df.select(name.alias("file_name"), F.col("value").alias("raw_line"))


def _replace_literal(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))
