"""Parse engineer notes and customer-care transcripts from (``path``, ``content``) file rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.functions import text
from cellwatch.operators.ranking import top_k

# Patterns for IDs in file names and for note headers. The header patterns are unanchored, keep
# trailing spaces, and capture the next line when a header is empty.
INCIDENT_ID_PATTERN = r"(INC-\d+)"
CALL_ID_PATTERN = r"(CALL-\d+)"
NOTE_HEADER_PATTERNS = {
    "engineer": r"ENGINEER:\s*(.+)",
    "region": r"REGION:\s*(.+)",
    "devices": r"DEVICES:\s*(.+)",
}


def _decode_files(files: DataFrame, feed: str) -> DataFrame:
    path = F.col("source_file")
    return (
        files.withColumnRenamed("path", "source_file")
        .withColumns(
            {
                "length": F.octet_length("content").cast("long"),
                "raw_text": text.decode_utf8(F.col("content")),
                "file_name": text.file_name(path),
                "file_date": text.extract_folder_date(path, feed),
            }
        )
        .filter(F.col("length") > 0)
        .drop("content")
    )


def parse_notes(
    files: DataFrame, headers: Mapping[str, str] = NOTE_HEADER_PATTERNS
) -> DataFrame:
    """Parse non-empty notes into text, date, incident ID and headers.

    A missing ID or header is returned as an empty string.
    """
    fields = {"incident_id": F.regexp_extract("file_name", INCIDENT_ID_PATTERN, 1)}
    fields |= {
        name: F.regexp_extract("raw_text", pattern, 1)
        for name, pattern in headers.items()
    }
    return _decode_files(files, "noc_notes").withColumns(fields)


def parse_transcripts(files: DataFrame) -> DataFrame:
    """Parse non-empty transcripts into text, date, size and call ID (empty string if missing)."""
    return (
        _decode_files(files, "transcripts")
        .withColumn("call_id", F.regexp_extract("file_name", CALL_ID_PATTERN, 1))
        .withColumnRenamed("length", "file_size_bytes")
    )


def searchable_notes(
    files: DataFrame, path_col: str = "path", content_col: str = "content"
) -> DataFrame:
    """Return ``path`` and ``text`` for note search: all ``.txt`` files, including empty ones."""
    return files.filter(F.col(path_col).endswith(".txt")).select(
        F.col(path_col).alias("path"),
        text.decode_utf8(F.col(content_col)).alias("text"),
    )


def preview_notes(notes: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` earliest notes with their headers and first 150 characters."""
    return _preview_documents(
        notes, ["incident_id", "engineer", "region", "file_date"], 150, k
    )


def preview_transcripts(transcripts: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` earliest transcripts with their size and first 200 characters."""
    return _preview_documents(
        transcripts, ["call_id", "file_date", "file_size_bytes"], 200, k
    )


def _preview_documents(
    documents: DataFrame, columns: list[str], max_chars: int, k: int
) -> DataFrame:
    preview = F.substring("raw_text", 1, max_chars).alias("text_preview")
    sort_cols = ["file_date", columns[0], "source_file"]
    return top_k(documents.select(*columns, preview, "source_file"), sort_cols, k).drop(
        "source_file"
    )
