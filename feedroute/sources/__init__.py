"""Sources: table scans, file streams and small literal inputs."""

from feedroute.sources.inline import SAMPLE_VALUES, WORDS, inline_mapping, inline_values
from feedroute.sources.schemas import (
    ARCHIVE_SCHEMA,
    FRAME_SCHEMA,
    LABEL_SCHEMA,
    MESSAGE_SCHEMA,
    OUTPUT_SCHEMA,
    same_columns,
)
from feedroute.sources.streams import SOURCE_FILE, check_batch_files, file_stream, message_bodies, table_stream
from feedroute.sources.tables import check_each_file, data_files, parquet_path, scan_table, strict_options

__all__ = [
    "ARCHIVE_SCHEMA",
    "FRAME_SCHEMA",
    "LABEL_SCHEMA",
    "MESSAGE_SCHEMA",
    "OUTPUT_SCHEMA",
    "SAMPLE_VALUES",
    "SOURCE_FILE",
    "WORDS",
    "check_batch_files",
    "check_each_file",
    "data_files",
    "file_stream",
    "inline_mapping",
    "inline_values",
    "message_bodies",
    "parquet_path",
    "same_columns",
    "scan_table",
    "strict_options",
    "table_stream",
]
