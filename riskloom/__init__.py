"""Riskloom uses Spark to transform security tool exports into conformed findings and checks."""

from riskloom.ingest.core import Ingest
from riskloom.ingest.files import read_csv_export, read_json_lines, read_reports
from riskloom.ingest.in_parts import FileIngest
from riskloom.ingest.store import UploadStore
from riskloom.ingest.validated import ValidatedStore
from riskloom.session import build_session
from riskloom.sources.files import as_uploads, files_as_uploads, list_files

__all__ = [
    "FileIngest",
    "Ingest",
    "UploadStore",
    "ValidatedStore",
    "as_uploads",
    "build_session",
    "files_as_uploads",
    "list_files",
    "read_csv_export",
    "read_json_lines",
    "read_reports",
]
