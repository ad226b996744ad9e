"""Read and write WARC web archives, and assemble their records into captures."""

from gradecast.llm.warc.assembly import assemble_captures, resolve_revisits
from gradecast.llm.warc.reader import read_records
from gradecast.llm.warc.writer import write_archives

__all__ = ["assemble_captures", "read_records", "resolve_revisits", "write_archives"]
