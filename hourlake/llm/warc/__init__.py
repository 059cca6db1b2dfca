"""Read and write WARC web archives (ISO 28500), uncompressed or with one gzip member per record."""

from hourlake.llm.warc.reader import read_archives, resolve_revisits
from hourlake.llm.warc.writer import write_archives

__all__ = ["read_archives", "resolve_revisits", "write_archives"]
