"""Near-duplicate line removal using an exact set-similarity join."""

from hourlake.llm.line_dedup.join import remove_similar_lines

__all__ = ["remove_similar_lines"]
