"""Extract the main text of web pages, removing boilerplate with a minimum cut over text blocks."""

from hourlake.llm.html_text.classifier import BlockClassifier
from hourlake.llm.html_text.extraction import learn_block_classifier, main_text

__all__ = ["BlockClassifier", "learn_block_classifier", "main_text"]
