"""Main text extraction for web pages."""

from tableferry.llm.extraction.extractor import extract_main_text, train_extractor
from tableferry.llm.extraction.layouts import practice_pages

__all__ = ["extract_main_text", "practice_pages", "train_extractor"]
