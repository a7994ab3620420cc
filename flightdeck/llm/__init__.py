"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents (or vectors).
``jobs`` has one runnable function per operator."""
