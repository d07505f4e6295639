"""Text preprocessing for language model training: scoring, deduplication, mixing and tokenization.

Documents are rows with an integer ``doc_id`` and a ``text`` column. A *word* is a sequence of
characters other than ASCII whitespace. Every operator processes full texts, returns no rows for
empty input, and reads only its documented columns. When an operator passes other columns through,
its output columns overwrite any input columns of the same name.
"""
