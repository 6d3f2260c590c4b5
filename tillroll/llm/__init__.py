"""Text corpus preparation for language model training: filtering, deduplication, tokenization and packaging.

Nothing else in the library depends on this subpackage. Unless an operator documents otherwise, null text is treated as
empty, empty input produces an empty result, unreferenced columns are ignored or passed through, and output columns
overwrite existing columns of the same name.
"""
