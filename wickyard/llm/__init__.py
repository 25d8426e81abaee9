"""Training data preparation for language models: scoring, filtering, deduplication, redaction, tokenization, packing.

The rest of the library does not depend on this subpackage.
"""
