"""Text preprocessing for language model training: filtering, deduplication, formatting, packing and output.

The text operators take a DataFrame with ``doc_id bigint`` and ``text string``. Other columns are passed through
or ignored, and output columns overwrite input columns of the same name. Null text is treated as an empty string.
"""
