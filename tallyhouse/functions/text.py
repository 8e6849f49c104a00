"""String matching expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column

from tallyhouse.functions.columns import as_column


def has_affixes(text: Column | str, prefix: str, suffix: str = "") -> Column:
    """Check for a prefix and suffix, ignoring case. Uses a regex to avoid making a lowercase copy of long strings."""
    suffix_lookahead = rf"(?=.*{re.escape(suffix)}\z)" if suffix else ""
    return as_column(text).rlike(rf"(?isu)\A{suffix_lookahead}{re.escape(prefix)}")
