"""Small synthetic corpora and helpers for testing the text operators."""

import os
import random
import zlib

import numpy as np
import tokenizers
from pyspark.sql.functions import lit

from tallyhouse.runtime import create_literal_df

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = (
    "row",
    "found",
    "spans",
    "file",
    "count",
    "length",
    "node",
    "_salt",
    "_key_0",
    "_metadata",
    "a.b",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n ",
    "x",
    "It's  A\n\ntest,don't. 12,345.6 '.s",
    "a\u00a0 \u00a0b \u2003 c\u3000 d\u0085 e \x1c f\x0b g",
    "ΟΔΟΣ İstanbul e\u0301 \u0301. 日本語 の 😀 ÀÉ, à b",
    "end\n\n<|endoftext|>  <|startoftext|> <|ENDOFTEXT|> </s> <s>",
    "nul \0 byte\0\0 " + "z" * 300 + " " + "z" * 299 + "y",
)


def documents(spark, rows):
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    return create_literal_df(spark, "doc_id bigint, text string", list(rows))


def with_clashing_columns(df):
    """Add a constant column for each name in ``CLASHING_NAMES``."""
    return df.withColumns({name: lit("extra") for name in CLASHING_NAMES})


def make_random_text(seed, n_words, vocab_size=5000):
    """Generate a string of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def make_edge_case_rows():
    """Return rows covering edge-case texts, a very long text, a duplicate row, a duplicate ID and a null ID."""
    duplicates = [(21, "twice"), (21, "twice"), (21, "other")]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (20, make_random_text(0, 250_000)),
        *duplicates,
        (None, "no id"),
    ]


def reference_token_ids(vocab_file, texts):
    """Return the token IDs of each text, computed directly with the ``tokenizers`` library."""
    tokenizer = tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], vocab_file)
    )
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def ids_crc32(ids):
    """Return the CRC-32 checksum of the IDs encoded as little-endian 32-bit integers."""
    return zlib.crc32(np.array(ids, "<u4"))


def find_component_min_ids(edges):
    """Map each node to the minimum ID in its connected component, omitting the minimum nodes themselves."""
    parents = {}

    def find_root(node):
        while node in parents:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        if low != high:
            parents[high] = low
    return {node: find_root(node) for node in parents}
