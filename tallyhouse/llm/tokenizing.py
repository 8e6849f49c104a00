"""Text encoding with a pretrained tokenizer, calling its library only for pre-tokens missing from the worker's cache.

A pre-token is a span of text that the tokenizer encodes independently of its context, typically a word with
its leading whitespace. Pre-tokens are identified by 64-bit fingerprints.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import sentencepiece
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession

from tallyhouse.llm.hash_table import NOT_FOUND, HashTable
from tallyhouse.llm.slabs import TextChunk, Spans, concat_ranges, prefix_sums

# A worker's cache is cleared when it exceeds either limit, which caps it at about 50 MB.
CACHED_PRETOKENS = 1_390_000
MAX_CACHED_IDS = 1 << 23
PRETOKENS_PER_CALL = 2048

# Pre-tokenization regex of the BPE vocabularies that use an end-of-word suffix.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Steps that never read or merge across `split_pretokens` boundaries. The first pre-tokenizer must be a splitter.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_BYTE_MAPPERS = ({"type": "ByteLevel", "add_prefix_space": False},)

# Split between two bytes when the first one's split-after flags overlap the second one's delimiter flags.
_SPACE, _STOP = 1, 2
_DELIMITER_FLAGS = bytes(
    _SPACE * (byte in b" \t\n\r") + _STOP * (byte in b".,") for byte in range(256)
)
_SPLIT_AFTER_FLAGS = bytes(
    _SPACE * (byte > 0x20) + _STOP * bytes([byte]).isalnum() for byte in range(256)
)

Backend = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Tokenizer:
    """A ``tokenizers`` (.json) or SentencePiece (.model) vocabulary broadcast to the executors.

    It never adds BOS or EOS tokens, truncates or pads. Special tokens are handled as in the underlying library.
    """

    shared: Broadcast
    id_type: np.dtype

    @classmethod
    def load(
        cls, spark: SparkSession, file: str, folder: str | None = None
    ) -> Tokenizer:
        """Load and broadcast ``file`` from ``folder`` (default: ``$TOKENIZER_DIR``). Only the driver needs the file."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), file)
        content = path.read_bytes()
        if path.suffix == ".json":
            max_id = max(tokenizers.Tokenizer.from_buffer(content).get_vocab().values())
            splittable = _is_splittable(json.loads(content))
        elif path.suffix == ".model":
            max_id = len(sentencepiece.SentencePieceProcessor(model_proto=content)) - 1
            splittable = False
        else:
            raise ValueError(f"{path.name} is neither a .json nor a .model vocabulary")
        broadcast = spark.sparkContext.broadcast(
            {"suffix": path.suffix, "content": content, "splittable": splittable}
        )
        return cls(broadcast, np.dtype("<u2" if max_id < 1 << 16 else "<u4"))

    def encoder(self) -> CachedEncoder:
        """Return this worker's encoder, which is cached in the broadcast value for reuse across tasks."""
        state = self.shared.value
        if "encoder" not in state:
            backend = (
                _json_backend if state["suffix"] == ".json" else _sentencepiece_backend
            )(state["content"])
            state["encoder"] = CachedEncoder(backend, state["splittable"], self.id_type)
        return state["encoder"]


class CachedEncoder:
    """An encoder that caches the token ids of all pre-tokens in a single pool.

    Each cache entry packs a pool offset into its high 32 bits and a length into its low 32 bits.
    """

    def __init__(self, backend: Backend, splittable: bool, id_type: np.dtype):
        self._backend = backend
        self._splittable = splittable
        self._id_type = id_type
        self._clear(CACHED_PRETOKENS)

    def pretokens(self, chunk: TextChunk) -> Spans:
        """Return pre-token spans covering all texts, or one span per text if splitting is not known to be safe."""
        if self._splittable:
            return split_pretokens(chunk)
        return Spans(
            chunk.data, chunk.offsets[:-1], chunk.offsets[1:], np.arange(len(chunk) + 1)
        )

    def lengths(
        self, pretokens: Spans, fingerprints: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the token count of each pre-token at ``positions``."""
        return self._entries(pretokens, fingerprints[positions], positions) & 0xFFFFFFFF

    def encode(self, chunk: TextChunk, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the text boundary offsets."""
        pretokens = self.pretokens(chunk)
        entries = self._entries(
            pretokens, pretokens.fingerprints(), np.arange(len(pretokens.starts))
        )
        self._pool[0] = end_id
        entries = np.insert(entries, pretokens.firsts[1:], 1)
        lengths = entries & 0xFFFFFFFF
        offsets = prefix_sums(lengths)[pretokens.firsts + np.arange(len(chunk) + 1)]
        return self._pool.take(concat_ranges(entries >> 32, lengths)), offsets

    def _entries(
        self, pretokens: Spans, keys: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        if (
            self._n_entries + len(keys) > CACHED_PRETOKENS
            or self._n_ids > MAX_CACHED_IDS
        ):
            self._clear(max(CACHED_PRETOKENS, len(keys)))
        entries = self._table.get(keys)
        misses = np.flatnonzero(entries == NOT_FOUND)
        new_keys, first_indices = np.unique(keys[misses], return_index=True)
        new_positions = positions[misses[first_indices]]
        for start in range(0, len(new_keys), PRETOKENS_PER_CALL):
            batch = slice(start, start + PRETOKENS_PER_CALL)
            self._learn(new_keys[batch], pretokens.contents(new_positions[batch]))
        entries[misses] = self._table.get(keys[misses])
        return entries

    def _learn(self, keys: np.ndarray, contents: list[bytes]) -> None:
        ids, lengths = self._backend(
            [content.decode(errors="replace") for content in contents]
        )
        end = self._n_ids + len(ids)
        if end > len(self._pool):
            self._pool = np.resize(self._pool, end + end // 2)
        self._pool[self._n_ids : end] = ids
        self._table.insert(
            keys, (self._n_ids + prefix_sums(lengths)[:-1]) << 32 | lengths
        )
        self._n_entries, self._n_ids = self._n_entries + len(keys), end

    def _clear(self, capacity: int) -> None:
        self._table = HashTable.with_room_for(capacity, np.int64)
        # Slot 0 of the pool is reserved for the end-of-text token id.
        self._pool = np.zeros(1 << 16, self._id_type)
        self._n_entries, self._n_ids = 0, 1


def split_pretokens(chunk: TextChunk) -> Spans:
    """Split at the start of each whitespace run, and before a period or comma that follows an ASCII letter or digit."""
    padded = b"\0\0\0" + chunk.data
    split_after_flags = np.frombuffer(padded.translate(_SPLIT_AFTER_FLAGS), np.uint8)[
        2:
    ]
    is_boundary = (
        split_after_flags
        & np.frombuffer(chunk.data.translate(_DELIMITER_FLAGS) + b"\0", np.uint8)
    ) != 0
    # Non-ASCII whitespace has lead byte C2, E1, E2 or E3. Splitting after such a character could break a whitespace run.
    utf8_bytes = np.frombuffer(padded, np.uint8)
    is_boundary &= (utf8_bytes[1:-1] != 0xC2) & (utf8_bytes[:-2] - np.uint8(0xE1) > 2)
    is_boundary[chunk.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Spans(
        chunk.data,
        boundaries[:-1],
        boundaries[1:],
        np.searchsorted(boundaries, chunk.offsets),
    )


def _is_splittable(config: dict) -> bool:
    """Return whether `split_pretokens` is known to leave this tokenizer's output unchanged."""

    def get_steps(component: dict | None, sequence_key: str) -> list[dict]:
        return component.get(sequence_key, [component]) if component else []

    def all_supported(steps: list[dict], supported: tuple[dict, ...]) -> bool:
        return all(
            any(spec.items() <= step.items() for spec in supported) for step in steps
        )

    def is_self_contained(token: dict) -> bool:
        depends_on_context = token["lstrip"] or token["rstrip"] or token["single_word"]
        return not depends_on_context and not any(
            token["content"].encode().translate(_DELIMITER_FLAGS)
        )

    pre_tokenizers = get_steps(config["pre_tokenizer"], "pretokenizers")
    return (
        bool(pre_tokenizers)
        and all_supported(pre_tokenizers[:1], _SPLITTERS)
        and all_supported(pre_tokenizers[1:], _BYTE_MAPPERS)
        and all_supported(
            get_steps(config["normalizer"], "normalizers"), _LOCAL_NORMALIZERS
        )
        and all(map(is_self_contained, config["added_tokens"]))
    )


def _json_backend(content: bytes) -> Backend:
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoding = tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        word_ids = np.array(encoding.word_ids, np.int64)
        return np.array(encoding.ids, np.int64), np.bincount(
            word_ids, minlength=len(texts)
        )

    return encode


def _sentencepiece_backend(content: bytes) -> Backend:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)

    def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = processor.encode(texts, num_threads=1)
        return np.fromiter(chain.from_iterable(encoded), np.int64), np.fromiter(
            map(len, encoded), np.int64
        )

    return encode
