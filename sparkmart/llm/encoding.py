"""Batch text encoding with the Hugging Face ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from sparkmart.llm.arrays import (
    lengths_to_offsets,
    slice_by_bytes,
    get_list_offsets,
    release_memory,
)

DEFAULT_TOKENIZER = "word_bpe_49k.json"

_BYTES_PER_CALL = 64 << 10
_REMEMBERED_BYTES = 48 << 20
_WORDS_PER_CALL = 256
# Separates the words batched into one tokenizer call. It rarely occurs in real text.
_WORD_SEPARATOR = "\x01"

# Normalisers that never cross word boundaries, and initial pre-tokenizers that drop whitespace.
_WORDWISE_NORMALISERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_LETTER_RUN_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_WHITESPACE_PRE_TOKENIZERS = (
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    _LETTER_RUN_PRE_TOKENIZER,
)

# A plain word is a lowercase stem with optional leading ASCII capital and trailing punctuation.
_TRAILING_PUNCTUATION = ".,;:!?"
_STEM = r"^\p{Ll}+$"
_PLAIN_WORD = rf"^[A-Z]?\p{{Ll}}+[{_TRAILING_PUNCTUATION}]*$"
_END_OF_WORD = "</w>"


def resolve_vocabulary_path(name: str) -> str:
    """Resolve a bare file name against ``TOKENIZER_DIR``. Paths are returned unchanged."""
    return (
        name
        if os.path.dirname(name)
        else os.path.join(os.getenv("TOKENIZER_DIR", ""), name)
    )


def load_tokenizer(name: str) -> Tokenizer:
    """Load a tokenizer from a JSON file, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(name))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _get_pipeline_steps(part, steps_key: str) -> list[dict]:
    config = json.loads(part.__getstate__()) if part is not None else {steps_key: []}
    return config.get(steps_key, [config])


def supports_word_level_encoding(tokenizer: Tokenizer) -> bool:
    """Check whether the config guarantees that per-word and full-text encoding are equivalent."""
    pre_tokenizers = _get_pipeline_steps(tokenizer.pre_tokenizer, "pretokenizers")
    normalisers = _get_pipeline_steps(tokenizer.normalizer, "normalizers")
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    return (
        any(step in _WHITESPACE_PRE_TOKENIZERS for step in pre_tokenizers[:1])
        and not any(step["type"] == "Metaspace" for step in pre_tokenizers)
        and all(step in _WORDWISE_NORMALISERS for step in normalisers)
        and all(content.split() == [content] for content in added_tokens)
    )


def supports_stem_level_encoding(tokenizer: Tokenizer) -> bool:
    """Check whether a plain word's stem and punctuation can also be encoded separately.

    If so, the model receives each stem as one pre-token and marks its last token as end-of-word.
    """
    pre_tokenizers = _get_pipeline_steps(tokenizer.pre_tokenizer, "pretokenizers")
    normalisers = {
        step["type"]
        for step in _get_pipeline_steps(tokenizer.normalizer, "normalizers")
    }
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    return (
        supports_word_level_encoding(tokenizer)
        and pre_tokenizers[0] == _LETTER_RUN_PRE_TOKENIZER
        and all(
            step["type"] == "ByteLevel" and not step["use_regex"]
            for step in pre_tokenizers[1:]
        )
        and "Lowercase" in normalisers
        and "NFD" not in normalisers
        and getattr(tokenizer.model, "end_of_word_suffix", None) == _END_OF_WORD
        and all(re.search(r"[<>\[\]]", content) for content in added_tokens)
    )


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Return two strings per word: (stem, punctuation) for plain words, otherwise (word, "")."""
    is_plain = pc.match_substring_regex(words, _PLAIN_WORD)
    words = pc.if_else(is_plain, pc.ascii_lower(words), words)
    stems = pc.if_else(is_plain, pc.ascii_rtrim(words, _TRAILING_PUNCTUATION), words)
    word_lens, stem_lens = (pc.binary_length(arr).to_numpy() for arr in (words, stems))
    offsets = lengths_to_offsets(
        np.column_stack([stem_lens, word_lens - stem_lens]).ravel()
    ).astype(np.int32)
    return pa.StringArray.from_buffers(
        2 * len(words), pa.py_buffer(offsets), words.buffers()[2]
    )


class BatchEncoder:
    """Encodes texts to token ids without adding special tokens. Use one instance per task.

    If ``supports_word_level_encoding`` is true, each distinct word is tokenized once and its ids
    are served from a size-bounded cache, which is several times faster. If
    ``supports_stem_level_encoding`` is also true, "Word", "word," and "word." share a cached stem.
    """

    def __init__(self, tokenizer: Tokenizer):
        # Each task has a single core, so tokenizer threads only add time and memory overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer
        self._divider_ids = tokenizer.encode(
            _WORD_SEPARATOR, add_special_tokens=False
        ).ids
        self._by_word = (
            supports_word_level_encoding(tokenizer) and len(self._divider_ids) == 1
        )
        self._by_stem = supports_stem_level_encoding(tokenizer)
        if self._by_stem:
            vocabulary = tokenizer.get_vocab()
            self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self._ends_word[[*vocabulary.values()]] = [
                t.endswith(_END_OF_WORD) for t in vocabulary
            ]
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._word_ids = self._ask_library(self._words)

    def _ask_library(self, texts: pa.Array) -> pa.ListArray:
        id_chunks = []
        for chunk in slice_by_bytes(texts, _BYTES_PER_CALL):
            inputs = texts[chunk].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                inputs, add_special_tokens=False
            )
            id_chunks.append(
                pa.array([enc.ids for enc in encodings], pa.list_(pa.int32()))
            )
        return pa.chunked_array(id_chunks, pa.list_(pa.int32())).combine_chunks()

    def _ask_together(self, words: pa.Array) -> pa.ListArray:
        """Encode words as one delimited string, or individually if any yields the separator id."""
        text = f" {_WORD_SEPARATOR} ".join([*words.to_pylist(), ""])
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.int32)
        separator_indices = np.flatnonzero(ids == self._divider_ids[0])
        if len(separator_indices) != len(words):
            return self._ask_library(words)
        offsets = lengths_to_offsets(np.diff(separator_indices, prepend=-1) - 1).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, np.delete(ids, separator_indices))

    def _ask_for_stems(self, stems: pa.Array) -> pa.ListArray:
        """Encode stems as one string, using separators only if an end-of-word marker is missing."""
        text = " ".join(stems.to_pylist())
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.int32)
        end_offsets = np.flatnonzero(self._ends_word[ids]) + 1
        if len(end_offsets) != len(stems):
            return self._ask_together(stems)
        return pa.ListArray.from_arrays(np.append(0, end_offsets).astype(np.int32), ids)

    def _recall(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._word_ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_stem = np.zeros(len(misses), bool)
        if self._by_stem:
            is_stem = np.array(
                pc.match_substring_regex(words.take(misses), _STEM), bool
            )
        word_chunks = [self._words]
        id_chunks = [self._word_ids]
        for indices, encode_fn in (
            (misses[is_stem], self._ask_for_stems),
            (misses[~is_stem], self._ask_together),
        ):
            cache_indices[indices] = sum(map(len, word_chunks)) + np.arange(
                len(indices)
            )
            word_chunks.append(words.take(indices))
            batch_starts = range(0, len(indices), _WORDS_PER_CALL)
            id_chunks += [
                encode_fn(word_chunks[-1][i : i + _WORDS_PER_CALL])
                for i in batch_starts
            ]
        self._words, self._word_ids = pa.concat_arrays(word_chunks), pa.concat_arrays(
            id_chunks
        )
        return self._word_ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        if not self._by_stem or not len(words):
            return self._recall(words)
        parts = _split_trailing_punctuation(words).dictionary_encode()
        ids = self._recall(parts.dictionary).take(parts.indices)
        return pa.ListArray.from_arrays(
            get_list_offsets(ids)[::2].astype(np.int32), ids.flatten()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets of each text within it."""
        if not self._by_word:
            ids = self._ask_library(texts)
            return ids.flatten().to_numpy(), get_list_offsets(ids)
        release_memory()
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return (
            ids.flatten().to_numpy(),
            get_list_offsets(ids)[get_list_offsets(word_lists)],
        )
