"""Encode full texts as token ids using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import json
import os
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from slotcast.llm import files
from slotcast.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    from_binary_array,
)

# Larger than the default chunk size because each chunk requires a full scan of the fragment cache.
ENCODE_CHUNK_BYTES = 6 << 20

_FRAGMENT_CACHE_SIZE = 1_000_000
_TEXTS_PER_CALL = 4096
_CLAUSE_PUNCTUATION = b"!,.:;?"

# Pre-tokenizer pattern that matches contractions, letter runs, single digits and symbol runs.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Normalisers that need no context across word boundaries.
_WORD_NORMALISERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"pass the folder that holds {name}, or name it in TOKENIZER_DIR"
        )
    return f"{folder}/{name}"


class Encoder:
    """Broadcastable encoder that appends ``end_id`` to each text and adds no other special tokens.

    If the tokenizer config guarantees that no token crosses a word boundary, texts are split at
    those boundaries and only uncached fragments are tokenized. This produces the same ids at a
    fraction of the cost. Otherwise, texts are tokenized whole.
    """

    def __init__(self, path: str, end_id: int) -> None:
        with files.open_file(path) as stream:
            self._definition = stream.read().decode()
        self.end_id = end_id
        self.by_fragment = _respects_word_boundaries(json.loads(self._definition))
        max_token_id = max(
            end_id, *Tokenizer.from_str(self._definition).get_vocab().values()
        )
        self.dtype = "<u2" if max_token_id < 1 << 16 else "<u4"
        self._fragments = pa.array([], pa.string())
        self._fragment_ids = to_list_array(
            np.zeros(0, self.dtype), np.zeros(1, np.int64)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        if self.by_fragment:
            fragments, text_offsets = _split_at_word_boundaries(texts)
            encoded = self._recall(fragments)
            offsets = encoded.offsets.to_numpy()[text_offsets]
        else:
            encoded = self._tokenize(texts)
            offsets = encoded.offsets.to_numpy()
        token_ids = np.insert(encoded.values.to_numpy(), offsets[1:], self.end_id)
        return token_ids, offsets + np.arange(len(offsets))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _tokenize(self, texts: pa.Array) -> pa.ListArray:
        parts = [self._fragment_ids[:0]]
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = (
                texts[start : start + _TEXTS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            token_ids = [encoding.ids for encoding in encodings]
            flat_ids = np.fromiter(chain.from_iterable(token_ids), self.dtype)
            parts.append(
                to_list_array(
                    flat_ids,
                    sizes_to_offsets(np.fromiter(map(len, token_ids), np.int64)),
                )
            )
        return pa.concat_arrays(parts)

    def _recall(self, fragments: pa.Array) -> pa.ListArray:
        """Return each fragment's token ids from the LRU cache, tokenizing any cache misses."""
        dict_array = fragments.dictionary_encode()
        dict_indices = (
            pc.index_in(self._fragments, dict_array.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_array.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._fragments) + np.arange(len(misses))
        uncached = dict_array.dictionary.take(misses)
        recency_order = np.concatenate(
            [cache_indices, np.flatnonzero(dict_indices < 0)]
        )
        token_ids = pa.concat_arrays(
            [self._fragment_ids, self._tokenize(uncached)]
        ).take(recency_order)
        all_fragments = pa.concat_arrays([self._fragments, uncached])
        self._fragments = all_fragments.take(recency_order[:_FRAGMENT_CACHE_SIZE])
        self._fragment_ids = token_ids[:_FRAGMENT_CACHE_SIZE]
        return token_ids.take(dict_array.indices)


def _split_at_word_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into fragments and return them with the index of each text's first fragment.

    Splits before a space or newline that follows a visible character, and before clause
    punctuation that follows a letter. Only ASCII and Latin-1 letters are recognised; other scripts
    just produce longer fragments.
    """
    data, offsets = from_binary_array(texts)
    lower = data | 0x20
    is_letter = (lower >= ord("a")) & (lower <= ord("z"))
    # Lead byte 0xC3 starts the Latin-1 letters; exclude the multiplication and division signs.
    is_letter[1:] |= (data[:-1] == 0xC3) & (lower[1:] != 0xB7)
    is_visible = (data > ord(" ")) & (data < 0x7F)
    # Two-byte characters from U+00C0 onwards are never whitespace.
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    punct_table = bytes(byte in _CLAUSE_PUNCTUATION for byte in range(256))
    is_punct = np.frombuffer(data.tobytes().translate(punct_table), bool)
    is_space = (data == ord(" ")) | (data == ord("\n"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & is_space[1:] | is_letter[:-1] & is_punct[1:]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


def _respects_word_boundaries(config: dict) -> bool:
    """Return whether splitting with ``_split_at_word_boundaries`` preserves a text's token ids."""

    def get_steps(component_key: str, sequence_key: str) -> list[dict]:
        step = config.get(component_key)
        return step.get(sequence_key, [step]) if step else []

    normalisers = get_steps("normalizer", "normalizers")
    match get_steps("pre_tokenizer", "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            splits_words = not normalisers
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False},
        ]:
            splits_words = pattern == _WORD_PATTERN
        case _:
            splits_words = False
    delimiters = {" ", "\n", *_CLAUSE_PUNCTUATION.decode()}
    has_cross_boundary_tokens = any(
        delimiters & set(token["content"])
        or any(token[option] for option in ("lstrip", "rstrip", "single_word"))
        for token in config.get("added_tokens", ())
    )
    return (
        splits_words
        and all(step in _WORD_NORMALISERS for step in normalisers)
        and not has_cross_boundary_tokens
        and not config["model"].get("dropout")
    )
