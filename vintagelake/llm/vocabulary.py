"""BPE vocabularies in the ``tokenizers`` file format, and text pre-tokenization.

The ``tokenizers`` library runs the configured normalizer and pre-tokenizer, so Unicode edge cases
match its behavior exactly. BPE merges are never delegated to the library.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from vintagelake.errors import ConfigError
from vintagelake.llm.arrays import to_binary_array, flatten_strings

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")
# Below this code point, Unicode normalization never composes two letters into one.
_END_OF_CYRILLIC = 0x530
_MAX_CACHE_ENTRIES = 340_000
_MAX_CACHE_KEY_BYTES = 48


def byte_alphabet() -> list[str]:
    """Return the character for each byte: itself if visible, else a substitute from U+0100 up."""
    substitutes = map(chr, range(256, 512))
    is_visible = [chr(byte).isprintable() and byte != 0x20 for byte in range(256)]
    return [chr(byte) if is_visible[byte] else next(substitutes) for byte in range(256)]


class PreTokenizer:
    """Splits text into words encoded in the byte alphabet. BPE runs on each word separately."""

    def __init__(self, description: dict) -> None:
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        tokenizer = Tokenizer.from_str(json.dumps(description | {"model": empty_model}))
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self.specials = {
            token["content"]: token["id"] for token in description["added_tokens"]
        }
        longest_first = map(re.escape, sorted(self.specials, key=len, reverse=True))
        self._around_specials = re.compile(f"({'|'.join(longest_first) or '(?!)'})")

        # Fast path: most chunks are a space, letters and optional punctuation. Encode these from a
        # lookup table, limited to letters the library is observed to handle alike in any position.
        self._lead = "".join(map(str, self._split(" a"))).removesuffix("a")
        self._spellings = {}
        for letter in filter(str.isalpha, map(chr, range(_END_OF_CYRILLIC))):
            self._spellings[ord(letter)] = "".join(map(str, self._split(letter)))
        letters = "".join(
            chr(code) for code in self._spellings if self._is_plain(chr(code), ".")
        )
        punctuation = "".join(char for char in ",.:;!?" if self._is_plain("a", char))
        shadows_special = any(
            set(special) <= set(letters + punctuation) for special in self.specials
        )
        use_fast_path = letters and punctuation and not shadows_special
        self._plain = re.compile(
            f" ([{letters}]+)([{punctuation}]?)" if use_fast_path else "(?!)"
        )

    def __call__(self, chunk: bytes) -> list[str | int]:
        """Split a chunk into words. Special tokens are returned as their ids."""
        text = chunk.decode(errors="replace")
        if match := self._plain.fullmatch(text):
            letters, punctuation = match.groups()
            return [self._lead + letters.translate(self._spellings), *punctuation]
        return self._split(text)

    def _is_plain(self, letter: str, punctuation: str) -> bool:
        probe = f"{letter}a{letter}{letter}A{letter}"
        encoded = self._lead + probe.translate(self._spellings)
        return self._split(f" {probe}{punctuation}") == [encoded, punctuation]

    def _split(self, text: str) -> list[str | int]:
        words = []
        for part in self._around_specials.split(text):
            if part in self.specials:
                words.append(self.specials[part])
                continue
            if self._normalizer is not None:
                part = self._normalizer.normalize_str(part)
            for word, _ in self._pre_tokenizer.pre_tokenize_str(part):
                words.append(word)
        return words


class Vocabulary:
    """A byte-level BPE vocabulary, with ``tokens`` indexed by id and ``merges`` by rank.

    A merge is ``(left, right, merged)``. ``symbols`` maps each byte-alphabet character to its id,
    and ``final_symbols`` maps it to its end-of-word id.
    """

    def __init__(self, description: dict) -> None:
        _validate_tokenizer_config(description)
        model = description["model"]
        token_ids = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        self.splitter = PreTokenizer(description)
        self.decodes_bytes = description.get("decoder") is not None
        id_to_token = {
            token_id: token
            for token, token_id in (token_ids | self.splitter.specials).items()
        }
        self.tokens = [
            id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)
        ]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self.merges = [
            (token_ids[left], token_ids[right], token_ids[left + right])
            for left, right in pairs
        ]
        self.symbols = {char: token_ids[char] for char in byte_alphabet()}
        self.final_symbols = {
            char: token_ids[char + word_suffix] for char in byte_alphabet()
        }

        chunks = [b"One,", b"\n\ntwo", b"  3", b"\t-", b"\r\n"]
        if self.splitter(b"".join(chunks)) != sum(map(self.splitter, chunks), []):
            raise ConfigError("the tokenizer's words must end where white space begins")

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> Vocabulary:
        """Load a tokenizer file by absolute path, or by name in ``folder`` or ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), name)
        if not path.is_file():
            raise ConfigError(
                f"no tokenizer at {path}; name its folder or set {TOKENIZER_DIR_ENV_VAR}"
            )
        return cls(json.loads(path.read_text("utf-8")))


class Chunks:
    """Texts split at the start of each whitespace run into dictionary-encoded chunks.

    No token crosses a chunk boundary, and most chunks are duplicates.
    Text ``t`` consists of ``distinct[n]`` for each ``n`` in ``numbers[bounds[t]:bounds[t + 1]]``.
    """

    def __init__(self, texts: pa.Array) -> None:
        data, text_offsets = flatten_strings(texts)
        is_space = (data == 0x20) | (data - 0x09 <= 0x0D - 0x09)
        run_starts = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
        # A run may have started earlier with non-ASCII whitespace (UTF-8 lead byte C2 or E1-E3).
        two_back, three_back = (
            data.take(run_starts - lag, mode="clip") for lag in (2, 3)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[run_starts[(two_back != 0xC2) & (three_back - 0xE1 > 2)]] = True
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
        self.distinct: list[bytes] = chunks.dictionary.to_numpy(
            zero_copy_only=False
        ).tolist()
        self.numbers = chunks.indices.to_numpy()
        self.bounds = np.searchsorted(chunk_offsets, text_offsets)


class ChunkCache:
    """A bounded cache of results for short chunks, shared across tasks in each Python worker."""

    def __init__(self, spark: SparkSession) -> None:
        # A worker unpickles a broadcast value once, so its tasks all get the same dictionary.
        self._per_worker = spark.sparkContext.broadcast({})

    def results(
        self, chunks: list[bytes], compute: Callable[[list[bytes]], list]
    ) -> list:
        """Return the result for each chunk, passing only cache misses to ``compute``."""
        cache = self._per_worker.value
        results = list(map(cache.get, chunks))
        misses = [index for index, result in enumerate(results) if result is None]
        # Frequent words are cached early, so only clear a full cache when its miss rate is high.
        if len(cache) >= _MAX_CACHE_ENTRIES and len(misses) > 0.75 * len(chunks):
            cache.clear()
        for index, result in zip(
            misses, compute([chunks[index] for index in misses]), strict=True
        ):
            results[index] = result
            if (
                len(cache) < _MAX_CACHE_ENTRIES
                and len(chunks[index]) <= _MAX_CACHE_KEY_BYTES
            ):
                cache[chunks[index]] = result
        return results


def _validate_tokenizer_config(description: dict) -> None:
    model = description["model"]
    pre_tokenizer = description.get("pre_tokenizer") or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    unsupported = [option for option in _UNSUPPORTED_MODEL_OPTIONS if model.get(option)]
    for token in description["added_tokens"]:
        unsupported += [
            option for option in _UNSUPPORTED_TOKEN_OPTIONS if token.get(option)
        ]
        if re.search(r"\s", token["content"]):
            unsupported.append("white space in an added token")
    if model["type"] != "BPE" or last_step.get("type") != "ByteLevel":
        unsupported.append("a model other than byte-level BPE")
    if last_step.get("add_prefix_space"):
        unsupported.append("add_prefix_space")
    if (decoder := description.get("decoder")) and decoder["type"] != "ByteLevel":
        unsupported.append(f"the {decoder['type']} decoder")
    if unsupported:
        raise ConfigError(
            f"the tokenizer uses what is not supported: {', '.join(unsupported)}"
        )
