"""Byte-pair encoding (BPE) with a tokenization DFA, and decoding of token ids back to text."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagelake.functions.text import decode_utf8
from vintagelake.llm.arrays import (
    lengths_to_offsets,
    flatten_lists,
    to_list_array,
    concat_ranges,
    slice_batches,
)
from vintagelake.llm.automaton import TokenAutomaton
from vintagelake.llm.columns import with_struct_fields
from vintagelake.llm.vocabulary import ChunkCache, Chunks, Vocabulary, byte_alphabet

ID_TYPE = np.dtype("<i4")


def encode(
    documents: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Tokenize each text into an ``ids`` column, without inserted tokens, truncation or padding.

    Null or empty text yields an empty list, and special token strings map to their ids. Rows are
    encoded independently with no shuffle, so duplicates are preserved. Other columns pass through;
    an existing ``ids`` column is replaced. Runtime is linear in text length, even for a single word.
    """
    encoder = Encoder(documents.sparkSession, vocabulary)

    @F.arrow_udf("array<int>")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slice_batches(batches):
            yield to_list_array(*encoder(texts))

    return documents.withColumn("ids", encode_batches(F.col(text_col).cast("string")))


def decode(df: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids") -> DataFrame:
    """Decode the token ids in ``ids_col`` into a ``decoded`` column, including special tokens.

    With a byte-level decoder, token bytes are decoded as UTF-8 and invalid sequences become U+FFFD.
    Without a decoder, tokens are joined with spaces. Null and unknown ids are skipped, and a null
    list yields an empty string. An existing ``decoded`` column is replaced.
    """
    decoder = Decoder(vocabulary)

    @F.arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(decoder, slice_batches(batches))

    return df.withColumn("decoded", decode_utf8(decode_batches(ids_col)))


def round_trip(
    documents: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Encode and then decode in a single UDF, using one Python worker per task instead of two."""
    encoder = Encoder(documents.sparkSession, vocabulary)
    decoder = Decoder(vocabulary)

    @F.arrow_udf("ids array<int>, decoded binary")
    def round_trip_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slice_batches(batches):
            ids = to_list_array(*encoder(texts))
            yield pa.StructArray.from_arrays([ids, decoder(ids)], ["ids", "decoded"])

    result_df = with_struct_fields(
        documents, round_trip_batches(F.col(text_col).cast("string"))
    )
    return result_df.withColumn("decoded", decode_utf8(F.col("decoded")))


class Encoder:
    """Encodes batches of text into token ids on the executors."""

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary) -> None:
        self._split = vocabulary.splitter
        self._automaton = TokenAutomaton(vocabulary)
        self._memo = ChunkCache(spark)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of ``texts`` and per-text offsets."""
        chunks = Chunks(texts)
        encoded = self._memo.results(chunks.distinct, self._encode_chunks)
        lengths = (
            np.fromiter(map(len, encoded), np.int64, len(encoded)) // ID_TYPE.itemsize
        )
        starts = lengths_to_offsets(lengths)[chunks.numbers]
        lengths = lengths[chunks.numbers]
        ids = np.frombuffer(b"".join(encoded), ID_TYPE)[concat_ranges(starts, lengths)]
        return ids, lengths_to_offsets(lengths)[chunks.bounds]

    def _encode_chunks(self, chunks: list[bytes]) -> list[bytes]:
        words, chunk_offsets = [], [0]
        for chunk in chunks:
            words += self._split(chunk)
            chunk_offsets.append(len(words))
        # A single-symbol word encodes to one token, so use it as a placeholder for special tokens.
        special_tokens = {
            i: word for i, word in enumerate(words) if isinstance(word, int)
        }
        for i in special_tokens:
            words[i] = "!"
        ids, offsets = self._automaton.encode(words)
        ids[offsets[list(special_tokens)]] = list(special_tokens.values())
        packed = ids.astype(ID_TYPE).tobytes()
        byte_offsets = offsets[chunk_offsets] * ID_TYPE.itemsize
        return [packed[start:end] for start, end in pairwise(byte_offsets.tolist())]


class Decoder:
    """Decodes lists of token ids into bytes on the executors."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        char_to_byte = {char: byte for byte, char in enumerate(byte_alphabet())}

        def to_bytes(token: str) -> bytes:
            is_byte_level = vocabulary.decodes_bytes and char_to_byte.keys() >= set(
                token
            )
            return (
                bytes(map(char_to_byte.get, token)) if is_byte_level else token.encode()
            )

        self._labels = pa.array(
            [token and to_bytes(token) for token in vocabulary.tokens], pa.binary()
        )
        self._in_use = self._labels.is_valid().to_numpy(zero_copy_only=False)
        self._separator = b"" if vocabulary.decodes_bytes else b" "

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        """Join the token bytes of each list, skipping null and unknown ids."""
        values, offsets = flatten_lists(id_lists)
        ids = values.fill_null(-1).to_numpy()
        is_valid = (
            (ids >= 0) & (ids < len(self._labels)) & self._in_use.take(ids, mode="clip")
        )
        tokens = to_list_array(
            self._labels.take(ids[is_valid]), lengths_to_offsets(is_valid)[offsets]
        )
        return pc.binary_join(tokens, self._separator)
