"""Count byte-pair encoding (BPE) tokens using a heap and a linked list, without emitting ids."""

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagelake.llm.arrays import slice_batches, sum_segments
from vintagelake.llm.vocabulary import ChunkCache, Chunks, Vocabulary


def count_tokens(
    documents: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the token count of each full text, without a shuffle.

    Null and empty texts have zero tokens, and a special token counts as one. Rows are counted
    independently, so duplicates are kept. Other columns pass through; an existing ``n_tokens`` is
    overwritten. An ``n``-byte word takes ``O(n log n)`` time, so long texts and words are safe.
    """
    counter = MergeCounter(vocabulary)
    cache = ChunkCache(documents.sparkSession)

    @F.arrow_udf("long")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunks in map(Chunks, slice_batches(batches)):
            counts = np.array(
                cache.results(chunks.distinct, counter.count_chunks), np.int64
            )
            yield pa.array(sum_segments(counts[chunks.numbers], chunks.bounds))

    return documents.withColumn("n_tokens", n_tokens(F.col(text_col).cast("string")))


class MergeCounter:
    """Counts a word's tokens as its initial symbol count minus the number of merges applied."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._split = vocabulary.splitter
        self._merges = vocabulary.merges
        self._symbols = vocabulary.symbols
        self._final_symbols = vocabulary.final_symbols
        # Sentinel id for word boundaries and slots emptied by a merge. It never merges.
        self._nothing = len(vocabulary.tokens)
        ranks: dict[int, dict[int, int]] = {}
        for rank, (left, right, _) in enumerate(vocabulary.merges):
            ranks.setdefault(left, {})[right] = rank
        no_merges: dict[int, int] = {}
        self._ranks = [ranks.get(left, no_merges) for left in range(self._nothing + 1)]

    def count_chunks(self, chunks: list[bytes]) -> list[int]:
        """Return the token count of each chunk."""
        return [sum(map(self.count_word, self._split(chunk))) for chunk in chunks]

    def count_word(self, word: str | int) -> int:
        """Count the tokens left after applying all merges by lowest rank, leftmost first on ties."""
        if isinstance(word, int) or len(word) == 1:
            return 1
        ranks, merges, sentinel, count = (
            self._ranks,
            self._merges,
            self._nothing,
            len(word),
        )
        symbols = [
            *map(self._symbols.get, word[:-1]),
            self._final_symbols[word[-1]],
            sentinel,
        ]
        prev_links = list(range(-1, count))
        next_links = list(range(1, count + 1))
        heap = [
            (rank, pos)
            for pos in range(count - 1)
            if (rank := ranks[symbols[pos]].get(symbols[pos + 1])) is not None
        ]
        heapify(heap)
        while heap:
            rank, pos = heappop(heap)
            left, right, merged = merges[rank]
            right_pos = next_links[pos]
            if symbols[pos] != left or symbols[right_pos] != right:
                continue
            count -= 1
            symbols[pos], symbols[right_pos] = merged, sentinel
            prev_pos = prev_links[pos]
            next_pos = next_links[right_pos]
            next_links[pos], prev_links[next_pos] = next_pos, pos
            if (rank := ranks[symbols[prev_pos]].get(merged)) is not None:
                heappush(heap, (rank, prev_pos))
            if (rank := ranks[merged].get(symbols[next_pos])) is not None:
                heappush(heap, (rank, pos))
        return count
