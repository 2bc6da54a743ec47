"""Load a tokenizer file into an object that can be broadcast to executors."""

import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from itertools import batched, pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from probelake.llm.batches import as_list, concat_segments

# Word cache limits (entries, characters per word): about 100 MB per Python worker.
KNOWN_WORDS, KNOWN_CHARS = 500_000, 32

_TEXTS_AT_ONCE, _WORDS_PER_TEXT = 2048, 256
_AWKWARD_TEXT = (
    " It's, 12.5\tcafés.'d ,\n\n\N{COMBINING ACUTE ACCENT}twice  ΟΔΟΣ\x0b\x0c\r'll "
)


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def unpack_ids(packed: pa.Array, id_type: np.dtype) -> pa.ListArray:
    """Unpack byte strings of token ids into lists of int32."""
    counts = pc.binary_length(packed).to_numpy() // id_type.itemsize
    ids = np.frombuffer(b"".join(as_list(packed)), id_type).astype(np.int32)
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(counts)), pa.int32()), ids
    )


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer, the narrowest dtype that holds its ids, and a mask of end-of-word tokens."""

    tokenizer: Tokenizer
    id_type: np.dtype
    word_ends: np.ndarray
    known_words: dict[str, bytes] = field(default_factory=dict, repr=False)

    @classmethod
    def from_file(cls, path: Path | str) -> Self:
        """Load a tokenizer, disabling any truncation or padding configured in its file."""
        tokenizer = Tokenizer.from_file(str(path))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        ids = tokenizer.get_vocab()
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        word_ends = np.zeros(max(ids.values()) + 1, bool)
        word_ends[
            [ids[token] for token in ids if suffix and token.endswith(suffix)]
        ] = True
        return cls(
            tokenizer,
            np.dtype("<u2" if len(word_ends) <= 1 << 16 else "<u4"),
            word_ends,
        )

    def shared(self, spark: SparkSession) -> Callable[[], Self]:
        """Broadcast this vocabulary and return a getter, so executors do not need its file.

        Each Python worker builds the tokenizer once and reuses its word cache across tasks.
        """
        state = spark.sparkContext.broadcast(
            (self.tokenizer, self.id_type, self.word_ends, {})
        )
        return lambda: Vocabulary(*state.value)

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Encode each text as token ids packed as ``id_type``, without adding special tokens."""
        # Disable tokenizer threads, since Spark allocates one core to this task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        packed = []
        for start in range(0, len(texts), _TEXTS_AT_ONCE):
            batch = texts[start : start + _TEXTS_AT_ONCE]
            encodings = self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            packed += [
                np.array(encoding.ids, self.id_type).tobytes() for encoding in encodings
            ]
        return packed

    def can_encode_by_word(self) -> bool:
        """Check that word endings are marked and both encoders agree on an edge-case sample."""
        by_word = as_list(self.encode_by_word(pa.array([_AWKWARD_TEXT])))
        return self.word_ends.any() and by_word == self.encode([_AWKWARD_TEXT])

    def _encode_letter_runs(self, words: list[str]) -> list[bytes]:
        """Join words, encode them and split at end-of-word tokens: half the cost of ``encode``."""
        packed = []
        for batch in batched(words, _WORDS_PER_TEXT):
            (joined,) = self.encode([" ".join(batch)])
            is_word_end = self.word_ends[np.frombuffer(joined, self.id_type)]
            end_offsets = (
                (np.flatnonzero(is_word_end) + 1) * self.id_type.itemsize
            ).tolist()
            if len(end_offsets) == len(batch):
                packed += [
                    joined[start:end] for start, end in pairwise([0, *end_offsets])
                ]
            else:
                packed += self.encode(batch)
        return packed

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return the packed ids of distinct words, encoding only the cache misses."""
        cache = self.known_words
        ids = pa.array(list(map(cache.get, as_list(words))), pa.binary())
        is_alpha = pc.utf8_is_alpha(words)
        for is_eligible, encode in (is_alpha, self._encode_letter_runs), (
            True,
            self.encode,
        ):
            needs_encoding = pc.and_(ids.is_null(), is_eligible)
            new_words = as_list(words.filter(needs_encoding))
            new_ids = encode(new_words)
            ids = pc.replace_with_mask(
                ids, needs_encoding, pa.array(new_ids, pa.binary())
            )
            cache.update(
                pair for pair in zip(new_words, new_ids) if len(pair[0]) <= KNOWN_CHARS
            )
        if len(cache) > KNOWN_WORDS:
            # Evict the newer half of the cache, since frequent words tend to be seen first.
            for _ in range(len(cache) - KNOWN_WORDS // 2):
                cache.popitem()
        return ids

    def encode_by_word(self, texts: pa.Array) -> pa.Array:
        """Encode texts word by word, using the word cache.

        Matches ``encode`` for tokenizers that split on whitespace and between a word and a
        following comma or period.
        """
        spaced = pc.replace_substring_regex(texts, "([a-z])([,.])", r"\1 \2")
        word_lists = pc.ascii_split_whitespace(spaced)
        occurrences = word_lists.flatten().dictionary_encode()
        ids = self._encode_words(occurrences.dictionary).take(occurrences.indices)
        return concat_segments(ids, word_lists.offsets)
