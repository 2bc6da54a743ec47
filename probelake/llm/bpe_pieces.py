"""Decode byte-level token ids using a lookup table of token bytes (pieces).

A corpus has billions of ids, but the table is no larger than the vocabulary. It is broadcast and
each batch of documents is decoded locally, so ids are never exploded into rows or shuffled.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from probelake.llm.batches import as_list, concat_segments, split_batches_by_size
from probelake.llm.vocabulary import Vocabulary

MAX_PIECES = 1 << 20

Batches = Iterable[pa.RecordBatch]


def _byte_alphabet() -> dict[str, int]:
    """Map each character of the byte-level alphabet to the byte it represents."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    remapped = sorted(set(range(256)).difference(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + n): b for n, b in enumerate(remapped)
    }


def build_piece_table(vocabulary: Vocabulary) -> pa.Array:
    """Build an array of token bytes indexed by id, with an empty last entry for unknown ids."""
    alphabet = _byte_alphabet()
    token_to_id = vocabulary.tokenizer.get_vocab()
    if len(token_to_id) > MAX_PIECES:
        raise ValueError(
            f"a vocabulary of over {MAX_PIECES} pieces is too large to broadcast"
        )

    def to_bytes(token: str) -> bytes:
        return (
            bytes(map(alphabet.get, token))
            if alphabet.keys() >= set(token)
            else token.encode()
        )

    pieces = {token_id: to_bytes(token) for token, token_id in token_to_id.items()}
    return pa.array(
        [pieces.get(token_id, b"") for token_id in range(max(pieces) + 2)], pa.binary()
    )


def _with_decoded_text(batch: pa.RecordBatch, pieces: pa.Array) -> pa.RecordBatch:
    """Decode each row's ``ids`` and append the text as a ``decoded`` column."""
    ids = batch["ids"].flatten().cast(pa.int64()).fill_null(-1).to_numpy()
    unknown_index = len(pieces) - 1
    indices = np.where((ids >= 0) & (ids < unknown_index), ids, unknown_index)
    offsets = np.append(0, np.cumsum(batch["ids"].value_lengths().fill_null(0)))
    text_bytes = concat_segments(pieces.take(indices), offsets)
    texts = [data.decode(errors="replace") for data in as_list(text_bytes)]
    return batch.append_column("decoded", pa.array(texts, pa.string()))


def decode_batches(
    df: DataFrame,
    prepare_batches: Callable[[Batches], Batches],
    vocabulary: Vocabulary,
    schema: StructType,
) -> DataFrame:
    """Run ``prepare_batches`` per partition, decode ``ids`` and select the columns in ``schema``.

    Passing the step that produces the ids as ``prepare_batches`` saves one Python worker per task.
    """
    pieces = df.sparkSession.sparkContext.broadcast(build_piece_table(vocabulary))

    def decode_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in prepare_batches(batches):
            yield _with_decoded_text(batch, pieces.value).select(schema.names)

    return df.mapInArrow(decode_partition, schema)


def decode(sequences: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace each row's ``ids`` with the ``decoded`` text, including special tokens.

    Null and empty sequences decode to an empty string, null and unknown ids are skipped, and
    invalid UTF-8 is replaced with U+FFFD. All rows and all other columns are preserved.
    """

    def split_batches(batches: Batches) -> Batches:
        return split_batches_by_size(
            batches, lambda batch: pc.multiply(batch["ids"].value_lengths(), 4)
        )

    sequences = sequences.drop("decoded")
    schema = sequences.drop("ids").withColumn("decoded", lit("")).schema
    return decode_batches(sequences, split_batches, vocabulary, schema)
