"""Encoding texts into subword pieces and decoding them again.

No piece of the vocabularies used here holds a whitespace marker after another
character. So a text's pieces are those of its marked words (a run of markers
and what follows it), one after the other. Each task keeps a table of the
distinct marked words it has met, has the library segment only the new ones,
and joins their ids back by position.

Defined results: a NULL text counts as empty, which has no pieces between the
begin and end ids.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tariffscope.llm.common import in_slices

MARKER = "▁"
_MARKED_WORD = re.compile(f"[ {MARKER}]+[^ {MARKER}]*")
# Bytes of marked words that a task remembers; it starts anew beyond them.
TABLE_BYTES = 48 << 20
# What the table takes for an entry beside its characters and ids.
_ENTRY_BYTES = 200


def _pack(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


class WordTable:
    """The pieces of distinct marked words, as packed little-endian 32-bit ids."""

    def __init__(self, processor: SentencePieceProcessor, size: int = TABLE_BYTES):
        self.processor, self.size, self.held, self.ids = processor, size, 0, {}
        self.blank = _pack([processor.piece_to_id(MARKER)])

    def encode(self, text: str) -> bytes:
        # The library puts one marker before a text, here and for each word.
        words = _MARKED_WORD.findall(" " + text) if text else []
        if new := [w for w in dict.fromkeys(words) if w not in self.ids]:
            if self.held > self.size:
                self.ids, self.held, new = {}, 0, list(dict.fromkeys(words))
            for word, ids in zip(new, self.processor.encode([w[1:] for w in new], num_threads=1)):
                self.ids[word] = _pack(ids) if len(word) > 1 else self.blank
                self.held += len(word) + 4 * len(ids) + _ENTRY_BYTES
        ends = self.processor.bos_id(), self.processor.eos_id()
        return b"".join([_pack(ends[:1]), *map(self.ids.__getitem__, words), _pack(ends[1:])])


def encode_pieces(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """``docs`` with ``pieces``, a struct of ``ids`` and the text ``decoded`` from them.

    ``ids`` are packed as little-endian unsigned 32-bit integers, begin and end
    ids included, as training shards store them. The model is read here and
    sent to the executors, so they need no copy of the file.
    """
    model = Path(model_file).read_bytes()
    vocabulary = SentencePieceProcessor(model_proto=model)
    if any(re.search(f"[^{MARKER}]{MARKER}", vocabulary.id_to_piece(i)) for i in range(vocabulary.vocab_size())):
        raise ValueError(f"{model_file} has pieces that cross whitespace markers")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("ids binary, decoded string")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=shared.value)
        table = WordTable(processor)
        for texts in in_slices(batches):
            ids = [table.encode(t or "") for t in texts]
            decoded = [processor.decode(np.frombuffer(i, "<u4").tolist()) for i in ids]
            yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], ["ids", "decoded"])

    return docs.withColumn("pieces", encode(F.col(text)))
