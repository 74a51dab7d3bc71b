"""SentencePiece encoding and decoding as a shortest path through a transducer.

The transducer is compiled once from the model: the normaliser writes blanks as U+2581 with one in
front, each piece is an arc from its characters to its id, and characters without a piece leave
through their UTF-8 bytes.  Composed with an input, it gives a lattice over the input's positions.
In a BPE model, an arc may only follow another if merging both strings keeps them apart; all other
continuations weigh infinity.  Exactly one path of finite weight is left, and it is the model's encoding:
the search for the shortest path ends with the first one that it finds.
No piece spans the end of a word, so words are composed one by one and their paths are kept.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StringType, StructField, StructType

from lapsewatch.llm.bpe import BoundedCache, PathEncoder

BLANK = "▁"


class PieceTransducer:
    """The compiled model; its normaliser must be the identity with a blank put in front."""

    def __init__(self, model: bytes):
        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = range(source.get_piece_size())
        special = {i for i in pieces if source.is_byte(i) or source.is_control(i) or source.is_unknown(i) or source.is_unused(i)}
        self.ids = {source.id_to_piece(i): i for i in pieces if i not in special}
        self.bytes = {int(source.id_to_piece(i)[3:5], 16): i for i in pieces if source.is_byte(i)}
        if len(self.bytes) < 256 or source.normalize(" ﬁ  A\n ") != f"{BLANK * 2}ﬁ{BLANK * 2}A\n{BLANK}":
            raise ValueError("the model needs byte pieces for all bytes and a normaliser that only marks blanks")
        if any(BLANK in p.lstrip(BLANK) for p in self.ids):
            raise ValueError("the model has pieces that span words")
        weight = {p: -source.get_score(i) for p, i in self.ids.items()}
        self.lattice = PathEncoder(self.ids, lambda a, b: weight.get(a + b))
        self.numbers = [*self.ids.values()]
        self.paths = BoundedCache(self._path, 800_000)
        self.words = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")
        text = {i: p.replace(BLANK, " ").encode() for p, i in self.ids.items()} | {i: bytes([b]) for b, i in self.bytes.items()}
        written = [text.get(i, b"") for i in pieces]
        self.written, self.sizes = np.frombuffer(b"".join(written), np.uint8), np.array([len(w) for w in written])
        self.starts = np.cumsum(self.sizes) - self.sizes

    def _path(self, word: str) -> bytes:
        path, lattice = self.lattice.encode(word), self.lattice
        if lattice.nothing not in path:
            return array("i", map(self.numbers.__getitem__, path)).tobytes()
        out, at = array("i"), 0
        for arc in path:
            end = at + lattice.sizes[arc]
            out.extend([self.numbers[arc]] if arc != lattice.nothing else map(self.bytes.__getitem__, word[at:end].encode()))
            at = end
        return out.tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text, as packed 32-bit integers."""
        words = self.words.findall(BLANK + text.replace(" ", BLANK)) if text else []
        return b"".join(map(self.paths.__getitem__, words))

    def decode(self, ids: bytes, together: int = 1 << 18) -> str:
        """The text of packed ids; their bytes are gathered at once, for ``together`` ids at a time."""
        out = []
        for k in range(0, len(ids) // 4, together):
            part = np.frombuffer(ids, np.int32, min(together, len(ids) // 4 - k), 4 * k)
            sizes = self.sizes[part]
            first = np.cumsum(sizes) - sizes
            out.append(self.written[np.repeat(self.starts[part] - first, sizes) + np.arange(sizes.sum())].tobytes())
        return b"".join(out)[1:].decode()


@lru_cache(maxsize=1)
def compiled(model: bytes) -> PieceTransducer:
    """One transducer for each Python worker, which keeps the paths of its words from task to task."""
    return PieceTransducer(model)


def encode_pieces(docs: DataFrame, model_file: str, column: str = "text", decode: bool = False) -> DataFrame:
    """All columns of ``docs`` with ``piece_ids array<int>`` and ``n_pieces long``, without begin and end marks.

    A null or empty text has no pieces.  With ``decode``, the ids are also decoded again, and ``restored boolean``
    says whether they give the text (a null text counts as empty).  Columns of these names are replaced.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    kept = docs.drop("piece_ids", "n_pieces", *(["restored"] if decode else []))
    added = [StructField("piece_ids", ArrayType(IntegerType())), StructField("n_pieces", LongType()), *([StructField("restored", BooleanType())] if decode else [])]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = compiled(model.value)
        for batch in batches:
            at = batch.schema.names.index(column)
            for part in (batch.slice(k, 1000) for k in range(0, len(batch), 1000)):
                texts = [x.as_py() or "" for x in part.column(at)]
                packed = list(map(transducer.encode, texts))
                sizes = np.array([len(x) // 4 for x in packed], np.int64)
                offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
                ids = pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(packed), np.int32)))
                new = [ids, pa.array(sizes)]
                if decode:
                    new.append(pa.array([transducer.decode(x) == t for x, t in zip(packed, texts)], pa.bool_()))
                yield pa.RecordBatch.from_arrays([*part.columns, *new], [*part.schema.names, *(f.name for f in added)])

    return kept.mapInArrow(encode, StructType([*kept.schema, *added]))


def decode_pieces(encoded: DataFrame, model_file: str, key: str = "doc_id") -> DataFrame:
    """``key, text`` with the text that ``piece_ids`` stand for; null for null ids."""
    with open(model_file, "rb") as file:
        model = encoded.sparkSession.sparkContext.broadcast(file.read())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = compiled(model.value)
        for batch in batches:
            texts = [None if x is None else transducer.decode(array("i", x).tobytes()) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], [key, "text"])

    kept = encoded.select(key, "piece_ids")
    return kept.mapInArrow(decode, StructType([kept.schema[key], StructField("text", StringType())]))


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document as ids of the 32k SentencePiece model in ``$TOKENIZER_DIR``, and whether they decode to its text."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), decode=True).drop("text")
