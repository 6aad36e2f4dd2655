"""Pack tokenised texts into training sequences of a fixed length.

Sum-of-squares packing: a piece goes where the sum of squared counts of open sequences per free length
becomes smallest, which keeps all free lengths available and so leaves little space unused.  Pieces are
dealt evenly to blocks; blocks are packed side by side, and each leaves only a few sequences open.
"""

from __future__ import annotations

import gc
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinstar.sources.shared import keep

SEQUENCE = 4096
END_OF_TEXT = 1
BLOCK = 100_000
REMEMBERED = 700_000  # words whose ids a task keeps
TEXTS = 1_000  # texts handled together


class WordIds:
    """Ids of words as bytes (little-endian unsigned 32-bit), each distinct word tokenised once.

    The tokenizer splits letters from punctuation, so Latin words are looked up without the marks that
    follow them.  Their letters need no normalising beyond lower case and go straight to its model.
    """

    _LATIN = re.compile("([A-Za-zÀ-ÖØ-öø-įı-ɏ]+)([.,;:!?#*$%&|]*)")

    def __init__(self, content: str):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each task has one core
        self.whole = Tokenizer.from_str(content)
        self.pieces_of = self.whole.model.tokenize
        self.as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.parts: dict[str, bytes] = {"": b""}
        self.known: dict[bytes, bytes] = {}

    def _letters(self, word: str) -> bytes:
        text = word if word.isascii() else self.as_bytes(word)[0][0]
        return array("I", [piece.id for piece in self.pieces_of(text)]).tobytes()

    def _other(self, word: str) -> bytes:
        return array("I", self.whole.encode(word, add_special_tokens=False).ids).tobytes()

    def of(self, texts: list[list[bytes]]) -> list[bytes]:
        """The joined ids of each text, given as its words."""
        gc.disable()  # millions of small objects, none in a cycle
        try:
            return self._of(texts)
        finally:
            gc.enable()

    def _of(self, texts: list[list[bytes]]) -> list[bytes]:
        if len(self.known) > REMEMBERED:
            self.known.clear()
            self.parts = {"": b""}
        parts, latin = self.parts, self._LATIN.fullmatch
        for word in set().union(*texts).difference(self.known):
            text = word.decode()
            found = latin(text)
            letters, rest = (found[1].lower(), found[2]) if found else ("", text)
            if letters not in parts:
                parts[letters] = self._letters(letters)
            if rest not in parts:
                parts[rest] = self._other(rest)
            self.known[word] = parts[letters] + parts[rest]
        return [b"".join(map(self.known.__getitem__, words)) for words in texts]


def tokenized_pieces(documents: DataFrame, tokenizer: str, length: int = SEQUENCE, with_ids: bool = False) -> DataFrame:
    """Tokenise whole texts and cut those longer than ``length`` ids, the end of text included.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file that drops white space, lower-cases, and
    separates letters, digits and other characters; its content travels with the tasks.  Returns
    doc_id, piece, start, length, ids_crc32 and, if ``with_ids``, ``ids``.  A null text is an empty
    one: its single piece is the end of text.
    """
    content = documents.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(content.value)
        end = array("I", [END_OF_TEXT]).tobytes()
        for batch in (whole.slice(at, TEXTS) for whole in batches for at in range(0, whole.num_rows, TEXTS)):
            rows, pieces, starts, ids = [], [], [], []
            for row, text in enumerate(words.of([(text or "").encode().split() for text in batch.column(1).to_pylist()])):
                text += end
                for piece, start in enumerate(range(0, len(text), 4 * length)):
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(start // 4)
                    ids.append(text[start : start + 4 * length])
            sizes = np.array([len(x) // 4 for x in ids], np.int64)
            columns = [
                batch.column(0).take(pa.array(rows, pa.int64())),
                pa.array(pieces, pa.int32()),
                pa.array(starts, pa.int64()),
                pa.array(sizes),
                pa.array([zlib.crc32(x) for x in ids], pa.int64()),
            ]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                cuts = np.concatenate([[0], np.cumsum(sizes)])
                columns.append(pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4"))))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids array<int>" * with_ids
    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, schema)


def place(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """A sequence number and an offset for each length, longest first, by the sum-of-squares rule.

    A new sequence is opened only where no open one has room.
    """
    open_at: list[list[int]] = [[] for _ in range(capacity + 1)]
    count = np.zeros(capacity + 1)
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    made = 0
    for item in np.argsort(-np.asarray(lengths), kind="stable"):
        size = int(lengths[item])
        # Half the change of the sum if the item goes to a sequence with ``size`` and more free places.
        change = np.where(count[size:capacity] > 0, count[: capacity - size] - count[size:capacity] + 1, np.inf)
        if size < capacity:
            change[0] -= 0.5  # a full sequence isn't open any more
        best = int(np.argmin(change)) if size < capacity else 0
        if size < capacity and np.isfinite(change[best]):
            free = size + best
            number = open_at[free].pop()
            count[free] -= 1
        else:
            free, number, made = capacity, made, made + 1
        sequence[item], offset[item] = number, capacity - free
        if free > size:
            open_at[free - size].append(number)
            count[free - size] += 1
    return sequence, offset


def pack(pieces: DataFrame, length: int = SEQUENCE, block: int = BLOCK) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``length`` ids.

    Sequences are filled without gaps from 0.  Repeated rows are packed one by one.  Columns of ``pieces``
    that are called ``sequence_id`` or ``offset`` are replaced.
    """
    rows = keep(pieces.drop("sequence_id", "offset").withColumn("_row", F.monotonically_increasing_id()))
    blocks = max(1, -(-rows.count() // block))

    def run(group: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = place(group["length"].tolist(), length)
        return pd.DataFrame({"_row": group["_row"], "sequence_id": sequence * blocks + group["block"].iloc[0], "offset": offset})

    dealt = rows.select("_row", "length", F.pmod(F.xxhash64("_row"), F.lit(blocks)).alias("block"))
    placed = dealt.groupBy("block").applyInPandas(run, "_row bigint, sequence_id bigint, offset bigint")
    return rows.join(placed, "_row").drop("_row")
