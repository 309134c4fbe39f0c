"""Token counts of whole texts under a public tokenizer.

Texts are encoded in Arrow batches and only their lengths come back. Batches hold
about the same number of characters each, and a long text is cut where no token can
span the cut, so memory stays bounded and the pieces' counts add up to the text's.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.llm.tables import read
from reelsense.llm.words import slices

TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
CHARS_AT_ONCE = 1 << 18
PIECE_CHARS = 1 << 16

# The word tokenizer drops white space and makes every digit a token of its own. White space
# composes with no character before it, and no special token holds white space or digits.
BETWEEN_WORDS = re.compile(r"(?=[ \t\r\n])|(?<=[0-9])(?=[0-9A-Za-z])")


def text_pieces(text: str, boundary: re.Pattern, size: int = PIECE_CHARS) -> Iterator[str]:
    """The text in pieces of about ``size`` characters, cut only where ``boundary`` matches."""
    at = 0
    while len(text) - at > size:
        cut = boundary.search(text, at + size)
        if cut is None:
            break
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:]


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Contents of a tokenizer file in ``folder`` or, by default, in $TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


@lru_cache(maxsize=2)
def load_tokenizer(definition: bytes):
    """A tokenizer from its JSON text, without truncation, padding or threads of its own."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def count_tokens(texts: list[str], tokenizer, boundary: re.Pattern = BETWEEN_WORDS) -> np.ndarray:
    """Number of tokens of each text, without tokens that mark its begin or end."""
    totals = np.zeros(len(texts), np.int64)
    owners: list[int] = []
    pieces: list[str] = []
    waiting = 0

    def encode() -> None:
        lengths = [len(e) for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        np.add.at(totals, owners, lengths)

    for i, text in enumerate(texts):
        for piece in text_pieces(text, boundary) if text else ():
            owners.append(i)
            pieces.append(piece)
            waiting += len(piece)
            if waiting >= CHARS_AT_ONCE:
                encode()
                owners, pieces, waiting = [], [], 0
    if pieces:
        encode()
    return totals


def _counter(definition) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(definition.value)
        for b in slices(batches, "text"):
            counts = count_tokens([t or "" for t in b["text"].to_pylist()], tokenizer)
            yield pa.RecordBatch.from_arrays([b["doc_id"], b["n_bytes"], pa.array(counts)],
                                             names=["doc_id", "n_bytes", "n_tokens"])
    return count


def token_counts(docs: DataFrame, definition: bytes) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of every row of ``docs`` (doc_id, text).

    ``definition`` is the JSON text of a word tokenizer that drops white space. A null or
    empty text has no tokens. Special tokens written out in a text count as one token, as is
    the tokenizer library's default. Repeated rows count each; other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    # a tokenizer file is a few megabytes, whatever the number of documents
    return rows.mapInArrow(_counter(docs.sparkSession.sparkContext.broadcast(definition)),
                           "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a model's context."""
    counts = token_counts(read(spark, tables_dir, "documents"), tokenizer_file(TOKENIZER, tokenizer_dir))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
