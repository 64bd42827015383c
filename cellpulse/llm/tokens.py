"""Token counts of whole texts under a public SentencePiece BPE vocabulary.

No piece of such a vocabulary has a space after another character, so a text
can be cut before each run of spaces and its parts counted one by one. Most
parts are vocabulary strings that encode alone as one token; these are found
once, beforehand, and simply looked up. Only the rest are merged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # how the vocabulary writes a space
PARTS = re.compile(f"[ {SPACE}]+[^ {SPACE}]*")
REMEMBERED = 200_000  # merged parts a worker keeps before it forgets them all


def _processor(model: bytes):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model)


def single_token_words(model: bytes) -> list[str]:
    """The vocabulary strings that, as a word after one space, encode as exactly one token.

    Raises ValueError if a piece continues past a space, because then words
    cannot be counted apart.
    """
    coder = _processor(model)
    pieces = [coder.id_to_piece(i) for i in range(coder.get_piece_size())]
    if any(re.search(f"[^{SPACE}]{SPACE}|{SPACE}{SPACE}[^{SPACE}]", p) for p in pieces):
        raise ValueError("the vocabulary has pieces that span words")
    found = [p[1:] for p in pieces if p[0] == SPACE and len(p) > 1 and p[1] != SPACE]
    return [w for w, ids in zip(found, coder.encode(found, num_threads=1)) if len(ids) == 1]


class _PartCounts(dict):
    """Tokens of each part of a text, the leading space left out; merges parts not seen before."""

    def __init__(self, model: bytes, single: list[str]):
        self.coder, self.single = _processor(model), dict.fromkeys(single, 1)
        super().__init__(self.single)
        self[""] = 1

    def __missing__(self, part: str) -> int:
        if len(self) > len(self.single) + REMEMBERED:
            self.clear()
            self.update(self.single)
            self[""] = 1
        n = len(self.coder.encode(part, num_threads=1))
        if len(part) < 100:
            self[part] = n
        return n

    def of(self, text: str | None) -> int:
        if not text:
            return 0
        if SPACE in text or "  " in text or text[0] == " ":
            return sum(self[part[1:]] for part in PARTS.findall(" " + text))
        return sum(map(self.__getitem__, text.split(" ")))


def token_count(text: Column, model: bytes) -> Column:
    """Number of tokens of a text column, without begin or end marks. Null and empty texts have none.

    ``model`` is the content of a SentencePiece model file. Names of special
    tokens inside a text are ordinary text.
    """
    single = single_token_words(model)

    @F.arrow_udf("long")
    def count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counts = _PartCounts(model, single)
        for column in columns:
            yield pa.array((counts.of(x.as_py()) for x in column), pa.int64())

    return count(text)


def count_tokens(docs: DataFrame, model: bytes, limit: int = 4096, text: str = "text") -> DataFrame:
    """Add n_bytes, n_tokens and over_limit (more than ``limit`` tokens) to every row of ``docs``.

    Null and empty texts have 0 bytes and 0 tokens. Rows are independent, so
    repeated rows and null ids pass through. Columns of these names are replaced.
    """
    return (
        docs.withColumn("n_bytes", F.coalesce(F.octet_length(text), F.lit(0)).cast("long"))
        .withColumn("n_tokens", token_count(F.col(text), model))
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )
