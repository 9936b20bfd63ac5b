"""Token counts of text sections, from one encoding of the whole text.

Encoding sections by themselves gives other tokens at their edges.  Here a text is encoded
once, each token keeps the bytes it came from, and an interval join of token spans with
section spans attributes it.  A token across an edge goes to one section by a rule:
``most`` (that with most of its bytes, the earlier one if equal), ``first`` or ``last``.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from matchguard.llm import frames, words

RANKS = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

Sections = Callable[[words.Texts], tuple[np.ndarray, np.ndarray]]


def lines(block: words.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Each line with its newline: where sections begin, and each row's offsets in that."""
    starts, _, rows = block.lines()
    return starts, rows


class Encoder:
    """Byte-pair encoding that also tells how many bytes each token has."""

    _built: dict[int, "Encoder"] = {}

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("sections", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self.length = np.zeros(max(table.values()) + 1, np.int64)
        self.length[list(table.values())] = [len(t) for t in table]

    @classmethod
    def of(cls, ranks: bytes) -> "Encoder":
        """One encoder for each worker process."""
        key = hash(ranks)
        if key not in cls._built:
            cls._built[key] = cls(ranks)
        return cls._built[key]

    def ends(self, text: str) -> np.ndarray:
        """The byte at which each token ends."""
        return np.cumsum(self.length[self.encoding.encode_ordinary(text)])


def attribute(ends: np.ndarray, sections: np.ndarray, rule: str = "most") -> tuple[np.ndarray, int]:
    """Tokens per section, and how many tokens crossed an edge.

    ``ends`` are the tokens' end bytes, ``sections`` the start bytes of sections that follow
    each other from 0 on.
    """
    starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
    owner = np.searchsorted(sections, starts, side="right") - 1
    last = np.searchsorted(sections, ends - 1, side="right") - 1
    crossing = np.flatnonzero(owner != last)
    if rule == "last":
        owner = last
    elif rule == "most":
        for i in crossing:
            edges = np.clip(np.append(sections[owner[i]:last[i] + 1], ends[i]), starts[i], ends[i])
            owner[i] += np.diff(edges).argmax()
    elif rule != "first":
        raise ValueError(f"unknown rule {rule}")
    return np.bincount(owner, minlength=len(sections)), len(crossing)


def section_tokens(docs: DataFrame, ranks_file: str, sections: Sections = lines, rule: str = "most") -> DataFrame:
    """Tokens of each section of each row of ``docs`` (doc_id, text).

    Returns doc_id, section (from 0), start_char, end_char and n_tokens; a text's sections
    add up to the tokens of the whole text.  Null and empty texts have one section of no
    tokens.  ``ranks_file`` lists the vocabulary, one base64 token and its rank per line; it
    is read here and sent to the executors.
    """
    with open(ranks_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder.of(ranks.value)
        for batch in batches:
            texts = batch.column("text")
            for block in words.texts(texts):
                starts, offsets = sections(block)
                counts = [attribute(encoder.ends(texts[block.first + i].as_py() or ""),
                                    starts[offsets[i]:offsets[i + 1]] - block.offsets[i], rule)[0] for i in range(block.rows)]
                characters = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
                row = np.repeat(np.arange(block.rows), np.diff(offsets))
                ends = np.append(starts[1:], len(block.data))
                base = characters[block.offsets[row]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row + block.first)), pa.array((np.arange(len(row)) - offsets[row]).astype(np.int32)),
                     pa.array(characters[starts] - base), pa.array(characters[ends] - base), pa.array(np.concatenate(counts))],
                    ["doc_id", "section", "start_char", "end_char", "n_tokens"])

    return frames.map_batches(docs.select("doc_id", "text"), count,
                              f"doc_id {dict(docs.dtypes)['doc_id']}, section int, start_char long, end_char long, n_tokens long")


def document_line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of all documents; the vocabulary lies in $TOKENIZER_DIR."""
    return section_tokens(frames.table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
