"""Token counts of whole texts, with huge texts encoded in overlapping chunks that are spliced safely."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level BPE files split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 200_000
OVERLAP_CHARS = 2_000


@lru_cache(maxsize=4)
def byte_level_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a tokenizer .json file, ids and added special tokens included.

    Such files write a byte that is no visible Latin-1 character as the character 256 + n,
    where n counts those bytes from 0 up. Ids follow the order of the merges, so they serve as
    ranks.
    """
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    special = {token["content"]: token["id"] for token in model["added_tokens"]}
    visible = [b for b in range(256) if 33 <= b <= 126 or (b >= 161 and b != 173)]
    hidden = [b for b in range(256) if b not in set(visible)]
    byte_of = {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}
    ranks = {bytes(byte_of[c] for c in piece): i for piece, i in model["model"]["vocab"].items() if piece not in special}
    return tiktoken.Encoding("byte_level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def stable_boundaries(encoding: tiktoken.Encoding, text: str, tokens: list[int]) -> dict[int, int]:
    """Byte offsets at which a token ends and any encoding of the text must part tokens, with the tokens before each.

    No split alternative goes on from a character that isn't white space to a space, so
    wherever the encoder starts, a new piece begins at such a space.
    """
    ends = np.cumsum([len(encoding.decode_single_token_bytes(t)) for t in tokens])
    data = np.frombuffer(text.encode(), np.uint8)
    space = np.flatnonzero((data[1:] == 32) & (data[:-1] > 32) & (data[:-1] < 127)) + 1
    found = np.isin(ends, space)
    return dict(zip(ends[found].tolist(), (np.flatnonzero(found) + 1).tolist(), strict=True))


def count_long_text(encoding: tiktoken.Encoding, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """The number of tokens of one text, encoded in chunks of about `chunk` characters.

    Two neighbouring chunks are spliced at the last stable boundary that both have in their
    overlap. If there is none, the next chunk starts earlier and the left one ends later, up to
    the whole text.
    """
    encode = lambda part: encoding.encode(part, allowed_special="all")
    start, total, skip = 0, 0, 0
    while True:
        size = chunk
        while True:
            part = text[start : start + size]
            tokens = encode(part)
            if start + size >= len(text):
                return total + len(tokens) - skip
            lap = min(overlap * size // chunk, size)
            next_start = start + size - lap
            shared = text[next_start : start + size]
            left = stable_boundaries(encoding, part, tokens)
            right = stable_boundaries(encoding, shared, encode(shared))
            offset = len(part.encode()) - len(shared.encode())
            common = [end for end in right if end + offset in left]
            if common:
                break
            size *= 2
        splice = max(common)
        total += left[splice + offset] - skip
        start, skip = next_start, right[splice]


def count_texts(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    """(id, text) to (id, n_bytes, n_tokens)."""
    encoding = byte_level_encoding(path)
    for batch in batches:
        n_bytes, n_tokens = [], []
        for text in batch.column(1):
            text = text.as_py() or ""
            n_bytes.append(len(text.encode()))
            if len(text) > CHUNK_CHARS:
                n_tokens.append(count_long_text(encoding, text))
            else:
                n_tokens.append(len(encoding.encode(text, allowed_special="all")))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_bytes, pa.int64()), pa.array(n_tokens, pa.int64())], ["id", "n_bytes", "n_tokens"])


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 512, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: id, n_bytes (UTF-8), n_tokens and over_limit (more than `limit` tokens).

    `tokenizer` is the path of a byte-level BPE .json file that every node has. No begin or end
    tokens are added; the text of a special token counts as that one token. Null and empty
    texts have no tokens. Null ids, repeated rows and other columns change nothing.
    """
    counted = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = counted.schema["id"].dataType.simpleString()
    return counted.mapInArrow(lambda batches: count_texts(batches, tokenizer), f"id {id_type}, n_bytes long, n_tokens long").withColumn(
        "over_limit", F.col("n_tokens") > limit
    )
