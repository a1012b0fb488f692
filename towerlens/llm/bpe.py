"""Byte-level BPE encoding and decoding with the ranks of a public tokenizer.

Texts are encoded by the tiktoken library from a rank file given by path. The file is read
once, where the job is started, and sent to the workers (a rank file is a fixed vocabulary,
about 1 MB), so executors need no copy of it. Long texts are first cut where the split
pattern always ends a match, which bounds the memory of a call and changes no token.

Ids are kept as binary columns of little-endian unsigned 32-bit integers: compact, and ready
for training files.

Defined results: null and empty texts give no tokens; control strings such as
``<|endoftext|>`` inside a text are ordinary text; other columns pass through unless they
have the output column's name, which is then replaced.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from towerlens.llm.tables import read_corpus

# The pattern that cuts text into the pieces that BPE encodes one by one.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Texts are cut at the first safe place after this many characters, ids after so many tokens.
PART_CHARS, PART_TOKENS = 100_000, 50_000
# Places where a match always ends and that no lookahead sees across: before white space that
# follows something else, and between a letter or number and a punctuation mark.
SAFE_END = re.compile(r"\S(?=[ \n])|[^\W_](?=[.,;:!?。、，])")

_encodings: dict[str, tiktoken.Encoding] = {}


def encoding_of(rank_file: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content; built once in each process."""
    name = hashlib.sha256(rank_file).hexdigest()
    if name not in _encodings:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines()) if token}
        _encodings[name] = tiktoken.Encoding(name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return _encodings[name]


def safe_parts(text: str, part_chars: int = PART_CHARS) -> Iterator[str]:
    """``text`` in parts whose tokens, one after the other, are the tokens of the whole."""
    start = 0
    while len(text) - start > part_chars:
        cut = SAFE_END.search(text, start + part_chars)
        if cut is None:
            break
        yield text[start : cut.end()]
        start = cut.end()
    yield text[start:]


def _token_bytes(encoding: tiktoken.Encoding, text: str | None) -> bytes:
    if not text:
        return b""
    return b"".join(np.asarray(encoding.encode_ordinary(part), "<u4").tobytes() for part in safe_parts(text))


def decoded_parts(encoding: tiktoken.Encoding, ids: bytes | None, part_tokens: int = PART_TOKENS) -> Iterator[bytes]:
    """The bytes that the tokens stand for, in parts."""
    tokens = np.frombuffer(ids or b"", "<u4")
    for start in range(0, len(tokens), part_tokens):
        yield encoding.decode_bytes(tokens[start : start + part_tokens].tolist())


def _sent_ranks(docs: DataFrame, rank_path: str) -> Broadcast[bytes]:
    with open(rank_path, "rb") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, rank_path: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with ``ids_col``: the token ids of ``text_col``, 4 bytes each."""
    ranks = _sent_ranks(docs, rank_path)

    @pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = encoding_of(ranks.value)
        for texts in batches:
            yield pd.Series([_token_bytes(encoding, text) for text in texts], dtype=object)

    return docs.withColumn(ids_col, encode(F.col(text_col)))


def decode_ids(docs: DataFrame, rank_path: str, ids_col: str = "token_ids", bytes_col: str = "decoded") -> DataFrame:
    """``docs`` with ``bytes_col``: the bytes that the tokens in ``ids_col`` stand for."""
    ranks = _sent_ranks(docs, rank_path)

    @pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = encoding_of(ranks.value)
        for ids in batches:
            yield pd.Series([b"".join(decoded_parts(encoding, x)) for x in ids], dtype=object)

    return docs.withColumn(bytes_col, decode(F.col(ids_col)))


def _decoded_digest(encoding: tiktoken.Encoding, ids: bytes) -> str:
    digest = hashlib.sha256()
    for part in decoded_parts(encoding, ids):
        digest.update(part)
    return digest.hexdigest()


def encode_checked(docs: DataFrame, rank_path: str, text_col: str = "text", out_col: str = "encoded") -> DataFrame:
    """``docs`` with ``out_col``: a struct of the ``token_ids`` of ``text_col`` and
    ``decoded_sha256``, a digest of the bytes they decode to. Each task has one worker, and so one
    copy of the tokenizer, for both directions; decoded bytes never leave it."""
    ranks = _sent_ranks(docs, rank_path)

    @pandas_udf("token_ids binary, decoded_sha256 string")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoding = encoding_of(ranks.value)
        for texts in batches:
            ids = [_token_bytes(encoding, text) for text in texts]
            yield pd.DataFrame({"token_ids": ids, "decoded_sha256": [_decoded_digest(encoding, x) for x in ids]}, dtype=object)

    return docs.withColumn(out_col, encode(F.col(text_col)))


def default_rank_path() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def encoded_documents(docs: DataFrame, rank_path: str | None = None) -> DataFrame:
    """doc_id, token count and ids of each document, with digests of the ids and of the bytes
    they decode to, by which a reader of the ids can check them."""
    encoded = encode_checked(docs.select("doc_id", "text"), rank_path or default_rank_path())
    return encoded.select(
        "doc_id",
        (F.octet_length("encoded.token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("encoded.token_ids", 256).alias("ids_sha256"),
        "encoded.decoded_sha256",
        "encoded.token_ids",
    )


def encoding_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document of the corpus."""
    return encoded_documents(read_corpus(spark, tables_dir, "documents")).drop("token_ids")
