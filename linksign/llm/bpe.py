"""Byte-pair encoding and decoding with forced boundaries.

Some byte pairs occur inside no token of the vocabulary, so no merge can ever
span them.  A text is cut at such pairs, each fragment is encoded by itself,
and the ids are joined.  Fragments repeat a great deal, so each task encodes a
fragment once and then looks it up.

A cut must not change how the vocabulary's splitting pattern sees the text
either.  The pattern looks beyond a character only after white space and at an
apostrophe, so cuts follow no white space and precede no apostrophe.

Special tokens found in a text get their own ids, as the tokenizer's own
library does; padding and truncation are never applied.  Null and empty texts
have no tokens.  Any valid text decodes to itself.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken
from pyspark.sql import Column

from linksign.llm.blocks import SPACE, Block, text_function

#: Fragments that a task remembers before it starts afresh.
REMEMBERED = 1_000_000

#: How byte-level vocabularies split text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_vocabulary(path: str) -> str:
    """The text of a byte-level BPE tokenizer file, to be handed to the functions here."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def default_vocabulary() -> str:
    """The 50k byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def _byte_letters() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class _Remembered(dict):
    """Fragment to packed ids, computed when first asked for."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, fragment: bytes) -> bytes:
        ids = self[fragment] = np.array(self.encode(fragment.decode("utf-8", "replace")), "<u4").tobytes()
        return ids


class Codec:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        letters = _byte_letters()
        tokens = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items()}
        self.special = {token["content"].encode(): token["id"] for token in spec.get("added_tokens", [])}
        for token in self.special:
            tokens.pop(token, None)
        self.pieces = {i: token for token, i in (tokens | self.special).items()}
        engine = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=tokens, special_tokens={})
        self.known = _Remembered(engine.encode_ordinary)
        joined = np.zeros((256, 256), bool)
        for token in tokens:
            joined[list(token[:-1]), list(token[1:])] = True
        self.cuttable = ~joined
        self.cuttable[SPACE] = False
        self.cuttable[:, ord("'")] = False
        self.cuttable[:, 0x80:0xC0] = False  # inside a character
        self.specials = re.compile(b"(" + b"|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + b")")

    def fragments(self, data: np.ndarray) -> list[bytes]:
        """Cut text at the byte pairs that no token contains."""
        cut = np.zeros(len(data), bool)
        cut[1:] = self.cuttable[data[:-1], data[1:]]
        # White space beyond ASCII ends in a byte that letters end in too; it
        # starts with 0xC2 or takes three bytes, and nothing is cut after those.
        late = np.flatnonzero(cut)
        late = late[data[late - 1] >= 0x80]
        cut[late[(data[late - 2] < 0xC3) | (data[late - 2] > 0xDF)]] = False
        at = np.flatnonzero(cut)
        spread = np.full(len(data) + len(at), 0xFF, np.uint8)  # a byte that UTF-8 never uses
        spread[np.arange(len(data)) + np.cumsum(cut)] = data
        return spread.tobytes().split(b"\xff")

    def encode(self, text: bytes) -> bytes:
        """Token ids as little-endian 32-bit numbers."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        out = []
        for part in self.specials.split(text) if self.special else [text]:
            if part in self.special:
                out.append(np.uint32(self.special[part]).tobytes())
            elif part:
                out.extend(map(self.known.__getitem__, self.fragments(np.frombuffer(part, np.uint8))))
        return b"".join(out)

    def decode(self, ids: list[int]) -> bytes:
        """The text of token ids, special tokens included."""
        return b"".join(map(self.pieces.__getitem__, ids))


@lru_cache(maxsize=2)
def codec(vocabulary: str) -> Codec:
    """One codec per worker process and vocabulary."""
    return Codec(vocabulary)


def encoded_texts(block: Block, coder: Codec):
    """Packed ids of each text of a block."""
    raw, at = block.data.tobytes(), block.offsets.tolist()
    for lo, hi in zip(at, at[1:]):
        yield coder.encode(raw[lo:hi])


def token_digest(text: Column | str, vocabulary: str) -> Column:
    """Struct of ``n_tokens``, ``ids_sha256`` of the comma-joined ids and ``decoded_sha256`` of the decoded text."""

    def compute(block: Block) -> list:
        coder = codec(vocabulary)
        counts, encoded, decoded = [], [], []
        for packed in encoded_texts(block, coder):
            ids = np.frombuffer(packed, "<u4").tolist()
            counts.append(len(ids))
            encoded.append(hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
            decoded.append(hashlib.sha256(coder.decode(ids)).hexdigest())
        return [np.array(counts, np.int64), _strings(encoded), _strings(decoded)]

    return text_function(compute, "n_tokens long, ids_sha256 string, decoded_sha256 string")(text)


def token_ids(text: Column | str, vocabulary: str) -> Column:
    """Struct with ``ids``, the token ids of every text."""

    def compute(block: Block) -> list:
        import pyarrow as pa

        ids = [np.frombuffer(packed, "<u4").astype(np.int32) for packed in encoded_texts(block, codec(vocabulary))]
        return [pa.array(ids, pa.list_(pa.int32()))]

    return text_function(compute, "ids array<int>")(text)


def _strings(values: list[str]):
    import pyarrow as pa

    return pa.array(values, pa.string())
