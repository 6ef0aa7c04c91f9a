"""Public byte-level vocabularies: rank files, tokenizer files and the byte alphabet.

A byte-level vocabulary lists byte strings; a piece's position is both its id
and its merge rank.  Files write the bytes either in base64 (rank files) or in
an alphabet of 256 printable characters (tokenizer files).
"""

from __future__ import annotations

import base64
import json
from functools import lru_cache

import numpy as np

# How byte-level vocabularies cut a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_alphabet() -> str:
    """256 characters that stand for the bytes: printable Latin-1 ones for
    themselves, the others for code points from 256 on, in order."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return "".join(chr(b) if b in printable else chr(next(spare)) for b in range(256))


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte pieces and their ranks from a ``.tiktoken`` or tokenizer ``.json`` file.

    Special tokens of a ``.json`` file are left out, so their strings in a
    text are ordinary text.
    """
    if path.endswith(".json"):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        special = {t["id"] for t in content.get("added_tokens", [])}
        to_byte = {c: b for b, c in enumerate(byte_alphabet())}
        return {bytes(to_byte[c] for c in piece): rank
                for piece, rank in content["model"]["vocab"].items() if rank not in special}
    with open(path, "rb") as file:
        return {base64.b64decode(piece): int(rank) for piece, rank in (line.split() for line in file if line.strip())}


@lru_cache(maxsize=2)
def rank_encoder(path: str):
    """An encoder over the file's pieces; it merges by rank, as the vocabulary defines.

    A worker builds it once and keeps it for its later tasks.
    """
    import tiktoken

    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})


def encode_to_bytes(encoder, text: str) -> bytes:
    """The ids of ``text`` as little-endian unsigned 32-bit integers."""
    return np.array(encoder.encode_ordinary(text), "<u4").tobytes()
