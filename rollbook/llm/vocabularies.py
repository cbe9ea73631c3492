"""Public tokenizer files, read once on the driver and shipped to the executors."""

from __future__ import annotations

import base64
import os
from pathlib import Path

BYTE_LEVEL_RANKS = "byte_bpe_multi_50k.tiktoken"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"

# Pre-tokenization regex for the byte-level BPE rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def tokenizer_file(filename: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory``, falling back to ``TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"name the folder that holds {filename}, or set TOKENIZER_DIR")
    return Path(directory) / filename


def read_ranks(path: Path | str) -> dict[bytes, int]:
    """Read a BPE rank file with one base64-encoded token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
