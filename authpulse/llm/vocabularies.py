"""Read the vocabulary files of public tokenizers. The files are read on the driver and broadcast."""

import base64
import os
from pathlib import Path


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a token-to-rank mapping from a file with one Base64-encoded token and its rank per line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {
        token: int(rank)
        for encoded_token, rank in lines
        if (token := base64.b64decode(encoded_token))
    }
