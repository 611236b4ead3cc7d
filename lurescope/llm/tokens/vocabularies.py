"""Locate and read vocabulary files. Only the driver needs them; executors receive a broadcast."""

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_FILE_BYTES = 64 * 1024 * 1024


def read_vocabulary_file(path: str) -> bytes:
    """Read a vocabulary file, resolving a bare filename against the `TOKENIZER_DIR` directory."""
    file = Path(path)
    if file.name == path:
        file = Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, "."), path)
    if file.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(
            f"{file} is over {MAX_FILE_BYTES} bytes, too large to broadcast"
        )
    return file.read_bytes()
