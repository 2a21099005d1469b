"""Resolve paths to tokenizer vocabulary files."""

import os

from tillstar.errors import InputError


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return a file's path in ``folder`` (default ``$TOKENIZER_DIR``). Only the driver needs it."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise InputError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)
