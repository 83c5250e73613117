"""Read the vocabulary files of public tokenizers."""

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def read_tokenizer_file(path: str | None, default_name: str) -> bytes:
    """Read the file at ``path``, or ``default_name`` in ``$TOKENIZER_DIR`` if no path is given.

    The contents are serialized with the tasks, so only the machine that submits the job needs the file.
    """
    return Path(
        path or os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], default_name)
    ).read_bytes()
