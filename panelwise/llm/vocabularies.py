"""Path resolution for public pretrained tokenizer files. Tokenizers are never trained here."""

import os

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`.

    Only the driver reads the file; executors receive the vocabulary by broadcast.
    """
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(
            f"pass the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(directory, name)
