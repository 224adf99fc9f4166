import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from zipgrove.llm.tokenizing import BYTE_BPE, WORD_BPE


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoder that maps a whole text to token ids using a tokenizer file."""
    tokenizer_dir = Path(os.environ["TOKENIZER_DIR"])
    tokenizers = {
        file: Tokenizer.from_file(str(tokenizer_dir / file))
        for file in (WORD_BPE, BYTE_BPE)
    }

    def encode(text, file=WORD_BPE):
        return tokenizers[file].encode(text or "", add_special_tokens=False).ids

    return encode
