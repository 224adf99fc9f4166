import os
from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from zipgrove.llm.tokenizing import BYTE_BPE, WORD_BPE, CachingEncoder

TEXT_FRAGMENTS = [
    *" \n\t\x0b\x1c\xa0.,!'<|9éΣİ😀́",
    "  ",
    "it",
    "'s",
    "The",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text()
)


@cache
def encoder_of(file):
    return CachingEncoder(Path(os.environ["TOKENIZER_DIR"], file).read_text())


@pytest.mark.parametrize("file", [WORD_BPE, BYTE_BPE])
@settings(deadline=None, max_examples=300)
@given(texts=TEXTS)
def test_per_word_encoding_matches_full_text_encoding(plain_ids, file, texts):
    ids, offsets = encoder_of(file).encode(pa.array(texts, pa.string()))
    expected = [plain_ids(text, file) for text in texts]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected
    assert encoder_of(file).count(pa.array(texts, pa.string())).tolist() == [
        *map(len, expected)
    ]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], BYTE_BPE))
    tokenizer.normalizer = normalizers.Prepend(">")
    ids, _ = CachingEncoder(tokenizer.to_str()).encode(pa.array(["one two, three"]))
    assert ids.tolist() == tokenizer.encode("one two, three").ids
