"""Tests for text deobfuscation. All words and obfuscations here are synthetic."""

import cProfile
import pstats
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import ODD_TEXTS, documents
from zipgrove.llm.arrays import split_words
from zipgrove.llm.deobfuscation import (
    Decoder,
    CacheMissError,
    TokenizedTexts,
    find_deobfuscation_edits,
)
from zipgrove.llm.fragments import Vocabulary, find_merge_edits
from zipgrove.llm.language import LanguageModel
from zipgrove.llm.viterbi import NgramCostCache, to_code_points


def uneven_counts(gram):
    return 1_000 if gram.endswith("_") else zlib.crc32(gram.encode()) % 3 * 200


def equal_counts(gram):
    return 0


def partly_cached_counts(gram):
    if len(gram) == 4 and zlib.crc32(gram.encode()) % 200 == 0:
        raise CacheMissError(gram)
    return uneven_counts(gram)


def test_decoding_avoids_per_character_python_calls():
    rng = random.Random(21)
    texts = ["".join(rng.choices("abcd", k=30)) + "oo" for _ in range(3_000)]
    tokenized = TokenizedTexts(*split_words(pa.array(texts)))
    with cProfile.Profile() as profile:
        edits = find_deobfuscation_edits(tokenized, Decoder(uneven_counts))
    assert len(edits) > len(texts) / 2
    assert pstats.Stats(profile).total_calls < sum(map(len, texts))


@pytest.mark.parametrize("count", [uneven_counts, equal_counts, partly_cached_counts])
def test_batch_decoding_matches_scalar_decoding(count):
    rng = random.Random(22)
    lengths = [*rng.choices(range(12), k=1_500), 64, 65, 300]
    segments = ["".join(rng.choices("aaoollöд𝒶11$0*|. -(!²\0😀", k=n)) for n in lengths]
    scalar_decoder = Decoder(count)
    batch_decoder = Decoder(count)

    def decode_or_none(segment):
        try:
            return scalar_decoder.decode(segment)
        except CacheMissError:
            return None

    expected = list(map(decode_or_none, segments))
    assert expected != segments
    for batch_size in (0, 700, len(segments)):
        batch = pa.array(segments[:batch_size], pa.string())
        assert batch_decoder.decode_all(batch).to_pylist() == expected[:batch_size]


def test_ngram_cost_cache_handles_hash_collisions():
    def cost_fn(context, character):
        return float(zlib.crc32((context + character).encode()))

    text = "".join(random.Random(23).choices("ab 𝒶", k=500))
    cost_cache = NgramCostCache(cost_fn, slot_bits=2)
    starts = np.arange(len(text) - 3)
    expected = [cost_fn(text[start : start + 3], text[start + 3]) for start in starts]
    for _ in range(2):
        assert cost_cache.within(to_code_points(text), starts).tolist() == expected


def test_incremental_merge_search_matches_full_scan(spark):
    model_cache = LanguageModel.fit(
        documents(spark, enumerate(["you nitwit of a dolt"] * 50))
    ).cache.value
    decoder = Decoder(lambda gram: model_cache["grams"].get(gram, 0))
    vocabulary = Vocabulary(*model_cache["vocabulary"])
    rng = random.Random(24)
    fragments = [
        "n1t wit",
        "(ni tw 1t),",
        "d0 lt's",
        "do lt",
        "n1t",
        "wit",
        "you",
        "of,",
        "a.",
        "-",
    ]
    texts = [" ".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(300)]
    tokenized = TokenizedTexts(
        *split_words(pa.array(["n1t wit", *ODD_TEXTS, *texts, "nit w1t"]))
    )
    tokenized = tokenized.edited(find_merge_edits(tokenized, decoder, vocabulary))
    tokenized = tokenized.edited(find_deobfuscation_edits(tokenized, decoder))

    full_scan_edits = find_merge_edits(tokenized, decoder, vocabulary)
    assert tokenized.unedited and len(full_scan_edits) > 100
    assert (
        find_merge_edits(tokenized, decoder, vocabulary, tokenized.unedited)
        == full_scan_edits
    )
