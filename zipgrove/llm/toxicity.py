"""Toxicity scoring of deobfuscated texts, using a lexicon learned from labelled documents.

The model is a noisy-OR: each term in a text (a word or word stem) can independently make it toxic.
A single insult therefore carries the same weight regardless of text length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipgrove.llm.arrays import (
    BatchIterator,
    counts_to_offsets,
    flatten_list_array,
    to_list_array,
    is_run_start,
    counts_to_parent_indices,
    concat_ranges,
    slice_text_batches,
)
from zipgrove.llm.deobfuscation import TokenizedTexts, split_alpha_words
from zipgrove.llm.frames import deduplicate_by_id, deduplicate_texts
from zipgrove.llm.language import LanguageModel, WordSlices
from zipgrove.staging import scratch_scope, stage

_STEM_LENGTHS = range(4, 9)
# Term selection: minimum toxic example count and log-likelihood ratio against the base rate.
_MIN_SUPPORT = 3
_MIN_EVIDENCE = 5.0
# Smoothing prior: a pseudocount of non-toxic examples added to every term.
_PRIOR_CLEAN_EXAMPLES = 0.5
_EM_ITERATIONS = 100


@dataclass(frozen=True)
class ToxicityModel:
    """A character-level language model for deobfuscation and a weighted lexicon of toxic terms."""

    language: LanguageModel
    terms: pa.Array
    weights: np.ndarray
    base_weight: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_examples: int = 200_000,
    ) -> ToxicityModel:
        """Fit the language model on all texts and the lexicon on labels (doc_id, toxic).

        At most `max_examples` labelled documents are sampled, by a hash of the id. Labels other
        than 0 and 1 are ignored, and conflicting labels for a document resolve to 1. Without toxic
        examples, every score is 0. Every term with enough support and evidence gets a weight.
        """
        language = LanguageModel.fit(documents)
        with scratch_scope():
            valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).filter(
                "toxic IN (0, 1)"
            )
            shuffled_labels = deduplicate_by_id(valid_labels, "doc_id").orderBy(
                F.xxhash64("doc_id")
            )
            sampled_labels = F.broadcast(shuffled_labels.limit(max_examples))
            labelled_docs = deduplicate_texts(documents).join(sampled_labels, "doc_id")
            examples = stage(language.restore(labelled_docs.select("toxic", "text")))
            terms = _select_toxic_terms(examples)
            return cls(
                language,
                terms,
                *_fit_weights(_count_term_patterns(examples, terms), len(terms)),
            )

    def restore(self, documents: DataFrame) -> DataFrame:
        """Return each row's doc_id and deobfuscated text."""
        return self.language.restore(documents.select("doc_id", "text"))

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each row's doc_id, `score` (0 to 1) and contributing `terms` by descending weight.

        Each text is scored as a whole. Null and empty texts get the baseline score of a text with
        no matching terms. Rows with a null or duplicate id are scored like any other.
        """
        terms = self.terms
        weights = self.weights
        base_weight = self.base_weight

        def score_texts(slices: WordSlices) -> BatchIterator:
            for batch, words in slices:
                text_ids, term_ids = _match_terms_in_words(words, terms)
                total_weights = base_weight + np.bincount(
                    text_ids, weights[term_ids], len(batch)
                )
                order = np.lexsort((-weights[term_ids], text_ids))
                order = order[weights[term_ids[order]] >= 0.1]
                top_terms = to_list_array(
                    terms.take(term_ids[order]),
                    np.bincount(text_ids[order], None, len(batch)),
                )
                scores = np.round(1 - np.exp(-total_weights), 9)
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "score": scores, "terms": top_terms}
                )

        texts = documents.select(F.col("doc_id").cast("bigint"), "text")
        schema = "doc_id long, score double, terms array<string>"
        return self.language.map_words(texts, score_texts, schema)


def _find_term_occurrences(
    texts: pa.Array, terms: pa.Array | None = None
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the distinct (text index, term index) pairs and the term vocabulary.

    The vocabulary is `terms` if given, otherwise all terms in the texts. Whole words have a
    trailing space to distinguish them from stems.
    """
    words, codes, counts = split_alpha_words(texts)
    whole_words = pc.binary_join_element_wise(words, "", " ")
    stems = [
        pc.utf8_slice_codeunits(whole_words, 0, length) for length in _STEM_LENGTHS
    ]
    forms = pa.concat_arrays([whole_words, *stems])
    if terms is None:
        encoded = forms.dictionary_encode()
        terms = encoded.dictionary
        form_term_ids = encoded.indices
    else:
        form_term_ids = pc.index_in(forms, terms).fill_null(-1)
    form_term_ids = form_term_ids.to_numpy().reshape(len(_STEM_LENGTHS) + 1, len(words))

    has_match = (form_term_ids >= 0).any(axis=0)[codes]
    text_ids, codes = _deduplicate_pairs(
        counts_to_parent_indices(counts)[has_match], codes[has_match]
    )
    term_ids = form_term_ids[:, codes]
    text_ids = np.broadcast_to(text_ids, term_ids.shape)
    return *_deduplicate_pairs(text_ids[term_ids >= 0], term_ids[term_ids >= 0]), terms


def _match_terms_in_words(
    words: TokenizedTexts, terms: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return `_find_term_occurrences` pairs for tokenized texts, matching each distinct word once."""
    word_ids, term_ids, _ = _find_term_occurrences(words.distinct, terms)
    term_counts = np.bincount(word_ids, minlength=len(words.distinct))
    has_match = (term_counts > 0)[words.codes]
    text_ids, codes = _deduplicate_pairs(
        counts_to_parent_indices(words.counts)[has_match], words.codes[has_match]
    )
    term_ids = term_ids[
        concat_ranges(counts_to_offsets(term_counts)[codes], term_counts[codes])
    ]
    return _deduplicate_pairs(np.repeat(text_ids, term_counts[codes]), term_ids)


def _deduplicate_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(left << 32 | right)
    pairs = pairs[is_run_start(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _count_terms(batches: BatchIterator) -> BatchIterator:
    for batch in slice_text_batches(batches):
        text_ids, term_ids, terms = _find_term_occurrences(batch["text"])
        is_toxic = batch["toxic"].to_numpy()[text_ids] == 1
        toxic_counts, doc_counts = (
            np.bincount(ids, None, len(terms)) for ids in (term_ids[is_toxic], term_ids)
        )
        yield pa.record_batch(
            {"term": terms, "toxic": toxic_counts, "seen": doc_counts}
        )


def _select_toxic_terms(examples: DataFrame) -> pa.Array:
    """Select the terms whose toxic rate is significantly higher than the base rate."""
    total, toxic_total = examples.agg(
        F.count("*"), F.count_if(F.col("toxic") == 1)
    ).first()
    base_rate = (toxic_total + 0.5) / (total + 1)
    toxic_count = F.sum("toxic")
    doc_count = F.sum("seen")
    toxic_rate = toxic_count / doc_count
    clean_llr = F.coalesce(
        (doc_count - toxic_count) * F.log((1 - toxic_rate) / (1 - base_rate)), F.lit(0)
    )
    llr = toxic_count * F.log(toxic_rate / base_rate) + clean_llr
    is_candidate = (toxic_count >= _MIN_SUPPORT) & (
        toxic_rate >= min(2 * base_rate, (1 + base_rate) / 2)
    )
    selected = (
        examples.mapInArrow(_count_terms, "term string, toxic long, seen long")
        .groupBy("term")
        .agg(F.when(is_candidate, llr).alias("evidence"))
        .filter(F.col("evidence") >= _MIN_EVIDENCE)
        .toArrow()
        .sort_by([("evidence", "descending"), ("term", "ascending")])
    )
    return selected["term"].combine_chunks().cast(pa.string())


def _count_term_patterns(examples: DataFrame, terms: pa.Array) -> pa.Table:
    """Count examples by label and set of matched terms."""

    def extract_term_ids(batches: BatchIterator) -> BatchIterator:
        for batch in slice_text_batches(batches):
            text_ids, term_ids, _ = _find_term_occurrences(batch["text"], terms)
            terms_per_text = to_list_array(
                term_ids.astype(np.int32), np.bincount(text_ids, minlength=len(batch))
            )
            yield pa.record_batch({"toxic": batch["toxic"], "terms": terms_per_text})

    example_terms = examples.mapInArrow(extract_term_ids, "toxic int, terms array<int>")
    return example_terms.groupBy("toxic", "terms").count().toArrow()


def _fit_weights(patterns: pa.Table, num_terms: int) -> tuple[np.ndarray, float]:
    """Fit P(toxic) = 1 - exp(-base_weight - sum of matched term weights) by expectation maximization.

    Each iteration splits responsibility for a toxic example among its terms in proportion to their
    weights, so the weight of a term that only co-occurs with an insult decays.
    """
    term_ids, term_counts = flatten_list_array(patterns["terms"].combine_chunks())
    pattern_ids = counts_to_parent_indices(term_counts)
    example_counts = patterns["count"].to_numpy()
    toxic_counts = example_counts * patterns["toxic"].to_numpy()
    smoothed_counts = (
        np.bincount(term_ids, example_counts[pattern_ids], num_terms)
        + _PRIOR_CLEAN_EXAMPLES
    )
    weights = (
        np.bincount(term_ids, toxic_counts[pattern_ids], num_terms) / smoothed_counts
    )
    base_weight = toxic_counts.sum() / (example_counts.sum() + 1)
    for _ in range(_EM_ITERATIONS if base_weight else 0):
        total_weights = base_weight + np.bincount(
            pattern_ids, weights[term_ids], len(example_counts)
        )
        responsibility = toxic_counts / np.maximum(-np.expm1(-total_weights), 1e-12)
        weights *= (
            np.bincount(term_ids, responsibility[pattern_ids], num_terms)
            / smoothed_counts
        )
        base_weight *= responsibility.sum() / (example_counts.sum() + 1)
    return weights, float(base_weight)
