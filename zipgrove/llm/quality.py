"""Quality rules: a table of thresholds, compiled into one projection of built-in functions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zipgrove.functions.binding import let
from zipgrove.functions.text import or_empty

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
_BULLET_LINE_PATTERN = r"^\s*[-*•‣◦▪]\s"
_ELLIPSIS_LINE_PATTERN = r"(\.\.\.|…)\s*$"
_WINDOW_WORDS = 3

# The most common function words of each language that the stop-word rule applies to.
STOP_WORDS = {
    "de": "auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "en": "a and are as at be by for from have in is it of on that the this to was with",
    "es": "a al con de del el en es la las los no para por que se su un una y",
    "fr": "au avec dans de des du en est et il la le les pour que qui sur un une à",
}


@dataclass(frozen=True)
class Rule:
    """A document passes if one of `MEASURES` lies within the bounds, which are inclusive.

    With `languages`, documents of any other or of no language pass.
    """

    name: str
    measure: str
    least: float | None = None
    most: float | None = None
    languages: Sequence[str] | None = None


def _ratio(part: str, whole: str) -> Callable[[Column], Column]:
    return lambda counts: counts[part] / F.greatest(counts[whole], F.lit(1))


METRICS: dict[str, Callable[[Column], Column]] = {
    "words": lambda counts: counts["n_words"],
    "mean_word_length": _ratio("word_chars", "n_words"),
    "symbols_per_word": _ratio("n_symbols", "n_words"),
    "stop_word_share": _ratio("n_stop_words", "n_words"),
    "repeated_word_share": _ratio("n_repeat_words", "n_words"),
    "repeated_line_share": _ratio("n_dup_lines", "n_lines"),
    "bullet_line_share": _ratio("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": _ratio("n_ellipsis_lines", "n_lines"),
}

TOO_SHORT = Rule("too_short", "words", least=50)
REPEATED_PHRASES = Rule("repeated_phrases", "repeated_word_share", most=0.5)

# Most bounds are those of Rae et al., "Scaling Language Models", 2021, appendix A. More repeated
# lines are allowed, since a short page may well have the same line as its header and its footer.
RULES = (
    TOO_SHORT,
    REPEATED_PHRASES,
    Rule("odd_word_lengths", "mean_word_length", least=3, most=10),
    Rule("many_symbols", "symbols_per_word", most=0.1),
    Rule("few_stop_words", "stop_word_share", least=0.04, languages=tuple(STOP_WORDS)),
    Rule("repeated_lines", "repeated_line_share", most=0.5),
    Rule("mostly_bullets", "bullet_line_share", most=0.9),
    Rule("many_ellipses", "ellipsis_line_share", most=0.3),
)


def assess_quality(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """For every row (doc_id, text, maybe lang): its `text_counts`, `failed_rules` and `kept`.

    Each row is judged alone, whole and without a shuffle, so repeated rows and null ids stay as
    they are. A null or empty text has counts and ratios of 0.
    """
    judged = documents.select(
        "doc_id", _build_assessment(documents, rules).alias("quality")
    )
    return judged.select("doc_id", "quality.*")


def filter_by_quality(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The rows that pass all rules, with all their columns."""
    return documents.filter(_build_assessment(documents, rules)["kept"])


def _build_assessment(documents: DataFrame, rules: Sequence[Rule]) -> Column:
    lang = F.col("lang") if "lang" in documents.columns else F.lit(None)

    def judged(counts: Column) -> Column:
        names = [F.when(_fails_rule(rule, counts, lang), rule.name) for rule in rules]
        failed = F.array_compact(F.array(*names).cast("array<string>"))
        return counts.withField("failed_rules", failed).withField(
            "kept", F.size(failed) == 0
        )

    return let(compute_text_counts(or_empty("text")), judged)


def _fails_rule(rule: Rule, counts: Column, lang: Column) -> Column:
    value = METRICS[rule.measure](counts)
    outside = (value < F.lit(rule.least)) | (value > F.lit(rule.most))
    return outside if rule.languages is None else outside & lang.isin(*rule.languages)


def compute_text_counts(text: Column) -> Column:
    """A struct of the counts behind all measures. Only lines with a word count as lines."""
    listed = " ".join(STOP_WORDS.values())
    stop_words = sorted({*listed.split(), *listed.title().split()})

    def counted(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_stop_words": F.size(F.filter(words, lambda word: word.isin(stop_words))),
            "n_lines": F.size(lines),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(_BULLET_LINE_PATTERN))
            ),
            "n_ellipsis_lines": F.size(
                F.filter(lines, lambda line: line.rlike(_ELLIPSIS_LINE_PATTERN))
            ),
        }
        return F.struct(
            *[count.cast("bigint").alias(name) for name, count in counts.items()]
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        all_words, lambda words: let(all_lines, lambda lines: counted(words, lines))
    )


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window that the text has more than once.

    Sorting hashes, with the position in their low half, leaves few windows to compare as text.
    """

    def hashed(_: Column, start: Column) -> Column:
        window = [F.get(words, start + offset) for offset in range(_WINDOW_WORDS)]
        return F.shiftleft(F.hash(*window).cast("bigint"), 32) + start

    def spelled_out(entry: Column) -> Column:
        start = entry.bitwiseAND(0xFFFFFFFF).cast("int") + 1
        places = F.sequence(start, start + _WINDOW_WORDS - 1)
        return F.struct(
            F.slice(words, start, _WINDOW_WORDS).alias("words"), places.alias("places")
        )

    openers = F.slice(words, 1, F.greatest(F.size(words) - _WINDOW_WORDS + 1, F.lit(0)))
    suspects = _filter_duplicates_by_key(
        F.transform(openers, hashed), lambda entry: F.shiftright(entry, 32)
    )
    repeats = _filter_duplicates_by_key(
        F.transform(suspects, spelled_out), lambda window: window["words"]
    )
    return F.size(F.array_distinct(F.flatten(repeats["places"])))


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items that share their key with another. Items must sort by their keys first."""

    def with_equal_neighbour(ordered: Column) -> Column:
        def has_one(item: Column, place: Column) -> Column:
            before = key(F.get(ordered, place - 1))
            after = key(F.get(ordered, place + 1))
            return (key(item) == before) | (key(item) == after)

        return F.filter(ordered, has_one)

    return let(F.sort_array(items), with_equal_neighbour)
