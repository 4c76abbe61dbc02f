"""Text quality counts and ratios, computed per row with built-in Spark functions.

A word is a run of characters other than ASCII whitespace. All statistics cover the full text and
take near-linear time in its length. Counts are 0 for null or empty text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kith.llm.expressions import index_range, let, or_empty

REPEAT_WINDOW = 8

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOLS = "#*$%&|<>"


def text_counts(text: Column | str) -> Column:
    """Return a struct of word, character and line counts.

    Fields: ``n_words``, ``word_chars`` (total word length), ``n_distinct_words``, ``n_symbols``,
    ``n_capitals``, ``n_stops`` (full stops), ``n_lines`` (non-blank lines), ``n_dup_lines`` (non-blank
    lines that duplicate an earlier one) and ``n_repeat_words`` (words covered by a repeated 8-gram).
    """
    text = or_empty(text)

    def count_occurrences(characters: str) -> Column:
        stripped = text
        for character in characters:
            stripped = F.replace(stripped, F.lit(character))
        return F.octet_length(text) - F.octet_length(stripped)

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": count_occurrences(_SYMBOLS),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_stops": count_occurrences("."),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
    return let(
        F.regexp_extract_all(text, F.lit(_WORD), 0),
        lambda words: let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def text_ratios(counts: Column) -> dict[str, Column]:
    """Return the ``words`` count and largely length-independent ratios from a :func:`text_counts` struct."""

    def ratio(numerator: str, denominator: str) -> Column:
        return counts[numerator] / F.greatest(counts[denominator], F.lit(1))

    return {
        "words": counts["n_words"].cast("double"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "stops_per_word": ratio("n_stops", "n_words"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "word_variety": F.log(counts["n_distinct_words"] + 2)
        / F.log(counts["n_words"] + 2),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
        "duplicate_line_share": ratio("n_dup_lines", "n_lines"),
        "words_per_line": ratio("n_words", "n_lines"),
    }


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting the n-grams so duplicates are adjacent."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram.window.isin(
                *(F.get(sorted_ngrams, index + offset).window for offset in (-1, 1))
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        deltas = F.transform(
            starts, lambda start, index: start - F.get(starts, index - 1)
        )
        ngram_size = F.lit(REPEAT_WINDOW)
        return F.aggregate(
            deltas, F.lit(0), lambda acc, delta: acc + F.least(delta, ngram_size)
        )

    def add_position(ngram: Column, start: Column) -> Column:
        return F.struct(ngram.alias("window"), start.alias("start"))

    def count_from_ngrams(ngrams: Column) -> Column:
        all_distinct = F.size(F.array_distinct(ngrams)) == F.size(ngrams)
        duplicate_starts = let(
            F.sort_array(F.transform(ngrams, add_position)), find_duplicate_starts
        )
        return F.when(all_distinct, 0).otherwise(
            let(duplicate_starts, count_covered_words)
        )

    def build_ngram(start: Column) -> Column:
        return F.concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW))

    return let(
        F.transform(index_range(F.size(words) - REPEAT_WINDOW + 1), build_ngram),
        count_from_ngrams,
    )
