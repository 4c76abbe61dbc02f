"""Detect and redact credentials, using regexes for known formats and entropy for unknown ones.

A *candidate* is a long run of characters from one class, such as hexadecimal or base64. Character
counts and Shannon entropy are updated incrementally over a sliding window. A candidate is flagged
as a secret if any window reaches its class's threshold, so padding cannot hide a key. Candidates
that match the allow-list are ignored.

All logic uses row-level built-in Spark expressions, so there is no shuffle.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kith.llm.expressions import index_range, let, or_empty, prefix_scan

# Sum entropy in fixed point so that rounding errors do not accumulate over a long candidate.
_UNITS_PER_BIT = 2**20


@dataclass(frozen=True)
class SecretPattern:
    """A Java regex whose matches are reported if ``group`` has at least ``min_length`` characters."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """An entropy rule that flags a run of ``alphabet`` if any ``window`` reaches ``min_bits`` per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)

# Narrower classes come first. About 98% of random window-length strings reach their class's threshold.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 20, 2.95),
    CharacterClass("entropy_upper", string.ascii_uppercase + string.digits, 20, 3.45),
    CharacterClass(
        "entropy_mixed", string.ascii_letters + string.digits + "+/_-", 24, 3.95
    ),
)

# Regexes for known false positives; a match anywhere in the candidate suppresses it.
ALLOW_LIST = (
    # Plain numbers, words, and paths or slugs made of them.
    r"^(?!.*([a-z][A-Z]|[A-Za-z][0-9]|[0-9][A-Za-z]))",
    # Camel-case identifiers.
    r"^(?!.*([A-Z].?[A-Z]|[0-9+]))",
    # UUIDs.
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    # Placeholders and sequential characters.
    r"(?i)example|placeholder|changeme|dummy|abcdefghij|0123456789",
)


@dataclass(frozen=True)
class SecretScanner:
    """Secret detection rules. The allow-list applies only to entropy candidates, not to ``patterns``."""

    patterns: tuple[SecretPattern, ...] = PATTERNS
    classes: tuple[CharacterClass, ...] = CHARACTER_CLASSES
    allow_list: tuple[str, ...] = ALLOW_LIST

    def spans(self, text: Column | str) -> Column:
        """Return an array of ``kind, start, end`` structs, sorted by start and then by rule order.

        Offsets are zero-based code point positions and the end is exclusive. Spans of the same kind
        are leftmost, non-overlapping matches. A null or empty text yields an empty array.
        """
        text = or_empty(text)
        kinds = F.lit([rule.kind for rule in (*self.patterns, *self.classes)])
        span_arrays = [
            _pattern_spans(text, pattern, rank)
            for rank, pattern in enumerate(self.patterns)
        ]
        if self.classes:
            span_arrays.append(self._entropy_spans(text))
        return F.transform(
            F.sort_array(F.concat(*span_arrays)),
            lambda span: F.struct(
                kinds[span.rank].alias("kind"),
                span.start.alias("start"),
                span.end.alias("end"),
            ),
        )

    def _entropy_spans(self, text: Column) -> Column:
        """Find runs of the combined alphabet in one pass, then scan only those runs for each class."""

        def scan_run(run: Column) -> Column:
            return F.concat(
                *(
                    self._class_spans(run, class_index)
                    for class_index in range(len(self.classes))
                )
            )

        alphabet = "".join(char_class.alphabet for char_class in self.classes)
        runs = _find_matches(
            text,
            _build_run_regex(
                alphabet, min(char_class.window for char_class in self.classes)
            ),
        )
        return F.flatten(F.transform(runs, scan_run))

    def _class_spans(self, run: Column, class_index: int) -> Column:
        char_class = self.classes[class_index]
        # Skip candidates that fully match a narrower class, since that class evaluates them.
        narrower_regexes = [
            f"^{_build_run_regex(other.alphabet, other.window)}$"
            for other in self.classes[:class_index]
        ]

        def is_secret(candidate: Column) -> Column:
            case_expr = F.when(F.lit(False), False)
            for regex in (*self.allow_list, *narrower_regexes):
                case_expr = case_expr.when(candidate.value.rlike(regex), False)
            return case_expr.otherwise(
                peak_entropy(candidate.value, char_class) >= char_class.min_bits
            )

        secret_matches = F.filter(
            _find_matches(
                run.value, _build_run_regex(char_class.alphabet, char_class.window)
            ),
            is_secret,
        )
        rank = len(self.patterns) + class_index
        return F.transform(secret_matches, lambda match: _span(match, rank, run.start))


def scan_secrets(
    docs: DataFrame, scanner: SecretScanner = SecretScanner()
) -> DataFrame:
    """Add a ``secrets`` column with the :meth:`SecretScanner.spans` of each row's full ``text``."""
    return docs.withColumn("secrets", scanner.spans("text"))


def redact_secrets(
    docs: DataFrame, scanner: SecretScanner = SecretScanner(), mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``, merging overlapping or adjacent spans.

    No rows are dropped. Null texts and texts without secrets are returned unchanged.
    """
    text = F.col("text")

    def mask_spans(
        spans: Column, running_max_ends: Column, characters: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        def build_segment(span: Column, index: Column) -> Column:
            return F.when(
                index == 0, F.concat(slice_text(F.lit(0), span.start), F.lit(mask))
            ).when(
                span.start > running_max_ends[index - 1],
                F.concat(
                    slice_text(running_max_ends[index - 1], span.start), F.lit(mask)
                ),
            )

        suffix = slice_text(F.element_at(running_max_ends, -1), F.size(characters))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    def redact_text(spans: Column) -> Column:
        # Slice a character array: seeking takes constant time, whereas substring scans from the start.
        redacted_text = let(
            prefix_scan(spans.end, F.greatest),
            lambda running_max_ends: let(
                F.split(text, ""),
                lambda chars: mask_spans(spans, running_max_ends, chars),
            ),
        )
        return F.when(F.size(spans) > 0, redacted_text).otherwise(text)

    return docs.withColumn("text", let(scanner.spans(text), redact_text))


def peak_entropy(candidate: Column, char_class: CharacterClass) -> Column:
    """Return the maximum window entropy, in bits per character, of a run of the class's alphabet.

    For counts ``c`` in a window of size ``w``, the entropy is ``log2(w) - sum(c * log2(c)) / w``. The
    accumulator tracks the counts, that sum (``mass``) and its minimum so far (``least``).
    """
    xlogx_terms = [c * math.log2(c) if c else 0 for c in range(char_class.window + 2)]
    xlogx_table = F.lit([round(term * _UNITS_PER_BIT) for term in xlogx_terms]).cast(
        "array<long>"
    )

    def build_state(counts: Column, xlogx_sum: Column, min_sum: Column) -> Column:
        return F.struct(
            counts.alias("counts"), xlogx_sum.alias("mass"), min_sum.alias("least")
        )

    def compute_min_sum(symbols: Column) -> Column:
        def slide_window(state: Column, index: Column) -> Column:
            incoming = symbols[index]
            outgoing = F.get(symbols, index - char_class.window)
            prev_count = state.counts[incoming] - incoming.eqNullSafe(outgoing).cast(
                "int"
            )
            outgoing_delta = (
                xlogx_table[state.counts[outgoing]]
                - xlogx_table[state.counts[outgoing] - 1]
            )
            xlogx_sum = (
                state.mass
                - F.coalesce(outgoing_delta, F.lit(0))
                + xlogx_table[prev_count + 1]
                - xlogx_table[prev_count]
            )
            counts = F.transform(
                state.counts,
                lambda count, symbol: F.when(symbol == incoming, prev_count + 1)
                .when(symbol == outgoing, count - 1)
                .otherwise(count),
            )
            return build_state(
                counts,
                xlogx_sum,
                F.least(state.least, F.when(index >= char_class.window - 1, xlogx_sum)),
            )

        initial_state = build_state(
            F.array_repeat(F.lit(0), len(char_class.alphabet)),
            xlogx_table[0],
            xlogx_table[char_class.window],
        )
        return F.aggregate(
            index_range(F.size(symbols)), initial_state, slide_window
        ).least

    alphabet = F.lit(char_class.alphabet)
    symbols = F.transform(
        F.split(candidate, ""), lambda char: F.position(char, alphabet) - 1
    )
    return math.log2(char_class.window) - let(symbols, compute_min_sum) / (
        char_class.window * _UNITS_PER_BIT
    )


def _build_run_regex(alphabet: str, min_length: int) -> str:
    """Build a regex for a run of ``alphabet`` characters, using ranges because they match fastest."""
    codes = set(map(ord, alphabet))
    range_starts = sorted(code for code in codes if code - 1 not in codes)
    range_ends = sorted(code for code in codes if code + 1 not in codes)
    ranges = "".join(
        rf"\x{{{a:x}}}-\x{{{b:x}}}"
        for a, b in zip(range_starts, range_ends, strict=True)
    )
    return f"[{ranges}]{{{min_length},}}"


def _find_matches(text: Column, regex: str) -> Column:
    """Return an array of ``value, start`` matches, with offsets derived from match and gap lengths."""

    def build_match(value: Column, end: Column) -> Column:
        return F.struct(value.alias("value"), (end - F.length(value)).alias("start"))

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, regex), 1, F.size(values))
        segment_lengths = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        ends = F.when(
            F.size(values) > 0, prefix_scan(segment_lengths, lambda a, b: a + b)
        ).otherwise(F.array())
        return F.zip_with(values, ends, build_match)

    return let(F.regexp_extract_all(text, F.lit(regex), 0), add_offsets)


def _span(match: Column, rank: int, offset: Column | int = 0) -> Column:
    start = match.start + offset
    end = start + F.length(match.value)
    return F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"))


def _pattern_spans(text: Column, pattern: SecretPattern, rank: int) -> Column:
    def meets_min_length(match: Column) -> Column:
        group_value = F.regexp_extract(match.value, pattern.regex, pattern.group)
        return (
            F.length(group_value if pattern.group else match.value)
            >= pattern.min_length
        )

    matches = F.filter(_find_matches(text, pattern.regex), meets_min_length)
    return F.transform(matches, lambda match: _span(match, rank))
