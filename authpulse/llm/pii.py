"""Detect and redact personally identifiable information (PII) using only Spark built-in functions.

For each PII type, a regular expression finds candidate spans, a validator checks them, and context words raise or
lower their score. The patterns use possessive quantifiers and match only from the start of a character run, so long
runs take linear time and do not overflow the stack.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CONTEXT_BEFORE, _CONTEXT_AFTER = 40, 20
_CONTEXT_GAIN, _CONTEXT_LOSS = 0.35, 0.2
_BLOCK_SIZE = 256

# Context words that suggest a nearby number is not PII.
_NON_PII_CONTEXT = "version|build|invoice|order|serial|isbn|tracking"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Check whether a string of digits ends in a valid Luhn check digit."""

    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .try_cast("int")
        )

    return (
        _array_sum(F.transform(F.split(F.reverse(digits), ""), weight_digit)) % 10 == 0
    )


def passes_mod_97(iban: Column) -> Column:
    """Check whether an IBAN, in uppercase and without spaces, has valid check digits."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).try_cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _is_ip(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card(min_digits: int) -> Callable[[Column], Column]:
    return lambda match: F.length(_digits(match)).between(min_digits, 19) & passes_luhn(
        _digits(match)
    )


def _is_iban(match: Column) -> Column:
    iban = F.replace(match, F.lit(" "))
    return F.length(iban).between(15, 34) & passes_mod_97(iban)


@dataclass(frozen=True)
class Recogniser:
    """Detection rule for one PII type.

    Matches of ``pattern`` are leftmost and non-overlapping; a match that fails ``confirm`` is dropped without a retry.
    ``context`` is a regex of words that boost ``score``. ``clue`` is a prefilter regex; non-matching texts are skipped.
    """

    kind: str
    pattern: str
    score: float
    context: str
    confirm: Callable[[Column], Column] = lambda match: F.lit(True)
    clue: str = "[0-9]"


# These scores are high enough that the context penalty never takes them below 0.5.
BASE_RECOGNISERS = (
    Recogniser(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        "e-?mail|contact|write",
        clue="@",
    ),
    Recogniser(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        0.75,
        "ip|address|host|client|login",
        _is_ip,
    ),
    Recogniser(
        "card",
        r"[0-9](?:[ -]?+[0-9])++",
        0.8,
        "card|credit|debit|visa|mastercard",
        _is_card(16),
    ),
    Recogniser(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.75,
        "phone|tel|call|mobile|fax",
        lambda match: F.length(_digits(match)).between(8, 15),
    ),
)

# Recognisers that score below 0.5 need a context word to reach the default threshold.
EXTENDED_RECOGNISERS = (
    Recogniser(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        0.8,
        "iban|account|bank|transfer",
        _is_iban,
    ),
    Recogniser(
        "bankcard",
        r"(?<![0-9])[3-6][0-9]{3}(?:[0-9]{9,15}|(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{4,5})(?![0-9])",
        0.55,
        "card|credit|debit|visa|mastercard|amex",
        _is_card(13),
    ),
    Recogniser(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        0.55,
        "ssn|social security",
        lambda match: ~match.rlike("^(000|666|9)|-00-|0000$"),
    ),
    Recogniser(
        "npi",
        r"(?<![0-9])[12][0-9]{9}(?![0-9])",
        0.3,
        "npi|provider",
        lambda match: passes_luhn(F.concat(F.lit("80840"), match)),
    ),
    Recogniser(
        "localphone",
        r"(?<![0-9])(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[.-])[2-9][0-9]{2}[.-][0-9]{4}(?![0-9])",
        0.55,
        "phone|tel|call|mobile|fax",
    ),
    Recogniser(
        "secret",
        r"""(?i)(?:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?[^\s"']{8,}+["']?""",
        0.7,
        "login|user|auth|bearer",
        lambda match: match.rlike("[0-9]"),
    ),
)

RECOGNISERS = BASE_RECOGNISERS + EXTENDED_RECOGNISERS


def find_pii(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add a ``pii`` column of detected spans (``start``, ``end``, ``kind`` and ``score``), ordered by start.

    Spans of different types may overlap, but a span of a non-base type is dropped if the preceding span contains it.
    Null or empty text has no spans. Duplicate rows are processed independently; an existing ``pii`` column is replaced.
    """
    return docs.withColumn("pii", _find_spans(F.col("text"), recognisers, min_score))


def redact_pii(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Replace each PII span in ``text`` with a tag like ``<EMAIL>``. Overlapping spans are merged; null stays null."""
    text = F.col("text")

    def replace_spans(spans: Column, max_ends: Column, chunks: Column) -> Column:
        def render_gap_and_tag(span: Column, index: Column) -> Column:
            prev_end = F.zeroifnull(F.get(max_ends, index - 1))
            tag = F.format_string("<%s>", F.upper(span["kind"]))
            return F.when(
                span["start"] >= prev_end,
                F.concat(_chunked_substring(chunks, prev_end, span["start"]), tag),
            )

        return F.concat(
            F.array_join(F.transform(spans, render_gap_and_tag), ""),
            F.substr(text, F.array_max(max_ends) + 1),
        )

    def redact_text(spans: Column) -> Column:
        max_ends = _let(spans["end"], lambda ends: _prefix_scan(ends, F.array_max))
        chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_SIZE}}}"), 0)
        redacted = _let(
            max_ends,
            lambda ends: _let(chunks, lambda parts: replace_spans(spans, ends, parts)),
        )
        return F.when(F.size(spans) > 0, redacted).otherwise(text)

    return docs.withColumn(
        "text", _let(_find_spans(text, recognisers, min_score), redact_text)
    )


def _find_spans(
    text: Column, recognisers: Sequence[Recogniser], min_score: float
) -> Column:
    candidate_spans = [
        F.when(
            text.rlike(prefilter),
            _concat_non_null_arrays(
                [_apply_recogniser(text, recogniser) for recogniser in group]
            ),
        )
        for prefilter, group in groupby(recognisers, lambda recogniser: recogniser.clue)
    ]
    accepted_spans = F.filter(
        _concat_non_null_arrays(candidate_spans),
        lambda span: span["score"] >= min_score,
    )

    def compare_spans(left: Column, right: Column) -> Column:
        return F.coalesce(
            F.nullif(left["start"] - right["start"], F.lit(0)),
            right["end"] - left["end"],
        )

    def drop_contained(spans: Column) -> Column:
        base_kinds = [recogniser.kind for recogniser in BASE_RECOGNISERS]
        return F.filter(
            spans,
            lambda span, i: (i == 0)
            | span["kind"].isin(base_kinds)
            | (span["end"] > F.get(spans, i - 1)["end"]),
        )

    return _let(F.array_sort(accepted_spans, compare_spans), drop_contained)


def _apply_recogniser(text: Column, recogniser: Recogniser) -> Column:
    """Return one recogniser's spans, or null if nothing matches. Spans that fail validation get a null score."""

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            match = F.get(matches, index)
            before = F.get(gaps, index)
            after = F.get(gaps, index + 1)
            context = F.concat_ws(
                " ",
                F.right(before, F.lit(_CONTEXT_BEFORE)),
                F.left(after, F.lit(_CONTEXT_AFTER)),
            )
            boost = F.when(
                context.rlike(rf"(?i)\b(?:{recogniser.context})\b"), _CONTEXT_GAIN
            ).otherwise(0.0)
            penalty = F.when(
                context.rlike(rf"(?i)\b(?:{_NON_PII_CONTEXT})\b"), _CONTEXT_LOSS
            ).otherwise(0.0)
            score = F.when(
                recogniser.confirm(match),
                F.round(F.least(recogniser.score + boost - penalty, F.lit(1.0)), 2),
            )
            fields = {
                "start": end - F.length(match),
                "end": end,
                "kind": F.lit(recogniser.kind),
                "score": score,
            }
            return F.struct(*[value.alias(name) for name, value in fields.items()])

        end_deltas = F.transform(
            matches, lambda match, index: F.length(F.get(gaps, index)) + F.length(match)
        )
        return F.transform(
            _let(end_deltas, lambda deltas: _prefix_scan(deltas, _array_sum)),
            build_span,
        )

    def matches_to_spans(matches: Column) -> Column:
        gaps = F.split(text, recogniser.pattern)
        return F.when(
            F.size(matches) > 0,
            _let(gaps, lambda bound_gaps: locate_matches(matches, bound_gaps)),
        )

    return _let(
        F.regexp_extract_all(text, F.lit(recogniser.pattern), 0), matches_to_spans
    )


def _chunked_substring(chunks: Column, start: Column, end: Column) -> Column:
    """Extract a substring from chunked text. Slicing the full text would rescan it from the start on every call."""
    first = (start / _BLOCK_SIZE).cast("int")
    last = (end / _BLOCK_SIZE).cast("int")
    return F.substr(
        F.array_join(F.slice(chunks, first + 1, last - first + 1), ""),
        start % _BLOCK_SIZE + 1,
        end - start,
    )


def _prefix_scan(values: Column, reducer: Callable[[Column], Column]) -> Column:
    """Compute a running sum or maximum in blocks. Appending one element at a time would take quadratic time."""
    block_starts = F.sequence(F.lit(1), F.size(values), F.lit(_BLOCK_SIZE))

    def accumulate(block_aggregates: Column) -> Column:
        def reduce_prefix(_: Column, index: Column) -> Column:
            offset = index % _BLOCK_SIZE
            preceding_blocks = F.slice(
                block_aggregates, 1, (index / _BLOCK_SIZE).cast("int")
            )
            return reducer(
                F.concat(
                    preceding_blocks, F.slice(values, index - offset + 1, offset + 1)
                )
            )

        return F.transform(values, reduce_prefix)

    return _let(
        F.transform(
            block_starts, lambda start: reducer(F.slice(values, start, _BLOCK_SIZE))
        ),
        accumulate,
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda total, value: total + value)


def _concat_non_null_arrays(array_columns: list[Column]) -> Column:
    return F.flatten(
        F.filter(F.array(*array_columns), lambda values: values.isNotNull())
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inside a lambda, Spark would re-evaluate it per element."""
    return F.get(F.transform(F.array(value), lambda bound: body(bound)), 0)
