"""Detect and redact personal data (PII) using built-in Spark expressions, without a shuffle.

A regex finds candidate spans, a validator checks them, and context words raise or lower their score.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    element_at,
    encode,
    forall,
    greatest,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    substring,
    transform,
    translate,
    upper,
    when,
)

from meterflow.llm.matches import (
    find_all,
    running_max_ends,
    flatten_non_null,
    let,
    record,
)
from meterflow.llm.tables import select_doc_texts

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_BOOST = 0.35
CONTEXT_PENALTY = 0.2
# A number near these words is more likely to be a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = (
    "build checksum commit invoice isbn order release serial sku tracking version"
)
# Countries whose IBANs end in a full four-character group, keyed by IBAN length (ISO 13616).
IBAN_FULL_GROUP_COUNTRIES = {
    16: "BE",
    20: "AT BA EE KZ LT LU MN XK",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    32: "LC",
}

_CARD_CONTEXT_WORDS = "amex card carte credit debit karte mastercard tarjeta visa"


def passes_luhn(value: Column) -> Column:
    """Check that the value has 13 to 19 digits and a valid Luhn checksum."""

    def luhn_sum(digits):
        doubled = translate(digits, "0123456789", "0246813579")
        return _digit_sum(
            digits,
            lambda pos: _digit_at(when(pos % 2 == 0, doubled).otherwise(digits), -pos),
        )

    return let(
        _extract_digits(value),
        lambda digits: when(
            F.length(digits).between(13, 19), luhn_sum(digits) % 10 == 0
        ),
    )


def passes_mod_97(value: Column) -> Column:
    """Check that an IBAN equals 1 modulo 97 after moving its first four characters to the end (ISO 7064)."""

    def update_remainder(remainder, char):
        number = conv(char, 36, 10).cast("int")
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    chars = regexp_extract_all(
        regexp_replace(value, "^(.{4})(.*)", "$2$1"), lit(r"\w"), 0
    )
    return size(chars).between(15, 34) & (
        aggregate(chars, lit(0), update_remainder) == 1
    )


def passes_routing_check(value: Column) -> Column:
    """Check the ABA routing checksum: nine digits with repeating weights 3, 7, 1 must sum to a multiple of ten."""
    return (
        _digit_sum(
            value, lambda pos: _digit_at(value, pos) * _digit_at(lit("371" * 3), pos)
        )
        % 10
        == 0
    )


def is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def is_ipv6_address(value: Column) -> Column:
    """Check for eight groups, or fewer with one ``::``. A digit is required to exclude likely code identifiers."""
    n_groups, n_gaps = (
        regexp_count(value, lit(pattern)) for pattern in ("[^:]+", "::")
    )
    return (n_gaps == (n_groups < 8).cast("int")) & value.rlike("[0-9]")


def is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


def is_issued_ssn(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|0000$")


def mixes_letters_and_digits(value: Column) -> Column:
    return value.rlike("[0-9]") & value.rlike("[A-Za-z]")


@dataclass(frozen=True)
class Recognizer:
    """Detector for one kind of PII. Matches are dropped if ``validator`` returns false or null."""

    kind: str
    pattern: str
    score: float
    supporting_words: str
    validator: Callable[[Column], Column] | None = None

    def spans(self, text: Column, utf32: Column) -> Column:
        """Return the scored matches in ``text``. ``utf32`` is the same text encoded as UTF-32."""
        matches = find_all(text, lit(self.pattern))
        if self.validator:
            matches = F.filter(matches, lambda match: self.validator(match["value"]))
        return transform(matches, lambda match: self._scored(match, utf32))

    def _scored(self, match: Column, utf32: Column) -> Column:
        left_context = _slice_utf32(
            utf32, greatest(match["start"] - CONTEXT_CHARS, lit(0)), match["start"]
        )
        context = concat_ws(
            " ",
            left_context,
            _slice_utf32(utf32, match["end"], match["end"] + CONTEXT_CHARS),
        )

        def mentions(words):
            return context.rlike(
                rf"(?iu)(?<!\p{{L}})({'|'.join(words.split())})(?!\p{{L}})"
            ).cast("int")

        score = (
            self.score
            + CONTEXT_BOOST * mentions(self.supporting_words)
            - CONTEXT_PENALTY * mentions(NEGATIVE_CONTEXT_WORDS)
        )
        score = F.round(least(score, lit(1.0)), 2)
        return record(
            start=match["start"], end=match["end"], kind=lit(self.kind), score=score
        )


def _iban_pattern() -> str:
    """Build the IBAN regex.

    A short final group marks the end of an IBAN. After a full group, the country's IBAN length is needed to avoid
    consuming a following word such as EUR.
    """
    group = "(?: ?[A-Z0-9]{4})"
    country_patterns = [
        f"(?:{'|'.join(countries.split())})..{group}{{{length // 4 - 1}}}"
        for length, countries in IBAN_FULL_GROUP_COUNTRIES.items()
    ]
    return rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(country_patterns)}|....{group}{{2,7}}(?: ?[A-Z0-9]{{1,3}})?)\b"


# Quantifiers are possessive and anchored to the start of a run. Otherwise Java's regex engine would overflow its stack
# on long digit runs and take quadratic time on long words. Context never lowers these four below MIN_SCORE.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        "contact correo courriel email mail mailto",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.7,
        "address client host ip login server",
        is_ip_address,
    ),
    Recognizer("card", r"[0-9](?:[ -]?[0-9])++", 0.8, _CARD_CONTEXT_WORDS, passes_luhn),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.7,
        "call fax mobile phone tel telefon teléfono téléphone",
        is_phone_number,
    ),
)
RECOGNIZERS = (
    *CORE_RECOGNIZERS,
    # A card number followed by its expiry date or security code. The extra digits make the 'card' validator fail.
    Recognizer(
        "card_in_digits",
        r"(?<![0-9])(?:3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5}|[2-6][0-9]{3}(?:[ -]?[0-9]{4}){3})(?=[ -][0-9])",
        0.4,
        f"{_CARD_CONTEXT_WORDS} cvc cvv exp expires expiry",
        passes_luhn,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?:::?[0-9A-Fa-f]{1,4}+){2,7}+(?!:*\w)",
        0.7,
        "address client host ip ipv6 login server",
        is_ipv6_address,
    ),
    Recognizer(
        "iban",
        _iban_pattern(),
        0.8,
        "account bank compte cuenta iban konto",
        passes_mod_97,
    ),
    Recognizer(
        "routing_number", r"\b[0-9]{9}\b", 0.3, "aba routing", passes_routing_check
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.4,
        "security social ssn",
        is_issued_ssn,
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+-])(?<![0-9][ .])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        0.3,
        "call cell fax mobile phone tel telephone",
    ),
    Recognizer(
        "secret",
        r"(?<![\w/+-])[\w/+-]{20,}+",
        0.2,
        "apikey bearer credential key passwd password secret token",
        mixes_letters_and_digits,
    ),
)

# Every recognizer requires one of these characters, so texts without them are scanned only once.
_PREFILTER_PATTERN = "[0-9@]"


def find_pii_spans(
    text: Column, min_score: float = MIN_SCORE, kinds: Sequence[str] | None = None
) -> Column:
    """Return the PII spans scoring at least ``min_score``, ordered by kind (as in ``RECOGNIZERS``), then by start.

    Each span has ``start`` and exclusive ``end`` offsets in code points, a ``kind`` and a ``score``. Only spans of
    different kinds can overlap. Substrings of a match that fails validation are not retried.
    """
    recognizers = [
        recognizer
        for recognizer in RECOGNIZERS
        if kinds is None or recognizer.kind in kinds
    ]
    candidates = let(
        encode(text, "UTF-32"),
        lambda utf32: array(*[rec.spans(text, utf32) for rec in recognizers]),
    )
    spans = F.filter(
        flatten_non_null(candidates), lambda span: span["score"] >= min_score
    )
    return when(text.rlike(_PREFILTER_PATTERN), spans).otherwise(array())


def find_personal_data(
    docs: DataFrame, min_score: float = MIN_SCORE, kinds: Sequence[str] | None = None
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` that ``find_pii_spans`` detects in its full text.

    Null or empty text has no spans. Rows are processed independently, including duplicates and rows with a null ID.
    Other columns are ignored, and empty input produces empty output.
    """
    return select_doc_texts(docs).select(
        "doc_id", find_pii_spans(col("text"), min_score, kinds).alias("spans")
    )


def redact_personal_data(
    docs: DataFrame, min_score: float = MIN_SCORE, kinds: Sequence[str] | None = None
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``, preserving all rows and columns.

    Overlapping spans are merged and take the kind of the first span. Text without spans, including null text,
    is left unchanged.
    """
    text = col("text")

    def redact(spans):
        return when(size(spans) > 0, _replace_spans(text, spans)).otherwise(text)

    return docs.withColumn(
        "text", let(sort_array(find_pii_spans(text, min_score, kinds)), redact)
    )


def _slice_utf32(utf32: Column, start: Column, end: Column) -> Column:
    """Extract a substring from UTF-32 bytes, because slicing a Spark string rescans it from the start each time."""
    # The decoder strips one leading byte-order mark, so prepend one to preserve any BOM in the text itself.
    with_bom = concat(
        lit("\ufeff".encode("utf-32-be")),
        substring(utf32, 4 * start + 1, 4 * (end - start)),
    )
    return decode(with_bom, "UTF-32")


def _replace_spans(text: Column, spans: Column) -> Column:
    def rebuild_text(utf32, max_ends):
        def build_segment(span, index):
            prefix = _slice_utf32(utf32, max_ends[index], span["start"])
            segment = concat(prefix, lit("["), upper(span["kind"]), lit("]"))
            return when(span["start"] >= max_ends[index], segment)

        suffix = _slice_utf32(utf32, element_at(max_ends, -1), F.length(text))
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    return let(
        encode(text, "UTF-32"),
        lambda utf32: let(
            running_max_ends(spans), lambda ends: rebuild_text(utf32, ends)
        ),
    )


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _digit_at(digits: Column, pos: Column) -> Column:
    return F.ascii(substring(digits, pos, 1)) - ord("0")


def _digit_sum(digits: Column, term: Callable[[Column], Column]) -> Column:
    """Sum ``term(pos)`` over the 1-based positions in ``digits``."""
    return aggregate(
        sequence(lit(1), F.length(digits)), lit(0), lambda acc, pos: acc + term(pos)
    )
