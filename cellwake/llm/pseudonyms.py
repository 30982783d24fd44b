"""Format-preserving pseudonymisation of PII in text, using only Spark SQL functions.

Each value is matched by regex, validated, encoded as a number within the domain of valid values for
its format, permuted with a keyed cipher and formatted back. A card number therefore maps to another
number with a valid check digit, and a date to another date. Equal values get the same pseudonym in
all documents regardless of separators, and distinct values never collide. No lookup table or
shuffle is needed.

The key is part of the query plan, so plans and event logs need the same protection as the key.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwake.llm import frames
from cellwake.llm.feistel import FeistelCipher, let

# The first matching format is used, so 03/04/2024 parses as March and 25/12/2024 as December.
_DATE_FORMATS = (
    "yyyy-{M}-{d}",
    "yyyy/{M}/{d}",
    "{M}/{d}/yyyy",
    "{d}/{M}/yyyy",
    "{M}-{d}-yyyy",
    "{d}-{M}-yyyy",
    "{d}.{M}.yyyy",
    "MMMM {d}, yyyy",
    "{d} MMMM yyyy",
    "MMM {d}, yyyy",
    "{d} MMM yyyy",
)
# Each cycle-walking step yields an invalid date with probability < 1/25; all of them with < 1e-33.
_MAX_DATE_STEPS = 24
# Contiguous code point ranges of digits and letters: Latin, Greek, Cyrillic, Armenian, Hebrew,
# Arabic, Devanagari, Thai, Georgian, kana, Chinese and Hangul.
_EMAIL_LOCAL_PART_RANGES = (
    "0-9 A-Z a-z À-Ö Ø-Þ ß-ö ø-ÿ Ā-ſ Α-Ρ Σ-Ω ά-ώ Ѐ-Я а-џ Ա-Ֆ ա-ֆ \u05d0-\u05ea \u0621-\u064a "
    "अ-ह ก-ฮ ა-ჰ ぁ-ゖ ァ-ヺ 一-龥 가-힣"
).split()
# The first two digits of a payment card number.
_CARD_SCHEME_PATTERN = r"(?:2[2-7]|[3-6]\d)"
_CARD_CHARS = len("1234 1234 1234 1234")
# Two-digit country calling codes, keyed by typical national number length (ITU-T E.164).
_CALLING_CODES = {
    8: "45|47|65",
    9: "27|31|32|33|34|36|40|41|46|48|51|56|61|66|84|94",
    10: "20|30|39|44|49|52|54|55|57|58|63|81|82|86|90|91|92|98",
}
# Single Euro Payments Area (SEPA) country codes, keyed by IBAN length (ISO 13616).
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE|VA",
    23: "GI",
    24: "AD|CZ|ES|RO|SE|SK",
    25: "PT",
    26: "IS",
    27: "FR|GR|IT|MC|SM",
    28: "CY|HU|PL",
    31: "MT",
}


def _split_characters(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("."), 0)


def _extract_numbers(value: Column, pattern: str = "[0-9]") -> Column:
    return F.regexp_extract_all(value, F.lit(pattern), 0).cast("array<long>")


def _join_digits(digits: Column) -> Column:
    return F.array_join(digits.cast("array<string>"), "")


def _replace_characters(value: Column, pattern: str, replacements: Column) -> Column:
    """Replace each ``pattern`` match in ``value`` with the next character of ``replacements``."""
    parts = F.zip_with(
        F.split(value, pattern),
        _split_characters(replacements),
        lambda a, b: F.concat_ws("", a, b),
    )
    return F.array_join(parts, "")


def _permute_decimal(permute: FeistelCipher, digits: Column, tweak: Column) -> Column:
    return _join_digits(
        permute(
            _extract_numbers(digits), F.array_repeat(F.lit(10), F.length(digits)), tweak
        )
    )


def _permute_ranges(
    permute: FeistelCipher, value: Column, ranges: list[str], tweak: Column
) -> Column:
    """Permute each character of ``value`` within whichever of ``ranges`` (e.g. ``a-z``) holds it.

    Returns null if no character falls in any of the ranges.
    """
    char_class = f"[{''.join(ranges)}]"
    range_starts = F.lit(sorted(ord(char_range[0]) for char_range in ranges))
    range_sizes = F.lit(
        [ord(char_range[-1]) - ord(char_range[0]) + 1 for char_range in sorted(ranges)]
    )

    def range_index(code: Column) -> Column:
        return F.size(F.filter(range_starts, lambda start: start <= code)) - 1

    codes = F.transform(F.regexp_extract_all(value, F.lit(char_class), 0), F.ascii)
    digits = F.transform(codes, lambda code: code - range_starts[range_index(code)])
    permuted = permute(
        digits, F.transform(codes, lambda code: range_sizes[range_index(code)]), tweak
    )
    new_codes = F.zip_with(
        permuted, codes, lambda digit, code: digit + range_starts[range_index(code)]
    )
    new_chars = F.transform(
        new_codes, lambda code: F.format_string("%c", code.cast("int"))
    )
    return F.when(
        value.rlike(char_class),
        _replace_characters(value, char_class, F.array_join(new_chars, "")),
    )


def _luhn_sum(digits: Column) -> Column:
    def apply_weight(digit: Column, index: Column) -> Column:
        return F.when((index % 2 == 1) & (digit < 9), digit * 2 % 9).otherwise(digit)

    weighted = F.transform(F.reverse(_extract_numbers(digits)), apply_weight)
    return F.aggregate(weighted, F.lit(0).cast("long"), lambda acc, x: acc + x) % 10


def _rewrite_card(value: Column, permute: FeistelCipher) -> Column:
    """Pseudonymise a Luhn-valid card number, preserving the two-digit card scheme prefix.

    The last digit of each four-digit group, counted from the right, is adjusted to preserve that
    group's contribution to the Luhn sum. A pseudonym therefore never forms a valid number with an
    adjacent group unless the original does.
    """

    def rewrite_digits(digits: Column) -> Column:
        scheme = digits.substr(1, 2)
        group_end_pattern = r".(?=(?:.{4})*$)"
        payload = F.regexp_replace(digits, f"^..|{group_end_pattern}", "")
        permuted = _permute_decimal(permute, payload, F.concat(F.lit("card"), scheme))
        new_digits = _replace_characters(
            digits, f"(?<=..)(?!{group_end_pattern}).", permuted
        )
        group_pattern = F.lit(f".*?{group_end_pattern}")
        groups = (
            F.regexp_extract_all(number, group_pattern, 0)
            for number in (digits, new_digits)
        )
        return F.array_join(F.zip_with(*groups, restore_luhn_sum), "")

    def restore_luhn_sum(old: Column, new: Column) -> Column:
        last_digit = F.pmod(
            new.substr(-1, 1).cast("int") + _luhn_sum(old) - _luhn_sum(new), F.lit(10)
        )
        return F.overlay(new, last_digit.cast("string"), F.length(new))

    rewritten = let(F.regexp_replace(value, "[^0-9]", ""), rewrite_digits)
    is_valid = (F.length(value) <= _CARD_CHARS) & (_luhn_sum(value) == 0)
    return F.when(is_valid, _replace_characters(value, "[0-9]", rewritten))


def _values(candidate: Column) -> Column:
    """Split a run of five or more four-digit groups at the boundaries of its valid card numbers.

    Any other candidate is returned as a single-element array.
    """
    stride, window_size = len("1234 "), _CARD_CHARS

    def is_card(start: Column) -> Column:
        window = F.substring(candidate.cast("binary"), start + 1, window_size).cast(
            "string"
        )
        return window.rlike(f"^{_CARD_SCHEME_PATTERN}") & (_luhn_sum(window) == 0)

    def add_card_offsets(offsets: Column, start: Column) -> Column:
        is_next_card = (start >= F.element_at(offsets, -1)) & is_card(start)
        return F.when(
            is_next_card, F.concat(offsets, F.array(start, start + window_size))
        ).otherwise(offsets)

    def split_at_offsets(offsets: Column) -> Column:
        ends = F.array_append(F.slice(offsets, 2, F.size(offsets)), F.length(candidate))
        return F.zip_with(
            offsets, ends, lambda start, end: candidate.substr(start + 1, end - start)
        )

    starts = F.sequence(F.lit(0), F.length(candidate) - window_size, F.lit(stride))
    needs_split = candidate.rlike(r"^\d{4}(?:[ -]\d{4}){4,}+$")
    segments = F.aggregate(
        starts, F.array(F.lit(0)), add_card_offsets, split_at_offsets
    )
    return F.when(needs_split, segments).otherwise(F.array(candidate))


def _iban_remainder(iban: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    rotated = F.regexp_replace(F.replace(iban, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    return F.aggregate(_split_characters(rotated), F.lit(0), update_remainder)


def _rewrite_iban(value: Column, permute: FeistelCipher) -> Column:
    """Pseudonymise an IBAN with valid check digits, preserving its country and other letters."""

    def set_check_digits(iban: Column) -> Column:
        check_digits = 98 - _iban_remainder(F.overlay(iban, F.lit("00"), 3))
        return F.overlay(iban, F.format_string("%02d", check_digits), 3)

    account = F.regexp_replace(value, "^.{4}|[^0-9]", "")
    permuted = _permute_decimal(
        permute, account, F.concat(F.lit("iban"), value.substr(1, 2))
    )
    new_iban = _replace_characters(value, "[0-9]", F.concat(F.lit("00"), permuted))
    return F.when(set_check_digits(value) == value, let(new_iban, set_check_digits))


def _rewrite_ssn(value: Column, permute: FeistelCipher) -> Column:
    """Pseudonymise an SSN. It is invalid if a part is all zeros or the area is 666 or above 899."""
    area, group, serial = (_extract_numbers(value, "[0-9]+")[i] for i in range(3))
    digits = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(permuted: Column) -> Column:
        new_area = permuted[0] + 1 + (permuted[0] >= 665).cast("int")
        formatted = F.format_string(
            "%03d%02d%04d", new_area, permuted[1] + 1, permuted[2] + 1
        )
        return _replace_characters(value, "[0-9]", formatted)

    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return F.when(
        is_valid, let(permute(digits, F.lit([898, 99, 9999]), F.lit("ssn")), format_ssn)
    )


def _rewrite_phone(value: Column, permute: FeistelCipher) -> Column:
    """Pseudonymise a phone number, preserving +1, +7 or the country code's first two digits."""
    country_prefix = F.regexp_extract(value, r"^\+([17]|[0-9]{2})", 1)
    number = F.substr(
        F.regexp_replace(value, "[^0-9]", ""), F.length(country_prefix) + 1
    )
    permuted = _permute_decimal(permute, number, F.lit("phone"))
    return _replace_characters(value, "[0-9]", F.concat(country_prefix, permuted))


def _rewrite_ipv4(value: Column, permute: FeistelCipher) -> Column:
    """Pseudonymise an IPv4 address with no octet above 255, preserving each octet's digit count."""
    octets = _extract_numbers(value, "[0-9]+")
    lower_bounds = F.transform(
        octets, lambda n: F.when(n < 10, 0).when(n < 100, 10).otherwise(100)
    )
    radices = F.transform(
        octets, lambda n: F.when(n < 10, 10).when(n < 100, 90).otherwise(156)
    )
    permuted = permute(
        F.zip_with(octets, lower_bounds, lambda a, b: a - b), radices, F.lit("ipv4")
    )
    new_octets = F.zip_with(permuted, lower_bounds, lambda a, b: (a + b).cast("string"))
    return F.when(F.array_max(octets) <= 255, F.array_join(new_octets, "."))


def _rewrite_hex_address(value: Column, permute: FeistelCipher) -> Column:
    """Pseudonymise a hex address, preserving zeros so its full and short forms stay equivalent."""
    return _permute_ranges(permute, value, ["1-9", "A-F", "a-f"], F.lit("hex"))


def _rewrite_email(value: Column, permute: FeistelCipher) -> Column:
    """Pseudonymise the local part. Digits map to digits; letters keep their script and case."""
    local_part = F.substring_index(value, "@", 1)
    domain = F.substr(value, F.length(local_part) + 1)
    permuted = _permute_ranges(
        permute, local_part, _EMAIL_LOCAL_PART_RANGES, F.lower(domain)
    )
    return F.concat(permuted, domain)


def _permute_day(permute: FeistelCipher, date: Column) -> Column:
    """Permute a date within the years 1900 to 2099 by cycle walking (Black and Rogaway 2002).

    Month and day keep their digit counts, a day above 12 stays above 12, and May, whose name is its
    own abbreviation, stays May. This ensures a pseudonym parses with the same format as its original.
    """
    year = F.year(date)
    month = F.month(date)
    day = F.dayofmonth(date)
    min_day = F.when(day < 10, 1).when(day <= 12, 10).otherwise(13)
    n_days = F.when(day < 10, 9).when(day <= 12, 3).otherwise(19)
    month_groups = ([1, 2, 3, 4, 6, 7, 8, 9], [5], [10, 11, 12])
    months = F.coalesce(
        *(F.when(month.isin(group), F.lit(group)) for group in month_groups)
    )
    parts = F.array(F.floor(year / 10), year % 10, day, F.array_position(months, month))
    lower_bounds = F.array(F.lit(190), F.lit(0), min_day, F.lit(1))
    radices = F.array(F.lit(20), F.lit(10), n_days, F.size(months))

    def decode_date(digits: Column) -> Column:
        new_parts = [digits[i] + lower_bounds[i] for i in range(3)]
        return F.format_string(
            "%1$d%2$d-%4$d-%3$d", *new_parts, months[digits[3]]
        ).try_cast("date")

    def cycle_walk(digits: Column, step: Column) -> Column:
        is_done = (step > 1) & decode_date(digits).isNotNull()
        return F.when(is_done, digits).otherwise(
            permute(digits, radices, F.lit("date"))
        )

    initial_digits = F.zip_with(parts, lower_bounds, lambda a, b: a - b)
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_MAX_DATE_STEPS)),
        initial_digits,
        cycle_walk,
        decode_date,
    )


def _rewrite_date(value: Column, permute: FeistelCipher) -> Column:
    """Pseudonymise a valid calendar date. All date formats share the same permutation."""

    def rewrite_parsed(date: Column) -> Column:
        def format_like_original(new_date: Column) -> Column:
            variants = product(_DATE_FORMATS, ("MM", "M"), ("dd", "d"))
            formats = dict.fromkeys(
                template.format(M=m, d=d) for template, m, d in variants
            )
            formatted_pairs = (
                (F.date_format(date, fmt), F.date_format(new_date, fmt))
                for fmt in formats
            )
            return F.coalesce(
                *(F.when(before == value, after) for before, after in formatted_pairs)
            )

        return F.when(
            date.isNotNull(), let(_permute_day(permute, date), format_like_original)
        )

    parsed_dates = (
        F.try_to_date(value, template.format(M="M", d="d"))
        for template in _DATE_FORMATS
    )
    return let(F.coalesce(*parsed_dates), rewrite_parsed)


class PiiFormat(NamedTuple):
    """A PII type and its regex. ``rewrite`` returns the pseudonym, or null for an invalid value."""

    kind: str
    pattern: str
    rewrite: Callable[[Column, FeistelCipher], Column]


_OCTET_PATTERN = r"(?:0|[1-9]\d{0,2})"
_YEAR_PATTERN = r"(?:19|20)\d\d"
_MONTH_PATTERN = (
    "(?:Jan(?:uary)?|Feb(?:ruary)?|Mar(?:ch)?|Apr(?:il)?|May|June?|July?|Aug(?:ust)?"
    "|Sep(?:tember)?|Oct(?:ober)?|Nov(?:ember)?|Dec(?:ember)?)"
)
_DATE_PATTERNS = (
    rf"{_YEAR_PATTERN}[/-]\d\d?[/-]\d\d?",
    rf"\d\d?[./-]\d\d?[./-]{_YEAR_PATTERN}",
    rf"{_MONTH_PATTERN} \d\d?, {_YEAR_PATTERN}",
    rf"\d\d? {_MONTH_PATTERN} {_YEAR_PATTERN}",
)
# Four digits that do not start a date or hex address; the second pattern also rules out a card.
_FOUR_DIGITS_PATTERN = r"\d{4}(?![/-]\d\d?[/-]|:\p{XDigit})"
_LAST_FOUR_DIGITS_PATTERN = rf"{_FOUR_DIGITS_PATTERN}(?!(?: \d{{4}}){{3}}(?! \d{{4}}))"
_PHONE_PATTERNS = (
    r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[ .-]\d{3}[.-])\d{4}",
    rf"\d{{3}} \d{{3}} {_LAST_FOUR_DIGITS_PATTERN}",
    r"\+[17](?:[ ()-]{0,2}\d){10}",
    # End the match at the digit group that reaches the typical length, even if more groups follow.
    *(
        rf"\+(?:{codes})(?:[ ()-]{{0,2}}\d){{{n}}}\d{{0,3}}"
        for n, codes in _CALLING_CODES.items()
    ),
    r"\+[2-689]\d(?:[ -]?\d){6,12}",
    r"\+(?:7|[2-689]\d\d?) ?\(\d{1,4}\)(?:[ -]?\d){6,10}",
)
_CARD_PATTERNS = (
    # Lengths other than 16 require a card scheme prefix, to avoid matching timestamps and ISBNs.
    rf"{_CARD_SCHEME_PATTERN}\d{{11,17}}|\d{{16}}",
    rf"\d{{4}}(?:[ -]{_FOUR_DIGITS_PATTERN}){{3,}}",
    r"\d{4}[ -]\d{6}[ -]\d{4,5}",
)
_IBAN_PATTERNS = (
    *(
        rf"(?:{codes})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
        for length, codes in _IBAN_COUNTRIES.items()
    ),
    r"[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?",
)
_HEX_DIGIT_PATTERN = r"\p{XDigit}"
_IPV6_GROUP_PATTERN = rf"(?::{_HEX_DIGIT_PATTERN}{{1,4}})"
_IPV6_PATTERN = rf"{_HEX_DIGIT_PATTERN}{{4}}(?:{_IPV6_GROUP_PATTERN}{{7}}|{_IPV6_GROUP_PATTERN}{{1,5}}:(?:{_IPV6_GROUP_PATTERN}{{1,5}}|:)|:{_IPV6_GROUP_PATTERN}{{2,6}})"
_MAC_PATTERN = rf"{_HEX_DIGIT_PATTERN}{{2}}(?::{_HEX_DIGIT_PATTERN}{{2}}){{5}}"

PII_FORMATS = (
    PiiFormat(
        "email",
        r"[\pL\d._%+-]{1,64}+@(?:[\pL\d-]{1,63}+\.){1,8}\pL{2,63}",
        _rewrite_email,
    ),
    PiiFormat(
        "iban", rf"(?=[A-Z]{{2}}\d)(?:{'|'.join(_IBAN_PATTERNS)})", _rewrite_iban
    ),
    PiiFormat("card", "|".join(_CARD_PATTERNS), _rewrite_card),
    PiiFormat(
        "ssn",
        rf"\d{{3}}(?:-\d\d-\d{{4}}| \d\d {_LAST_FOUR_DIGITS_PATTERN})",
        _rewrite_ssn,
    ),
    PiiFormat("phone", "|".join(_PHONE_PATTERNS), _rewrite_phone),
    PiiFormat("ipv4", rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}", _rewrite_ipv4),
    PiiFormat("ipv6", _IPV6_PATTERN, _rewrite_hex_address),
    PiiFormat("mac", _MAC_PATTERN, _rewrite_hex_address),
    PiiFormat("date", "|".join(_DATE_PATTERNS), _rewrite_date),
)

# A match must not be part of a longer word or decimal number, but a time may directly follow a date.
_CANDIDATE_PATTERN = (
    r"(?<![A-Za-z\d])(?<!\d\.)(?:"
    + "|".join(fmt.pattern for fmt in PII_FORMATS)
    + r")(?=T\d|(?![A-Za-z\d]|\.\d))"
)


def pseudonymise(docs: DataFrame, secret: str) -> DataFrame:
    """Replace every valid ``PII_FORMATS`` match with a pseudonym, returning one row per input row.

    Returns ``doc_id``, the new ``text``, ``n_replaced`` and ``pseudonyms``, which lists the kind and
    new value of each replacement in text order. Values that fail validation are left unchanged.
    Null text stays null and, like empty text, has no replacements.

    Texts are never truncated. Where formats overlap, the leftmost match takes precedence, then the
    first listed format; in a run of four-digit groups, the leftmost valid card number does.
    Duplicate rows get identical results. Other columns are ignored, and empty input returns no rows.
    """
    return _rewrite_pii(docs, FeistelCipher(secret))


def depseudonymise(docs: DataFrame, secret: str) -> DataFrame:
    """Reverse :func:`pseudonymise` using the same secret."""
    return _rewrite_pii(docs, FeistelCipher(secret, inverse=True)).select(
        "doc_id", "text"
    )


def _rewrite_pii(docs: DataFrame, permute: FeistelCipher) -> DataFrame:
    if not permute.secret:
        raise ValueError("the secret must not be empty")

    def rewrite_value(value: Column) -> Column:
        def build_outcome(kind: str | None, pseudonym: Column) -> Column:
            return F.struct(
                F.lit(kind).alias("kind"),
                pseudonym.alias("value"),
                value.alias("original"),
            )

        conditions = (value.rlike(f"^(?:{fmt.pattern})$") for fmt in PII_FORMATS)
        outcomes = (
            build_outcome(fmt.kind, fmt.rewrite(value, permute)) for fmt in PII_FORMATS
        )
        return F.coalesce(
            *map(F.when, conditions, outcomes), build_outcome(None, F.lit(None))
        )

    def append_replacements(preceding_text: Column, parts: Column) -> Column:
        replacements = F.transform(
            parts, lambda part: F.coalesce(part["value"], part["original"])
        )
        return F.concat_ws("", preceding_text, replacements)

    text, outcomes = F.col("text"), F.col("outcomes")
    may_contain_pii = text.rlike(r"[0-9@:]")
    candidates = F.when(
        may_contain_pii, F.regexp_extract_all(text, F.lit(_CANDIDATE_PATTERN), 0)
    )
    candidate_parts = F.transform(candidates.otherwise(F.array()), _values)
    outcomes_df = frames.select_texts(docs).withColumn(
        "outcomes",
        F.transform(candidate_parts, lambda parts: F.transform(parts, rewrite_value)),
    )
    rewritten = F.array_join(
        F.zip_with(F.split(text, _CANDIDATE_PATTERN), outcomes, append_replacements), ""
    )
    replaced = F.filter(F.flatten(outcomes), lambda part: part["value"].isNotNull())
    return outcomes_df.select(
        "doc_id",
        F.when(F.size(outcomes) > 0, rewritten).otherwise(text).alias("text"),
        F.size(replaced).cast("long").alias("n_replaced"),
        F.transform(replaced, lambda part: part.dropFields("original")).alias(
            "pseudonyms"
        ),
    )
