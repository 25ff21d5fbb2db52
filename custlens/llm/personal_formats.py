"""PII formats: detection patterns, validation rules and format-preserving permutations."""

from collections.abc import Callable
from itertools import starmap
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    array_max,
    array_position,
    concat,
    concat_ws,
    conv,
    decode,
    expr,
    floor,
    format_string,
    last_day,
    lit,
    lpad,
    make_date,
    pmod,
    regexp_extract,
    regexp_extract_all,
    reverse,
    split,
    substr,
    substring,
    substring_index,
    transform,
    unhex,
    when,
    zip_with,
)

from custlens.llm.feistel import FeistelCipher
from custlens.llm.frames import let

FIRST_YEAR, DECADES = 1900, 20
MONTHS = "January February March April May June July August September October November December"
SHORT_MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec"

# Country codes from the IBAN registry, keyed by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}

# Inclusive code point ranges. A character is only replaced by one from the same range.
ALPHABETS = {
    "digits": [(0x30, 0x39)],
    "Latin": [
        (0x41, 0x5A),
        (0x61, 0x7A),
        (0xC0, 0xD6),
        (0xD8, 0xDE),
        (0xDF, 0xF6),
        (0xF8, 0x17F),
    ],
    "Greek": [(0x391, 0x3A1), (0x3A3, 0x3AB), (0x3AC, 0x3CE)],
    "Cyrillic": [(0x400, 0x40F), (0x410, 0x42F), (0x430, 0x44F), (0x450, 0x45F)],
    "Hebrew": [(0x5D0, 0x5EA)],
    "Arabic": [(0x621, 0x63A), (0x641, 0x64A)],
}
_CODE_POINT_RANGES = [bounds for ranges in ALPHABETS.values() for bounds in ranges]
_SYMBOL_PATTERN = (
    "["
    + "".join(f"{chr(first)}-{chr(last)}" for first, last in _CODE_POINT_RANGES)
    + "]"
)


class PiiFormat(NamedTuple):
    """A PII format. `rewrite` only receives values matching `pattern` and returns null if invalid."""

    kind: str
    pattern: str
    rewrite: Callable[[Column, FeistelCipher], Column]


def _replace_all(
    value: Column, pattern: str, transform_matches: Callable[[Column], Column]
) -> Column:
    """Apply `transform_matches` to the array of all matches, preserving the surrounding text."""
    replacements = let(regexp_extract_all(value, lit(pattern), 0), transform_matches)
    separators = split(value, pattern)
    return array_join(
        zip_with(separators, replacements, lambda sep, repl: concat_ws("", sep, repl)),
        "",
    )


def _permute_characters(value: Column, cipher: FeistelCipher) -> Column:
    """Permute each digit or letter within its `ALPHABETS` range, ignoring separators."""
    ranges_sql = ", ".join(
        f"array({first}, {last})" for first, last in _CODE_POINT_RANGES
    )

    def find_range(code_point: Column) -> Column:
        return F.filter(
            expr(f"array({ranges_sql})"), lambda bounds: code_point <= bounds[1]
        )[0]

    def permute_code_points(code_points: Column, ranges: Column) -> Column:
        offsets = zip_with(
            code_points, ranges, lambda code_point, bounds: code_point - bounds[0]
        )
        permuted = cipher.permute(
            offsets, transform(ranges, lambda bounds: bounds[1] - bounds[0] + 1)
        )
        return zip_with(
            ranges,
            permuted,
            lambda bounds, offset: _code_point_to_char(bounds[0] + offset),
        )

    def permute_matches(chars: Column) -> Column:
        code_points = transform(chars, lambda char: F.ascii(char))
        return let(
            transform(code_points, find_range),
            lambda ranges: permute_code_points(code_points, ranges),
        )

    return _replace_all(value, _SYMBOL_PATTERN, permute_matches)


def _code_point_to_char(code_point: Column) -> Column:
    """Convert a Basic Multilingual Plane code point to a character. Spark's `char` stops at 255."""
    return decode(unhex(lpad(F.hex(code_point), 4, "0")), "UTF-16BE")


def _rewrite_email(value: Column, cipher: FeistelCipher) -> Column:
    """Permute only the local part, or return null if it has no character from `ALPHABETS`."""
    local_part = substring_index(value, "@", 1)
    domain = substring_index(value, "@", -1)
    return when(
        local_part.rlike(_SYMBOL_PATTERN),
        concat(_permute_characters(local_part, cipher), lit("@"), domain),
    )


def _rewrite_international_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Permute an international number of 8 to 15 digits, preserving its country code."""
    country_code = regexp_extract(value, r"^\+(?:\d{1,3}(?!\d)|\d)", 0)
    return concat(
        country_code,
        _permute_characters(substr(value, F.length(country_code) + 1), cipher),
    )


def _rewrite_north_american_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Permute a ten-digit number, giving the same digits with or without the country code.

    Area and exchange codes must start with 2-9. After `+1`, a leading 0 or 1 is also accepted and
    maps to 0 or 1.
    """
    country_code = regexp_extract(value, r"^(?:\+1|1\D)", 0)
    national_number = substr(value, F.length(country_code) + 1)

    def get_lower_bound(digit: Column, i: Column) -> Column:
        return when(i.isin(0, 3) & (digit >= "2"), 2).otherwise(0)

    def get_radix(digit: Column, i: Column) -> Column:
        return when(~i.isin(0, 3), 10).when(digit >= "2", 8).otherwise(2)

    def permute_digits(digits: Column) -> Column:
        offsets = transform(
            digits, lambda digit, i: digit.cast("int") - get_lower_bound(digit, i)
        )
        permuted = cipher.permute(offsets, transform(digits, get_radix))
        return transform(
            permuted, lambda offset, i: offset + get_lower_bound(digits[i], i)
        )

    is_valid = (country_code == "+1") | national_number.rlike(r"^\D*[2-9]\d\d\D*[2-9]")
    return when(
        is_valid,
        concat(country_code, _replace_all(national_number, r"\d", permute_digits)),
    )


def _rewrite_card(value: Column, cipher: FeistelCipher) -> Column:
    """Permute a card number, keeping the leading scheme digit and recomputing the Luhn check digit."""

    def append_check_digit(payload: Column) -> Column:
        digits = reverse(regexp_extract_all(payload, lit(r"\d"), 0)).cast("array<int>")
        doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
        terms = transform(
            digits, lambda d, i: when(i % 2 == 0, doubled[d]).otherwise(d)
        )
        total = aggregate(terms, lit(0), lambda acc, term: acc + term)
        return concat(payload, pmod(-total, lit(10)).cast("string"))

    scheme = substring(value, 1, 1)
    account = substring(value, 2, F.length(value) - 2)
    pseudonym = let(
        concat(scheme, _permute_characters(account, cipher)), append_check_digit
    )
    return when(append_check_digit(concat(scheme, account)) == value, pseudonym)


def _rewrite_iban(value: Column, cipher: FeistelCipher) -> Column:
    """Permute an IBAN, keeping the country code and recomputing the ISO 7064 mod-97 check digits."""
    country_code = substring(value, 1, 2)
    account = substr(value, lit(5))

    def build_iban(bban: Column) -> Column:
        chars = regexp_extract_all(concat(bban, country_code, lit("00")), lit(r"\w"), 0)
        numbers = transform(chars, lambda char: conv(char, 36, 10))
        remainder = aggregate(
            numbers,
            lit(0),
            lambda acc, number: concat_ws("", acc, number).cast("int") % 97,
        )
        return concat(country_code, lpad((98 - remainder).cast("string"), 2, "0"), bban)

    return when(
        build_iban(account) == value,
        let(_permute_characters(account, cipher), build_iban),
    )


def _rewrite_ssn(value: Column, cipher: FeistelCipher) -> Column:
    """Permute an SSN within valid ranges: area 001-899 except 666, group 01-99, serial 0001-9999."""
    area, group, serial = (split(value, "-")[index].cast("int") for index in range(3))
    offsets = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(permuted: Column) -> Column:
        new_area = permuted[0] + 1 + (permuted[0] >= 665).cast("int")
        return format_string(
            "%03d-%02d-%04d", new_area, permuted[1] + 1, permuted[2] + 1
        )

    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return when(
        is_valid, let(cipher.permute(offsets, lit([898, 99, 9999])), format_ssn)
    )


def _rewrite_ipv4(value: Column, cipher: FeistelCipher) -> Column:
    """Permute each octet within 0-9, 10-99 or 100-255 to preserve the address length."""

    def get_lower_bound(octet: Column) -> Column:
        return when(octet >= 100, 100).when(octet >= 10, 10).otherwise(0)

    def get_radix(octet: Column) -> Column:
        return when(octet >= 100, 156).when(octet >= 10, 90).otherwise(10)

    def format_octet(original: Column, offset: Column) -> Column:
        return lpad(
            (get_lower_bound(original.cast("int")) + offset).cast("string"),
            F.length(original),
            "0",
        )

    parts = split(value, r"\.")
    octets = parts.cast("array<int>")
    offsets = transform(octets, lambda octet: octet - get_lower_bound(octet))
    permuted = zip_with(
        parts, cipher.permute(offsets, transform(octets, get_radix)), format_octet
    )
    return when(array_max(octets) <= 255, array_join(permuted, "."))


def _make_date_rewriter(field_order: str) -> Callable[[Column, FeistelCipher], Column]:
    """Build a date rewriter for a field order such as "dmy", preserving each field's format."""

    def parse_field(field: Column) -> Column:
        month = array_position(_word_array(SHORT_MONTHS), substring(field, 1, 3))
        return when(month > 0, month).otherwise(field.cast("long"))

    def parse_ymd(fields: Column) -> list[Column]:
        return [parse_field(fields[field_order.index(unit)]) for unit in "ymd"]

    def format_field(original: Column, new_value: Column) -> Column:
        full_names = _word_array(MONTHS)
        short_names = _word_array(SHORT_MONTHS)
        return (
            when(array_contains(full_names, original), full_names[new_value - 1])
            .when(array_contains(short_names, original), short_names[new_value - 1])
            .otherwise(lpad(new_value.cast("string"), F.length(original), "0"))
        )

    def rewrite(value: Column, cipher: FeistelCipher) -> Column:
        def permute_fields(fields: Column) -> Column:
            permuted = _permute_date(*parse_ymd(fields), cipher)
            reordered = let(
                permuted,
                lambda ymd: array(*(ymd["ymd".index(unit)] for unit in field_order)),
            )
            return zip_with(fields, reordered, format_field)

        is_valid = let(
            split(value, r"\W+"), lambda fields: _is_valid_date(*parse_ymd(fields))
        )
        return when(is_valid, _replace_all(value, r"\w+", permute_fields))

    return rewrite


def _permute_date(
    year: Column, month: Column, day: Column, cipher: FeistelCipher
) -> Column:
    """Permute a date to a valid (year, month, day), independent of its text format.

    Months stay within 1-9 or 10-12, and days within 1-9, 10-12 or 13-31. This preserves field
    widths and prevents an unambiguous day-first date from mapping to one parsed as month-first.
    """
    min_month = when(month > 9, 10).otherwise(1)
    min_day = when(day > 12, 13).when(day > 9, 10).otherwise(1)
    n_months = when(month > 9, 3).otherwise(9)
    n_days = when(day > 12, 19).when(day > 9, 3).otherwise(9)

    def decode_ymd(encoded: Column) -> tuple[Column, Column, Column]:
        return (
            FIRST_YEAR + 10 * encoded[0] + encoded[1],
            min_month + encoded[3],
            min_day + encoded[2],
        )

    def is_valid(encoded: Column) -> Column:
        return (encoded[2] <= 28 - 13) | _is_valid_date(*decode_ymd(encoded))

    year_offset = year - FIRST_YEAR
    offsets = array(
        floor(year_offset / 10), year_offset % 10, day - min_day, month - min_month
    )
    radices = array(lit(DECADES), lit(10), n_days, n_months)
    # Allowing 31 days per month gives up to six invalid dates a year from January to September.
    permuted = cipher.permute_valid(
        offsets, radices, is_valid, n_invalid=6 * 10 * DECADES
    )
    return let(permuted, lambda encoded: array(*decode_ymd(encoded)))


def _is_valid_date(year: Column, month: Column, day: Column) -> Column:
    is_valid_month = year.between(
        FIRST_YEAR, FIRST_YEAR + 10 * DECADES - 1
    ) & month.between(1, 12)
    days_in_month = F.day(last_day(make_date(year, month, lit(1))))
    return when(is_valid_month, day.between(1, days_in_month)).otherwise(False)


def _word_array(words: str) -> Column:
    return split(lit(words), " ")


def _iban_pattern(length: int, countries: str) -> str:
    """Build a fixed-length IBAN regex, so that a following word or number is not consumed."""
    n_groups, remainder = divmod(length - 4, 4)
    tail = rf" ?[A-Z0-9]{{{remainder}}}" if remainder else ""
    return (
        rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z0-9]{{4}}){{{n_groups}}}{tail}"
    )


_EMAIL_PATTERN = r"[\p{L}0-9._%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}"
_IBAN_PATTERN = (
    r"(?=[A-Z]{2}\d)(?:"
    + "|".join(starmap(_iban_pattern, IBAN_COUNTRIES.items()))
    + ")"
)
_CARD_PATTERN = r"[2-6]\d{12,18}|[2-6]\d{3}(?:(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})"
_SSN_PATTERN = r"\d{3}-\d\d-\d{4}"
_NORTH_AMERICAN_PHONE_PATTERN = (
    r"\+1\d{10}|(?:\+1[ .-]?|1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
)
_IPV4_PATTERN = r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)"

_MONTH_PATTERN = f"(?:{MONTHS} {SHORT_MONTHS})".replace(" ", "|")
_YEAR_LAST_PATTERN = r"\d\d?/\d\d?/\d{4}|\d\d-\d\d-\d{4}"
# Date patterns keyed by field order. The first one that yields a valid date is used.
DATE_PATTERNS = {
    "ymd": r"\d{4}-\d\d-\d\d|\d{4}/\d\d?/\d\d?",
    "mdy": rf"{_YEAR_LAST_PATTERN}|{_MONTH_PATTERN} \d\d?, \d{{4}}",
    "dmy": rf"{_YEAR_LAST_PATTERN}|\d\d?[ -]{_MONTH_PATTERN}[ -]\d{{4}}|(?<!\d\.)\d\d?\.\d\d?\.\d{{4}}(?!\.\d)",
}

# International numbers vary in length, so after eight digits the match stops at the next PII value.
# Cards are excluded because the phone's last digit group could be mistaken for a card's first.
_NEXT_VALUE_PATTERN = "|".join(
    [
        _EMAIL_PATTERN,
        _SSN_PATTERN,
        _NORTH_AMERICAN_PHONE_PATTERN,
        _IPV4_PATTERN,
        *DATE_PATTERNS.values(),
    ]
)
_PHONE_DIGIT_PATTERN = r"(?:[ ()-]{0,2}\d)"
_INTERNATIONAL_PHONE_PATTERN = rf"\+[1-9]{_PHONE_DIGIT_PATTERN}{{7}}(?:(?! (?:{_NEXT_VALUE_PATTERN})(?!\d)){_PHONE_DIGIT_PATTERN}){{0,7}}"

PII_FORMATS = (
    PiiFormat("email", _EMAIL_PATTERN, _rewrite_email),
    PiiFormat("iban", _IBAN_PATTERN, _rewrite_iban),
    PiiFormat("card", _CARD_PATTERN, _rewrite_card),
    PiiFormat("ssn", _SSN_PATTERN, _rewrite_ssn),
    PiiFormat("phone", _NORTH_AMERICAN_PHONE_PATTERN, _rewrite_north_american_phone),
    PiiFormat("phone", _INTERNATIONAL_PHONE_PATTERN, _rewrite_international_phone),
    PiiFormat("ipv4", _IPV4_PATTERN, _rewrite_ipv4),
    *(
        PiiFormat("date", pattern, _make_date_rewriter(field_order))
        for field_order, pattern in DATE_PATTERNS.items()
    ),
)
