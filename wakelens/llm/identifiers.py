"""PII identifier types, each with its anchor strings and a parser that expands an anchor and validates the match.

A parser receives the ASCII-lowercased text, the anchor's start and end offsets (``at`` and ``after``), and
``min_start``: the end of the previous match of this type, before which the new match must not start. It returns None
if the text around the anchor does not have the expected format.
"""

from __future__ import annotations

from collections.abc import Callable, Container, Iterable
from ipaddress import IPv6Address
from string import ascii_lowercase, digits
from typing import NamedTuple

_DIGIT_CHARS = frozenset(digits)
_LETTER_CHARS = frozenset(ascii_lowercase)
_ALPHANUMERIC_CHARS = _DIGIT_CHARS | _LETTER_CHARS
_MAILBOX_CHARS = _ALPHANUMERIC_CHARS | set("._%+-")
_HOST_LABEL_CHARS = _ALPHANUMERIC_CHARS | set("-")
_PHONE_CHARS = _DIGIT_CHARS | set(" ().-")
_URL_CHARS = _ALPHANUMERIC_CHARS | set("-._~:/?#@!$&*+,;=%")
_SECRET_CHARS = _ALPHANUMERIC_CHARS | set("-_+/=!#$%*@.")
_HEX_CHARS = digits + "abcdef"

# URL substrings that indicate a user identifier or credential.
_PERSONAL_URL_CUES = (
    "@",
    "/~",
    "/user/",
    "/users/",
    "/profile/",
    "user=",
    "email=",
    "token=",
    "session=",
)
# Keywords that precede an account number, or a secret in an assignment.
_ACCOUNT_CUES = (
    "account",
    "account no",
    "account number",
    "acct",
    "customer id",
    "passport",
    "passport no",
    "ssn",
)
_SECRET_CUES = ("password", "passwd", "secret", "token", "api_key", "api-key", "apikey")
# The last word of an English street name.
_STREET_CUES = (" street", " road", " avenue", " boulevard", " lane")
# German street suffixes and Spanish street prefixes; in both languages the house number follows the street name.
_STREET_SUFFIXES = ("straße ", "strasse ", "gasse ", "allee ")
_STREET_PREFIXES = ("calle ", "avenida ", "paseo ")
# The first word of a French street name, and the particles that may follow it.
_FRENCH_STREET_CUES = (" rue ", " quai ", " chemin ", " impasse ")
_FRENCH_PARTICLES = ("de ", "du ", "des ", "la ", "l'", "d'")
_MAX_STREET_WORDS = 3
# Keywords that precede a phone number, and obfuscated forms of "@" and "." in email addresses.
_PHONE_CUES = (
    "tel:",
    "tel.",
    "phone",
    "telephone",
    "telefon",
    "teléfono",
    "téléphone",
    "mobile",
    "fax",
)
_OBFUSCATED_AT_SIGNS = ("[at]", "(at)", " [at] ", " (at) ")
_OBFUSCATED_DOTS = (".", "[dot]", "(dot)", " [dot] ", " (dot) ")
# SEPA country codes, grouped by IBAN length.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "no",
    16: "be",
    18: "dk fi nl",
    19: "si",
    20: "at ee lt lu",
    21: "ch hr li lv",
    22: "bg de gb ie va",
    24: "ad cz es ro se sk",
    25: "pt",
    26: "is",
    27: "fr gr it mc sm",
    28: "cy hu pl",
    31: "mt",
}
_IBAN_LENGTH_BY_COUNTRY = {
    country: length
    for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
    for country in countries.split()
}
_PEM_KEY_MARKER = "private key-----"


class IdentifierMatch(NamedTuple):
    """A span that matches an identifier format. Invalid spans are skipped entirely and never rescanned."""

    start: int
    end: int
    valid: bool = True


class IdentifierType(NamedTuple):
    name: str
    anchors: tuple[str, ...]
    parse: Callable[[str, int, int, int], IdentifierMatch | None]


class _UnicodeCharSet(frozenset):
    """A character set that also matches any Unicode letter."""

    def __contains__(self, char: str) -> bool:
        return char.isalpha() or super().__contains__(char)


_WIDE_MAILBOX = _UnicodeCharSet(_MAILBOX_CHARS)
_WIDE_HOST_LABEL = _UnicodeCharSet(_HOST_LABEL_CHARS)


def _parse_email(
    text: str, at: int, after: int, min_start: int
) -> IdentifierMatch | None:
    start = _find_run_start(text, at, _MAILBOX_CHARS, min_start)
    end, n_labels = _scan_delimited_groups(text, after, _HOST_LABEL_CHARS, ".")
    return IdentifierMatch(start, end) if start < at and n_labels >= 2 else None


def _parse_international_email(
    text: str, at: int, after: int, min_start: int
) -> IdentifierMatch | None:
    """Parse an email address with non-ASCII letters, which ``_parse_email`` matches partially at best."""
    start = _find_run_start(text, at, _WIDE_MAILBOX, min_start)
    end, n_labels = _scan_delimited_groups(text, after, _WIDE_HOST_LABEL, ".")
    if start == at or n_labels < 2:
        return None
    # Exclude scripts from Thai (U+0E00) onwards: most put no space between an address and the surrounding words.
    return IdentifierMatch(start, end, "\x7f" < max(text[start:end]) < "\u0e00")


def _parse_obfuscated_email(
    text: str, at: int, after: int, min_start: int
) -> IdentifierMatch | None:
    start = _find_run_start(text, at, _MAILBOX_CHARS, min_start)
    end, n_labels = _scan_delimited_groups(
        text, after, _HOST_LABEL_CHARS, _OBFUSCATED_DOTS
    )
    return IdentifierMatch(start, end) if start < at and n_labels >= 2 else None


def _parse_ipv4(
    text: str, at: int, after: int, min_start: int
) -> IdentifierMatch | None:
    start = _find_run_start(text, at, _DIGIT_CHARS, min_start)
    end, n_octets = _scan_delimited_groups(text, start, _DIGIT_CHARS, ".", most=4)
    if n_octets < 4:
        return None
    octets = [octet.lstrip("0") for octet in text[start:end].split(".")]
    return IdentifierMatch(
        start, end, all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
    )


def _parse_device_address(
    text: str, at: int, after: int, min_start: int
) -> IdentifierMatch:
    """Parse an IPv6 or MAC address. Times of day and scoped names in code have too few groups to be valid."""
    start = _find_run_start(text, at, _HEX_CHARS + ":", min_start)
    end = _find_run_end(text, after, _HEX_CHARS + ":")
    if text[start - 1 : start].isalnum():
        start = text.index(":", start)
    start += text.startswith(":", start) and not text.startswith("::", start)
    end -= text.endswith(":", start, end) and not text.endswith("::", start, end)
    groups = text[start:end].split(":")
    if (
        sum(map(bool, groups)) < 3
        or not _extract_digits(text[start:end])
        or text[end : end + 1].isalnum()
    ):
        return IdentifierMatch(start, end, False)
    return IdentifierMatch(
        start,
        end,
        [len(group) for group in groups] == [2] * 6 or _is_ipv6(text[start:end]),
    )


def _parse_card_number(
    text: str, at: int, after: int, min_start: int
) -> IdentifierMatch:
    end, _ = _scan_delimited_groups(text, at, _DIGIT_CHARS, " -")
    card_digits = _extract_digits(text[at:end])
    luhn_sum = sum(card_digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in card_digits[-2::-2]
    )
    return IdentifierMatch(at, end, 13 <= len(card_digits) <= 19 and luhn_sum % 10 == 0)


def _parse_phone(text: str, at: int, after: int, min_start: int) -> IdentifierMatch:
    number = text[at : _find_run_end(text, after, _PHONE_CHARS)].rstrip(" ().-")
    return IdentifierMatch(
        at, at + len(number), 9 <= len(_extract_digits(number)) <= 15
    )


def _parse_national_phone(
    text: str, at: int, after: int, min_start: int
) -> IdentifierMatch | None:
    """Parse a phone number without a country code, identified only by the preceding keyword."""
    start = _find_run_end(text, after, " .:#")
    number = (
        text[start : _find_run_end(text, start, _PHONE_CHARS)]
        .partition(". ")[0]
        .rstrip(" ().-")
    )
    if not number or text[at - 1 : at].isalpha():
        return None
    return IdentifierMatch(
        start, start + len(number), 9 <= len(_extract_digits(number)) <= 15
    )


def _parse_url(text: str, at: int, after: int, min_start: int) -> IdentifierMatch:
    start = _find_run_start(text, at, _ALPHANUMERIC_CHARS, min_start)
    address = text[after : _find_run_end(text, after, _URL_CHARS)]
    is_personal = start < at and any(cue in address for cue in _PERSONAL_URL_CUES)
    return IdentifierMatch(start, after + len(address.rstrip(".,;:!?")), is_personal)


def _parse_street_address(
    text: str, at: int, after: int, min_start: int
) -> IdentifierMatch | None:
    cue = text[at:after]
    parse = (
        _parse_english_street
        if cue in _STREET_CUES
        else (
            _parse_french_street
            if cue in _FRENCH_STREET_CUES
            else _parse_number_last_street
        )
    )
    return parse(text, at, after, min_start)


def _parse_english_street(
    text: str, at: int, after: int, min_start: int
) -> IdentifierMatch | None:
    if text[after : after + 1].isalnum():
        return None
    for _ in range(_MAX_STREET_WORDS):
        word_start = _find_run_start(text, at, _LETTER_CHARS, min_start)
        if word_start in (at, min_start) or text[word_start - 1] != " ":
            return None
        at = word_start - 1
        start = _find_run_start(text, at, _ALPHANUMERIC_CHARS, min_start)
        if _is_house_number(text[start:at]):
            return IdentifierMatch(start, after)
    return None


def _parse_french_street(
    text: str, at: int, after: int, min_start: int
) -> IdentifierMatch | None:
    at -= at > min_start and text[at - 1] == ","
    start = _find_run_start(text, at, _ALPHANUMERIC_CHARS, min_start)
    if not _is_house_number(text[start:at]):
        return None
    while particle := _match_prefix(text, after, _FRENCH_PARTICLES):
        after += len(particle)
    end = _find_run_end(text, after, _WIDE_HOST_LABEL)
    return IdentifierMatch(start, end) if text[after : after + 1].isalpha() else None


def _parse_number_last_street(
    text: str, at: int, after: int, min_start: int
) -> IdentifierMatch | None:
    start = _find_run_start(text, at, _WIDE_HOST_LABEL, min_start)
    is_prefix = text[at:after] in _STREET_PREFIXES
    if is_prefix != (start == at):
        return None
    for n_words in range(1 + _MAX_STREET_WORDS * is_prefix):
        end = _find_run_end(text, after, _WIDE_HOST_LABEL)
        if _is_house_number(text[after:end]):
            return IdentifierMatch(start, end, n_words >= is_prefix)
        after = _find_run_end(text, end, ", ", most=2)
    return None


def _parse_iban(
    text: str, at: int, after: int, min_start: int
) -> IdentifierMatch | None:
    """Match the shortest run of complete groups with a valid IBAN length and mod-97 checksum (ISO 13616).

    Unless preceded by the keyword "IBAN", the number must have the exact length defined for its country.
    """
    has_keyword = text[at:after] == "iban"
    start = end = _find_run_end(text, after, " :#") if has_keyword else at
    country, iban = text[start : start + 2], ""
    if (
        not (country.isalpha() and text[start + 2 : start + 4].isdigit())
        or text[at - 1 : at].isalnum()
    ):
        return None
    valid_lengths = range(15, 35) if has_keyword else [_IBAN_LENGTH_BY_COUNTRY[country]]
    while (
        len(iban) < 34
        and (group_end := _find_run_end(text, end, _ALPHANUMERIC_CHARS, most=35)) > end
    ):
        iban, end = iban + text[end:group_end], group_end
        if (
            len(iban) in valid_lengths
            and int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97
            == 1
        ):
            return IdentifierMatch(start, end)
        end += text[end : end + 1] == " "
    return None


def _parse_account_number(
    text: str, at: int, after: int, min_start: int
) -> IdentifierMatch | None:
    start = _find_run_end(text, after, " .:#=")
    end, _ = _scan_delimited_groups(text, start, _DIGIT_CHARS, " -")
    if end == start or text[at - 1 : at].isalpha():
        return None
    return IdentifierMatch(
        start,
        end,
        6 <= len(_extract_digits(text[start:end])) <= 20
        and not text[end : end + 1].isalpha(),
    )


def _parse_secret(
    text: str, at: int, after: int, min_start: int
) -> IdentifierMatch | None:
    start = _find_run_end(text, after, " \"':=")
    if not set(":=") & set(text[after:start]):
        return None
    value = text[start : _find_run_end(text, start, _SECRET_CHARS)].rstrip(".")
    return IdentifierMatch(
        start, start + len(value), len(value) >= 6 and not value.isalpha()
    )


def _parse_access_key(
    text: str, at: int, after: int, min_start: int
) -> IdentifierMatch:
    end = _find_run_end(text, after, _ALPHANUMERIC_CHARS)
    return IdentifierMatch(at, end, end - at == 20 and not text[at - 1 : at].isalnum())


def _parse_bearer_token(
    text: str, at: int, after: int, min_start: int
) -> IdentifierMatch | None:
    value = text[after : _find_run_end(text, after, _SECRET_CHARS)].rstrip(".")
    return (
        IdentifierMatch(after, after + len(value))
        if len(value) >= 16 and _extract_digits(value)
        else None
    )


def _parse_private_key(
    text: str, at: int, after: int, min_start: int
) -> IdentifierMatch | None:
    """Match a PEM block from header to footer, or to the end of the text if the block is truncated."""
    start = text.rfind("-----begin ", max(min_start, at - 24), at)
    if start < 0:
        return None
    end_marker_pos = text.find(_PEM_KEY_MARKER, after)
    return IdentifierMatch(
        start,
        len(text) if end_marker_pos < 0 else end_marker_pos + len(_PEM_KEY_MARKER),
    )


def _is_house_number(word: str) -> bool:
    n_digits = _find_run_end(word, 0, _DIGIT_CHARS)
    return 1 <= n_digits <= 5 and len(word) <= n_digits + 1


def _is_ipv6(candidate: str) -> bool:
    try:
        IPv6Address(candidate)
    except ValueError:
        return False
    return True


def _match_prefix(text: str, at: int, prefixes: Iterable[str]) -> str:
    """Return the first prefix that matches at offset ``at``, or an empty string if none does."""
    return next((prefix for prefix in prefixes if text.startswith(prefix, at)), "")


def _find_run_end(
    text: str, start: int, allowed_chars: Container[str], most: int | None = None
) -> int:
    end = start
    limit = len(text) if most is None else min(len(text), start + most)
    while end < limit and text[end] in allowed_chars:
        end += 1
    return end


def _find_run_start(
    text: str, end: int, allowed_chars: Container[str], min_start: int
) -> int:
    start = end
    while start > min_start and text[start - 1] in allowed_chars:
        start -= 1
    return start


def _scan_delimited_groups(
    text: str,
    start: int,
    allowed_chars: Container[str],
    delimiters: Iterable[str],
    most: int | None = None,
) -> tuple[int, int]:
    """Scan groups of ``allowed_chars`` separated by single delimiters and return the end offset and group count."""
    end, count = start, 0
    while (
        count != most and (run_end := _find_run_end(text, start, allowed_chars)) > start
    ):
        end, count = run_end, count + 1
        start = end + len(_match_prefix(text, end, delimiters))
    return end, count


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char in _DIGIT_CHARS]


def _digit_pairs(*delimiters: str) -> tuple[str, ...]:
    return tuple(
        left + delimiter + right
        for left in digits
        for delimiter in delimiters
        for right in digits
    )


IDENTIFIER_TYPES = (
    IdentifierType("email", ("@",), _parse_email),
    IdentifierType("ip", _digit_pairs("."), _parse_ipv4),
    IdentifierType("card", _digit_pairs("", " ", "-"), _parse_card_number),
    IdentifierType("phone", tuple(f"+{digit}" for digit in digits), _parse_phone),
    IdentifierType("international_email", ("@",), _parse_international_email),
    IdentifierType("masked_email", _OBFUSCATED_AT_SIGNS, _parse_obfuscated_email),
    IdentifierType("national_phone", _PHONE_CUES, _parse_national_phone),
    IdentifierType(
        "device_address",
        tuple(f"{left}:{right}" for left in _HEX_CHARS for right in _HEX_CHARS),
        _parse_device_address,
    ),
    IdentifierType("url", ("://",), _parse_url),
    IdentifierType(
        "street_address",
        (*_STREET_CUES, *_FRENCH_STREET_CUES, *_STREET_SUFFIXES, *_STREET_PREFIXES),
        _parse_street_address,
    ),
    IdentifierType(
        "iban",
        (
            "iban",
            *(
                country + digit
                for country in _IBAN_LENGTH_BY_COUNTRY
                for digit in digits
            ),
        ),
        _parse_iban,
    ),
    IdentifierType("account", _ACCOUNT_CUES, _parse_account_number),
    IdentifierType("secret", _SECRET_CUES, _parse_secret),
    IdentifierType("access_key", ("akia",), _parse_access_key),
    IdentifierType("bearer_token", ("bearer ",), _parse_bearer_token),
    IdentifierType("private_key", (_PEM_KEY_MARKER,), _parse_private_key),
)
