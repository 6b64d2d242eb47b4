"""PII detection in text: contact details, addresses, account numbers, credentials and person names."""

import ipaddress
from bisect import bisect, insort
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tastemill.functions.arrays import to_values
from tastemill.llm.names import SCRIPTS, TITLES, detect_script


class Mention(NamedTuple):
    """A character span to replace. Mentions of the same entity share the same ``kind`` and ``value``."""

    start: int
    end: int
    kind: str
    value: str


class _EntityFormat(NamedTuple):
    """A regex-based detection rule for one entity format.

    ``hint`` is a cheap prefilter regex that matches every text that ``pattern`` matches. ``value`` normalizes a
    match, or returns None to reject it.
    """

    kind: str
    hint: str
    pattern: str
    value: Callable[[str], str | None]


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 if the last digit is a valid check digit."""
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    """Return the IBAN checksum modulo 97, which is 1 if the check digits are valid."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _strip_separators(text: str) -> str:
    return "".join(filter(str.isalnum, text))


def _normalize_card(text: str) -> str | None:
    return (
        _strip_separators(text)
        if luhn_remainder(_strip_separators(text)) == 0
        else None
    )


def _normalize_iban(text: str) -> str | None:
    return (
        _strip_separators(text)
        if iban_remainder(_strip_separators(text)) == 1
        else None
    )


def _normalize_phone(text: str) -> str | None:
    return _strip_separators(text) if 7 <= len(_strip_separators(text)) <= 13 else None


def _normalize_mac(text: str) -> str:
    return _strip_separators(text).lower()


def _normalize_ipv6(text: str) -> str | None:
    try:
        return str(ipaddress.IPv6Address(text))
    except ValueError:
        return None


# The prefix before \K in a pattern is not identifying, so it is excluded from the match and left in place.
_EMAIL = r"(?<![\w.+%-])[\w.+%-]{1,64}@(?:[\w-]{1,63}\.){1,8}\p{L}{2,24}"
_SECRET_NAME = r"(?i:password|passwd|secret|token|api[_-]?key)"
_ASSIGNED_VALUE = (
    r"""["']?(?: ?= ?["']?| ?: ?["']|: (?=\S*[0-9]))\K[^\s"',;&<>]{5,}[^\s"',;&<>.]"""
)
_URL_PASSWORD = r"://[^\s:/@]{0,64}:\K[^\s/?#@]{3,128}(?=@)"
_JWT = r"(?<![\w-])eyJ[A-Za-z0-9_-]{8,}\.eyJ\K[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"
_BEARER_TOKEN = r"\bBearer (?=\S*[0-9])\K[A-Za-z0-9._~+/-]{19,}[A-Za-z0-9]"
_IBAN = r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
_TEN_DIGIT_PHONE = (
    r"(?:\([0-9]{3}\) ?|(?<![\w.])[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"
)
_INTERNATIONAL_PHONE = (
    r"(?<!\w)\+(?:[0-9]{1,3}[ .-]|[17]|[0-9]{2})\K(?:[ .()-]{0,2}[0-9]){7,13}(?![0-9])"
)
_GROUPED_CARD = (
    r"\b[2-6][0-9]{3}([ -])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})\b"
)
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_IPV4 = rf"(?<!\w|[0-9]\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\w|\.[0-9])"
_IPV6 = r"(?<![\w:])[0-9a-fA-F]{4}(?:::?[0-9a-fA-F]{1,4}){2,7}(?!\w)"
_MAC = r"(?<![\w-]|\b\w\w:)[0-9a-fA-F]{2}([:-])(?:[0-9a-fA-F]{2}\1){4}[0-9a-fA-F]{2}(?![:-]?\w)"
# Listed in priority order: when matches overlap, the earlier format takes precedence.
ENTITY_FORMATS = (
    _EntityFormat("secret", r"://[^/@ ]+@", _URL_PASSWORD, str),
    _EntityFormat("email", r"@", _EMAIL, str.lower),
    _EntityFormat("secret", r"A[KS]IA", r"\bA[KS]IA\K[A-Z0-9]{16}\b", str),
    _EntityFormat("secret", r"gh[pousr]_", r"\bgh[pousr]_\K[A-Za-z0-9]{36}\b", str),
    _EntityFormat("secret", r"\.eyJ", _JWT, str),
    _EntityFormat("secret", r"Bearer ", _BEARER_TOKEN, str),
    _EntityFormat("secret", _SECRET_NAME, _SECRET_NAME + _ASSIGNED_VALUE, str),
    _EntityFormat("iban", r"[A-Z]{2}[0-9]{2}", _IBAN, _normalize_iban),
    _EntityFormat(
        "phone", r"[0-9]{3}[ .-][0-9]{4}", _TEN_DIGIT_PHONE, _normalize_phone
    ),
    _EntityFormat("card", r"[0-9]{13}", r"\b[2-6][0-9]{12,18}\b", _normalize_card),
    _EntityFormat("card", r"[0-9]{4}[ -][0-9]{4}", _GROUPED_CARD, _normalize_card),
    _EntityFormat(
        "national_id",
        r"-[0-9]{2}-",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _strip_separators,
    ),
    _EntityFormat("ipv4", r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]", _IPV4, str),
    _EntityFormat("ipv6", r"[0-9a-fA-F]{4}:[0-9a-fA-F]*:", _IPV6, _normalize_ipv6),
    _EntityFormat(
        "mac", r"[:-][0-9a-fA-F]{2}[:-][0-9a-fA-F]{2}[:-]", _MAC, _normalize_mac
    ),
    _EntityFormat("phone", r"\+[0-9]", _INTERNATIONAL_PHONE, _normalize_phone),
)

_GIVEN_NAMES = "|".join(
    name.capitalize()
    for script in SCRIPTS.values()
    for names in script.given_names.values()
    for name in names
)
_TITLE = rf"(?:{'|'.join(TITLES)})\.? "
_NAME = r"\p{Lu}\p{Ll}*+(?:['’-]?\p{Lu}\p{Ll}++)*+(?<=\p{Ll})\b"
_PERSON_HINT = rf"(?:{_TITLE}|(?:{_GIVEN_NAMES}) )\p{{Lu}}"
_TITLED_PERSON = rf"\b(?:{_TITLE})++(?P<name>{_NAME})(?: (?P<name>{_NAME}))?"
_PERSON = rf"{_TITLED_PERSON}|\b(?:(?P<name>{_GIVEN_NAMES}) ){{1,3}}(?P<name>{_NAME})"

# Street types and the particles that may follow them. These are left in place.
_ENGLISH_STREET = "(?:Avenue|Boulevard|Lane|Road|Street)"
_FRENCH_STREET = "(?:allée|avenue|boulevard|impasse|rue)"
_GERMAN_STREET = r"(?:allee|gasse|str\.|strasse|straße)"
_SPANISH_STREET = "(?:Avenida|Calle|Paseo|Plaza)"
_PARTICLES = "(?:(?:de|del|des|du|la|las|los) ){0,2}"
_HOUSE_NUMBER = "(?P<house>[1-9][0-9]{0,4})[A-Za-z]?"
_STREET = rf"(?P<street>{_NAME})(?: (?P<street>{_NAME})){{0,2}}"
_ADDRESS_HINT = rf" {_ENGLISH_STREET}|[0-9][A-Za-z]?,? {_FRENCH_STREET} |{_GERMAN_STREET} [1-9]|{_SPANISH_STREET} "
_ADDRESS = (
    rf"\b{_HOUSE_NUMBER} {_STREET} {_ENGLISH_STREET}\b"
    rf"|\b{_HOUSE_NUMBER},? {_FRENCH_STREET} {_PARTICLES}{_STREET}"
    rf"|\b(?P<street>\p{{Lu}}\p{{Ll}}{{2,30}}){_GERMAN_STREET} {_HOUSE_NUMBER}\b"
    rf"|\b{_SPANISH_STREET} {_PARTICLES}{_STREET},? {_HOUSE_NUMBER}\b"
)


def find_mentions(texts: pa.Array) -> Iterator[tuple[int, str, list[Mention]]]:
    """Yield ``(row index, text, mentions)`` for each text that contains PII, with mentions sorted by position.

    A person name is a known given name followed by a capitalised word, or a title followed by one or two
    capitalised words. Once a name is detected, every occurrence of each of its parts in that text is a mention.
    An address is a street with a house number, in English, French, German or Spanish format.
    """
    hints = [entity_format.hint for entity_format in ENTITY_FORMATS] + [
        _ADDRESS_HINT,
        _PERSON_HINT,
    ]
    rows = np.flatnonzero(to_values(pc.match_substring_regex(texts, "|".join(hints))))
    candidates = texts.take(rows)
    hint_matches = np.array(
        [to_values(pc.match_substring_regex(candidates, hint)) for hint in hints]
    ).T
    patterns = [
        regex.compile(entity_format.pattern) for entity_format in ENTITY_FORMATS
    ]
    for row, (*has_formats, has_address, has_person) in zip(
        rows.tolist(), hint_matches, strict=True
    ):
        text, mentions = texts[row].as_py(), []
        for format_index in np.flatnonzero(has_formats):
            for match in patterns[format_index].finditer(text):
                if _strip_separators(match[0]) and (
                    value := ENTITY_FORMATS[format_index].value(match[0])
                ):
                    _add_if_no_overlap(
                        mentions,
                        Mention(
                            *match.span(), ENTITY_FORMATS[format_index].kind, value
                        ),
                    )
        for mention in _find_address_mentions(text) if has_address else ():
            _add_if_no_overlap(mentions, mention)
        for mention in _find_name_mentions(text) if has_person else ():
            _add_if_no_overlap(mentions, mention)
        if mentions:
            yield row, text, mentions


def _add_if_no_overlap(mentions: list[Mention], new: Mention) -> None:
    index = bisect(mentions, new)
    if all(
        other.end <= new.start or new.end <= other.start
        for other in mentions[max(index - 1, 0) : index + 1]
    ):
        insort(mentions, new)


def _find_address_mentions(text: str) -> Iterator[Mention]:
    """Yield the house number and street name mentions of each address.

    They are separate mentions so that addresses on the same street still share a street after replacement.
    """
    for address in regex.finditer(_ADDRESS, text):
        words = [word.lower() for word in address.captures("street")]
        yield Mention(
            *address.span("house"), "house_number", " ".join([address["house"], *words])
        )
        for span, word in zip(address.spans("street"), words, strict=True):
            if detect_script(word[0]):
                yield Mention(*span, "street_name", word)


def _find_name_mentions(text: str) -> Iterator[Mention]:
    """Yield given name and family name mentions.

    The gender suffix of a family name is excluded so that relatives still share a name after replacement.
    """
    names = {
        name
        for person in regex.finditer(_PERSON, text)
        for name in person.captures("name")
    }
    for match in regex.finditer(rf"\b{_NAME}", text):
        if match[0] in names and (script := detect_script(match[0][0])):
            name = match[0].lower()
            if any(name in known_names for known_names in script.given_names.values()):
                yield Mention(*match.span(), "given_name", name)
            else:
                suffixes = (
                    suffix
                    for known_suffixes in script.family_endings.values()
                    for suffix in known_suffixes
                )
                suffix_len = max(
                    (len(suffix) for suffix in suffixes if name[2:].endswith(suffix)),
                    default=0,
                )
                yield Mention(
                    match.start(),
                    match.end() - suffix_len,
                    "family_name",
                    name[: len(name) - suffix_len],
                )
