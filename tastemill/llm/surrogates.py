"""Generate format-preserving surrogates for PII entities, derived deterministically from a secret key."""

import hmac
import ipaddress
import string
import unicodedata
from collections.abc import Callable, Sequence
from hashlib import sha256
from itertools import count
from typing import NamedTuple

from tastemill.llm.entities import iban_remainder, luhn_remainder
from tastemill.llm.names import detect_script

# After this many collisions, assume the format's value space is nearly exhausted and lengthen the surrogate.
ATTEMPTS_PER_LENGTH = 4
HEX_DIGITS = "0123456789abcdef"
# Represents any hexadecimal digit in an entity's shape.
HEX_PLACEHOLDER = "\0"
OCTETS_BY_DIGITS = {1: range(1, 10), 2: range(10, 100), 3: range(100, 224)}


class Entity(NamedTuple):
    """The inputs needed to generate a surrogate. They cannot identify anyone without the key.

    Attributes:
        digest: A keyed hash of the entity's kind and value.
        prefix: Leading characters preserved in the surrogate, such as an IBAN country code.
        shape: A format mask for the rest, with each letter or digit replaced by the first character of its alphabet.
        suffix: Trailing characters preserved in the surrogate, such as a top-level domain.
    """

    digest: bytes
    kind: str
    prefix: str
    shape: str
    suffix: str


def build_entity(key: bytes, kind: str, value: str) -> Entity:
    prefix_length = {"card": 1, "iban": 2}.get(kind, 0)
    suffix_start = value.rindex(".") if kind == "email" else len(value)
    body = value[prefix_length:suffix_start]
    is_hex = kind == "mac" or (
        kind == "secret" and set(body) <= set(HEX_DIGITS) and not body.isdecimal()
    )
    shape = (
        HEX_PLACEHOLDER * len(body)
        if is_hex
        else "".join(_replacement_alphabet(char)[0] for char in body)
    )
    return Entity(
        keyed_digest(key, kind, value),
        kind,
        value[:prefix_length],
        shape,
        value[suffix_start:],
    )


def keyed_digest(key: bytes, kind: str, value: str) -> bytes:
    return hmac.digest(key, f"{kind}:{value}".encode(), "sha256")[:16]


def generate_surrogate(entity: Entity, attempt: int) -> str:
    """Generate the entity's candidate surrogate for the given attempt, with valid check digits."""
    extra_length = attempt // ATTEMPTS_PER_LENGTH
    pad_char = next(
        char for char in entity.shape if len(_replacement_alphabet(char)) > 1
    )
    shape = pad_char * extra_length + entity.shape
    choose = _make_seeded_chooser(entity.digest + attempt.to_bytes(4))
    if entity.kind == "ipv4":
        return ".".join(
            str(choose(range(256) if extra_length else OCTETS_BY_DIGITS[len(octet)]))
            for octet in shape.split(".")
        )
    if entity.kind == "ipv6":
        return str(
            ipaddress.IPv6Address(
                int("2" + "".join(choose(HEX_DIGITS) for _ in range(31)), 16)
            )
        )
    if entity.kind in ("family_name", "street_name"):
        script = detect_script(pad_char)
        n_letters = max(5, len(shape)) | 1
        return "".join(
            choose(script.vowels if i % 2 else script.consonants)
            for i in range(n_letters)
        )
    value = (
        entity.prefix
        + "".join(choose(_replacement_alphabet(char)) for char in shape)
        + entity.suffix
    )
    if entity.kind == "card":
        return value[:-1] + str(-luhn_remainder(value[:-1] + "0") % 10)
    if entity.kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value[:2] + '00' + value[4:]):02}{value[4:]}"
    return value


def other_given_name(key: bytes, name: str) -> str:
    """Map a given name to another of the same script and gender, using a keyed permutation to avoid collisions."""
    names = next(
        name_list
        for name_list in detect_script(name[0]).given_names.values()
        if name in name_list
    )
    cycle = sorted(
        names, key=lambda candidate: keyed_digest(key, "given_name", candidate)
    )
    return cycle[cycle.index(name) - 1]


def other_house_number(key: bytes, house: str) -> str:
    """Map ``"<number> <street>"`` to a different number with the same digit count, unique within the street."""
    number, _, street = house.partition(" ")
    candidates = range(10 ** (len(number) - 1), 10 ** len(number))
    shift = _make_seeded_chooser(keyed_digest(key, "house_number", street))(
        range(1, len(candidates))
    )
    return str(candidates[candidates.index(int(number)) - shift])


# Low-cardinality kinds, whose values are permuted one-to-one instead of generated.
SURROGATE_SUBSTITUTIONS = {
    "given_name": other_given_name,
    "house_number": other_house_number,
}


def match_original_format(original: str, kind: str, surrogate: str) -> str:
    """Apply the original mention's capitalization and separators to a surrogate."""
    if kind.endswith("name"):
        return surrogate.capitalize()
    if kind == "email":
        char_pairs = zip(surrogate, original.rjust(len(surrogate)), strict=False)
        return "".join(new.upper() if old.isupper() else new for new, old in char_pairs)
    if kind in ("card", "iban", "mac", "national_id", "phone"):
        chars = iter(surrogate.upper() if original.isupper() else surrogate)
        return "".join(
            next(chars) if old.isalnum() else old for old in original
        ) + "".join(chars)
    return surrogate


def _make_seeded_chooser[Option](seed: bytes) -> Callable[[Sequence[Option]], Option]:
    """Return a pseudorandom choice function that depends only on the seed and is stable across Python versions."""
    random_ints = (
        int.from_bytes(sha256(seed + counter.to_bytes(4)).digest())
        for counter in count()
    )
    return lambda options: options[next(random_ints) % len(options)]


def _replacement_alphabet(char: str) -> str:
    """Return the possible replacements for a character, matching its script and case. Separators map to themselves."""
    if char == HEX_PLACEHOLDER:
        return HEX_DIGITS
    if not char.isalpha():
        return string.digits if char.isalnum() else char
    if script := detect_script(char):
        return script.letters.upper() if char.isupper() else script.letters
    block = map(chr, range(ord(char) & ~0x7F, (ord(char) | 0x7F) + 1))
    same_category = "".join(
        other
        for other in block
        if unicodedata.category(other) == unicodedata.category(char)
    )
    return same_category if len(same_category) > 1 else string.ascii_lowercase
