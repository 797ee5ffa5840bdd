"""Synthetic names, places and contact details, derived deterministically from a seed and row id.

Values that must be unique embed a reversible encoding of the id. This makes them unique by
construction for any number of rows, without tracking previously generated values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    conv,
    initcap,
    lit,
    lower,
    lpad,
    pmod,
    split,
    transform,
    when,
)

from tillroll.functions.draws import random_choice, random_int, random_bits, word_at
from tillroll.schema import TEXT
from tillroll.synthetic import words

_PHONE_DIGITS = 15
# The step is coprime with 10, so it produces every 15-digit number once before repeating.
_PHONE_STEP = 7919


def fake_person(seed: int, key: str) -> dict[str, Column]:
    """Generate a customer's four PII columns. Email and phone are unique; names may repeat."""
    first_name = _random_word(seed, "first name", key, words.FIRST_NAMES)
    last_name = concat(
        _random_word(seed, "surname stem", key, words.NAME_STEMS),
        _random_word(seed, "surname ending", key, words.SURNAME_SUFFIXES),
    )
    local_part = lower(concat_ws(".", first_name, last_name, key))
    return {
        "first_name": first_name,
        "last_name": last_name,
        "email": concat_ws(
            "@", local_part, _random_word(seed, "mail domain", key, words.MAIL_DOMAINS)
        ),
        "phone_number": phone_number(seed, key),
    }


def pseudonymize_person(seed: int, key: str) -> dict[str, Column]:
    """Generate masked PII columns in formats distinct from real data and ``fake_person`` output.

    Names are random syllable sequences, emails use a dedicated domain, and the phone number is the
    XOR-masked id as sixteen hexadecimal digits.
    """

    def generate_name(salt: str) -> Column:
        syllables = (
            _random_word(seed, f"{salt} {i}", key, words.SYLLABLES) for i in range(4)
        )
        return initcap(concat(*syllables))

    first_name = generate_name("masked first name")
    last_name = generate_name("masked last name")
    local_part = lower(concat_ws(".", first_name, last_name, key))
    masked_id = col(key).bitwiseXOR(random_bits(seed, "masked phone"))
    return {
        "first_name": first_name,
        "last_name": last_name,
        "email": concat(local_part, lit("@masked.example")),
        "phone_number": concat(lit("+00 "), lpad(F.hex(masked_id), 16, "0")),
    }


def fake_street_address(seed: int, key: str) -> Column:
    """Generate an address like ``12 Alder Lane``. Values may repeat."""
    return concat_ws(
        " ",
        random_int(random_bits(seed, "house number", key), 1, 999),
        _random_word(seed, "street stem", key, words.NAME_STEMS),
        _random_word(seed, "street kind", key, words.STREET_TYPES),
    )


def city(seed: int, key: str) -> Column:
    """Generate a city name like ``Fernbridge``. Values may repeat."""
    return concat(
        _random_word(seed, "city stem", key, words.NAME_STEMS),
        _random_word(seed, "city ending", key, words.CITY_SUFFIXES),
    )


def phone_number(seed: int, key: str) -> Column:
    """Generate a phone number of at most 20 characters, unique for every 64-bit id.

    The ``+0`` prefix is not a real country code.
    """
    modulus = 10**_PHONE_DIGITS
    offset = random_int(random_bits(seed, f"phone of {key}"), 0, modulus - 1)
    number = pmod(offset + col(key) * _PHONE_STEP, lit(modulus))
    formatted = concat(lit("+0 "), lpad(number.cast(TEXT), _PHONE_DIGITS, "0"))
    return when(col(key).between(0, modulus - 1), formatted).otherwise(
        col(key).cast(TEXT)
    )


def encode_id_as_word(key: str) -> Column:
    """Encode a positive id as a capitalised word, using syllables as digits."""
    base = len(words.SYLLABLES)
    digits = split(conv(col(key).cast(TEXT), 10, base), "")
    syllables = transform(
        digits, lambda digit: word_at(words.SYLLABLES, conv(digit, base, 10))
    )
    return initcap(array_join(syllables, ""))


def _random_word(seed: int, salt: str, key: str, choices: Sequence[str]) -> Column:
    return random_choice(random_bits(seed, salt, key), choices)
