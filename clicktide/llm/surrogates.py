"""Column expressions that generate PII surrogates, preserving type, script and format."""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    array_position,
    coalesce,
    concat,
    concat_ws,
    conv,
    floor,
    get,
    left,
    length,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract,
    regexp_replace,
    repeat,
    reverse,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from clicktide.functions.columns import let
from clicktide.llm.pii_patterns import (
    CHARACTER_GROUPS,
    GENDERED_ENDINGS,
    GIVEN_NAMES,
    HEX_GROUPS,
    LETTER_RANGES,
)

# After this many collisions, treat the format as exhausted and extend surrogates by one character.
ATTEMPTS_PER_LENGTH = 8
# Higher octet values would produce multicast or broadcast IPv4 addresses.
MAX_OCTET_VALUES = (223, 254, 254, 254)
# PII kinds in which spaces, dashes and brackets are only formatting.
FORMATTED_KINDS = ("card", "iban", "phone", "ssn")
SEPARATOR_PATTERN = r"[^+\p{Alnum}]"
# Prefixes and suffixes that indicate a value's type without identifying its owner are preserved.
PRESERVED_PREFIX_PATTERNS = {
    "access_key": "^....",
    "card": "^..",
    "iban": "^....",
    "phone": r"^\+1|^\+..|^0",
}
PRESERVED_SUFFIX_PATTERNS = {
    "email": r"\.[^.]+$",
    "surname": f"(?<=..)(?:{'|'.join(GENDERED_ENDINGS)})$",
}


def canonicalize_entity(kind: Column, value: Column) -> Column:
    """Normalize separators or case so that all mentions of an entity share one canonical form."""
    return (
        when(kind.isin(*FORMATTED_KINDS), regexp_replace(value, SEPARATOR_PATTERN, ""))
        .when(kind.isin("email", "ipv6"), lower(value))
        .otherwise(value)
    )


def format_surrogate(kind: Column, value: Column, surrogate: Column) -> Column:
    """Apply the separators and letter case of the original mention ``value`` to ``surrogate``."""

    def apply_format(char: Column, index: Column) -> Column:
        position = length(regexp_replace(left(value, index + 1), SEPARATOR_PATTERN, ""))
        return when(char.rlike(SEPARATOR_PATTERN), char).otherwise(
            _char_at(surrogate, position - 1)
        )

    def apply_case(char: Column, index: Column) -> Column:
        return when(_char_at(value, index).rlike(r"\p{Lu}"), upper(char)).otherwise(
            char
        )

    extra_chars = substr(
        surrogate, length(regexp_replace(value, SEPARATOR_PATTERN, "")) + 1
    )
    return (
        when(
            kind.isin(*FORMATTED_KINDS),
            concat(_map_characters(value, apply_format), extra_chars),
        )
        .when(kind.isin("email", "ipv6"), _map_characters(surrogate, apply_case))
        .otherwise(surrogate)
    )


def generate_candidate(
    kind: Column, entity: Column, attempt: Column, key: Column
) -> Column:
    """Derive a deterministic candidate surrogate for ``entity`` from ``key`` and ``attempt``."""
    inner_hash = sha2(concat_ws("\0", key, kind, attempt, entity), 256)
    extra_length = floor(attempt / ATTEMPTS_PER_LENGTH).cast("int")
    prefix = _extract_preserved_affix(PRESERVED_PREFIX_PATTERNS, kind, entity)
    suffix = _extract_preserved_affix(PRESERVED_SUFFIX_PATTERNS, kind, entity)
    body = substr(left(entity, length(entity) - length(suffix)), length(prefix) + 1)
    pad_char = when(kind.isin("email", "surname"), "n").otherwise("0")
    is_hex = (kind == "ipv6") | (kind == "secret") & entity.rlike(r"^\p{XDigit}+$")

    def generate_from_seed(seed: Column) -> Column:
        scrambled = _scramble_characters(
            concat(body, repeat(pad_char, extra_length)), seed, is_hex
        )
        limits = enumerate(MAX_OCTET_VALUES)
        octets = (
            pmod(xxhash64(seed, lit(index)), lit(limit)) + 1 for index, limit in limits
        )
        extra_digits = left(F.abs(xxhash64(seed) % 10**18).cast("string"), extra_length)
        return let(
            concat(prefix, scrambled, suffix),
            lambda surrogate: when(
                kind == "ipv4", concat(concat_ws(".", *octets), extra_digits)
            )
            .when(kind == "card", _with_luhn_digit(surrogate))
            .when(kind == "iban", _with_iban_digits(surrogate))
            .otherwise(surrogate),
        )

    candidate = let(sha2(concat(key, inner_hash), 256), generate_from_seed)
    return when(kind == "given_name", _next_given_name(entity, key)).otherwise(
        candidate
    )


def passes_luhn(number: Column) -> Column:
    """Check whether a digit string, such as a card number, ends in a valid Luhn check digit."""
    return _with_luhn_digit(number) == number


def _next_given_name(name: Column, key: Column) -> Column:
    """Return the next name of the same script and gender, in a cyclic order seeded by ``key``."""
    pools = array(*(split(lit(" ".join(names)), " ") for names in GIVEN_NAMES.values()))
    pool = get(F.filter(pools, lambda names: array_contains(names, name)), 0)
    hashed_names = transform(
        pool, lambda x: struct(sha2(concat(key, x), 256), x.alias("n"))
    )
    return let(
        sort_array(hashed_names)["n"],
        lambda ordered: get(
            ordered, (array_position(ordered, name) % size(ordered)).cast("int")
        ),
    )


def _scramble_characters(text: Column, seed: Column, is_hex: Column) -> Column:
    """Replace each digit and letter with a pseudorandom one from the same character group."""
    alphabets = ["".join(map(chr, range(low, high + 1))) for low, high in LETTER_RANGES]
    patterns = [f"[{re.escape(group)}]" for group in CHARACTER_GROUPS]
    patterns += [f"[{letters[0]}-{letters[-1]}]" for letters in alphabets]

    def replace_char(char: Column, index: Column) -> Column:
        hex_group = _first_match(
            char, [f"[{group}]" for group in HEX_GROUPS], HEX_GROUPS
        )
        default_group = _first_match(char, patterns, [*CHARACTER_GROUPS, *alphabets])
        replacement = let(
            when(is_hex, hex_group).otherwise(default_group),
            lambda group: _char_at(
                group, pmod(xxhash64(seed, index), length(group)).cast("int")
            ),
        )
        return coalesce(replacement, char)

    return _map_characters(text, replace_char)


def _with_luhn_digit(number: Column) -> Column:
    payload = left(number, length(number) - 1)
    weighted_digits = transform(
        split(reverse(payload), "").cast("array<int>"),
        lambda digit, i: digit * (2 - i % 2),
    )
    total = aggregate(
        weighted_digits, lit(0), lambda acc, n: acc + n - 9 * (n > 9).cast("int")
    )
    return concat(payload, pmod(-total, lit(10)).cast("string"))


def _with_iban_digits(iban: Column) -> Column:
    country = left(iban, lit(2))
    account = substr(iban, lit(5))
    remainder = aggregate(
        split(concat(account, country, lit("00")), ""),
        lit(0),
        lambda acc, char: concat_ws("", acc, conv(char, 36, 10)).cast("int") % 97,
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)


def _extract_preserved_affix(
    patterns: dict[str, str], kind: Column, entity: Column
) -> Column:
    affixes = (
        when(kind == name, regexp_extract(entity, p, 0)) for name, p in patterns.items()
    )
    return coalesce(*affixes, lit(""))


def _first_match(
    text: Column, patterns: Sequence[str], results: Sequence[str]
) -> Column:
    cases = zip(patterns, results, strict=True)
    return coalesce(*(when(text.rlike(pattern), result) for pattern, result in cases))


def _char_at(text: Column, index: Column) -> Column:
    return substring(text, index + 1, 1)


def _map_characters(text: Column, func: Callable[[Column, Column], Column]) -> Column:
    return array_join(transform(split(text, ""), func), "")
