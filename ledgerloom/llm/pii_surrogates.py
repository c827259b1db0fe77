"""Generate surrogates for PII entities and format them to match the original mentions."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    floor,
    format_string,
    get,
    initcap,
    left,
    length,
    lit,
    overlay,
    pmod,
    regexp_count,
    repeat,
    sequence,
    size,
    split,
    substr,
    substring,
    substring_index,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from ledgerloom.llm.pii_entities import iban_remainder, luhn_sum

# Consonants and vowels used to generate syllables, by script.
_CONSONANTS_AND_VOWELS = {
    "Latin": ("bcdfghjklmnprstvz", "aeiou"),
    "Cyrillic": ("бвгдзклмнпрстфх", "аеиоу"),
    "Greek": ("βγδζκλμνπρτφχ", "αειοω"),
}
# Name suffixes, by script and role.
_NAME_SUFFIXES = {
    "Latin": {
        "female": "na lia ssa bella nette",
        "male": "rd rik bert mund nio",
        "given": "l ry n",
        "surname": "son ley man ford well ton",
    },
    "Cyrillic": {
        "female": "на лия слава мила",
        "male": "мир слав дий рий",
        "given": "ша ня",
        "surname": "нов лев рин вский",
        "surname_female": "нова лева рина вская",
    },
    "Greek": {
        "female": "νία λίνα νίκη",
        "male": "νίκος λής νίας",
        "given": "λης",
        "surname": "πουλος δάκης νίδης",
        "surname_female": "πούλου δάκη νίδου",
    },
}
_ALPHABETS = {
    "[0-9]": string.digits,
    r"\p{IsCyrillic}": "".join(_CONSONANTS_AND_VOWELS["Cyrillic"]),
    r"\p{IsGreek}": "".join(_CONSONANTS_AND_VOWELS["Greek"]),
    r"\p{L}": string.ascii_lowercase,
}
# Each time this many collisions occur, relax the entity's format to allow more possible values.
_ATTEMPTS_PER_FORMAT = 3

# Maps (salt, upper_bound) to an integer in [0, upper_bound), independently for each salt.
_RandomSampler = Callable[[Column | int, Column | int], Column]


def generate_surrogate(
    kind: Column, value: Column, role: Column, seed: Column, attempt: Column
) -> Column:
    """Generate a deterministic surrogate with the same kind, format and script as ``value``.

    Card numbers and IBANs get valid check digits, and names keep their gender.
    """

    def sample_int(salt: Column | int, upper_bound: Column | int) -> Column:
        return pmod(xxhash64(seed, attempt, lit(salt)), upper_bound).cast("int")

    relaxation_level = floor(attempt / _ATTEMPTS_PER_FORMAT).cast("int")
    padded = concat(repeat(lit("0"), relaxation_level), value)
    top_level_domain = substring_index(value, ".", -1)
    # Only the template is scrambled; the prefix and suffix are used as is.
    prefix = (
        when(kind == "card", left(value, lit(1)))
        .when(kind == "iban", concat(left(value, lit(2)), lit("00")))
        .when(kind == "ssn", (1 + sample_int(-1, 5)).cast("string"))
        .when(kind == "phone", (2 + sample_int(-1, 8)).cast("string"))
        .otherwise("")
    )
    template = (
        when(kind == "iban", substr(value, lit(5)))
        .when(kind == "email", left(padded, length(padded) - length(top_level_domain)))
        .when(kind == "secret", padded)
        .otherwise(substr(value, lit(2)))
    )
    suffix = when(kind == "email", top_level_domain).otherwise("")
    scrambled = concat(prefix, _randomize_chars(template, sample_int), suffix)
    return (
        when(kind == "name", _name(value, role, 2 + relaxation_level, sample_int))
        .when(
            kind == "ip", _generate_ip_address(value, relaxation_level == 0, sample_int)
        )
        .when(kind == "card", _with_luhn_check_digit(scrambled))
        .when(kind == "iban", _with_iban_check_digits(scrambled))
        .otherwise(scrambled)
    )


def match_mention_format(surrogate: Column, surface: Column, kind: Column) -> Column:
    """Apply the original mention's case and punctuation to the surrogate."""
    characters = split(surface, "")

    def match_layout(character: Column, index: Column) -> Column:
        offset_from_end = regexp_count(substr(surface, index + 1), lit("[A-Z0-9]"))
        should_replace = character.rlike("[A-Z0-9]") & (
            offset_from_end <= length(surrogate)
        )
        return when(
            should_replace, substring(surrogate, -offset_from_end, 1)
        ).otherwise(character)

    def match_case(replacement: Column, original: Column) -> Column:
        return when(original.rlike(r"\p{Lu}"), upper(replacement)).otherwise(
            replacement
        )

    layout_matched = array_join(transform(characters, match_layout), "")
    case_matched = array_join(
        zip_with(split(surrogate, ""), characters, match_case), ""
    )
    return (
        when(kind.isin("card", "iban", "ssn", "phone"), layout_matched)
        .when(kind == "email", case_matched)
        .when(kind == "name", initcap(surrogate))
        .otherwise(surrogate)
    )


def _pick_random_char(
    alphabet: Column | str, salt: Column | int, sample_int: _RandomSampler
) -> Column:
    alphabet = lit(alphabet)
    return substring(alphabet, 1 + sample_int(salt, length(alphabet)), 1)


def _randomize_chars(template: Column, sample_int: _RandomSampler) -> Column:
    """Randomize each letter and digit, preserving script, case and hexadecimal format."""
    is_hexadecimal = template.rlike("^[0-9A-Fa-f]{16,}$")

    def randomize_char(character: Column, index: Column) -> Column:
        alphabet = when(is_hexadecimal & character.rlike("[A-Fa-f]"), "abcdef")
        for pattern, letters in _ALPHABETS.items():
            alphabet = alphabet.when(character.rlike(pattern), letters)
        replacement = _pick_random_char(
            alphabet.otherwise(character), index, sample_int
        )
        return when(character.rlike(r"\p{Lu}"), upper(replacement)).otherwise(
            replacement
        )

    return array_join(transform(split(template, ""), randomize_char), "")


def _name(
    value: Column, role: Column, num_syllables: Column, sample_int: _RandomSampler
) -> Column:
    def generate_for_script(script: str) -> Column:
        consonants, vowels = _CONSONANTS_AND_VOWELS[script]
        stem = transform(
            sequence(lit(1), num_syllables),
            lambda n: concat(
                _pick_random_char(consonants, 2 * n, sample_int),
                _pick_random_char(vowels, 2 * n + 1, sample_int),
            ),
        )
        suffixes = lit(_NAME_SUFFIXES[script]["surname"].split())
        for role_name, role_suffixes in _NAME_SUFFIXES[script].items():
            suffixes = when(role == role_name, lit(role_suffixes.split())).otherwise(
                suffixes
            )
        return concat(
            array_join(stem, ""), get(suffixes, sample_int(0, size(suffixes)))
        )

    name = generate_for_script("Latin")
    for script in ("Cyrillic", "Greek"):
        name = when(
            value.rlike(rf"^\p{{Is{script}}}"), generate_for_script(script)
        ).otherwise(name)
    return name


def _generate_ip_address(
    value: Column, preserve_lengths: Column, sample_int: _RandomSampler
) -> Column:
    def randomize_octet(octet: Column, index: Column) -> Column:
        new_octet = (
            when(~preserve_lengths, 1 + sample_int(index, 254))
            .when(length(octet) == 1, 1 + sample_int(index, 9))
            .when(length(octet) == 2, 10 + sample_int(index, 90))
            .otherwise(100 + sample_int(index, 155))
        )
        return new_octet.cast("string")

    return array_join(transform(split(value, r"\."), randomize_octet), ".")


def _with_luhn_check_digit(digits: Column) -> Column:
    payload = left(digits, length(digits) - 1)
    return concat(
        payload, pmod(-luhn_sum(concat(payload, lit("0"))), 10).cast("string")
    )


def _with_iban_check_digits(iban: Column) -> Column:
    return overlay(iban, format_string("%02d", 98 - iban_remainder(iban)), 3)
