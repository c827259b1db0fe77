"""Recognising personal data in text, with Java regular expressions and SQL functions.

A mention is one match in a text. It is made of parts: entities, which get surrogates, and the words
around them that stay, such as a title or ``password=``. An entity's value is the same however it
is written, which is what lets all its mentions get the same surrogate.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    arrays_overlap,
    concat,
    concat_ws,
    conv,
    left,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

# Common given names in the Latin, Cyrillic and Greek scripts.
FEMALE_NAMES = """
    Alice Ana Anna Barbara Camille Carmen Catherine Claudia Elena Elizabeth Emily Emma Fatima
    Françoise Isabel Isabelle Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret
    Maria María Marie Mary Monika Nathalie Olivia Patricia Petra Priya Sabine Sarah Sofía Sophie
    Susan Ursula
    Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна
    Αικατερίνη Ελένη Μαρία Σοφία
""".split()
MALE_NAMES = """
    Ahmed Andreas Andrew Antonio Carlos Charles Daniel David Francisco François George Hans Jacques
    James Javier Jean John José Joseph Juan Jürgen Klaus Luis Manuel Matthew Michael Michel Miguel
    Mohammed Nicolas Paul Peter Philippe Pierre Richard Robert Stefan Thomas William Wolfgang
    Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей
    Γιάννης Γιώργος Δημήτρης Νίκος
""".split()

# Forms of address, by the gender that they imply.
FEMALE_TITLES = [
    "Mrs",
    "Ms",
    "Miss",
    "Frau",
    "Mme",
    "Madame",
    "Sra",
    "Señora",
    "Госпожа",
]
MALE_TITLES = ["Mr", "Herr", "Monsieur", "Sr", "Señor", "Господин"]
TITLES = [*FEMALE_TITLES, *MALE_TITLES, "Dr", "Prof"]

_BEGIN = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_NAME = r"(?:O'|Ma?c)?\p{Lu}\p{Ll}{1,30}+(?:-\p{Lu}\p{Ll}{1,30}+)?"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_KEY_PREFIX = r"(?:AKIA|ASIA|gh[oprsu]_|sk-)"
_SECRET_CHAR = r"[\w+/!@#$%^&*-]"
_SECRET_LABEL = r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?"""

# The first kind that fits a mention is its kind.
_PATTERNS = {
    "email": r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
    "secret": (
        rf"{_KEY_PREFIX}[A-Za-z0-9]{{16,256}}|"
        rf"{_SECRET_LABEL}(?={_SECRET_CHAR}{{0,255}}\d){_SECRET_CHAR}{{5,255}}\w"
    ),
    "iban": r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d{1,3})?)",
    "card": r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "phone": (
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|"
        r"\+\d(?:[ .-]?\d){8,14}"
    ),
    "ip": rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    # A word that is merely doubled is no name.
    "name": (
        r"(?=\p{Lu})(?!(?<word>\p{L}++) \k<word>" + _END + ")"
        rf"(?:(?:{'|'.join(TITLES)})\.? ){{0,2}}"
        rf"(?:(?:{'|'.join(TITLES)})\.?|{'|'.join(FEMALE_NAMES + MALE_NAMES)})(?: {_NAME}){{1,2}}"
    ),
}
_ANY_PII_PATTERN = "|".join(_PATTERNS.values())
# The beginning of a mention that tells what it is, but not whose.
_PREFIX_PATTERNS = {
    "secret": f"^(?:{_SECRET_LABEL})?{_KEY_PREFIX}?",
    "phone": r"^\+(?:\d{1,3}(?=[ .(-])|\d)",
}
_NATIONAL_DIGITS = 10
# How the surnames of women end in the languages of the Cyrillic and Greek scripts.
_FEMININE_ENDING = "(?:[аяαάηή]|ο[υύ])$"


def build_mention_pattern(names: Column | None = None) -> Column:
    """The pattern of all mentions. Any of a text's own ``names`` is then one even by itself."""
    choices = concat_ws("|", lit(_ANY_PII_PATTERN), lit(names))
    return concat(lit(f"{_BEGIN}(?:"), choices, lit(f"){_END}"))


def extract_names(mentions: Column) -> Column:
    """The given names and surnames in an array of mentions, longer ones before their beginnings."""
    people = F.filter(
        mentions, lambda mention: mention.rlike(f"^(?:{_PATTERNS['name']})$")
    )
    words = regexp_extract_all(concat_ws(" ", people), lit(_NAME), 0)
    return sort_array(array_except(words, lit(TITLES)), asc=False)


def classify_mention(mention: Column) -> Column:
    """A mention's kind, or null if its check digits show that it only looks like one."""
    is_genuine = {
        "card": luhn_sum(_strip_non_alphanumeric(mention)) % 10 == 0,
        "iban": iban_remainder(_strip_non_alphanumeric(mention)) == 1,
    }
    kind = lit("name")
    for name, pattern in reversed(_PATTERNS.items()):
        checked = when(is_genuine.get(name, lit(True)), name)
        kind = when(mention.rlike(f"^(?:{pattern})$"), checked).otherwise(kind)
    return kind


def split_mention(mention: Column, kind: Column) -> Column:
    """An array of ``surface, kind, role`` that spells the mention. What stays has no kind.

    Only names have a role: ``female``, ``male``, ``given``, ``surname`` or ``surname_female``.
    """
    words = split(mention, r"(?<=[ .])|(?=[ .])")

    def name_part(word: Column, index: Column) -> Column:
        is_surname = index == size(words) - 1
        role = (
            when(word.isin(FEMALE_NAMES), "female")
            .when(word.isin(MALE_NAMES), "male")
            .when(is_surname & word.rlike(_FEMININE_ENDING), "surname_female")
            .when(is_surname, "surname")
            .when(arrays_overlap(words, lit(FEMALE_TITLES + FEMALE_NAMES)), "female")
            .when(arrays_overlap(words, lit(MALE_TITLES + MALE_NAMES)), "male")
            .otherwise("given")
        )
        return _part_struct(word, when(~word.isin(" ", ".", *TITLES), "name"), role)

    lead = lit("")
    for name, pattern in _PREFIX_PATTERNS.items():
        lead = when(kind == name, regexp_extract(mention, pattern, 0)).otherwise(lead)
    lead_and_entity = array(
        _part_struct(lead), _part_struct(substr(mention, length(lead) + 1), kind)
    )
    return when(kind == "name", transform(words, name_part)).otherwise(lead_and_entity)


def normalize_entity_value(surface: Column, kind: Column) -> Column:
    """What an entity is, without the case and punctuation in which its mentions may differ."""
    return (
        when(kind.isin("email", "name"), lower(surface))
        .when(kind.isin("card", "iban", "ssn"), _strip_non_alphanumeric(surface))
        .when(
            kind == "phone",
            right(_strip_non_alphanumeric(surface), lit(_NATIONAL_DIGITS)),
        )
        .when(kind.isNotNull(), surface)
    )


def luhn_sum(digits: Column) -> Column:
    """The Luhn checksum, which ends in 0 for a valid card number."""

    def term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return weighted - 9 * (weighted > 9).cast("int")

    terms = transform(split(reverse(digits), ""), term)
    return aggregate(terms, lit(0), lambda total, more: total + more)


def iban_remainder(iban: Column) -> Column:
    """The remainder modulo 97, which is 1 for a valid account number."""

    def append(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = concat(substr(iban, lit(5)), left(iban, lit(4)))
    return aggregate(split(rotated, ""), lit(0), append)


def _part_struct(
    surface: Column, kind: Column | None = None, role: Column | None = None
) -> Column:
    fields = {"surface": surface, "kind": kind, "role": role}
    return struct(
        *[lit(value).cast("string").alias(name) for name, value in fields.items()]
    )


def _strip_non_alphanumeric(text: Column) -> Column:
    return regexp_replace(text, "[^A-Z0-9]", "")
