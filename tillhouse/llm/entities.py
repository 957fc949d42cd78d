"""PII types, with their detection patterns and surrogate generators."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.llm.columns import let

GivenNames = Mapping[tuple[str, str], Sequence[str]]

# Common given names by script and gender. Names that are also ordinary words are left out.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """Alice Barbara Camille Carmen Charlotte Claire Elizabeth Emily Emma Helga
        Isabel Jane Jennifer Jessica Julia Laura Linda Lucía Margaret Maria Marie Mary Monika Olivia
        Patricia Sarah Sophie Susan Ursula""".split(),
    (
        "Latin",
        "male",
    ): """Andrew Carlos Charles Daniel David Diego François George Hans Jacques
        James Javier John José Joseph Juan Jürgen Klaus Matthew Michael Miguel Paul Peter Pierre
        Richard Robert Thomas William Wolfgang""".split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей".split(),
    ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Χρήστος".split(),
}
TITLES = """Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sra Господин Госпожа
    Κύριος Κυρία""".split()
# Self-introduction phrases that precede a name.
INTRODUCTIONS = (
    "my name is",
    "ich heiße",
    "mein name ist",
    "je m['’]appelle",
    "me llamo",
    "mi nombre es",
    "меня зовут",
    "με λένε",
)
# Lower-case particles that may precede a family name.
NAME_PARTICLES = "van von der den de del della di da du la le".split()
# Family name suffixes that indicate gender.
GENDERED_ENDINGS = "ov ova ová ski ska ов ова ев ева ин ина ский ская ος ου ης".split()

LETTER_OR_DIGIT = r"[\p{L}\p{N}]"
# Characters that may not be adjacent to a mention. Caseless scripts such as Chinese are excluded
# because they put no spaces around a mention.
CASED_OR_DIGIT = r"[\p{LC}\p{N}]"

_TITLE = f"(?:{'|'.join(TITLES)})"
_NAME_WORD = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}{1,30}(?:-?\p{Lu}\p{Ll}{1,30})?"
_NAME_LOOKAHEAD = r"(?=\p{Lu}\p{Ll}++\.? \p{Lu})"
_PARTICLES = f"(?: (?:{'|'.join(NAME_PARTICLES)})){{0,2}}"
_REST_OF_NAME = (
    rf"(?: {_TITLE}\.?)?(?: \p{{Lu}}\.)?(?:{_PARTICLES} {_NAME_WORD}){{1,3}}"
)
_INTRODUCTION_LOOKBEHIND = rf"(?=\p{{Lu}})(?<=(?iu:{'|'.join(INTRODUCTIONS)}) )"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_SECRET_LABEL = r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?"""
_DIGITS = "0123456789"
# A mention never starts with whitespace, or with a standalone lower-case word that labels no value.
_NO_MENTION = r"\p{Ll}*+[.,]?\s(?![=:])"


def _char_range(first: str, size: int) -> str:
    return "".join(chr(ord(first) + offset) for offset in range(size))


# Replacement alphabets by character class. The first matching class is used.
_ALPHABETS = {
    r"\p{N}": _DIGITS,
    "[aeiouà-æè-ïò-öø-ü]": "aeiou",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфх",
    "[αάεέηήιίοόυύωώ]": "αεηιο",
    r"\p{IsGreek}": "βγδζθκλμνπρτφχ",
    r"\p{IsArabic}": _char_range("ت", 17),
    r"\p{IsHebrew}": _char_range("א", 27),
    r"\p{IsDevanagari}": _char_range("क", 20),
    r"\p{IsThai}": _char_range("ก", 35),
    r"\p{IsHiragana}": _char_range("か", 24),
    r"\p{IsKatakana}": _char_range("カ", 24),
    r"\p{IsHangul}": _char_range("가", 100),
    r"\p{IsHan}": _char_range("一", 100),
    ".": "bcdfghklmnprstvz",
}


@dataclass(frozen=True)
class PiiType:
    """Detection and replacement rules for one type of PII.

    Attributes:
        mention: regex for a full mention, including any leading label.
        private: regex for the parts of a mention to replace. Each match is one entity.
        draw: generates a surrogate from an entity's normalised value, a secret random seed and
            the number of extra characters the result may have.
        ignored: regex for characters to ignore when comparing entities. Case is also ignored.
    """

    name: str
    mention: str
    private: str
    draw: Callable[[Column, Column, int], Column]
    ignored: str = r"[^\p{L}\p{N}]"


def name_stem(name: Column) -> Column:
    """Strip the gendered suffix from a lower-case family name."""
    return F.regexp_replace(name, f"(?<=...)(?:{'|'.join(GENDERED_ENDINGS)})$", "")


def _randomise_characters(
    value: Column,
    noise: Column,
    extra: int,
    get_alphabet: Callable[[Column, Column], Column],
) -> Column:
    def replace_character(character: Column, index: Column) -> Column:
        return let(
            get_alphabet(character, index),
            lambda alphabet: F.substring(
                alphabet, _seeded_random_int(noise, index, F.length(alphabet)) + 1, 1
            ),
        )

    template = F.concat(value, F.repeat(F.right(value, F.lit(1)), extra))
    return F.array_join(
        F.transform(F.regexp_extract_all(template, F.lit("."), 0), replace_character),
        "",
    )


def _seeded_random_int(noise: Column, index: Column, upper_bound: Column) -> Column:
    return F.pmod(F.xxhash64(noise, index), upper_bound).cast("int")


def _alphabet_for_character(character: Column, _: Column) -> Column:
    branches = (
        F.when(character.rlike(pattern), alphabet)
        for pattern, alphabet in _ALPHABETS.items()
    )
    return F.coalesce(*branches)


def _word(value: Column, noise: Column, extra: int) -> Column:
    """Replace digits with digits, and letters with vowels or consonants of the same script."""
    return _randomise_characters(value, noise, extra, _alphabet_for_character)


def _code_surrogate(value: Column, noise: Column, extra: int) -> Column:
    """Generate a surrogate like :func:`_word`, but keep hexadecimal values hexadecimal."""
    hex_surrogate = _randomise_characters(
        value,
        noise,
        extra,
        lambda digit, _: F.when(digit <= "9", _DIGITS).otherwise("abcdef"),
    )
    return F.when(value.rlike("^[0-9a-f]+$"), hex_surrogate).otherwise(
        _word(value, noise, extra)
    )


def _family_name_surrogate(value: Column, noise: Column, extra: int) -> Column:
    stem = name_stem(value)
    return F.concat(_word(stem, noise, extra), F.substr(value, F.length(stem) + 1))


def _phone_surrogate(value: Column, noise: Column, extra: int) -> Column:
    """Generate a phone number, preserving a trunk prefix of 0.

    Neither the area code nor the exchange starts with 0 or 1.
    """

    def get_alphabet(digit: Column, index: Column) -> Column:
        is_leading_digit = (index == 0) | (index == F.length(value) - 7)
        return (
            F.when((index == 0) & (digit == "0"), "0")
            .when(is_leading_digit, "23456789")
            .otherwise(_DIGITS)
        )

    return _randomise_characters(value, noise, extra, get_alphabet)


def _card_surrogate(value: Column, noise: Column, extra: int) -> Column:
    """Generate a card number with the same leading network digit and a valid Luhn check digit."""
    middle_digits = F.substring(value, 2, F.length(value) - 2)

    def with_check_digit(payload: Column) -> Column:
        digits = F.split(F.reverse(payload), "").cast("array<int>")
        doubled = F.transform(digits, lambda digit, index: digit * (2 - index % 2))
        total = F.aggregate(
            doubled, F.lit(0), lambda acc, n: acc + n - 9 * (n > 9).cast("int")
        )
        return F.concat(payload, F.pmod(-total, F.lit(10)).cast("string"))

    return let(
        F.concat(F.left(value, F.lit(1)), _word(middle_digits, noise, extra)),
        with_check_digit,
    )


def _iban_surrogate(value: Column, noise: Column, extra: int) -> Column:
    """Generate an IBAN with the same country code and valid ISO 7064 mod-97 check digits."""
    country = F.left(value, F.lit(2))

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.concat(remainder.cast("string"), F.conv(character, 36, 10))
        return number.cast("int") % 97

    def with_check_digits(account: Column) -> Column:
        remainder = F.aggregate(
            F.split(F.concat(account, country, F.lit("00")), ""),
            F.lit(0),
            update_remainder,
        )
        return F.concat(
            country, F.lpad((98 - remainder).cast("string"), 2, "0"), account
        )

    return let(_word(F.substr(value, F.lit(5)), noise, extra), with_check_digits)


def _ipv4_surrogate(value: Column, noise: Column, extra: int) -> Column:
    """Generate a valid IPv4 address, preserving each octet's digit count if ``extra`` is 0."""

    def replace_octet(octet: Column, index: Column) -> Column:
        width = F.lit(0) if extra else F.length(octet)
        min_value = F.lit([0, 1, 10, 100])[width]
        range_size = F.lit([256, 9, 90, 155])[width]
        return (min_value + _seeded_random_int(noise, index, range_size)).cast("string")

    return F.array_join(F.transform(F.split(value, r"\."), replace_octet), ".")


PERSON = PiiType(
    "person",
    rf"{_NAME_LOOKAHEAD}{_TITLE}\.?{_REST_OF_NAME}|{_INTRODUCTION_LOOKBEHIND}{_NAME_WORD}(?:{_REST_OF_NAME})?",
    rf"(?<!\p{{L}})(?!{_TITLE}(?!\p{{L}}))\p{{Lu}}\p{{L}}+",
    _family_name_surrogate,
)
IPV4 = PiiType(
    "ipv4",
    rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    ".+",
    _ipv4_surrogate,
    ignored=" ",
)
EMAIL = PiiType(
    "email",
    r"(?:[\p{LC}\p{N}][\p{LC}\p{N}._%+-]{0,63}+|(?<!\p{Lo})\p{Lo}{1,64}+)@"
    r"(?:[\p{L}\p{N}][\p{L}\p{N}-]{0,62}+\.){1,8}(?:\p{LC}{2,24}|\p{Lo}{2,24})",
    r"^[^@]+|(?<=@).+(?=\.)",
    _word,
)
SECRET = PiiType(
    "secret",
    rf"""(?=[pstaPSTA]){_SECRET_LABEL}[^\s"']{{5,}}{LETTER_OR_DIGIT}""",
    "(?s)(?<=[=:]).+",
    _code_surrogate,
)
ACCESS_KEY = PiiType(
    "access_key",
    r"A[KS]IA[A-Z0-9]{16}|gh[opsu]_[A-Za-z0-9]{36}"
    r"|eyJ(?<![_-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]*[A-Za-z0-9]",
    "(?<=^.{4}).+",
    _word,
)
# The username and password in a URL, or the value of an HTTP Authorization header.
LOGIN = PiiType(
    "login",
    r"[a-z][a-z0-9+]{1,23}+://[^\s:/@]{0,64}+:[^\s/@]{1,256}+@\w++"
    r"|Authorization: (?:Basic|Bearer) (?!eyJ)[\w.~+/-]{7,}[A-Za-z0-9]",
    r"(?<=^Authorization: (?:Basic|Bearer) ).+|[A-Za-z0-9][^\s/:@]*+(?=[^\s/]*@)",
    _code_surrogate,
)
PRIVATE_KEY = PiiType(
    "private_key",
    r"PRIVATE KEY-----\s++[A-Za-z0-9][A-Za-z0-9+/=\s]{15,}+-----END",
    "(?<=-)[^-]+(?=-)",
    _word,
)
IBAN = PiiType(
    "iban",
    r"[A-Z]{2}\d\d ?[A-Z0-9]{4}(?: ?\d{4}){2}(?: ?(?![A-Z]{4})[A-Z0-9]{4}){0,4}(?: ?\d{1,3})?",
    ".+",
    _iban_surrogate,
)
# Compressed addresses need a public or local prefix, since "::" also appears in source code.
IPV6 = PiiType(
    "ipv6",
    r"\p{XDigit}{1,4}+(?::\p{XDigit}{1,4}){7}"
    r"|(?i:[23][0-9a-f]{3}|f[cd][0-9a-f]{2}|fe80)"
    r"(?::\p{XDigit}{1,4}){0,5}:(?::\p{XDigit}{1,4}){1,6}",
    ".+",
    _code_surrogate,
)
# The network and check digit are not validated: store cards and mistyped numbers are PII too.
CARD = PiiType(
    "card", r"\d{4}(?:[ -]?\d{4}){3}|3\d{3}[ -]?\d{6}[ -]?\d{5}", ".+", _card_surrogate
)
SOCIAL_SECURITY = PiiType("social_security", r"\d{3}-\d{2}-\d{4}", ".+", _word)
PHONE = PiiType(
    "phone",
    r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
    r"|\+\d(?:[ -]?\d){8,13}|0\d{1,4}[ /-]\d{3,4}[ -]?\d{4}"
    r"|\+\d{1,3} ?\(\d{1,4}\)(?:[ -]?\d){6,11}"
    r"|(?<!\d[ .])(?:\+\d{1,3}\.|0)[1-9](?:[ .]\d\d){4}(?![ .]\d)",
    r"(?<![+\d])\d.*|(?<=^\+)\d{4}.*",
    _phone_surrogate,
)

_NUMERIC_PII_TYPES = (IPV4, CARD, SOCIAL_SECURITY, PHONE)
_OTHER_PII_TYPES = (EMAIL, SECRET, ACCESS_KEY, LOGIN, PRIVATE_KEY, IBAN, IPV6, PERSON)
# If two types match at the same position, the earlier one takes precedence.
PII_TYPES = (*_OTHER_PII_TYPES, *_NUMERIC_PII_TYPES)


class PiiPatterns:
    """Regexes for all PII types, with person detection extended by lists of given names.

    Attributes:
        given_name: regex for any listed given name.
        mentions: mention regexes keyed by PII type name, in order of precedence.
        any_mention: regex for a mention of any type.

    Raises:
        ValueError: if a name is not a single capitalised word, is duplicated, or is alone in its
            list and so has no possible surrogate.
    """

    def __init__(self, given_names: GivenNames = GIVEN_NAMES):
        names = [name for name_list in given_names.values() for name in name_list]
        if not all(name.isalpha() and name.istitle() for name in names):
            raise ValueError("a given name must be one capitalised word")
        if len(set(names)) < len(names) or 1 in map(len, given_names.values()):
            raise ValueError("a given name must be listed once, and beside another")
        self.given_name = f"(?:{'|'.join(names) or '(?!)'})"
        self.mentions = {pii_type.name: pii_type.mention for pii_type in PII_TYPES}
        self.mentions[
            PERSON.name
        ] += f"|{_NAME_LOOKAHEAD}{self.given_name}{_REST_OF_NAME}"
        other_pattern, numeric_pattern = (
            "|".join(self.mentions[pii_type.name] for pii_type in pii_types)
            for pii_types in (_OTHER_PII_TYPES, _NUMERIC_PII_TYPES)
        )
        # For speed, the lookaheads skip all patterns for most words, and numeric ones for the rest.
        self.any_mention = (
            rf"(?!{_NO_MENTION})(?:{other_pattern}|(?=[\d+(])(?:{numeric_pattern}))"
        )
