"""PII type definitions: candidate patterns, format validators, gazetteers and context keywords."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    conv,
    left,
    length,
    lit,
    regexp_replace,
    reverse,
    substr,
    transform,
    when,
)

from tweetlens.functions.expressions import ColumnFunction, matches

# Common given names and family names in English, German, French and Spanish.
GIVEN_NAMES = """Alice Ana Andrea Anna Anne Antonio Barbara Bob Carlos Carmen Charles Claire Daniel David Elena
    Elizabeth Emily Emma Francisco Hans James Jane Javier Jean Jennifer John José Joseph Juan Julia Karen Klaus Laura
    Linda Lisa Lucas Luis Manuel Maria María Marie Mark Mary Michael Michel Nicolas Patricia Paul Peter Pierre Richard
    Robert Sarah Sophie Stefan Susan Thomas William""".split()
FAMILY_NAMES = """Anderson Becker Bernard Brown Davis Doe Dubois Dupont Durand Fernández Fischer Garcia García González
    Johnson Jones López Martin Martínez Meyer Miller Moreau Müller Pérez Rodríguez Sánchez Schmidt Schneider Smith
    Taylor Wagner Weber Williams Wilson""".split()

# Street suffixes, and words found in place and organisation names.
STREET_WORDS = "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square St Street Terrace Way".split()
PLACE_WORDS = """Bank City College Company County Inc Lake License Ltd New North Saint San South United
    University""".split()

# Context keywords indicating that the following value is a technical or commercial identifier.
TECHNICAL_CUES = """build checksum commit digest hash invoice isbn md5 order release serial sha1 sha256 sku
    version""".split()

_EMAIL_CHARACTER = "[A-Za-z0-9._%+-]"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def any_word_pattern(words: Iterable[str]) -> str:
    """Build a regex that matches any of ``words`` as a whole word."""
    return rf"(?<![\p{{L}}0-9])(?:{'|'.join(words)})(?![\p{{L}}0-9])"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    """Check whether a value has 13 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, index_from_right: Column) -> Column:
        product = digit.cast("int") * (1 + index_from_right % 2)
        return when(product > 9, product - 9).otherwise(product)

    terms = transform(reverse(matches(value, "[0-9]")), luhn_term)
    has_valid_checksum = (
        aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0
    )
    return when(
        length(_extract_digits(value)).between(13, 19), has_valid_checksum
    ).otherwise(False)


def _is_iban(value: Column) -> Column:
    """Check whether a value has a valid ISO 13616 mod-97 checksum."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = concat(substr(value, lit(5)), left(value, lit(4)))
    return aggregate(matches(rotated, "[A-Z0-9]"), lit(0), update_remainder) == 1


@dataclass(frozen=True)
class PiiType:
    """Detection rules for one PII type. Patterns are Java regexes written for linear time and constant stack space."""

    name: str
    pattern: str
    """Regex whose leftmost non-overlapping matches are the candidates."""
    check: ColumnFunction | None = None
    """Strict format validator for a candidate. A null result counts as an abstention."""
    certain: bool = False
    """Whether a candidate that passes ``check`` is treated as PII regardless of the other labelers' votes."""
    listed: str | None = None
    """Regex for gazetteer entries that produce a positive vote."""
    excluded: str | None = None
    """Regex for gazetteer entries that produce a negative vote. Takes precedence over ``listed``."""
    cues: tuple[str, ...] = ()
    """Case-insensitive context keywords that indicate this type when they precede a candidate."""


PII_TYPES = (
    PiiType(
        "email",
        # A match can start within a run of address characters only where the previous match ended.
        rf"(?:(?<!{_EMAIL_CHARACTER})|\G){_EMAIL_CHARACTER}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        check=lambda value: lit(True),
        certain=True,
        listed=r"\.(?:com|de|edu|es|fr|gov|io|net|org|uk)$",
        cues=("contact", "correo", "courriel", "email", "mail", "mailto", "write"),
    ),
    PiiType(
        "ip",
        r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}",
        check=lambda value: value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        certain=True,
        excluded=r"^(?:0|127|255)\.",
        cues=("address", "client", "host", "ip", "login"),
    ),
    PiiType(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){11,}+",
        check=_is_card_number,
        certain=True,
        # Prefixes and lengths used by the major card issuers.
        listed=r"^(?:(?:4[0-9]|5[1-5]|6[05])(?:[\x20-]?[0-9]){14}|3[47](?:[\x20-]?[0-9]){13})$",
        cues=(
            "amex",
            "card",
            "carte",
            "credit",
            "karte",
            "mastercard",
            "tarjeta",
            "visa",
        ),
    ),
    PiiType(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        check=lambda value: length(_extract_digits(value)).between(9, 15),
        certain=True,
        listed=r"^\+(?:1|33|34|39|44|49|52|55|81|86|91)",
        cues=(
            "call",
            "fax",
            "mobile",
            "phone",
            "tel",
            "telefon",
            "telephone",
            "teléfono",
            "téléphone",
        ),
    ),
    PiiType(
        "local_phone",
        r"(?=[(0-9])(?<![0-9+.(-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![ .-]?[0-9])",
        check=lambda value: when(value.rlike(r"^\(?[2-9].*[.-]"), True),
        excluded=r"^\(?8(?:00|33|44|55|66|77|88)",
        cues=("call", "fax", "mobile", "phone", "tel", "telephone"),
    ),
    PiiType(
        "national_id",
        r"[0-9](?<![0-9-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        check=lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000"),
        cues=("security", "social", "ssn", "taxpayer"),
    ),
    PiiType(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        check=_is_iban,
        listed="^(?:AT|BE|CH|DE|ES|FR|GB|IT|NL|PL|PT)",
        cues=("account", "bank", "compte", "cuenta", "iban", "konto"),
    ),
    PiiType(
        "secret",
        r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+",
        check=lambda value: when(
            ~(value.rlike("[0-9]") & value.rlike("[A-Za-z]")), False
        ),
        listed="^(?:AIza|AKIA|ghp_|glpat-|sk-|sk_live_|xox[abp]-)",
        cues=("apikey", "bearer", "key", "passwd", "password", "secret", "token"),
    ),
    PiiType(
        "birth_date",
        r"[0-9](?<![0-9./-][0-9])(?:[0-9]{3}-[0-9]{2}-[0-9]{2}|[0-9]?[./][0-9]{1,2}[./][0-9]{4})(?![./-]?[0-9])",
        cues=(
            "birth",
            "birthday",
            "born",
            "dob",
            "geboren",
            "nacida",
            "nacido",
            "né",
            "née",
        ),
    ),
    PiiType(
        "address",
        r"[0-9](?<![\p{L}0-9.,-][0-9])[0-9]{0,4}+(?: \p{Lu}\p{Ll}++){2,4}",
        listed=any_word_pattern(STREET_WORDS),
        cues=("address", "deliver", "lives", "living", "resides", "ship"),
    ),
    PiiType(
        "name",
        r"\p{Lu}(?<!\p{L}.)\p{Ll}++ \p{Lu}\p{Ll}++(?! ?\p{Lu}\p{Ll})",
        listed=f"^{any_word_pattern(GIVEN_NAMES)}|{any_word_pattern(FAMILY_NAMES)}$",
        excluded=any_word_pattern([*PLACE_WORDS, *STREET_WORDS]),
        cues=(
            "dear",
            "dr",
            "frau",
            "herr",
            "mme",
            "mr",
            "mrs",
            "ms",
            "name",
            "patient",
            "señor",
            "señora",
            "signed",
        ),
    ),
)
