"""PII kind definitions: candidate patterns, validators, gazetteers and context cues."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    conv,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    when,
)

# Gazetteers. They need not be complete: the classifier generalises from them.
TOP_LEVEL_DOMAINS = "ca ch co com de edu es eu fr gov info io it net nl org uk us"
CARD_ISSUER_PREFIXES = "34 35 37 4 51 52 53 54 55 6011 62 65"
CALLING_CODES = "1 31 32 33 34 39 41 43 44 49 52 55 61 81 86 91"
BANK_COUNTRIES = "AT BE CH DE DK ES FI FR GB IE IT LU NL NO PL PT SE"
STREET_TYPES = "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Street Way"
GIVEN_NAMES = (
    "Alice Andreas Anna Antonio Barbara Carlos Carmen Catherine Charles Claire Daniel David "
    "Elizabeth Emily Emma Francisco Hans Isabel James Jane Javier Jean Jennifer John Jose Joseph "
    "Juan Julia Klaus Laura Linda Lucia Manuel Maria Marie Mary Michael Michel Monika Nathalie "
    "Nicolas Patricia Paul Peter Philippe Pierre Richard Robert Sarah Sophie Stefan Susan Thomas "
    "Ursula William Wolfgang"
)
TITLES = "Dr Frau Herr Miss Mme Mr Mrs Ms Prof Sr Sra"

# Context words indicating that the following number or name is not PII.
NON_PII_CUES = "build checksum invoice isbn model order product release serial sku ticket tracking version"

_CAPITALISED = r"\p{Lu}\p{Ll}{1,24}+"


def build_alternation_pattern(words: str) -> str:
    """Build a regex that matches any of the space-separated words."""
    return f"(?:{'|'.join(words.split())})"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(value: Column) -> Column:
    return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")


def _is_card_number(value: Column) -> Column:
    """Check that the value has 16 to 19 digits and a valid Luhn checksum."""

    def to_luhn_term(digit: Column, idx: Column) -> Column:
        weighted = digit.cast("int") * (1 + idx % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(_extract_digits(value)), ""), to_luhn_term)
    total = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return when(
        length(_extract_digits(value)).between(16, 19), total % 10 == 0
    ).otherwise(False)


def _has_phone_length(value: Column) -> Column:
    return length(_extract_digits(value)).between(8, 15)


def _is_valid_iban(value: Column) -> Column:
    """Validate the IBAN mod-97 checksum: the remainder must be 1."""

    def update_remainder(acc: Column, char: Column) -> Column:
        return concat(acc.cast("string"), conv(char, 36, 10)).cast("int") % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)$", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _check_ssn(value: Column) -> Column:
    """Return false for social security numbers that are never issued, otherwise null (abstain)."""
    return when(value.rlike("^(?:000|666|9)|-00-|-0000$"), False)


@dataclass(frozen=True)
class PiiKind:
    """A kind of PII, whose candidates are the matches of `pattern`.

    The labelers test whether a candidate matches `usual_form`, passes `check`, matches the
    `gazetteer` pattern, and follows one of the `cues`. They abstain when a field is None or
    the check returns null. A candidate that fails its check is always rejected; any other
    candidate of a `certain` kind is always accepted.
    """

    name: str
    pattern: str
    cues: str
    usual_form: str | None = None
    check: Callable[[Column], Column] | None = None
    gazetteer: str | None = None
    certain: bool = False


# The lookbehinds and possessive quantifiers do not change what matches. They keep matching time
# linear and stack depth constant on very long runs of letters or digits.
PII_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cues="contact correo courriel email mail mailto write",
        usual_form=r"^[A-Za-z0-9][^@]{0,63}@.+\.[A-Za-z]{2,24}$",
        gazetteer=rf"(?i)\.{build_alternation_pattern(TOP_LEVEL_DOMAINS)}$",
        certain=True,
    ),
    PiiKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        cues="address client host ip server",
        usual_form=r"^(?:(?:0|[1-9][0-9]{0,2})(?:\.|$)){4}$",
        check=_has_valid_octets,
        certain=True,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        cues="amex card carte karte kreditkarte mastercard tarjeta visa",
        usual_form=r"^[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?:\1[0-9]{1,3})?$",
        check=_is_card_number,
        gazetteer=f"^{build_alternation_pattern(CARD_ISSUER_PREFIXES)}",
        certain=True,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        cues="call fax mobile phone tel telefon telephone teléfono téléphone",
        usual_form=r"^\+[1-9][0-9]{0,2}(?:[ .-]?\(?[0-9]{1,4}\)?){2,6}$",
        check=_has_phone_length,
        gazetteer=rf"^\+{build_alternation_pattern(CALLING_CODES)}",
        certain=True,
    ),
    PiiKind(
        "local_phone",
        r"(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}",
        cues="call fax mobile phone tel telefon telephone teléfono téléphone",
        usual_form=r"^\(?[2-9][0-9]{2}\D+[2-9]",
    ),
    PiiKind(
        "national_id",
        r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
        cues="security social ssn taxpayer",
        usual_form="^[0-8]",
        check=_check_ssn,
    ),
    PiiKind(
        "bank_account",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?",
        cues="account compte cuenta iban konto",
        check=_is_valid_iban,
        gazetteer=f"^{build_alternation_pattern(BANK_COUNTRIES)}",
    ),
    PiiKind(
        "address",
        rf"[0-9](?<![\w.-][0-9])[0-9]{{0,4}}+(?: {_CAPITALISED}){{2,4}}",
        cues="address adresse dirección lives living resides",
        gazetteer=rf" {build_alternation_pattern(STREET_TYPES)}\b",
    ),
    PiiKind(
        "name",
        rf"{_CAPITALISED}(?:\.(?<=\b{build_alternation_pattern(TITLES)}\.))?(?: {_CAPITALISED}){{1,3}}",
        cues="author called dear name named regards signed sincerely",
        gazetteer=rf"\b(?:{build_alternation_pattern(TITLES)}\.?|{build_alternation_pattern(GIVEN_NAMES)}) ",
    ),
)
