"""PII kind definitions: candidate patterns and the rules used by the labeling functions.

Patterns use Java regex syntax. They use possessive quantifiers and only start at the beginning of a run of
matching characters. This does not change the matches, but avoids quadratic time and stack overflows on long runs.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    conv,
    isnotnull,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    when,
)

from scoreloom.llm.columns import bind_once


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII. Candidates are the leftmost, non-overlapping matches of `pattern`.

    The regex labelers vote positive if a candidate fully matches `form`, and positive or negative based
    on `check`. The gazetteer labeler votes positive if it contains `listed` and negative if it contains
    `harmless`. The context labeler votes positive if it closely follows one of the `cues`. When
    `decisive` is set, a candidate that passes `check` is PII regardless of the other votes.
    """

    name: str
    pattern: str
    cues: str
    form: str | None = None
    check: Callable[[Column], Column] | None = None
    decisive: bool = False
    listed: str | None = None
    harmless: str | None = None
    # Cheap prefilter: texts that do not contain this pattern have no candidates.
    needs: str = "[0-9]"


def any_of(words: str) -> str:
    """Build a regex alternation from the whitespace-separated `words`."""
    return f"(?:{'|'.join(words.split())})"


# Lowercase gazetteers. Given names that are also common words are excluded.
GIVEN_NAMES = """
    ahmed aisha alejandro alexander alice ana andrea andrew anna anthony antonio barbara carlos carmen catherine
    charles christopher claire daniel david dmitri elena elizabeth emily emma fatima francesco françois george
    giulia hannah hans helen hiroshi isabel ivan james jane javier jennifer jessica john jorge joseph josé juan
    julia jürgen karen klaus laura linda lisa lucía luis manuel margaret maria marie mary maría matthew michael
    miguel mohammed monika nancy nathalie nicolas olga olivia omar patricia paul pedro peter petra philippe pierre
    priya rahul richard robert sabine sarah sofia sophie stefan steven susan thomas ursula william wolfgang yuki
"""
INSTITUTION_WORDS = """
    academy airport avenue bank bridge center centre church college company foundation hospital hotel inc institute
    island library license ltd museum park prize road school square station street university
"""
STREET_WORDS = "avenue ave boulevard blvd court drive lane place road rd square street st terrace way"
MAIL_DOMAINS = "com de edu es fr gov info io it net org uk"
ROLE_ACCOUNTS = "abuse admin info no-reply noreply postmaster root support webmaster"
# Number prefixes of the major card networks, and the most common IBAN country codes.
CARD_PREFIXES = "2[2-7] 3[04-8] 4 5[1-5] 6011 62 64[4-9] 65"
IBAN_COUNTRIES = "at be ch cz de dk es fi fr gb gr hu ie it lu nl no pl pt ro se tr"
CALLING_CODES = "1 7 20 27 3[0-469] 4[013-9] 5[1-8] 6[0-6] 8[1246] 9[0-58]"

# Context words indicating that the following number or name is not PII.
NON_PII_CUES = "build commit doi invoice isbn issn order part release revision serial sku ticket tracking version"
# Words allowed between a cue and its span, as in "call me at" or "card number is".
FILLER_WORDS = "address am at by her him id is me no nr number on to us was"


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_ip(match: Column) -> Column:
    octet = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return match.rlike(rf"\A{octet}(?:\.{octet}){{3}}\z")


def _is_card(match: Column) -> Column:
    """Check that the match has 14 to 19 digits and a valid Luhn checksum."""

    def luhn_value(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (1 + index % 2)
        return when(value > 9, value - 9).otherwise(value)

    def is_valid(digits: Column) -> Column:
        checksum = aggregate(
            transform(split(reverse(digits), ""), luhn_value),
            lit(0),
            lambda acc, x: acc + x,
        )
        return when(length(digits).between(14, 19), checksum % 10 == 0).otherwise(False)

    return bind_once(_extract_digits(match), is_valid)


def _is_iban(match: Column) -> Column:
    """Validate the IBAN checksum: with the first four characters moved to the end, the number is 1 modulo 97."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rearranged = regexp_replace(replace(match, lit(" ")), "^(....)(.*)", "$2$1")
    return aggregate(split(rearranged, ""), lit(0), update_remainder) == 1


_LOCAL_PART = "[A-Za-z0-9._%+-]"
_CAPITALISED = r"\p{Lu}\p{Ll}++"
_MAIL_CUES = "contact correo courriel e-mail email mail mailto reach write"
_PHONE_CUES = (
    "call cell fax mobile phone tel telefon telephone teléfono téléphone whatsapp"
)
_TITLES = "Dear Dr Frau Herr Madame Miss Monsieur Mr Mrs Ms Patient Prof Señor Señora"

KINDS = (
    PiiKind(
        "email",
        rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cues=_MAIL_CUES,
        check=isnotnull,
        decisive=True,
        listed=rf"\.{any_of(MAIL_DOMAINS)}$",
        harmless=f"^{any_of(ROLE_ACCOUNTS)}@",
        needs="@",
    ),
    PiiKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        cues="address client host ip login remote",
        form=r"[1-9][0-9]{0,2}(?:\.[0-9]{1,3}){3}",
        check=_is_ip,
        decisive=True,
        harmless=r"^(?:0|127|255)\.",
    ),
    PiiKind(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){12,}+",
        cues="amex card carte cc kreditkarte mastercard tarjeta visa",
        form=r"[0-9]{4}([\x20-])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{4,5})",
        check=_is_card,
        decisive=True,
        listed=f"^{any_of(CARD_PREFIXES)}",
    ),
    PiiKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        cues=_PHONE_CUES,
        form=r"\+[0-9]{1,3}(?:[\x20.-]\(?[0-9]{1,8}\)?){2,5}",
        check=lambda match: length(_extract_digits(match)).between(10, 15),
        decisive=True,
        listed=rf"^\+{any_of(CALLING_CODES)}",
    ),
    PiiKind(
        "local_phone",
        r"[(0-9](?<![\w+.-].)(?<!\+[0-9]{1,3}\x20.)"
        r"(?:(?<=\()[0-9]{3}\)\x20?|(?<=[0-9])[0-9]{2}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![\w-])",
        cues=_PHONE_CUES,
        form=r"(?:\([2-9][0-9]{2}\)\x20?|[2-9][0-9]{2}-)[2-9][0-9]{2}-[0-9]{4}",
        harmless=r"^\(?8(?:00|33|44|55|66|77|88)",
    ),
    PiiKind(
        "national_id",
        r"[0-9](?<![\w-].)[0-9]{2}([\x20-]?)[0-9]{2}\1[0-9]{4}(?![\w-])",
        cues="security ssn taxpayer",
        form=r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}",
    ),
    PiiKind(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?!\w)",
        cues="account compte cuenta iban konto transfer",
        check=_is_iban,
        listed=f"^{any_of(IBAN_COUNTRIES)}",
    ),
    PiiKind(
        "birth_date",
        r"[0-9](?<![\w./-].)(?:[0-9]{3}-[01][0-9]-[0-3][0-9]|[0-9]?([./])[0-3]?[0-9]\1[0-9]{4})(?!\w)",
        cues="birth birthday born dob geboren nacida nacido née",
    ),
    PiiKind(
        "address",
        rf"[1-9](?<![\w.,-].)[0-9]{{0,4}}+(?:\x20{_CAPITALISED}){{1,3}}\x20(?i:{any_of(STREET_WORDS)})(?!\p{{L}})",
        cues="address deliver live lives living resides ship",
        listed=r"\x20(?:avenue|boulevard|lane|road|street)$",
    ),
    PiiKind(
        "spelled_email",
        rf"(?<!{_LOCAL_PART}){_LOCAL_PART}++\x20?[\[(]at[\])]\x20?[\w-]++(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[\w-]++)++",
        cues=_MAIL_CUES,
        form=r".*[\[(]dot[\])].*",
        listed=rf"\W{any_of(MAIL_DOMAINS)}$",
        needs=r"at[\])]",
    ),
    PiiKind(
        "name",
        rf"\p{{Lu}}(?<![\p{{L}}0-9].)\p{{Ll}}++(?<!\b{any_of(_TITLES)})(?:\x20{_CAPITALISED}){{1,2}}(?![\p{{L}}0-9])",
        cues=rf"{_TITLES.lower()} name\x20is name: regards signed sincerely",
        listed=rf"(?:^|\x20){any_of(GIVEN_NAMES)}\x20",
        harmless=rf"\x20{any_of(INSTITUTION_WORDS)}$",
        needs=r"\p{Lu}",
    ),
)
