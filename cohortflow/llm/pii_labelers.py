"""PII kind definitions: candidate patterns and voting rules for the three labelers.

Patterns are Java regular expressions. Lookbehinds and possessive quantifiers keep matching linear
and avoid stack overflows on long runs of letters or digits.
"""

from __future__ import annotations

from dataclasses import dataclass

from cohortflow.llm.corpus import sql_let, sql_literal

LABELERS = ("regex", "gazetteer", "context")

# Common given names in English, French, German and Spanish.
_GIVEN_NAMES = """
    Ahmed Alejandro Alice Amanda Ana Andreas Andrew Anna Anthony Antonio Barbara Bob Brian Camille
    Carlos Carmen Catherine Charles Christopher Claire Daniel David Diego Elena Elizabeth Emily Emma
    Fatima Francisco François George Hans Isabel Isabelle Jacques James Jane Javier Jean Jennifer
    Jessica John José Joseph Juan Julia Jürgen Karen Kevin Klaus Laura Linda Lisa Lucía Luis Lukas
    Manuel Margaret Maria María Marie Mary Matthew Michael Michel Miguel Mohammed Monika Nancy
    Nathalie Nicolas Olivia Pablo Patricia Paul Pedro Peter Petra Philippe Pierre Priya Richard
    Robert Sabine Sarah Sophie Stefan Steven Susan Thomas Ursula William Wolfgang
"""

# Capitalised words that indicate documents, organisations or places rather than people.
_IMPERSONAL_WORDS = """
    Agency Airport Association Avenue Bank Church City College Commons Company Corporation Council
    County Department Foundation General Group Hospital Hotel Institute International Island Library
    Licence License Museum National Park Policy Public Republic River Road School Service States
    Street United University
"""

# Titles and greetings that immediately precede a person's name.
_NAME_CUES = """
    Dear Dr Frau Hello Herr Hi Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra
"""

# Capitalised words that often start a sentence just before a name.
_SENTENCE_STARTERS = (
    "And Ask But By Call Contact Email For From Meet Please Thanks The To With"
)

_STREET_TYPES = (
    "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square Street Terrace Way"
)

# Prefixes for major card networks, European IBANs and well-known API keys.
_CARD_PREFIXES = "34 37 4 51 52 53 54 55 60 65"
_ACCOUNT_COUNTRIES = "AT BE CH CZ DE DK ES FI FR GB GR HU IE IT LU NL NO PL PT RO SE"
_KEY_PREFIXES = "AIza AKIA ASIA gho_ ghp_ ghs_ glpat- sk- sk_ xoxb- xoxp-"

# Context words indicating that the following number or code is not a personal identifier.
_IMPERSONAL_CUES = """
    build checksum commit digest doi hash invoice isbn md5 model order release revision section
    serial sha1 sha256 sku ticket tracking version
"""


def _any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _matches(pattern: str, column: str = "value") -> str:
    return f"{column} RLIKE {sql_literal(pattern)}"


def _starts_with(prefixes: str) -> str:
    return _matches(rf"\A{_any_of(prefixes)}")


def _preceded_by(cues: str, words_between: int = 2) -> str:
    """Build a SQL predicate for a cue preceding the candidate by at most ``words_between`` words."""
    gap = rf"[^\p{{L}}\p{{N}}]*+(?:[\p{{L}}]++[^\p{{L}}\p{{N}}]++){{0,{words_between}}}"
    return _matches(
        rf"(?iu)(?<!\p{{L}}){_any_of(cues)}(?![\p{{L}}\p{{N}}]){gap}\z", "before"
    )


def _check_digits(condition: str) -> str:
    return sql_let(condition, digits="regexp_replace(value, '[^0-9]', '')")


_LUHN_SUM = """aggregate(
    transform(split(reverse(digits), ''), (digit, n) ->
        IF(n % 2 = 0, int(digit), int(digit) * 2 - IF(int(digit) > 4, 9, 0))),
    0, (so_far, n) -> so_far + n)"""

_IBAN_REMAINDER = sql_let(
    """aggregate(split(concat(substr(code, 5), substr(code, 1, 4)), ''), 0, (so_far, symbol) ->
        (so_far * IF(symbol > '9', 100, 10) + int(conv(symbol, 36, 10))) % 97)""",
    code="replace(value, ' ', '')",
)


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    Attributes:
        pattern: Regex that extracts non-overlapping candidates from left to right.
        hint: Cheap SQL prefilter that must be true for any ``text`` containing a candidate.
        regex, gazetteer, context: Each labeler's SQL conditions for a positive and a negative vote,
            evaluated on the candidate's ``value`` and the text ``before`` it. A negative vote takes
            precedence, and the labeler abstains if neither condition holds.
        certain: Whether the regex labeler's vote is final and cannot be overridden by a model.
    """

    name: str
    pattern: str
    hint: str = "has_digit"
    regex: tuple[str, str] = ("false", "false")
    gazetteer: tuple[str, str] = ("false", "false")
    context: tuple[str, str] = ("false", "false")
    certain: bool = False

    def votes(self) -> str:
        """Build SQL for the array of labeler votes: 1 (positive), -1 (negative) or 0 (abstain)."""
        conditions = (getattr(self, labeler) for labeler in LABELERS)
        votes = (
            f"CASE WHEN {negative} THEN -1 WHEN {positive} THEN 1 ELSE 0 END"
            for positive, negative in conditions
        )
        return f"array({', '.join(votes)})"


def _validation_votes(is_valid_sql: str) -> tuple[str, str]:
    return "true", f"NOT ({is_valid_sql})"


def _context_votes(cues: str) -> tuple[str, str]:
    return _preceded_by(cues), _preceded_by(_IMPERSONAL_CUES, words_between=1)


PII_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="contains(text, '@')",
        regex=("true", "false"),
        gazetteer=(_matches(r"(?i)\.(?:com|de|edu|es|fr|gov|net|org|uk)\z"), "false"),
        context=_context_votes("contact email mail mailto write"),
        certain=True,
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        regex=_validation_votes(
            "forall(split(value, '[.]'), part -> double(part) <= 255)"
        ),
        gazetteer=(_matches(r"\A(?:10|172|192\.168)\."), "false"),
        context=_context_votes("address client host ip server"),
        certain=True,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        regex=_validation_votes(
            _check_digits(
                f"IF(length(digits) < 12 OR length(digits) > 19, false, {_LUHN_SUM} % 10 = 0)"
            )
        ),
        gazetteer=(f"length(value) > 14 AND {_starts_with(_CARD_PREFIXES)}", "false"),
        context=_context_votes("amex card carte karte mastercard tarjeta visa"),
        certain=True,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        hint="has_digit AND contains(text, '+')",
        regex=_validation_votes(
            _check_digits("length(digits) >= 9 AND length(digits) <= 15")
        ),
        gazetteer=(
            _matches(r"\A\+(?:1|33|34|39|44|49|52|55|61|81|86|91)[\x20(.-]"),
            "false",
        ),
        context=_context_votes("call fax mobile phone tel telefon teléfono téléphone"),
        certain=True,
    ),
    PiiKind(
        "spelled_email",
        r"(?<![\w.+-])[\w.+-]++\x20?[\[(]at[\])]\x20?[\w-]++"
        r"(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[\w-]++)++",
        hint="contains(text, '[at]') OR contains(text, '(at)')",
        regex=("true", "false"),
        context=_context_votes("contact email mail write"),
    ),
    PiiKind(
        "local_phone",
        r"(?=[(0-9])(?<![\w.+-])(?<![0-9)]\x20)(?<![0-9]\x20?\()"
        r"(?:\([0-9]{2,4}\)\x20?|[0-9]{2,5}[\x20.-])[0-9]{3,4}[\x20.-][0-9]{4}(?![\x20.-]?[0-9])",
        regex=(
            _matches(r"\A(?:\([2-9][0-9]{2}\)\x20?|[2-9][0-9]{2}-)[2-9][0-9]{2}-"),
            "false",
        ),
        gazetteer=("false", _matches(r"\A\(?0?(?:800|833|844|855|866|877|888)\b")),
        context=_context_votes("call fax mobile phone tel telefon teléfono téléphone"),
    ),
    PiiKind(
        "national_id",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        regex=("true", _matches(r"\A(?:000|666|9)|-00-|-0000")),
        context=_context_votes("security ssn taxpayer"),
    ),
    PiiKind(
        "bank_account",
        r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b",
        regex=_validation_votes(f"{_IBAN_REMAINDER} = 1"),
        gazetteer=("false", f"NOT {_starts_with(_ACCOUNT_COUNTRIES)}"),
        context=_context_votes("account bank compte cuenta iban konto"),
    ),
    PiiKind(
        "birth_date",
        r"(?<![\w./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})(?!\w)",
        regex=("false", f"NOT {_matches('(?:19|20)[0-9]{2}')}"),
        context=_context_votes(
            "birth birthday born dob geboren nacida nacido naissance"
        ),
    ),
    PiiKind(
        "address",
        r"(?<![\w.,-])[0-9]{1,5}(?:\x20\p{Lu}\p{Ll}++){2,3}",
        gazetteer=(_matches(rf"\p{{Ll}}\x20{_any_of(_STREET_TYPES)}\b"), "false"),
        context=_context_votes("address adresse dirección lives resides"),
    ),
    PiiKind(
        "secret",
        r"(?<![\w@-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+(?![\w.%+-]{0,64}@)",
        regex=("false", _matches(r"(.)\1{5}|(?:[a-z]{3}[_-][a-z]{3}.{0,20}){2}")),
        gazetteer=(_starts_with(_KEY_PREFIXES), "false"),
        context=_context_votes(
            "apikey auth bearer credential key passwd password secret token"
        ),
    ),
    PiiKind(
        "name",
        rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{N}}])(?!{_any_of(_NAME_CUES + ' ' + _SENTENCE_STARTERS)}\x20)"
        r"\p{Lu}\p{Ll}++(?:\x20\p{Lu}\.)?(?:\x20\p{Lu}\p{Ll}++){1,2}",
        hint="true",
        regex=(_matches(r"\x20\p{Lu}\.\x20"), _matches(r"\A(\p{L}++)\x20\1\b")),
        gazetteer=(
            _matches(rf"\A{_any_of(_GIVEN_NAMES)}\x20"),
            _matches(rf"\b{_any_of(_IMPERSONAL_WORDS)}\b"),
        ),
        context=(
            _preceded_by(_NAME_CUES + r" name name\x20is regards signed", 0),
            "false",
        ),
    ),
)
