"""Personal data (PII) kinds, with their candidate patterns and labelling rules. Patterns use Java regex syntax.

The patterns use possessive quantifiers and start only where a match can, so that no input causes
catastrophic backtracking or a stack overflow.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_NEVER_MATCH = "(?!)"

# Gazetteers, as regex alternations.
_GIVEN_NAMES = (
    "Ahmed|Alice|Ana|Andreas|Anna|Anne|Antonio|Barbara|Bob|Carlos|Carmen|Charles|Chen|Claire|Daniel|David|Elena|"
    "Elizabeth|Emily|Emma|Fatima|Francisco|François|George|Hans|Isabel|Ivan|Jacques|James|Jane|Javier|Jean|Jennifer|"
    "John|Jorge|José|Joseph|Juan|Julia|Jürgen|Karen|Klaus|Laura|Linda|Lisa|Lucía|Luis|Manuel|Maria|María|Marie|Mary|"
    "Michael|Michel|Miguel|Mohammed|Monika|Nathalie|Olga|Olivia|Patricia|Paul|Pedro|Peter|Petra|Philippe|Pierre|"
    "Priya|Richard|Robert|Sabine|Sarah|Sofia|Sophie|Stefan|Susan|Thomas|Ursula|Wei|William|Wolfgang|Yuki"
)
_NAME_STOPWORDS = (
    "The|This|That|And|For|With|From|In|Of|To|On|At|As|By|It|Is|Der|Die|Das|Und|Ein|Les|Le|La|Des|De|El|Los|Las|En|"
    "New|North|South|East|West|San|Saint|General|Public|License|University|Street|Avenue|Road|Company|Inc|Ltd"
)
_STREET_WORDS = "Street|St|Avenue|Ave|Road|Rd|Boulevard|Blvd|Lane|Ln|Drive|Court|Way|Place|Square|Rue|Calle|Avenida"
_MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"
_TOP_DOMAINS = (
    "com|org|net|edu|gov|io|info|de|fr|es|uk|it|nl|eu|ca|au|br|cn|in|jp|mx|ru"
)
_ROLE_ACCOUNTS = "abuse|admin|contact|hello|help|info|no-?reply|office|postmaster|sales|support|webmaster"
_CARD_ISSUERS = "4|5[1-5]|2[2-7]|3[47]|35|6011|62|65"
_CALLING_CODES = "1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|35[1-9]|42[01]|9[67][1-6]"
_TOLL_FREE = "800|833|844|855|866|877|888"
_RESERVED_NETWORKS = (
    r"0|10|127|169\.254|172\.(1[6-9]|2[0-9]|3[01])|192\.168|22[4-9]|2[3-5][0-9]"
)
_TITLES = (
    "Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Mme|Mlle|Monsieur|Madame|Sr|Sra|Señor|Señora|Dear"
)

# Context keywords that indicate a specific kind, and those that mark a value of any kind as non-personal.
_MAIL_CUES = "e-?mail|mail|mailto|contact|write|reach|correo|courriel"
_PHONE_CUES = (
    "phone|tel|telephone|mobile|cell|call|fax|whatsapp|telefon|teléfono|téléphone"
)
_PAYMENT_CUES = "card|visa|mastercard|amex|credit|debit|account|iban|karte|konto|tarjeta|cuenta|carte|compte"
IMPERSONAL_CUES = "version|release|build|order|invoice|isbn|sku|serial|model|tracking|ticket|section|chapter|total"
UNITS = "%|€|ms|kb|mb|gb|bytes|km|kg|usd|eur|dollars|euros|items|times|years|points"


def _digit_count(value: Column) -> Column:
    return F.length(_digits(value))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    return _digit_count(value).between(13, 19) & F.call_function(
        "luhn_check", _digits(value)
    )


def _is_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: octet.rlike("^0*+(25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$"),
    )


def _is_iban(value: Column) -> Column:
    rotated = F.regexp_replace(
        F.replace(value, F.lit(" "), F.lit("")), "^(.{4})(.*)", "$2$1"
    )
    numbers = F.transform(
        F.regexp_extract_all(rotated, F.lit("."), 0),
        lambda char: F.conv(char, 36, 10).cast("int"),
    )
    return (
        F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, n: (acc * F.when(n > 9, 100).otherwise(10) + n) % 97,
        )
        == 1
    )


@dataclass(frozen=True)
class PersonalDataKind:
    """Detection rules for one kind of personal data.

    ``pattern`` matches candidate spans; ``hint`` is a prefilter that a text must match first. ``check`` returns
    whether a value is well formed, or null to abstain. If ``is_certain`` is set, passing ``check`` is sufficient.
    ``listed`` and ``unlisted`` are positive and negative gazetteers, and ``cues`` are keywords that precede a value.
    """

    name: str
    pattern: str
    hint: str
    cues: str
    check: Callable[[Column], Column] = lambda value: F.lit(None).cast("boolean")
    listed: str = _NEVER_MATCH
    unlisted: str = _NEVER_MATCH
    is_certain: bool = False


_NAME_WORD = r"\p{Lu}\p{Ll}++"

KINDS = (
    PersonalDataKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        cues=_MAIL_CUES,
        check=lambda value: F.lit(True),
        listed=rf"(?i)\.({_TOP_DOMAINS})$",
        unlisted=f"(?i)^({_ROLE_ACCOUNTS})@",
        is_certain=True,
    ),
    PersonalDataKind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        hint="[0-9]",
        cues="ip|address|host|client|login|from",
        check=_is_ip,
        unlisted=rf"^({_RESERVED_NETWORKS})\.",
        is_certain=True,
    ),
    PersonalDataKind(
        "card",
        "[0-9](?:[ -]?[0-9])++",
        hint="[0-9]",
        cues=_PAYMENT_CUES,
        check=_is_card,
        listed=f"^(?=([0-9][ -]?){{13,19}}$)({_CARD_ISSUERS})",
        unlisted="^(?!([0-9][ -]?){13,19}$)",
        is_certain=True,
    ),
    PersonalDataKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        hint="[0-9]",
        cues=_PHONE_CUES,
        check=lambda value: _digit_count(value).between(9, 15),
        listed=rf"^\+({_CALLING_CODES})[ (.-].{{6,18}}$",
        is_certain=True,
    ),
    PersonalDataKind(
        "spelled_email",
        r"(?i)(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        hint=r"(?i)[\[(]at[\])]",
        cues=_MAIL_CUES,
        check=lambda value: F.lit(True),
        listed=rf"(?i)\b({_TOP_DOMAINS})$",
        unlisted=rf"(?i)^({_ROLE_ACCOUNTS})\b",
    ),
    PersonalDataKind(
        "local_phone",
        r"(?=[(0-9])(?<![0-9+(])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        hint="[0-9]",
        cues=_PHONE_CUES,
        check=lambda value: _digits(value).rlike("^[2-9]..[2-9]"),
        unlisted=rf"^\(?({_TOLL_FREE})",
    ),
    PersonalDataKind(
        "national_id",
        "(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        hint="[0-9]",
        cues="ssn|social security|tax id|taxpayer",
        check=lambda value: ~value.rlike("^(000|666|9)|-00-|0000$"),
    ),
    PersonalDataKind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        hint="[0-9]",
        cues=_PAYMENT_CUES,
        check=_is_iban,
        listed="^(AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE)",
    ),
    PersonalDataKind(
        "address",
        rf"(?<![\w.,-])[0-9]{{1,5}}(?: {_NAME_WORD}){{2,4}}",
        hint="[0-9]",
        cues="address|lives|resides|ship|deliver|adresse|dirección",
        listed=rf" ({_STREET_WORDS})\b",
        unlisted=rf"^[0-9]+ ({_MONTHS})\b",
    ),
    PersonalDataKind(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!(?:{_TITLES})\b){_NAME_WORD}(?! (?:{_GIVEN_NAMES}) \p{{Lu}})"
        rf"(?: \p{{Lu}}\.)? {_NAME_WORD}",
        hint="",
        cues=f"{_TITLES}|name|named|signed|regards|patient|customer|contact",
        listed=f"^({_GIVEN_NAMES}) ",
        unlisted=f"^({_NAME_STOPWORDS}) | ({_NAME_STOPWORDS})$",
    ),
)
