"""Synthetic annotated sentences for training the PII model when no real annotations are available.

Each sentence contains one random value, either PII or a hard negative, surrounded by random words.
Some formats are labeled as PII in any context, and others only after a context keyword.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from levymill.llm.arrays import typed_literal

DEFAULT_EXAMPLE_COUNT = 6000

# Each template placeholder is replaced with one random character from its alphabet.
_ALPHABETS = {
    "#": string.digits,
    "%": "23456789",
    "^": "0123456789abcdef",
    "~": string.ascii_lowercase,
    "*": string.ascii_uppercase,
}

_NEUTRAL_PREFIXES = [
    "",
    "~~~~ ",
    "~~~~~~ ~~ ",
    "~~~~~, ",
    "~~~~~~.\n",
    "~~~~!! ",
    "~~~ | ",
    "~~~~ (",
    "## ~~ ",
]
_NUMERIC_PREFIXES = ["~~~ ## ", "~~~ #### ", " "]
_REFERENCE_PREFIXES = [
    "Order ",
    "invoice no. ",
    "tracking number: ",
    "Serial ",
    "ISBN ",
    "ref. ",
    "timestamp ",
    "part ",
    "Rechnung Nr. ",
    "commande ",
    "pedido ",
]
_EMBEDDED_PREFIXES = ["~~~~/", "~~=", "^^^^f", "#.", "~~~_", "***-", "€", "~~~~ $"]
_EMAIL_CUES = [
    "Email: ",
    "write to ",
    "contact ",
    "Kontakt: ",
    "courriel : ",
    "correo ",
]
_IP_CUES = ["IP ", "from host ", "client address: "]
_CARD_CUES = [
    "card ",
    "Visa: ",
    "card number is ",
    "Kreditkarte ",
    "carte ",
    "tarjeta ",
]
_PHONE_CUES = [
    "Phone: ",
    "call me on ",
    "Tel. ",
    "fax ",
    "mobile ",
    "Telefon ",
    "tél. ",
    "teléfono: ",
]
_SSN_CUES = ["SSN ", "SSN: ", "social security number "]
_IBAN_CUES = ["IBAN ", "account: ", "Konto ", "compte "]
_SUFFIXES = [
    "",
    " ~~~~~ ~~~",
    ". *~~~~",
    ", ~~~ ~~~~",
    "\n*~~~",
    "!! ~~~",
    ") ~~~~",
    " | ~~~",
    " ",
]

_EMAILS = [
    "~~~~~ [at] ~~~~~~ [dot] com",
    "~~~.~~~~(at)~~~~~.org",
    "~~~~ at ~~~~~~~ dot net",
    "~~~~~~ @ ~~~~.com",
    "~~é~~@~~~~~~.fr",
    "~ü~~~.~~~~~##@~~~~#.~~~~~~~.de",
    "~~~~@~~~~.~~",
]
_IPV6 = [
    "2^^^:^^^^:^^^^:^^^^:^^^^:^^^^:^^^^:^^^^",
    "2^^^:^^^::^^^^:^^",
    "fe80::^^^^:^^^:^^^^:^^^^",
]
_GROUPED_CARDS = [
    "#### #### #### ####",
    "####-####-####-####",
    "####.####.####.####",
    "3### ###### #####",
]
_SIXTEEN_DIGITS = ["#" * 16]
_BARE_CARDS = [
    prefix.ljust(16, "#") for prefix in ("4", "51", "55", "23", "35", "6011", "62")
]
_UNISSUED_NUMBERS = [
    prefix.ljust(16, "#") for prefix in ("0", "1", "20", "58", "7", "8", "9")
]
_OTHER_LONG_NUMBERS = ["#" * length for length in (13, 14, 15, 17, 18, 19)]
_PHONES = [
    "(%##) %##-####",
    "%##-%##-####",
    "%##.%##.####",
    "1-%##-%##-####",
    "+1 (###) ###-####",
    "0% ## ## ## ##",
    "0%# #### ####",
    "(0%#) #######",
    "+## ### ######",
    "+%#/###/#######",
]
_BARE_PHONES = [
    "%#########",
    "0##########",
    "%##-####",
    "%## ### ###",
    "0%##/######",
    "%## ## ## ##",
]
_IBANS = [
    "DE## #### #### #### #### ##",
    "FR#########################",
    "GB## **** #### #### #### ##",
]
_HARD_NEGATIVES = [
    "20##-0#-1#",
    "1#.0#.20##",
    "0#/2#/19##",
    "20##-0#-2# 1#:##",
    "19##-20##",
    "20## 20## 20## 20##",
    "#.#######",
    "######.##",
    "##.######",
    "%.###.###",
    "## ### ###",
    "## ## ###",
    "1#:##:##",
    "^^:^^:^^:^^:^^:^^",
    "#.##.####.###",
    "1##.1##.##.1##",
    "%##.###.###.9##",
    "978-#-###-#####-#",
    "#####-####",
    "#######",
    "########",
    "############",
    "~~~~~ at ~~~~~~.com",
    "~~~~ at ~~~~.*~~~",
    "**##************",
    "^" * 40,
]
_NUMBER_LISTS = [
    " ".join(["#" * width] * count) for width in (1, 2, 3) for count in (7, 12, 15, 33)
]

# Each case is (PII kind or None for negative examples, value templates, prefix templates).
_CASES = [
    ("email", _EMAILS, _NEUTRAL_PREFIXES + _EMAIL_CUES),
    ("ip", _IPV6, _NEUTRAL_PREFIXES + _IP_CUES),
    ("card", _GROUPED_CARDS, _NEUTRAL_PREFIXES + _CARD_CUES),
    ("card", _BARE_CARDS, _NEUTRAL_PREFIXES + _NUMERIC_PREFIXES + _CARD_CUES),
    ("card", _SIXTEEN_DIGITS * 2 + _OTHER_LONG_NUMBERS, _CARD_CUES),
    ("phone", _PHONES, _NEUTRAL_PREFIXES),
    ("phone", _PHONES + _BARE_PHONES, _PHONE_CUES),
    ("ssn", ["###-##-####"], _NEUTRAL_PREFIXES + _SSN_CUES),
    ("ssn", ["#########", "### ## ####"], _SSN_CUES),
    ("iban", _IBANS, _NEUTRAL_PREFIXES + _IBAN_CUES),
    (None, _HARD_NEGATIVES + _NUMBER_LISTS, _NEUTRAL_PREFIXES),
    (None, _HARD_NEGATIVES, _NEUTRAL_PREFIXES + _REFERENCE_PREFIXES),
    (None, _OTHER_LONG_NUMBERS + _BARE_PHONES + ["#########"], _NEUTRAL_PREFIXES),
    (
        None,
        _OTHER_LONG_NUMBERS + _BARE_PHONES + ["###-###-####"],
        _REFERENCE_PREFIXES + _EMBEDDED_PREFIXES,
    ),
    (None, _SIXTEEN_DIGITS + _BARE_CARDS, _REFERENCE_PREFIXES + _EMBEDDED_PREFIXES),
    (None, _UNISSUED_NUMBERS, _NEUTRAL_PREFIXES + _NUMERIC_PREFIXES),
]


def _pick_by_hash(options: Column, *salt: Column) -> Column:
    return options[F.pmod(F.xxhash64("id", *salt), F.size(options))]


def _fill_template(templates: Column, column_name: str) -> Column:
    """Pick a template by hash and replace each placeholder with a pseudorandom character."""
    charsets = {
        placeholder: list(alphabet) for placeholder, alphabet in _ALPHABETS.items()
    }
    alphabets = typed_literal(charsets, "map<string, array<string>>")
    salt = F.lit(column_name)
    characters = F.transform(
        F.split(_pick_by_hash(templates, salt), ""),
        lambda char, i: F.coalesce(_pick_by_hash(alphabets[char], salt, i), char),
    )
    return F.array_join(characters, "").alias(column_name)


def generate_synthetic_annotations(
    spark: SparkSession, count: int = DEFAULT_EXAMPLE_COUNT
) -> DataFrame:
    """Generate rows of ``text`` and labeled ``spans``, deterministically for a given ``count``."""
    cases = [
        {"kind": kind, "values": values, "leads": prefixes}
        for kind, values, prefixes in _CASES
    ]
    schema = "array<struct<kind: string, values: array<string>, leads: array<string>>>"
    parts = (
        spark.range(count)
        .withColumn("case", _pick_by_hash(typed_literal(cases, schema)))
        .select(
            "case.kind",
            _fill_template(F.col("case.leads"), "lead"),
            _fill_template(F.col("case.values"), "value"),
            _fill_template(F.lit(_SUFFIXES), "ending"),
        )
    )
    start = F.length("lead")
    value_span = F.struct(
        "kind", start.alias("start"), (start + F.length("value")).alias("end")
    )
    spans = F.filter(F.array(value_span), lambda span: span["kind"].isNotNull())
    return parts.select(
        F.concat("lead", "value", "ending").alias("text"), spans.alias("spans")
    )
