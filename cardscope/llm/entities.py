"""PII detection with Spark SQL functions: regex patterns, mention extraction and classification."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substring,
    when,
)

from cardscope.llm.names import (
    FEMALE_NAMES,
    FEMALE_TITLES,
    INTRODUCTIONS,
    MALE_NAMES,
    MALE_TITLES,
    NEUTRAL_TITLES,
    PARTICLES,
)

ALPHANUMERIC = r"\p{L}\p{N}"
_START = f"(?<![{ALPHANUMERIC}])"
_END = f"(?![{ALPHANUMERIC}])"


class EntityFormat(NamedTuple):
    """An entity type and its regex. `prefix` and `suffix` match non-identifying parts, which are preserved."""

    kind: str
    pattern: str
    prefix: str = ""
    suffix: str = ""


def _any_of(patterns: Iterable[str]) -> str:
    return f"(?:{'|'.join(patterns)})"


# Country codes by IBAN length (ISO 13616).
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    20: "AT LU",
    21: "CH",
    22: "BG DE GB IE",
    24: "CZ ES RO SE",
    25: "PT",
    27: "FR GR IT",
    28: "HU PL",
    29: "BR UA",
}
_IBAN = _any_of(
    rf"{_any_of(countries.split())}\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)
# Well-known access token prefixes, mapped to the pattern for the rest of the token.
_TOKEN_PATTERNS = {
    "AKIA": "[0-9A-Z]{16}",
    "AIza": r"[\w-]{35}",
    "gh[opsu]_": "[0-9A-Za-z]{36}",
    "sk_(?:live|test)_": "[0-9A-Za-z]{16,128}",
    "xox[abprs]-": r"\d[0-9A-Za-z-]{9,255}",
    "eyJ": r"[\w-]{8,512}+\.[\w-]{8,4096}+\.[\w-]{8,1024}",
}
_TOKEN_PREFIX = _any_of(_TOKEN_PATTERNS)
_STREET = _any_of("Avenue Boulevard Lane Road Street".split())
_HEX = "[0-9A-Fa-f]"
_HEXTET = f"{_HEX}{{1,4}}"
_IPV6 = _any_of(
    [f"(?:{_HEXTET}:){{7}}{_HEXTET}", f"(?:{_HEXTET}:){{2,6}}(?::{_HEXTET}){{1,5}}"]
)
_ASSIGNMENT = (
    r"""(?:(?i:api[_-]?key|password|secret|token)["']? ?[=:] ?["']?|Bearer )"""
)
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
FORMATS = (
    EntityFormat(
        "email",
        rf"[{ALPHANUMERIC}._%+-]{{1,128}}+@(?:[{ALPHANUMERIC}-]{{1,63}}\.){{1,8}}\p{{L}}{{2,24}}",
        suffix=r"\.\p{L}+",
    ),
    EntityFormat(
        "secret",
        rf"{_ASSIGNMENT}?{_any_of(map(''.join, _TOKEN_PATTERNS.items()))}"
        rf"|{_ASSIGNMENT}(?=[A-Za-z_+/-]{{0,64}}\d)[\w+/-]{{8,512}}",
        prefix=rf"{_ASSIGNMENT}?{_TOKEN_PREFIX}?",
    ),
    EntityFormat("bank_account", rf"(?=[A-Z]{{2}}\d){_IBAN}", prefix="[A-Z]{2}"),
    # Skip check digit validation, since a mistyped card number can still identify its owner.
    EntityFormat(
        "card",
        r"(?<!\d\.)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})",
        prefix=r"\d",
    ),
    EntityFormat("national_id", r"\d{3}-\d{2}-\d{4}"),
    EntityFormat("ip_address", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    EntityFormat("ipv6_address", f"(?={_HEX}{{4}}:){_IPV6}"),
    EntityFormat(
        "mac_address",
        rf"(?={_HEX}{{2}}:)(?<!\b{_HEX}{{2}}:)(?:{_HEX}{{2}}:){{5}}{_HEX}{{2}}(?!:{_HEX})",
    ),
    EntityFormat(
        "street_address",
        rf"\d{{1,5}}[A-Z]? (?:\p{{Lu}}\p{{Ll}}{{1,30}}+ ){{1,3}}{_STREET}",
        suffix=f" {_STREET}",
    ),
    EntityFormat(
        "phone",
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d(?:[ -]?\d){7,14}",
        prefix=r"\+(?:\d{1,3}(?=\D)|[17]|\d\d)",
    ),
)
NAME_KINDS = ("female_name", "male_name", "family_name")
# The check digits of these types depend on the prefix, so it is included in the normalized value.
CHECKSUM_KINDS = ("card", "bank_account")

# No format starts with an ordinary word, so one negative lookahead skips the full alternation for most words.
_PLAIN_WORD = r"\p{L}\p{Ll}*+[,.]? (?![=:])(?<!Bearer )"
_STRUCTURED_ENTITY = f"(?!{_PLAIN_WORD}){_any_of(entity.pattern for entity in FORMATS)}"
_TITLES = FEMALE_TITLES + MALE_TITLES + NEUTRAL_TITLES
_GIVEN_NAMES = FEMALE_NAMES + MALE_NAMES
_TITLE = _any_of(_TITLES)
_CAPITALISED = r"\p{Lu}\p{Ll}{1,30}+"
_NAME = rf"(?!(?:{_TITLE}|{_STREET}){_END})(?:O'|Ma?c)?{_CAPITALISED}(?:-{_CAPITALISED})?{_END}"
_PARTICLES = f"(?:{_any_of(PARTICLES)} ){{0,2}}"
_NEXT_NAME = rf"(?: (?:\p{{Lu}}\. ?){{0,3}}{_PARTICLES}{_NAME})"
_TITLE_OR_GIVEN_NAME = rf"(?:{_TITLE}\.?|{_any_of(_GIVEN_NAMES)})"
_NAME_START_LETTERS = "".join(sorted({word[0] for word in _TITLES + _GIVEN_NAMES}))
# Match a title or known given name followed by one or two names, or a name after a self-introduction
# phrase. The lookaheads skip the long alternations for most words.
_PERSON = _any_of(
    [
        rf"(?=[{_NAME_START_LETTERS}]\p{{L}}++\.? {_PARTICLES}\p{{Lu}}){_TITLE_OR_GIVEN_NAME}{_NEXT_NAME}{{1,2}}",
        rf"(?=\p{{Lu}})(?<=(?iu:{_any_of(INTRODUCTIONS)}) ){_NAME}{_NEXT_NAME}{{0,2}}",
    ]
)


def has_entity(text: Column) -> Column:
    return coalesce(
        text.rlike(f"{_START}(?:{_STRUCTURED_ENTITY}{_END}|{_PERSON})"), lit(False)
    )


def build_mention_pattern(text: Column) -> Column:
    """Build a regex for all mentions in a text. A word detected as a name once is matched throughout that text."""
    people = array_join(regexp_extract_all(text, lit(_START + _PERSON), 0), " ")
    names = array_distinct(regexp_extract_all(people, lit(_START + _NAME), 0))
    return concat(
        lit(f"{_START}(?:"),
        concat_ws("|", lit(_STRUCTURED_ENTITY), names),
        lit(f"){_END}"),
    )


def mentions(texts: DataFrame) -> DataFrame:
    """Extract one row per mention, with its position (`place`), `kind`, `prefix`, `body` and `suffix`.

    `texts` must have `row_id`, `text` and `pattern` columns. The output `value` is the body, lowercased
    and stripped of punctuation so that formatting variants of an entity share it. Names and IPv4
    addresses are left unchanged, and `CHECKSUM_KINDS` also include the prefix.
    """

    def extract_given_names(titles: list[str]) -> Column:
        return regexp_extract_all(
            "text", lit(rf"{_START}{_any_of(titles)}\.? ({_NAME}) {_NAME}"), 1
        )

    def extract_affix(affix: str, template: str) -> Column:
        cases = [
            when(
                col("kind") == entity.kind,
                regexp_extract("mention", template.format(getattr(entity, affix)), 0),
            )
            for entity in FORMATS
            if getattr(entity, affix)
        ]
        return coalesce(*cases, lit(""))

    mention = col("mention")
    kind = coalesce(
        *(
            when(mention.rlike(f"^(?:{entity.pattern})$"), entity.kind)
            for entity in FORMATS
        ),
        when(mention.isin(FEMALE_NAMES), "female_name").when(
            mention.isin(MALE_NAMES), "male_name"
        ),
        when(array_contains("women", mention), "female_name").when(
            array_contains("men", mention), "male_name"
        ),
        lit("family_name"),
    )
    body = substring(
        mention,
        F.length("prefix") + 1,
        F.length(mention) - F.length("prefix") - F.length("suffix"),
    )
    normalized_body = regexp_replace(lower("body"), f"[^{ALPHANUMERIC}]", "")
    value = (
        when(col("kind").isin("ip_address", *NAME_KINDS), col("body"))
        .when(col("kind").isin(*CHECKSUM_KINDS), concat("prefix", normalized_body))
        .otherwise(normalized_body)
    )
    matches = posexplode(regexp_extract_all("text", col("pattern"), 0)).alias(
        "place", "mention"
    )
    return (
        texts.withColumns(
            {
                "women": extract_given_names(FEMALE_TITLES),
                "men": extract_given_names(MALE_TITLES),
            }
        )
        .select("row_id", "women", "men", matches)
        .withColumn("kind", kind)
        .withColumns(
            {
                "prefix": extract_affix("prefix", "^(?:{})"),
                "suffix": extract_affix("suffix", "(?:{})$"),
            }
        )
        .withColumn("body", body)
        .select(
            "row_id", "place", "kind", "prefix", "body", "suffix", value.alias("value")
        )
    )
