"""Replaces personal data with realistic surrogate values, using only Spark SQL functions.

Each distinct entity in the corpus gets a surrogate of the same kind, generated from a keyed hash.
Candidates that collide with a real value or another surrogate are regenerated. The mapping is thus
one-to-one and consistent across documents, and never uses a real value as a surrogate.
"""

import hashlib
import string
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    conv,
    count,
    get,
    left,
    length,
    lit,
    lpad,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    regexp_extract_all,
    reverse,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from cardscope.llm.entities import (
    ALPHANUMERIC,
    CHECKSUM_KINDS,
    NAME_KINDS,
    has_entity,
    build_mention_pattern,
    mentions,
)
from cardscope.llm.names import LATIN, SCRIPTS, NameStyle, Script
from cardscope.llm.tables import Lookup
from cardscope.storage.scratch import materialize

# Failed attempts before names are synthesized, and before other surrogates may change length.
_DRAWS_FROM_LISTS, _DRAWS_IN_FORMAT = 2, 8
_MAX_ATTEMPTS = 64
_ADDED_COLUMNS = ("n_entities", "kinds")


def pseudonymize(
    docs: DataFrame, key: bytes | None = None, text_column: str = "text"
) -> DataFrame:
    """Pseudonymize each row's text, adding the mention count `n_entities` and sorted entity `kinds`.

    E-mail, street, IP and MAC addresses, secrets, and card, bank account, national id and phone
    numbers keep their length, punctuation, case and script. Cards and bank accounts get valid check
    digits. Names are replaced word by word with names of the same gender and script, so "Ms. Weber"
    still refers to "Anna Weber". Initials and particles are preserved, and a name of unknown gender
    is replaced with a family name. Scripts other than Latin, Cyrillic and Greek fall back to Latin.

    Surrogates are deterministic for a given `key`, unless a different corpus causes different
    collisions. The default key is a digest of all entities, which cannot be derived without the full
    original corpus. The key appears in query plans, so protect the event logs as well as the key.

    Texts that are null or contain no entities pass through unchanged and are never shuffled.
    Duplicate rows are preserved, as are other columns unless their names clash with the added ones.
    """
    rows = docs.select(struct("*").alias("row"), col(text_column).alias("text"))
    flagged = rows.filter(has_entity(col("text"))).select(
        "row",
        monotonically_increasing_id().alias("row_id"),
        build_mention_pattern(col("text")).alias("pattern"),
    )
    flagged = materialize(flagged, "flagged").withColumn(
        "text", col("row")[text_column]
    )
    entity_mentions = materialize(
        mentions(flagged).withColumn("entity", concat_ws(":", "kind", "value")),
        "mentions",
    )
    entities = materialize(
        entity_mentions.groupBy("entity", "kind", "value").agg(
            count("*").alias("uses")
        ),
        "entities",
    )
    surrogates = assign_surrogates(entities, _digest(entities) if key is None else key)

    sorted_replacements = sort_array(collect_list(struct("place", "replacement")))[
        "replacement"
    ]
    replacements = (
        Lookup(surrogates.select("entity", "uses", "surrogate"), "entity", uses="uses")
        .join(entity_mentions)
        .select("row_id", "place", "kind", _format_surrogate().alias("replacement"))
        .groupBy("row_id")
        .agg(
            sorted_replacements.alias("replacements"),
            sort_array(collect_set("kind")).alias("kinds"),
        )
    )
    segments = zip_with(
        split("text", col("pattern")),
        "replacements",
        lambda gap, new: concat_ws("", gap, new),
    )
    rewritten = flagged.join(replacements, "row_id")
    rewritten = rewritten.select(
        "row", array_join(segments, ""), size("replacements"), "kinds"
    )
    unchanged = rows.filter(~has_entity(col("text"))).select(
        "row", "text", lit(0), array()
    )

    retained_columns = [
        name for name in docs.columns if name.lower() not in _ADDED_COLUMNS
    ]
    columns = [
        (col("text") if name == text_column else col("row")[name]).alias(name)
        for name in retained_columns
    ]
    return (
        rewritten.union(unchanged)
        .toDF("row", "text", *_ADDED_COLUMNS)
        .select(*columns, *_ADDED_COLUMNS)
    )


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign each `entity` (with its `kind` and `value`) a unique `surrogate` that matches no real value."""
    pending = entities
    pending_count = entities.count()
    reserved = entities.select(col("value").alias("surrogate"))
    assigned = []
    for attempt in range(_MAX_ATTEMPTS):
        seeded = pending.withColumn(
            "seed", _hmac(key, concat(lit(f"{attempt}:"), "entity"))
        )
        candidates = seeded.withColumn(
            "surrogate", _generate_surrogate(attempt)
        ).groupBy("surrogate")
        accepted = candidates.agg(
            F.min(struct(*entities.columns)).alias("winner")
        ).join(reserved, "surrogate", "left_anti")
        assigned.append(
            materialize(accepted.select("winner.*", "surrogate"), "surrogates")
        )
        if not (pending_count := pending_count - assigned[-1].count()):
            return reduce(DataFrame.union, assigned)
        pending = materialize(
            pending.join(assigned[-1], "entity", "left_anti"), "pending"
        )
        reserved = reserved.union(assigned[-1].select("surrogate"))
    raise RuntimeError(
        f"{pending_count} entities found no free surrogate in {_MAX_ATTEMPTS} draws"
    )


def _digest(entities: DataFrame) -> bytes:
    hashes = entities.agg(
        *(bit_xor(xxhash64(lit(salt), "entity")) for salt in range(4))
    ).first()
    return hashlib.sha256(repr(tuple(hashes)).encode()).digest()


def _hmac(key: bytes, message: Column) -> Column:
    """Compute the hex-encoded HMAC-SHA256 (RFC 2104) of `message`."""
    block = (key if len(key) <= 64 else hashlib.sha256(key).digest()).ljust(64, b"\0")
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in block)) for pad in (0x36, 0x5C)
    )
    inner_hash = unhex(sha2(concat(inner_key, message.cast("binary")), 256))
    return sha2(concat(outer_key, inner_hash), 256)


def _random_below(limit: Column | int, salt: Column | int) -> Column:
    return pmod(xxhash64("seed", lit(salt)), lit(limit)).cast("int")


def _random_letter(alphabet: Column | str, salt: Column | int) -> Column:
    alphabet = lit(alphabet)
    return substring(alphabet, _random_below(length(alphabet), salt) + 1, 1)


def _select_by_script(text: Column, build_expr: Callable[[Script], Column]) -> Column:
    non_latin_cases = [
        when(text.rlike(rf"\p{{Is{script.name}}}"), build_expr(script))
        for script in SCRIPTS
        if script != LATIN
    ]
    return coalesce(*non_latin_cases, build_expr(LATIN))


def _generate_surrogate(attempt: int) -> Column:
    kind = col("kind")
    random_chars = _generate_characters(max(attempt + 1 - _DRAWS_IN_FORMAT, 0))
    return (
        when(
            kind.isin(*NAME_KINDS),
            _select_by_script(
                col("value"), lambda script: _generate_name(script, attempt)
            ),
        )
        .when(
            kind == "ip_address",
            _generate_ip_address(keep_lengths=attempt < _DRAWS_IN_FORMAT),
        )
        .when(
            kind == "card",
            _append_luhn_digit(
                concat(substring("value", 1, 1), substr(random_chars, lit(3)))
            ),
        )
        .when(
            kind == "bank_account",
            _as_iban(substring("value", 1, 2), substr(random_chars, lit(5))),
        )
        .otherwise(random_chars)
    )


def _generate_characters(extra_digits: int) -> Column:
    """Randomize each character within its class and append `extra_digits` digits. Streets stay pronounceable."""
    is_hexadecimal = col("kind").isin("ipv6_address", "mac_address") | col(
        "value"
    ).rlike("^[0-9a-f]{16,}$")

    def randomize_character(character: Column, index: Column) -> Column:
        def get_letters(script: Script) -> Column:
            alternating = when(index % 2 == 0, script.consonants).otherwise(
                script.vowels
            )
            return when(col("kind") == "street_address", alternating).otherwise(
                script.consonants + script.vowels
            )

        letters = _select_by_script(character, get_letters)
        alphabet = (
            when(character.rlike(r"\p{N}"), string.digits)
            .when(is_hexadecimal, "abcdef")
            .otherwise(letters)
        )
        return _random_letter(alphabet, index)

    return array_join(
        transform(
            split(concat("value", lit("0" * extra_digits)), ""), randomize_character
        ),
        "",
    )


def _generate_ip_address(keep_lengths: bool) -> Column:
    def randomize_octet(octet: Column, index: Column) -> Column:
        num_digits = length(octet) if keep_lengths else lit(0)
        range_start, range_size = (
            get(lit(by_length), num_digits)
            for by_length in ([0, 1, 10, 100], [256, 9, 90, 155])
        )
        return (range_start + _random_below(range_size, index)).cast("string")

    return array_join(transform(split("value", r"\."), randomize_octet), ".")


def _append_luhn_digit(digits: Column) -> Column:
    """Append the Luhn check digit to a string of digits."""

    def weight_digit(digit: Column, index_from_right: Column) -> Column:
        return (
            when(
                index_from_right % 2 == 0, translate(digit, string.digits, "0246813579")
            )
            .otherwise(digit)
            .cast("int")
        )

    total = aggregate(
        transform(split(reverse(digits), ""), weight_digit),
        lit(0),
        lambda acc, x: acc + x,
    )
    return concat(digits, pmod(-total, lit(10)).cast("string"))


def _as_iban(country: Column, account: Column) -> Column:
    """Build an IBAN with ISO 13616 check digits, mapping letters to 10-35 for the checksum."""

    def update_mod97(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    remainder = aggregate(
        split(concat(account, country, lit("00")), ""), lit(0), update_mod97
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)


def _generate_name(script: Script, attempt: int) -> Column:
    def generate_for_style(style: NameStyle) -> Column:
        if attempt < _DRAWS_FROM_LISTS:
            return get(
                split(lit(" ".join(style.names)), " "),
                _random_below(len(style.names), 0),
            )
        alphabets = [script.consonants.upper(), script.vowels] + [
            script.consonants,
            script.vowels,
        ] * (attempt // 2)
        return concat(
            *(
                _random_letter(alphabet, index)
                for index, alphabet in enumerate(alphabets)
            ),
            lit(style.ending),
        )

    return (
        when(col("kind") == "female_name", generate_for_style(script.female))
        .when(col("kind") == "male_name", generate_for_style(script.male))
        .when(
            col("value").rlike(script.feminine),
            generate_for_style(script.female_family),
        )
        .otherwise(generate_for_style(script.family))
    )


def _format_surrogate() -> Column:
    """Format the surrogate with the original mention's prefix, suffix, punctuation and case."""

    def format_character(original: Column, replacement: Column) -> Column:
        cased = when(original.rlike(r"\p{Lu}$"), upper(replacement)).otherwise(
            replacement
        )
        return concat_ws("", left(original, length(original) - 1), cased)

    raw_body = substr(
        "surrogate",
        when(col("kind").isin(*CHECKSUM_KINDS), length("prefix") + 1).otherwise(1),
    )
    characters = regexp_extract_all(
        "body", lit(f"[^{ALPHANUMERIC}]*[{ALPHANUMERIC}]"), 0
    )
    formatted = array_join(
        zip_with(characters, split(raw_body, ""), format_character), ""
    )
    trailing = regexp_extract("body", f"[^{ALPHANUMERIC}]*$", 0)
    body = when(col("kind").isin("ip_address", *NAME_KINDS), raw_body).otherwise(
        concat(formatted, trailing)
    )
    return concat("prefix", body, "suffix")
