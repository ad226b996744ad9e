"""Build surrogate shapes: templates made of slots, each with a set of allowed values.

A slot is either the name of a choice list or a literal prefixed with an equals sign. An entity's
initial shape matches its format. It falls back to a higher-cardinality shape only when the current
one has no unused values.
"""

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_prepend,
    array_repeat,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    format_string,
    initcap,
    instr,
    left,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    repeat,
    rpad,
    sha2,
    split,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from gradecast.functions.sql import text_literal
from gradecast.llm.common.spans import let
from gradecast.llm.pii import lexicon
from gradecast.llm.pii.detection import (
    DIGIT_KINDS,
    KEY_PREFIX,
    dialling_prefix,
    luhn_sum,
)

_SCRIPTS = ("latin", "cyrillic", "greek", "arabic", "han", "hangul")


def _build_slot_choices() -> dict[str, Sequence]:
    choices = {
        **lexicon.ALPHABETS,
        **lexicon.SECRET_SYMBOLS,
        "hex": "abcdef",
        "area": "23456789",
        "octet": range(1, 255),
        "octet1": range(1, 10),
        "octet2": range(10, 100),
        "octet3": range(100, 255),
        "stem": lexicon.FAMILY_STEMS,
        "ending": lexicon.FAMILY_ENDINGS,
    }
    for (script, gender), names in lexicon.GIVEN_NAMES.items():
        choices[f"{script} {gender}"] = [name.lower() for name in names]
        choices[script] = [*choices.get(script, []), *choices[f"{script} {gender}"]]
    return choices


_SLOT_CHOICES_SQL = [
    f"{text_literal(name)}, split({text_literal(' '.join(map(str, choices)))}, ' ')"
    for name, choices in _build_slot_choices().items()
]


def keyed_hash(key: bytes, message: Column) -> Column:
    """Compute the HMAC-SHA-256 of ``message``, keyed with the SHA-256 digest of ``key``."""
    padded_key = hashlib.sha256(key).digest().ljust(64, b"\0")
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    digest = unhex(sha2(concat(inner_key, message.cast("binary")), 256))
    return unhex(sha2(concat(outer_key, digest), 256))


def _slot_options(shape: Column) -> Column:
    """Return the allowed values for each slot in ``shape``."""
    choices_by_slot = expr(f"map({', '.join(_SLOT_CHOICES_SQL)})")

    def get_options(slot: Column) -> Column:
        return coalesce(
            try_element_at(choices_by_slot, slot), array(substr(slot, lit(2)))
        )

    return transform(shape, get_options)


def shape_cardinality(shape: Column) -> Column:
    """Return the number of possible values for ``shape``, as a double."""
    return aggregate(
        _slot_options(shape), lit(1.0), lambda acc, options: acc * F.size(options)
    )


def random_value(shape: Column, seed: Column) -> Column:
    def sample_option(options: Column, slot_index: Column) -> Column:
        return options[pmod(xxhash64(seed, slot_index), F.size(options)).cast("int")]

    return array_join(transform(_slot_options(shape), sample_option), "")


def nth_value(shape: Column, index: Column) -> Column:
    """Return the value of ``shape`` at ``index``, which must be less than `shape_cardinality`."""

    def fill_slot(acc: Column, options: Column) -> Column:
        quotient = acc["rest"]
        text = acc["text"]
        size = F.size(options)
        return make_state(
            call_function("div", quotient, size), concat(text, options[quotient % size])
        )

    def make_state(quotient: Column, text: Column) -> Column:
        return struct(quotient.cast("long").alias("rest"), text.alias("text"))

    return aggregate(_slot_options(shape), make_state(index, lit("")), fill_slot)[
        "text"
    ]


def append_check_digit(value: Column, kind: Column) -> Column:
    """Append a Luhn check digit to card numbers, leaving other kinds unchanged."""

    def append_digit(payload: Column) -> Column:
        digit = pmod(-luhn_sum(concat(payload, lit("0"))), 10).cast("string")
        return concat_ws("", payload, when(kind == "card", digit))

    return let(value, append_digit)


def _literal_slot(text: Column | str) -> Column:
    return array(concat(lit("="), lit(text)))


def _slots_from_template(template: Column, with_symbols: Column) -> Column:
    """Map each letter and digit to a slot of the same script and character class, preserving hex."""

    def build_slots(is_hex: Column) -> Column:
        def char_to_slot(char: Column) -> Column:
            symbols = [
                when(char.rlike(pattern), pattern) for pattern in lexicon.SECRET_SYMBOLS
            ]
            return coalesce(
                when(is_hex & char.rlike("[a-f]"), "hex"),
                *[when(char.rlike(pattern), pattern) for pattern in lexicon.ALPHABETS],
                when(with_symbols & ~is_hex, coalesce(*symbols)),
                _literal_slot(char)[0],
            )

        return transform(split(template, ""), char_to_slot)

    return let(template.rlike(r"^(?=.*\d)[\p{XDigit}:-]+$"), build_slots)


def _by_script(get_value: Callable[[str], Column | str | None]) -> Column:
    return coalesce(
        *[when(col("script") == name, lit(get_value(name))) for name in _SCRIPTS]
    )


def _rotate_surname(key: bytes) -> Column:
    """Rotate a name's first character through the surname list by a key-derived offset."""
    offset = int.from_bytes(hashlib.sha256(b"surname" + key).digest())

    def rotate(script: str) -> Column | None:
        if surnames := lexicon.SURNAMES.get(script):
            index = instr(lit(surnames), left("entity", lit(1))) + offset % (
                len(surnames) - 1
            )
            return substring(lit(surnames), index % len(surnames) + 1, 1)
        return None

    return _by_script(rotate)


def _split_entities(entities: DataFrame) -> DataFrame:
    """Split each entity into a preserved ``head`` and ``tail``, a ``body`` and an email ``domain``."""
    form, entity = col("form"), col("entity")

    def extract_part(**patterns: str) -> Column:
        matches = [
            when(form == name, regexp_extract(entity, regex, 0))
            for name, regex in patterns.items()
        ]
        return lower(coalesce(*matches, lit("")))

    ending_pattern = f"(?<=...)({'|'.join(lexicon.GENDERED_ENDINGS)})$"
    scripts = [
        when(entity.rlike(rf"^\p{{Is{name.title()}}}"), name) for name in _SCRIPTS
    ]
    body_length = length(entity) - length(concat("head", "domain", "tail"))
    return (
        entities.withColumn("form", coalesce("role", "kind"))
        .withColumns(
            {
                "head": extract_part(card=r"^\d", secret=f"^{KEY_PREFIX}(?=.{{16}})"),
                "domain": extract_part(email=r"@.*(?=\.)"),
                "tail": extract_part(email=r"\.[^.]*$", family_name=ending_pattern),
                "script": coalesce(*scripts),
            }
        )
        .withColumn("body", substring(entity, length("head") + 1, body_length))
    )


def _body_slots(key: bytes) -> Column:
    form, script, gender, level = map(col, ["form", "script", "gender", "level"])
    body = lower("body")
    syllable = _by_script(lexicon.SYLLABLES.get)
    is_supported_given_name = (form == "given_name") & syllable.isNotNull()
    is_latin_surname = (form == "family_name") & col("entity").rlike(r"^\p{IsLatin}+$")
    octets = transform(
        split(body, r"\."), lambda n: format_string("octet%d", length(n))
    )

    # A phone number's first digit and a card's check digit are generated separately.
    n_chars = (
        length(body)
        + level
        - (is_latin_surname | form.isin("card", "phone")).cast("int")
    )
    syllable_template = concat(repeat(syllable, level + 1), left(syllable, lit(1)))
    template = when(is_supported_given_name, syllable_template).otherwise(
        rpad(body, n_chars, body)
    )

    def get_ending(target_gender: str) -> Column:
        return when(
            gender == target_gender,
            _by_script(lambda name: lexicon.GIVEN_ENDINGS.get((name, target_gender))),
        )

    def build_ipv4_slots(octet_slots: Column) -> Column:
        return split(array_join(octet_slots, " =. "), " ")

    def build_slots(base_slots: Column) -> Column:
        name_slot = concat_ws(" ", script, gender)
        gendered_slots = concat(
            base_slots,
            _literal_slot(coalesce(get_ending("female"), get_ending("male"), lit(""))),
        )
        remaining_slots = F.slice(base_slots, 2, n_chars)
        given_name_slots = when(
            script == "han", array_repeat(name_slot, n_chars - 1)
        ).otherwise(remaining_slots)
        surname_slots = array_compact(
            array(lit("stem"), when(col("tail") == "", "ending"))
        )
        return (
            when(
                is_supported_given_name,
                when(level == 0, array(name_slot)).otherwise(gendered_slots),
            )
            .when(is_latin_surname & (level == 0), surname_slots)
            .when(
                form == "full_name",
                concat(_literal_slot(_rotate_surname(key)), given_name_slots),
            )
            .when((form == "ipv4") & (level == 0), build_ipv4_slots(octets))
            .when((form == "ipv4") & (level == 1), build_ipv4_slots(lit(["octet"] * 4)))
            .when(form == "phone", array_prepend(base_slots, "area"))
            .otherwise(base_slots)
        )

    return let(_slots_from_template(template, form == "secret"), build_slots)


def with_shapes(entities: DataFrame, key: bytes) -> DataFrame:
    """Add each entity's ``shape`` at its current ``level`` and the ``seed`` used for sampling.

    Parts that identify a category rather than a person are preserved: card network, key issuer,
    top-level domain and gendered name ending. Email addresses that share a domain, and variants of
    the same family name, also remain similar after replacement. All values are lowercase.
    """
    domain = col("domain")
    new_domain = random_value(
        _slots_from_template(domain, lit(False)), keyed_hash(key, domain)
    )
    shape = concat(
        _literal_slot(col("head")),
        _body_slots(key),
        _literal_slot(concat(new_domain, "tail")),
    )
    seed = keyed_hash(key, concat_ws(":", "form", concat("head", "body", domain)))
    return _split_entities(entities).select(
        *entities.columns, shape.alias("shape"), seed.alias("seed")
    )


def match_mention_format(mention: Column, kind: Column, surrogate: Column) -> Column:
    """Format ``surrogate`` with the dialling prefix, punctuation and case of ``mention``."""

    def match_case(original: Column, char: Column) -> Column:
        return when(original != lower(original), upper(char)).otherwise(char)

    prefix = dialling_prefix(mention, kind)
    chars = split(surrogate, "")
    separators = split(substr(mention, length(prefix) + 1), r"\d")
    punctuated = zip_with(
        separators, chars, lambda sep, digit: concat_ws("", sep, digit)
    )
    capitalised = transform(split(surrogate, "(?<=['-])"), lambda part: initcap(part))
    return (
        when(kind.isin(*DIGIT_KINDS), concat_ws("", prefix, punctuated))
        .when((kind == "name") & (mention == upper(mention)), upper(surrogate))
        .when(kind == "name", concat_ws("", capitalised))
        .otherwise(concat_ws("", zip_with(split(mention, ""), chars, match_case)))
    )
