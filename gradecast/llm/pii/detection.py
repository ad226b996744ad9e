"""Detect PII mentions in texts and resolve them to entities."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    format_string,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from gradecast.llm.common.spans import let
from gradecast.llm.pii.names import WORD_END, WORD_START
from gradecast.runtime import materialize_lookup

# Provider prefixes of well-known access keys.
KEY_PREFIX = r"(?:AKIA|ASIA|AIza|gh[pousr]_|sk-|[sr]k_live_|xox[abp]-)"
# One- and two-digit calling codes are listed explicitly. All others have three digits.
_COUNTRY_CODE = (
    r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3})"
)

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_PII_PATTERNS = {
    "email": r"[\p{L}\p{N}_][\p{L}\p{M}\p{N}._%+-]{0,255}+@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,}",
    "ipv4": rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    "ipv6": r"(?:\p{XDigit}{1,4}:){7}\p{XDigit}{1,4}"
    r"|[23]\p{XDigit}{3}:(?:\p{XDigit}{1,4}:){0,5}(?::\p{XDigit}{1,4}){1,6}",
    "card": r"(?<!\d\.)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "phone": r"(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{4}"
    r"|\+(?:\d{1,3} ?\(0\) ?)?\d(?:[ .-]?\d){8,14}|\d{3}[.-]\d{3}[.-]\d{4}",
}
_SECRET_ASSIGNMENT = (
    r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?"""
)
# An unquoted value after a colon must contain a digit, to avoid matching "the secret: patience".
_SECRET = (
    rf"{KEY_PREFIX}(?=[\w-]{{0,40}}[\dA-Z])[\w-]{{16,}}"
    rf"""|(?<=[=:"']|[=:] )(?<={_SECRET_ASSIGNMENT})(?:(?<=[="']|= )|(?=\S*\d))[^\s"']{{5,}}[^\s"'.,;)]"""
)

# A lookahead on the first characters avoids trying every numeric pattern on ordinary words.
_NUMERIC_PATTERN = "|".join(
    pattern for kind, pattern in _PII_PATTERNS.items() if kind != "email"
)
_ANY_PII_PATTERN = rf"{_PII_PATTERNS['email']}|(?=[\d+(]|\p{{XDigit}}{{1,4}}+:)(?:{_NUMERIC_PATTERN})|{_SECRET}"

DIGIT_KINDS = ("card", "ssn", "phone")


def luhn_sum(digits: Column) -> Column:
    """Compute the Luhn checksum, which is a multiple of 10 for a valid card number."""

    def weight_digit(digit: Column, position: Column) -> Column:
        value = digit.cast("int") * (1 + position % 2)
        return when(value > 9, value - 9).otherwise(value)

    values = transform(split(reverse(digits), ""), weight_digit)
    return aggregate(values, lit(0), lambda total, value: total + value)


def _search_pattern() -> Column:
    """Build a per-document regex for PII and any names in ``spaced`` and ``unspaced``."""

    def build_alternation(column: str, template: str) -> Column:
        # Sort descending so that a double-barrelled name is tried before its first half.
        alternatives = array_join(sort_array(column, asc=False), "|")
        return when(size(column) > 0, format_string(template, alternatives))

    word_pattern = concat_ws(
        "|", lit(_ANY_PII_PATTERN), build_alternation("spaced", r"(?!\p{Ll})(?iu:%s)")
    )
    whole_word_pattern = concat(
        lit(f"{WORD_START}(?:"), word_pattern, lit(f"){WORD_END}")
    )
    return concat_ws("|", whole_word_pattern, build_alternation("unspaced", "%s"))


def _extract_mentions(text: Column) -> Column:
    """Extract each ``mention`` in a text, with the length of the ``gap`` before it."""

    def to_mention_struct(mention: Column, gap: Column) -> Column:
        is_name = array_contains("entities", lower(mention)).alias("is_name")
        return struct(mention.alias("mention"), length(gap).alias("gap"), is_name)

    def search(regex: Column) -> Column:
        def with_gaps(matches: Column) -> Column:
            gaps = F.slice(split(text, regex, lit(-1)), 1, size(matches))
            return when(size(matches) > 0, zip_with(matches, gaps, to_mention_struct))

        return let(regexp_extract_all(text, regex, 0), with_gaps)

    return let(_search_pattern(), search)


def _classify_mention(mention: Column) -> Column:
    kinds = [
        when(mention.rlike(f"^(?:{pattern})$"), kind)
        for kind, pattern in _PII_PATTERNS.items()
    ]
    return coalesce(when(col("is_name"), "name"), *kinds, lit("secret"))


def dialling_prefix(mention: Column, kind: Column) -> Column:
    """Extract a phone number's country code and leading zero, which only affect dialling."""
    prefix = regexp_extract(mention, rf"^(?:{_COUNTRY_CODE})?\D*0?", 0)
    return when(kind == "phone", prefix).otherwise("")


def _normalize_entity(mention: Column, kind: Column) -> Column:
    """Return the canonical form shared by an entity's mentions, regardless of case or punctuation."""
    number = substr(mention, length(dialling_prefix(mention, kind)) + 1)
    return (
        when(kind.isin(*DIGIT_KINDS), regexp_replace(number, r"\D", ""))
        .when(kind.isin("email", "ipv6", "name"), lower(mention))
        .otherwise(mention)
    )


def find_mentions(texts: DataFrame, names: DataFrame) -> DataFrame:
    """Return a row per mention: ``doc``, 0-based ``start``, ``mention``, ``kind`` and ``entity``.

    A word that `find_names` lists for a text matches wherever it is capitalised in that text. Card
    numbers must pass the Luhn check.
    """
    names_by_doc = names.groupBy("doc").agg(
        expr("collect_set(pattern) FILTER (WHERE role != 'full_name') AS spaced"),
        expr("collect_set(pattern) FILTER (WHERE role = 'full_name') AS unspaced"),
        expr("collect_set(entity) AS entities"),
    )
    texts_with_names = texts.join(materialize_lookup(names_by_doc), "doc", "left")
    exploded = texts_with_names.select(
        "doc", posexplode(_extract_mentions(col("text"))).alias("number", "found")
    )
    # Deduplicate, since repeated input rows count as one document.
    mentions = exploded.select("doc", "number", "found.*").distinct()
    mention, kind = col("mention"), col("kind")
    end = F.sum(col("gap") + length(mention)).over(
        Window.partitionBy("doc").orderBy("number")
    )
    start = (end - length(mention)).cast("int").alias("start")
    return (
        mentions.select(
            "doc", start, "mention", _classify_mention(mention).alias("kind")
        )
        .withColumn("entity", _normalize_entity(mention, kind))
        .filter(when(kind == "card", luhn_sum(col("entity")) % 10 == 0).otherwise(True))
    )
