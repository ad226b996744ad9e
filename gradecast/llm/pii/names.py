"""Detect person names from their context and corpus-wide word statistics.

Candidates are runs of capitalised words, initials and titles. In caseless scripts a run starts at a
title or a known given name. Each word of a run is tagged with a one-letter word class:

- ``G``: a given name, from the lexicon or inferred from the corpus;
- ``N``: name-like, since it rarely occurs in the corpus as a common word;
- ``c``: also a common word, like Brown, or written in all caps;
- ``s``: never a name, like The or a repeated word; ``x`` if it has two letters, like He;
- ``o``: ends a non-person name, like University, before which ``N`` is treated as ``c``;
- ``F``, ``M``, ``T``: a female, male or other title; ``p``: a particle;
- ``I``: an initial, or ``i`` if it is also a word, like A.

Regexes over the tag sequence then distinguish given names, family names and other words.
"""

from collections.abc import Iterable
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    expr,
    format_string,
    initcap,
    lag,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    transform,
    translate,
    when,
    zeroifnull,
)

from gradecast.functions.sql import text_literal
from gradecast.llm.common.tables import count_by_key, skew_aware_join, stored
from gradecast.llm.pii import lexicon
from gradecast.runtime import materialize

WORD_START = r"(?<![\p{L}\p{M}\p{N}_])"
WORD_END = r"(?![\p{L}\p{M}\p{N}_])"

# A word is name-like if its in-run document frequency is at least this many times its lowercase one.
NAME_LIKE_RATIO = 4
# A word is never a name if it is lowercase in more than this share of documents, and more than ten.
FUNCTION_WORD_SHARE = 0.3


def _regex_alternation(words: Iterable[str]) -> str:
    return f"(?:{'|'.join(words)})"


def _given_names(script: str | None = None, gender: str | None = None) -> list[str]:
    groups = lexicon.GIVEN_NAMES.items()
    return [
        name
        for key, names in groups
        for name in names
        if {script, gender} <= {*key, None}
    ]


_CASELESS = r"[\p{IsArabic}\p{IsHebrew}\p{IsDevanagari}&&[\p{L}\p{M}]]"
_TITLE = _regex_alternation(chain(*lexicon.TITLES.values()))
_WORD = r"\p{Lu}(?:(?:'\p{Lu})?\p{Ll}{1,30}(?:-?\p{Lu}\p{Ll}{1,30})?|['\p{Lu}-]{0,30}\p{Lu})"
_PART = rf"(?:{_regex_alternation(lexicon.ABBREVIATIONS)}\.|\p{{Lu}}\.|(?:{_WORD}|{_TITLE}){WORD_END})"
_PARTICLE = _regex_alternation(lexicon.PARTICLES)
_CASED_RUN = (
    rf"(?=[\p{{Lu}}г]){WORD_START}{_PART}(?:,?(?: {_PARTICLE}){{0,2}} {_PART}){{1,11}}"
)
_CUE = _regex_alternation([_TITLE, *_given_names("arabic")])
_CASELESS_RUN = (
    rf"(?={_CASELESS}){WORD_START}{_CUE}"
    rf"(?:(?: {_CUE}| {_PARTICLE}){{0,3}} {_CASELESS}{{2,30}}{WORD_END}){{1,2}}"
)

# Chinese, Japanese and Korean names are not space-delimited, so they are matched as a whole.
_HONORIFIC = _regex_alternation(chain(*lexicon.HONORIFICS.values()))
_SURNAME = f"[{lexicon.SURNAMES['han']}]"
_UNSPACED_NAME = _regex_alternation(
    [
        rf"{_SURNAME}\p{{IsHan}}{{0,2}}?{_HONORIFIC}",
        rf"{_SURNAME}[{''.join(_given_names('han'))}]{{1,2}}",
        rf"(?<={_regex_alternation(lexicon.INTRODUCTIONS)}){_SURNAME}\p{{IsHan}}{{1,2}}",
        rf"(?<!\P{{ASCII}}){_SURNAME}\p{{IsHan}}{{1,2}}(?!\P{{ASCII}})",
        r"\p{IsHan}{2,4}(?=さん|様)",
        rf"{WORD_START}[{lexicon.SURNAMES['hangul']}]\p{{IsHangul}}{{2}}(?= ?[씨님])",
    ]
)
_IS_UNSPACED = r"^[\p{IsHan}\p{IsHangul}]"

# The lookahead lets the search skip lowercase letters and spaces with a single test.
_CANDIDATE = rf"(?=[^ -@a-z])(?:{_CASED_RUN}|(?=[^\x00-\u058F])(?:{_CASELESS_RUN}|{_UNSPACED_NAME}))"
_NAME_IN_ADDRESS = rf"{WORD_START}\p{{L}}{{2,30}}+[._]\p{{L}}{{2,30}}+(?=\d*@)"

# Patterns over a run's tag sequence, with the current word's tag in angle brackets.
_GIVEN_NAME_PATTERNS = [
    "<[GN]>[Iip]*[GN]",
    "<G>[Iip]*c",
    "<N>[Ii]+c|<c>[Ii]+[GN]",
    "[FMT]<[GNc]>[Iip]*[GNc]",
    "[GN],<G>",
]
_FAMILY_NAME_PATTERNS = [
    "[GN][Iip]*<[GN]>",
    "G[Iip]*<c>",
    "N[Ii]+<c>|c[Ii]+<[GN]>|Ii*<[GN]>",
    "[FMT][GNc]?[Iip]*<[GNc]>|[FMT]<[xo]>",
    "<[GN]>,G(?![Iip]*[GNc])",
]


def _is_in_word_list(column: str, words: Iterable[str]) -> Column:
    return expr(
        f"{column} IN ({', '.join(text_literal(word.lower()) for word in words)})"
    )


def _extract_candidates(text: Column) -> Column:
    """Extract the distinct candidate runs of a text. An email like ann.lee@... yields Ann Lee."""
    local_parts = regexp_extract_all(
        when(text.contains("@"), text), lit(_NAME_IN_ADDRESS), 0
    )
    email_names = transform(
        local_parts, lambda name: initcap(translate(name, "._", "  "))
    )
    runs = regexp_extract_all(text, lit(_CANDIDATE), 0)
    return array_union(runs, coalesce(email_names, array()))


@stored
def _document_frequencies(words: DataFrame, texts: DataFrame) -> DataFrame:
    """Count the documents where each candidate ``entity`` occurs in a run, and uncapitalised."""
    uncapitalised_pattern = r"(?<!\S)[\p{Ll}\p{Lo}\p{M}]++(?=\p{P}*+(?!\S))"
    uncapitalised_word = explode(
        array_distinct(regexp_extract_all("text", lit(uncapitalised_pattern), 0))
    )
    uncapitalised_counts = (
        texts.select(uncapitalised_word.alias("entity")).groupBy("entity").count()
    )
    in_run_counts = count_by_key(words, ["entity"], F.sum("n_docs").alias("n_in_runs"))
    return in_run_counts.join(uncapitalised_counts, "entity", "left").select(
        *in_run_counts.columns, zeroifnull("count").alias("n_plain")
    )


def _word_class_tag(n_docs: int) -> Column:
    word = col("word")
    n_in_runs = col("n_in_runs")
    # Caseless words are counted in `n_plain` even inside a run, so subtract those occurrences.
    is_caseless = word.rlike(f"^{_CASELESS}")
    n_plain = col("n_plain") - when(is_caseless, n_in_runs).otherwise(0)
    is_common_word = NAME_LIKE_RATIO * n_plain > n_in_runs
    is_never_name = (
        _is_in_word_list("entity", lexicon.FUNCTION_WORDS)
        | (n_plain > max(FUNCTION_WORD_SHARE * n_docs, 10))
        | col("run").contains(concat_ws(" ", word, word))
    )
    return (
        when(word == ",", ",")
        .when(_is_in_word_list("entity", lexicon.TITLES["female"]), "F")
        .when(_is_in_word_list("entity", lexicon.TITLES["male"]), "M")
        .when(_is_in_word_list("entity", lexicon.TITLES[None]), "T")
        .when(word.endswith("."), when(is_never_name, "i").otherwise("I"))
        .when(_is_in_word_list("word", lexicon.PARTICLES), "p")
        .when(_is_in_word_list("entity", _given_names()), "G")
        .when(_is_in_word_list("entity", lexicon.NON_PERSON_NOUNS), "o")
        .when(is_never_name & ~is_caseless & (length(word) == 2), "x")
        .when(is_never_name | (is_common_word & is_caseless), "s")
        .when(is_common_word | word.rlike(r"\p{Lu}$"), "c")
        .otherwise("N")
    )


def _with_roles(words: DataFrame) -> DataFrame:
    """Filter to words in a name, adding ``is_given``, the title's ``gender`` and a ``pattern``."""
    run_window = Window.partitionBy("run").orderBy("at")
    tags_before, tags_after = (
        concat_ws("", collect_list("letter").over(run_window.rowsBetween(*frame)))
        for frame in ((Window.unboundedPreceding, -1), (1, Window.unboundedFollowing))
    )
    # A function word only counts as a name directly after its title.
    title_lookbehind = format_string(r"(?<=\Q%s\E )", lag("word").over(run_window))
    context = when(col("letter").isin("x", "o"), title_lookbehind)
    tags = concat(tags_before, lit("<"), "letter", lit(">"), tags_after)
    marked_tags = col("marked")
    return (
        words.withColumn("marked", regexp_replace(tags, "N(?=[<>Nc]*o)", "c"))
        .withColumn("pattern", concat_ws("", context, "word"))
        .filter(
            marked_tags.rlike(
                _regex_alternation(_GIVEN_NAME_PATTERNS + _FAMILY_NAME_PATTERNS)
            )
        )
        .withColumn(
            "is_given", marked_tags.rlike(_regex_alternation(_GIVEN_NAME_PATTERNS))
        )
        .withColumn("gender", regexp_extract(marked_tags, "([FM])[TGNcIi]*<", 1))
    )


def _infer_role_and_gender(name_words: DataFrame) -> DataFrame:
    """Infer each entity's ``role`` and ``gender`` from the lexicon, or else by majority vote."""

    def vote_margin(condition: str, opposite: str) -> Column:
        return expr(f"sum(if({condition}, n_docs, 0)) - sum(if({opposite}, n_docs, 0))")

    is_given = _is_in_word_list("entity", _given_names()) | (
        vote_margin("is_given", "NOT is_given") > 0
    )
    female_margin = vote_margin("gender = 'F'", "gender = 'M'")
    gender = (
        when(_is_in_word_list("entity", _given_names(gender="female")), "female")
        .when(
            _is_in_word_list("entity", _given_names(gender="male"))
            | (female_margin < 0),
            "male",
        )
        .when(female_margin > 0, "female")
    )
    role = when(is_given, "given_name").otherwise("family_name")
    return materialize(
        count_by_key(name_words, ["entity"], role.alias("role"), gender.alias("gender"))
    )


def _find_spaced_names(runs: DataFrame, texts: DataFrame) -> DataFrame:
    tokens = posexplode(regexp_extract_all("run", lit(",|[^ ,]+"), 0)).alias(
        "at", "word"
    )
    words = runs.select("*", tokens).withColumn(
        "entity", lower(rtrim("word", lit(".")))
    )
    tagged = skew_aware_join(words, _document_frequencies(words, texts), ["entity"])
    tagged = materialize(tagged.withColumn("letter", _word_class_tag(texts.count())))

    # Retag with given names learned from unambiguous runs, to resolve Kevin Brown or Sharma, Priya.
    first_pass = skew_aware_join(
        tagged,
        _infer_role_and_gender(_with_roles(tagged)).drop("gender"),
        ["entity"],
        "left",
    )
    updated_tag = expr("if(role = 'given_name' AND letter IN ('N', 'c'), 'G', letter)")
    name_words = materialize(
        _with_roles(first_pass.withColumn("letter", updated_tag).drop("role"))
    )
    return skew_aware_join(
        name_words.select("run", "entity", "pattern"),
        _infer_role_and_gender(name_words),
        ["entity"],
    )


def _find_unspaced_names(runs: DataFrame) -> DataFrame:
    run, name = col("run"), col("entity")

    def match_gender(gender: str) -> Column:
        suffixes = [*lexicon.HONORIFICS[gender], *_given_names("han", gender)]
        return when(run.rlike(f".{_regex_alternation(suffixes)}$"), gender)

    # A bare surname is a single character, so it only counts as a name before an honorific.
    context = when(length(name) == 1, f"(?={_HONORIFIC})")
    return runs.withColumn(
        "entity", regexp_replace(run, f"(?<=.){_HONORIFIC}$", "")
    ).select(
        "run",
        "entity",
        concat_ws("", name, context).alias("pattern"),
        lit("full_name").alias("role"),
        coalesce(match_gender("female"), match_gender("male")).alias("gender"),
    )


def find_names(texts: DataFrame) -> DataFrame:
    """Return a materialized DataFrame with one row per ``doc`` and name word found in it.

    ``entity`` is the lowercased word, and ``pattern`` matches its mentions in that document.
    ``role`` is given_name, family_name or, in scripts without spaces, full_name. ``gender`` is null
    unless the lexicon or a title indicates it.
    """
    candidates = materialize(
        texts.select("doc", explode(_extract_candidates(col("text"))).alias("run"))
    )
    runs = materialize(
        count_by_key(candidates, ["run"]).withColumnRenamed("n_rows", "n_docs")
    )
    is_unspaced = col("run").rlike(_IS_UNSPACED)
    spaced_names = _find_spaced_names(runs.filter(~is_unspaced), texts)
    names = materialize(
        spaced_names.unionByName(_find_unspaced_names(runs.filter(is_unspaced)))
    )
    return materialize(
        skew_aware_join(candidates, names, ["run"]).drop("run").distinct()
    )
