"""All names, addresses, numbers and credentials in these tests are synthetic."""

import hashlib
import hmac
import random
import re
from ipaddress import IPv4Address
from itertools import product

import pytest
from pyspark.sql.functions import col, lit, substring

from gradecast.llm import jobs
from gradecast.llm.pii import replace_personal_data
from gradecast.llm.pii.lexicon import FAMILY_STEMS, GIVEN_NAMES
from gradecast.llm.pii.shapes import keyed_hash
from tests.llm.support import (
    conflicting_columns_preserved,
    create_documents_df,
    random_text,
    with_conflicting_columns,
    random_words,
)

PII_MENTIONS = [
    ("email", "write to ", "Jo.Doe42@mail.example.com", "."),
    ("email", "<", "иван.77@почта.example.org", ">"),
    ("phone", "call ", "+1 (202) 555-0143", ", please"),
    ("phone", "", "+44 20 7946 0958", ""),
    ("phone", "or ", "+493055501234", "!"),
    ("card", "😀 ", "4111 1111 1111 1111", " ok"),
    ("ssn", "is ", "078-05-1120", ""),
    ("ipv4", "at ", "192.0.2.17", "."),
    ("ipv6", "at [", "2001:db8::8a2e:370", "]"),
    ("secret", 'token = "', "0123456789abcdef0123456789abcdef", '"'),
    ("secret", "password=", "madeUp12pass", " and"),
    ("secret", "key ", "AKIA" + "MADEUPKEY1234567", ""),
]
PII_FREE_TEXTS = [
    None,
    "",
    "Version 2.0.1.5.7 of 2024-01-15 costs 1,234.56; order 4111111111111112 at 999.1.1.1.",
    "The secret: patience. Maria smiled. Pi is 3.141592653589793, as a::b says.",
    "The Apache License applies. However, Maria left Johns Hopkins University for NASA JPL.",
    random_text(50_000, "long"),
]
PERSON_NAMES_TEXT = (
    "Maria Keller met Mr. O'Neil and Peter Keller. Mrs Keller left; Maria did too."
)
RUSSIAN_NAMES_TEXT = "Анна Петрова и Иван Петров"
FORMAT_VARIANTS_TEXT = (
    "JO.DOE42@MAIL.EXAMPLE.COM al@mail.example.com 4111-1111-1111-1111 202-555-0143"
)

# Input text -> regex for its pseudonymised output. No group may capture a word from the input.
SURROGATE_PATTERNS = {
    "Priya Sharma met Kevin Brown.": r"(\w+) (\w+) met (\w+) (\w+)\.",
    "JOHN SMITH": r"([A-ZÀ-Ý]+) ([A-Z]+)",
    "Smith, John": r"(\w+), (\w+)",
    "SHARMA, or Sharma, Priya": r"([A-Z]+), or (\w+), (\w+)",
    "John A. Miller": r"(\w+) A\. (\w+)",
    "as J. Okafor and Ludo van Dijk say": r"as J\. (\w+) and (\w+) van (\w+) say",
    "Mrs Priya Sharma": r"Mrs (\w+) (\w+)",
    "Dear John Smith The parcel came. The end.": r"Dear (\w+) (\w+) The parcel came\. The end\.",
    "Dr He came. He left.": r"Dr (\w+) came\. He left\.",
    "ask Nkechi: nkechi.obi@mail.example.com": r"ask (\w+): (\w+)\.(\w+)@\w+\.\w+\.com",
    "昨天王伟见了李娜女士。王先生说国王来了。": r"昨天(.)(.)见了(.)(.)女士。\1先生说国王来了。",
    "وصل السيد طارق الحداد إلى فاطمة النجار": r"وصل السيد (\w+) (\w+) إلى (\w+) (\w+)",
    "오늘 김민준 씨가 왔다": r"오늘 ([가-힣]{3}) 씨가 왔다",
    'password="!@#$%^&*"': r'password="([^\w"]{8})"',
    "+493055501234 or +49 30 55501234": r"\+49(\d\d)(\d{8}) or \+49 \1 \2",
    "(030) 5550 1234, +49 (0)30 55501234": r"\(0(\d\d)\) (\d{4}) (\d{4}), \+49 \(0\)\1 \2\3",
}


def shape(text: str) -> str:
    for char_class, placeholder in [
        ("[0-9]", "9"),
        ("[a-z]", "a"),
        ("[A-Z]", "A"),
        ("[а-я]", "я"),
    ]:
        text = re.sub(char_class, placeholder, text)
    return text


def has_valid_checksum(number: str) -> bool:
    digits = [int(char) for char in number if char != " "]
    return (
        sum(digits[1::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[::2])
    ) % 10 == 0


@pytest.fixture(scope="module")
def replaced(spark) -> dict:
    texts = [
        *["".join(parts) for _, *parts in PII_MENTIONS],
        *PII_FREE_TEXTS,
        PERSON_NAMES_TEXT,
        RUSSIAN_NAMES_TEXT,
        FORMAT_VARIANTS_TEXT,
    ]
    texts += SURROGATE_PATTERNS
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (None, f"{PII_FREE_TEXTS[-1]} 192.0.2.17"),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows)).withColumn(
        "before", col("text")
    )
    result = replace_personal_data(docs, b"made-up key").collect()
    assert len(result) == len(rows) and conflicting_columns_preserved(result)
    return {row.before: row for row in result}


def get_surrogate(replaced: dict, value: str) -> str:
    [text] = ["".join(parts) for _, *parts in PII_MENTIONS if parts[1] == value]
    return replaced[text].edits[0].replacement


@pytest.mark.parametrize("kind, before, value, after", PII_MENTIONS)
def test_surrogate_preserves_entity_kind_format_and_script(
    replaced, kind, before, value, after
):
    row = replaced[before + value + after]
    [edit] = row.edits
    assert (edit.kind, edit.start, edit.end) == (kind, len(before), len(before + value))
    assert row.text == before + edit.replacement + after
    assert edit.replacement != value and shape(edit.replacement) == shape(value)


def test_texts_without_pii_are_unchanged(replaced):
    assert all(
        replaced[text].text == text and replaced[text].edits == []
        for text in PII_FREE_TEXTS
    )


def test_card_surrogate_preserves_network_and_passes_luhn_check(replaced):
    card = get_surrogate(replaced, "4111 1111 1111 1111")
    assert card[0] == "4" and has_valid_checksum(card)


def test_surrogates_are_consistent_across_documents_and_formats(replaced):
    email, same_domain_email, card, phone = replaced[FORMAT_VARIANTS_TEXT].text.split()
    assert email == get_surrogate(replaced, "Jo.Doe42@mail.example.com").upper()
    assert same_domain_email.partition("@")[2] == email.lower().partition("@")[2]
    assert card == get_surrogate(replaced, "4111 1111 1111 1111").replace(" ", "-")
    assert f"+1 ({phone[:3]}) {phone[4:]}" == get_surrogate(
        replaced, "+1 (202) 555-0143"
    )
    long_text = replaced[f"{PII_FREE_TEXTS[-1]} 192.0.2.17"].text
    assert long_text == f"{PII_FREE_TEXTS[-1]} {get_surrogate(replaced, '192.0.2.17')}"


def test_name_surrogates_preserve_gender_script_and_coreference(replaced):
    pattern = r"(\w+) (\w+) met Mr\. ([A-Z]'[A-Z]\w+) and (\w+) \2\. Mrs \2 left; \1 did too\."
    female, family, other_family, male = re.fullmatch(
        pattern, replaced[PERSON_NAMES_TEXT].text
    ).groups()
    assert (
        female in GIVEN_NAMES["latin", "female"]
        and male in GIVEN_NAMES["latin", "male"]
    )
    assert not {female, family, other_family, male} & {
        "Maria",
        "Keller",
        "O'Neil",
        "Peter",
    }

    russian_match = re.fullmatch(
        r"(\w+) ([А-Я][а-я]+)ова и (\w+) \2ов", replaced[RUSSIAN_NAMES_TEXT].text
    )
    assert (
        russian_match[1] in GIVEN_NAMES["cyrillic", "female"]
        and russian_match[2] != "Петр"
    )
    assert russian_match[3] in GIVEN_NAMES["cyrillic", "male"]


def extract_surrogate_parts(replaced: dict, text: str) -> tuple[str, ...]:
    match = re.fullmatch(SURROGATE_PATTERNS[text], replaced[text].text)
    assert match, replaced[text].text
    return match.groups()


@pytest.mark.parametrize("text", SURROGATE_PATTERNS)
def test_detects_names_and_numbers_across_formats(replaced, text):
    assert not [
        part
        for part in extract_surrogate_parts(replaced, text)
        if len(part) > 2 and part in text
    ]
    assert all(
        text[edit.start : edit.end] not in edit.replacement
        for edit in replaced[text].edits
    )


def test_unknown_names_get_consistent_gender_matched_surrogates(replaced):
    given, family = extract_surrogate_parts(replaced, "Mrs Priya Sharma")
    assert given in GIVEN_NAMES["latin", "female"]
    assert family.lower().startswith(tuple(FAMILY_STEMS))
    assert extract_surrogate_parts(replaced, "Priya Sharma met Kevin Brown.")[:2] == (
        given,
        family,
    )
    assert extract_surrogate_parts(replaced, "SHARMA, or Sharma, Priya") == (
        family.upper(),
        family,
        given,
    )
    assert (
        replaced["JOHN SMITH"].text
        == " ".join(extract_surrogate_parts(replaced, "Smith, John")[::-1]).upper()
    )

    han, arabic = (
        extract_surrogate_parts(replaced, text)
        for text in list(SURROGATE_PATTERNS)[10:12]
    )
    assert (
        han[1] in GIVEN_NAMES["han", "male"] and han[3] in GIVEN_NAMES["han", "female"]
    )
    assert arabic[0] in GIVEN_NAMES["arabic", "male"]
    assert arabic[2] in GIVEN_NAMES["arabic", "female"]


def test_corpus_statistics_distinguish_injected_names_from_common_words(spark):
    rng = random.Random(11)
    common_words = [f"{word}q" for word in random_words(300, "ordinary")]
    given_names, family_names = (
        [(word + suffix).title() for word in random_words(150, suffix)]
        for suffix in ("ia", "er")
    )
    templates = ["{0} {1}"] * 5 + [
        "Ms {0} {1}",
        "{0} K. {1}",
        "{1}, {0}",
        "{2} {3}",
        "{0} {4}",
    ]
    rows, injected_names = [], []
    for doc_id in range(600):
        first = rng.choice(given_names)
        last = rng.choice(family_names)
        common_word = rng.choice(common_words).title()
        injected_names.append(
            rng.choice(templates).format(
                first, last, first.upper(), last.upper(), common_word
            )
        )
        heading = " ".join(
            rng.sample(sorted(set(common_words) - {common_word.lower()}), 3)
        ).title()
        rows.append(
            (
                doc_id,
                f"{heading}\n{' '.join(rng.choices(common_words, k=60))}|{injected_names[-1]}",
            )
        )
    result = (
        replace_personal_data(create_documents_df(spark, rows), b"k")
        .orderBy("doc_id")
        .collect()
    )

    assert [row.text.split("|")[0] for row in result] == [
        text.split("|")[0] for _, text in rows
    ]
    surrogates = [row.text.split("|")[1] for row in result]
    pairs = zip(
        *(
            re.findall(r"\w{3,}", " ".join(names).lower())
            for names in (injected_names, surrogates)
        )
    )
    replacements = {(word, surrogate) for word, surrogate in pairs if word != surrogate}
    assert sum(len(row.edits) == 2 for row in result) >= 0.95 * len(result)
    assert (
        len(replacements)
        == len(dict(replacements))
        == len({surrogate for _, surrogate in replacements})
    )


def test_edits_match_injected_spans_and_map_values_one_to_one(spark):
    rng = random.Random(5)
    factories = {
        "email": lambda: "{}.{}@{}.example.com".format(*random_words(3, rng.random())),
        "ipv4": lambda: ".".join(str(rng.randrange(11, 99)) for _ in range(4)),
        "phone": lambda: f"({rng.randrange(201, 990)}) 555-01{rng.randrange(10, 100)}",
    }
    pool = [
        (kind, factory()) for kind, factory in factories.items() for _ in range(150)
    ]
    texts, injected_spans = {}, {}
    for doc_id in range(300):
        text, injected_spans[doc_id] = "😀 ", []
        for kind, value in rng.choices(pool, k=rng.randrange(7)):
            injected_spans[doc_id].append((len(text), len(text) + len(value), kind))
            text += (
                f"{value} {random_text(rng.randrange(1, 9), rng.random())}"
                + rng.choice(" \n")
            )
        texts[doc_id] = text

    pairs = set()
    for row in replace_personal_data(
        create_documents_df(spark, texts.items()), b"key"
    ).collect():
        assert [
            (edit.start, edit.end, edit.kind) for edit in row.edits
        ] == injected_spans.pop(row.doc_id)
        text = texts[row.doc_id]
        for edit in reversed(row.edits):
            pairs.add((text[edit.start : edit.end], edit.replacement))
            text = text[: edit.start] + edit.replacement + text[edit.end :]
        assert row.text == text
    values, surrogates = map(set, zip(*pairs))
    assert not injected_spans and not values & surrogates
    assert len(values) == len(surrogates) == len(pairs)


def test_shape_is_preserved_until_value_space_is_exhausted(spark):
    # Of the 6,561 addresses with single-digit octets, 3,300 are in the input and 3,261 are unused.
    addresses = [".".join(digits) for digits in product("123456789", repeat=4)][:3300]
    result = replace_personal_data(
        create_documents_df(spark, enumerate(addresses)), b"k"
    ).collect()
    surrogates = {row.text for row in result}
    assert len(surrogates - set(addresses)) == 3300
    assert sum(len(address) == 7 for address in surrogates) == 3261
    assert all(IPv4Address(address) for address in surrogates)


def test_colliding_surrogates_are_regenerated_until_unique(spark, as_if_large):
    # The input covers every name of this shape and about a fifth of the addresses of this shape.
    names = [
        consonant + vowel for consonant in "BCDFGHJKLMNPQRSTVWXYZ" for vowel in "aeiou"
    ]
    digits = range(1, 10)
    addresses = [
        f"{a}.{b}.{c}.{d}"
        for a in (1, 2)
        for b in digits
        for c in digits
        for d in digits
    ]
    rows = enumerate(
        [*[f"Dr {name}" for name in names], *[f"at {address}" for address in addresses]]
        * 2
    )
    docs = create_documents_df(spark, rows).withColumn(
        "value", substring("text", 4, 99)
    )
    pairs = {
        (row.value, row.text[3:]) for row in replace_personal_data(docs, b"k").collect()
    }
    values, surrogates = map(set, zip(*pairs))
    assert len(pairs) == len(values) == len(surrogates) == len(names + addresses)
    assert not values & surrogates


def test_surrogates_are_deterministic_per_key(spark, replaced):
    docs = create_documents_df(spark, [(77, "192.0.2.17")])
    same_key_text, other_key_text = (
        replace_personal_data(docs, key).first().text for key in (b"made-up key", b"x")
    )
    assert same_key_text == get_surrogate(replaced, "192.0.2.17") != other_key_text


def test_keyed_hash_is_an_hmac(spark):
    digest = spark.range(1).select(keyed_hash(b"key", lit("é"))).first()[0]
    assert digest == hmac.digest(
        hashlib.sha256(b"key").digest(), "é".encode(), "sha256"
    )


def test_job_replaces_all_pii_in_sample(spark, medium, sample_texts, without_python):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\d{16}|\d+(?:\.\d+){3}|\(\d{3}\) \d{3}-\d{4}|[0-9a-f]{40}"
    )
    rows_by_id = {
        row.doc_id: row for row in jobs.pseudonymised_texts(spark, medium).collect()
    }
    # The sample has no names, but a few synthetic words in name-like contexts are false positives.
    doc_ids_with_names = {
        doc_id for doc_id, row in rows_by_id.items() if "family_name" in row.kinds
    }
    assert len(doc_ids_with_names) < 0.005 * len(rows_by_id)
    for doc_id, text in sample_texts:
        values = [
            match
            for match in pii_pattern.findall(text)
            if not match.isdigit() or has_valid_checksum(match)
        ]
        words_before, words_after = (
            pii_pattern.sub("", content).split(" ")
            for content in (text, rows_by_id[doc_id].text)
        )
        changed_words = [
            old
            for old, new in zip(words_before, words_after, strict=True)
            if old != new
        ]
        assert rows_by_id[doc_id].n_replaced == len(values) + len(changed_words)
        assert all(
            doc_id in doc_ids_with_names and word != word.lower()
            for word in changed_words
        )
        assert not [value for value in values if value in rows_by_id[doc_id].text]
