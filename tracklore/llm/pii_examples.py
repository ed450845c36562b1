"""Synthetic training examples for the PII tagger, for corpora without manual annotations.

Synthetic mentions are injected into corpus passages: once with an identifying cue or format, and again in neutral
contexts. Hard negatives are injected just as often and left unlabeled. The tagger therefore cannot rely on capitals
and digits alone, and must learn the cues, the formats, and that a word has the same label throughout a text.
"""

import random
import re
import string
from collections.abc import Iterator
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklore.llm.tables import bounded_sample, select_id_and_text

SPANS_DDL = "array<struct<kind:string,start:bigint,end:bigint>>"
SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)

# Context cues for each kind of PII, in English, German, French and Spanish. {} is the placeholder for the mention.
CUES = {
    "name": (
        *(
            "Mr. {}",
            "Mrs. {}",
            "Ms. {}",
            "Mr {}",
            "Dr. {}",
            "Prof. {}",
            "Dear {},",
            "my name is {}",
            "signed by {}",
        ),
        *(
            "Name: {}\n",
            "Regards,\n{}\n",
            "Sincerely,\n{}\n",
            "Herr {}",
            "Herrn {}",
            "Frau {}",
            "mein Name ist {}",
        ),
        *(
            "Monsieur {}",
            "Madame {}",
            "Mme {}",
            "je m'appelle {}",
            "señor {}",
            "señora {}",
            "Sra. {}",
            "me llamo {}",
        ),
    ),
    "number": (
        *(
            "phone {}",
            "Phone: {}",
            "Tel. {}",
            "fax {}",
            "call me at {}",
            "SSN {}",
            "passport {}",
            "account number {}",
        ),
        *(
            "IBAN {}",
            "Telefon {}",
            "Kontonummer {}",
            "téléphone {}",
            "passeport {}",
            "teléfono {}",
            "DNI {}",
        ),
    ),
    "birthdate": (
        "born {}",
        "born on {}",
        "date of birth: {}",
        "DOB {}",
        "geboren am {}",
        "né le {}",
        "nacido el {}",
    ),
    "address": ("lives at {}", "Address: {}\n", "ship to {}"),
    "secret": (
        *(
            'token = "{}"',
            "token: {}",
            "api_key={}",
            'API_KEY = "{}"',
            "secret: {}",
            'secret = "{}"',
            "Bearer {}",
        ),
        *(
            "password: {}",
            'password = "{}"',
            "password is {}",
            "Passwort: {}",
            "mot de passe : {}",
            "contraseña: {}",
        ),
    ),
}
# Cues that also occur in ordinary text. The next word only counts as PII if it contains a capital or a digit.
AMBIGUOUS_CUES = (
    *(
        "signed by {}",
        "Herr {}",
        "Herrn {}",
        "Frau {}",
        "Monsieur {}",
        "Madame {}",
        "señor {}",
        "señora {}",
    ),
    *(
        "Bearer {}",
        "password is {}",
        *CUES["number"],
        *CUES["birthdate"],
        *CUES["address"],
    ),
)
_UNAMBIGUOUS_CUES = [
    cue for cues in CUES.values() for cue in cues if cue not in AMBIGUOUS_CUES
]
_CUED_MENTION = re.compile(
    "|".join(
        rf"\b{re.escape(cue.partition('{}')[0])}\S* ?" for cue in _UNAMBIGUOUS_CUES
    ),
    re.I,
)
_FUNCTION_WORDS = (
    "the",
    "a",
    "not",
    "and",
    "is",
    "in",
    "der",
    "die",
    "nicht",
    "de",
    "la",
    "no",
)
# Context templates that give no indication of whether the mention is PII.
NEUTRAL_CONTEXTS = (
    *("{}", "{}", "{}.", "{},", '"{}"', "see: {}", "\n{}"),
    *(
        "in {}",
        "the {}",
        "with {}",
        "is {}",
        "by {}",
        "at {}",
        "on {}",
        "to {}",
        "am {}",
        "le {}",
        "el {}",
    ),
)

# Common given names in English, German, French and Spanish, excluding those that are also ordinary words.
GIVEN_NAMES = """
    alejandro alexander alice amanda ana andrea andreas andrew angela anna anne anthony antonio barbara benjamin brian
    camille carlos carmen catherine charles christine christopher claire claudia cristina daniel david deborah diego
    edward elena elizabeth emily emma eric fatima fernando francisco françois george hannah hans helen isabel isabelle
    jacques james jane jason javier jean jennifer jessica john jonathan jorge joseph josé juan julia julie jürgen karen
    kevin klaus laura linda lisa lucas luis manuel margaret maria marie martin mary maría matthew melissa michael michel
    michelle miguel mohammed monika nancy nathalie nicolas nicole olivia pablo patricia patrick paul pedro peter
    philippe pierre rachel rebecca richard robert ryan sabine samuel sandra sarah sofia sophie stefan stephanie steven
    susan sylvie thomas timothy ursula william wolfgang
""".split()
# Street address suffixes.
STREET_WORDS = "ave avenue blvd boulevard court drive lane place rd road square st street terrace".split()
# Generic addressees in greetings, and prefixes that make a given name part of a place or institution name.
ADDRESSEES = "all client colleague colleagues customer friend friends madam member reader sir team user".split()
INSTITUTION_WORDS = ("Saint", "San", "Santa", "Lake", "Mount", "Fort")

# Formats of dates and of local phone, identity and account numbers, where # stands for a digit.
_VALUE_FORMATS = {
    "number": (
        "###-####",
        "###-###-####",
        "###-##-####",
        "#########",
        "X########",
        "DE" + "#" * 20,
    ),
    "birthdate": ("##/##/####", "##.##.####", "####-##-##", "#/#/##"),
}
_ALPHABETS = (string.ascii_lowercase, string.ascii_uppercase, string.ascii_letters)
_PASSAGE_CHARS = 300


def generate_synthetic_examples(docs: DataFrame, count: int) -> DataFrame:
    """Generate ``count`` rows of ``text`` and ``spans`` from passages of up to ``count`` documents."""
    sample = bounded_sample(select_id_and_text(docs), "doc_id", count)
    start = (
        F.pmod(F.hash("text"), F.greatest(F.length("text") - _PASSAGE_CHARS, F.lit(1)))
        + 1
    )
    passages_df = sample.select(
        F.substr("text", start, F.lit(_PASSAGE_CHARS)).alias("passage")
    )
    collected_df = passages_df.agg(
        F.sort_array(F.collect_list("passage")).alias("passages")
    )

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passages = batch["passages"][0].as_py() or [""]
            texts, spans = zip(
                *(
                    inject_mentions(passages[i % len(passages)], random.Random(i))
                    for i in range(count)
                )
            )
            yield pa.record_batch(
                {"text": pa.array(texts), "spans": pa.array(spans, pa.list_(SPAN_TYPE))}
            )

    return collected_df.mapInArrow(generate_batches, f"text string, spans {SPANS_DDL}")


def inject_mentions(
    passage: str, rng: random.Random
) -> tuple[str, list[tuple[str, int, int]]]:
    """Inject mentions of one synthetic PII entity and two hard negatives, and return the text and its PII spans.

    Some mentions are lowercased. Some passages also get noise: a title-cased headline, a repeated capitalized word,
    or a cue before an ordinary word. Cued mentions already in the passage are removed, as they would be unlabeled.
    """
    words = _CUED_MENTION.sub("", passage).split(" ")
    words += [rng.choice(words).title()] * rng.choice([0, 0, 0, 0, 0, 6])
    headline_length = rng.choice([0, 0, 0, 8])
    segments = [
        (i, "{}", word.title() if i < headline_length else word, None)
        for i, word in enumerate(words)
    ]
    for is_pii in (True, False, False):
        kind, cue, value = _random_mention(is_pii, rng)
        mentions, variants = [(cue, value)], (
            value.split() if kind == "name" else [value]
        )
        mentions += [
            (rng.choice(NEUTRAL_CONTEXTS), rng.choice([value, *variants]))
            for _ in range(rng.randrange(3))
        ]
        if kind == "name" and rng.random() < 0.3:
            mentions.append(
                (rng.choice(NEUTRAL_CONTEXTS), rng.choice(variants).lower())
            )
        segments += [
            (rng.uniform(-1, len(words)), *mention, kind if is_pii else None)
            for mention in mentions
        ]
    for cues, non_pii_words in (
        (AMBIGUOUS_CUES, words),
        (CUES["name"] + CUES["secret"], _FUNCTION_WORDS),
    ):
        if rng.random() < 0.15:
            segments.append(
                (
                    rng.uniform(-1, len(words)),
                    rng.choice(cues),
                    rng.choice(non_pii_words).lower(),
                    None,
                )
            )

    text, spans = "", []
    for _, context, mention, kind in sorted(segments, key=lambda segment: segment[0]):
        if kind:
            start = len(text) + context.index("{}")
            spans.append((kind, start, start + len(mention)))
        text += context.format(mention) + " "
    return text.rstrip(" "), spans


def _random_mention(is_pii: bool, rng: random.Random) -> tuple[str, str, str]:
    """Return the kind, initial context template and value of a random PII mention or hard negative."""
    kind = rng.choice(["name", "name", "secret", *CUES])
    if kind == "address" or kind in ("name", "secret") and rng.random() < 0.35:
        cues = CUES[kind] if is_pii and rng.random() < 0.3 else ()
        context, value = (
            _random_unambiguous_mention(kind, rng)
            if is_pii
            else _random_hard_negative(kind, rng)
        )
        return kind, rng.choice(cues or [context]), value
    value = _random_ambiguous_value(kind, rng)
    cue = rng.choice(CUES[kind] if is_pii else NEUTRAL_CONTEXTS)
    if cue not in AMBIGUOUS_CUES and rng.random() < 0.4:
        value = "".join(
            _random_ambiguous_value("name", rng)
            .lower()
            .split()[: 1 if kind == "name" else 2]
        )
    return kind, cue, value


def _random_ambiguous_value(kind: str, rng: random.Random) -> str:
    """Return a random value that only counts as PII when it follows a cue."""
    if kind in _VALUE_FORMATS:
        return "".join(
            rng.choice(string.digits) if char == "#" else char
            for char in rng.choice(_VALUE_FORMATS[kind])
        )
    if kind == "secret":
        alphabet, length = rng.choice(
            [
                *product(["abcdef", "ABCDEF"], [7, 19, 31, 39]),
                *product(_ALPHABETS, [7, 11]),
            ]
        )
        return "".join(rng.choices(string.digits + alphabet, k=length)) + rng.choice(
            string.digits
        )
    return " ".join(_random_word(rng) for _ in range(rng.randint(1, 2)))


def _random_unambiguous_mention(kind: str, rng: random.Random) -> tuple[str, str]:
    """Return a context template and a value identifiable by format: a full name, street address or long random key."""
    values = {
        "name": f"{rng.choice(GIVEN_NAMES).title()} {_random_word(rng)}",
        "address": f"{_random_house_number(rng)} {_random_ambiguous_value('name', rng)} {rng.choice(STREET_WORDS).title()}",
        "secret": "".join(
            rng.choices(
                string.digits + rng.choice(_ALPHABETS), k=rng.choice([20, 32, 40])
            )
        ),
    }
    return (
        rng.choice([*NEUTRAL_CONTEXTS, *[f"{_random_word(rng)} {{}}"] * 2]),
        values[kind],
    )


def _random_hard_negative(kind: str, rng: random.Random) -> tuple[str, str]:
    """Return a context template and a non-PII value that only partially matches a PII format."""
    word = _random_word(rng)
    number = _random_house_number(rng)
    given_name = rng.choice(GIVEN_NAMES).title()
    values = {
        "name": [
            given_name,
            f"{rng.choice(INSTITUTION_WORDS)} {given_name} {word}",
            f"{given_name} {word}".upper(),
        ],
        "address": [
            number,
            f"{number} {_random_ambiguous_value('name', rng)}",
            f"{word} {rng.choice(STREET_WORDS).title()}",
        ],
        "secret": [
            f"{word}{_random_word(rng)}{_random_word(rng)}{number}",
            f"{word}_{number}-{_random_word(rng)}_{_random_word(rng)}".lower(),
            ".".join(
                str(rng.getrandbits(rng.choice([30, 60, 400])))
                for _ in range(rng.randint(1, 4))
            ),
        ],
    }
    if kind == "name" and rng.random() < 0.3:
        return "Dear {},", rng.choice(ADDRESSEES).title()
    return rng.choice(NEUTRAL_CONTEXTS), rng.choice(values[kind])


def _random_word(rng: random.Random) -> str:
    return "".join(
        rng.choice("bdfgjklmnprstvz") + rng.choice("aeiou")
        for _ in range(rng.randint(2, 4))
    ).title()


def _random_house_number(rng: random.Random) -> str:
    return str(rng.randrange(1, 10 ** rng.randint(1, 4)))
