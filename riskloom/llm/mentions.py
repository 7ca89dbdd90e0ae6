"""Generate synthetic training examples for the PII tagger from an unlabelled corpus.

Mentions of fictitious people are inserted into corpus passages, which provide the background text.
Each person appears once with a contextual cue and elsewhere without one. Decoys (hard negatives) look
the same but never appear with a cue. This prevents the tagger from memorizing names and forces it to
rely on cues and its skip edges.
"""

import random
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, regexp_extract_all

from riskloom.llm.documents import sample_by_bytes, text_or_empty
from riskloom.workspace import materialise

SAMPLE_BYTES = 1_500_000
MIN_EXAMPLES = 4_000

# Cue phrases that identify the adjacent text as PII. Placeholders in braces are filled per example.
NAME_CUES = (
    "Mr. {last}",
    "Mr {first} {last}",
    "Mrs. {last}",
    "Mrs {last}",
    "Ms. {first} {last}",
    "Ms {last}",
    "Miss {last}",
    "Dr. {last}",
    "Dr. {first} {last}",
    "Dr {last}",
    "Prof. {last}",
    "Herr {last}",
    "Frau {first} {last}",
    "Monsieur {last}",
    "Madame {last}",
    "Señor {last}",
    "Señora {first} {last}",
    "Dear {first},",
    "Dear {first} {last},",
    "my name is {first} {last}",
    "My name is {first}.",
    "Name: {first} {last}",
    "signed by {first} {last}",
    "Contact {first} {last} at",
    "patient {first} {last}",
    "Sincerely,\n{first} {last}",
    "Regards, {first}",
    "{first} {last} <{mailbox}>",
    "{mailbox}",
)
NUMBER_CUES = (
    "SSN {number}",
    "SSN: {number}",
    "social security number {number}",
    "passport {number}",
    "passport number {number}",
    "account number {number}",
    "account number is {number}",
    "phone {number}",
    "Phone: {number}",
    "Tel. {number}",
    "mobile {number}",
    "call {number}",
    "call me at {number}",
)
ADDRESS_CUES = (
    "{address}",
    "lives at {address},",
    "Address: {address}",
    "to {address}.",
)
STREET_WORDS = (
    "Street",
    "St",
    "Road",
    "Rd",
    "Avenue",
    "Ave",
    "Lane",
    "Drive",
    "Boulevard",
)
# PII-free prose, so that background text is available even when the corpus is empty.
BACKGROUND_TEXTS = (
    "The report was sent on Monday, and the team said that it is ready for review. It has 12 pages.",
    "We met in the morning. Later the weather turned, so the train to the North Sea left at 10:45.",
    "This is version 2.4 of the General Public Notes from 2019. Please call or write if it fails.",
    "A name is not a number. Then the price rose to 1,250 in March, which was more than we had.",
    "Contact the office about an account. After that, ask for the phone list and return it today.",
)

_SYLLABLES = [a + b for a in "bcdfghjklmnprstvwz" for b in (*"aeiou", "an", "er", "il")]
_MENTION_COUNTS = (1, 1, 2, 2, 3, 4, 7, 14)
_NUMBER_LAYOUTS = ("###-##-####", "###-###-####", "### ### ####", "###-####")
_KINDS = {
    "first": "name",
    "last": "name",
    "loud": "name",
    "number": "number",
    "address": "address",
}
_SPANS = pa.list_(
    pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])
)


def generate_synthetic_mentions(
    docs: DataFrame, sample_bytes: int = SAMPLE_BYTES
) -> DataFrame:
    """Generate rows of ``text`` and labelled ``spans`` from at most ``sample_bytes`` of the corpus."""
    chunks = regexp_extract_all(text_or_empty(), lit(r"(?s).{1,400}\S{0,60}"), 0)
    passages = sample_by_bytes(docs, sample_bytes).select(
        explode(chunks).alias("text"), "doc_id"
    )
    passages = materialise(
        passages.selectExpr("text", "xxhash64(doc_id, text) AS seed"), "passages"
    )
    extra_ids = docs.sparkSession.range(
        max(MIN_EXAMPLES // 4, MIN_EXAMPLES - passages.count())
    )
    background = extra_ids.select(
        lit(list(BACKGROUND_TEXTS))[col("id") % len(BACKGROUND_TEXTS)], "id"
    )
    schema = "text string, spans array<struct<start: int, end: int, kind: string>>"
    return passages.union(background).mapInArrow(_generate_mention_batches, schema)


def _generate_mention_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rngs = map(random.Random, batch["seed"].to_pylist())
        texts, spans = zip(*map(_insert_mentions, batch["text"].to_pylist(), rngs))
        yield pa.record_batch(
            {"text": pa.array(texts), "spans": pa.array(spans, _SPANS)}
        )


def _insert_mentions(
    passage: str, draw: random.Random
) -> tuple[str, list[tuple[int, int, str]]]:
    first_name = _random_word(draw)
    last_name = _random_word(draw)
    house_number = draw.randrange(1, 10 ** draw.randint(1, 4))
    street = " ".join(_random_word(draw) for _ in range(draw.choice([1, 1, 2])))
    decoy = " ".join(_random_word(draw) for _ in range(draw.choice([1, 1, 2])))
    fields = {
        "first": first_name,
        "last": last_name,
        "loud": last_name.upper(),
        "mailbox": f"{first_name}.{last_name}@{_random_word(draw)}.example".lower(),
        "number": _random_number(draw),
        "address": f"{house_number} {street} {draw.choice(STREET_WORDS)}",
        "thing": decoy,
        "loud_thing": decoy.upper(),
        "amount": _random_number(draw),
    }
    # Title-case and uppercase passages teach the tagger that capitalization alone does not imply a name.
    augmented = draw.choices([passage, passage.title(), passage.upper()], [16, 1, 1])[0]
    chunks = augmented.replace("{", "(").replace("}", ")").split(" ")
    for phrase in _random_phrases(draw):
        chunks.insert(draw.randint(0, len(chunks)), phrase)
    text, spans = "", []
    for index, part in enumerate(re.split("[{}]", " ".join(chunks))):
        value = fields[part] if index % 2 else part
        if index % 2 and part in _KINDS:
            spans.append((len(text), len(text) + len(value), _KINDS[part]))
        text += value
    return text, spans


def _random_phrases(draw: random.Random) -> list[str]:
    """Sample cue phrases, uncued mentions of the same entities, and decoys that never have a cue."""
    phrases = []
    for cues, probability in (
        (NAME_CUES, 0.5),
        (NUMBER_CUES, 0.2),
        (ADDRESS_CUES, 0.1),
    ):
        if draw.random() < probability:
            cue = draw.choice(cues)
            placeholders = re.findall(
                r"\{\w+\}", cue.replace("{mailbox}", "{first}{last}")
            )
            uncued_mentions = placeholders * 3 + ["{loud}"] * ("{last}" in placeholders)
            phrases += [
                cue,
                *draw.choices(uncued_mentions, k=draw.choice(_MENTION_COUNTS) - 1),
            ]
    for decoys, probability in (
        (["{thing}"] * 3 + ["{loud_thing}"], 0.6),
        (["{amount}"], 0.3),
    ):
        phrases += draw.choices(
            decoys, k=draw.choice(_MENTION_COUNTS) if draw.random() < probability else 0
        )
    if draw.random() < 0.1:
        repeated_token = draw.choice([*STREET_WORDS, *["{thing}"] * len(STREET_WORDS)])
        phrases.append(" ".join([repeated_token] * draw.randint(1, 12)))
    suffixes = ["", "", "", "", ",", ".", "'s"]
    return [phrase + draw.choice(suffixes) * phrase.endswith("}") for phrase in phrases]


def _random_word(draw: random.Random) -> str:
    return "".join(draw.choices(_SYLLABLES, k=draw.randint(2, 3))).title()


def _random_number(draw: random.Random) -> str:
    layout = draw.choice([*_NUMBER_LAYOUTS, "#" * draw.randint(7, 11)])
    return "".join(
        draw.choice("0123456789") if char == "#" else char for char in layout
    )
