"""Detect secrets with regexes and a token randomness score.

Two first-order character Markov models, one for random strings and one for ordinary identifiers, are
trained on labelled samples. A long token is flagged when it is much more likely under the first model
than the second. Training and scanning both run in the JVM.
"""

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    base64,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    initcap,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    sha2,
    sort_array,
    split,
    stack,
    struct,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from riskloom.llm.documents import sample_by_bytes, document_key, text_or_empty
from riskloom.llm.spans import SPANS_SCHEMA

# Maps each kind to (regex, capture group, minimum length of that group).
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": ("[0-9a-f]{16,}", 0, 16),
}
LEARNED_KIND = "random"
ALPHABET = string.ascii_letters + string.digits + "+/_-"
MIN_TOKEN_LENGTH = 16
MIN_LOG_RATIO = 0.25
SAMPLE_BYTES = 1_000_000

# Common words in code identifiers, so the model learns identifiers even if the corpus has no code.
IDENTIFIER_WORDS = """
    abstract account action adapter address application array async auth background balance batch
    buffer builder button cache callback change check child class click client column component config
    connection context controller count create current data date debug default delete document
    download element error event exception factory field file filter format function get group handler
    header helper http id image index info input instance interface item job json key label length
    list listener load lock log manager map max message method min mock model module name network
    number object of option output page parse path policy project property provider query queue read
    request response result row schema search server service session set size source split src state
    stream string system table task test text thread timeout to type update url user utils value
    version view width window with work write
""".split()

_SMOOTHING = 0.5


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random string vs. identifier) for each character bigram."""

    log_ratios: tuple[float, ...]

    @classmethod
    def fit(cls, samples: DataFrame) -> "RandomnessModel":
        """Fit on bigram counts of ``sample`` grouped by ``is_random``, skipping rows with a null."""
        bigrams = regexp_extract_all("sample", lit(f"(?=([{ALPHABET}]{{2}}))"), 1)
        transitions = samples.select("is_random", explode(bigrams).alias("pair"))
        count_rows = transitions.groupBy("is_random", "pair").count().collect()
        counts = {(is_random, bigram): count for is_random, bigram, count in count_rows}

        def compute_log_probs(is_random: bool) -> list[float]:
            rows = [
                [counts.get((is_random, a + b), 0) + _SMOOTHING for b in ALPHABET]
                for a in ALPHABET
            ]
            return [math.log(count / sum(row)) for row in rows for count in row]

        return cls(
            tuple(
                r - o for r, o in zip(compute_log_probs(True), compute_log_probs(False))
            )
        )

    def log_ratio(self, token: Column) -> Column:
        """Return a token's mean log-likelihood ratio per transition; positive means likely random."""
        ratios = split(lit(",".join(map(repr, self.log_ratios))), ",").cast(
            "array<double>"
        )

        def add_transition(acc: Column, char_index: Column) -> Column:
            ratio = when(
                acc["last"] >= 0, ratios[acc["last"] * len(ALPHABET) + char_index]
            )
            return struct(
                (acc["sum"] + ratio.otherwise(0.0)).alias("sum"),
                char_index.alias("last"),
            )

        char_indices = transform(
            split(token, ""), lambda c: F.position(c, lit(ALPHABET)) - 1
        )
        initial = struct(lit(0.0).alias("sum"), lit(-1).alias("last"))
        return aggregate(char_indices, initial, add_transition)["sum"] / (
            F.length(token) - 1
        )

    def scan(self, docs: DataFrame, min_log_ratio: float = MIN_LOG_RATIO) -> DataFrame:
        """Return ``doc_id`` and ``spans`` for each document. Null or empty text has no spans.

        Each pattern independently finds leftmost, non-overlapping matches, so spans of different kinds
        may overlap. Spans with the same start follow the order of ``PATTERNS``. Tokens scored as random
        are added unless contained in a pattern's span. Rows with the same id and text count as one
        document and are deduplicated before the shuffle. Only positions are shuffled, never text.
        """
        matches = self._matches(docs).dropDuplicates(["key", "rank", "index"])
        match_window = Window.partitionBy("key").orderBy("rank", "index")
        running_offset = F.sum("advance").over(
            match_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        with_end = matches.withColumn(
            "end", running_offset - col("rank") * col("text_length").cast("long")
        )
        candidates = with_end.withColumn("start", col("end") - col("length")).filter(
            col("is_last") | col("is_valid") | (col("score") >= min_log_ratio)
        )
        max_valid_end = F.max(when(col("is_valid"), col("end")))
        is_contained = max_valid_end.over(
            Window.partitionBy("key").orderBy("start")
        ) >= col("end")
        is_span = col("is_valid") | ~col("is_last") & ~coalesce(
            is_contained, lit(False)
        )
        span = when(col("is_span"), struct("start", "rank", "end", "score"))
        grouped = candidates.withColumn("is_span", is_span).groupBy("key")
        kinds = lit([*PATTERNS, LEARNED_KIND])
        spans = transform(
            sort_array(collect_list(span)),
            lambda s: struct(s["start"], s["end"], kinds[s["rank"]], s["score"]),
        )
        return grouped.agg(spans.cast(SPANS_SCHEMA).alias("spans")).select(
            "key.doc_id", "spans"
        )

    def _matches(self, docs: DataFrame) -> DataFrame:
        """For each kind, return one row per match plus one for the trailing text.

        ``advance`` is the distance from the end of the kind's previous match to the end of this one.
        """
        patterns = [pattern for pattern, _, _ in PATTERNS.values()]
        segments = [
            arrays_zip(
                transform(split("text", pattern), F.length).alias("gap"),
                regexp_extract_all("text", lit(pattern), 0).alias("match"),
            )
            for pattern in [*patterns, f"[{ALPHABET}]{{{MIN_TOKEN_LENGTH},}}"]
        ]
        texts = docs.select(
            document_key(),
            text_or_empty(),
            F.length(text_or_empty()).alias("text_length"),
        )
        per_kind = texts.select(
            "key", "text_length", posexplode(array(*segments)).alias("rank", "cuts")
        )
        per_segment = per_kind.select(
            "key", "text_length", "rank", posexplode("cuts").alias("index", "cut")
        )
        rank, match = col("rank"), col("cut.match")
        is_valid = when(match.isNull(), False)
        for pattern_index, (pattern, group, min_length) in enumerate(PATTERNS.values()):
            meets_min_length = (
                F.length(regexp_extract(match, pattern, group)) >= min_length
            )
            is_valid = is_valid.when(rank == pattern_index, meets_min_length)
        length = coalesce(F.length(match), lit(0))
        return per_segment.select(
            "key",
            "text_length",
            "rank",
            "index",
            length.alias("length"),
            (col("cut.gap") + length).alias("advance"),
            match.isNull().alias("is_last"),
            is_valid.otherwise(False).alias("is_valid"),
            when(rank == len(PATTERNS), self.log_ratio(match)).alias("score"),
        )


def generate_labelled_samples(
    docs: DataFrame, sample_bytes: int = SAMPLE_BYTES
) -> DataFrame:
    """Generate ``sample`` and ``is_random`` training rows for a corpus without labelled secrets.

    Identifiers combine words from up to ``sample_bytes`` of the corpus, or from
    ``IDENTIFIER_WORDS``, using common naming conventions. Random strings are digests of the same
    words in encodings commonly used for secret keys.
    """
    spark = docs.sparkSession
    phrases = regexp_extract_all(
        lower(text_or_empty()), lit("[a-z]{1,40}( [a-z]{1,40}){0,2}"), 0
    )
    corpus_phrases = sample_by_bytes(docs, sample_bytes).select(
        explode(phrases).alias("words")
    )
    sampled_words = [
        lit(IDENTIFIER_WORDS)[
            pmod(F.hash("id", lit(position)), lit(len(IDENTIFIER_WORDS)))
        ]
        for position in range(3)
    ]
    code_phrases = spark.range(200 * len(IDENTIFIER_WORDS)).select(
        concat_ws(" ", *sampled_words)
    )
    words = col("words")
    seed = F.abs(xxhash64("words") % 1_000_003)
    cased = array(words, words, initcap(words), initcap(words), upper(words))[seed % 5]
    suffixed = when(seed % 7 == 0, concat_ws(" ", cased, seed % 2111)).otherwise(cased)
    identifier = replace(suffixed, lit(" "), lit(["", "", "", "_", "-", "/"])[seed % 6])
    digest = sha2(words, 256)
    base64_digest = base64(unhex(digest))
    alphanumeric = translate(base64_digest, "+/", "")
    encodings = [
        digest,
        upper(digest),
        base64_digest,
        translate(base64_digest, "+/", "-_"),
        alphanumeric,
    ]
    random_token = array(*encodings, lower(alphanumeric), upper(alphanumeric))[
        seed % 7
    ].substr(1, 24)
    stacked = stack(lit(2), identifier, lit(False), random_token, lit(True))
    return corpus_phrases.union(code_phrases).select(
        stacked.alias("sample", "is_random")
    )
