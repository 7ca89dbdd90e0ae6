"""Detect benchmark contamination in a corpus using greedy string tiling (Wise, 1993).

Texts are compared word by word, ignoring case and punctuation. Candidate document-item pairs come
from a join on shared seeds, which are n-grams of ``min_match`` words. Each pair is then tiled by
repeatedly marking the longest common runs of unmarked words. Tiles may appear in any order, so an
item counts as leaked even if its sentences were reordered, scattered or lightly edited.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    lit,
    posexplode,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
)

from riskloom.llm.characters import RollingHash, Words
from riskloom.llm.documents import document_key, map_texts
from riskloom.llm.skew import broadcast_or_salted_join, salted_join, with_group_totals
from riskloom.operators.joins import broadcast_if_small
from riskloom.workspace import materialise

MIN_MATCH = 4
MIN_COVERAGE = 0.5

# The seed filter has a fixed size of 2 ** 27 bits (16 MB), regardless of benchmark size.
_FILTER_BITS = 27
_TILE = pa.struct(
    [(name, pa.int32()) for name in ("start", "end", "item_word", "words")]
)


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the maximum ``coverage`` and all ``leaks`` for each row.

    Duplicate rows get the same result. A clean document has no leaks and null coverage.
    """
    leak = struct("item_id", "coverage", "tiles")
    leaks_by_doc = find_leaks(docs, benchmark, min_match, min_coverage).groupBy("key")
    summary = leaks_by_doc.agg(
        F.max("coverage").alias("coverage"), collect_list(leak).alias("leaks")
    )
    return (
        docs.select(document_key())
        .join(summary, "key", "left")
        .select(
            "key.doc_id",
            col("coverage").isNotNull().alias("contaminated"),
            "coverage",
            sort_array(coalesce("leaks", array())).alias("leaks"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``find_leaks`` and return the rest unchanged."""
    leaked_keys = find_leaks(docs, benchmark, min_match, min_coverage).select("key")
    keyed_docs = docs.select(document_key(), struct("*").alias("row"))
    return keyed_docs.join(broadcast_if_small(leaked_keys), "key", "left_anti").select(
        "row.*"
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Find document-item pairs whose tiles cover at least ``min_coverage`` of the item's words.

    ``benchmark`` has columns ``item_id`` and ``text``. Returns ``key``, ``item_id``, ``coverage`` and
    ``tiles``. Each tile holds its ``start`` and ``end`` code point offsets in the document, the index
    of its first word in the item (``item_word``) and its length in ``words``. Ties between equally
    long matches go to the earliest in the item, then in the document. Items with fewer than
    ``min_match`` words produce no tiles, and duplicate rows in either table count once.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1"
        )
    items = materialise(
        _prepare_benchmark_items(benchmark, min_match, min_coverage), "benchmark"
    )
    extract_fn = partial(
        _extract_excerpts, seed_filter=_build_seed_filter(items), min_match=min_match
    )
    schema = (
        "seeds array<long>, excerpt array<long>, starts array<int>, ends array<int>"
    )
    excerpts = map_texts(docs, extract_fn, schema, [document_key()]).filter(
        "size(seeds) > 0"
    )
    excerpts = materialise(excerpts.dropDuplicates(["key"]), "excerpts")

    seeds = excerpts.select("key", explode(array_distinct("seeds")).alias("seed"))
    seed_matches = broadcast_or_salted_join(
        seeds, _prune_common_seeds(items, min_match), ["seed"], "key"
    )
    pairs = seed_matches.select("key", "item").distinct()
    pairs = salted_join(pairs, items.select("item", "words", "needed"), ["item"], "key")
    # Union and sort so that each excerpt is shuffled once and precedes its items. A join would copy
    # it for every item, making the cost quadratic for a document that quotes a whole benchmark.
    rows = pairs.withColumn("length", F.size("words")).unionByName(
        excerpts.drop("seeds"), allowMissingColumns=True
    )
    rows = rows.repartition("key").sortWithinPartitions("key", col("excerpt").isNull())
    passthrough_schema = rows.select("key", "item", "needed", "length").schema
    tiles_ddl = "tiles array<struct<start: int, end: int, item_word: int, words: int>>"
    tile_fn = partial(
        _tile_pairs, carried=passthrough_schema.names, min_match=min_match
    )
    covered_words = aggregate("tiles.words", lit(0), lambda acc, length: acc + length)
    return (
        rows.mapInArrow(tile_fn, f"{passthrough_schema.toDDL()}, {tiles_ddl}")
        .filter(covered_words >= col("needed"))
        .select(
            "key",
            col("item.doc_id").alias("item_id"),
            (covered_words / col("length")).alias("coverage"),
            "tiles",
        )
    )


def greedy_tiles(
    item: np.ndarray, text: np.ndarray, min_match: int
) -> list[tuple[int, int, int]]:
    """Tile two hash sequences and return ``(item_start, text_start, length)`` for each tile.

    Uses Karp-Rabin hashes and a binary search on match length to avoid quadratic time on
    repetitive input.
    """
    hashes = [RollingHash(item), RollingHash(text)]
    marks = [np.zeros(len(item), bool), np.zeros(len(text), bool)]

    def hash_unmarked(side: int, length: int) -> tuple[np.ndarray, np.ndarray]:
        marked_counts = np.concatenate([[0], marks[side].cumsum()])
        starts = np.flatnonzero(marked_counts[length:] == marked_counts[:-length])
        return starts, hashes[side].of(starts, starts + length)

    def find_shared_hashes(length: int) -> np.ndarray:
        return np.intersect1d(hash_unmarked(0, length)[1], hash_unmarked(1, length)[1])

    tiles, max_len = [], min(len(item), len(text))
    while max_len >= min_match and len(find_shared_hashes(min_match)):
        min_len = max_len if len(find_shared_hashes(max_len)) else min_match
        while min_len < max_len:
            mid = (min_len + max_len + 1) // 2
            min_len, max_len = (
                (mid, max_len) if len(find_shared_hashes(mid)) else (min_len, mid - 1)
            )
        (item_starts, item_hashes), (text_starts, text_hashes) = (
            hash_unmarked(n, max_len) for n in (0, 1)
        )
        starts_by_hash = {
            h: iter(text_starts[text_hashes == h]) for h in find_shared_hashes(max_len)
        }
        for item_start, item_hash in zip(item_starts, item_hashes):
            item_span = slice(item_start, item_start + max_len)
            for text_start in (
                () if marks[0][item_span].any() else starts_by_hash.get(item_hash, ())
            ):
                text_span = slice(text_start, text_start + max_len)
                if not marks[1][text_span].any() and np.array_equal(
                    item[item_span], text[text_span]
                ):
                    marks[0][item_span] = marks[1][text_span] = True
                    tiles.append((int(item_start), int(text_start), max_len))
                    break
        max_len -= 1
    return sorted(tiles)


def _prepare_benchmark_items(
    benchmark: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    def hash_words_and_seeds(texts):
        words = Words(texts)
        starts, seeds = _hash_seeds(words, min_match)
        return _to_list_array(words.hashes, words.first), _to_list_array(
            seeds, starts.searchsorted(words.first)
        )

    texts = benchmark.select(col("item_id").alias("doc_id"), "text").distinct()
    schema = "words array<long>, seeds array<long>"
    items = map_texts(
        texts, hash_words_and_seeds, schema, [document_key().alias("item")]
    )
    required_words = ceil(F.round(F.size("words") * min_coverage, 9)).cast("int")
    return items.filter("size(seeds) > 0").withColumn(
        "needed", greatest(required_words, lit(1))
    )


def _build_seed_filter(items: DataFrame) -> Broadcast:
    """Broadcast a bitmap indexed by each seed's leading bits. False positives only cost time."""
    bit = shiftrightunsigned("seed", 64 - _FILTER_BITS).alias("bit")
    bits = items.select(explode("seeds").alias("seed")).select(bit)
    blocks = bits.groupBy(shiftright("bit", 6)).agg(
        expr("bit_or(shiftleft(1L, int(bit & 63)))")
    )
    indices, masks = blocks.toArrow().columns
    bitmap = np.zeros(1 << _FILTER_BITS - 6, np.int64)
    bitmap[indices.to_numpy()] = masks.to_numpy()
    return items.sparkSession.sparkContext.broadcast(bitmap)


def _prune_common_seeds(items: DataFrame, min_match: int) -> DataFrame:
    """Drop each item's most frequent seeds, as long as together they cover too few words for a leak.

    Every leak must still match one of the remaining seeds. Pruning stops a prefix shared by many
    items from pairing all of them with every document that contains it.
    """
    seeds = items.select("item", "needed", posexplode("seeds").alias("index", "seed"))
    seed_counts = with_group_totals(seeds, ["seed"], "item", {"uses": (F.sum, lit(1))})
    sorted_seeds = sort_array(collect_list(struct("index", "uses", "seed")))
    seeds_by_item = seed_counts.groupBy("item", "needed").agg(
        sorted_seeds.alias("seeds")
    )

    def get_max_seed_count(word_index):
        first_seed = greatest(word_index - min_match + 1, lit(0))
        return array_max(
            F.slice("seeds", first_seed + 1, word_index - first_seed + 1)["uses"]
        )

    max_counts = transform(
        sequence(lit(0), F.size("seeds") + min_match - 2), get_max_seed_count
    )
    threshold = sort_array(max_counts, asc=False)[col("needed") - 1]
    with_threshold = seeds_by_item.select("item", threshold.alias("limit"), "seeds")
    exploded_seeds = with_threshold.select("item", "limit", inline("seeds"))
    return exploded_seeds.filter("uses <= limit").select("seed", "item")


def _extract_excerpts(
    texts: list[str], seed_filter: Broadcast, min_match: int
) -> list[pa.ListArray]:
    """Keep only the words covered by seeds that pass the filter, as no others can be in a tile.

    The word after each retained run becomes a zero sentinel, which never matches and separates runs.
    """
    words = Words(texts)
    starts, seeds = _hash_seeds(words, min_match)
    bits = (seeds >> np.uint64(64 - _FILTER_BITS)).view(np.int64)
    is_hit = seed_filter.value[bits >> 6] >> (bits & 63) & 1 == 1
    is_covered = np.zeros(len(words.hashes), bool)
    is_covered[(starts[is_hit, None] + np.arange(min_match)).ravel()] = True
    selected = np.flatnonzero(is_covered | words.neighbours(is_covered, -1))
    columns = [words.hashes[selected] * is_covered[selected], *words.spans(selected)]
    hits = _to_list_array(seeds[is_hit], starts[is_hit].searchsorted(words.first))
    return [
        hits,
        *(
            _to_list_array(column, selected.searchsorted(words.first))
            for column in columns
        ),
    ]


@dataclass(frozen=True)
class _Excerpt:
    """Hashes and start and end offsets of the document words that may be part of a tile."""

    words: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    min_match: int

    def tiles(self, item: np.ndarray) -> list[tuple[int, ...]]:
        """Tile an item against only the words covered by shared seeds, with zeros separating runs."""
        seeds, seed_starts = self._index
        item_seeds = np.unique(self._seeds_of(item))
        ranges = zip(
            seeds.searchsorted(item_seeds), seeds.searchsorted(item_seeds, "right")
        )
        shared_starts = np.concatenate([seed_starts[low:high] for low, high in ranges])
        covered = np.unique(shared_starts[:, None] + np.arange(self.min_match))
        gaps = np.flatnonzero(np.diff(covered) > 1) + 1
        words = np.insert(self.words[covered], gaps, 0)
        positions = np.insert(covered, gaps, 0)
        return [
            (
                self.starts[positions[start]],
                self.ends[positions[start + size - 1]],
                item_start,
                size,
            )
            for item_start, start, size in greedy_tiles(
                item.view(np.uint64), words.view(np.uint64), self.min_match
            )
        ]

    @cached_property
    def _index(self) -> tuple[np.ndarray, np.ndarray]:
        """The sorted seed hashes and the index of each seed's first word."""
        seeds = self._seeds_of(self.words)
        seed_starts = seeds.argsort()
        return seeds[seed_starts], seed_starts

    def _seeds_of(self, words: np.ndarray) -> np.ndarray:
        seed_starts = np.arange(len(words) - self.min_match + 1)
        return RollingHash(words.view(np.uint64)).of(
            seed_starts, seed_starts + self.min_match
        )


def _tile_pairs(
    batches: Iterator[pa.RecordBatch], carried: list[str], min_match: int
) -> Iterator[pa.RecordBatch]:
    """Tile each item row against the preceding excerpt row, which may be in an earlier batch."""
    excerpt = None
    for batch in batches:
        tilings = []
        for item, *excerpt_fields in zip(
            *(batch[name] for name in ("words", "excerpt", "starts", "ends"))
        ):
            if item.is_valid:
                tilings.append(excerpt.tiles(item.values.to_numpy()))
            else:
                excerpt = _Excerpt(
                    *(field.values.to_numpy() for field in excerpt_fields), min_match
                )
        items = batch.select(carried).filter(batch["words"].is_valid())
        yield items.append_column("tiles", pa.array(tilings, pa.list_(_TILE)))


def _hash_seeds(words: Words, min_match: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of every n-gram of ``min_match`` words within a single text."""
    starts = np.arange(len(words.hashes))
    starts = starts[starts + min_match <= words.first[words.owner + 1]]
    return starts, RollingHash(words.hashes).of(starts, starts + min_match)


def _to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values.view(np.int64))
