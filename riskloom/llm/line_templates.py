"""Remove boilerplate lines with a fixed-depth template tree (based on He et al., 2017).

Lines are tokenized on whitespace, and any token containing a digit is treated as a variable field.
The tree branches first on token count and then on the leading tokens. Within a leaf, tokens that are
rare at their position are also treated as variables, and the remaining tokens form the line's
template. Templates are mined from aggregate counts rather than sequentially, so the result does not
depend on line order. Everything runs in the JVM, and only lines in frequent leaves are exploded
into tokens.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    first,
    greatest,
    lit,
    pmod,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
)

from riskloom.llm.documents import document_key, text_or_empty
from riskloom.llm.skew import broadcast_or_salted_join, with_group_totals
from riskloom.workspace import materialise

MIN_DOCUMENTS = 5
LEADING_TOKENS = 2
MIN_CONSTANT_FRACTION = 0.7
WILDCARD = "<*>"
LINES_PER_LANE = 1_000

_LINE_KEYS = ["leaf", "wording"]
_SALTED_KEYS = ["leaf", "lane"]


def remove_recurring_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    leading_tokens: int = LEADING_TOKENS,
    min_constant_fraction: float = MIN_CONSTANT_FRACTION,
) -> DataFrame:
    """Drop every line whose template occurs in at least ``min_documents`` documents.

    For each row, returns ``doc_id``, the remaining ``text``, the original number of ``lines`` and
    the zero-based positions of the ``dropped_lines``. See ``find_recurring_lines`` for the rules.
    Deduplicate documents first, or a text with ``min_documents`` copies is treated as all boilerplate.
    """
    recurring = find_recurring_lines(
        docs, min_documents, leading_tokens, min_constant_fraction
    )
    dropped = recurring.groupBy("key").agg(
        sort_array(collect_set("position")).alias("dropped")
    )
    joined = docs.select(document_key(), text_or_empty()).join(dropped, "key", "left")
    annotated = joined.select(
        "key.doc_id",
        split("text", "\n").alias("lines"),
        coalesce("dropped", array().cast("array<int>")).alias("dropped_lines"),
    )
    retained_positions = array_except(
        sequence(lit(0), size("lines") - 1), "dropped_lines"
    )
    text = array_join(
        transform(retained_positions, lambda position: col("lines")[position]), "\n"
    )
    return annotated.select(
        "doc_id", text.alias("text"), size("lines").alias("lines"), "dropped_lines"
    )


def find_recurring_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    leading_tokens: int = LEADING_TOKENS,
    min_constant_fraction: float = MIN_CONSTANT_FRACTION,
) -> DataFrame:
    """Return the ``key``, ``position``, ``template`` id and ``documents`` count of each recurring line.

    A template retains at least ``min_constant_fraction`` of a line's digit-free tokens. Blank lines
    are ignored, and a line in which every token contains a digit is matched without masking. Each
    document counts once per template, regardless of repeated lines or duplicate rows.
    """
    lines = _parse_lines(docs, leading_tokens)
    frequent_leaves = (
        lines.groupBy("leaf").count().filter(col("count") >= min_documents)
    )
    candidates = materialise(
        broadcast_or_salted_join(lines, frequent_leaves, ["leaf"], "key"), "lines"
    )
    templates = _mine_templates(candidates, min_documents, min_constant_fraction)
    matched = broadcast_or_salted_join(
        candidates.drop("masked"), templates, _LINE_KEYS, "key"
    )
    occurrences = matched.groupBy("key", "leaf", "template").agg(
        collect_set("position").alias("places")
    )
    aggregates = {"documents": (F.sum, lit(1))}
    counts = with_group_totals(
        materialise(occurrences, "templates"), ["leaf", "template"], "key", aggregates
    )
    return counts.filter(col("documents") >= min_documents).select(
        "key", explode("places").alias("position"), "template", "documents"
    )


def _parse_lines(docs: DataFrame, leading_tokens: int) -> DataFrame:
    """Return each non-blank line's ``masked`` text, ``leaf`` id and masked text hash (``wording``)."""
    exploded = posexplode(split(text_or_empty(), "\n")).alias("position", "line")
    line = col("line")
    normalized = trim(regexp_replace(line, r"\s+", " "))
    masked = (
        when(~line.contains("  ") & ~line.rlike(r"[0-9\t-\r]"), trim(line))
        .when(~line.rlike(r"(?<!\S)[^\s0-9]++(?!\S)"), normalized)
        .otherwise(regexp_replace(normalized, r"(?<!\S)[^\s0-9]*+[0-9]\S*", WILDCARD))
    )
    lines = (
        docs.select(document_key(), text_or_empty())
        .select("key", exploded)
        .filter(line.rlike(r"\S"))
    )
    tree_path = size(split("masked", " ")), substring_index(
        "masked", " ", leading_tokens
    )
    return lines.select("key", "position", masked.alias("masked")).withColumns(
        {"leaf": xxhash64(*tree_path), "wording": xxhash64("masked")}
    )


def _mine_templates(
    lines: DataFrame, min_documents: int, min_constant_fraction: float
) -> DataFrame:
    """Assign a ``template`` id to each distinct masked line that has enough frequent tokens.

    A token's support is the sum of ``uses`` over the lines in its leaf with that token at the same
    position. A template takes tokens in descending order of support until it reaches
    ``min_constant_fraction``, including any tied with the last one.

    Each leaf's distinct lines are salted into buckets of bounded size (``lane``). Tokens are
    pre-aggregated per bucket, and only these partial counts are summed across buckets and propagated
    back to the lines.
    """
    unique_lines = materialise(
        _distinct_lines(lines, min_constant_fraction), "wordings"
    )
    slot = explode("slots").alias("slot")
    by_salt = (
        unique_lines.repartition(*_SALTED_KEYS)
        .select(*_SALTED_KEYS, "uses", slot)
        .groupBy(*_SALTED_KEYS, "slot")
    )
    support = F.sum("uses").over(Window.partitionBy("slot")).alias("support")
    frequent_tokens = (
        by_salt.agg(F.sum("uses").alias("uses"))
        .select(*_SALTED_KEYS, array("slot").alias("slots"), support)
        .filter(col("support") >= min_documents)
    )
    ranked = (
        unique_lines.unionByName(frequent_tokens, allowMissingColumns=True)
        .repartition(*_SALTED_KEYS)
        .select(*_SALTED_KEYS, "wording", "needed", "support", slot)
        .withColumn(
            "support", F.max("support").over(Window.partitionBy(*_SALTED_KEYS, "slot"))
        )
        .dropna(subset=["wording", "support"])
        .groupBy(*_SALTED_KEYS, "wording", "needed")
        .agg(
            sort_array(collect_list(struct("support", "slot")), asc=False).alias(
                "slots"
            )
        )
        .filter(size("slots") >= col("needed"))
    )
    min_support = col("slots")[col("needed") - 1]["support"]
    constants = F.filter("slots", lambda token: token["support"] >= min_support)
    return ranked.select(*_LINE_KEYS, xxhash64(constants).alias("template"))


def _distinct_lines(lines: DataFrame, min_constant_fraction: float) -> DataFrame:
    """Deduplicate masked lines and compute the columns used for template mining.

    ``uses`` is the line's document count, ``slots`` holds position-specific hashes of its non-wildcard
    tokens, and ``needed`` is the minimum number of those tokens that a template must retain.
    """
    salt = pmod("wording", ceil(col("count") / LINES_PER_LANE)).alias("lane")
    unique_lines = lines.groupBy(*_LINE_KEYS, salt).agg(
        count_distinct("key").alias("uses"), split(first("masked"), " ").alias("tokens")
    )
    num_literals = size(array_remove("tokens", WILDCARD))
    min_tokens = greatest(
        ceil(F.round(num_literals * min_constant_fraction, 9)), lit(1)
    ).cast("int")
    slots = transform(
        "tokens", lambda token, n: when(token != WILDCARD, xxhash64("leaf", n, token))
    )
    return unique_lines.withColumns(
        {"needed": min_tokens, "slots": array_compact(slots)}
    ).drop("tokens")
