"""Test exact deduplication against Python and SQL reference implementations."""

from collections import Counter, defaultdict

from riskloom.llm import queries, queries_sql
from riskloom.llm.block_naming import exact_duplicate_groups
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents
from tests.support import assert_matches_sql, get_data_dir


def expected_groups(rows, fold=bytes.lower):
    ids_by_text = defaultdict(list)
    for doc_id, text in {(doc_id, text or "") for doc_id, text in rows}:
        ids_by_text[fold(text.encode())].append(doc_id)
    keep_ids = {
        text: max(ids, key=lambda n: (n is not None, n))
        for text, ids in ids_by_text.items()
    }
    return Counter(
        (n, keep_ids[t], len(ids), n == keep_ids[t])
        for t, ids in ids_by_text.items()
        for n in ids
    )


def collect_groups(df):
    return Counter(
        map(tuple, df.select("doc_id", "keep_id", "group_size", "kept").collect())
    )


def test_distinguishes_texts_with_shared_blocks_and_deduplicates_hot_key(spark):
    texts = [
        "abcd",
        "abcdabcd",
        "abcdabc",
        "abcdefgh",
        "efghabcd",
        "abcdefghi",
        "ABCDefghI",
        "abcd ",
    ]
    texts += [
        "éÉ",
        "éé",
        "Éé",
        "aéÉ",
        "AéÉ",
        "abcd" * 3,
        "abcd" * 4,
        "abcd" * 4 + "\x00",
    ]
    rows = [
        *enumerate(texts),
        *((n, "abcdEFGHij") for n in range(100, 1000)),
        (None, "ABCD"),
    ]
    groups = exact_duplicate_groups(create_documents(spark, rows), block_bytes=4)
    assert collect_groups(groups) == expected_groups(rows)


def test_case_sensitive_grouping_handles_edge_cases(spark):
    long_text = EDGE_CASE_ROWS[3][1]
    rows = [
        *EDGE_CASE_ROWS,
        (1, long_text),
        (2, long_text[:-1] + "!"),
        (3, "Case"),
        (4, "case"),
    ]
    groups = exact_duplicate_groups(
        create_documents(spark, rows), ignore_case=False, block_bytes=1 << 17
    )
    assert collect_groups(groups) == expected_groups(rows, fold=bytes)


def test_empty_input_returns_no_groups(spark):
    assert exact_duplicate_groups(create_documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark):
    folder = get_data_dir("sf0.001")
    result = queries.exact_duplicates(spark, folder)
    assert_matches_sql(result, queries_sql.EXACT_DUPLICATE_GROUPS, folder)
