"""Tests for template-based line removal, using synthetic boilerplate and exact line frequencies."""

from collections import Counter

from riskloom.llm import queries
from riskloom.llm.line_templates import MIN_DOCUMENTS, remove_recurring_lines
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents, generate_text
from tests.support import get_data_dir, read_arrow


def test_removes_only_template_lines(spark):
    rows = []
    expected = Counter((doc_id, text or "", ()) for doc_id, text in EDGE_CASE_ROWS)
    for n in range(12):
        name = generate_text(n, 1)
        lines = [
            (generate_text(100 + n, 30), False),
            ("All rights reserved." + " " * n, True),
            (f"Page {n} of {n * 7}, printed\t2024-01-{n}", True),
            (f"Posted by {name} in the general forum", True),
            (f"Posted by {generate_text(200 + n, 5)}", False),
            ("", False),
            (f"{n} {n + 1} {n + 2}", False),
            ("404", True),
            (f"Only in {'four' if n < 4 else generate_text(300 + n, n)}", False),
            (f"Just five of {'them' if n < 5 else generate_text(400 + n, n)}", n < 5),
            *[(f"{name} echo within one document", False)] * 6,
        ]
        rows.append((n, "\n".join(line for line, _ in lines)))
        dropped_indices = tuple(
            i for i, (_, should_drop) in enumerate(lines) if should_drop
        )
        expected[
            n,
            "\n".join(line for line, should_drop in lines if not should_drop),
            dropped_indices,
        ] += 1
    rows += [(None, "All rights reserved."), *[(50, "One row many times")] * 6]
    expected.update([(None, "", (0,)), *[(50, "One row many times", ())] * 6])

    actual = remove_recurring_lines(
        create_documents(spark, rows + EDGE_CASE_ROWS)
    ).collect()
    assert (
        Counter((row.doc_id, row.text, tuple(row.dropped_lines)) for row in actual)
        == expected
    )


def test_removes_templates_with_skewed_leaves_and_broadcast_disabled(
    spark, monkeypatch
):
    monkeypatch.setattr("riskloom.llm.skew.MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr("riskloom.llm.line_templates.LINES_PER_LANE", 2)
    rows = [
        (n, f"Sent from the desk of {generate_text(n, 1)}\n{generate_text(-n, 9)}")
        for n in range(1, 300)
    ]
    actual = (
        remove_recurring_lines(create_documents(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    assert dict(actual) == {n: generate_text(-n, 9) for n, _ in rows}


def test_empty_input_returns_no_rows(spark):
    assert remove_recurring_lines(create_documents(spark, [])).count() == 0


def test_query_drops_all_frequent_lines_and_few_unique_lines(spark):
    data_dir = get_data_dir("sf0.01")
    lines_by_doc = {
        row["doc_id"]: row["text"].split("\n")
        for row in read_arrow(data_dir, "documents").to_pylist()
    }
    doc_frequency = Counter(
        line for lines in lines_by_doc.values() for line in set(lines)
    )
    actual = queries.documents_without_boilerplate(spark, data_dir).collect()
    unique_dropped = 0
    assert len(actual) == len(lines_by_doc)
    for row in actual:
        lines = lines_by_doc[row.doc_id]
        retained_lines = [
            line for i, line in enumerate(lines) if i not in row.dropped_lines
        ]
        assert (row.text, row.lines) == ("\n".join(retained_lines), len(lines))
        assert all(
            doc_frequency[line] < MIN_DOCUMENTS
            for line in retained_lines
            if line.strip()
        )
        unique_dropped += sum(doc_frequency[lines[i]] == 1 for i in row.dropped_lines)
    assert unique_dropped < 0.02 * len(doc_frequency)
