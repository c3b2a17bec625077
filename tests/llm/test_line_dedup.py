"""Shared lines in texts that consist mostly of them."""

from starhouse.llm.line_dedup import drop_boilerplate


def test_texts_of_mostly_shared_lines_lose_them(spark):
    shared = "\n".join(f"a long line number {k} that all sites share" for k in range(9))
    rows = [(i, f"{shared}\nown {i}", f"site{i}") for i in range(6)] + [(6, f"{shared}\n\n", "site6")]
    got = {r.doc_id: (r.text, r.n_removed_lines) for r in drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got == {i: (f"own {i}", 9) for i in range(6)} | {6: (f"{shared}\n\n", 0)}
