"""Short notices of three sentences that several documents hold."""

from starhouse.llm.sentence_dedup import sentence_dedup


def test_short_runs_of_three_sentences_go(spark):
    notices = ["All rights reserved. Do not copy. Ask us first.", "The shop opens at nine on weekdays. It closes at five in winter. Call ahead on public holidays please."]
    rows = [(i, f"Page {i} starts with words that only it has.\n{notices[i % 2]}\nIt ends in way {i} too.") for i in range(6)]
    got = {r.doc_id: (r.text.split("\n"), r.n_removed_words) for r in sentence_dedup(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: ([f"Page {i} starts with words that only it has.", "", f"It ends in way {i} too."], len(notices[i % 2].split())) for i in range(2, 6)}
