"""The registered score sees two words of context."""

import random
from collections import Counter
from math import log

import pytest

from starhouse.llm import language_score
from starhouse.llm.language_score import language_score_job


@pytest.mark.parametrize("blocks", [1, 7])
def test_scores_use_runs_of_three_words(spark, tmp_path, monkeypatch, blocks):
    rng = random.Random(5)
    stock = [f"w{k}" for k in range(200)]
    texts = [rng.choices(stock, [1 / (k + 1) for k in range(200)], k=rng.randint(1, 60)) for _ in range(80)]
    if blocks > 1:
        monkeypatch.setattr(language_score, "BLOCK_CHARS", sum(len(" ".join(t)) for t in texts) // blocks)
        monkeypatch.setattr(language_score, "SLICE_CHARS", 2000)
    spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    seen = Counter(tuple(t[k : k + n]) for t in texts for n in (1, 2, 3) for k in range(len(t) - n + 1))
    total = sum(map(len, texts))

    def score(run):
        if len(run) == 1:
            return log(seen[run] / total)
        return log(seen[run] / seen[run[:-1]]) if seen[run] > 1 else log(0.4) + score(run[1:])

    for r in language_score_job(spark, str(tmp_path)).collect():
        t = texts[r.doc_id]
        assert r.log_score == pytest.approx(sum(score(tuple(t[max(0, k - 2) : k + 1])) for k in range(len(t))))
