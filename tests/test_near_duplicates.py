"""Near-duplicate answers against an all-pairs brute force on built rows."""

import itertools
import random

from hanprep.plans.generation_log import near_duplicates


def _calls(spark, texts):
    rows = []
    for i, (qid, text) in enumerate(texts):
        rows.append((i, 1, "v3", qid, 1, i, 0, "answer", 1, "ok", text))
    return spark.createDataFrame(
        rows, "call_id long, run_id long, job string, qid long, level int, sample_idx int, "
              "round int, stage string, attempt int, status string, reply string")


def test_recall_and_precision(spark):
    rng = random.Random(3)
    vocab = [f"w{i}" for i in range(400)]
    texts = []
    for qid in range(4):
        for _ in range(30):
            base = rng.sample(vocab, 20)
            texts.append((qid, " ".join(base)))
            variant = base[:]
            for _ in range(rng.choice([0, 1, 2, 4])):
                variant[rng.randrange(20)] = rng.choice(vocab)
            texts.append((qid, " ".join(variant) + rng.choice(["", " "])))
    got = {(r.qid, r.text_a, r.text_b) for r in near_duplicates(_calls(spark, texts)).collect()}
    truth = set()
    by_q = {}
    for qid, t in texts:
        by_q.setdefault(qid, set()).add(t.strip())
    for qid, ts in by_q.items():
        for a, b in itertools.combinations(sorted(ts), 2):
            sa, sb = set(a.split()), set(b.split())
            if len(sa & sb) / len(sa | sb) >= 0.8:
                truth.add((qid, a, b))
    assert truth, "the built rows must contain near duplicates"
    assert got <= truth
    assert len(got) >= 0.95 * len(truth)
