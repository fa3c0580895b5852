"""Toxicity scores: held-out accuracy on made-up texts, and odd rows.  All texts are invented for these tests."""

import random

import numpy as np

from headcount.llm.toxicity import VOTERS, LabelModel, score_toxicity

DOCUMENTS, LABELS = "doc_id bigint, text string, score int", "doc_id bigint, toxic int, text string"


def corpus(n, seed=1):
    """(id, text, toxic): toxic texts hold listed insults, or invented words that share their beginning."""
    rng, rows = random.Random(seed), []
    plain = [f"{a}{b}" for a in ("mar", "tol", "vin", "ser", "cal") for b in ("en", "osta", "ig", "u", "erat", "ik")]
    for i in range(n):
        toxic = rng.random() < 0.2
        words = [rng.choice(plain) for _ in range(rng.randint(5, 60))]
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(["Idiot!", "worthless", "grumpf" + rng.choice(["en", "ig", "ost", "ulat", ""])])
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_held_out_documents_are_told_apart(spark):
    rows = corpus(1500)
    labels = [(i, y if i % 50 else 1 - y, "") for i, _, y in rows if i % 3]  # every fiftieth label is wrong
    found = {r.doc_id: r.score for r in score_toxicity(
        spark.createDataFrame([(i, t, 9) for i, t, _ in rows], DOCUMENTS).repartition(3), spark.createDataFrame(labels, LABELS)).collect()}
    assert len(found) == len(rows) and all(0 <= s <= 1 for s in found.values())
    held_out = [(found[i] >= 0.5, y) for i, _, y in rows if i % 3 == 0]
    assert np.mean([a == b for a, b in held_out]) > 0.98
    assert np.mean([a for a, b in held_out if b]) > 0.95


def test_listed_words_decide_without_labels(spark):
    rows = [(i, t, 0) for i, t, _ in corpus(100)] + [(200, "you idiot, you pathetic worthless moron", 0), (201, None, 0), (202, "", 0), (None, "a kind note", 0), (202, "", 0)]
    found = score_toxicity(spark.createDataFrame(rows, DOCUMENTS), spark.createDataFrame([(7, None, ""), (8, 1, ""), (8, 0, "")], LABELS)).collect()
    scores = {r.doc_id: r.score for r in found}
    assert len(found) == len(rows) and scores[200] > 0.5 > max(scores[201], scores[202], scores[None])


def test_no_documents(spark):
    assert score_toxicity(spark.createDataFrame([], DOCUMENTS), spark.createDataFrame([], LABELS)).collect() == []


def test_label_model_counts_voters_that_copy_each_other_once():
    """Two voters that always agree are worth as much as one of them."""
    rng = np.random.default_rng(2)
    truth = rng.random(20_000) < 0.3
    votes = np.zeros((len(truth), len(VOTERS)), int)
    votes[:, 0] = rng.random(len(truth)) < np.where(truth, 0.6, 0.2)
    votes[:, 1] = votes[:, 0]
    votes[:, 2] = rng.random(len(truth)) < np.where(truth, 0.5, 0.05)
    stats = np.array([votes[truth == y].T @ votes[truth == y] for y in (0, 1)], float)
    model = LabelModel(stats, np.array([(~truth).sum(), truth.sum()], float))
    row = np.zeros((1, len(VOTERS)), int)
    row[0, :2] = 1
    assert abs(model.posterior(row, np.array([-1]))[0] - truth[votes[:, 0] == 1].mean()) < 0.05
