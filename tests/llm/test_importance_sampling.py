"""Importance resampling against a version that hashes every feature by itself."""

import hashlib
import math
import random
import re
import zlib

import pyarrow as pa

from headcount.llm.importance_sampling import BUCKETS, HeadVocabulary, resample

SCHEMA = "doc_id bigint, text string, rank int"  # the last column has the name of a result


def features(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    return len(words), [zlib.crc32(f.encode()) % BUCKETS for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def texts(n, seed):
    rng = random.Random(seed)
    words = ["the", "The", "cat", "Été", "ÉTÉ", "naïve", "x" * 63, "y" * 64, "z" * 200, "a-b", "1,5", "\x00", "..", "\n", "日本語", *(f"w{i}" for i in range(80))]
    return [" ".join(rng.choice(words) for _ in range(rng.randint(0, 60))) for _ in range(n)]


def test_features_are_the_same_with_any_vocabulary():
    rows = texts(80, 1) + ["", " ", "...", "one"]
    for head in ([], ["the", "cat"], ["w1", "日本語", "été", "the", "x" * 63]):
        buckets, owner, words = HeadVocabulary(head).features(pa.array(rows, pa.large_string()))
        for i, text in enumerate(rows):
            n, wanted = features(text)
            assert words[i] == n and sorted(buckets[owner == i].tolist()) == sorted(wanted)


def test_draw_equals_brute_force(spark):
    rows = [(i, t, 1) for i, t in enumerate(texts(150, 2))] + [(500, None, 1), (501, "", 2), (None, texts(1, 3)[0] * 3, None)]
    target = texts(20, 4) + [None]
    found = resample(spark.createDataFrame(rows, SCHEMA).repartition(4), spark.createDataFrame([(t,) for t in target], "text string")).collect()
    s, t = [0] * BUCKETS, [0] * BUCKETS
    for counts, many in ((s, [x for _, x, _ in rows]), (t, target)):
        for text in many:
            for b in features(text)[1]:
                counts[b] += 1
    gain = [math.floor(1000 * math.log((y + 1) * (sum(s) + BUCKETS) / ((x + 1) * (sum(t) + BUCKETS)))) for x, y in zip(s, t)]
    wanted, eligible = {}, []
    for i, text, _ in rows:
        n, f = features(text)
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        h = None if i is None else int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = None if i is None else weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        wanted[i] = [len(f), weight, score, None]
        if n >= 20 and i is not None:
            eligible.append((-score, i))
    for place, (_, i) in enumerate(sorted(eligible)[:25 * len(eligible) // 100], 1):
        wanted[i][3] = place
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in found} == wanted


def test_nothing_to_draw(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert resample(none, none).collect() == []
    same = spark.createDataFrame([(1, "a b " * 20, 0)] * 8, SCHEMA)
    assert sorted(r["rank"] for r in resample(same, none).collect() if r["rank"]) == [1, 2]
