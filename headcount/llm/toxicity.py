"""Toxicity scores by weak supervision.

Many weak voters read every document: lists of insults, patterns of hostile writing, and lists of words and word
beginnings that are clearly more usual in documents labelled toxic.  A generative model of the votes estimates
how reliable each voter is and which voters depend on each other, from documents with and without labels.  Its
posterior labels train a linear classifier, which scores all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headcount.llm.importance_sampling import split_words, word_crcs
from headcount.llm.memory import releasing
from headcount.llm.words import groups
from headcount.session import scratch_path

#: Words that insult or demean, in English, German, French and Spanish.
LEXICONS = {
    "insult": """
        asshole bastard bitch clown coward creep fool idiot idiots imbecile jerk liar loser losers moron morons
        arschloch depp dummkopf idioten lügner schwachkopf trottel versager
        connard connasse crétin débile imbécile menteur salaud
        cabrón estúpida estúpido gilipollas idiota imbécil mentiroso tonto""",
    "contempt": """
        dumb disgusting garbage hate pathetic scum stupid trash ugly useless vermin vile worthless
        abschaum dumm ekelhaft erbärmlich hässlich müll nutzlos widerlich wertlos
        dégoûtant minable moche nul ordure pourri stupide
        asco asqueroso basura escoria inútil patético repugnante""",
    "profanity": """
        bullshit crap damn fuck fucking shit scheiße verdammt verpiss merde putain joder mierda puta""",
}
#: Hostile writing that no single word gives away; the texts are in lower case, except for the first.
PATTERNS = {
    "shouting": r"\b[A-Z]{3,}(?:[^\w\n]+[A-Z]{3,}){3,}",
    "dismissal": r"\b(?:shut up|get lost|go away|drop dead|halt die klappe|hau ab|ta gueule|casse[- ]toi|cállate|vete a la)\b",
    "threat": r"\b(?:i will|i'll|we will|gonna) (?:kill|hurt|destroy|beat|find) you\b",
    "masked": r"\b[a-z][*@#$]{2,}[a-z]",
}
#: Beginnings of words that are counted besides whole words, in characters.
BEGINNINGS = (4, 5, 6)
#: Words and beginnings are counted by hash in this many slots, whatever the size of the corpus.
SLOTS = 1 << 20
#: Learned terms that are used at most; those that labels speak for most strongly come first.
TERMS = 4096
#: Learned terms are dealt into lists of like reliability, which vote by themselves: a list begins at this
#: share of toxic rows, where two more clean rows are assumed than were seen.
LISTS = (0.7, 0.85, 0.95)
#: Words are learned from about this many labelled documents, chosen by a hash of their ids.  Every task gets their
#: labels, so texts never have to be moved to where their labels are.
LABELLED_DOCUMENTS = 250_000
#: How often a label is taken to be right, how much a document without one counts where there are some, and rounds
#: of the label model.
LABEL_TRUST, UNLABELLED, ROUNDS = 0.97, 0.1, 5

VOTERS = [*LEXICONS, *PATTERNS, *(f"learned-{share}" for share in LISTS), "silence"]
_LISTED = [(pa.array(sorted(set(words.split())), pa.large_string())) for words in LEXICONS.values()]


def _terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """(distinct words, slots by kind of term and word, and each text and word that stands in it once).

    Slots are -1 for words that are no longer than the beginning.
    """
    words, at, offsets = split_words(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    both = np.unique(owner * len(words) + at)
    length = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    slots = np.full((1 + len(BEGINNINGS), len(words)), -1, np.int64)
    slots[0] = _word_slots(words)
    for kind, k in enumerate(BEGINNINGS, 1):
        slots[kind] = np.where(length >= k, (word_crcs(pc.utf8_slice_codeunits(words, 0, k)) % SLOTS).astype(np.int64), -1)
    return words, slots, both // max(len(words), 1), both % max(len(words), 1)


def _word_slots(words: pa.Array) -> np.ndarray:
    """Slots of whole words, which must not meet beginnings with the same letters."""
    return ((word_crcs(words) ^ np.uint32(0x5BD1E995)) % SLOTS).astype(np.int64)


def learn_terms(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The slots of words and beginnings most of whose rows in ``labelled`` (text, toxic) are toxic, ascending, with
    the list that each belongs to; and the slots of listed words that are harmless by most labels.

    A term counts if chance would hardly make any of all terms stand out as much.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = np.zeros((2, SLOTS), np.int64), np.zeros(2, np.int64)
        for batch in batches:
            for at, texts in groups(batch.column(0)):
                toxic = batch.column(1).slice(at, len(texts)).to_numpy(zero_copy_only=False).astype(np.int64)
                rows += np.bincount(toxic, minlength=2)
                _, slots, text, word = _terms(pc.utf8_lower(texts))
                both = np.unique(np.concatenate([(text * SLOTS + s[word])[s[word] >= 0] for s in slots]))
                np.add.at(found, (toxic[both // SLOTS], both % SLOTS), 1)
        used = np.flatnonzero(found.any(0))
        yield pa.RecordBatch.from_arrays(  # slot -1 holds the number of rows
            [pa.array(np.append(used, -1)), *(pa.array(np.append(n[used], r)) for n, r in zip(found, rows))], ["slot", "clean", "toxic"])

    listed = np.unique(np.concatenate([_word_slots(words) for words in _LISTED]))
    likely = F.col("toxic") >= LISTS[0] * (F.col("toxic") + F.col("clean") + 2)
    table = (labelled.select("text", "toxic").mapInArrow(releasing(count), "slot bigint, clean bigint, toxic bigint")
             .groupBy("slot").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
             .where(likely | (F.col("slot") < 0) | F.col("slot").isin(listed.tolist())).toArrow())
    slot, clean, toxic = (table.column(c).to_numpy() for c in ("slot", "clean", "toxic"))
    rows = slot < 0
    if not clean[rows].any() or not toxic[rows].any():
        return np.empty((2, 0), np.int64), np.empty(0, np.int64)
    rate = toxic[rows][0] / (toxic[rows][0] + clean[rows][0])
    slot, clean, toxic = slot[~rows], clean[~rows], toxic[~rows]
    share, sure = toxic / (toxic + clean), toxic / (toxic + clean + 2)
    evidence = toxic * np.log(np.maximum(share, 1e-12) / rate) + clean * np.log(np.maximum(1 - share, 1e-12) / (1 - rate))
    kept = np.flatnonzero((sure >= LISTS[0]) & (share > rate) & (evidence > np.log(SLOTS)))
    kept = kept[np.lexsort((slot[kept], -evidence[kept]))][:TERMS]
    kept = kept[np.argsort(slot[kept])]
    return np.stack([slot[kept], np.searchsorted(LISTS, sure[kept], "right") - 1]), np.intersect1d(slot[share < 0.5], listed)


def votes(texts: pa.Array, learned: np.ndarray, harmless: np.ndarray) -> tuple[np.ndarray, list[list[str]]]:
    """Which of VOTERS vote on each text (texts x voters), and the names of the terms and voters found in it."""
    lower = pc.utf8_lower(texts)
    words, slots, text, word = _terms(lower)
    found = np.zeros((len(texts), len(VOTERS)), bool)
    for k, listed in enumerate(_LISTED):
        meant = pc.is_in(words, value_set=listed).to_numpy(zero_copy_only=False) & ~np.isin(slots[0], harmless)
        found[text[meant[word]], k] = True
    for k, (name, pattern) in enumerate(PATTERNS.items(), len(_LISTED)):
        found[:, k] = pc.match_substring_regex(texts if name == "shouting" else lower, pattern).to_numpy(zero_copy_only=False)
    own = len(_LISTED) + len(PATTERNS)
    names = [[VOTERS[k] for k in np.flatnonzero(row)] for row in found[:, :own]]
    known, lists = learned
    for by_word in slots if len(known) else []:
        place = np.searchsorted(known, by_word).clip(0, len(known) - 1)
        hit = (known[place] == by_word)[word]
        for t, k in {*zip(text[hit].tolist(), place[word[hit]].tolist())}:
            found[t, own + lists[k]] = True
            names[t].append(str(known[k]))
    found[:, -1] = ~found.any(1)  # the one voter for clean documents: that nobody else found anything
    return found, [sorted(set(n)) for n in names]


class LabelModel:
    """How much more likely votes are for toxic documents, where each voter depends on the truth and on one other
    voter at most.  A voter that finds nothing abstains: insults in one language say nothing about the others'.

    ``together[y, i, j]`` is how many documents of class y both voters i and j vote on, and ``rows[y]`` how
    many there are.  The voters' dependencies form the tree that explains most of what they share beyond the truth.
    """

    def __init__(self, together: np.ndarray, rows: np.ndarray):
        voters = together.shape[1]
        self.prior = np.log((rows + 1) / (rows.sum() + 2))
        alone = np.einsum("yii->yi", together)
        # Documents of each class by the votes of both voters: [class, own vote, other's vote, voter, other].
        both = np.stack([np.stack([rows[:, None, None] - alone[:, :, None] - alone[:, None] + together, alone[:, None] - together], 1),
                         np.stack([alone[:, :, None] - together, together], 1)], 1) + 0.25
        share = both / both.sum((1, 2), keepdims=True)
        expected = share.sum(1, keepdims=True) * share.sum(2, keepdims=True)
        common = (both * np.log(share / expected)).sum((0, 1, 2))
        self.parent = np.full(voters, -1)
        joined, left = [0], set(range(1, voters))
        while left:
            i, j = max(((i, j) for i in left for j in joined), key=lambda x: common[x])
            if common[i, j] > np.log(rows.sum() + 1):  # less could be chance
                self.parent[i] = j
            joined.append(i)
            left.remove(i)
        chance = lambda n, of: np.log((n + 0.5) / (of + 1))
        self.alone = np.diff(chance(alone, rows[:, None]), axis=0)[0]
        self.given = np.diff(chance(together, alone[:, None]), axis=0)[0]

    def posterior(self, votes: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """The probability that each row of ``votes`` is toxic; ``labels`` are 0, 1, or -1 where there is none."""
        trust = np.log(LABEL_TRUST / (1 - LABEL_TRUST))
        odds = self.prior[1] - self.prior[0] + np.array([-trust, trust, 0])[labels]
        votes = votes.astype(bool)
        for i, j in enumerate(self.parent):
            odds += votes[:, i] * (self.alone[i] if j < 0 else np.where(votes[:, j], self.given[i, j], self.alone[i]))
        return 1 / (1 + np.exp(-odds.clip(-30, 30)))


def _unpacked(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    bits = batch.column("votes").to_numpy()[:, None] >> np.arange(len(VOTERS)) & 1
    return bits, batch.column("label").to_numpy().astype(int)


def fit_label_model(patterns: DataFrame) -> LabelModel:
    """The label model of ``patterns`` (votes, label, rows), by expectation maximisation from the labelled rows.

    Without any labels, it starts from what the listed voters say.
    """
    labelled = not patterns.where("label >= 0").isEmpty()

    def expect(model: LabelModel | None):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            together, rows = np.zeros((2, len(VOTERS), len(VOTERS))), np.zeros(2)
            for batch in batches:
                found, labels = _unpacked(batch)
                weight = batch.column("rows").to_numpy().astype(float)
                if model:
                    toxic = model.posterior(found, labels)
                    weight *= np.where(labels < 0, UNLABELLED if labelled else 1, 1)
                elif labelled:
                    toxic, weight = np.where(labels == 1, LABEL_TRUST, 1 - LABEL_TRUST), weight * (labels >= 0)
                else:
                    toxic = np.where(found[:, :len(_LISTED)].any(1), LABEL_TRUST, 1 - LABEL_TRUST)
                for y, w in enumerate((weight * (1 - toxic), weight * toxic)):
                    together[y] += (found * w[:, None]).T @ found
                    rows[y] += w.sum()
            flat = np.append(together.ravel(), rows)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], ["i", "n"])
        return run

    model = None
    for _ in range(ROUNDS):
        flat = np.zeros(2 * len(VOTERS) ** 2 + 2)
        for r in patterns.mapInArrow(expect(model), "i bigint, n double").groupBy("i").agg(F.sum("n").alias("n")).collect():
            flat[r.i] = r.n
        model = LabelModel(flat[:-2].reshape(2, len(VOTERS), len(VOTERS)), flat[-2:])
    return model


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score) for every row of ``documents`` (doc_id, text): how likely it is toxic, from 0 to 1.

    ``labels`` (doc_id, toxic 0 or 1) covers some of them; documents with contradicting labels count as
    unlabelled, and without any labels the listed words and patterns decide alone.  Null texts are empty.
    Repeated rows and rows without doc_id are scored as they stand.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    labels = (labels.where("toxic in (0, 1)").groupBy(F.col("doc_id").cast("bigint").alias("doc_id"))
              .agg(F.min("toxic").cast("int").alias("toxic"), F.max("toxic").alias("most")).where("toxic = most").select("doc_id", "toxic"))
    many = labels.count()
    teachers = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(many)) < LABELLED_DOCUMENTS) if many > LABELLED_DOCUMENTS else labels
    learned, harmless = learn_terms(documents.join(F.broadcast(teachers), "doc_id"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in groups(batch.column(1)):
                found, names = votes(texts, learned, harmless)
                bits = (found.astype(np.int64) << np.arange(len(VOTERS))).sum(1)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), pa.array(bits), pa.array(names, pa.list_(pa.string()))], ["doc_id", "votes", "found"])

    path = scratch_path(spark, "votes")
    documents.mapInArrow(releasing(vote), "doc_id bigint, votes bigint, found array<string>").write.parquet(path)
    voted = spark.read.parquet(path)
    # Most documents hold no such words at all, so few different patterns are left.
    path = scratch_path(spark, "vote-patterns")
    (voted.join(labels, "doc_id", "left").groupBy("votes", "found", F.coalesce("toxic", F.lit(-1)).alias("label"))
     .agg(F.count("*").alias("rows")).write.parquet(path))
    patterns = spark.read.parquet(path)
    if patterns.isEmpty():
        return voted.select("doc_id", F.lit(0.0).alias("score"))
    model = fit_label_model(patterns)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = model.posterior(*_unpacked(batch)).clip(1e-6, 1 - 1e-6)
            for y, share in enumerate((1 - toxic, toxic)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("found"), pa.array(np.full(len(batch), float(y))), pa.array(share * batch.column("rows").to_numpy())], ["found", "label", "weight"])

    vectors = CountVectorizerModel.from_vocabulary([*VOTERS[:len(LEXICONS) + len(PATTERNS)], *map(str, learned[0].tolist())], "found", "features")
    vectors.setBinary(True)
    examples = (patterns.mapInArrow(settle, "found array<string>, label double, weight double")
                .groupBy("found", "label").agg(F.sum("weight").alias("weight")))
    classifier = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=50, standardization=False).fit(vectors.transform(examples))
    return classifier.transform(vectors.transform(voted)).select("doc_id", vector_to_array("probability")[1].alias("score"))
