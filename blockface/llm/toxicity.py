"""Toxicity scores from a weighted finite-state grammar over clauses.

The lexicon rewrites each word into a tag: insults carry a weight, and threat verbs,
targets (``you``), negations and words of reported speech have tags of their own.  Four
transducers then read the tags of a clause and rewrite them: a target soon after a threat
is harm aimed at somebody, and so is an insult after a target; harm after a word of
reported speech is only reported (``he said idiot``), and harm soon after a negation is
denied (``you are no idiot``).  They are composed into one transducer, which reads each
clause once.  A document's score is a logistic function of the weights gathered in each
use of harmful words.

The built-in word lists hold common English, German, French and Spanish words.
More words and word stems are learned from labelled documents, and so are the
weights of the four uses.

Defined results: a null or empty text, and a text without harmful words, gets
the base score; texts are read whole; equal texts get equal scores.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockface.llm.common import WordCache, documents, in_one_task, labelled_sample, with_fields
from blockface.sources.tables import read_table

INSULTS = (
    "idiot idiots moron morons scum trash clown loser losers worthless disgusting pathetic stupid "
    "imbecile dumb vermin filth "
    "abschaum dummkopf trottel widerlich "
    "imbécile ordure crétin "
    "imbécil basura estúpido escoria"
).split()
THREATS = "kill hurt destroy punish beat töten vernichten tuer frapper matar golpear".split()
TARGETS = "you your yours u ya dich dir euch toi vous te ti usted ustedes".split()
NEGATIONS = "not no never isn't aren't wasn't nicht kein keine pas jamais nunca".split()
REPORTS = "said says called quoted wrote alleged sagte schrieb écrit dijo escribió".split()

SEED_WEIGHT = 4.0
# A threat and a negation reach this many words ahead.
THREAT_REACH, NEGATION_REACH = 3, 4
STEM_LENGTHS = range(4, 9)

# How a harmful word is used; the first is also the tag of an insult as the lexicon writes it.
USES = ("plain", "aimed", "denied", "reported")
TAGS = (*USES, "threat", "target", "negation", "report", "other")


class Transducer:
    """A finite-state transducer over tags: ``arcs[state][tag]`` is the next state and the tag written.

    State 0 is the start.
    """

    def __init__(self, arcs: list[dict[str, tuple[int, str]]]):
        self.arcs = arcs

    @classmethod
    def after(cls, triggers: set[str], rewrites: dict[str, str], reach: int | None = None) -> Transducer:
        """Rewrites tags that follow a trigger, up to ``reach`` words later (None: up to the end)."""
        # The state says how many more words are in reach.
        last = reach or 1
        return cls([
            {
                tag: (
                    last if tag in triggers else max(0, left - 1) if reach else left,
                    rewrites.get(tag, tag) if left else tag,
                )
                for tag in TAGS
            }
            for left in range(last + 1)
        ])

    def then(self, other: Transducer) -> Transducer:
        """The composition: ``other`` reads what this one writes."""
        numbers, arcs = {(0, 0): 0}, []
        for own, others in (pairs := [(0, 0)]):
            row = {}
            for tag, (next_, between) in self.arcs[own].items():
                follower, written = other.arcs[others][between]
                if (next_, follower) not in numbers:
                    numbers[next_, follower] = len(numbers)
                    pairs.append((next_, follower))
                row[tag] = numbers[next_, follower], written
            arcs.append(row)
        return Transducer(arcs)

    def __call__(self, tags: Iterable[str]) -> Iterator[str]:
        state = 0
        for tag in tags:
            state, written = self.arcs[state][tag]
            yield written


THREATENED = Transducer.after({"threat"}, {"target": "aimed"}, THREAT_REACH)
TARGETED = Transducer.after({"target", "aimed"}, {"plain": "aimed"})
REPORTED = Transducer.after({"report"}, {"plain": "reported", "aimed": "reported"})
DENIED = Transducer.after({"negation"}, dict.fromkeys(("plain", "aimed", "reported"), "denied"), NEGATION_REACH)
CLAUSE = THREATENED.then(TARGETED).then(REPORTED).then(DENIED)

# Before any label is seen: intercept, the four uses, the strongest word.
PRIOR = np.array([-4.0, 1.5, 2.0, 0.3, 0.7, 0.8])

# At most this many labelled documents teach the grammar.
TRAINING_DOCUMENTS = 8_000

_EDGES = re.compile(r"^[\W_]+|[\W_]+$")
_CLAUSE_END = re.compile(r"[.!?;:,\n]\s")


def _plain(word: str) -> str:
    return _EDGES.sub("", word.lower())


def _forms(word: str) -> list[str]:
    """The lexicon entries that accept ``word``, most specific first."""
    return [word, *(word[:k] + "*" for k in reversed(STEM_LENGTHS) if len(word) > k)]


class Grammar:
    """The lexicon, and the weights of the uses that the clause transducer finds."""

    def __init__(self, lexicon: dict[str, float] | None = None, uses: list[float] | None = None):
        self.lexicon = {w: SEED_WEIGHT for w in INSULTS} | (lexicon or {})
        self.uses = np.array(PRIOR if uses is None else uses, dtype=float)
        roles = {"threat": THREATS, "target": TARGETS, "negation": NEGATIONS, "report": REPORTS}
        self._roles = {w: role for role, words in roles.items() for w in words}
        self._tags = WordCache(lambda w: self.tag(_plain(w)))
        # Words that can start harm; texts without any need no further reading.
        self._harm = WordCache(lambda w: self._tags[w][0] in ("plain", "threat"))

    def tag(self, word: str) -> tuple[str, float]:
        """The tag of a word and its weight as an insult; a target's weight counts once it is threatened."""
        weight = self.weight(word)
        return ("plain", weight) if weight else (self._roles.get(word, "other"), SEED_WEIGHT)

    def weight(self, word: str) -> float:
        return next((self.lexicon[f] for f in _forms(word) if f in self.lexicon), 0.0)

    def clause(self, words: list[str]) -> list[tuple[str, float]]:
        """Harmful words of one clause as (use, weight)."""
        tags = [self._tags[w] for w in words]
        written = CLAUSE(tag for tag, _ in tags)
        return [(use, weight) for use, (_, weight) in zip(written, tags) if use in USES]

    def evidence(self, text: str | None) -> tuple[list[float], str | None]:
        """Logistic features of a text, and its worst clause."""
        sums, top, worst, most = dict.fromkeys(USES, 0.0), 0.0, None, 0.0
        if text and any(map(self._harm.__getitem__, text.split())):
            for clause in _CLAUSE_END.split(text):
                words = clause.split()
                if not any(map(self._harm.__getitem__, words)):
                    continue
                found = self.clause(words)
                total = sum(w for use, w in found if use != "denied")
                if total > most:
                    most, worst = total, clause.strip()
                for use, weight in found:
                    sums[use] += weight
                    top = max(top, weight if use != "denied" else 0.0)
        return [1.0, *(float(np.log1p(sums[use])) for use in USES), top / SEED_WEIGHT], worst

    def score(self, text: str | None) -> tuple[float, str | None]:
        features, worst = self.evidence(text)
        return float(1 / (1 + np.exp(-np.clip(self.uses @ features, -30, 30)))), worst


def learn_lexicon(texts: list[str], toxic: np.ndarray) -> dict[str, float]:
    """Words and stems that mark toxic texts, as few as cover each such text three times."""
    plain = WordCache(_plain)
    words = [set(map(plain.__getitem__, t.split())) - {""} for t, y in zip(texts, toxic) if y]
    if not words:
        return {}
    least = max(3, len(words) // 100)
    seen = Counter(f for s in words for f in {f for w in s for f in _forms(w)})
    forms = sorted(f for f, n in seen.items() if n >= least)
    at = {f: i for i, f in enumerate(forms)}
    known = WordCache(lambda w: [at[f] for f in _forms(_plain(w)) if f in at])
    clean, n_clean = np.zeros(len(forms)), 0
    for text, y in zip(texts, toxic):
        if not y:
            clean[list({i for w in set(text.split()) for i in known[w]})] += 1
            n_clean += 1
    n = np.array([seen[f] for f in forms])
    odds = np.log((n + 0.5) / (len(words) + 1)) - np.log((clean + 0.5) / (n_clean + 1))
    entries = [f for f, w in zip(forms, odds) if w >= 2.5]
    if not entries:
        return {}
    weights = odds[odds >= 2.5].astype(np.float32)
    at = {f: i for i, f in enumerate(entries)}
    holds = np.zeros((len(entries), len(words)), dtype=np.float32)
    for j, s in enumerate(words):
        holds[[at[f] for w in s for f in _forms(w) if f in at], j] = 1
    need, chosen = np.full(len(words), 3, dtype=np.float32), {}
    while True:
        gain = holds @ (need > 0).astype(np.float32)
        best = int(np.argmax(gain * weights))
        if gain[best] < least:
            return chosen
        chosen[entries[best]] = float(weights[best])
        need -= holds[best]
        holds[best] = 0


def fit_uses(features: np.ndarray, toxic: np.ndarray, pull: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton steps, drawn towards the prior weights."""
    w = PRIOR.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        slope = features.T @ (p - toxic) + pull * (w - PRIOR)
        curve = (features * (p * (1 - p))[:, None]).T @ features + pull * np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        w -= np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit(texts: list[str], toxic: np.ndarray) -> Grammar:
    """A grammar learned from labelled texts; repeated texts teach once.

    The weights of the uses are fitted on texts that their lexicon has not seen.
    """
    first = {t: i for i, t in reversed(list(enumerate(texts)))}
    texts, toxic = list(first), np.array([toxic[i] for i in first.values()], dtype=float)
    if not len(texts):
        return Grammar()
    half, rows = np.arange(len(texts)) % 2, []
    for k in (0, 1):
        other = Grammar(learn_lexicon([t for t, h in zip(texts, half) if h != k], toxic[half != k]))
        rows.append([other.evidence(t)[0] for t, h in zip(texts, half) if h == k])
    features = np.array([*rows[0], *rows[1]])
    uses = fit_uses(features, np.concatenate([toxic[half == 0], toxic[half == 1]]))
    return Grammar(learn_lexicon(texts, toxic), list(uses))


def train(sample: DataFrame) -> Grammar:
    """A grammar learned in one task from a bounded sample with ``text`` and ``y``."""

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"text": [], "y": []}), *batches])
        g = fit(list(rows["text"]), rows["y"].to_numpy(dtype=float))
        yield pd.DataFrame({"model": [json.dumps([g.lexicon, list(g.uses)])]})

    got = in_one_task(sample).mapInPandas(learn, "model string").collect()
    return Grammar(*json.loads(got[0][0])) if got else Grammar()


def score(docs: DataFrame, grammar: Grammar, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, plus ``score`` and ``worst_clause`` (replacing columns so named)."""
    model = json.dumps([grammar.lexicon, list(grammar.uses)])
    kept = [c for c in docs.columns if c not in (text, "score", "worst_clause")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = Grammar(*json.loads(model))
        for batch in batches:
            found = [own.score(t) for t in batch.pop("_text")]
            yield batch.assign(score=[f[0] for f in found], worst_clause=[f[1] for f in found])

    source = docs.select(*kept, F.col(text).alias("_text"))
    return source.mapInPandas(run, with_fields(docs.select(*kept).schema, "score double, worst_clause string"))


def trained_grammar(spark: SparkSession, base_dir: str, docs: DataFrame) -> Grammar:
    """The grammar that the labels outside the held-out third teach."""
    known = F.crc32(F.col("doc_id").cast("string")) % 3 != 1
    labels = read_table(spark, base_dir, "labels")
    return train(labelled_sample(docs, labels, "toxic", known, TRAINING_DOCUMENTS))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document; labels of the held-out third are never seen."""
    docs = documents(spark, base_dir)
    scored = score(docs.select("doc_id", "text"), trained_grammar(spark, base_dir, docs))
    return scored.select(
        "doc_id",
        (F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % 3 == 1).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
        "worst_clause",
    )


def without_toxic(spark: SparkSession, docs: DataFrame, base_dir: str, limit: float = 0.7) -> DataFrame:
    """``docs`` without the documents that score ``limit`` or more."""
    grammar = trained_grammar(spark, base_dir, documents(spark, base_dir))
    model = json.dumps([grammar.lexicon, list(grammar.uses)])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = Grammar(*json.loads(model))
        for batch in batches:
            yield batch[[own.score(t)[0] < limit for t in batch["text"]]]

    return docs.mapInPandas(run, with_fields(docs.schema))
