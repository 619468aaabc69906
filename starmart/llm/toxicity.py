"""Toxicity scores from a weighted finite-state grammar over clauses.

A clause is scored by what it does, not by single words.  Words are first
mapped to symbols: insult, threat, target (someone addressed), negation,
reported speech.  Three small transducers are composed into one, which reads a
clause's symbols from left to right: negation turns the next insult or threat into a denied
one, reported speech turns what follows into quoted ones, and a target makes
them directed ones.  Each resulting pattern has a weight.

Insults are learned from labelled texts: word beginnings, and short whole words, that toxic
texts hold far more often than chance allows.  Pattern weights come from a logistic
regression on the same texts, starting from the grammar's own expectations.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Closed word classes in English, German, French and Spanish; a final apostrophe stands for an elided word.
THREATS = (
    "kill kills killed killing murder murders murdered murdering hurt hurts hurting destroy destroys destroyed destroying "
    "töten töte tötet umbringen umbringe zerstören zerstöre tuer tue tuerai frapper frappe détruire détruirai "
    "matar mato mataré golpear golpeo golpearé destruir destruiré"
)
TARGETS = "you your yours du dich dir dein euch ihr tu toi t' vous votre tú ti usted vosotros"
NEGATIONS = "not no never without cannot nicht kein keine nie ne n' pas jamais sans nunca jamás sin"
REPORTS = "said says wrote called quoted sagte schrieb nannte dit écrit appelé dijo escribió llamó"
INSULT, THREAT, TARGET, NEGATION, REPORT = "insult", "threat", "target", "negation", "report"
CLOSED = {w: kind for kind, words in ((THREAT, THREATS), (TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS)) for w in words.split()}

# A transducer: per state and symbol read, the next state and the symbol written.
# Other symbols pass unchanged and leave the state as it is.
Transducer = dict[object, dict[str, tuple[object, str]]]


def _marker(trigger: str, mark: str, lasting: bool, over: tuple[str, ...] = ()) -> Transducer:
    """Marks insults and threats after ``trigger``: all of them, or only the next one.

    ``over`` names earlier marks that this one replaces.
    """
    read = {f"{kind}{old}": (lasting, f"{kind} {mark}") for kind in (INSULT, THREAT) for old in ("", *(f" {o}" for o in over))}
    return {False: {trigger: (True, trigger)}, True: read}


def compose(first: Transducer, second: Transducer) -> Transducer:
    """The transducer that does what ``second`` makes of the output of ``first``."""
    out: Transducer = {}
    read = {s for table in (first, second) for row in table.values() for s in row}
    for a in first:
        for b in second:
            out[a, b] = {}
            for symbol in read:
                next_a, middle = first[a].get(symbol, (a, symbol))
                next_b, written = second[b].get(middle, (b, middle))
                out[a, b][symbol] = (next_a, next_b), written
    return out


NEGATED = _marker(NEGATION, "denied", lasting=False)
REPORTED = _marker(REPORT, "quoted", lasting=True, over=("denied",))
ADDRESSED = _marker(TARGET, "directed", lasting=True)
GRAMMAR = compose(compose(NEGATED, REPORTED), ADDRESSED)

# Patterns: an insult or a threat, plain, directed at someone, denied or quoted.
PATTERNS = [(kind, way) for kind in ("insult", "threat") for way in ("plain", "directed", "denied", "quoted")]
EXPECTED = np.array([1.0, 1.5, 0.2, 0.3, 0.5, 3.0, 0.1, 0.3])

PREFIXES = (4, 5, 6, 7, 8)
WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
CLAUSE_END = re.compile(r"[.!?;:,\n]")
OFTENER = 5  # how many times the share of clean texts that hold an insult the share of toxic ones must be
CHANCE = 0.01  # expected number of harmless word beginnings taken for insults


@dataclass
class Model:
    """``insults``: weight by word beginning, or by whole word where a space ends it; regression ``weights`` per pattern and ``bias``."""

    insults: dict[str, float]
    weights: np.ndarray
    bias: float


def clause_patterns(symbols: list[tuple[str, float]]) -> np.ndarray:
    """Run the grammar over a clause's symbols and sum the weight of each pattern found."""
    out = np.zeros(len(PATTERNS))
    # Someone may be addressed after the insult, so a target anywhere in the clause counts from its start.
    state = ((False, False), any(s == TARGET for s, _ in symbols))
    for symbol, weight in symbols:
        state, written = GRAMMAR[state].get(symbol, (state, symbol))
        kind, _, way = written.partition(" ")
        if kind in (INSULT, THREAT):
            out[PATTERNS.index((kind, way or "plain"))] += weight
    return out


def _closed_class(word: str) -> str | None:
    """The class of a word, also where it is contracted with another one."""
    if word.endswith("n't"):
        return NEGATION
    start, elided, _ = word.partition("'")
    return CLOSED.get(word) or CLOSED.get(start + elided) or CLOSED.get(start)


def _matcher(insults: dict[str, float]):
    """A search for words that can carry a pattern: threats, and words with a learned beginning."""
    starts = [p for p in insults if not any(p[:n] in insults for n in PREFIXES if n < len(p))] + [w + " " for w in THREATS.split()]
    # Grouped by their first letters, so that most words are passed over after two.
    groups: dict[str, list[str]] = {}
    for start in sorted(set(starts)):
        groups.setdefault(start[:2], []).append(re.escape(start[2:].rstrip()) + (r"\b" if start.endswith(" ") else ""))
    return re.compile(r"(?<![^\W\d_])(?:" + "|".join(f"{re.escape(g)}(?:{'|'.join(rest)})" for g, rest in groups.items()) + ")")


def text_patterns(text: str, model_insults: dict[str, float], find) -> np.ndarray:
    """Pattern weights of a whole text.  Only clauses that hold an insult or a threat are parsed."""
    out, done = np.zeros(len(PATTERNS)), 0
    text = text.lower()
    for hit in find.finditer(text):
        if hit.start() < done:
            continue
        begin = max((text.rfind(c, done, hit.start()) for c in ".!?;:,\n"), default=-1) + 1
        end = CLAUSE_END.search(text, hit.start())
        done = end.end() if end else len(text)
        symbols = []
        for word in WORD.findall(text, max(begin, 0), done):
            weight = max(model_insults.get(start, 0.0) for start in (word + " ", *(word[:n] for n in PREFIXES if n <= len(word))))
            closed = _closed_class(word)
            if closed:
                symbols.append((closed, 5.0))
            elif weight:
                symbols.append((INSULT, weight))
        out += clause_patterns(symbols)
    return out


def fit(docs: DataFrame, labels: DataFrame, most: int = 12_000, ridge: float = 0.05) -> Model:
    """Learn from the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic 0/1) names.

    About ``most`` labels are used at most, half of that for either value, drawn
    by a hash of doc_id.  That bounds the list of ids that is broadcast, so only
    the drawn texts are ever moved.
    """
    known = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    counts = {r["toxic"]: r["n"] for r in known.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    draw = F.pmod(F.xxhash64("doc_id", F.lit("toxicity sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    rate = F.when(F.col("toxic") == 1, min(1.0, most / 2 / max(counts.get(1, 0), 1))).otherwise(min(1.0, most / 2 / max(counts.get(0, 0), 1)))
    sample = docs.where("length(text) > 0").select("doc_id", "text").join(F.broadcast(known.where(draw < rate)), "doc_id").checkpoint()
    n = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic, clean = n.get(1, 0), n.get(0, 0)
    if not toxic or not clean:
        return Model({}, EXPECTED, -3.0)

    # Near copies of one text count once: texts agree on three minimum hashes of their words only if most words are shared.
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(?<!\p{L})\p{L}{2,}"), F.lit(0)))
    marks = [F.array_min(F.transform("words", lambda w, i=i: F.xxhash64(w, F.lit(i)))).alias(f"mark{i}") for i in range(3)]
    starts = F.transform(
        "words",
        lambda w: F.when(F.length(w) < PREFIXES[0], F.array(F.concat(w, F.lit(" ")))).otherwise(F.array(*[F.substring(w, 1, k) for k in PREFIXES])),
    )
    texts = (
        sample.select("toxic", words.alias("words"))
        .select("toxic", "words", *marks)
        .groupBy("toxic", "mark0", "mark1", "mark2").agg(F.min("words").alias("words"))
        .select("toxic", F.explode(F.array_distinct(F.flatten(starts))).alias("start"))
    )
    counted = texts.groupBy("start").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")).where("bad > 0")
    share = toxic / (toxic + clean)
    total = F.col("bad") + F.col("good")
    good_part = F.when(F.col("good") > 0, F.col("good") * F.log(F.col("good") / (total * (1 - share)))).otherwise(0.0)
    evidence = F.col("bad") * F.log(F.col("bad") / (total * share)) + good_part
    enough = math.log(1e5 / CHANCE)
    learned = counted.where((evidence > enough) & (F.col("bad") / toxic > OFTENER * F.col("good") / clean)).collect()
    insults = {r["start"]: math.log((r["bad"] + 0.5) / toxic) - math.log((r["good"] + 0.5) / clean) for r in learned}

    found = np.array(
        [[*r["patterns"], r["toxic"]] for r in _patterns(sample, insults, "toxic int").select("patterns", "toxic").collect()]
    )
    x, y = found[:, :-1], found[:, -1]
    weights, bias = EXPECTED.copy(), -3.0
    balance = np.where(y == 1, 0.5 / toxic, 0.5 / clean) * len(y)
    for _ in range(50):  # Newton steps towards the labels, held near the expected weights
        p = 1 / (1 + np.exp(-np.clip(x @ weights + bias, -30, 30)))
        full = np.column_stack([x, np.ones(len(x))])
        slope = full.T @ (balance * (p - y)) + ridge * len(y) * np.append(weights - EXPECTED, (bias + 3) * 0.1)
        curve = (full * (balance * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ full + ridge * len(y) * np.diag([1.0] * len(weights) + [0.1])
        step = np.linalg.solve(curve, slope)
        weights, bias = np.maximum(weights - step[:-1], 0), bias - step[-1]
        if np.abs(step).max() < 1e-6:
            break
    return Model(insults, weights, float(bias))


def _patterns(docs: DataFrame, insults: dict[str, float], extra: str = "") -> DataFrame:
    """(doc_id, patterns array<double>, and the column named in ``extra``) of each text."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id"] + ([extra.split()[0]] if extra else [])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = _matcher(insults)
        for batch in batches:
            found = [text_patterns(t.as_py() or "", insults, find).tolist() for t in batch.column("text")]
            yield pa.record_batch([*[batch.column(c) for c in names], pa.array(found, pa.list_(pa.float64()))], [*names, "patterns"])

    return docs.select(*names, "text").mapInArrow(read, f"doc_id {kind}, {extra + ', ' if extra else ''}patterns array<double>")


def score(docs: DataFrame, model: Model) -> DataFrame:
    """The toxicity of each text: (doc_id, score), from 0 to 1.

    ``docs`` has doc_id and text; other columns are ignored.  Null and empty
    texts, and texts without any pattern, get the lowest score.  Repeated rows get equal
    scores; an empty table gives an empty result.
    """
    total = F.lit(model.bias)
    for i, w in enumerate(model.weights.tolist()):
        total = total + F.element_at("patterns", i + 1) * F.lit(w)
    return _patterns(docs, model.insults).select("doc_id", (1 / (1 + F.exp(-total))).alias("score"))
