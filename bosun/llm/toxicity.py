"""Toxic documents, found by a weighted grammar over clauses.

A lexicon turns words into classes: insult, threat, target, negation and reported speech. Insults
come from a short list and from the labelled texts, which also give stems that many toxic words
share, with a weight for each. Transducers for negation, reported speech, targets and findings are
composed into one machine. It reads each clause that has an insult or a threat, of any length, and says what kind of clause
it is; an insult that is negated or only reported counts as another kind than one aimed at somebody.
Trees turn the weights of a document's clauses into a probability."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bosun.llm import trees
from bosun.llm.labels import collect_features, id_fold, labelled_texts
from bosun.llm.plans import limit_batches
from bosun.llm.text import PUNCTUATION, Chunk, Words, chunks, find_words, hash_runs, hash_words, mix

TRAINING_ROWS = 12_000
LEXICON_TERMS = 5_000
TOXIC = 0.7
FOLDS, HELD_OUT = 3, 1
STEM_BYTES = range(4, 13)

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)
#: Words of each class in English, French, German and Spanish.
WORDS = {
    INSULT: "idiot idiots stupid moron morons loser losers scum trash pathetic worthless disgusting clown imbecile dumb "
            "idiote imbécile connard salaud stupide minable ordure idioten dumm dummkopf abschaum wertlos erbärmlich "
            "idiota estúpido estúpida imbécil escoria basura patético asqueroso",
    THREAT: "kill murder hurt destroy shoot stab strangle tuer frapper détruire töten umbringen schlagen matar golpear destruir",
    TARGET: "you your yours he she they him her them these those people tu vous toi ils elles du dich ihr euch sie tú usted "
            "ustedes ellos ellas",
    NEGATION: "not no never neither nor without isn't aren't don't pas jamais sans nicht kein keine nie ohne nunca jamás sin",
    REPORT: "said says called wrote claimed quoted reported dit appelé écrit sagte nannte schrieb dijo llamó escribió",
}
#: What a clause can be: an insult as such, one with a target, negated, reported, or a threat to a target.
KINDS = 5
PIECE_WORDS = 40
LISTED_WEIGHT = 4.0
_NEGATION_REACH = 3
_BREAKS = np.isin(np.arange(256), list(b".,;:!?\n()\"|"))
_SEPARATORS = PUNCTUATION & (np.arange(256) != ord("'"))
#: What negation and reported speech make of an insult.
DENIED, QUOTED = 6, 7


class Transducer(NamedTuple):
    """By state and class of a word: the next state, and the class that is handed on."""
    follow: np.ndarray
    emits: np.ndarray


def _transducer(states: int, follow: Callable[[int, int], int], emits: Callable[[int, int], int]) -> Transducer:
    return Transducer(*(np.array([[f(state, word) for word in range(8)] for state in range(states)], np.int16) for f in (follow, emits)))


def compose(first: Transducer, second: Transducer) -> Transducer:
    """One machine that hands each word from the first to the second."""
    a, b = np.divmod(np.arange(len(first.follow) * len(second.follow)), len(second.follow))
    word = first.emits[a]
    return Transducer((first.follow[a] * len(second.follow) + second.follow[b[:, None], word]).astype(np.int16), second.emits[b[:, None], word])


def _covered(insult: int) -> Callable[[int, int], int]:
    """In any state but 0, insults become `insult` and threats count no more."""
    return lambda state, word: {INSULT: insult, THREAT: OTHER}.get(word, word) if state else word


#: Negation reaches a few words; reported speech and targets hold for the rest of the clause or all of it.
NEGATIONS = _transducer(_NEGATION_REACH + 1, lambda left, word: _NEGATION_REACH if word == NEGATION else max(0, left - 1), _covered(DENIED))
REPORTS = _transducer(2, lambda seen, word: int(seen or word == REPORT), _covered(QUOTED))
TARGETS = _transducer(2, lambda seen, word: int(seen or word == TARGET), lambda seen, word: word)
#: The state is what was found: nothing, a plain insult, a threat, a negated or a reported insult. Plain ones outweigh all others.
FINDINGS = _transducer(5, lambda found, word: 1 if INSULT in (found, word) else {DENIED: 3, QUOTED: 4, THREAT: found or 2}.get(word, found),
                       lambda found, word: word)
GRAMMAR = compose(compose(compose(NEGATIONS, REPORTS), TARGETS), FINDINGS)
#: The kind of clause by final state, for each finding without and with a target.
KIND_OF = np.tile([-1, 0, -1, 2, 3, -1, 1, 4, 2, 3], len(GRAMMAR.follow) // 10)


def _final_states(kind: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The state after each clause, whose words have the classes `kind[first:last]`.

    Clauses are read in pieces, each from every state that it could begin in, and the pieces are then
    joined in pairs. So long clauses take no more steps than short ones."""
    clause = np.repeat(np.arange(len(first)), -(-(last - first) // PIECE_WORDS))
    turn = np.arange(len(clause)) - np.searchsorted(clause, clause)
    start = first[clause] + turn * PIECE_WORDS
    size = np.minimum(last[clause] - start, PIECE_WORDS)
    state = np.tile(np.arange(len(GRAMMAR.follow), dtype=np.int16), (len(clause), 1))
    for i in range(int(size.max(initial=0))):
        reading = np.flatnonzero(i < size)
        state[reading] = GRAMMAR.follow[state[reading], kind[start[reading] + i][:, None]]
    while len(clause) > len(first):
        odd = (np.arange(len(clause)) - np.searchsorted(clause, clause)) % 2 == 1
        later = np.flatnonzero(odd)
        state[later - 1] = np.take_along_axis(state[later], state[later - 1].astype(np.int64), 1)
        state, clause = state[~odd], clause[~odd]
    return state[:, 0]


class Lexicon(NamedTuple):
    """Hashes of stems in order, and the weight of each."""
    stems: np.ndarray
    weights: np.ndarray


def _listed() -> tuple[np.ndarray, np.ndarray]:
    pairs = [(word, kind) for kind, words in WORDS.items() for word in words.split()]
    data = [np.frombuffer(word.encode(), np.uint8) for word, _ in pairs]
    hashes = hash_runs(np.concatenate(data), np.cumsum([0, *map(len, data[:-1])]))
    order = np.argsort(hashes)
    return hashes[order], np.array([kind for _, kind in pairs])[order]


_LISTED = _listed()


def _stems(chunk: Chunk, words: Words):
    """For each length: which words are as long, and the hashes of that many of their first bytes."""
    lower = np.arange(256, dtype=np.uint64)
    lower[65:91] += 32
    at, hashes = np.arange(len(words.start)), np.zeros(len(words.start), np.uint64)
    for n in range(1, STEM_BYTES[-1] + 1):
        long = words.end[at] - words.start[at] >= n
        at, hashes = at[long], hashes[long]
        hashes = hashes * np.uint64(0x100000001B3) + lower[chunk.data[words.start[at] + n - 1]] + np.uint64(1)
        if n >= STEM_BYTES[0]:
            yield at, mix(hashes)


def _clauses(chunk: Chunk, lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, kind and weight of each clause that the machine matches."""
    words = find_words(chunk, _SEPARATORS)
    rows, weight = words.rows(), np.zeros(len(words.start))
    if not len(rows):
        return rows, rows, weight
    if len(lexicon.stems):
        rare = np.zeros(1 << 20, bool)
        rare[(lexicon.stems & np.uint64(len(rare) - 1)).astype(np.int64)] = True
        for at, hashes in _stems(chunk, words):
            maybe = rare[(hashes & np.uint64(len(rare) - 1)).astype(np.int64)]
            at, hashes = at[maybe], hashes[maybe]
            found = np.minimum(np.searchsorted(lexicon.stems, hashes), len(lexicon.stems) - 1)
            same = lexicon.stems[found] == hashes
            weight[at[same]] = np.maximum(weight[at[same]], lexicon.weights[found[same]])
    hashes = hash_words(chunk, words, lower=True, separators=_SEPARATORS)
    found = np.minimum(np.searchsorted(_LISTED[0], hashes), len(_LISTED[0]) - 1)
    kind = np.where(_LISTED[0][found] == hashes, _LISTED[1][found], OTHER)
    weight = np.maximum(weight, LISTED_WEIGHT * np.isin(kind, (INSULT, THREAT)))
    kind[(weight > 0) & (kind != THREAT)] = INSULT
    breaks = np.concatenate([[0], np.cumsum(_BREAKS[chunk.data])])[words.start]
    new = np.concatenate([[True], (breaks[1:] != breaks[:-1]) | (rows[1:] != rows[:-1])])
    first = np.flatnonzero(new)
    total, last = np.add.reduceat(weight, first), np.append(first[1:], len(rows))
    first, last, total = first[total > 0], last[total > 0], total[total > 0]
    state = _final_states(kind, first, last)
    matched = KIND_OF[state] >= 0
    return rows[first[matched]], KIND_OF[state[matched]], total[matched]


def clause_weights(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """One row of figures for each text: the weight of its clauses by kind, the heaviest one, how many
    there are, and their weight for each byte. Texts without a match, null and empty ones give zeros."""
    out = [np.zeros((0, KINDS + 3))]
    for chunk in chunks(texts):
        n = chunk.last - chunk.first
        row, kind, weight = _clauses(chunk, lexicon)
        sums = np.bincount(row * KINDS + kind, weight, n * KINDS).reshape(n, KINDS)
        most = np.zeros(n)
        np.maximum.at(most, row, weight)
        out.append(np.column_stack([sums, most, np.bincount(row, minlength=n), sums.sum(1) / (np.diff(chunk.offsets) + 100)]))
    return np.concatenate(out)


def learn_lexicon(texts: DataFrame, terms: int = LEXICON_TERMS) -> Lexicon:
    """The stems that mark toxic texts best, at most `terms`. `texts` has `text` and `label`.

    A stem needs four toxic texts and odds at least ten times those of the others."""
    def stems(batches):
        for batch in batches:
            label = batch.column("label").to_numpy(zero_copy_only=False)
            for chunk in chunks(batch.column("text")):
                words = find_words(chunk, _SEPARATORS)
                rows = words.rows()
                found = [np.stack([rows[at].astype(np.uint64), h], 1) for at, h in _stems(chunk, words)]
                found = np.unique(np.concatenate(found), axis=0)
                yield pa.record_batch({"stem": found[:, 1].copy().view(np.int64),
                                       "toxic": label[chunk.first + found[:, 0].astype(np.int64)].astype(np.int64)})
    toxic, clean = (int(x or 0) for x in texts.agg(F.sum("label"), F.sum(1 - F.col("label"))).first())
    counts = texts.select("text", "label").mapInArrow(stems, "stem long, toxic long").groupBy("stem").agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("all"))
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("all") - F.col("toxic") + 0.5) / (clean + 1))
    best = (counts.where("toxic >= 4").select("stem", odds.alias("weight"), "toxic").where(F.col("weight") > float(np.log(10)))
            .orderBy(F.desc(F.col("weight") * F.col("toxic")), "stem").limit(terms).collect())
    stems_found = np.array([r["stem"] for r in best], np.int64).view(np.uint64)
    order = np.argsort(stems_found)
    return Lexicon(stems_found[order], np.array([r["weight"] for r in best], float)[order])


def fit_toxicity(documents: DataFrame, labels: DataFrame, usable: Column | None = None,
                 rows: int = TRAINING_ROWS) -> tuple[Lexicon, trees.Trees]:
    """Lexicon and trees trained on `labels.toxic` of at most `rows` documents whose `doc_id` meets `usable`."""
    texts = labelled_texts(documents, labels, "toxic", F.lit(True) if usable is None else usable, rows)
    lexicon = learn_lexicon(texts)
    return lexicon, trees.fit(*collect_features(texts, lambda column: clause_weights(column, lexicon)), depth=3)


def toxicity_score(text: Column, model: tuple[Lexicon, trees.Trees]) -> Column:
    """The probability that a whole text is toxic; null scores as the empty text. Equal texts score alike."""
    lexicon, forest = model
    limit_batches()

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(forest.score(clause_weights(texts, lexicon)))
    return score(text)


def score_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores every document; a third of the ids is held out of training and marked as such."""
    documents, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    fold = id_fold(F.col("doc_id"), FOLDS)
    scored = documents.select("doc_id", toxicity_score(F.col("text"), fit_toxicity(documents, labels, fold != HELD_OUT)).alias("score"))
    return scored.select("doc_id", F.coalesce(fold == HELD_OUT, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= TOXIC).cast("int").alias("predicted"))
