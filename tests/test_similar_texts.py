"""The set-similarity join against a comparison of all pairs."""

import random

from snapmart.operators import similar
from snapmart.operators.similar import similar_texts


def pieces(text):
    return {text[i : i + 3] for i in range(len(text) - 2)} or {text}


def test_all_similar_pairs_are_found(spark, monkeypatch):
    monkeypatch.setattr(similar, "FEW_PIECES", 40)  # so that some texts are found by single pieces
    rng = random.Random(5)
    words = ["Müller", "Söhne", "handel", "toys", "of", "north", "port", "2", "street", "\U0001f697cars"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 14))) for _ in range(250)]
    texts += [t[: rng.randint(0, len(t))] + "x" + t[-rng.randint(1, 9) :] for t in texts[:60]] + [t + rng.choice("ab") for t in texts[:80]]
    texts += ["", "a", "ab", "abc", "abcd", "aaaa", "aaa", None, texts[0]]
    known, pairs = similar_texts(spark.createDataFrame([(t,) for t in texts], "text string"), 0.8)
    names = {r.text_id: r.text for r in known.collect()}
    found = {(*sorted((names[r.a], names[r.b])), r.similarity) for r in pairs.collect()}
    distinct = sorted({t for t in texts if t is not None})
    want = set()
    for i, a in enumerate(distinct):
        for b in distinct[i + 1 :]:
            similarity = len(pieces(a) & pieces(b)) / len(pieces(a) | pieces(b))
            if similarity >= 0.8:
                want.add((a, b, similarity))
    assert found == want
    assert sum(len(pieces(a)) > 40 for a, *_ in want) > 5 < sum(len(pieces(a)) < 30 for a, *_ in want)


def test_texts_that_only_share_rare_pieces_are_not_stored_as_pairs(spark, monkeypatch):
    stored = []
    possible = similar.possible_pairs
    monkeypatch.setattr(similar, "possible_pairs", lambda *args: stored.append(possible(*args)) or stored[-1])
    rng = random.Random(6)
    letters = "abcdefghijklmnopqrstuvwxyz"
    texts = ["7391 " + "".join(rng.choices(letters, k=35)) for _ in range(400)]
    texts.append(texts[0] + "x")
    _, pairs = similar_texts(spark.createDataFrame([(t,) for t in texts], "text string"), 0.8)
    assert pairs.count() == 1
    assert stored[0].count() < 10
