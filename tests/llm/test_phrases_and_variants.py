"""Phrases, shingle overlap and spelling variants against plain counting on made-up rows."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from emberline.llm import collocations, set_join, spelling
from emberline.llm.automaton import CountAutomaton, union


def _documents(spark, rows):
    """Rows of (doc_id, text, lang) with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(*row, 1, "x", 2) for row in rows],
                                 "doc_id long, text string, lang string, n long, hash string, label long")


def test_automaton_returns_what_was_added():
    rng = random.Random(1)
    items = {tuple(rng.choice([b"a", b"b", b"cd", b""]) for _ in range(rng.randrange(1, 6))): rng.randrange(50) for _ in range(400)}
    whole = CountAutomaton.build(sorted(items.items()))
    assert list(whole.items()) == sorted(items.items())
    assert list(CountAutomaton.from_bytes(whole.to_bytes()).items()) == sorted(items.items())
    parts = [CountAutomaton.build(sorted((k, v) for i, (k, v) in enumerate(items.items()) if i % 3 != part)) for part in range(3)]
    assert list(union(parts)) == [(key, 2 * count) for key, count in sorted(items.items())]
    assert list(parts[0].compose(whole)) == [(key, items[key], items[key]) for key, _ in parts[0].items()]


def test_automaton_merges_equal_endings():
    items = [((first, b"x", b"y", b"z"), 7) for first in (b"a", b"b", b"c", b"d")]
    assert len(CountAutomaton.build(items).states) == 5


def plain_collocations(rows, min_count, kept):
    counts, totals = Counter(), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for length in range(1, 6):
                counts.update((lang, *words[i:i + length]) for i in range(len(words) - length + 1))
    result = {}
    for key, a in counts.items():
        if len(key) < 3 or a < min_count:
            continue
        lang, words = key[0], key[1:]
        longer = (q for q, f in counts.items() if f >= a and q[0] == lang and len(q) > len(key)
                  and any(q[i:i + len(words)] == words for i in range(1, len(q))))
        if next(longer, None):
            continue
        cuts = [(1000 * a * totals[lang] // (counts[key[:k]] * counts[lang, *key[k:]]), k, counts[key[:k]], counts[lang, *key[k:]])
                for k in range(2, len(key))]
        score, _, left, right = min(cuts)
        result.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return {(lang, rank, phrase.decode(), -a, left, right, totals[lang], -score) for lang, found in result.items()
            for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:kept], 1)}


def test_collocations_equal_plain_counts(spark):
    rng = random.Random(4)
    words = ["New", "york", "é\x85t", "the", "of", "a\xa0b", "zz"]
    rows = [(i % 50, "".join(rng.choice(words) + rng.choice([" ", " ", "\t ", " ", ". ", "\n", ":"]) for _ in range(rng.randrange(60))),
             rng.choice(["en", "en", None, "und", "d e"])) for i in range(150)]
    rows += [(1, None, "en"), (None, "", None), (2, "New york the of zz " * 500, "en"), (2, "x", None)]
    for kept in (2000, 3):
        got = {tuple(r) for r in collocations.collocations(_documents(spark, rows).repartition(5), 6, 5, kept).collect()}
        assert got == plain_collocations(rows, 6, kept)
    assert collocations.collocations(_documents(spark, []), 6).count() == 0
    assert collocations.collocations(_documents(spark, rows[:2]), 1000).count() == 0


def plain_groups(rows, length, percent):
    sets = []
    for _, text, _ in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + length]) for i in range(max(1, len(words) - length + 1))} if words else set())
    parent = list(range(len(rows)))

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            parent[top(i)] = top(j)
    least = {}
    for i, (doc_id, _, _) in enumerate(rows):
        if doc_id is not None:
            least[top(i)] = min(doc_id, least.get(top(i), doc_id))
    return sorted(((doc_id, len(sets[i]), least.get(top(i)) if sets[i] else doc_id) for i, (doc_id, _, _) in enumerate(rows)), key=str)


@pytest.mark.parametrize("paired", [32, 2])
def test_similar_documents_equal_plain_comparison(spark, paired, monkeypatch):
    if paired == 2:  # crowds of any size first go through the rounds
        monkeypatch.setattr(set_join, "PAIRS_PER_TASK", 1)
        monkeypatch.setattr(set_join, "PAIRED", 1)
    rng = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    rows = [(None, "Lone words here now again", "en"), (5000, None, "en"), (5001, " \n", "en"), (5002, "one two", "en"), (5003, "ONE two", "en")]
    for family in range(8):
        base = [rng.choice(words) for _ in range(rng.choice([5, 30, 60, 90]))]
        for _ in range(rng.choice([1, 5, 40])):
            text = list(base)
            for _ in range(rng.randrange(4)):
                text[rng.randrange(len(text))] = rng.choice(words)
            rows.append((rng.randrange(3000), " ".join(text), "en"))
    rows += [rows[20], (9000, "boiler plate text that all share " + rows[30][1], "en"), (9001, "word " * 20_000, "en")]
    got = set_join.similar_documents(_documents(spark, rows).repartition(4), paired=paired).collect()
    assert sorted(map(tuple, got), key=str) == plain_groups(rows, 4, 85)


def test_unlike_variants_of_one_text_are_seldom_compared(spark, monkeypatch):
    compared, linked = [], set_join._linked
    monkeypatch.setattr(set_join, "_linked", lambda pairs, *rest: compared.append(pairs.count()) or linked(pairs, *rest))
    rows = [(0, " ".join(f"w{i}" for i in range(150)), "en")]
    for doc_id in range(1, 121):  # each differs from the first text in one or three words of its own
        words = rows[0][1].split()
        for at in random.Random(doc_id).sample(range(5, 145, 5), 1 if doc_id % 10 == 0 else 3):
            words[at] = f"own{doc_id}x{at}"
        rows.append((doc_id, " ".join(words), "en"))
    got = set_join.similar_documents(_documents(spark, rows)).collect()
    assert sorted(map(tuple, got), key=str) == plain_groups(rows, 4, 85)
    assert sum(compared) < 5 * len(rows)


def test_similar_documents_without_rows(spark):
    assert set_join.similar_documents(_documents(spark, [])).count() == 0
    assert [tuple(r) for r in set_join.similar_documents(_documents(spark, [(3, None, None)])).collect()] == [(3, 0, 3)]


def one_letter_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(rows, rarest=3):
    counts = Counter(w for _, text, _ in rows for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    counts = {w: n for w, n in counts.items() if n >= rarest and len(w) >= 5}
    near = {w: [v for v in counts if one_letter_apart(w, v)] for w in counts}
    form = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= 2 * counts[w] else None for w, v in form.items()}

    def root(word):
        while form[word]:
            word = form[word]
        return word
    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_spelling_variants_equal_plain_comparison(spark):
    rng = random.Random(9)
    stems = ["banana", "bandana", "aaaaaa", "Évèneméntà", "thethe", "mississippi", "error"]
    rows = [(1, None, "en"), (1, "", "en"), (2, "aaaaa " * 9 + "aaaaaaa " * 30, "en"), (3, "x" * 300 + " " + "y1" * 9, None)] * 3
    for i in range(900):
        word = list(rng.choice(stems))
        for _ in range(rng.choice([0, 0, 1, 1, 2, 3])):
            at = rng.randrange(len(word))
            word[at:at + rng.randrange(2)] = rng.choice(["", "a", "n", "É", "s"])
        rows.append((i, f"{''.join(word)}, " * rng.choice([1, 2, 3, 9, 40]), "en"))
    got = [tuple(r) for r in spelling.spelling_variants(_documents(spark, rows).repartition(3)).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_variants(rows)
    assert spelling.spelling_variants(_documents(spark, [])).count() == 0
    assert spelling.spelling_variants(_documents(spark, rows[:2])).count() == 0
