import hashlib
import random

from periodlens.llm.periodic_runs import periodic_runs, run_summary


def every_run(words):
    """All runs by trying every period from the smallest at every word."""
    n, found = len(words), []
    for q in range(1, n // 4 + 1):
        i = q
        while i < n:
            begin = i
            while i < n and words[i] == words[i - q]:
                i += 1
            start, length = begin - q, i - begin + q
            if length >= max(6, 4 * q) and not any(
                all(words[start + j] == words[start + j - p] for j in range(p, length)) for p in range(1, q)
            ):
                found.append((start, length, q))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def odd_texts():
    """Texts made up for the test, many of them from a tiny vocabulary."""
    rng = random.Random(3)
    texts = [None, "", " \t\n ", "a", "a a a a a", "a a a a a a", "É É É É É É É", "a b " * 3, "a b " * 4 + "a"]
    texts.append("x " * 3000 + "y " + "x " * 3000)
    texts.append(("a " * 30 + "b ") * 5)
    texts.append(("a a b a a b a a c " * 4 + "d ") * 5)
    for size in (20, 60, 200):
        for letters in ("ab", "abc", "abcdefgh"):
            texts += [" ".join(rng.choices(letters, k=size)) for _ in range(8)]
            block = " ".join(rng.choices(letters, k=size // 8))
            texts.append("\n".join([*rng.choices(letters, k=9), *[block] * 5, *rng.choices(letters, k=9)]))
    return texts


def test_runs_equal_a_search_of_every_period(spark, make_docs):
    texts = odd_texts()
    rows = [(i, text) for i, text in enumerate(texts)] + [(2, "a a a a a a"), (None, "a a a a a a")]
    found = {}
    for row in periodic_runs(make_docs(rows)).collect():
        found.setdefault(row.doc_id, []).append(row)
    for key, text in enumerate(texts):
        words = (text or "").replace("\t", " ").replace("\n", " ").split(" ")
        words = [word for word in words if word]
        runs = every_run(words)
        got = found[key][0]
        assert got.n_words == len(words)
        assert [tuple(run) for run in got.runs] == runs, text
        dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
        assert got.collapsed == " ".join(word for i, word in enumerate(words) if i not in dropped)
    assert len(found[2]) == 2 and len(found[None]) == 1


def test_summary_names_the_run_that_repeats_most(make_docs):
    docs = make_docs([(1, "z " + "a b " * 4 + "c " * 9), (2, "no run here"), (3, None), (4, "a " * 6 + "b " * 6)])
    rows = {row.doc_id: row for row in run_summary(docs).collect()}
    first = rows[1]
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (2, 9, 9, 1, 9000)
    assert first.runs_sha256 == hashlib.sha256(b"1,8,2\n9,9,1\n").hexdigest()
    assert first.collapsed_sha256 == hashlib.sha256(b"z a b c").hexdigest()
    assert (rows[4].start, rows[4].length) == (0, 6)
    nothing = hashlib.sha256(b"").hexdigest()
    assert tuple(rows[3]) == (3, 0, None, None, None, None, nothing, nothing)
    assert rows[2].n_runs == 0 and rows[2].start is None


def test_no_rows(make_docs):
    assert run_summary(make_docs([])).collect() == []
