import random

import numpy as np

from pathweave.llm import near_duplicates as near


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())


def groups(texts, width, percent=80):
    """Brute force over all pairs."""
    sets = {i: shingles(t, width) for i, t in texts.items()}
    parent = {i: i for i in texts}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: (len(sets[i]), root(i)) for i in texts}


def test_groups_equal_brute_force(documents):
    draw = random.Random(11)

    def edited(words, n):
        words = list(words)
        for _ in range(n):
            words[draw.randrange(len(words))] = f"new{draw.random()}"
        return words

    texts = {}
    for group in range(12):
        base = [f"w{draw.randrange(900)}" for _ in range(draw.choice([30, 80, 300]))]
        for copy in range(draw.choice([1, 2, 9, 25])):
            texts[len(texts)] = " ".join(edited(base, draw.choice([0, 0, 1, 2, 3, 5]) * len(base) // 80))
    # A chain: each text is close to the next only.
    chain = [f"c{i}" for i in range(200)]
    for _ in range(10):
        texts[len(texts)] = " ".join(chain)
        chain = edited(chain[5:], 1) + [f"c{draw.random()}" for _ in range(5)]
    for odd in (None, "", " \n", "One two", "one TWO", "one two three", "É b c d e f", "é b c d e f"):
        texts[len(texts)] = odd
    ids = list(texts)
    draw.shuffle(ids)
    got = near.near_duplicates(documents(*[(i, texts[i]) for i in ids]), width=4).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == groups(texts, 4)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)


def test_signatures_with_allowed_errors_always_share_a_key():
    draw = np.random.default_rng(4)
    base = draw.integers(0, 1 << 16, size=near.VALUES, dtype=np.uint16)
    for _ in range(300):
        other = base.copy()
        other[draw.choice(near.VALUES, size=2 * near.CHUNKS - 1, replace=False)] ^= 1
        keys = near.chunk_keys(np.stack([base, other]))
        assert np.intersect1d(keys[0], keys[1]).size


def test_null_ids_empty_tables_and_clashing_names(documents):
    docs = documents((None, "a b c d e f"), (3, "a b c d e f"), (7, "a b c d e f")).selectExpr("*", "1 AS node", "2 AS key", "3 AS component")
    got = {r["doc_id"]: (r["component_id"], r["kept"]) for r in near.near_duplicates(docs).collect()}
    assert got == {None: (None, True), 3: (3, True), 7: (3, False)}
    assert near.near_duplicates(docs.limit(0)).count() == 0


def test_parities_never_differ_more_than_the_sets():
    draw = np.random.default_rng(7)
    for size in (3, 200, 5000):
        a, b = (draw.integers(0, 1 << 63, size=size, dtype=np.uint64) for _ in range(2))
        b[: size // 2] = a[: size // 2]
        x, y = near.parity_bits(a), near.parity_bits(b)
        assert sum(int(v).bit_count() for v in (x ^ y).view(np.uint64)) <= len(np.setxor1d(a, b))
