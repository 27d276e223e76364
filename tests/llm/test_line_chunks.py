import random

from pathweave.llm import line_chunks


def _lines(draw, n):
    return [" ".join(draw.choice("abcdefghij") * draw.randint(1, 4) for _ in range(draw.randint(3, 12))) for _ in range(n)]


def _clean(docs):
    return {r["document"]["doc_id"]: r for r in line_chunks.remove_repeated_chunks(docs).collect()}


def test_shared_passages_stay_once_and_unique_lines_stay(documents):
    draw = random.Random(3)
    passage = _lines(draw, 30)
    texts = {i: _lines(draw, draw.randint(0, 5)) + (passage if i % 2 else []) + _lines(draw, 4) for i in range(12)}
    rows = _clean(documents(*[(i, "\n".join(t)) for i, t in texts.items()]))
    assert rows[1]["text"] == "\n".join(texts[1])
    for i, lines in texts.items():
        left = rows[i]["text"].split("\n")
        own = [x for x in lines if x not in passage]
        assert [x for x in left if x in own] == own
        if i % 2 and i > 1:
            # Only the two chunks at the passage's edges can mix with other lines.
            assert len(left) - len(own) < 15
        assert rows[i]["n_lines"] - rows[i]["n_removed"] == len(left) or left == [""]


def test_copies_long_lines_and_odd_texts(documents):
    long_line = " ".join(f"w{i}" for i in range(60))
    rows = _clean(
        documents(
            (1, "one\ntwo\nthree"),
            (2, "one\ntwo\nthree"),
            (3, None),
            (4, ""),
            (5, "\n\n\n\n"),
            (6, "\n\n\n\n"),
            (7, "before\n" + long_line + "\nafter this"),
            (8, long_line),
            (9, "one"),
            (None, "p\nq\nr\ns"),
            (10, "p\nq\nr\ns"),
        )
    )
    assert rows[1]["text"] == "one\ntwo\nthree" and rows[2]["n_removed"] >= 2
    assert rows[3]["text"] is None and rows[4]["text"] == "" and rows[6]["text"] == "\n\n\n\n"
    assert long_line in rows[7]["text"] and rows[8]["text"] == ""
    assert rows[9]["text"] == "one"
    assert rows[None]["text"] == "p\nq\nr\ns"


def test_equal_rows_empty_tables_and_clashing_names(documents):
    docs = documents((1, "a b\nc d\ne f"), (1, "a b\nc d\ne f")).selectExpr("*", "1 AS key", "2 AS gone", "3 AS result")
    cleaned = line_chunks.remove_repeated_chunks(docs)
    assert [r["text"] for r in cleaned.collect()] == ["a b\nc d\ne f"] * 2
    assert cleaned.select("document.*").columns == docs.columns
    assert line_chunks.remove_repeated_chunks(docs.limit(0)).count() == 0


def test_nothing_is_left_of_exact_copies(documents):
    draw = random.Random(5)
    texts = ["\n".join(_lines(draw, n)) for n in (1, 2, 3, 5, 8, 13) for _ in range(5)]
    rows = _clean(documents(*enumerate(texts + texts)))
    assert [rows[i]["text"] for i in range(len(texts))] == texts
    assert all(rows[len(texts) + i]["text"] == "" for i in range(len(texts)))


def test_short_passages_go_whole_between_other_lines(documents):
    draw = random.Random(7)
    passages = [[" ".join(f"w{draw.randrange(10**6)}" for _ in range(60 // n + 1)) for _ in range(n)] for n in (2, 3, 5, 10) for _ in range(5)]
    texts = [[f"before {k} {i}", *passage, f"after {k} {i}"] for k in range(3) for i, passage in enumerate(passages)]
    rows = _clean(documents(*[(i, "\n".join(t)) for i, t in enumerate(texts)]))
    for i, lines in enumerate(texts):
        assert rows[i]["text"].split("\n") == (lines if i < len(passages) else [lines[0], lines[-1]])


def test_short_repeats_inside_other_texts_stay(documents):
    code = "def one():\n  if a {\n    b = 1\n  }\n}\n\ndef two():\n  if c {\n    d = 2\n  }\n}"
    answers = "Are you in?\nYes.\nNo.\nWell then?\nYes.\nNo."
    rows = _clean(documents((1, code), (2, answers), (3, "x = 5\n" + code.split("\n\n")[0]), (4, answers)))
    assert rows[1]["text"] == code and rows[2]["text"] == answers and rows[3]["n_removed"] == 0
    assert rows[4]["text"] == ""
