import re
from collections import Counter

from pathweave.llm import quality_rules as rules

PROSE = "The {0} river runs past the old mill and on to the quiet sea where {0} boats lie at rest in the evening light of {0}."


def brute_counts(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_counts_equal_a_brute_force_version(documents):
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "a b c d e f g h a b c d e f g h",
        "x " * 40,
        "a b c d e f g h i \n\n a b c d e f g h i \r\n#*$ <b>|&%",
        "é ü\nsame line\nother\nsame line\n\n",
        "p q r s t u v w x p q r s t u v w y q r s t u v w x",
    ]
    rows = rules.measure_texts(documents(*enumerate(texts))).collect()
    for row in rows:
        m = row["measures"]
        assert (m["n_words"], m["word_chars"], m["n_symbols"], m["n_dup_lines"], m["n_repeat_words"]) == brute_counts(texts[row["doc_id"]])


def test_limits_follow_the_group(documents):
    plain = [(i, PROSE.format(f"w{i}"), "en", "books") for i in range(300)]
    # Every text of this source carries table bars, so there they are usual.
    tables = [(1000 + i, PROSE.format(f"| t{i} |"), "en", "tables") for i in range(300)]
    odd = [(5000, PROSE.format("| | |"), "en", "books"), (5001, "short text", None, None), (5002, None, "en", "books")]
    docs = documents(*plain, *tables, *odd)
    kept = {r["doc_id"] for r in rules.keep_quality(docs).collect()}
    assert kept == {r[0] for r in plain + tables}


def test_small_groups_null_keys_and_clashing_columns(spark, documents):
    docs = documents(*[(i, PROSE.format(i), None if i % 2 else "xx", None) for i in range(30)], (30, PROSE.format(1), "xx", None)).selectExpr("*", "1 AS measures", "2 AS kept", "3 AS n_words")
    kept = rules.keep_quality(docs)
    assert kept.columns == docs.columns
    assert kept.count() == 31
    assert rules.keep_quality(docs.limit(0)).count() == 0


def test_small_sources_are_judged_by_their_own_kind(documents):
    prose = [(i, PROSE.format(f"w{i}"), "en", "books") for i in range(1000)]
    formulas = [(2000 + i, PROSE.format(f"$*|<>$ {i} |<>*$"), "en", "formulas") for i in range(150)]
    alone = [(5000, PROSE.format("$*|<>$ 1 |<>*$"), "en", "unknown")]
    kept = {r["doc_id"] for r in rules.keep_quality(documents(*prose, *formulas, *alone)).collect()}
    assert kept == {r[0] for r in prose + formulas}
