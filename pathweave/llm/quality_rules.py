"""Quality rules whose limits adapt to each language and source.

A fixed cutoff ("at most 10% symbols") is wrong for most corpora: sources and
languages differ.  Here every document is measured, the measures of each
(language, source) are summarized by mergeable quantile sketches, and a
document is rejected when a measure lies far outside what is usual for its
own group.  Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathweave.llm.columns import let, whole_row
from pathweave.session import cut_lineage

WINDOW_WORDS = 8
#: Each rule: how far beyond the usual range (three interquartile ranges past
#: the quartiles) a document may still lie, and whether low values count too.
RULES = {
    "symbol_share": (0.03, False),
    "punctuation_share": (0.05, False),
    "duplicate_line_share": (0.40, False),
    "word_length": (1.5, True),
}
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


def _repeated_words(words: Column) -> Column:
    """Words inside any window of eight that occurs twice or more, each word counted once."""
    size = F.lit(WINDOW_WORDS)

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, i: F.least(size, F.coalesce(F.get(places, i + 1) - p, size)))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    def repeats(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def shared(found: Column) -> Column:
            same = F.filter(found, lambda w, i: (F.get(found, i - 1)["h"] == w["h"]) | (F.get(found, i + 1)["h"] == w["h"]))
            return F.sort_array(F.transform(same, lambda w: w["i"]))

        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(let(let(ordered, shared), covered))

    def windows(found: Column) -> Column:
        """Hashes of all windows: pairs of words, then pairs of pairs, then of fours."""

        def widened(hashes: Column, by: int) -> Column:
            return let(hashes, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + by))))

        hashes = widened(widened(widened(F.transform(found, lambda w: F.xxhash64(w)), 1), 2), 4)
        return F.slice(hashes, F.lit(1), F.size(found) - (WINDOW_WORDS - 1))

    return F.when(F.size(words) > WINDOW_WORDS, let(let(words, windows), repeats)).otherwise(0).cast("long")


def measure_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds the struct column ``measures`` to ``docs``.

    It holds the counts ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` and ``n_repeat_words`` and the shares the rules look at.
    Words are separated by ASCII white space.  A null text has no words.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    pieces = F.split(body, r"[\x20\x09-\x0D]", -1)
    lines = F.filter(F.split(body, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def counts(parts: Column) -> Column:
        word_chars = (F.length(body) - F.size(parts) + 1).cast("long")
        return let(
            F.array_remove(parts, ""),
            lambda words: F.struct(F.size(words).cast("long").alias("n_words"), word_chars.alias("word_chars"), _repeated_words(words).alias("n_repeat_words")),
        )

    def measures(c: Column) -> Column:
        n_symbols = F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("long")
        punctuation = F.regexp_count(body, F.lit(r"[!-/:-@\[-`{-~]"))
        line_counts = let(lines, lambda x: F.struct(F.size(x).alias("all"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("again")))
        chars, words = F.greatest(c["word_chars"], F.lit(1)), F.greatest(c["n_words"], F.lit(1))
        return F.transform(
            F.array(F.struct(n_symbols.alias("symbols"), punctuation.alias("marks"), line_counts.alias("lines"))),
            lambda m: F.struct(
                c["n_words"].alias("n_words"),
                c["word_chars"].alias("word_chars"),
                m["symbols"].alias("n_symbols"),
                m["lines"]["again"].alias("n_dup_lines"),
                c["n_repeat_words"].alias("n_repeat_words"),
                F.round(m["symbols"] / chars, 3).alias("symbol_share"),
                F.round(m["marks"] / chars, 3).alias("punctuation_share"),
                F.round(m["lines"]["again"] / F.greatest(m["lines"]["all"], F.lit(1)), 3).alias("duplicate_line_share"),
                F.round(c["word_chars"] / words, 2).alias("word_length"),
            ),
        )[0]

    return docs.withColumn("measures", let(let(pieces, counts), measures))


def base_failed(measures: Column) -> Column:
    """Too short, or mostly repeated passages: rejected in any group."""
    return (measures["n_words"] < MIN_WORDS) | (100 * measures["n_repeat_words"] > MAX_REPEAT_PERCENT * measures["n_words"])


def adaptive_limits(measured: DataFrame, language: str = "lang", source: str = "source", wider_docs: int = 20, sketch_size: int = 4096) -> DataFrame:
    """The allowed range of each rule for every (language, source).

    One row per group with ``low_<rule>`` and ``high_<rule>``.  Quantile
    sketches are built per group and merged upward.  The quartiles of a group
    are blended with those of its language, which count as ``wider_docs``
    documents, and those of a language with the corpus in the same way, so
    limits change gradually with the size of a group.  How far the blended
    quartiles lie apart widens the usual range.  Documents under the
    minimum length are not measured: their shares say little.
    """
    usable = F.col("measures")["n_words"] >= MIN_WORDS
    sketches = [F.kll_sketch_agg_double(F.when(usable, F.col("measures")[rule].cast("double")), sketch_size).alias(rule) for rule in RULES]
    groups = measured.groupBy(F.col(language).alias("language"), F.col(source).alias("source")).agg(F.count_if(usable).alias("n"), *sketches)
    groups = cut_lineage(groups)

    def merged(by: list[str]) -> DataFrame:
        return groups.groupBy(*by).agg(F.sum("n").alias("n"), *[F.kll_merge_agg_double(rule, sketch_size).alias(rule) for rule in RULES])

    def quartiles() -> Column:
        def quartile(rule: str, q: float) -> Column:
            return F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double(F.col(rule), F.lit(q)))

        return F.struct(*[F.struct(quartile(rule, 0.25).alias("low"), quartile(rule, 0.75).alias("high"), F.lit(0.0).alias("apart")).alias(rule) for rule in RULES])

    def blended(own: str, n: str, wider: str) -> Column:
        weight = F.col(n) / (F.col(n) + wider_docs)

        def blend(rule: str) -> Column:
            a, b = F.col(own)[rule], F.col(wider)[rule]
            low, high = (weight * a[side] + (1 - weight) * b[side] for side in ("low", "high"))
            apart = weight * (1 - weight) * F.greatest(F.abs(a["low"] - b["low"]), F.abs(a["high"] - b["high"])) + (1 - weight) * b["apart"]
            return F.when(F.col(n) > 0, F.struct(low.alias("low"), high.alias("high"), apart.alias("apart"))).otherwise(b)

        return F.struct(*[blend(rule).alias(rule) for rule in RULES])

    def limits(usual: str) -> list[Column]:
        out = []
        for rule, (slack, both) in RULES.items():
            low, high, apart = (F.col(usual)[rule][x] for x in ("low", "high", "apart"))
            reach = 3 * (high - low + apart) + slack
            out += [(low - reach if both else F.lit(-1.0)).alias(f"low_{rule}"), (high + reach).alias(f"high_{rule}")]
        return out

    own = groups.select("language", "source", "n", quartiles().alias("own"))
    languages = merged(["language"]).select(F.col("language").alias("of"), F.col("n").alias("of_n"), quartiles().alias("of_language"))
    corpus = merged([]).select(quartiles().alias("of_corpus"))
    languages = languages.crossJoin(F.broadcast(corpus)).select("of", blended("of_language", "of_n", "of_corpus").alias("wider"))
    joined = own.join(languages, own["language"].eqNullSafe(languages["of"]))
    return cut_lineage(joined.select("language", "source", blended("own", "n", "wider").alias("usual")).select("language", "source", *limits("usual")))


def judge_quality(measured: DataFrame, language: str = "lang", source: str = "source") -> DataFrame:
    """Adds ``base_failed`` and ``kept`` to rows with ``measures``.

    ``measured`` is read twice: once for the limits, once for the verdicts.
    Null languages and sources are groups of their own.  Repeated rows are
    judged alike.  Empty and null texts are rejected as too short.
    """
    limits = adaptive_limits(measured, language, source)
    joined = measured.join(limits, measured[language].eqNullSafe(limits["language"]) & measured[source].eqNullSafe(limits["source"]), "left")
    usual = F.lit(True)
    for rule in RULES:
        value = F.col("measures")[rule]
        usual = usual & F.coalesce(value.between(F.col(f"low_{rule}"), F.col(f"high_{rule}")), F.lit(True))
    failed = base_failed(F.col("measures"))
    return joined.select(*[measured[c] for c in measured.columns], failed.alias("base_failed"), (~failed & usual).alias("kept"))


def keep_quality(docs: DataFrame, text: str = "text", language: str = "lang", source: str = "source") -> DataFrame:
    """The documents that pass the rules, with their columns unchanged, whatever their names."""
    measured = measure_texts(docs.select(whole_row(docs).alias("document"), F.col(text).alias("text"), F.col(language).alias("lang"), F.col(source).alias("source")))
    return judge_quality(measured.drop("text")).where("kept").select("document.*")
