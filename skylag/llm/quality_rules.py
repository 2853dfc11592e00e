"""Quality rules: counts of a text's faults and its divergence from real language.

A document's shares of character classes, and the shares of the common words
among each other, are compared with those of four languages by Jensen-Shannon
distance (0: equal, 1: nothing in common).  A text without any common word of
these languages has nothing in common with them.  Short texts are too noisy for that, so each comparison needs a
minimum length.  All of it runs as column expressions, one row at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.llm.native_text import BLANK_CLASS, bind, words
from skylag.llm.text_tables import read_text_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"

#: Shares of upper-case letters, digits, symbols, punctuation and all other characters in running text.
CHARACTER_SHARES = {
    "en": (0.03, 0.01, 0.001, 0.03, 0.929),
    "de": (0.06, 0.01, 0.001, 0.03, 0.899),
    "fr": (0.03, 0.01, 0.001, 0.04, 0.919),
    "es": (0.03, 0.01, 0.001, 0.03, 0.929),
}
#: Occurrences of the most common words per thousand words of running text.
COMMON_WORDS = {
    "en": {"the": 60, "of": 30, "and": 28, "to": 26, "a": 22, "in": 20, "is": 11, "that": 11, "for": 9, "it": 9},
    "de": {"der": 33, "die": 32, "und": 28, "in": 18, "den": 12, "von": 11, "zu": 11, "das": 10, "des": 8, "ist": 8},
    "fr": {"de": 50, "la": 28, "le": 22, "et": 21, "les": 19, "des": 17, "en": 14, "un": 11, "que": 10, "est": 9},
    "es": {"de": 62, "la": 40, "que": 30, "el": 28, "en": 27, "los": 16, "se": 12, "del": 12, "un": 10, "por": 9},
}
MAX_CHARACTER_DISTANCE = 0.2
MAX_WORD_DISTANCE = 0.7
MIN_CHARACTERS = 200
MIN_COMPARED_WORDS = 100
_BINS = sorted({w for table in COMMON_WORDS.values() for w in table})


def js_distance(counts: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance of a histogram from reference shares; null for an empty histogram."""
    whole = F.aggregate(counts, F.lit(0.0), lambda a, c: a + c)
    total = sum(reference)

    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = bind(whole, lambda n: F.zip_with(
        F.transform(counts, lambda c: c / F.nullif(n, F.lit(0.0))), F.array(*[F.lit(q / total) for q in reference]),
        lambda p, q: (part(p, q) + part(q, p)) / 2))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, t: a + t), F.lit(0.0)))


def _occurrences(ws: Column, word: str) -> Column:
    return F.size(F.filter(ws, lambda w: w == word)).cast("double")


def _repeated(ws: Column) -> Column:
    """Number of words inside three-word windows that occur at least twice."""
    # Window hashes carry their position in the low bits: sorted, equal windows are neighbours.
    low = F.pow(F.lit(2.0), F.floor(F.log2(F.size(ws) + 1.0)) + 1).cast("long") - 1

    def windows(mask: Column) -> Column:
        return F.sort_array(F.transform(F.sequence(F.lit(0), F.size(ws) - 3), lambda i: F.xxhash64(
            F.get(ws, i), F.get(ws, i + 1), F.get(ws, i + 2)).bitwiseAND(F.bitwise_not(mask)).bitwiseOR(i.cast("long"))))

    def places(mask: Column) -> Column:
        def same(a: Column, b: Column) -> Column:
            return F.coalesce(a.bitwiseXOR(b).between(F.lit(0), mask), F.lit(False))

        return bind(windows(mask), lambda keys: F.sort_array(F.transform(F.filter(
            keys, lambda k, i: same(k, F.get(keys, i - 1)) | same(k, F.get(keys, i + 1))), lambda k: k.bitwiseAND(mask))))

    covered = bind(bind(low, places), lambda at: F.aggregate(
        F.transform(at, lambda p, i: F.least(F.lit(3).cast("long"), p - F.get(at, i - 1))), F.lit(0).cast("long"), lambda a, c: a + c))
    return F.when(F.size(ws) >= 3, covered).otherwise(F.lit(0).cast("long"))


def quality_columns(text: Column) -> dict[str, Column]:
    """Named measures of a text; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))

    def only(keep: str) -> Column:
        return F.length(F.regexp_replace(text, f"[^{keep}]+", "")).cast("double")

    def word_measures(ws: Column) -> Column:
        common = F.filter(F.transform(ws, F.lower), lambda w: w.isin(_BINS))
        return F.struct(
            F.size(ws).cast("long").alias("n_words"), F.length(F.array_join(ws, "")).cast("long").alias("word_chars"),
            _repeated(ws).alias("n_repeat_words"),
            bind(common, lambda c: F.array(*[_occurrences(c, b) for b in _BINS])).alias("common"))

    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(f"[^{BLANK_CLASS}]"))
    return {
        "measures": bind(words(text), word_measures),
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
        "n_dup_lines": bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "classes": F.array(only(r"\p{Lu}"), only(r"\p{Nd}"), only(r"#*$%&|<>"), only(r".,;:!?'\"()\-")),
    }


def quality_report(docs: DataFrame) -> DataFrame:
    """Quality measures and verdict of every document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns a
    row per input row: ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (under 50 words, or
    over half of them in repeated windows), ``kept``, and the two distances.
    Null, empty and blank texts have no words and fail.
    """
    return docs.select("doc_id", _verdict(F.col("text")).alias("found")).select("doc_id", "found.*")


def _verdict(text: Column) -> Column:
    """All columns of the report as one struct.

    Every step is bound to a name, so a filter on one field computes the
    measures once.
    """
    def distances(m: Column) -> Column:
        known = F.aggregate(m.classes, F.lit(0.0), lambda a, c: a + c)
        shares = F.concat(m.classes, F.array(F.greatest(m.measures.word_chars - known, F.lit(0.0))))
        common = m.measures.common
        by_word = F.when(F.forall(common, lambda c: c == 0), 1.0).otherwise(F.least(*[
            js_distance(common, [float(t.get(b, 0)) for b in _BINS]) for t in COMMON_WORDS.values()]))
        return F.struct(
            m.measures.n_words.alias("n_words"), m.measures.word_chars.alias("word_chars"), m.n_symbols.alias("n_symbols"),
            m.n_dup_lines.alias("n_dup_lines"), m.measures.n_repeat_words.alias("n_repeat_words"),
            bind(shares, lambda x: F.least(*[js_distance(x, list(q)) for q in CHARACTER_SHARES.values()])).alias("character_distance"),
            F.when(m.measures.n_words > 0, by_word).alias("word_distance"))

    def decision(d: Column) -> Column:
        failed = (d.n_words < MIN_WORDS) | (100 * d.n_repeat_words > MAX_REPEATED_PERCENT * d.n_words)
        strange = ((d.word_chars >= MIN_CHARACTERS) & (d.character_distance > MAX_CHARACTER_DISTANCE)) \
            | ((d.n_words >= MIN_COMPARED_WORDS) & (d.word_distance > MAX_WORD_DISTANCE))
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
        return F.struct(*[d[n].alias(n) for n in names], failed.alias("base_failed"), (~failed & ~F.coalesce(strange, F.lit(False))).alias("kept"),
                        d.character_distance.alias("character_distance"), d.word_distance.alias("word_distance"))

    measures = F.struct(*[c.alias(n) for n, c in quality_columns(text).items()])
    return bind(bind(measures, distances), decision)


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text passes all rules, with all their columns."""
    return docs.where(_verdict(F.col("text")).kept)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of all ``documents``."""
    return quality_report(read_text_table(spark, tables_dir, "documents"))
