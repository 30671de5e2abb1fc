"""Line-first cleaning: drop bad lines, then documents that lose too much text.

Every line is judged alone by rules on its punctuation, on menus and on
boilerplate. What is left of a document is kept if enough of its text is left.
Everything here is a Spark expression on one row, so there is no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Phrases of machine-made lines in English, German, French and Spanish.
BOILERPLATE = (
    "cookie policy",
    "privacy policy",
    "terms of use",
    "terms of service",
    "enable javascript",
    "lorem ipsum",
    "click here",
    "sign in",
    "log in",
    "subscribe to our newsletter",
    "share on facebook",
    "skip to content",
    "datenschutzerklärung",
    "nutzungsbedingungen",
    "javascript aktivieren",
    "hier klicken",
    "newsletter abonnieren",
    "zum inhalt springen",
    "politique de confidentialité",
    "conditions d'utilisation",
    "activer javascript",
    "cliquez ici",
    "se connecter",
    "aller au contenu",
    "política de privacidad",
    "términos de uso",
    "activar javascript",
    "haga clic aquí",
    "iniciar sesión",
    "saltar al contenido",
)
_PHRASES = rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(BOILERPLATE)})(?![\p{{L}}\p{{N}}])"
#: What stands between the entries of a menu or of a path of pages.
SEPARATORS = "|»›•>"
LOUD = ("!!!", "???")
#: Up to this many characters, one phrase marks the whole line.
SHORT_LINE = 80


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _drop(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _words(text: Column) -> Column:
    """Words of a text; splitting leaves an empty text before a leading and after a trailing space."""
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def _repeated_words(words: Column, size: int = 8) -> Column:
    """How many words stand in a run of ``size`` words that occurs twice or more.

    Runs are compared by 64-bit hashes. Only texts with a repeated run sort
    them; a covered word counts for the last run that starts at or before it.
    """

    def covered(runs: Column) -> Column:
        def starts(s: Column) -> Column:
            twin = F.filter(
                s,
                lambda x, i: ((i > 0) & (F.get(s, i - 1)["run"] == x["run"]))
                | F.coalesce(F.get(s, i + 1)["run"] == x["run"], F.lit(False)),
            )
            return F.sort_array(F.transform(twin, lambda x: x["at"]))

        def total(at: Column) -> Column:
            gaps = F.transform(at, lambda x, i: F.least(F.coalesce(F.get(at, i + 1) - x, F.lit(size)), F.lit(size)))
            return F.aggregate(gaps, F.lit(0).cast("int"), lambda a, b: a + b)

        placed = F.transform(runs, lambda r, i: F.struct(r.alias("run"), i.alias("at")))
        repeated = F.size(F.array_distinct(runs)) < F.size(runs)
        return F.when(repeated, _let(F.sort_array(placed), lambda s: _let(starts(s), total))).otherwise(0)

    def runs(hashes: Column) -> Column:
        last = F.size(hashes) - size + 1
        return F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(hashes, i, size)))

    hashed = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) > size, _let(hashed, lambda h: _let(runs(h), covered))).otherwise(0).cast("long")


def bad_line(line: Column) -> Column:
    """Whether a line with a word fails a rule.

    Punctuation: over a tenth of its letters and signs are symbols, three
    exclamation marks or question marks stand together, or most of its letters are
    capitals in a line of more than 20. Menus: three or more bars, or other
    separators of a menu's entries. Repetition: in a line of ten or more
    words, under a third are distinct. Boilerplate: a line of up to
    ``SHORT_LINE`` characters holds one of the phrases of ``BOILERPLATE``, or
    these make up a fifth or more of a longer one.
    """
    solid = F.length(_drop(line, SPACES))
    marks = solid - F.length(_drop(line, SPACES + SYMBOLS))
    loud = reduce(Column.__or__, [F.contains(line, F.lit(m)) for m in LOUD])
    separators = F.length(line) - F.length(_drop(line, SEPARATORS))
    letters = F.length(F.translate(line, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    shouted = F.length(line) - letters

    def about_phrases(lower: Column) -> Column:
        # Few lines hold a phrase at all, and a plain search tells these sooner than a pattern.
        held = reduce(Column.__or__, [F.contains(lower, F.lit(p)) for p in BOILERPLATE])
        rest = F.length(F.regexp_replace(lower, _PHRASES, ""))
        return held & lower.rlike(_PHRASES) & ((F.length(lower) <= SHORT_LINE) | (5 * (F.length(lower) - rest) >= F.length(lower)))

    phrase = _let(F.lower(line), about_phrases)
    dull = _let(
        F.split(line, r"[\x20\x09-\x0D]+"), lambda w: (F.size(w) >= 10) & (3 * F.size(F.array_distinct(w)) < F.size(w))
    )
    return (10 * marks > solid) | (solid > 20) & (2 * shouted > solid) | loud | (separators >= 3) | phrase | dull


def clean_lines(docs: DataFrame, text: str = "text", max_lost: float = 0.3) -> DataFrame:
    """``docs`` with measures of each text, its cleaned text, and whether to keep it.

    New columns: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
    (lines with a word that equal an earlier line), ``n_repeat_words`` (words
    in a run of eight words found twice or more), ``base_failed`` (under 20
    words, or over 30 % of them repeated), ``cleaned_text`` (without the lines
    that fail :func:`bad_line`), ``lost_chars`` (characters in words lost with
    them) and ``kept``: neither ``base_failed`` nor more than ``max_lost`` of
    the characters in words lost. A null text counts as empty and is not kept.
    Existing columns of these names are replaced.
    """
    full = F.coalesce(F.col(text), F.lit(""))
    lines = F.split(full, "\n")

    def measured(words: Column) -> Column:
        return F.struct(F.size(words).cast("long").alias("n_words"), _repeated_words(words).alias("n_repeat_words"))

    def sifted(every: Column) -> Column:
        filled = F.filter(every, lambda x: F.length(F.btrim(x, F.lit(SPACES))) > 0)
        good = F.filter(every, lambda x: ~((F.length(F.btrim(x, F.lit(SPACES))) > 0) & bad_line(x)))
        return F.struct(
            _let(filled, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            F.array_join(good, "\n").alias("cleaned_text"),
        )

    names = ["n_words", "n_repeat_words", "n_dup_lines", "cleaned_text"]
    made = F.struct(_let(_words(full), measured).alias("w"), _let(lines, sifted).alias("l"))
    # One generated row per document keeps the costly parts from being computed again in later columns.
    out = docs.select("*", F.inline(F.array(made)).alias("_w", "_l"))
    parts = {n: F.col(f"{'_w' if n in names[:2] else '_l'}.{n}") for n in names}
    word_chars = F.length(_drop(full, SPACES)).cast("long")
    out = out.withColumns(
        parts | {"word_chars": word_chars, "n_symbols": (F.length(full) - F.length(_drop(full, SYMBOLS))).cast("long")}
    )
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    lost = F.col("word_chars") - F.length(_drop(F.col("cleaned_text"), SPACES))
    out = out.withColumns({"base_failed": failed, "lost_chars": lost}).drop("_w", "_l")
    return out.withColumn("kept", ~F.col("base_failed") & (F.col("lost_chars") <= max_lost * F.col("word_chars")))
