"""Filter out documents that are outliers for their language, using only Spark SQL expressions.

Each document is described by two histograms: one over character classes, and one over the most
common words of its language. Each is compared with the language's profile by Jensen-Shannon
distance, which ranges from 0 for identical histograms to 1 for disjoint ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.llm.corpus import WORD, sql_let, sql_literal
from cohortflow.operators.skew import salted_join
from cohortflow.storage import materialize

# The first character class: non-uppercase letters and whitespace, which make up most prose.
_PLAIN_CHAR_PATTERN = r"[a-z ]+|[\s\p{Ll}\p{Lo}\p{Lm}\p{M}\p{Z}]"

# The other classes: uppercase, digits and sentence punctuation. Anything else counts as a symbol.
_CHAR_CLASS_PATTERNS = (
    r"[\p{Lu}\p{Lt}]+",
    r"\p{N}+",
    r"""[.,;:?'"()\p{Pd}\p{Pi}\p{Pf}¿。，、]+""",
)
_CLASS_COUNT = len(_CHAR_CLASS_PATTERNS) + 2

# Characters that are typical of markup, menus and spam.
_MARKUP = r"[#*$%&|<>]"

# Only short lowercase or caseless words qualify as common words, which excludes frequent junk tokens.
_COMMON_WORD = r"\A[\p{Ll}\p{Lo}\p{M}]{1,20}\z"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    Attributes:
        least_words: Minimum word count. Shorter documents fail, as their histograms are unreliable.
        most_repeated_percent: Maximum percentage of words covered by repeated trigrams.
        class_distance: Maximum character-class distance for a very long document.
        word_distance: Maximum common-word distance for a very long document.
        class_slack: Tolerance for sampling noise in short texts. It is divided by the document's
            character count and added to the squared distance threshold.
        word_slack: The same tolerance for common words, divided by the document's word count.
        common_words: Number of common words in each language profile.
        least_documents: Minimum number of documents of at least ``least_words`` words that a
            language needs. Below it, only the corpus-wide character classes are compared.
    """

    least_words: int = 50
    most_repeated_percent: int = 50
    class_distance: float = 0.14
    word_distance: float = 0.27
    class_slack: float = 8.0
    word_slack: float = 3.0
    common_words: int = 16
    least_documents: int = 10


def build_language_profiles(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build a reference profile for each ``lang`` in ``docs``, treating null as its own language.

    Returns the ``language`` hash, its ``class_shares``, its ``common_words`` and their
    ``word_shares``, whose last element is the share of all other words. Class shares are medians
    across documents, so they are robust to a minority of junk. There is one row per language with
    at least ``least_documents``, plus a null ``language`` row with the corpus-wide class shares.
    """
    texts = docs.selectExpr("xxhash64(lang) AS language", "coalesce(text, '') AS text")
    min_words_pattern = sql_literal(rf"\A(?:\s*+\S++){{{rules.least_words}}}")
    # Round the shares so that the exact median buffers at most 1,001 values per class.
    medians = (f"median(round(classes[{n}] / size, 3))" for n in range(_CLASS_COUNT))
    class_profiles = materialize(
        texts.filter(f"text <> '' AND text RLIKE {min_words_pattern}")
        .selectExpr("language", *_characters_sql())
        .selectExpr("language", "size", f"{_class_counts_sql()} AS classes")
        .rollup("language")
        .agg(
            F.count("*").alias("documents"),
            F.expr(f"array({', '.join(medians)}) class_shares"),
        ),
        "class-references",
    )

    word_counts = materialize(
        texts.selectExpr("language", f"explode({_words_sql()}) AS word")
        .groupBy("language", "word")
        .count(),
        "word-counts",
    )
    frequency_window = Window.partitionBy("language").orderBy(F.desc("count"), "word")
    top_words = (
        word_counts.filter(F.col("word").rlike(_COMMON_WORD))
        .withColumn("place", F.row_number().over(frequency_window))
        .filter(F.col("place") <= rules.common_words)
        .groupBy("language")
        .agg(F.expr("sort_array(collect_list(struct(place, word, count))) AS top"))
    )
    word_profiles = (
        word_counts.groupBy("language")
        .agg(F.sum("count").alias("words"))
        .join(top_words, "language")
    )
    shares_sql = f"transform({_append_remainder_sql('top.count', 'words')}, n -> n / words) AS word_shares"
    return materialize(
        class_profiles.filter(F.col("documents") >= rules.least_documents)
        .join(
            word_profiles.selectExpr(
                "language", "top.word AS common_words", shares_sql
            ),
            "language",
            "left",
        )
        .drop("documents"),
        "language-references",
    )


def apply_quality_rules(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    trusted: DataFrame | None = None,
) -> DataFrame:
    """Add a ``quality`` struct column to ``docs``, replacing any existing column of that name.

    Language profiles are built from the ``trusted`` documents, which default to ``docs``. The
    struct has these fields:

    - ``n_words`` and ``word_chars``: the number of words and of code points in them;
    - ``n_symbols``: the number of characters typical of markup;
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words covered by trigrams that occur more than once;
    - ``base_failed``: whether the text is too short or too repetitive;
    - ``kept``: whether it passes those base checks and both distance checks;
    - ``class_distance`` and ``word_distance``.

    Null text is treated as empty and fails. A distance is null if the text has no words or no
    profile is available, and a null distance passes. Rows are evaluated independently, so
    duplicate rows get the same result.
    """
    profiles = build_language_profiles(docs if trusted is None else trusted, rules)
    global_class_shares = (
        profiles.filter("language IS NULL").agg(F.first("class_shares")).scalar()
    )
    keyed_docs = docs.drop("quality").selectExpr(
        "struct(*) AS doc", "xxhash64(lang) AS language", "coalesce(text, '') AS text"
    )
    lines_sql = f"filter(split(text, '\\n'), line -> line RLIKE {sql_literal(WORD)})"
    with_counts = (
        salted_join(keyed_docs, profiles, ["language"], "left")
        .withColumn("class_shares", F.coalesce("class_shares", global_class_shares))
        .selectExpr(
            "*",
            f"{_word_metrics_sql()} AS of_words",
            f"{lines_sql} AS lines",
            *_characters_sql(),
        )
        .selectExpr(
            "* EXCEPT (text, of_words, lines, rest)",
            "of_words.*",
            f"bigint(regexp_count(rest, {sql_literal(_MARKUP)})) AS n_symbols",
            "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
            f"IF(of_words.n_words > 0, {_class_counts_sql()}, NULL) AS class_counts",
        )
    )
    with_distances = with_counts.selectExpr(
        "*",
        f"{_jensen_shannon_distance_sql('class_counts', 'class_shares')} AS class_distance",
        f"{_jensen_shannon_distance_sql('word_counts', 'word_shares')} AS word_distance",
    )

    base_failed_sql = (
        f"n_words < {rules.least_words}"
        f" OR 100 * n_repeat_words > {rules.most_repeated_percent} * n_words"
    )
    is_outlier_sql = (
        f"size * (pow(class_distance, 2) - {rules.class_distance**2}D) > {rules.class_slack}D OR "
        f"n_words * (pow(word_distance, 2) - {rules.word_distance**2}D) > {rules.word_slack}D"
    )
    quality_sql = f"""struct(
        n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, {base_failed_sql} AS base_failed,
        ({base_failed_sql} OR {is_outlier_sql}) IS NOT TRUE AS kept, class_distance, word_distance)"""
    # The explode blocks predicate pushdown, which would recompute every metric inside the filter.
    return with_distances.selectExpr(
        "doc", f"explode(array({quality_sql})) AS quality"
    ).select("doc.*", "quality")


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`apply_quality_rules`, unchanged."""
    packed = docs.select("lang", "text", F.struct("*").alias("row"))
    return apply_quality_rules(packed, rules).filter("quality.kept").select("row.*")


def _words_sql() -> str:
    """Build SQL to tokenize ``text``. Java's built-in class is a faster equivalent of ``WORD``."""
    word_pattern = sql_literal(r"\S+")
    return f"regexp_extract_all(text, {word_pattern}, 0)"


def _word_metrics_sql() -> str:
    """Build SQL for a struct of all word-level metrics of ``text``.

    A separate words column would be serialized into a row and deserialized on every access.
    """
    metrics = f"""named_struct(
        'n_words', bigint(size(words)), 'word_chars', bigint(length(concat_ws('', words))),
        'n_repeat_words', {_repeated_word_count_sql()}, 'word_counts', {_word_counts_sql()})"""
    return sql_let(metrics, words=_words_sql())


def _append_remainder_sql(counts: str, total: str) -> str:
    """Build SQL that appends ``total - sum(counts)`` to the ``counts`` array."""
    remainder = f"{total} - aggregate(known, 0L, (so_far, n) -> so_far + n)"
    return sql_let(
        f"array_append(known, {remainder})", known=f"CAST({counts} AS array<bigint>)"
    )


def _characters_sql() -> tuple[str, str]:
    """Build SQL for ``size``, the text length, and ``rest``, the text minus its plain characters."""
    return (
        "length(text) AS size",
        f"regexp_replace(text, {sql_literal(_PLAIN_CHAR_PATTERN)}, '') AS rest",
    )


def _class_counts_sql() -> str:
    """Build SQL that counts characters per class from the :func:`_characters_sql` columns."""
    counts = ["size - length(rest)"]
    counts += [
        f"length(rest) - length(regexp_replace(rest, {sql_literal(pattern)}, ''))"
        for pattern in _CHAR_CLASS_PATTERNS
    ]
    return _append_remainder_sql(f"array({', '.join(counts)})", "size")


def _word_counts_sql() -> str:
    """Build SQL that counts each of the ``common_words`` in ``words``, then all other words."""
    common_counts = sql_let(
        "transform(common_words, (word, n) -> size(found) - size(array_remove(found, n + 1)))",
        listed="array_join(common_words, ',')",
        found="array_remove(transform(words, word -> find_in_set(word, listed)), 0)",
    )
    return _append_remainder_sql(common_counts, "size(words)")


def _repeated_word_count_sql() -> str:
    """Build SQL that counts the ``words`` covered by trigrams that occur more than once.

    Sorting makes equal trigrams adjacent. They are first sorted as integers, with the hash in the
    high bits and the position in the low bits. Only those that share a hash are re-sorted by text.
    """
    trigram = "words[start], words[start + 1], words[start + 2]"

    def adjacent_duplicates_sql(items: str, equality_template: str) -> str:
        equals_next = equality_template.format(
            f"get({items}, n)", f"get({items}, n + 1)"
        )
        return sql_let(
            f"transform(array_union(firsts, transform(firsts, n -> n + 1)), n -> {items}[n])",
            firsts=f"filter(sequence(0, size({items})), n -> {equals_next})",
        )

    covered_counts = (
        "transform(starts, (start, n) -> least(3, get(starts, n + 1) - start))"
    )
    return sql_let(
        f"aggregate({covered_counts}, 0L, (so_far, n) -> so_far + n)",
        hashed=f"""sort_array(transform(slice(words, 3, size(words)),
            (word, start) -> shiftleft(bigint(hash({trigram})), 32) | start))""",
        suspects=f"""transform({adjacent_duplicates_sql("hashed", "shiftright({} ^ {}, 32) = 0")},
            item -> int(item & {2**32 - 1}))""",
        spelled=f"""sort_array(transform(suspects,
            start -> named_struct('text', concat_ws(' ', {trigram}), 'start', start)))""",
        starts=f"sort_array({adjacent_duplicates_sql('spelled', '{}.text = {}.text')}.start)",
    )


def _jensen_shannon_distance_sql(counts: str, reference: str) -> str:
    """Build SQL for the base-2 Jensen-Shannon distance between two unnormalized histograms."""

    def normalize_sql(bins: str) -> str:
        total = f"aggregate({bins}, 0D, (so_far, n) -> so_far + n)"
        return sql_let(f"transform({bins}, n -> try_divide(n, total))", total=total)

    term = " + ".join(f"IF({x} > 0, {x} * log2(2 * {x} / (p + q)), {x})" for x in "pq")
    terms = f"zip_with({normalize_sql(counts)}, {normalize_sql(reference)}, (p, q) -> {term})"
    return f"sqrt(abs(aggregate({terms}, 0D, (so_far, term) -> so_far + term)) / 2)"
