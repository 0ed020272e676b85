"""Quality rules: text statistics, fixed limits, and robust outliers per language and source.

Documents that pass the fixed limits are compared with their peers.  For each
(language, source) a minimum-covariance-determinant estimate is fitted to
transformed statistics: start from medians and spreads, keep the three
quarters of the rows closest to the centre, re-estimate centre and scatter
from them, and repeat.  A document whose Mahalanobis distance to that estimate
is too large is rejected.

Everything is built-in column functions and aggregates.  Moments are summed
with partial aggregation, so a source with a third of all rows costs no more
than many small ones.  A small group leans on its language: the language's
moments count as ``PRIOR_ROWS`` extra rows in every group, at any size.

Defined results for odd input: a null or empty text has no words and fails the
fixed limits; null language or source is a group of its own; repeated rows
count as often as they occur; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from occuspark.llm.text import bind, text_or_empty, words
from occuspark.operators.joins import bounded_broadcast
from occuspark.session import cut_lineage, new_work_dir

SYMBOLS = "#*$%&|<>"
WINDOW = 8                # words in a window when repeats are counted
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
KEEP_SHARE = 0.75         # share of a group the scatter is estimated from
REFINEMENTS = 4
PRIOR_ROWS = 200.0
# Squared distance above which a document is an outlier, in units where the
# median document of a group has the median of a chi-square with one degree of
# freedom per feature.  Text statistics have heavier tails than a normal
# distribution, hence far above the usual 0.999 quantile (20.5 for 5 features).
MAX_DISTANCE = 250.0
CHI_SQUARE_MEDIAN = 4.351  # five degrees of freedom

FEATURES = ("length", "word_length", "symbols", "duplicate_lines", "repeats")
# Smallest spread of each feature: below it, differences carry no meaning
# (most groups have no symbols and no repeated lines at all).
MIN_SPREAD = (0.5, 0.25, 0.05, 0.12, 0.12)


def _repeated_words(tokens: Column) -> Column:
    """Words covered by windows of ``WINDOW`` words that occur at least twice in ``tokens``."""
    codes = F.transform(tokens, lambda w: F.xxhash64(w))

    def covered(h: Column) -> Column:
        # positions of repeated windows, from the windows sorted by content
        def positions(s: Column) -> Column:
            same = lambda x, j: F.coalesce(F.get(s, j)["h"] == x["h"], F.lit(False))
            return F.sort_array(F.transform(F.filter(s, lambda x, i: same(x, i - 1) | same(x, i + 1)),
                                            lambda x: x["p"]))

        ordered = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("p"))))
        return bind(bind(ordered, positions), lambda p: F.aggregate(
            F.transform(p, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW)))),
            F.lit(0), lambda total, x: total + x))

    def windows(c: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(c) - WINDOW)
        return F.when(F.size(c) < WINDOW, F.array().cast("array<bigint>")).otherwise(
            F.transform(starts, lambda i: F.xxhash64(*[F.get(c, i + k) for k in range(WINDOW)])))

    # most texts repeat no window; only the others need the positions
    return bind(bind(codes, windows), lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))


def text_statistics(text: Column) -> Column:
    """Struct of the counts the rules work on, for one text."""
    lines = F.transform(F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]")),
                        lambda line: F.xxhash64(line))
    return bind(words(text), lambda w: F.struct(
        F.size(w).cast("bigint").alias("n_words"),
        F.char_length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("bigint").alias("word_chars"),
        (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
        F.size(lines).cast("bigint").alias("n_lines"),
        _repeated_words(w).cast("bigint").alias("n_repeat_words")))


def fails_limits(s: Column) -> Column:
    """Too short, or too much of the text is repeated windows."""
    return (s["n_words"] < MIN_WORDS) | (s["n_repeat_words"] * 100 > s["n_words"] * MAX_REPEAT_PERCENT)


def features(s: Column) -> list[Column]:
    """Transformed statistics, each roughly symmetric within a source."""
    n = F.greatest(s["n_words"], F.lit(1)).cast("double")
    return [F.log(n), s["word_chars"] / n, F.sqrt(s["n_symbols"] / n),
            F.sqrt(s["n_dup_lines"] / F.greatest(s["n_lines"], F.lit(1))), F.sqrt(s["n_repeat_words"] / n)]


def _pairs() -> list[tuple[int, int]]:
    return [(i, j) for i in range(len(FEATURES)) for j in range(i + 1)]


def _moments(rows: DataFrame, keys: list[str]) -> DataFrame:
    x = [F.col(f"x{i}") for i in range(len(FEATURES))]
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("double").alias("n"), *[F.sum(c).alias(f"s{i}") for i, c in enumerate(x)],
        *[F.sum(x[i] * x[j]).alias(f"q{i}{j}") for i, j in _pairs()])


def _scatter(rows: DataFrame) -> DataFrame:
    """Centre and Cholesky factor of the covariance of each (language, source)."""
    sums = ["n", *[f"s{i}" for i in range(len(FEATURES))], *[f"q{i}{j}" for i, j in _pairs()]]
    group = _moments(rows, ["lang", "source"])
    language = group.groupBy(F.col("lang").alias("_lang")).agg(*[F.sum(c).alias(f"_{c}") for c in sums])
    pooled = group.join(language, F.col("lang").eqNullSafe(F.col("_lang"))).select(
        "lang", "source", *[(F.col(c) + F.col(f"_{c}") * (PRIOR_ROWS / F.col("_n"))).alias(c) for c in sums])
    centre = pooled.select("lang", "source", *[(F.col(f"s{i}") / F.col("n")).alias(f"m{i}") for i in range(len(FEATURES))],
                           *[(F.col(f"q{i}{j}") / F.col("n")).alias(f"q{i}{j}") for i, j in _pairs()])
    for i, j in _pairs():  # row by row, each entry from those already there
        v = F.col(f"q{i}{j}") - F.col(f"m{i}") * F.col(f"m{j}")
        for k in range(j):
            v = v - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
        floor = F.lit(MIN_SPREAD[i] ** 2)
        centre = centre.withColumn(f"l{i}{j}", F.sqrt(F.greatest(v, F.lit(0.0)) + floor) if i == j else v / F.col(f"l{j}{j}"))
    return centre.select("lang", "source", *[f"m{i}" for i in range(len(FEATURES))], *[f"l{i}{j}" for i, j in _pairs()])


def _distance(x: list[Column]) -> Column:
    """Squared Mahalanobis distance by forward substitution with the Cholesky factor."""
    total, z = F.lit(0.0), []
    for i, c in enumerate(x):
        v = c - F.col(f"m{i}")
        for k in range(i):
            v = v - F.col(f"l{i}{k}") * z[k]
        z.append(v / F.col(f"l{i}{i}"))
        total = total + z[-1] * z[-1]
    return total


def _with_group(rows: DataFrame, groups: DataFrame, n_groups: int) -> DataFrame:
    renamed = groups.withColumnsRenamed({"lang": "_g_lang", "source": "_g_source"})
    return rows.join(bounded_broadcast(renamed, rows=n_groups), F.col("lang").eqNullSafe(F.col("_g_lang"))
                     & F.col("source").eqNullSafe(F.col("_g_source")), "left")


def fit_groups(stats: DataFrame) -> DataFrame:
    """One row per (language, source): centre, Cholesky factor and distance scale.

    ``stats`` has lang, source and the struct ``s`` of :func:`text_statistics`.
    """
    rows = stats.filter(~fails_limits(F.col("s"))).select(
        "lang", "source", *[f.alias(f"x{i}") for i, f in enumerate(features(F.col("s")))])
    x = [F.col(f"x{i}") for i in range(len(FEATURES))]
    medians = rows.groupBy("lang", "source").agg(
        *[F.percentile_approx(c, 0.5).alias(f"m{i}") for i, c in enumerate(x)],
        *[(F.percentile_approx(c, 0.75) - F.percentile_approx(c, 0.25)).alias(f"r{i}") for i, c in enumerate(x)])
    groups = cut_lineage(medians.select("lang", "source", *[f"m{i}" for i in range(len(FEATURES))], *[
        (F.greatest(F.col(f"r{i}") / 1.349, F.lit(MIN_SPREAD[i])) if i == j else F.lit(0.0)).alias(f"l{i}{j}")
        for i, j in _pairs()]))
    n_groups = groups.count()
    for _ in range(REFINEMENTS):
        near = _with_group(rows, groups, n_groups).select("lang", "source", *x, _distance(x).alias("d"))
        limit = near.groupBy("lang", "source").agg(F.percentile_approx("d", KEEP_SHARE, 1000).alias("limit"))
        groups = cut_lineage(_scatter(_with_group(near, limit, n_groups).filter(F.col("d") <= F.col("limit"))
                                      .select("lang", "source", *x)))
    scale = _with_group(rows, groups, n_groups).select("lang", "source", _distance(x).alias("d")) \
        .groupBy(F.col("lang").alias("_s_lang"), F.col("source").alias("_s_source")) \
        .agg((F.greatest(F.percentile_approx("d", 0.5, 1000), F.lit(1.0)) / CHI_SQUARE_MEDIAN).alias("scale"))
    return cut_lineage(groups.join(scale, F.col("lang").eqNullSafe(F.col("_s_lang"))
                                   & F.col("source").eqNullSafe(F.col("_s_source"))).drop("_s_lang", "_s_source"))


def judge(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``distance`` and ``kept`` to rows with lang, source and ``s``."""
    s = F.col("s")
    columns = rows.columns
    return _with_group(rows, groups, groups.count()).select(
        *[F.col(f"`{c}`") for c in columns], fails_limits(s).alias("base_failed"),
        (_distance(features(s)) / F.greatest(F.col("scale"), F.lit(0.25))).alias("distance")) \
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= MAX_DISTANCE, F.lit(True)))


def quality_report(documents: DataFrame) -> DataFrame:
    """Statistics and verdict of every document."""
    stats = cut_lineage(documents.select("doc_id", "lang", "source", text_statistics(text_or_empty()).alias("s")))
    judged = judge(stats, fit_groups(stats))
    return judged.select("doc_id", *[F.col(f"s.{c}").alias(c) for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")], "base_failed", "kept", "distance")


def keep_good(documents: DataFrame) -> DataFrame:
    """The documents that pass, with their columns; texts are never shuffled.

    Documents are written beside their statistics, which cost more than a second read.
    """
    folder = new_work_dir(documents.sparkSession, "quality")
    own = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("_row")
    documents.select(own, "lang", "source", text_statistics(text_or_empty()).alias("s")).write.parquet(folder)
    rows = documents.sparkSession.read.parquet(folder)
    return judge(rows, fit_groups(rows.select("lang", "source", "s"))).filter("kept").select("_row.*")
