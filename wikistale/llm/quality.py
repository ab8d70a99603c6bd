"""Quality rules: fixed limits on a text's statistics, then robust outliers per language and source.

The outlier rule estimates centre and covariance of five transformed statistics
by the minimum covariance determinant: from robust starting values, it keeps
the ``SHARE`` of rows nearest to the centre and estimates again, which never
raises the determinant.  Rows far from the centre by Mahalanobis distance are
rejected.  Everything here is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .groups import with_group_facts
from .storage import written

SPACE = r"[ \x09-\x0D]"
SHARE = 0.75
STEPS = 4
# Squared distance beyond which a row is rejected; a normal row exceeds it once in about 70,000.
CUTOFF = 30.0
# Groups with fewer rows are judged with others of their language, then with all.
MIN_ROWS = 100
# Smallest standard deviation taken for each feature, so that one odd character in a spotless source is no outlier.
FEATURES = {"size": 0.5, "word_length": 0.05, "symbols": 0.05, "repeats": 0.2, "lines": 0.2}
_N = len(FEATURES)


def text_statistics(docs: DataFrame, keep: Collection[str]) -> DataFrame:
    """``docs`` (its columns as ``row``) with the counts that the rules use; null texts have no words."""
    text = F.coalesce("text", F.lit(""))
    trimmed = F.trim(text, F.lit(" \t\n\x0b\f\r"))
    words = docs.select(
        F.struct(*[c for c in docs.columns if c in keep]).alias("row"),
        "lang",
        "source",
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE + "+")).alias("words"),
        (F.size(F.split(text, r"[#*$%&|<>]")) - 1).cast("long").alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \x09-\x0D]")).alias("lines"),
    )
    window = F.expr(
        "CASE WHEN size(words) < 5 THEN cast(array() AS array<bigint>) ELSE transform(slice(words, 1, size(words) - 4), "
        "(w, i) -> xxhash64(w, words[i + 1], words[i + 2], words[i + 3], words[i + 4])) END"
    )
    hashed = words.select(
        "row",
        "lang",
        "source",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        window.alias("windows"),
    )
    # Equal windows side by side: the hash in the high bits, the position in as many low bits as the text needs.
    tagged = hashed.withColumn("low", F.expr("shiftleft(1L, length(bin(size(windows)))) - 1")).withColumn(
        "tagged",
        F.expr(
            "CASE WHEN size(array_distinct(windows)) < size(windows) "
            "THEN sort_array(transform(windows, (h, i) -> (h & ~low) | i)) ELSE cast(array() AS array<bigint>) END"
        ),
    )
    found = tagged.withColumn(
        "at",
        F.expr(
            "sort_array(transform(filter(tagged, (h, i) -> (i > 0 AND ((h ^ tagged[i - 1]) & ~low) = 0) "
            "OR (i < size(tagged) - 1 AND ((h ^ get(tagged, i + 1)) & ~low) = 0)), h -> h & low))"
        ),
    )
    covered = F.expr(
        "aggregate(at, named_struct('n', 0L, 'next', 0L), "
        "(s, p) -> named_struct('n', s.n + p + 5 - greatest(s.next, p), 'next', p + 5), s -> s.n)"
    )
    return found.select(*[c for c in hashed.columns if c != "windows"], covered.alias("n_repeat_words"))


def _sweep(estimates: DataFrame) -> DataFrame:
    """Turn the covariance columns ``v_i_j`` (i <= j) into the inverse matrix, by sweeping each row in turn."""
    name = lambda i, j: f"v_{min(i, j)}_{max(i, j)}"
    for k in range(_N):
        pivot = F.col(name(k, k))
        cells = {}
        for i in range(_N):
            for j in range(i, _N):
                if i == k and j == k:
                    new = -1 / pivot
                elif k in (i, j):
                    new = F.col(name(i, j)) / pivot
                else:
                    new = F.col(name(i, j)) - F.col(name(i, k)) * F.col(name(k, j)) / pivot
                cells[name(i, j)] = new
        estimates = estimates.withColumns(cells)
    return estimates.withColumns({name(i, j): -F.col(name(i, j)) for i in range(_N) for j in range(i, _N)})


def _with_distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Add ``distance``: the squared Mahalanobis distance from the centre of the row's group."""
    away = [F.col(x) - F.col(f"m_{i}") for i, x in enumerate(FEATURES)]
    terms = [(1 if i == j else 2) * away[i] * away[j] * F.col(f"v_{i}_{j}") for i in range(_N) for j in range(i, _N)]
    return with_group_facts(rows, estimates, "group").select(*rows.columns, sum(terms[1:], terms[0]).alias("distance"))


def _nearest(rows: DataFrame) -> DataFrame:
    """Rows whose distance is within the ``SHARE`` quantile of their group."""
    limits = rows.groupBy("group").agg(F.percentile_approx("distance", SHARE, 10_000).alias("limit"))
    return with_group_facts(rows, written(limits, "distance_limits"), "group").where("distance <= limit")


def robust_estimates(rows: DataFrame) -> DataFrame:
    """Centre and inverse covariance per ``group`` over the columns :data:`FEATURES`."""
    floors = [x * x for x in FEATURES.values()]
    quartiles = rows.groupBy("group").agg(*[F.percentile_approx(x, [0.25, 0.5, 0.75]).alias(x) for x in FEATURES])
    first = {f"m_{i}": F.col(x)[1] for i, x in enumerate(FEATURES)}
    for i, x in enumerate(FEATURES):
        for j in range(i, _N):
            spread = ((F.col(x)[2] - F.col(x)[0]) / 1.349) ** 2 + floors[i]
            first[f"v_{i}_{j}"] = spread if i == j else F.lit(0.0)
    estimates = written(_sweep(quartiles.select("group", *[v.alias(k) for k, v in first.items()])), "estimates")
    names = list(FEATURES)
    for _ in range(STEPS):
        near = _nearest(_with_distance(rows, estimates))
        sums = [F.avg(x).alias(f"m_{i}") for i, x in enumerate(names)]
        for i in range(_N):
            for j in range(i, _N):
                # The nearest rows vary less than all: 1.4 makes up for the share that is left out.
                value = 1.4 * F.covar_pop(names[i], names[j]) + (floors[i] if i == j else 0.0)
                sums.append(value.alias(f"v_{i}_{j}"))
        estimates = written(_sweep(near.groupBy("group").agg(*sums)), "estimates")
    return estimates


def _grouped(rows: DataFrame) -> DataFrame:
    """Add ``group``: language and source where enough rows share them, else the language, else all rows."""
    sizes = written(rows.groupBy("lang", "source").agg(F.count("*").alias("n")), "group_sizes")
    small = sizes.where(F.col("n") < MIN_ROWS)
    langs = small.groupBy("lang").agg((F.sum("n") >= MIN_ROWS).alias("lang_is_large"))
    own, lang = F.to_json(F.struct("lang", "source")), F.to_json(F.struct("lang"))
    groups = (
        sizes.join(langs.withColumnRenamed("lang", "of"), F.col("lang").eqNullSafe(F.col("of")), "left")
        .select(
            own.alias("own"),
            F.when(F.col("n") >= MIN_ROWS, F.concat(F.lit("source "), own))
            .when(F.col("lang_is_large"), F.concat(F.lit("language "), lang))
            .otherwise("all")
            .alias("group"),
        )
    )
    return with_group_facts(rows.withColumn("own", own), written(groups, "groups"), "own").drop("own")


def judge(docs: DataFrame, keep: Collection[str] = ("doc_id",)) -> DataFrame:
    """One row per document: ``row`` with the columns to ``keep``, its counts, ``base_failed``, ``kept``, ``distance``.

    A text fails the base rules with fewer than ten words, or with more than 20%
    of its words in repeated five-word windows.  Of the others, outliers of their
    language and source are not kept.  Null or empty texts fail; null languages
    and sources form groups of their own; repeated rows are judged alike, each on
    its own; an empty table gives an empty result.  Further columns are ignored.
    """
    short = {"size": F.log(F.greatest("n_words", F.lit(1)).cast("double"))}
    # The constants keep statistics of very short texts near those of an ordinary one.
    short["word_length"] = F.log((F.col("word_chars") + 100) / (F.col("n_words") + 20))
    short["symbols"] = F.sqrt(F.col("n_symbols") / (F.col("word_chars") + 20))
    short["repeats"] = F.sqrt(F.col("n_repeat_words") / (F.col("n_words") + 20))
    short["lines"] = F.sqrt(F.col("n_dup_lines") / (F.col("n_lines") + 4))
    failed = F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    rows = written(text_statistics(docs, keep).withColumns(short).withColumn("base_failed", failed), "text_statistics")
    passed = _grouped(rows.where("NOT base_failed"))
    passed = written(passed, "features")
    judged = _with_distance(passed, robust_estimates(passed.select("group", *FEATURES))).drop("group")
    all_rows = judged.unionByName(rows.where("base_failed").withColumn("distance", F.lit(None).cast("double")))
    return all_rows.select(
        "row",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= CUTOFF)).alias("kept"),
        "distance",
    )
