"""Quality rules: word statistics of each document and robust outliers per language and source.

The statistics are plain rules over the whole text. The verdict on documents that pass them comes
from a minimum covariance determinant (MCD) estimate for every (language, source): the half of
the documents that lie closest together gives the mean and the covariance of their transformed
statistics, and a document far from that mean by Mahalanobis distance is rejected. Junk of up to
half a source cannot move the estimate, and neither can copies, since equal vectors count once.

Short texts scatter more than long ones, so each vector is first taken relative to its group's medians
and scaled by the length of its text.

All steps are DataFrame operations. The texts are read once; the rounds of the estimate run over
two numbers a document, aggregated before each shuffle, so a source may hold any share of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsync.llm.text import WHITE_SPACE, words
from shelfsync.session import new_run_id, work_path
from shelfsync.sources.snapshots import materialize

LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
WINDOW = 8
SYMBOLS = "[#*$%&|<>]"

# The transformed statistics: characters in a word, and the root of those that are no letters.
FEATURES = ["_word_length", "_others"]
# From so many words on, the difference between texts outweighs the scatter within a text.
LONG_TEXT = 1_000
# Groups of fewer different documents say nothing about outliers, so all of theirs stay.
LEAST_GROUP = 12
# Share of a group's documents that an estimate rests on, and what its covariance is multiplied by
# so that it fits all of a normal group: 0.5 / P(chi2(4) <= median of chi2(2)).
CORE_SHARE = 0.5
CONSISTENCY = 3.26
ROUNDS = 4
# Squared distance beyond which a document is rejected. Good texts have longer tails than a normal
# distribution: some hold addresses, numbers or licence lines.
CUTOFF = 80.0
# Added to each variance, so that a covariance can be inverted where a statistic doesn't vary.
_TINY = 1e-6


def _repeated_words(grams: Column) -> Column:
    """The number of words inside windows that occur at least twice; ``grams`` has their hashes."""
    places = F.array_sort(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))

    def covered(sorted_places: Column) -> Column:
        def same(x: Column, i: Column) -> Column:
            return F.coalesce(x["g"] == F.get(sorted_places, i)["g"], F.lit(False))

        starts = F.array_sort(F.transform(F.filter(sorted_places, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["i"]))
        count = F.aggregate(
            starts,
            F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
            lambda acc, s: F.struct((s + WINDOW).alias("end"), (acc["n"] + s + WINDOW - F.greatest(s, acc["end"])).alias("n")),
        )
        return count["n"]

    # The sorted places pass through a one-element array, so that they are worked out once.
    return F.get(F.transform(F.array(places), covered), 0)


def measure(docs: DataFrame, text: str = "text", language: str = "lang", source: str = "source") -> DataFrame:
    """The statistics of each document beside its row, which becomes the struct ``row``.

    * ``n_words``, ``word_chars``: words between white space and the characters in them.
    * ``n_symbols``: characters that prose rarely has.
    * ``n_dup_lines``: lines with a word that equal an earlier line.
    * ``n_repeat_words``: words inside eight-word windows that the text holds twice or more.
    * ``base_failed``: too few words, or too many of them repeated.

    A null text has no words. ``group`` is the pair of language and source; null is a value there.
    """
    split = docs.select(F.struct("*").alias("row"), words(F.col(text), WHITE_SPACE).alias("_words"))
    row = F.col("row")
    lines = F.filter(F.split(row[text], "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    counted = split.select(
        "row",
        F.struct(row[language], row[source]).alias("group"),
        F.size("_words").alias("n_words"),
        F.length(F.array_join("_words", "")).alias("word_chars"),
        F.length(F.regexp_replace(F.array_join("_words", ""), "[\\p{L}\\p{M}]+", "")).alias("_no_letters"),
        F.coalesce(F.regexp_count(row[text], F.lit(SYMBOLS)), F.lit(0)).alias("n_symbols"),
        F.get(F.transform(F.array(lines), lambda x: F.coalesce(F.size(x) - F.size(F.array_distinct(x)), F.lit(0))), 0).alias("n_dup_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"),
    )
    hashed = counted.select(
        "*",
        F.when(
            F.col("n_words") >= WINDOW,
            F.transform(F.sequence(F.lit(0), F.col("n_words") - WINDOW), lambda i: F.xxhash64(*[F.get("_hashes", i + k) for k in range(WINDOW)])),
        ).alias("_grams"),
    )
    repeated = F.when(F.size(F.array_distinct("_grams")) < F.size("_grams"), _repeated_words(F.col("_grams"))).otherwise(0)
    measured = hashed.withColumn("n_repeat_words", F.coalesce(repeated, F.lit(0)))
    n = F.greatest(F.col("n_words"), F.lit(1))
    return measured.select(
        "row",
        "group",
        *[F.col(c).cast("long").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        ((F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))).alias("base_failed"),
        (F.col("word_chars") / n).alias("_word_length"),
        F.sqrt(F.col("_no_letters") / n).alias("_others"),
    )


def _points(measured: DataFrame, centres: DataFrame) -> DataFrame:
    """``measured`` with its statistics relative to the medians of its group and scaled by the text's length,
    as ``_x0`` and so on; null where the group has no ``centres``."""
    scale = F.sqrt(F.col("n_words") * LONG_TEXT / (F.col("n_words") + LONG_TEXT))
    placed = measured.join(centres, "group", "left")
    scaled = placed.withColumns({f"_x{i}": (F.col(x) - F.col(f"_centre{i}")) * scale for i, x in enumerate(FEATURES)})
    return scaled.drop(*[f"_centre{i}" for i in range(len(FEATURES))])


def _distances(points: DataFrame, estimates: DataFrame) -> DataFrame:
    """``points`` with the squared Mahalanobis distance ``_distance`` from their group's estimate."""
    out = points.join(estimates, "group", "left")
    for i in range(len(FEATURES)):
        rest = F.col(f"_x{i}") - F.col(f"_mean{i}")
        for j in range(i):
            rest = rest - F.col(f"_root{i}{j}") * F.col(f"_z{j}")
        out = out.withColumn(f"_z{i}", rest / F.col(f"_root{i}{i}"))
    roots = [f"_root{i}{j}" for i in range(len(FEATURES)) for j in range(i + 1)]
    squares = [F.col(f"_z{i}") * F.col(f"_z{i}") for i in range(len(FEATURES))]
    return out.withColumn("_distance", sum(squares[1:], squares[0])).drop(*roots, *[f"{n}{i}" for n in ("_mean", "_z") for i in range(len(FEATURES))])


def _with_roots(moments: DataFrame) -> DataFrame:
    """The Cholesky root of each group's covariance."""
    out = moments
    for i in range(len(FEATURES)):
        for j in range(i + 1):
            value = CONSISTENCY * F.col(f"_cov{i}{j}") + (_TINY if i == j else 0.0)
            for k in range(j):
                value = value - F.col(f"_root{i}{k}") * F.col(f"_root{j}{k}")
            out = out.withColumn(f"_root{i}{j}", F.sqrt(F.greatest(value, F.lit(_TINY))) if i == j else value / F.col(f"_root{j}{j}"))
    return out.select("group", *[f"_mean{i}" for i in range(len(FEATURES))], *[f"_root{i}{j}" for i in range(len(FEATURES)) for j in range(i + 1)])


def estimate(measured: DataFrame, work_root: str) -> tuple[DataFrame, DataFrame]:
    """(centres, estimates): each group's medians, and the MCD estimate of its documents that pass the plain rules.

    Starting from the medians and the median deviations, each round takes the half of a group that lies closest
    to the estimate and estimates again from it, which can only shrink the covariance's determinant.
    """
    size = range(len(FEATURES))
    different = materialize(measured.where(~F.col("base_failed")).select("group", "n_words", *FEATURES).distinct(), f"{work_root}/different")
    medians = different.groupBy("group").agg(F.count("*").alias("n"), *[F.percentile_approx(x, 0.5).alias(f"_centre{i}") for i, x in enumerate(FEATURES)])
    centres = materialize(medians.where(F.col("n") >= LEAST_GROUP).drop("n"), f"{work_root}/centres")
    points = _points(different, centres).where("_x0 is not null").select("group", *[f"_x{i}" for i in size])
    deviations = points.groupBy("group").agg(*[F.percentile_approx(F.abs(f"_x{i}"), 0.5).alias(f"_dev{i}") for i in size])
    start = deviations.select(
        "group", *[F.lit(0.0).alias(f"_mean{i}") for i in size],
        *[(F.pow(f"_dev{i}", F.lit(2.0)) if i == j else F.lit(0.0)).alias(f"_cov{i}{j}") for i in size for j in range(i + 1)],
    )
    estimates = materialize(_with_roots(start), f"{work_root}/round=0")
    for round_no in range(1, ROUNDS + 1):
        far = _distances(points, estimates)
        limits = materialize(far.groupBy("group").agg(F.percentile_approx("_distance", CORE_SHARE).alias("_limit")), f"{work_root}/limits={round_no}")
        core = far.join(limits, "group").where(F.col("_distance") <= F.col("_limit"))
        moments = core.groupBy("group").agg(
            *[F.avg(f"_x{i}").alias(f"_mean{i}") for i in size],
            *[F.covar_pop(f"_x{i}", f"_x{j}").alias(f"_cov{i}{j}") for i in size for j in range(i + 1)],
        )
        estimates = materialize(_with_roots(moments), f"{work_root}/round={round_no}")
    return centres, estimates


def judge(docs: DataFrame, text: str = "text", language: str = "lang", source: str = "source", keep_text: bool = True) -> DataFrame:
    """Each document's ``row`` with its statistics and ``kept``, the verdict.

    ``kept`` is false where the plain rules fail or the document is an outlier of its language
    and source; a source of very few documents has no outliers. Repeated rows are judged alike; an empty table gives an empty one. With
    ``keep_text`` false the text is left out of ``row``.
    """
    work_root = work_path(docs.sparkSession, "quality", new_run_id())
    measured = measure(docs, text, language, source)
    if not keep_text:
        measured = measured.withColumn("row", F.col("row").dropFields(text))
    measured = materialize(measured, f"{work_root}/measured")
    centres, estimates = estimate(measured, work_root)
    judged = _distances(_points(measured, centres), estimates)
    near = F.coalesce(F.col("_distance") <= CUTOFF, F.lit(True))
    return judged.withColumn("kept", ~F.col("base_failed") & near).drop(*FEATURES, *[f"_x{i}" for i in range(len(FEATURES))], "group")


def quality_report(docs: DataFrame) -> DataFrame:
    """Per document: its statistics, whether the plain rules reject it, and whether it is kept."""
    judged = judge(docs.select("doc_id", "text", "lang", "source"), keep_text=False)
    return judged.select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", F.col("_distance").alias("squared_distance")
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, with their columns as they were."""
    return judge(docs).where("kept").select("row.*")
