"""URL verdicts by rules, and by character models where no rule fits.

URLs that rules accept or reject teach two Markov models of the characters in
a URL. A character is predicted from up to five before it, the longest
context seen being smoothed by the shorter ones. What the log-likelihoods of
the two models differ by per character decides, from a threshold calibrated on
the same labels. Everything is plain DataFrame work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.operators.joins import has_at_most

#: Digits count as one character, and so does everything not listed here.
_KNOWN = "a-z0._/^$?=&%#*-"
_ORDER = 5
_SMOOTHING = 4.0
_SYMBOLS = 39
#: The models' table is broadcast up to so many rows.
_BROADCAST_ROWS = 2_000_000


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower-case ASCII letters and path; both empty without ``://`` or URL."""
    at = F.instr(url, "://")
    rest = F.coalesce(F.when(at > 0, F.substring(url, at + 3, F.length(url))), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    host = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def add_rules(pages: DataFrame, rules: dict[str, str], url: str = "url") -> DataFrame:
    """``pages`` with host, path, the longest rule that fits (or null) and what it says.

    A rule is a host, a slash and the beginning of a path (``org/fr/``), with
    ``allow`` or ``block``. It fits its host and all subdomains. Rules are a
    short list and become one expression.
    """
    host, path = host_and_path(F.col(url))
    parts = pages.withColumns({"host": host, "path": path})
    rule, says = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, verdict in sorted(rules.items(), key=lambda r: (len(r[0]), r[0])):
        name, _, start = text.partition("/")
        own = (F.col("host") == name) | F.col("host").endswith("." + name)
        fits = own & F.col("path").startswith("/" + start)
        rule, says = F.when(fits, text).otherwise(rule), F.when(fits, verdict).otherwise(says)
    return parts.withColumns({"rule": rule, "ruled": says})


def _model_text(url: Column) -> Column:
    """The whole URL from its host on, as the models read it; empty without ``://`` or URL."""
    at = F.instr(url, "://")
    text = F.lower(F.coalesce(F.when(at > 0, F.substring(url, at + 3, F.length(url))), F.lit("")))
    return F.regexp_replace(F.regexp_replace(text, r"[0-9]+", "0"), f"[^{_KNOWN}]", "*")


def _with_grams(texts: DataFrame) -> DataFrame:
    """A row for each character of ``_text``, and one for its end, with the characters before it as ``gram``."""
    padded = F.concat(F.lit("^" * _ORDER), F.col("_text"), F.lit("$"))
    places = texts.select("*", padded.alias("_padded"), F.explode(F.sequence(F.lit(1), F.length("_text") + 1)).alias("_at"))
    return places.withColumn("gram", F.substring("_padded", F.col("_at"), F.lit(_ORDER + 1))).drop("_padded", "_at")


def _likelihood_ratios(grams: DataFrame) -> DataFrame:
    """(gram, ratio) for every gram, from the columns accepted and rejected that count it.

    Each order's probabilities are smoothed by those of the order below; a gram
    that no labelled URL holds takes the ratio of its longest known ending.
    """
    ratios = grams.select("gram")
    below = None
    for order in range(_ORDER + 1):
        own = F.substring("gram", _ORDER + 1 - order, order + 1)
        counts = grams.groupBy(own.alias("own")).agg(F.sum("accepted").alias("a"), F.sum("rejected").alias("r"))
        counts = counts.where("a + r > 0")
        context = F.substring("own", 1, order)
        totals = counts.groupBy(context.alias("context")).agg(F.sum("a").alias("all_a"), F.sum("r").alias("all_r"))
        counts = counts.withColumn("context", context).join(totals, "context")
        if below is None:
            counts = counts.withColumns({"low_a": F.lit(1 / _SYMBOLS), "low_r": F.lit(1 / _SYMBOLS)})
        else:
            counts = counts.withColumn("ending", F.substring("own", 2, order)).join(below, "ending")
        smooth = {
            f"p_{x}": (F.col(x) + _SMOOTHING * F.col(f"low_{x}")) / (F.col(f"all_{x}") + _SMOOTHING) for x in "ar"
        }
        counts = counts.withColumns(smooth)
        below = counts.select(F.col("own").alias("ending"), F.col("p_a").alias("low_a"), F.col("p_r").alias("low_r"))
        ratio = counts.select(F.col("own").alias(f"own_{order}"), F.log(F.expr("p_a / p_r")).alias(f"ratio_{order}"))
        ratios = ratios.join(ratio, F.substring("gram", _ORDER + 1 - order, order + 1) == F.col(f"own_{order}"), "left")
    best = F.coalesce(*(f"ratio_{order}" for order in range(_ORDER, -1, -1)), F.lit(0.0))
    return ratios.select("gram", best.alias("ratio"))


def _threshold(scores: DataFrame) -> float:
    """Where the error rates of accepted and rejected URLs add up to least."""
    bins = scores.groupBy(F.round("score", 2).alias("bin")).agg(F.sum("accepted").alias("a"), F.sum("rejected").alias("r"))
    up_to = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    below_a, below_r = (F.coalesce(F.sum(x).over(up_to), F.lit(0)) for x in "ar")
    wrong = F.try_divide(below_a, F.sum("a").over(whole)) - F.try_divide(below_r, F.sum("r").over(whole))
    middle = (F.col("bin") + F.coalesce(F.lag("bin").over(Window.orderBy("bin")), F.col("bin"))) / 2
    found = bins.select(middle.alias("at"), wrong.alias("wrong")).dropna().orderBy("wrong", "at").first()
    return float("-inf") if found is None else found["at"]


def judge_urls(pages: DataFrame, rules: dict[str, str], url: str = "url", store=lambda df: df) -> DataFrame:
    """``pages`` with host, path, rule, verdict (``allow`` or ``block``) and score.

    The verdict is the rule's, or else that of the character models, which
    read whole URLs, queries and fragments included. They learn from all pages
    under rules; a fifth of these, by a hash of the URL, calibrates the
    threshold instead. The threshold lies where the two classes' error rates
    add up to least, midway between the scores next to it. Without labels of
    both kinds every other URL is allowed. ``score`` is the mean difference of
    the models' log-likelihoods per character. A null URL has an empty host
    and path. Repeated rows stay and get equal verdicts. Columns called host,
    path, rule, verdict or score are replaced.

    ``store`` may write tables and read them back: the different URLs with
    their labels, the models and the scores. The models grow with the corpus
    and are broadcast only while they are small.
    """
    ruled = add_rules(pages.drop("host", "path", "rule", "ruled", "verdict", "score"), rules, url).withColumn("_text", _model_text(F.col(url)))
    calibrates = F.coalesce(F.pmod(F.xxhash64(url), F.lit(5)) == 0, F.lit(False))

    def labels(own: Column, prefix: str) -> list[Column]:
        names = {"accepted": "allow", "rejected": "block"}
        return [F.count_if(own & (F.col("ruled") == verdict)).alias(prefix + name) for name, verdict in names.items()]

    texts = store(ruled.groupBy("_text").agg(*labels(~calibrates, ""), *labels(calibrates, "held_")))
    counted = _with_grams(texts).groupBy("gram").agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))
    ratios = store(_likelihood_ratios(store(counted)))
    if has_at_most(ratios, _BROADCAST_ROWS):
        ratios = F.broadcast(ratios)
    held = [F.col(f"held_{name}").alias(name) for name in ("accepted", "rejected")]
    grams = _with_grams(texts.select("_text", *held)).join(ratios, "gram", "left")
    scores = store(grams.groupBy("_text", "accepted", "rejected").agg(F.avg("ratio").alias("score")))
    other = F.when(F.col("score") >= _threshold(scores.where("accepted + rejected > 0")), "allow").otherwise("block")
    judged = ruled.join(scores.select("_text", "score"), "_text", "left")
    kept = [F.col(f"`{c}`") for c in ruled.columns if c not in ("ruled", "_text")]
    return judged.select(*kept, F.coalesce("ruled", other).alias("verdict"), "score")
