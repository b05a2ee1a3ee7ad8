"""URL verdicts from host and path rules, and from character models of accepted and rejected URLs.

Everything is a DataFrame expression: n-gram counts, smoothing, scoring and
calibration run inside Spark's own operators.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.session import stored

LONGEST_GRAM = 5
SMOOTHING = 4.0
# Of every five training URLs, the one that sets the threshold instead.
FOLDS = 5
# Counts of the model of accepted URLs and of that of rejected ones.
SIDES = ("yes", "no")


class Rule(NamedTuple):
    """A verdict for a host with its subdomains and for paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty for NULL or without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def longest_rule(rules: list[Rule], host: Column, path: Column, value: str) -> Column:
    """``text`` or ``verdict`` of the longest rule that fits, else NULL."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.lit(getattr(rule, value))).otherwise(found)
    return found


def _grams(urls: DataFrame, *kept: str) -> DataFrame:
    """The ``kept`` columns and, for each character after the scheme, the ``gram`` of up to five characters that ends there."""
    text = F.concat(F.lit("^"), F.lower(F.regexp_replace("url", r"(?s)^.*?://", "")), F.lit("$"))
    at = F.sequence(F.lit(2), F.char_length("_text"))
    gram = F.transform(at, lambda i: F.substring("_text", F.greatest(i - LONGEST_GRAM + 1, F.lit(1)), F.least(i, F.lit(LONGEST_GRAM))))
    return urls.withColumn("_text", text).select(*kept, F.explode(gram).alias("gram"))


def _endings(gram: str) -> Column:
    """The gram's last character, its last two, and so on up to the whole gram."""
    return F.transform(F.sequence(F.lit(1), F.char_length(gram)), lambda n: F.right(F.col(gram), n))


def gram_counts(urls: DataFrame) -> DataFrame:
    """(gram, yes, no, yes_all, no_all): how often accepted and rejected URLs hold each n-gram, and its context.

    ``urls`` has ``url`` and ``accepted`` (boolean). Every n-gram of up to five
    characters is kept, so the models grow with the URLs they learn from.
    """
    longest = _grams(urls, "accepted").groupBy("gram").agg(F.count_if("accepted").alias("yes"), F.count_if(~F.col("accepted")).alias("no"))
    grams = longest.select("yes", "no", F.explode(_endings("gram")).alias("gram")).groupBy("gram")
    same_context = Window.partitionBy(F.expr("left(gram, char_length(gram) - 1)"))
    return grams.agg(*[F.sum(s).alias(s) for s in SIDES]).withColumns({f"{s}_all": F.sum(s).over(same_context) for s in SIDES})


def log_ratios(grams: DataFrame, counts: DataFrame) -> DataFrame:
    """(gram, ratio): how much likelier the gram's last character is in accepted URLs than in rejected ones.

    Each model's probability of a character after its context is smoothed
    towards that after the next shorter context. A character is judged in the
    longest context in which it was seen; grams whose last character is new are left out.
    """
    endings = grams.select(F.col("gram").alias("whole"), F.explode(_endings("gram")).alias("gram"))
    known = F.struct(F.char_length("gram").alias("size"), *[c for s in SIDES for c in (s, f"{s}_all")])
    found = endings.join(counts, "gram").groupBy("whole").agg(F.array_sort(F.collect_list(known)).alias("found"))

    def chance(side: str) -> Column:
        longer = lambda shorter, x: (x[side] + SMOOTHING * shorter) / (x[f"{side}_all"] + SMOOTHING)
        return F.aggregate("found", F.lit(1 / 256), longer)

    return found.select(F.col("whole").alias("gram"), F.log(chance("yes") / chance("no")).alias("ratio"))


def url_scores(urls: DataFrame, counts: DataFrame) -> DataFrame:
    """(url, score): the mean log ratio over the characters of each distinct URL."""
    numbered = stored(urls.select("url").distinct().withColumn("number", F.monotonically_increasing_id()), "urls")
    rows = _grams(numbered, "number")
    ratios = log_ratios(rows.select("gram").distinct(), counts)
    means = rows.join(ratios, "gram", "left").groupBy("number").agg(F.avg(F.coalesce("ratio", F.lit(0.0))).alias("score"))
    return numbered.join(means, "number").select("url", "score")


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """(page_id, host, path, rule, verdict, score) of every row of ``pages`` (page_id, url).

    The longest rule that fits decides. Other URLs are judged by character
    models of those the rules allow and block. On URLs held out from training,
    the threshold lies as many standard deviations below the allowed ones' mean
    score as above the blocked ones'.
    ``score`` is NULL for a NULL URL; such a page, and all others if the rules
    allow or block nothing, is allowed. Repeated rows stay.
    """
    host, path = host_and_path(F.col("url"))
    judged = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    rule = {c: longest_rule(rules, F.col("host"), F.col("path"), c) for c in ("text", "verdict")}
    judged = judged.withColumns({"rule": rule["text"], "ruled": rule["verdict"]})
    known = judged.where("ruled IS NOT NULL").select("url", (F.col("ruled") == "allow").alias("accepted")).distinct()
    held_out = F.pmod(F.crc32("url"), F.lit(FOLDS)) == 0
    counts = gram_counts(known.where(~held_out))
    scores = stored(url_scores(judged.where("url IS NOT NULL"), counts), "scores")
    checked = scores.join(known.where(held_out), "url")
    good, bad = F.when(F.col("accepted"), F.col("score")), F.when(~F.col("accepted"), F.col("score"))
    spread = [F.stddev_pop(side) + 1e-6 for side in (good, bad)]
    limit = checked.agg((F.avg(good) * spread[1] + F.avg(bad) * spread[0]) / (spread[0] + spread[1])).first()[0]
    below = F.col("score") < F.lit(limit).cast("double")
    return judged.join(scores, "url", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", F.when(below, "block").otherwise("allow")).alias("verdict"), "score"
    )
