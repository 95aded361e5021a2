"""Filtering URLs by rules and, where no rule fits, by two character language models.

One model is learnt from accepted URLs and one from rejected URLs. Both are variable-order Markov
models with Witten-Bell smoothing. A URL's score is the difference of its log-likelihoods per
character, calibrated into a probability on labelled URLs that neither model has seen.

Only built-in functions are used. The models are a table, which is broadcast only if it measures
small enough. Nothing is collected but the two rows of the calibration.
"""

import math
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.llm.frames import join_results, checkpoint_frame
from airtally.operators.joins import broadcast_if_small

ALLOW, BLOCK = VERDICTS = ("allow", "block")
CALIBRATION_FOLDS = 5
"""One labelled URL in so many is set aside for the calibration."""

MIN_CONTEXT_COUNT = 2
"""A model passes over contexts that it has seen less often, which makes its order variable."""

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_START, _END, _OTHER = "\x02", "\x03", "\x1a"
_ALPHABET = 95 - 26 + 2
"""Printable ASCII without capitals, the end mark, and one symbol for all other characters."""


class Rule(NamedTuple):
    """Fits a lower-case host and its subdomains, if the URL's path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    return _ascii_lower(_url_part(url, 1))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return _url_part(url, 2)


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    url_col: str = "url",
    examples: DataFrame | None = None,
    max_context: int = 4,
    block_above: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``log_ratio`` and ``block_chance``.

    The longest fitting rule decides, and of two equally long ones the one that blocks. The URLs
    that rules decide, and any further ``examples`` of (url, verdict), train the models of
    ``score_urls``. A URL without a rule is blocked if its chance is above ``block_above``. Rules
    become part of the query plan, so a list of many thousands belongs in ``examples``.

    A null URL counts as an empty one. It has an empty host and path, as has any URL without
    ``://``. URLs of any length are scored whole, repeated rows get the same answer and train
    once, and an empty table gives an empty result. Existing columns with the names above are
    replaced.
    """
    url = F.coalesce(pages[url_col], F.lit(""))
    urls = pages.select(url.alias("url")).distinct()
    urls = urls.withColumns(
        {"host": url_host(urls["url"]), "path": url_path(urls["url"])}
    )
    ruled = checkpoint_frame(
        urls.select("*", _longest_matching_rule(rules).alias("ruling"))
    )

    labels = ruled.select("url", "ruling.verdict")
    if examples is not None:
        labels = labels.unionByName(examples.select("url", "verdict"))
    learnt = F.when(F.col("block_chance") > block_above, BLOCK).otherwise(ALLOW)
    judged = ruled.join(score_urls(labels, max_context), "url").select(
        "url",
        "host",
        "path",
        "ruling.rule",
        F.coalesce("ruling.verdict", learnt).alias("verdict"),
        "log_ratio",
        "block_chance",
    )
    return join_results(pages, url, checkpoint_frame(judged))


def score_urls(urls: DataFrame, max_context: int = 4) -> DataFrame:
    """Learn from the rows of (url, verdict) that have a verdict, and score every distinct URL.

    ``log_ratio`` is the mean over the URL's characters and its end of ln P(block) - ln P(allow).
    ``block_chance`` is its calibrated probability, or 0 unless both verdicts occur. A URL that is
    labelled both ways counts as blocked.
    """
    urls = urls.groupBy(F.coalesce("url", F.lit("")).alias("url")).agg(
        F.max("verdict").alias("verdict")
    )
    set_aside = F.pmod(F.xxhash64("url"), F.lit(CALIBRATION_FOLDS)) == 0
    positions = urls.select(
        "*", F.explode(_char_ngrams(F.col("url"), max_context)).alias("gram")
    )
    counts = (
        F.count_if(~set_aside & (F.col("verdict") == name)).alias(name)
        for name in VERDICTS
    )
    grams = checkpoint_frame(positions.groupBy("gram").agg(*counts))

    # Decimals add up exactly, so a score does not depend on the order of the rows.
    ratios = _ngram_log_ratios(grams).select(
        "gram", F.col("ratio").cast("decimal(14, 10)")
    )
    scored = checkpoint_frame(
        positions.join(broadcast_if_small(checkpoint_frame(ratios)), "gram")
        .groupBy("url", "verdict")
        .agg(F.avg("ratio").cast("double").alias("log_ratio"))
    )
    return scored.select(
        "url", "log_ratio", _block_probability(scored, set_aside).alias("block_chance")
    )


def _url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, group)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    if unknown := {rule.verdict for rule in rules} - set(VERDICTS):
        raise ValueError(
            f"a rule must allow or block, not {', '.join(sorted(unknown))}"
        )

    def ruling(rule: Rule) -> Column:
        on_host = (F.col("host") == rule.host) | F.col("host").endswith(f".{rule.host}")
        fields = F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias(
            "verdict"
        )
        return F.when(on_host & F.col("path").startswith(rule.path), F.struct(*fields))

    longest_first = sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
    )
    no_rule = F.lit(None).cast("struct<rule: string, verdict: string>")
    return F.coalesce(*map(ruling, longest_first), no_rule)


def _char_ngrams(url: Column, max_context: int) -> Column:
    """Every character of the URL, and its end, with the ``max_context`` characters before it."""
    plain = F.regexp_replace(_ascii_lower(url), "[^ -~]", _OTHER)
    framed = F.concat(F.lit(_START * max_context), plain, F.lit(_END))
    return F.regexp_extract_all(framed, F.lit(f"(?=(.{{{max_context + 1}}}))."), 1)


def _ngram_log_ratios(grams: DataFrame) -> DataFrame:
    """Per gram, the log ratio of the two models' probabilities of its last character."""
    suffixes = grams.select(
        "*", F.explode(F.sequence(F.lit(1), F.length("gram"))).alias("width")
    )
    suffixes = suffixes.withColumn("suffix", F.right("gram", "width"))
    context = F.left("suffix", F.length("suffix") - 1).alias("context")
    events = checkpoint_frame(
        suffixes.groupBy("suffix").agg(*(F.sum(v).alias(v) for v in VERDICTS))
    )
    contexts = checkpoint_frame(
        events.groupBy(context).agg(
            *(F.sum(v).alias(f"{v}_total") for v in VERDICTS),
            *(F.count_if(F.col(v) > 0).alias(f"{v}_kinds") for v in VERDICTS),
        )
    )
    levels = events.select("*", context).join(contexts, "context").drop("context")
    figures = [name for name in levels.columns if name != "suffix"]
    ladders = (
        suffixes.select("gram", "width", "suffix")
        .join(levels, "suffix")
        .groupBy("gram")
        .agg(F.sort_array(F.collect_list(F.struct("width", *figures))).alias("ladder"))
    )

    def probability(verdict: str) -> Column:
        def refine(shorter: Column, level: Column) -> Column:
            total = level[f"{verdict}_total"]
            kinds = level[f"{verdict}_kinds"]
            blended = (level[verdict] + kinds * shorter) / (total + kinds)
            return F.when(total >= MIN_CONTEXT_COUNT, blended).otherwise(shorter)

        return F.aggregate("ladder", F.lit(1 / _ALPHABET), refine)

    return ladders.select(
        "gram", F.log(probability(BLOCK) / probability(ALLOW)).alias("ratio")
    )


def _block_probability(scored: DataFrame, set_aside: Column) -> Column:
    """The posterior of two normal score distributions with one variance, which is logistic.

    Too few URLs set aside to tell the two apart leave the ratio itself as the log odds.
    """
    unseen = F.when(set_aside, F.col("log_ratio"))
    by_verdict = scored.where(F.col("verdict").isin(*VERDICTS)).groupBy("verdict")
    summary = by_verdict.agg(
        F.count(unseen).alias("n"),
        F.avg(unseen).alias("mean"),
        F.var_pop(unseen).alias("var"),
    )
    classes = sorted(summary.collect())
    if len(classes) < 2:
        return F.lit(0.0)
    allowed, blocked = classes
    log_odds = F.col("log_ratio")
    if min(allowed.n, blocked.n) >= 2 and blocked.mean > allowed.mean:
        spread = sum(row.n * row.var for row in classes) / (allowed.n + blocked.n - 2)
        slope = (blocked.mean - allowed.mean) / max(spread, 1e-6)
        middle = (blocked.mean + allowed.mean) / 2
        log_odds = slope * (log_odds - middle) + math.log(blocked.n / allowed.n)
    return 1 / (1 + F.exp(-log_odds))
