"""URL filter: explicit host and path rules first, then a character language model ratio.

Two character models, one of accepted and one of rejected URLs, give each
character a probability from the longest preceding stretch seen in training.
A URL is judged by the difference of its two log-likelihoods per character.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperdigest.llm.tables import let, stage

#: Longest stretch of characters that a model looks at, the predicted one included.
MAX_ORDER = 4
#: Weight of the next shorter stretch's probability in a stretch's own, in observations.
PRIOR = 2.0


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (``host/path`` to verdict, a short list) that fits, else null.

    A rule fits its host and all subdomains of it when the path starts with the rule's.
    """
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        rule_host, _, rule_path = rule.partition("/")
        same_host = (host == rule_host) | host.endswith(f".{rule_host}")
        fits.append(F.when(same_host & path.startswith(f"/{rule_path}"), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def grams(text: Column) -> Column:
    """For every character of ``text``, the stretches of 1 to MAX_ORDER characters that end there."""

    def ending_at(chars: Column, end: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.least(end, F.lit(MAX_ORDER))), lambda n: F.array_join(F.slice(chars, end - n + 1, n), ""))

    return let(F.split(text, ""), lambda chars: F.flatten(F.transform(F.sequence(F.lit(1), F.size(chars)), lambda end: ending_at(chars, end))))


def fit_ratio(urls: DataFrame, text_col: str, accepted_col: str) -> DataFrame:
    """Weight of every stretch seen in training: what it adds to the log-likelihood difference.

    A stretch's probability is smoothed towards that of the stretch without
    its first character, and its weight is the change against that shorter
    stretch. Summed over a URL, the weights give each character the ratio of
    its longest known stretch.
    """
    accepted = F.col(accepted_col).cast("int")
    seen = urls.filter(F.length(text_col) > 0).select(accepted.alias("yes"), F.explode(grams(F.col(text_col))).alias("gram"))
    counts = stage(seen.groupBy("gram").agg(F.sum("yes").alias("yes"), F.sum(1 - F.col("yes")).alias("no")), "url-grams")
    order, shorter, context = F.length("gram"), F.expr("substring(gram, 2)"), F.expr("left(gram, length(gram) - 1)")
    totals = counts.groupBy(order.alias("order"), context.alias("context")).agg(F.sum("yes").alias("all_yes"), F.sum("no").alias("all_no"))
    counts = stage(
        counts.withColumns({"order": order, "context": context, "shorter": shorter}).join(totals, ["order", "context"]), "url-contexts"
    )
    letters = max(counts.filter("order = 1").count(), 1)
    weights, level = [], None
    for n in range(1, MAX_ORDER + 1):
        own = counts.filter(F.col("order") == n)
        own = own.join(level, "shorter") if level else own.withColumns({"p_yes": F.lit(1 / letters), "p_no": F.lit(1 / letters)})
        p = {c: (F.col(c) + PRIOR * F.col(f"p_{c}")) / (F.col(f"all_{c}") + PRIOR) for c in ("yes", "no")}
        before = F.log(F.col("p_yes") / F.col("p_no"))
        fitted = stage(own.select("gram", p["yes"].alias("q_yes"), p["no"].alias("q_no"), (F.log(p["yes"] / p["no"]) - before).alias("weight")), "url-model")
        weights.append(fitted.select("gram", "weight"))
        level = fitted.select(F.col("gram").alias("shorter"), F.col("q_yes").alias("p_yes"), F.col("q_no").alias("p_no"))
    return stage(reduce(DataFrame.union, weights), "url-weights")


def score_urls(urls: DataFrame, weights: DataFrame, text_col: str) -> DataFrame:
    """Log-likelihood difference per character of every distinct non-empty text; above 0 looks accepted."""
    # Each short row becomes some hundred, so they are dealt out first.
    tasks = int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = urls.filter(F.length(text_col) > 0).repartition(tasks, text_col)
    parts = dealt.select(text_col, F.explode(grams(F.col(text_col))).alias("gram"))
    total = F.sum(F.coalesce("weight", F.lit(0.0))) / F.count_if(F.length("gram") == 1)
    return parts.join(weights, "gram", "left").groupBy(text_col).agg(total.alias("score"))


def free_part(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """Host and path without the labels and directories that the rules speak of.

    As many labels at the host's end and directories at the path's start are left
    out as the longest rule has. Else a model of the rules' verdicts would only
    learn the rules themselves, and judge every other URL by its top-level domain.
    """
    hosts, paths = zip(*(rule.split("/", 1) for rule in rules)) if rules else ([], [])
    labels, directories = max((h.count(".") + 1 for h in hosts), default=0), max((p.count("/") for p in paths), default=0)
    names = F.split(host, r"\.")
    front = F.array_join(F.slice(names, F.lit(1), F.greatest(F.size(names) - labels, F.lit(0))), ".")
    return F.concat(front, F.regexp_replace(path, rf"^(?:/[^/]*(?=/)){{0,{directories}}}", ""))


def filter_urls(pages: DataFrame, rules: dict[str, str], wrongly_blocked: float = 0.02, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Host, path, fitting rule, score and verdict (allow or block) of every URL.

    The URLs that a rule decides train the two models, by the part of them that no
    rule speaks of; a fifth of the hosts is held back. The threshold is set so
    that the models block the share ``wrongly_blocked`` of the allowed URLs held
    back. Every URL without a rule gets the models' verdict. A URL without ``://``
    (or null) has an empty host and path; it is allowed, as is everything when the
    rules decide too little to learn from. URLs are judged whole, however long,
    and repeated rows each.
    """
    judged = pages.select(id_col, url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    verdicts = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair))
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    judged = stage(judged.withColumns({"rule_verdict": verdicts[F.col("rule")], "address": free_part(F.col("host"), F.col("path"), rules)}), "urls")
    known = judged.filter("rule is not null").withColumns({"accepted": F.col("rule_verdict") == "allow", "held_back": F.crc32("host") % 5 == 0})
    weights = fit_ratio(known.filter("not held_back"), "address", "accepted")
    scores = stage(score_urls(judged.select("address").distinct(), weights, "address"), "url-scores")
    allowed = known.filter("accepted and held_back").select("address").distinct().join(scores, "address")
    threshold = allowed.agg(F.percentile_approx("score", wrongly_blocked, 10_000)).first()[0]
    looks_bad = F.col("score") < F.lit(threshold if threshold is not None else float("-inf"))
    verdict = F.coalesce("rule_verdict", F.when(looks_bad, "block").otherwise("allow"))
    return judged.join(scores, "address", "left").select(id_col, "host", "path", "rule", verdict.alias("verdict"), "score")
