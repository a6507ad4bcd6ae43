"""A URL filter: hand-written rules first, a trained classifier for the rest.

A rule names a host, which stands for all its subdomains, and the beginning of a
path; of the rules that fit a URL, the longest decides. URLs without a rule are
judged by a logistic regression on hashed character n-grams of host and path,
trained from a small table of labelled URLs.

The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the end,
with A-Z lower-cased; the path runs from there up to ``?``, ``#`` or the end. Null
URLs and those without ``://`` have neither, fit no rule and are judged by the
classifier like an empty address.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.columns import ascii_lower

GRAM_LENGTHS = (3, 4, 5)
HASH_BUCKETS = 1 << 14


@dataclass(frozen=True)
class Rule:
    """``address`` is a host, a slash and the beginning of a path, such as ``example.org/shop``."""

    address: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        name, _, beginning = self.address.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith("/" + beginning)


def split_url(urls: DataFrame, url: str = "url") -> DataFrame:
    """Add the columns ``host`` and ``path``."""
    at = F.locate("://", F.col(url))
    rest = F.when(at > 0, F.col(url).substr(at + 3, F.length(url))).otherwise("")
    host, path = (F.regexp_extract(rest, "^([^/?#]*)([^?#]*)", group) for group in (1, 2))
    return urls.withColumns({"host": ascii_lower(host), "path": F.coalesce(path, F.lit(""))})


def with_grams(addresses: DataFrame) -> DataFrame:
    """Add ``grams``: the character n-grams of host and path, with marked ends."""
    text = F.concat(F.lit("^"), "host", F.lit("$"), "path", F.lit("$"))

    def grams(length: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(text) - length + 1, F.lit(1)))
        return F.transform(starts, lambda start: F.substring(text, start, F.lit(length)))

    return addresses.withColumn("grams", F.concat(*map(grams, GRAM_LENGTHS)))


def train(labelled: DataFrame, penalty: float = 0.001) -> PipelineModel:
    """Fit the classifier to rows ``url, blocked`` (1 for URLs to block, else 0)."""
    rows = with_grams(split_url(labelled)).select("grams", F.col("blocked").cast("double").alias("label"))
    hashing = HashingTF(inputCol="grams", outputCol="features", numFeatures=HASH_BUCKETS, binary=True)
    return Pipeline(stages=[hashing, LogisticRegression(regParam=penalty, maxIter=50)]).fit(rows)


def judge(pages: DataFrame, rules: list[Rule], model: PipelineModel) -> DataFrame:
    """Rows ``page_id, host, path, rule, verdict, score``; one per page.

    ``score`` is the classifier's probability that the URL should be blocked.
    """
    rows = with_grams(split_url(pages.select("page_id", "url")))
    scored = model.transform(rows).withColumn("score", vector_to_array("probability")[1])
    longest_first = sorted(rules, key=lambda rule: (-len(rule.address), rule.address))
    found = [
        F.when(rule.fits(F.col("host"), F.col("path")), F.struct(F.lit(rule.address), F.lit(rule.verdict)))
        for rule in longest_first
    ]
    rule = F.coalesce(*found, F.lit(None).cast("struct<col1: string, col2: string>"))
    learned = F.when(F.col("score") > 0.5, "block").otherwise("allow")
    return scored.withColumn("found", rule).select(
        "page_id",
        "host",
        "path",
        F.col("found.col1").alias("rule"),
        F.coalesce("found.col2", learned).alias("verdict"),
        "score",
    )
