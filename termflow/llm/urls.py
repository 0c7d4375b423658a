"""Judging URLs: rules first, then a logistic regression on hashed character n-grams."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Made-up hosts and paths of common kinds, as the small table that the regression learns from.
ALLOWED = """news.example library.example weather.example university.example city-council.example
museum.example gardening.example recipes.example history.example science-journal.example
blog.travel.example docs.software.example www.school.example m.theatre.example forum.cycling.example
hospital.example www.standards.example encyclopedia.example maps.example blog.painting.example
www.bookshop.example bakery.example m.football.example archive.example www.orchestra.example""".split()
BLOCKED = """casino.example online-casino-win.example free-bets.example bet-bonus.example poker-win.example
cheap-pills.example pills-pharmacy.example viagra-cheap.example ads-track.example track-click-ads.example
adserver.example spam-farm.example link-farm.example m.free-money.example www.payday-loans.example
xxx-videos.example porn-free.example lottery-win.example warez-crack.example free-download-crack.example
www.casino-bonus.example m.adult-dating.example blog.bets.example seo-spam.example adult-videos.example""".split()
# Paths that any site may have, and those that only unwanted pages have.
PLAIN_PATHS = """/ /en/4021 /de/177.html /fr/9310 /es/68 /about /contact.html /articles/2021/05/river-walks /news/local/new-bridge
/wiki/Glacier /docs/install/linux.html /recipes/onion-soup /events/concerts /products/garden-chairs /forum/thread/5512""".split()
UNWANTED_PATHS = """/casino/bonus /play/free-casino-spins /buy-cheap-pills /pharmacy/viagra-online.html /ads/click/881 /track/click/77120
/free-download/crack.exe /warez/keygen.zip /xxx/videos/19 /porn/free-videos /payday-loans/apply /win-free-money
/bets/poker-bonus /adserver/banner/468 /seo/buy-links""".split()


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path. Both are empty for a null URL or one without ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The built-in labelled table: ``host, path, label`` (1: block).

    A URL is to be blocked for its host or for its path, so the table holds both kinds.
    """
    kinds = [(ALLOWED, PLAIN_PATHS, 0.0), (BLOCKED, PLAIN_PATHS, 1.0), (ALLOWED, UNWANTED_PATHS, 1.0)]
    rows = [(host, path, label) for hosts, paths, label in kinds for host in hosts for path in paths]
    return spark.createDataFrame(rows, "host string, path string, label double")


def _letters(df: DataFrame) -> DataFrame:
    marked = lambda c: F.split(F.concat(F.lit("^"), F.col(c), F.lit("$")), "")
    return df.withColumns({"_host": marked("host"), "_path": marked("path")})


def fit_urls(labelled: DataFrame, features: int = 1 << 14, allowed_weight: float = 4) -> PipelineModel:
    """Fit the regression on a small table of ``host, path, label``.

    An allowed URL counts ``allowed_weight`` times: most URLs are fine, so one that looks like neither kind is allowed.
    """
    stages, columns = [], []
    for part in ("_host", "_path"):
        for n in (3, 4):
            stages += [NGram(n=n, inputCol=part, outputCol=f"{part}{n}"), HashingTF(numFeatures=features, binary=True, inputCol=f"{part}{n}", outputCol=f"{part}{n}_hashed")]
            columns.append(f"{part}{n}_hashed")
    stages += [VectorAssembler(inputCols=columns, outputCol="_features"), LogisticRegression(featuresCol="_features", weightCol="_weight", regParam=0.01, maxIter=25, probabilityCol="_probability", rawPredictionCol="_raw", predictionCol="_predicted")]
    weighted = labelled.withColumn("_weight", F.when(F.col("label") == 0, float(allowed_weight)).otherwise(1.0))
    return Pipeline(stages=stages).fit(_letters(weighted.coalesce(1)))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], labelled: DataFrame | None = None) -> DataFrame:
    """Verdict on each page's URL: ``page_id, host, path, rule, verdict, block_probability``.

    A rule is ``(verdict, host/path)``. It fits the host and its subdomains where the URL's path
    starts with the rule's, and the longest that fits decides. Without one, the regression does.
    An empty or broken URL has no n-grams but the marks of its ends, and is judged like others.
    """
    host, path = host_and_path(F.col("url").cast("string"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, own in sorted(rules, key=lambda r: len(r[1])):
        rule_host, _, rule_path = own.partition("/")
        fits = F.concat(F.lit("."), "host").endswith(f".{rule_host}") & F.col("path").startswith(f"/{rule_path}")
        rule, verdict = F.when(fits, own).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    model = fit_urls(labelled_urls(pages.sparkSession) if labelled is None else labelled)
    chance = vector_to_array("_probability")[1]
    return model.transform(_letters(urls)).select(
        "page_id", "host", "path", rule.alias("rule"),
        F.coalesce(verdict, F.when(chance >= 0.5, "block").otherwise("allow")).alias("verdict"), chance.alias("block_probability"),
    )
