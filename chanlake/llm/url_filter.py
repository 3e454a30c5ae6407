"""Which web addresses to crawl: rules by host and path, and a classifier for the rest.

A rule names a host, with all its subdomains, and the start of a path; of several
that fit, the longest decides. Where none fits, a logistic regression on hashed
character n-grams of host and path does. It learns from a small table of labelled
addresses.

Features and scores are column expressions; the labelled table's n-grams are the
only rows that are gathered, and its size is checked.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Host and path prefix with their verdict.
RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
#: Names of well-known advertising networks, betting, adult and drug-selling sites, which a text crawl leaves out.
UNWANTED = ("doubleclick googleadservices googlesyndication adnxs taboola outbrain popads propellerads adform adroll advertising adtech "
            "admob adcolony adsterra adblade adbrite adservice scorecardresearch criteo exoclick clicksor clickbank clickbooth "
            "clickagy trafficjunky trafficfactory zedo bidswitch smartadserver "
            "bet365 betfair betway betfred betvictor betclic betonline betsson sportsbet sportingbet 1xbet 10bet unibet tipico bwin "
            "pokerstars partypoker fulltiltpoker ggpoker wsop 888poker 888casino spincasino jackpotcitycasino royalvegascasino "
            "leovegascasino casumo casinoeuro williamhill ladbrokes slotomania draftkings "
            "pornhub pornmd porntube youporn xvideos xxxvideos xnxx xhamster redtube tube8 spankbang chaturbate livejasmin "
            "adultfriendfinder adultwork adulttime sexlog sexcam "
            "canadapharmacy canadianpharmacy pharmacyonline rxpharmacy canadadrugs buyviagra viagraonline cialisonline").split()
#: Names of well-known encyclopedias, newspapers, universities, public bodies and software projects, which it keeps.
WANTED = ("wikipedia gutenberg archive nature bbc nasa python stackoverflow github mit stanford harvard oxford cambridge nytimes "
          "theguardian lemonde spiegel elpais corriere who un europa loc smithsonianmag nationalgeographic britannica khanacademy "
          "arxiv plos sciencedirect jstor apache kernel debian mozilla w3 ietf weather metoffice nhs mayoclinic allrecipes "
          "seriouseats imdb goodreads chess lonelyplanet ikea reuters economist scientificamerican newscientist openstreetmap "
          "wiktionary wikisource wikidata coursera ted npr pbs princeton columbia cornell berkeley caltech yale "
          "washingtonpost bostonglobe chicagotribune latimes telegraph independent irishtimes scotsman sueddeutsche liberation "
          "nationaltrust britishmuseum metmuseum louvre rijksmuseum royalsociety redcross unicef oecd worldbank").split()
ROWS, GRAMS = 4096, (3, 4, 5)
MOST_LABELLED = 10_000
BIAS = -3.0


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host, its letters A-Z in lower case, and path of an address; both empty if it is null or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, start = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith("." + name)) & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def features(host: Column, path: Column) -> Column:
    """Hashed rows of all n-grams of host and path, with marks at either end of the host."""
    text = F.concat(F.lit("^"), host, F.lit("$"), path)
    return F.flatten(F.array(*(F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1))), gram_row(text, n)) for n in GRAMS)))


def gram_row(text: Column, n: int) -> Callable[[Column], Column]:
    """The hashed row of the ``n`` characters from a given place on."""
    return lambda i: F.pmod(F.xxhash64(F.substring(text, i, F.lit(n))), F.lit(ROWS)).cast("int")


def train(labelled: DataFrame, steps: int = 500, rate: float = 1.0, decay: float = 0.0003) -> list[float]:
    """Weight of each feature row, from addresses (url, blocked); at most MOST_LABELLED.

    The bias is not learned: BIAS says that an address with nothing known about it is most likely fine.
    """
    host, path = address_parts(F.col("url"))
    rows = labelled.where("blocked is not null").select(
        features(host, path).alias("rows"), "blocked").orderBy("rows", "blocked").limit(MOST_LABELLED + 1).collect()
    if len(rows) > MOST_LABELLED:
        raise ValueError(f"more than {MOST_LABELLED} labelled addresses")
    weights = [0.0] * ROWS
    for _ in range(steps if rows else 0):
        change = [-decay * w for w in weights]
        for row in rows:
            error = (row.blocked - 1 / (1 + math.exp(-BIAS - sum(map(weights.__getitem__, row.rows))))) / len(rows)
            for i in row.rows:
                change[i] += error
        weights = [w + rate * c for w, c in zip(weights, change, strict=True)]
    return weights


def labelled_addresses(spark: SparkSession) -> DataFrame:
    """The labelled table that comes with this module: its host names, with subdomains and paths of every kind."""
    rows = [(f"http://{('', 'www.', 'm.', 'blog.')[i % 4]}{name}.test/{('en', 'de', 'fr', 'es')[i // 4 % 4]}/{i}", blocked)
            for names, blocked in ((UNWANTED, True), (WANTED, False)) for i, name in enumerate(names)]
    return spark.createDataFrame(rows, "url string, blocked boolean")


def judge_addresses(pages: DataFrame, labelled: DataFrame | None = None, rules: dict[str, str] = RULES) -> DataFrame:
    """(page_id, host, path, rule, score, verdict) for every row of ``pages`` (page_id, url).

    ``rule``: the one that decided, or null; ``score``: the classifier's probability that the address is to be
    left out; ``verdict``: allow or block. An address without ``://`` has empty parts and is judged by those.
    """
    weights = train(labelled_addresses(pages.sparkSession) if labelled is None else labelled)
    table = F.split(F.lit(",".join(map(repr, weights))), ",").cast("array<double>")
    host, path = address_parts(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    pages = pages.withColumn("rows", features(F.col("host"), F.col("path")))
    total = F.aggregate("rows", F.lit(0.0), lambda sum_, i: sum_ + F.get(table, i))
    score = 1 / (1 + F.exp(-(total + BIAS)))
    pages = pages.select("page_id", "host", "path", matching_rule(F.col("host"), F.col("path"), rules).alias("rule"), score.alias("score"))
    by_rule = F.coalesce(*(F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items())) if rules else F.lit(None).cast("string")
    return pages.withColumn("verdict", F.coalesce(by_rule, F.when(F.col("score") >= 0.5, "block").otherwise("allow")))
