"""URL filtering with allow/block rules, falling back to a classifier on host and path words.

Host and path are segmented into words, including concatenated words, and scored with a multinomial
naive Bayes model. The model is trained on labelled URLs. Without labels it uses weak supervision:
URLs whose host contains a seed keyword are labelled unwanted and all others wanted, so the model
learns which other words co-occur with the keywords.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    length,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha2,
    split,
    struct,
    substring,
    unhex,
    when,
)

from jobtide.llm.corpus import ascii_lower, settle, settled
from jobtide.llm.segmentation import MAX_WORD_LENGTH, segment_names
from jobtide.schemas import TEXT, columns
from jobtide.sources.inline import create_inline_table

# Seed keywords that flag a host as gambling, adult content, drug selling, spam or advertising.
UNWANTED_WORDS = (
    "bets",
    "betting",
    "casino",
    "gambling",
    "jackpot",
    "poker",
    "roulette",
    "slots",
    "adult",
    "escort",
    "porn",
    "xxx",
    "pills",
    "steroids",
    "viagra",
    "malware",
    "phishing",
    "spam",
    "warez",
    "ads",
    "adserver",
    "popunder",
)

# Mixture weight of each word source in the lexicon's probabilities.
LEXICON_WEIGHTS = {"pages": 0.9, "hosts": 0.095, "unwanted": 0.005}

ADDRESS_COLUMNS = ["host", "path"]
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# A run of letters. Runs longer than the maximum DNS label length are split into chunks.
NAME_PATTERN = r"\p{L}{1,63}"
HTML_TAG_PATTERN = r"<[^<>]*+>"


class Rule(NamedTuple):
    """An allow/block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


@dataclass(frozen=True)
class NaiveBayes:
    """Models the log-odds that an address is unwanted as `prior` plus each word's `weight`."""

    prior: float
    weights: DataFrame

    @classmethod
    def fit(cls, words: DataFrame, labels: DataFrame) -> Self:
        """Fit the model on the output of `address_words` and on `labels` (`address`, `unwanted`).

        Smoothing adds one pseudocount per word, split between the classes in proportion to their
        sizes. An equal split would bias every rare word towards the minority class.
        """
        class_counts = count_if("unwanted").alias("bad"), count_if(
            ~col("unwanted")
        ).alias("good")
        labels = settle(labels, "labels")
        counts = settle(
            words.join(labels, "address").groupBy("word").agg(*class_counts), "counts"
        )
        num_bad_urls, num_good_urls = labels.agg(*class_counts).first()
        num_bad_words, num_good_words = counts.agg(F.sum("bad"), F.sum("good")).first()
        weight = lit(0.0)
        if num_bad_words and num_good_words:
            smoothing = 1 / (num_bad_words + num_good_words)
            weight = log(
                (col("bad") / num_bad_words + smoothing)
                / (col("good") / num_good_words + smoothing)
            )
        prior = math.log((num_bad_urls + 1) / (num_good_urls + 1))
        return cls(prior, counts.select("word", weight.alias("weight")))

    def log_odds(self, words: DataFrame) -> DataFrame:
        """Return `log_odds` per `address` from `address_words` output. Unseen words have weight 0."""
        score = F.sum(coalesce("weight", lit(0.0))) + self.prior
        weighted_words = words.join(self.weights, "word", "left")
        return weighted_words.groupBy("address").agg(score.alias("log_odds"))


def classify_urls(
    pages: DataFrame,
    lexicon: DataFrame,
    rules: Sequence[Rule] = (),
    unwanted_words: Sequence[str] = UNWANTED_WORDS,
    labelled: DataFrame | None = None,
) -> DataFrame:
    """Classify `pages` (`page_id`, `url`) using a `lexicon`, e.g. from `build_page_lexicon`.

    Returns `page_id`, `host`, `path`, `rule` (host and path of the longest matching rule, or null),
    `verdict` (`allow` or `block`) and the model's `log_odds`. If no rule matches, a URL is blocked
    when its log-odds exceed 0. Block rules take precedence over allow rules of equal length.

    If `labelled` (`url`, `unwanted`) is given, the model is trained on it instead of
    `unwanted_words`. Its URLs need not appear in `pages`. Labelled rows with nulls are dropped, and
    an address with conflicting labels counts towards both classes.

    A null URL, or one without `://`, has an empty host and path. A URL without letters has null
    log-odds and is allowed unless a rule blocks it. URLs are never truncated. Every row is
    classified, including duplicates and rows with null ids, but addresses are deduplicated for the
    model. Other columns are ignored, and empty input produces empty output.
    """
    parsed_urls = pages.select("page_id", *parse_host_and_path("url"))
    addresses = parsed_urls.select(*ADDRESS_COLUMNS)
    if labelled is None:
        scores = _scores_by_words(addresses, lexicon, unwanted_words)
    else:
        scores = _scores_by_labels(addresses, lexicon, labelled)
    model_verdict = when(col("log_odds") > 0, "block").otherwise("allow")
    scored = parsed_urls.select("*", address_key()).join(scores, "address", "left")
    return scored.withColumn("fit", _longest_matching_rule(rules)).select(
        "page_id",
        *ADDRESS_COLUMNS,
        "fit.rule",
        coalesce("fit.verdict", model_verdict).alias("verdict"),
        "log_odds",
    )


def parse_host_and_path(url: Column | str) -> list[Column]:
    """Extract the `host` (after the first `://`, ASCII-lowercased) and `path` columns of a URL."""
    host, path = (
        coalesce(regexp_extract(url, HOST_AND_PATH_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    return [ascii_lower(host).alias("host"), path.alias("path")]


def address_key() -> Column:
    """Hash `host` and `path` into a 16-byte `address` join key, so word rows omit the full URL."""
    return unhex(substring(sha2(concat(*ADDRESS_COLUMNS), 256), 1, 32)).alias("address")


def build_page_lexicon(
    pages: DataFrame, unwanted_words: Sequence[str] = UNWANTED_WORDS
) -> DataFrame:
    """Build a unigram model (`word`, `probability`) to segment the URLs in `pages` (`url`, `html`).

    The model is a weighted mixture of words from the page text, words from hyphenated host labels,
    and `unwanted_words`.
    """

    def extract_words(df: DataFrame, text: Column, source: str) -> DataFrame:
        return df.select(
            lit(source).alias("source"), explode(_extract_names(text)).alias("word")
        )

    hosts = pages.select(parse_host_and_path("url")[0]).distinct()
    host_labels = hosts.select(explode(split("host", r"\.")).alias("label"))
    keywords = create_inline_table(
        pages.sparkSession, zip(unwanted_words), columns(word=TEXT)
    )
    all_words = (
        extract_words(pages, regexp_replace("html", HTML_TAG_PATTERN, " "), "pages")
        .union(
            extract_words(
                host_labels.where(col("label").contains("-")), col("label"), "hosts"
            )
        )
        .union(extract_words(keywords, col("word"), "unwanted"))
    )
    counts = (
        all_words.where(length("word") <= MAX_WORD_LENGTH)
        .groupBy("source", "word")
        .count()
    )
    counts = settle(counts, "words")
    weight = lit(0.0)
    for source, total in counts.groupBy("source").sum("count").collect():
        weight = when(
            col("source") == source, LEXICON_WEIGHTS[source] / total
        ).otherwise(weight)
    return counts.groupBy("word").agg(F.sum(col("count") * weight).alias("probability"))


@settled
def address_words(addresses: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Segment each `host` and `path` into one row per word: `address`, `in_host` and `word`."""
    parts = addresses.select(
        address_key(), posexplode(array(*ADDRESS_COLUMNS)).alias("place", "part")
    )
    in_host = (col("place") == ADDRESS_COLUMNS.index("host")).alias("in_host")
    names = parts.select(
        "address", in_host, explode(_extract_names(col("part"))).alias("name")
    )
    segmented = names.join(settle(segment_names(names, lexicon), "names"), "name")
    return segmented.select("address", "in_host", explode("words").alias("word"))


@settled
def _scores_by_labels(
    addresses: DataFrame, lexicon: DataFrame, labelled: DataFrame
) -> DataFrame:
    valid_rows = labelled.select("url", col("unwanted").cast("boolean")).dropna()
    examples = valid_rows.select(*parse_host_and_path("url"), "unwanted")
    labels = examples.select(address_key(), "unwanted").distinct()
    addresses = addresses.union(examples.select(*ADDRESS_COLUMNS))
    words = address_words(settle(addresses.distinct(), "addresses"), lexicon)
    return NaiveBayes.fit(words, labels).log_odds(words)


@settled
def _scores_by_words(
    addresses: DataFrame, lexicon: DataFrame, unwanted_words: Sequence[str]
) -> DataFrame:
    words = address_words(settle(addresses.distinct(), "addresses"), lexicon)
    is_host_keyword = col("word").isin(list(unwanted_words)) & col("in_host")
    labels = words.groupBy("address").agg(F.max(is_host_keyword).alias("unwanted"))
    return NaiveBayes.fit(words, labels).log_odds(words)


def _extract_names(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(NAME_PATTERN), 0)


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return a (`rule`, `verdict`) struct for the longest rule matching `host` and `path`."""
    matches = [
        when(
            concat(lit("."), "host").endswith(f".{host}")
            & col("path").startswith(path),
            struct(lit(host + path).alias("rule"), lit(verdict).alias("verdict")),
        )
        for verdict, host, path in sorted(
            rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
        )
    ]
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))
