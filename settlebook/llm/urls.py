"""Classify URLs with rules, falling back to gradient-boosted trees on lexical features.

The trees are trained on labelled URLs with Spark ML, then compiled to a single SQL expression so that
parsing, rule matching, feature extraction and scoring all use built-in functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from settlebook.llm.frames import with_struct_fields
from settlebook.operators.groups import join_skewed
from settlebook.scratch import materialize, new_scratch_path

ALLOW, BLOCK = "allow", "block"

# Maximum training sample size. Suffix statistics still use all labelled URLs.
MAX_EXAMPLES = 100_000

# Maximum rules per host to scan linearly for each URL. Hosts with more are matched by a join on path prefix.
MAX_LISTED_RULES = 64

# Source column and regex for each suffix with statistics: the top-level domain and the file extension.
_SUFFIXES = {
    "host_suffix": ("host", r"([^.]*)\z"),
    "path_suffix": ("path", r"\.([A-Za-z0-9]{1,8})\z"),
}

# Pseudo-count of hosts used to smooth each suffix's block rate towards the overall rate.
_PRIOR_HOSTS = 20

# Minimum fraction of training examples per leaf, so that a few noisy labels cannot get a URL blocked.
_MIN_LEAF_FRACTION = 0.02

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlModel:
    """A trained model: total and blocked host counts per suffix, the overall block rate and the compiled trees."""

    suffixes: DataFrame
    block_rate: float
    log_odds: Column


def url_parts(url: Column) -> Column:
    """Parse a URL into a struct of `host` (ASCII-lowercased) and `path`. Both are empty if "://" is missing."""
    host, path = (
        F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group), F.lit(""))
        for group in (1, 2)
    )
    return F.struct(F.translate(host, _UPPER, _LOWER).alias("host"), path.alias("path"))


def lexical_features() -> dict[str, Column]:
    """Return lexical feature expressions over the non-null columns `url`, `host` and `path`."""
    url = F.col("url")
    host = F.col("host")
    path = F.col("path")
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)

    def count_matches(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def match_ratio(text: Column, pattern: str) -> Column:
        return count_matches(text, pattern) / F.greatest(F.length(text), F.lit(1))

    return {
        "url_length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "host_depth": count_matches(host, r"[^.]+"),
        "path_depth": count_matches(path, "[^/]+"),
        "url_digit_ratio": match_ratio(url, "[0-9]"),
        "host_digit_ratio": match_ratio(host, "[0-9]"),
        "host_vowel_ratio": match_ratio(host, "[aeiou]"),
        "host_hyphens": count_matches(host, "-"),
        "url_entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": count_matches(query, "[^&]+"),
        "query_length": F.length(query),
    }


def train_url_model(
    labelled: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    trees: int = 20,
    max_depth: int = 4,
    seed: int = 0,
) -> UrlModel:
    """Train a model on rows of `url` and a boolean `blocked` label, dropping nulls and duplicates.

    With no labelled URLs the model allows everything. With only one class it always predicts that class.
    """
    labelled = _with_url_parts(
        materialize(labelled.select("url", "blocked").dropna().distinct())
    )
    hosts = labelled.select("host", "blocked", F.inline(_suffix_keys())).distinct()
    blocked_count = F.count_if("blocked").alias("blocked_hosts")
    suffix_stats = materialize(
        hosts.groupBy("kind", "suffix").agg(F.count("*").alias("hosts"), blocked_count)
    )
    block_rate = (
        suffix_stats.agg(F.sum("blocked_hosts") / F.sum("hosts")).first()[0] or 0.0
    )
    if block_rate in (0.0, 1.0):
        return UrlModel(
            suffix_stats,
            block_rate,
            F.lit(float("inf") if block_rate else float("-inf")),
        )

    sample = labelled.orderBy(F.xxhash64(F.lit(seed), "url", "blocked")).limit(
        max_examples
    )
    sample = sample.repartition(
        labelled.sparkSession.sparkContext.defaultParallelism, "url"
    )
    train_df = _with_features(sample, suffix_stats, block_rate).select(
        F.col("blocked").cast("double"), "features"
    )
    train_df = materialize(
        train_df.repartition(1).sortWithinPartitions("features", "blocked")
    )
    classifier = GBTClassifier(
        labelCol="blocked", maxIter=trees, maxDepth=max_depth, stepSize=0.3, seed=seed
    )
    classifier.setMinWeightFractionPerNode(_MIN_LEAF_FRACTION)
    gbt_model = classifier.fit(
        train_df.withColumn("features", array_to_vector("features"))
    )
    model_path = new_scratch_path(labelled.sparkSession, "url-trees")
    gbt_model.save(model_path)
    nodes = (
        labelled.sparkSession.read.parquet(f"{model_path}/data")
        .select("treeID", "nodeData.*")
        .collect()
    )
    return UrlModel(suffix_stats, block_rate, _log_odds(nodes, gbt_model.treeWeights))


def classify_urls(
    pages: DataFrame, rules: DataFrame, model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Classify each `url`, adding `host`, `path`, `rule`, the model's `block_score` and `verdict`.

    A rule (host, path, verdict) matches its host and all subdomains when its path is a prefix of the
    URL's path. The longest match applies; ties prefer the longer host, then a block verdict. Rules
    containing nulls are ignored, and there is no limit on rules per host. If no rule matches, `rule` is
    null and the URL is blocked when its score is at least `threshold`.

    A URL that is null or has no "://" gets an empty host and path. URLs may have any length. Rows are
    classified independently, so duplicates are preserved and empty input gives empty output. Other
    columns pass through, unless an output column has the same name.
    """
    with_rule = _with_matching_rule(
        _with_url_parts(pages.select("url", F.struct("*").alias("row"))), rules
    )
    features_df = _with_features(with_rule, model.suffixes, model.block_rate)
    scored = features_df.withColumn("block_score", 1 / (1 + F.exp(-model.log_odds)))
    model_verdict = F.when(F.col("block_score") >= threshold, BLOCK).otherwise(ALLOW)
    output_cols = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": F.concat("rule.host", "rule.path"),
        "block_score": F.col("block_score"),
        "verdict": F.coalesce("rule.verdict", model_verdict),
    }
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in pages.columns
        if name.lower() not in output_cols
    ]
    return scored.select(
        *passthrough_cols, *[value.alias(name) for name, value in output_cols.items()]
    )


def evaluate_url_model(
    labelled: DataFrame, model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Evaluate the model without rules on (url, blocked) rows, ideally from hosts held out of training.

    Return one row with the counts `urls`, `hosts`, `to_block` (actual positives) and `flagged` (predicted
    positives), plus `precision` and `recall`, each null when its denominator is zero.
    """
    features_df = _with_features(
        _with_url_parts(labelled.select("url", "blocked").dropna()),
        model.suffixes,
        model.block_rate,
    )
    predictions = features_df.select(
        "host",
        "blocked",
        (1 / (1 + F.exp(-model.log_odds)) >= threshold).alias("flagged"),
    )
    true_positives = F.count_if(F.col("blocked") & F.col("flagged"))
    return predictions.agg(
        F.count("*").alias("urls"),
        F.count_distinct("host").alias("hosts"),
        F.count_if("blocked").alias("to_block"),
        F.count_if("flagged").alias("flagged"),
        F.try_divide(true_positives, F.count_if("flagged")).alias("precision"),
        F.try_divide(true_positives, F.count_if("blocked")).alias("recall"),
    )


def _with_url_parts(pages: DataFrame) -> DataFrame:
    return with_struct_fields(
        pages.withColumn("url", F.coalesce("url", F.lit(""))), url_parts(F.col("url"))
    )


def _with_matching_rule(parsed: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the best matching `rule`, using one lookup join per domain depth (label count) in the rules.

    Lookup size depends only on the rules. Each lookup is materialized separately so that Spark can broadcast
    the small ones, such as top-level domains, even when another is too large. Hot domains, those with
    more than `MAX_LISTED_RULES` rules, are handled by `_apply_hot_domain_rules`.
    """
    rules = (
        rules.select(
            F.translate("host", _UPPER, _LOWER).alias("host"), "path", "verdict"
        )
        .dropna()
        .distinct()
    )
    priority = F.length(F.concat("host", "path")).alias("length"), F.length(
        "host"
    ).alias("host_length")
    ranked_rules = rules.select(
        F.col("host").alias("domain"),
        F.struct(*priority, "verdict", "host", "path").alias("rule"),
    )
    path_lengths = F.collect_set(F.length("rule.path")).alias("path_lengths")
    domain_stats = ranked_rules.groupBy("domain").agg(
        F.count("*").alias("rules"), path_lengths
    )
    hot_domains = materialize(
        domain_stats.filter(F.col("rules") > MAX_LISTED_RULES).drop("rules")
    )
    non_hot_rules = ranked_rules.join(hot_domains, "domain", "left_anti")
    rules_by_domain = materialize(
        non_hot_rules.groupBy("domain").agg(F.collect_list("rule").alias("rules"))
    )
    best_match = F.array_max(
        F.filter("rules", lambda rule: F.col("path").startswith(rule["path"]))
    )

    with_rule = parsed.withColumn(
        "rule", F.lit(None).cast(ranked_rules.schema["rule"].dataType)
    )
    for depth in _collect_domain_depths(rules_by_domain):
        lookup = materialize(rules_by_domain.filter(_domain_depth() == depth))
        with_rule = with_rule.join(
            lookup, F.substring_index("host", ".", -depth) == F.col("domain"), "left"
        )
        with_rule = with_rule.withColumn("rule", F.greatest("rule", best_match)).drop(
            "domain", "rules"
        )
    return (
        with_rule
        if hot_domains.isEmpty()
        else _apply_hot_domain_rules(with_rule, parsed, ranked_rules, hot_domains)
    )


def _apply_hot_domain_rules(
    with_rule: DataFrame,
    parsed: DataFrame,
    ranked_rules: DataFrame,
    hot_domains: DataFrame,
) -> DataFrame:
    """Update `rule` where a rule from `hot_domains` is a higher-priority match.

    For each distinct (host, path) under a hot domain, generate path prefixes at the domain's `path_lengths`
    and join them to the rules. Cost scales with the number of distinct lengths, not the number of rules.
    """
    address = F.struct("host", "path").alias("address")
    domains = F.array(
        *[
            F.substring_index("host", ".", -depth)
            for depth in _collect_domain_depths(hot_domains)
        ]
    )
    addresses = parsed.select(address, F.explode(domains).alias("domain"))
    candidates = materialize(
        join_skewed(addresses, hot_domains, "domain", "inner").distinct()
    )
    exploded = candidates.withColumn("length", F.explode("path_lengths")).filter(
        F.col("length") <= F.length("address.path")
    )
    prefixes = exploded.select(
        "address",
        F.struct("domain", F.left("address.path", "length").alias("path")).alias(
            "start"
        ),
    )
    rules = ranked_rules.groupBy(F.struct("domain", "rule.path").alias("start")).agg(
        F.max("rule").alias("rule")
    )
    matches = join_skewed(prefixes, rules, "start", "inner")
    best_matches = materialize(
        matches.groupBy("address").agg(F.max("rule").alias("best"))
    )
    joined = join_skewed(
        with_rule.select("*", address),
        best_matches,
        "address",
        "left",
        sized_by=parsed.select(address),
    )
    return joined.withColumn("rule", F.greatest("rule", "best")).drop("address", "best")


def _domain_depth() -> Column:
    return F.size(F.split("domain", r"\."))


def _collect_domain_depths(domains: DataFrame) -> list[int]:
    return sorted(
        depth for (depth,) in domains.select(_domain_depth()).distinct().collect()
    )


def _suffix(kind: str) -> Column:
    return F.lower(F.regexp_extract(*_SUFFIXES[kind], 1))


def _suffix_keys() -> Column:
    return F.array(
        *[
            F.struct(F.lit(kind).alias("kind"), _suffix(kind).alias("suffix"))
            for kind in _SUFFIXES
        ]
    )


def _with_features(
    parsed: DataFrame, suffix_stats: DataFrame, block_rate: float
) -> DataFrame:
    """Add a `features` array: the lexical features plus each suffix's length, host count and smoothed block rate."""
    features = list(lexical_features().values())
    for kind in _SUFFIXES:
        lookup = suffix_stats.filter(F.col("kind") == kind).select(
            F.struct("*").alias(kind)
        )
        parsed = parsed.join(lookup, _suffix(kind) == F.col(kind)["suffix"], "left")
        hosts, blocked = (
            F.coalesce(F.col(kind)[name], F.lit(0))
            for name in ("hosts", "blocked_hosts")
        )
        features += [
            F.length(_suffix(kind)),
            hosts,
            (blocked + _PRIOR_HOSTS * block_rate) / (hosts + _PRIOR_HOSTS),
        ]
    return with_struct_fields(
        parsed,
        F.struct(
            F.array(*[value.cast("double") for value in features]).alias("features")
        ),
    )


def _entropy(text: Column) -> Column:
    def entropy_term(character: Column) -> Column:
        probability = 1 - F.length(F.replace(text, character)) / F.length(text)
        return -probability * F.log2(probability)

    characters = F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)."), 0))
    return F.aggregate(
        characters, F.lit(0.0), lambda acc, character: acc + entropy_term(character)
    )


def _log_odds(nodes: Sequence[Row], weights: Sequence[float]) -> Column:
    """Compile saved trees to a sum of nested CASE expressions. The GBT margin is doubled to get log-odds."""
    nodes_by_id = {(node.treeID, node.id): node for node in nodes}

    def compile_subtree(tree_id: int, node_id: int) -> str:
        node = nodes_by_id[tree_id, node_id]
        if node.leftChild < 0:
            return f"{2 * weights[tree_id] * node.prediction!r}D"
        condition = f"features[{node.split.featureIndex}] <= {node.split.leftCategoriesOrThreshold[0]!r}D"
        return f"CASE WHEN {condition} THEN {compile_subtree(tree_id, node.leftChild)} ELSE {compile_subtree(tree_id, node.rightChild)} END"

    return F.expr(
        " + ".join(compile_subtree(tree_id, 0) for tree_id in range(len(weights)))
    )
