"""URL filtering with manual host and path rules, followed by association rules mined from labelled URLs."""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tuneframe.functions.numeric import ceil_div
from tuneframe.llm.frames import PassthroughColumns, coalesce_to_empty
from tuneframe.operators.distribution import broadcast_if_small, lookup_join
from tuneframe.sources.scratch import stage
from tuneframe.sources.tables import create_local_table

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_MAX_BASKET_TOKENS = 9
_FP_GROWTH_MAX_TOKENS = 3
_MINED_RULES_SCHEMA = "tokens ARRAY<STRING>, support BIGINT, confidence DOUBLE"


class Rule(NamedTuple):
    """An allow or block rule for URLs on a host or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`; empty if there is no `://`."""
    return F.translate(
        F.regexp_extract(url, _HOST_AND_PATH, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return F.regexp_extract(url, _HOST_AND_PATH, 2)


def tokenize_url(url: Column) -> Column:
    """Split a URL into distinct lowercase tokens prefixed with their component, e.g. `host:casino`, `path:en`."""

    def tokenize_component(component: str, text: Column) -> Column:
        words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{component}:"), word))

    query = F.regexp_extract(url, _HOST_AND_PATH + "([^#]*)", 3)
    return F.array_distinct(
        F.concat(
            tokenize_component("host", extract_host(url)),
            tokenize_component("path", extract_path(url)),
            tokenize_component("query", query),
        )
    )


def mine_url_rules(
    labelled: DataFrame,
    min_support: float = 0.005,
    min_count: int = 2,
    min_confidence: float = 0.9,
    max_rule_tokens: int | None = None,
) -> DataFrame:
    """Mine association rules (`tokens, support, confidence`), each blocking URLs that contain all of its tokens.

    `labelled` has `url` and the boolean `blocked`. An itemset is frequent if it occurs in at least `min_count` blocked
    URLs and in at least a `min_support` fraction of them. FP-growth finds itemsets of up to three tokens, which are
    then extended one token at a time until none is frequent or `max_rule_tokens`, if set, is reached. Each is evaluated
    on all labelled URLs: `support` is the number of matching blocked URLs, and `confidence` is the fraction of matching
    URLs that are blocked. Rules below `min_confidence` are dropped, as are supersets of another rule.

    Unlabelled rows are ignored, a null URL has no tokens, and duplicate rows are counted separately. The result is
    empty if no rows are blocked.
    """
    examples = stage(
        labelled.filter(F.isnotnull("blocked")).select(
            F.monotonically_increasing_id().alias("key"),
            tokenize_url(coalesce_to_empty("url")).alias("held"),
            F.col("blocked").cast("boolean").alias("blocked"),
        )
    )
    n_blocked = examples.filter("blocked").count()
    min_support_count = max(min_count, min_support * n_blocked, 1)
    if n_blocked < min_support_count:
        return create_local_table(labelled.sparkSession, [], _MINED_RULES_SCHEMA)

    def evaluate_candidates(candidates: DataFrame) -> DataFrame:
        n_allowed = F.count_if(~F.col("blocked")).alias("n_allowed")
        stats = (
            _match_rules(examples, candidates)
            .groupBy("rule.tokens")
            .agg(*_support_and_confidence(), n_allowed)
        )
        return stage(stats.filter(F.col("support") >= min_support_count))

    size = min(max_rule_tokens or _FP_GROWTH_MAX_TOKENS, _FP_GROWTH_MAX_TOKENS)
    frequent = evaluate_candidates(
        stage(
            _mine_frequent_itemsets(examples, min_support_count, min_confidence, size)
        )
    )
    is_low_confidence = F.col("confidence") < min_confidence
    previous_level, current_level = (
        frequent.filter(is_low_confidence & (F.size("tokens") == n))
        for n in (size - 1, size)
    )
    while size != max_rule_tokens:
        previous_level = stage(
            _prune_by_subsets(current_level, previous_level)
            .filter("n_allowed < fewest_allowed")
            .drop("fewest_allowed")
        )
        candidates = stage(_generate_candidate_itemsets(previous_level))
        if candidates.isEmpty():
            break
        new_itemsets, size = evaluate_candidates(candidates), size + 1
        frequent, current_level = frequent.union(new_itemsets), new_itemsets.filter(
            is_low_confidence
        )

    confident_rules = stage(frequent.filter(~is_low_confidence).drop("n_allowed"))
    rules_as_urls = confident_rules.select(
        F.col("tokens").alias("key"), F.col("tokens").alias("held")
    )
    redundant_rules = _match_rules(rules_as_urls, confident_rules).filter(
        F.size("rule.tokens") < F.size("key")
    )
    return stage(
        confident_rules.join(
            redundant_rules.select(F.col("key").alias("tokens")), "tokens", "left_anti"
        )
    )


def apply_url_rules(
    pages: DataFrame,
    rules: Sequence[Rule],
    mined_rules: DataFrame,
    key: str = "page_id",
) -> DataFrame:
    """Classify each `url`, adding `host, path, rule, verdict, mined_rule, confidence`.

    The longest match in `rules` takes precedence, with ties broken by list order, and `rule` is its host and path.
    If none matches, a URL is blocked when it matches a mined rule; `mined_rule` is the match with the highest
    confidence. All other URLs are allowed.

    A URL that is null or has no `://` has an empty host and path and is allowed. All rows are returned, including
    duplicates and rows with a null `key`. Input columns are preserved unless an output column has the same name.
    """
    passthrough = PassthroughColumns(pages)
    url = coalesce_to_empty("url")
    join_key = F.struct(
        F.xxhash64(key).alias("page"), F.xxhash64(url).alias("url")
    ).alias("key")
    matches = _match_rules(
        pages.select(join_key, tokenize_url(url).alias("held")), mined_rules
    )
    best_matches = matches.groupBy("key").agg(
        F.max(F.struct("rule.confidence", "rule.support", "rule.tokens")).alias("mined")
    )
    parsed = pages.select(
        *passthrough.hidden(),
        join_key,
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
    )
    with_rules = parsed.join(
        broadcast_if_small(best_matches), "key", "left"
    ).withColumn("written", _longest_matching_rule(rules))

    mined_rule = F.when(F.isnull("written"), F.col("mined"))
    return passthrough.restore(
        with_rules,
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("written.rule"),
        verdict=F.coalesce(
            "written.verdict", F.when(F.isnull("mined"), ALLOW).otherwise(BLOCK)
        ),
        mined_rule=F.array_join(mined_rule["tokens"], " "),
        confidence=mined_rule["confidence"],
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    match_exprs = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _support_and_confidence() -> list[Column]:
    return [
        F.count_if("blocked").alias("support"),
        (F.count_if("blocked") / F.count("*")).alias("confidence"),
    ]


def _mine_frequent_itemsets(
    examples: DataFrame, min_support_count: float, min_confidence: float, size: int
) -> DataFrame:
    """Return candidate itemsets (`tokens`, rarest first) covering every potential rule of up to `size` tokens.

    A token that qualifies as a rule by itself gets its own basket, since any superset would be redundant.
    """
    occurrences = examples.select("key", "blocked", F.explode("held").alias("token"))
    token_stats = occurrences.groupBy("token").agg(
        *_support_and_confidence(), F.count("*").alias("n_urls")
    )
    frequent = lookup_join(
        occurrences.filter("blocked"),
        token_stats.filter(F.col("support") >= min_support_count),
        "token",
        salt_by="key",
    )
    singleton_rule = F.when(F.col("confidence") >= min_confidence, F.col("token"))
    items = F.sort_array(F.collect_list(F.struct("n_urls", "token"))).alias("items")
    baskets = stage(
        _split_long_baskets(
            frequent.groupBy("key", singleton_rule).agg(items).select("items"), size
        )
    )

    # Subtract 0.5 so that rounding cannot raise the minimum count that FP-growth derives from the fraction.
    support_fraction = min((min_support_count - 0.5) / max(baskets.count(), 1), 1.0)
    itemsets = (
        FPGrowth(itemsCol="items", minSupport=support_fraction)
        .fit(baskets)
        .freqItemsets
    )
    return itemsets.filter(F.size("items") <= size).select(
        F.sort_array("items")["token"].alias("tokens")
    )


def _split_long_baskets(baskets: DataFrame, size: int) -> DataFrame:
    """Split long baskets so that any `size` items of a basket still co-occur at least once.

    FP-growth would enumerate all 2**n subsets of a frequent basket of n items. To avoid this, a long basket is sliced
    and every combination of `size` slices becomes a basket. This can overcount an itemset, but never undercounts it.
    """
    slice_length = max(_MAX_BASKET_TOKENS // size, 1)
    n_slices = F.greatest(
        ceil_div(F.size("items"), slice_length).cast("int"), F.lit(size)
    )
    for i in range(size):
        first_slice = F.col(f"slice{i - 1}") + 1 if i else F.lit(0)
        baskets = baskets.withColumn(
            f"slice{i}", F.explode(F.sequence(first_slice, n_slices - size + i))
        )
    slices = (
        F.slice("items", F.col(f"slice{i}") * slice_length + 1, slice_length)
        for i in range(size)
    )
    return baskets.select(F.concat(*slices).alias("items"))


def _prune_by_subsets(itemsets: DataFrame, previous_level: DataFrame) -> DataFrame:
    """Keep the k-itemsets whose (k-1)-subsets are all in `previous_level` (Apriori pruning).

    Adds `fewest_allowed`, the minimum number of allowed URLs matched by any of those subsets. An itemset is only worth
    extending if it matches fewer than that. Otherwise one of its tokens excludes no allowed URL, and any rule built
    from it would have at least the same confidence without that token.
    """
    subsets = F.explode(
        F.transform(
            "tokens", lambda token: F.sort_array(F.array_remove("tokens", token))
        )
    )
    subset_counts = previous_level.select(
        F.sort_array("tokens").alias("subset"), F.col("n_allowed").alias("in_subset")
    )
    matched = (
        itemsets.withColumn("subset", subsets)
        .join(subset_counts, "subset")
        .groupBy(*itemsets.columns)
    )
    matched = matched.agg(
        F.count("*").alias("n_subsets"), F.min("in_subset").alias("fewest_allowed")
    )
    return matched.filter(F.col("n_subsets") == F.size("tokens")).drop("n_subsets")


def _generate_candidate_itemsets(itemsets: DataFrame) -> DataFrame:
    """Return the `tokens` of each (k+1)-itemset whose k-subsets are all in `itemsets`."""
    sorted_tokens = F.sort_array("tokens")
    head_and_tail = itemsets.select(
        "tokens",
        F.slice(sorted_tokens, 2, F.size("tokens")).alias("rest"),
        sorted_tokens[0].alias("own"),
    )
    pairs = head_and_tail.join(
        head_and_tail.select("rest", F.col("own").alias("added")), "rest"
    ).filter("own < added")
    candidates = pairs.select(F.array_append("tokens", F.col("added")).alias("tokens"))
    return _prune_by_subsets(candidates, itemsets).select("tokens")


def _match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose `tokens` are a subset of its `held` tokens, adding a `rule` struct.

    The inverted index keys each rule by its first token only, so a rule is checked against few rows, once each.
    """
    inverted_index = rules.groupBy(F.get("tokens", 0).alias("token")).agg(
        F.collect_list(F.struct("*")).alias("listed")
    )
    probes = df.withColumn("token", F.explode("held"))
    candidates = lookup_join(probes, inverted_index, "token", salt_by="key").withColumn(
        "rule", F.explode("listed")
    )
    return candidates.filter(F.size(F.array_except("rule.tokens", "held")) == 0).drop(
        "token", "listed", "held"
    )
