"""Near-duplicate detection using an exact Jaccard self-join on word shingles.

1. Deduplicate documents with identical shingle sets.
2. Count the sets containing each shingle, or *token*. Tokens unique to one set cannot match, so
   they are pruned, along with sets that have too many of them to reach the threshold.
3. Index the remaining sets by signatures built from combinations of their prefix tokens.
4. Verify pairs of sets that share a signature, skipping pairs already in the same connected
   component. A million near-duplicates therefore cost about a million comparisons.

Tokens and sets are identified by 64-bit hashes. Barring hash collisions, no link is missed.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import chain, repeat

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    expr,
    isnull,
    lit,
    max_by,
    row_number,
    size,
    struct,
)

from riskloom.frames import local_frame, union_by_name
from riskloom.llm.bloom import apply_keep_decisions
from riskloom.llm.buckets import (
    REPEATED_KEYS_FIELD,
    packed_schema,
    map_buckets,
    plan_buckets,
)
from riskloom.llm.components import (
    compose_components,
    connected_components,
    with_component,
)
from riskloom.llm.documents import document_id, row_key, text_or_empty
from riskloom.llm.kernels.prefixes import (
    COUNTED_POSTING_LAYOUT,
    POSTING_LAYOUT,
    DocumentFrequencyCounter,
    PrefixScheme,
    describe_sets,
)
from riskloom.llm.staging import Stage, scratch, store
from riskloom.llm.text_functions import map_batches

# Pivots per signature in each pass. Spark pushes top-k limits of up to 1,000 below the shuffle.
_FIRST_PIVOTS, _MOST_PIVOTS = (1, 32), 1_000
_SET_STATS_SCHEMA = (
    f"doc_id bigint, row_key bigint, set_id bigint, size bigint, {REPEATED_KEYS_FIELD}"
)
_SETS_SCHEMA = "set_id bigint, tokens array<bigint>, frequencies array<int>"
_INDEX_SCHEMA = "signature bigint, set_id bigint, size bigint, reach bigint"
_LINKS_SCHEMA = "set_id bigint, pivot_set_id bigint, n_shared bigint, n_either bigint"


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard threshold and shingle size, in words, for linking near-duplicate documents.

    Tokens whose set frequency exceeds the first of ``class_limits`` are indexed in pairs, those
    above the second in triples, and so on. The limits affect performance, never the result.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    class_limits: tuple[int, ...] = (64, 16_384)

    def __post_init__(self) -> None:
        if not 0 < self.ratio <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], and shingles need a word"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as an integer ratio, so rounding cannot exclude a pair exactly at it."""
        return Fraction(self.threshold).limit_denominator(10_000)


def _find_candidate_sets(
    texts: DataFrame, set_stats: DataFrame, similarity: SimilarityConfig, stage: Stage
) -> DataFrame:
    """Return sets with enough shared tokens to match, with those tokens ordered by rarity."""
    counter = DocumentFrequencyCounter(
        similarity.shingle_words, *plan_buckets(set_stats, "size")
    )
    postings = map_batches(
        texts.select("text"), counter.post, packed_schema(POSTING_LAYOUT)
    )
    counted = stage(
        map_buckets(postings, counter.count, packed_schema(COUNTED_POSTING_LAYOUT))
    )
    sizes = set_stats.select("set_id", "size").distinct()
    sets = map_buckets(counted, counter.gather, _SETS_SCHEMA).join(sizes, "set_id")
    numerator, denominator = similarity.ratio.as_integer_ratio()
    return stage(
        sets.filter(
            size("tokens").cast("bigint") * denominator >= col("size") * numerator
        )
    )


def _find_unresolved_entries(index: DataFrame, stage: Stage) -> DataFrame:
    """Return entries that pass the size filter and whose signature spans multiple components.

    A signature's ``centre`` is the component of the set with the highest reach-to-size ratio.
    """
    centrality = struct(col("reach") / col("size"), "set_id")
    signature_stats = index.groupBy("signature").agg(
        (F.min("component") != F.max("component")).alias("mixed"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        max_by("component", centrality).alias("centre"),
    )
    entries = index.join(stage(signature_stats.filter("mixed")), "signature")
    eligible = entries.filter("reach >= least_size AND size <= most_reach")
    return stage(eligible.select(*index.columns, expr("component = centre AS central")))


def _select_pivots(entries: DataFrame, count: int) -> DataFrame:
    """Select up to ``count`` pivots per signature to compare and then remove from the index.

    A single pivot is taken from the central component, which connects a near-duplicate cluster in
    one pass. Later pivots come from other components; the signature is resolved once none remain.
    """
    eligible = entries.filter(col("central") == lit(count == 1))
    rank = row_number().over(Window.partitionBy("signature").orderBy("size", "set_id"))
    return (
        eligible.withColumn("rank", rank)
        .filter(col("rank") <= count)
        .drop("rank", "central")
    )


def _alias_as_pivot(*names: str) -> list[Column]:
    return [col(name).alias(f"pivot_{name}") for name in names]


def _verify_links(
    entries: DataFrame,
    pivots: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    stage: Stage,
) -> DataFrame:
    """Return set-pivot pairs that meet the threshold, with their components ``a`` and ``b``."""
    pivots = pivots.select(
        "signature", *_alias_as_pivot("set_id", "size", "reach", "component")
    )
    candidates = (
        entries.join(pivots, "signature")
        .filter(
            "component != pivot_component AND size <= pivot_reach AND pivot_size <= reach"
        )
        .select("set_id", "component", "pivot_set_id", "pivot_component")
        .distinct()
    )
    # Join the pivot's tokens last to avoid shuffling them once per candidate pair.
    pairs = (
        stage(candidates)
        .join(sets, "set_id")
        .join(sets.select(_alias_as_pivot("set_id", "size", "tokens")), "pivot_set_id")
    )
    overlap = size(array_intersect("tokens", "pivot_tokens")).cast("bigint")
    pair_stats = pairs.withColumn("n_shared", overlap).selectExpr(
        "component AS a",
        "pivot_component AS b",
        "set_id",
        "pivot_set_id",
        "n_shared",
        "size + pivot_size - n_shared AS n_either",
    )
    numerator, denominator = threshold.as_integer_ratio()
    return stage(pair_stats).filter(
        col("n_shared") * denominator >= col("n_either") * numerator
    )


def _cluster_similar_sets(
    sets: DataFrame, similarity: SimilarityConfig, stage: Stage
) -> tuple[DataFrame, DataFrame]:
    """Iterate over the index until no remaining signature can merge two components.

    Returns the connected components and the verified links.
    """
    scheme = PrefixScheme(similarity.ratio, similarity.class_limits)
    index = stage(map_batches(sets, scheme.signatures, _INDEX_SCHEMA))
    index = index.withColumn("component", col("set_id"))
    components = local_frame(sets.sparkSession, [], "node bigint, component bigint")
    verified_links = [local_frame(sets.sparkSession, [], _LINKS_SCHEMA)]
    for n_pivots in chain(_FIRST_PIVOTS, repeat(_MOST_PIVOTS)):
        entries = _find_unresolved_entries(index, stage)
        if entries.filter("NOT central").isEmpty():
            return components, union_by_name(verified_links)
        pivots = stage(_select_pivots(entries, n_pivots))
        links = _verify_links(entries, pivots, sets, similarity.ratio, stage)
        index = entries.drop("central").join(
            pivots, ["signature", "set_id"], "left_anti"
        )
        if not links.isEmpty():
            verified_links.append(links.drop("a", "b"))
            merged = stage(connected_components(links, stage))
            components = stage(compose_components(components, merged))
            index = with_component(index, merged, "component")
        index = stage(index)


def _build_shingle_sets(
    docs: DataFrame, similarity: SimilarityConfig, stage: Stage
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``set_id`` and ``n_shingles``, and the tokens of the candidate sets."""
    texts = docs.select(document_id(), row_key(), text_or_empty())
    describe = partial(describe_sets, width=similarity.shingle_words)
    set_stats = stage(map_batches(texts, describe, _SET_STATS_SCHEMA))
    rows = set_stats.select(
        "doc_id", "row_key", "set_id", col("size").alias("n_shingles")
    )
    return rows, _find_candidate_sets(texts, set_stats, similarity, stage)


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each document to a near-duplicate cluster.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id``,
    ``component_size``, ``kept`` and ``row_key``. ``component_id`` is the smallest id in the
    cluster, and ``kept`` marks that document. Words are split on ASCII whitespace, with A-Z
    lowercased. Texts are not truncated, and one shorter than a shingle forms a single shingle.

    Null, empty or blank texts have no shingles and never match. Null ids are preserved and rank
    last when choosing the document to keep. Duplicate rows produce identical output rows and each
    count toward the cluster size. The threshold is inclusive. Other columns are ignored regardless
    of their names, and empty input gives an empty result.
    """
    with scratch(docs.sparkSession) as stage:
        rows, sets = _build_shingle_sets(docs, similarity, stage)
        components, _ = _cluster_similar_sets(sets, similarity, stage)
        members = stage(
            with_component(rows.filter("n_shingles > 0"), components, "set_id")
        )

        sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "row_key")
        clusters = members.groupBy("component").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("component_size")
        )
        singleton_cols = {"first": sort_key, "component_size": lit(1)}
        clustered = members.join(stage(clusters), "component").drop("component")
        result = clustered.unionByName(
            rows.filter("n_shingles = 0").withColumns(singleton_cols)
        ).select(
            "doc_id",
            "n_shingles",
            col("first.doc_id").alias("component_id"),
            "component_size",
            (col("first") == sort_key).alias("kept"),
            "row_key",
        )
        return store(result)


def link_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return near-duplicate links as rows of ``doc_id``, a smaller ``partner_id`` and ``jaccard``.

    Documents with identical shingle sets link to the smallest id among them, which represents them
    in links to other sets. The links form exactly the clusters of :func:`find_near_duplicates`.
    Pairs already known to be transitively connected are neither compared nor returned.

    Texts are not truncated. Rows with a null id or no words are skipped, duplicate rows count
    once, and other columns are ignored. Empty input gives an empty result.
    """
    with scratch(docs.sparkSession) as stage:
        rows, sets = _build_shingle_sets(
            docs.filter("doc_id IS NOT NULL"), similarity, stage
        )
        _, links = _cluster_similar_sets(sets, similarity, stage)
        members = rows.filter("n_shingles > 0")
        representatives = stage(
            members.groupBy("set_id").agg(F.min("doc_id").alias("leader"))
        )
        exact_links = members.join(representatives, "set_id").selectExpr(
            "doc_id", "leader AS partner_id", "1D AS jaccard"
        )
        near_links = (
            links.join(representatives, "set_id")
            .join(
                representatives.select(_alias_as_pivot("set_id", "leader")),
                "pivot_set_id",
            )
            .selectExpr(
                "greatest(leader, pivot_leader) AS doc_id",
                "least(leader, pivot_leader) AS partner_id",
                "n_shared / n_either AS jaccard",
            )
        )
        return store(
            exact_links.unionByName(near_links)
            .filter("doc_id != partner_id")
            .distinct()
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per :func:`find_near_duplicates` cluster, preserving all columns."""
    return apply_keep_decisions(
        docs, find_near_duplicates(docs, similarity).filter("component_size > 1")
    )
