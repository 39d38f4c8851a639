"""Detect secrets in text, using corpus-wide frequency to separate them from copied examples."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
    zip_with,
)

from riskloom.llm.documents import document_id, join_salted, text_or_empty
from riskloom.llm.staging import store


@dataclass(frozen=True)
class Detector:
    """A regex whose capture ``group`` holds the secret and must extend to the end of the match.

    Matches are leftmost and non-overlapping; secrets shorter than ``min_length`` are dropped after
    matching. Findings of a ``tentative`` detector are reported only if classified as ``live``.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    tentative: bool = False


@dataclass(frozen=True)
class ExampleThresholds:
    """Minimum owners, or repositories across 2+ owners, for a secret to count as an example."""

    owners: int = 5
    repositories: int = 20


DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    Detector("access", "AKIA[A-Z0-9]{16,}"),
    Detector("hex", "[0-9a-f]{24,}"),
    # Any long token that contains digits, uppercase letters and lowercase letters.
    Detector(
        "opaque",
        r"(?<![\w+-])(?=[\w+-]{20})(?=[\w+-]*?\d)(?=[\w+-]*?[A-Z])(?=[\w+-]*?[a-z])[\w+-]+",
        tentative=True,
    ),
)
# Common placeholder keywords, or the same character six times in a row.
_PLACEHOLDER = (
    r"(?i)example|sample|dummy|placeholder|change_?me|your[_-]|passw(?:or)?d|(.)\1{5}"
)


def _extract_candidates(detector: Detector, rank: int, matches: Column) -> Column:
    """Return each match's secret metadata and its end offset relative to the previous match's end.

    No built-in function returns all match positions, so they are derived from the gaps between
    matches.
    """

    def build_candidate(match: Column, gap: Column) -> Column:
        secret = regexp_extract(match, detector.pattern, detector.group)
        return struct(
            lit(rank).alias("rank"),
            (length(gap) + length(match)).alias("advance"),
            length(match).alias("match_length"),
            length(secret).alias("length"),
            sha2(secret, 256).alias("secret_sha256"),
            secret.rlike(_PLACEHOLDER).alias("made_up"),
        )

    gaps = F.slice(split("text", detector.pattern), 1, size(matches))
    return when(size(matches) > 0, zip_with(matches, gaps, build_candidate)).otherwise(
        array()
    )


def _scan(
    docs: DataFrame, repository_col: str, owner_col: str, detectors: Sequence[Detector]
) -> DataFrame:
    """Scan the texts once and materialize the candidates as hashes, never as plaintext secrets."""
    ownership_cols = xxhash64(owner_col).alias("owner"), xxhash64(repository_col).alias(
        "repository"
    )
    matches_df = docs.select(
        document_id(), text_or_empty(), *ownership_cols
    ).withColumns(
        {
            f"matches_{rank}": regexp_extract_all("text", lit(detector.pattern), 0)
            for rank, detector in enumerate(detectors)
        }
    )
    candidate_cols = [
        _extract_candidates(d, rank, col(f"matches_{rank}"))
        for rank, d in enumerate(detectors)
    ]
    candidates_df = matches_df.select(
        "doc_id", "owner", "repository", concat(*candidate_cols).alias("candidates")
    )
    return store(candidates_df.withColumn("row", monotonically_increasing_id()))


def _extract_spans(scanned_df: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return one row per secret occurrence, dropping tentative spans inside non-tentative ones."""

    def detector_attr(name: str) -> Column:
        return lit([getattr(detector, name) for detector in detectors])[col("rank")]

    exploded_df = scanned_df.select(
        "row", "owner", "repository", posexplode("candidates")
    )
    end = F.sum("advance").over(Window.partitionBy("row", "rank").orderBy("pos"))
    spans_df = (
        exploded_df.select("row", "owner", "repository", "pos", "col.*")
        .repartition("row")
        .withColumns(
            {
                "end": end,
                "kind": detector_attr("kind"),
                "tentative": detector_attr("tentative"),
            }
        )
        .filter(col("length") >= detector_attr("min_length"))
        .withColumn("start", col("end") - col("length"))
        .withColumn("match_start", col("end") - col("match_length"))
    )
    non_tentative_end = when(col("tentative"), 0).otherwise(col("end"))
    covered_to = F.max(non_tentative_end).over(
        Window.partitionBy("row").orderBy("start")
    )
    spans_df = spans_df.withColumn("covered_to", covered_to)
    return spans_df.filter(~col("tentative") | (col("end") > col("covered_to")))


def _count_repositories_and_owners(spans_df: DataFrame) -> DataFrame:
    """Count distinct repositories and owners per secret with a multi-stage aggregation."""
    distinct_df = spans_df.select("secret_sha256", "owner", "repository").distinct()
    per_owner_df = distinct_df.groupBy("secret_sha256", "owner").count()
    return per_owner_df.groupBy("secret_sha256").agg(
        F.sum("count").alias("n_repositories"), count("*").alias("n_owners")
    )


def scan_secrets(
    docs: DataFrame,
    repository_col: str = "doc_id",
    owner_col: str = "source",
    detectors: Sequence[Detector] = DETECTORS,
    thresholds: ExampleThresholds = ExampleThresholds(),
) -> DataFrame:
    """Return each input row's ``doc_id`` and its ``findings``, sorted by start and then detector.

    A finding has ``start`` and ``end`` offsets in code points (end exclusive), its ``kind``, the
    ``secret_sha256``, the secret's ``n_repositories`` and ``n_owners`` across all of ``docs``, and
    a ``verdict``: ``example`` if it meets ``thresholds``, ``placeholder`` if it matches the
    placeholder pattern, and otherwise ``live``. ``match_start`` is the offset of the full match,
    such as the keyword of an assignment. ``repository_col`` and ``owner_col`` name the columns
    that identify a document's repository and owner.

    Null and empty texts have no findings, and long texts are not truncated. A null owner or
    repository counts as one distinct value, and null IDs are preserved. Duplicate rows are each
    reported but do not increase the owner or repository counts. Other columns are ignored
    regardless of their names, and empty input returns an empty result.
    """
    scanned_df = _scan(docs, repository_col, owner_col, detectors)
    matched_df = scanned_df.filter(size("candidates") > 0)
    spans_df = store(_extract_spans(matched_df, detectors))

    n_owners = col("n_owners")
    n_repositories = col("n_repositories")
    is_example = (n_owners >= thresholds.owners) | (n_owners > 1) & (
        n_repositories >= thresholds.repositories
    )
    verdict = (
        when(is_example, "example")
        .when(col("made_up"), "placeholder")
        .otherwise("live")
    )
    joined_df = join_salted(
        spans_df,
        _count_repositories_and_owners(spans_df),
        "secret_sha256",
        spread="row",
    )
    reported_df = joined_df.withColumn("verdict", verdict).filter(
        "NOT tentative OR verdict = 'live'"
    )

    finding = struct(
        "start",
        "end",
        "kind",
        "secret_sha256",
        n_repositories,
        n_owners,
        "verdict",
        "match_start",
    )
    sorted_findings = sort_array(
        collect_list(struct("start", "rank", finding.alias("finding")))
    )
    per_row_df = reported_df.groupBy("row").agg(
        sorted_findings["finding"].alias("findings")
    )
    findings_df = matched_df.join(per_row_df, "row", "left").select(
        "doc_id", "findings"
    )
    unmatched_df = scanned_df.filter(size("candidates") == 0).select("doc_id")
    result_df = findings_df.unionByName(unmatched_df, allowMissingColumns=True)
    return result_df.withColumn("findings", coalesce("findings", array()))
