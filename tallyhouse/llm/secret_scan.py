"""Detect credentials and classify them as live or example values by their number of distinct owners.

An example key from documentation appears under many unrelated owners, while a leaked key appears under one.
Candidates are therefore counted across the whole corpus, by hash, so that raw secrets are never stored or
shuffled. All steps use built-in Spark expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    expr,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    rlike,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from tallyhouse.functions.columns import as_column, named_exprs
from tallyhouse.llm.columns import replace_spans, wrap_in_struct
from tallyhouse.operators.joins import lookup_join
from tallyhouse.runtime import materialize


@dataclass(frozen=True)
class Detector:
    """A regex rule for detecting one kind of secret.

    The secret is capture group ``group`` of ``pattern``. It must end where the match ends and have at least
    ``min_length`` characters. It can be classified as live only if it also matches the ``live_shape`` regex.
    A ``speculative`` detector reports only findings classified as live.
    """

    kind: str
    pattern: str
    min_length: int
    group: int = 0
    live_shape: str = ""
    speculative: bool = False


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

BASE_DETECTORS = (
    Detector("assign", _ASSIGNMENT_PATTERN, min_length=12, group=2),
    Detector("access", "AKIA[A-Z0-9]{14,}", min_length=18),
    Detector(
        "hex", "[0-9a-f]{16,}", min_length=16, live_shape="^(?=.*[0-9])(?=.*[a-f])"
    ),
)
DETECTORS = (
    *BASE_DETECTORS,
    Detector(
        "opaque",
        "[A-Za-z0-9_-]{32,}",
        32,
        live_shape="^(?=.*[0-9])(?=.*[a-z])(?=.+[A-Z])",
        speculative=True,
    ),
)

# Keywords and character sequences that commonly indicate a placeholder value.
_PLACEHOLDER_PATTERN = "(?i)example|sample|dummy|placeholder|changeme|your[_-]|xxxx|0123456|1234567|abcdefg"
_MIN_DISTINCT_CHARACTERS = 6


@dataclass(frozen=True)
class SecretScan:
    """The result of :func:`scan_secrets`: one row per input row in ``documents``, one per secret in ``findings``.

    Each finding has a ``kind``, ``start`` and ``end`` offsets in code points, ``secret_sha256``, the secret's
    corpus-wide ``n_repositories`` and ``n_owners``, and a ``verdict``. ``match_start`` is the offset of the full
    regex match, which for an assignment begins at the key name.
    """

    documents: DataFrame
    findings: DataFrame

    def by_document(self) -> DataFrame:
        """Return ``doc_id`` and a ``findings`` array, sorted by start offset then detector, for each input row."""
        sort_fields = ("start", "detector", "end", "kind")
        finding = struct(
            *sort_fields,
            "secret_sha256",
            "n_repositories",
            "n_owners",
            "verdict",
            "match_start",
        )
        findings_by_row = self.findings.groupBy("row_id").agg(
            sort_array(collect_list(finding)).alias("findings")
        )
        joined = self.documents.join(findings_by_row, "row_id", "left")
        return joined.select("doc_id", coalesce("findings", array()).alias("findings"))


def scan_secrets(
    docs: DataFrame,
    repository: Column | str = "source",
    owner: Column | str | None = None,
    example_owners: int = 3,
    example_repositories: int = 5,
    detectors: tuple[Detector, ...] = DETECTORS,
) -> SecretScan:
    """Find and classify each detector's leftmost, non-overlapping matches in the full text of every document.

    The verdict is ``example`` for a secret found under at least ``example_owners`` owners and in at least
    ``example_repositories`` repositories. Otherwise it is ``live``, or ``unlikely`` for placeholders and values
    that fail the format checks. ``owner`` defaults to the repository name up to its first slash.

    Null and empty texts have no findings. Null repositories count as a single repository, and null owners as a
    single owner. Duplicate rows, duplicate ids and null ids are reported separately, and duplicates never
    inflate the counts.
    """
    repository = as_column(repository)
    owner = substring_index(repository, "/", 1) if owner is None else as_column(owner)
    documents = materialize(
        docs.select(
            monotonically_increasing_id().alias("row_id"),
            "doc_id",
            xxhash64("text").alias("text_hash"),
            repository.alias("repository"),
            owner.alias("owner"),
            concat(
                *(
                    _extract_matches(detector, index)
                    for index, detector in enumerate(detectors)
                )
            ).alias("matches"),
        )
    )
    matches = documents.select("*", inline("matches")).drop("matches")
    verdict_sql = f"""CASE WHEN n_owners >= {example_owners} AND n_repositories >= {example_repositories} THEN 'example'
                       WHEN looks_live THEN 'live' ELSE 'unlikely' END"""
    findings = (
        lookup_join(
            _with_match_offsets(matches).where("long_enough"),
            _count_repositories_and_owners(matches.where("long_enough")),
            ["secret_sha256"],
        )
        .withColumn("verdict", expr(verdict_sql))
        .where("verdict = 'live' OR NOT speculative")
        .drop(
            "position",
            "step",
            "byte_step",
            "length",
            "byte_length",
            "long_enough",
            "looks_live",
            "speculative",
        )
    )
    return SecretScan(documents.select("row_id", "doc_id"), findings)


def redact_secrets(
    docs: DataFrame, scan: SecretScan, replacement: str = "<SECRET>"
) -> DataFrame:
    """Replace the live secrets that ``scan`` found in ``docs``, preserving all rows, columns and other text."""
    doc_keys = ["doc_id", "text_hash"]
    live_spans = (
        scan.findings.where("verdict = 'live'")
        .select(*doc_keys, "byte_start", "byte_end")
        .distinct()
    )
    doc_window = Window.partitionBy(*doc_keys).orderBy("byte_start", desc("byte_end"))
    max_previous_end = F.max("byte_end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span_sql = (
        "struct(int(greatest(byte_start, covered)) AS start, int(byte_end) AS end)"
    )
    spans = (
        live_spans.withColumn("covered", coalesce(max_previous_end, lit(0)))
        .where("byte_end > covered")
        .groupBy(*doc_keys)
        .agg(*named_exprs(spans=f"sort_array(collect_list({span_sql}))"))
    )
    docs_with_spans = lookup_join(
        wrap_in_struct(docs, doc_id=col("doc_id"), text_hash=xxhash64("text")),
        spans,
        doc_keys,
    )
    redacted = replace_spans(col("row.text"), col("spans"), replacement)
    return docs_with_spans.select(
        col("row").withField("text", redacted).alias("row")
    ).select("row.*")


def _extract_matches(detector: Detector, detector_index: int) -> Column:
    """Extract all matches of one detector, each with its end offset relative to the end of the previous match."""
    pattern = lit(detector.pattern)

    def build_match_struct(segment: Column, position: Column) -> Column:
        secret = segment["secret"]
        has_enough_distinct_chars = (
            size(array_distinct(regexp_extract_all(secret, lit("."), 0)))
            >= _MIN_DISTINCT_CHARACTERS
        )
        return struct(
            lit(detector_index).alias("detector"),
            lit(detector.kind).alias("kind"),
            lit(detector.speculative).alias("speculative"),
            position.alias("position"),
            (length(segment["gap"]) + length(segment["match"])).alias("step"),
            (octet_length(segment["gap"]) + octet_length(segment["match"])).alias(
                "byte_step"
            ),
            length(segment["match"]).alias("match_length"),
            length(secret).alias("length"),
            octet_length(secret).alias("byte_length"),
            (length(secret) >= detector.min_length).alias("long_enough"),
            (
                secret.rlike(detector.live_shape)
                & ~secret.rlike(_PLACEHOLDER_PATTERN)
                & has_enough_distinct_chars
            ).alias("looks_live"),
            sha2(secret, 256).alias("secret_sha256"),
        )

    segments = arrays_zip(
        split("text", detector.pattern).alias("gap"),
        regexp_extract_all("text", pattern, 0).alias("match"),
        regexp_extract_all("text", pattern, detector.group).alias("secret"),
    )
    match_structs = transform(
        F.filter(segments, lambda segment: segment["match"].isNotNull()),
        build_match_struct,
    )
    return when(rlike("text", pattern), match_structs).otherwise(array())


def _with_match_offsets(matches: DataFrame) -> DataFrame:
    """Convert relative match offsets to absolute offsets within the document, in code points and in bytes."""
    cumulative_window = (
        Window.partitionBy("row_id", "detector")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_end_offsets = matches.withColumns(
        {
            "end": F.sum("step").over(cumulative_window),
            "byte_end": F.sum("byte_step").over(cumulative_window),
        }
    )
    start_exprs = named_exprs(
        start="end - length",
        byte_start="byte_end - byte_length",
        match_start="end - match_length",
    )
    return with_end_offsets.select("*", *start_exprs).drop("match_length")


def _count_repositories_and_owners(matches: DataFrame) -> DataFrame:
    """Count the repositories and owners of each secret, with map-side partial aggregation at every step."""
    secret_locations = matches.select("secret_sha256", "owner", "repository").distinct()
    counts_by_owner = secret_locations.groupBy("secret_sha256", "owner").count()
    return counts_by_owner.groupBy("secret_sha256").agg(
        *named_exprs(n_repositories="sum(count)", n_owners="count(*)")
    )
