"""Incremental secret scanning of all file versions, deduplicated by content, using only native Spark expressions.

A text is identified by its SHA-256 (its *blob*), and a rule by a digest of its definition (its *version*). A ledger
table records the rule versions applied to each blob and their findings. A scan evaluates only the missing
(blob, version) pairs, appends them, and joins the findings back to all paths. A new commit therefore scans only its
new content, and a new or edited rule runs only that rule. The ledger stores offsets, never secret values.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    element_at,
    flatten,
    greatest,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from fxloom.functions.arrays import empty_array, let
from fxloom.functions.text import digest
from fxloom.llm.expressions import prefix_scan, running_total, span, substrings
from fxloom.llm.lookups import Narrow
from fxloom.runtime import materialize, materialize_with_metric
from fxloom.sources.lake import Lake, TableSpec

MASK = "[REDACTED]"

# For lookup size estimates, a digest counts as this many narrow rows. Each associated rule or finding counts as one.
_BLOB_WEIGHT = 3
_FINDING_SCHEMA = "struct<rule: string, start: int, end: int>"
LEDGER = TableSpec(
    "secrets",
    "ledger",
    f"blob binary, rules array<string>, found array<{_FINDING_SCHEMA}>",
)


@dataclass(frozen=True)
class Rule:
    """A rule that finds leftmost, non-overlapping matches of a Java regex, which must not match the empty string.

    The secret is capture ``group``, which must end where the match ends. Secrets under ``min_chars`` are dropped.
    A finding spans only the secret, unless ``whole_match`` is set to include its prefix, such as a variable name.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        group_spec = (
            f"{self.group} in 0" if self.whole_match and self.group else self.group
        )
        return hashlib.sha256(
            f"{self.kind}\n{group_spec}\n{self.min_chars}\n{self.pattern}".encode()
        ).hexdigest()[:16]

    def apply(self, text: Column) -> Column:
        """Return an array of findings with the ``rule`` version, ``start`` and ``end``, or null if nothing matches."""

        def build_finding(secret: Column, match: Column) -> Column:
            start = (
                match["start"] if self.whole_match else match["end"] - length(secret)
            )
            finding = struct(
                lit(self.version).alias("rule"),
                start.alias("start"),
                match["end"].alias("end"),
            )
            return when(length(secret) >= self.min_chars, finding)

        def locate_secrets(matches: Column) -> Column:
            gaps = F.slice(split(text, self.pattern), 1, size(matches))
            ends = running_total(
                zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
            )
            spans = zip_with(
                matches, ends, lambda match, end: span(end - length(match), end)
            )
            secrets = (
                regexp_extract_all(text, lit(self.pattern), self.group)
                if self.group
                else matches
            )
            return when(
                size(matches) > 0,
                array_compact(zip_with(secrets, spans, build_finding)),
            )

        return let(regexp_extract_all(text, lit(self.pattern), 0), locate_secrets)


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    Rule("access", "AKIA[A-Z0-9]{14,}"),
    Rule("hex", "[0-9a-f]{16,}"),
)
# Credentials with a publicly documented format.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s\\]*+(?:-----END [A-Z ]{1,40}-----)?",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("service_token", r"(?:gh[pousr]_|xox[abprs]-)[A-Za-z0-9-]{24,}"),
    Rule("url_password", r"://[^\s/:@]++:([^\s/@]++)(?=@)", 1),
)
RULES = BASE_RULES + FORMAT_RULES
# Reports span the whole match of a base rule, whereas redaction leaves an assignment's variable name readable.
REPORT_RULES = (
    tuple(replace(rule, whole_match=True) for rule in BASE_RULES) + FORMAT_RULES
)


def content_hash(text: Column | str) -> Column:
    return digest(coalesce(text, lit("")))


class SecretScanner:
    """A scanner backed by a ledger table. Only one job may use a ledger at a time; an aborted job leaves it unchanged."""

    def __init__(self, lake: Lake, rules: Sequence[Rule] = RULES) -> None:
        if not rules:
            raise ValueError("a scan needs at least one rule")
        self.ledger = lake.table(LEDGER)
        self.rules = tuple(dict.fromkeys(rules))
        self._versions = lit([rule.version for rule in self.rules])

    def scan(
        self,
        docs_df: DataFrame,
        keys: Sequence[str] = ("doc_id",),
        text_column: str = "text",
    ) -> DataFrame:
        """Return each row's ``keys``, such as path and commit, and an array of ``findings``.

        A finding has a ``kind`` and zero-based code point offsets ``start`` and ``end`` (exclusive). Findings are
        sorted by start, then rule order. Null text is treated as empty, and null or duplicate keys are preserved.
        """
        findings_df = self._with_findings(*self._update(docs_df, keys, text_column))
        empty_findings = empty_array("struct<kind: string, start: int, end: int>")
        return findings_df.select(
            "keys.*", coalesce("findings", empty_findings).alias("findings")
        )

    def redact(
        self,
        docs_df: DataFrame,
        keys: Sequence[str] = ("doc_id",),
        text_column: str = "text",
    ) -> DataFrame:
        """Replace each secret with ``MASK``, preserving the input columns. Null text stays null."""
        _, blobs_df = self._update(docs_df, keys, text_column)
        hashed_df = docs_df.select(
            struct("*").alias("row"), content_hash(text_column).alias("blob")
        )
        findings_df = self._with_findings(hashed_df, blobs_df)
        text = col("row")[text_column]
        masked = when(
            size("findings") > 0, mask_spans(text, col("findings"))
        ).otherwise(text)
        return findings_df.select(
            col("row").withField(f"`{text_column}`", masked).alias("row")
        ).select("row.*")

    def _update(
        self, docs_df: DataFrame, keys: Sequence[str], text_column: str
    ) -> tuple[DataFrame, DataFrame]:
        """Append missing scans to the ledger. Return each row's ``keys`` and ``blob``, and each blob's ``count``."""
        text = coalesce(text_column, lit("")).alias("text")
        hashed_df = docs_df.select(struct(*keys).alias("keys"), text).select(
            "*", content_hash("text").alias("blob"), xxhash64("keys").alias("holder")
        )
        index_df = materialize(hashed_df.drop("text"))
        grouped_df = index_df.groupBy("blob").agg(
            F.min("holder").alias("holder"), F.count("*").alias("count")
        )
        history_df = (
            self.ledger.read()
            .groupBy("blob")
            .agg(flatten(collect_list("rules")).alias("seen"))
        )
        pending_rules = coalesce(
            array_except(self._versions, "seen"), self._versions
        ).alias("rules")
        blobs_df = grouped_df.join(history_df, "blob", "left").select(
            "blob", "holder", "count", pending_rules
        )
        is_pending = size("rules") > 0
        is_seen = (col("count") > 1) | (size("rules") < len(self.rules))
        blobs_df, counts = materialize_with_metric(
            blobs_df, array(count_if(is_pending), count_if(is_seen))
        )
        pending_blobs, seen_blobs = (
            Narrow(
                blobs_df.filter(condition).drop("count"),
                count * (_BLOB_WEIGHT + len(self.rules)),
            )
            for condition, count in zip((is_pending, is_seen), counts or (0, 0))
        )
        if pending_blobs.n_rows:
            pending_df = self._due(hashed_df, pending_blobs, seen_blobs)
            rule_findings = (
                when(array_contains("rules", rule.version), rule.apply(col("text")))
                for rule in self.rules
            )
            scanned_df = pending_df.select(
                "blob",
                "rules",
                flatten(array_compact(array(*rule_findings))).alias("found"),
            )
            self.ledger.append(scanned_df.dropDuplicates(["blob"]))
        return index_df, blobs_df

    def _due(
        self, hashed_df: DataFrame, pending_blobs: Narrow, seen_blobs: Narrow
    ) -> DataFrame:
        """Return a representative row for each pending blob, with the ``rules`` that still need to be applied.

        An incremental scan has few ``pending_blobs``. An initial scan has few ``seen_blobs`` (duplicated or already
        in the ledger), and all other blobs need every rule. No text is shuffled as long as either lookup is small.
        """
        if seen_blobs.is_small and seen_blobs.n_rows < pending_blobs.n_rows:
            joined_df = hashed_df.withColumnRenamed("holder", "own").join(
                seen_blobs.lookup, "blob", "left"
            )
            pending_df = joined_df.filter(
                "holder is null or (holder = own and size(rules) > 0)"
            )
            return pending_df.withColumn("rules", coalesce("rules", self._versions))
        # Including "holder" in the join key avoids skew from duplicate blobs and selects only the representative row.
        return hashed_df.join(pending_blobs.lookup, ["blob", "holder"])

    def _with_findings(self, df: DataFrame, blobs_df: DataFrame) -> DataFrame:
        """Add each row's ledger ``findings`` for the current rules, or null if its blob has never had any."""

        def add_rule_rank(finding: Column) -> Column:
            return struct(
                finding["start"],
                array_position(self._versions, finding["rule"]).alias("rank"),
                finding["end"],
            )

        def resolve_kind(finding: Column) -> Column:
            kind = element_at(
                lit([rule.kind for rule in self.rules]), finding["rank"].cast("int")
            )
            return struct(
                kind.alias("kind"),
                finding["start"].alias("start"),
                finding["end"].alias("end"),
            )

        grouped_ledger = self.ledger.read().filter("size(found) > 0").groupBy("blob")
        entries_df = grouped_ledger.agg(flatten(collect_list("found")).alias("found"))
        sorted_findings = sort_array(
            transform("found", add_rule_rank).cast(
                "array<struct<start: int, rank: bigint, end: int>>"
            )
        )
        findings = transform(
            F.filter(sorted_findings, lambda finding: finding["rank"] > 0), resolve_kind
        )
        findings_by_blob = Narrow.store(
            entries_df.select("blob", findings.alias("findings")),
            _BLOB_WEIGHT + size("findings"),
        )
        return findings_by_blob.attach(df, "blob", "left", counts=blobs_df)


def mask_spans(text: Column, spans: Column, mask: str = MASK) -> Column:
    """Replace each span with ``mask``, merging overlapping or adjacent spans. Spans must be sorted by start."""
    gap_starts = concat(array(lit(0)), prefix_scan(spans["end"], greatest))
    gaps = zip_with(gap_starts, concat(spans["start"], array(length(text))), span)
    unmasked_spans = F.filter(
        gaps, lambda gap, i: (gap["start"] < gap["end"]) | (i == 0) | (i == size(spans))
    )
    return array_join(substrings(text, unmasked_spans), mask)
