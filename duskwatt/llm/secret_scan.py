"""Detect credentials and distinguish live secrets from copied examples, using only built-in Spark functions.

Candidates are matched by regex, hashed, and classified by the number of distinct repositories and owners that contain
them across the corpus. A value shared by many owners is an `example`. A value limited to one or two owners is `live`,
unless it looks like a `placeholder`. Matches from high-confidence (`sure`) detectors are always reported; matches from
other detectors are reported only if they are live.

Offsets are zero-based, end-exclusive and measured in code points. A null text has no secrets. All null owners count as
one owner, and an owner's null repositories as one repository. Duplicate rows are each reported but counted once.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duskwatt.llm.columns import evaluate_once, null_to_empty
from duskwatt.operators.joins import salted_join, collect_salts
from duskwatt.sources.scratch import materialize


@dataclass(frozen=True)
class Detector:
    """Detection rule for one kind of secret. Leftmost non-overlapping matches are extracted, then filtered.

    Attributes:
        pattern: A regular expression whose capture `group` is the secret. The group must end where the match ends.
        hint: A cheap SQL prefilter on `text` that is true whenever the pattern matches.
        accepts: A SQL predicate on the secret's `value`.
        sure: Whether matches are always reported, regardless of their verdict.
    """

    kind: str
    pattern: str
    group: int = 0
    hint: str = "true"
    accepts: str = "true"
    sure: bool = True


# Publicly documented credential formats. Spans with the same start are listed in this order.
DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        hint="contains(text, '=') OR contains(text, ':')",
        accepts="length(value) >= 8",
    ),
    Detector("access", "AKIA[A-Z0-9]{12,}", hint="contains(text, 'AKIA')"),
    Detector("hex", "[0-9a-f]{32,}"),
    Detector(
        "vendor",
        r"(?<![\w-])(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|npm_|hf_)[\w-]{20,}",
        hint="contains(text, '_') OR contains(text, '-')",
        accepts="value RLIKE '[0-9A-Z]'",
        sure=False,
    ),
    Detector(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----",
        hint="contains(text, 'PRIVATE KEY-----')",
        sure=False,
    ),
    # Random strings switch between lowercase, uppercase and digits much more often than names and paths do.
    Detector(
        "opaque",
        "[A-Za-z0-9+/_-]{24,}={0,2}",
        hint="text RLIKE '[0-9]'",
        accepts="value RLIKE '[A-Z]' AND value RLIKE '[0-9]'"
        " AND regexp_count(value, '[a-z]+|[A-Z]+|[0-9]+') >= 0.45 * length(value)",
        sure=False,
    ),
)

# Substrings that identify a placeholder value.
_PLACEHOLDER = "(?i)example|sample|dummy|placeholder|change_?me|your[_-]|redacted|password|xxxx|12345678"
_MIN_LIVE_SECRET_CHARS = 6


def _extract_matches(rank: int, detector: Detector) -> Column:
    """Extract the matches in `text`, each with its end offset in code points relative to the previous match's end."""
    pattern = F.lit(detector.pattern)
    parts = F.arrays_zip(
        F.split("text", detector.pattern).alias("gap"),
        F.regexp_extract_all("text", pattern, 0).alias("whole"),
        F.regexp_extract_all("text", pattern, detector.group).alias("value"),
    )
    return F.transform(
        F.filter(parts, lambda part: part["whole"].isNotNull()),
        lambda part: F.struct(
            F.lit(rank).alias("rank"),
            (F.length(part["gap"]) + F.length(part["whole"])).alias("advance"),
            F.length(part["whole"]).alias("match_length"),
            part["value"].alias("value"),
        ),
    )


def _find_candidates(texts: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return one row per accepted match. Values are hashed map-side, so no plaintext secret is shuffled."""
    match_array = F.concat(
        *(_extract_matches(rank, detector) for rank, detector in enumerate(detectors))
    )
    matches = texts.select(
        "*", F.posexplode(match_array).alias("place", "match")
    ).select("*", "match.*")
    distinct_char_count = F.size(F.array_distinct(F.split("value", "")))
    hashed = matches.withColumns(
        {
            "accepted": reduce(
                or_,
                (
                    (F.col("rank") == rank) & F.expr(d.accepts)
                    for rank, d in enumerate(detectors)
                ),
            ),
            "looks_live": ~F.col("value").rlike(_PLACEHOLDER)
            & (distinct_char_count >= _MIN_LIVE_SECRET_CHARS),
            "length": F.length("value"),
            "secret_sha256": F.sha2("value", 256),
        }
    ).drop("text", "match", "value")
    cumulative_window = (
        Window.partitionBy("row", "rank")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    accepted = hashed.withColumn(
        "end", F.sum("advance").over(cumulative_window)
    ).filter("accepted")
    start_columns = {
        "start": F.col("end") - F.col("length"),
        "match_start": F.col("end") - F.col("match_length"),
    }
    return accepted.withColumns(start_columns).drop(
        "place", "advance", "accepted", "length", "match_length"
    )


@dataclass(frozen=True)
class SecretScan:
    """The result of `scan_secrets`.

    Attributes:
        clean: The input rows that match no pattern. They are never materialized or shuffled.
        flagged: The remaining rows, each as a `document` struct with a unique `row` id.
        findings: One row per candidate, with `row`, `doc_id`, `kind`, `start`, `end`, `secret_sha256`,
            `n_repositories`, `n_owners`, `verdict` and a `reported` flag. `start` is the offset of the secret itself,
            and `match_start` is the offset of the full match, which for an assignment begins with the name.
    """

    clean: DataFrame
    flagged: DataFrame
    findings: DataFrame

    def per_document(self) -> DataFrame:
        """Return each input row's `doc_id` and reported `secrets`, sorted by start offset, then detector order."""
        secret = F.struct(
            "start", "rank", "end", "kind", "sure", "verdict", "match_start"
        )
        secrets = F.sort_array(F.collect_list(secret))
        secrets_by_row = (
            self.findings.filter("reported")
            .groupBy("row")
            .agg(secrets.alias("secrets"))
        )
        flagged = (
            self.flagged.select("row", "document.doc_id")
            .join(secrets_by_row, "row", "left")
            .drop("row")
        )
        all_docs = flagged.unionByName(
            self.clean.select("doc_id"), allowMissingColumns=True
        )
        return all_docs.withColumn("secrets", F.coalesce("secrets", F.array()))

    def redacted(
        self, marker: str = "[REDACTED]", derived: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Return all input rows and columns, replacing each reported secret in `text` with `marker`.

        Overlapping secrets share one marker. Columns `derived` from the text, such as its length, are recomputed for
        the flagged rows.
        """
        preceding = (
            Window.partitionBy("row")
            .orderBy("start", "rank")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        spans = self.findings.filter("reported").withColumn(
            "resume", F.zeroifnull(F.max("end").over(preceding))
        )
        gap = F.when(F.col("start") >= F.col("resume"), F.struct("resume", "start"))
        row_gaps = spans.groupBy("row").agg(
            F.sort_array(F.collect_list(gap)).alias("gaps"), F.max("end").alias("tail")
        )

        def redact_text(characters: Column) -> Column:
            def slice_text(start: Column, end: Column) -> Column:
                return F.concat_ws(
                    "",
                    F.slice(
                        characters, (start + 1).cast("int"), (end - start).cast("int")
                    ),
                )

            segments = F.transform(
                "gaps", lambda bounds: slice_text(bounds["resume"], bounds["start"])
            )
            return F.concat_ws(
                marker, segments, slice_text(F.col("tail"), F.size(characters))
            )

        text = F.col("document.text")
        redacted_text = F.when(F.isnull("tail"), text).otherwise(
            evaluate_once(F.split(text, ""), redact_text)
        )
        joined = self.flagged.join(row_gaps, "row", "left")
        rows = joined.select(
            F.col("document").withField("text", redacted_text).alias("document")
        ).select("document.*")
        derived_columns = {
            name: value
            for name, value in (derived or {}).items()
            if name in rows.columns
        }
        return self.clean.union(rows.withColumns(derived_columns))


def scan_secrets(
    docs: DataFrame,
    owner_column: str = "source",
    repository_column: str = "doc_id",
    min_example_owners: int = 3,
    min_example_repos: int = 10,
    detectors: Sequence[Detector] = DETECTORS,
) -> SecretScan:
    """Scan the full text of every document for secrets and classify each candidate.

    Args:
        owner_column, repository_column: The columns that identify a row's publisher and repository.
        min_example_owners: A candidate with at least this many distinct owners is classified as an example.
        min_example_repos: A candidate in at least this many repositories is also classified as an example, unless
            they all have the same owner.
    """
    has_match = reduce(
        or_,
        (F.expr(d.hint) & null_to_empty("text").rlike(d.pattern) for d in detectors),
    )
    flagged = materialize(
        docs.filter(has_match).select(
            F.monotonically_increasing_id().alias("row"),
            F.struct("*").alias("document"),
        )
    )
    doc = F.col("document")
    texts = flagged.select(
        "row",
        "document.doc_id",
        "document.text",
        doc[owner_column].alias("owner"),
        doc[repository_column].alias("home"),
    )
    candidates = materialize(_find_candidates(texts, detectors))
    ownership_counts = candidates.groupBy("secret_sha256").agg(
        F.count_distinct(F.struct("owner", "home")).alias("n_repositories"),
        F.count_distinct(F.struct("owner")).alias("n_owners"),
        collect_salts("row"),
    )
    n_owners = F.col("n_owners")
    is_example = (n_owners >= min_example_owners) | (
        (n_owners > 1) & (F.col("n_repositories") >= min_example_repos)
    )
    classified = salted_join(
        candidates, ownership_counts, ["secret_sha256"], "row"
    ).withColumns(
        {
            "kind": F.get(F.lit([detector.kind for detector in detectors]), "rank"),
            "sure": F.get(F.lit([detector.sure for detector in detectors]), "rank"),
            "verdict": F.when(is_example, "example")
            .when(F.col("looks_live"), "live")
            .otherwise("placeholder"),
        }
    )
    findings = classified.withColumn(
        "reported", F.col("sure") | (F.col("verdict") == "live")
    )
    return SecretScan(
        docs.filter(~has_match), flagged, findings.drop("owner", "home", "looks_live")
    )
