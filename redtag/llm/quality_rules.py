"""Heuristic quality rules with thresholds calibrated to bound the false rejection rate.

Each rule has a grid of thresholds from lenient to strict. In each stratum, a third of the labelled documents
is used to select the candidate threshold per rule that best separates good from bad. The other two thirds
form the holdout set, on which the rules are tightened together, level by level, towards the candidates while
an exact binomial upper bound on the false rejection rate stays within the limit.

Fixed-sequence testing corrects for the number of levels and a Bonferroni correction for the number of strata,
so the guarantee holds for all strata simultaneously. The module uses only the DataFrame API.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redtag.llm.binomial import clopper_pearson_upper_bound
from redtag.llm.intermediates import checkpoint_compacted, build_lookup
from redtag.llm.labels import get_valid_labels
from redtag.llm.text_measures import text_measures
from redtag.session import max_broadcast_bytes
from redtag.sources.storage import checkpoint_to_shared_dir

POOLED_STRATUM = "pooled"
N_STEPS = 24

_BROADCAST_BYTES_PER_ID = 64


@dataclass(frozen=True)
class Rule:
    """A threshold rule on ``signal``, a SQL expression over the text metrics.

    It rejects values above the threshold if ``strictest < most_lenient``, and values below it otherwise.
    Step 0 disables the rule. Steps 1 to ``N_STEPS`` are spaced geometrically from ``most_lenient`` to ``strictest``.
    """

    name: str
    signal: str
    most_lenient: float
    strictest: float

    @property
    def _ratio(self) -> float:
        return (self.strictest / self.most_lenient) ** (1 / (N_STEPS - 1))

    def cutoff(self, step: Column) -> Column:
        """Return the threshold at ``step``, or null if the rule is disabled."""
        return F.when(step > 0, self.most_lenient * F.pow(F.lit(self._ratio), step - 1))

    def first_failing_step(self) -> Column:
        """Return the most lenient step that rejects the text, or ``N_STEPS + 1`` if none does."""
        step_offset = F.log(
            self._ratio,
            F.greatest(F.expr(self.signal) / self.most_lenient, F.lit(1e-9)),
        )
        return F.greatest(
            F.lit(1), F.least(F.floor(step_offset) + 2, F.lit(N_STEPS + 1))
        ).cast("int")


RULES = (
    Rule("symbols", "n_symbols / n_words", 2.0, 0.02),
    Rule("capitals", "n_capitals / word_chars", 0.9, 0.2),
    Rule("long_words", "word_chars / n_words", 20.0, 7.0),
    Rule("short_words", "word_chars / n_words", 1.5, 3.5),
    Rule("repeated_lines", "n_dup_lines / n_words", 0.5, 0.02),
    Rule("repeated_phrases", "n_repeat_words / n_words", 0.5, 0.2),
)


@dataclass(frozen=True)
class QualityPolicy:
    """Configuration for the fixed base rules, the tunable rules and their false rejection guarantee.

    With confidence ``1 - error_chance``, the tuned rules reject at most ``max_false_rejection`` of the good
    documents that pass the base rules, in every stratum. Strata with fewer than ``min_holdout`` such documents
    in the holdout set are too small to calibrate separately. They are merged into the ``pooled`` stratum, and
    the guarantee applies to their union.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    rules: Sequence[Rule] = RULES
    strata: Sequence[str] = ("source",)
    max_false_rejection: float = 0.05
    error_chance: float = 0.05
    min_holdout: int = 200


def compute_text_metrics(
    docs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return each input ``row`` as a struct with its ``stratum``, metrics, ``base_failed`` and ``failing_steps``."""
    stratum = F.to_json(F.struct(*policy.strata)).alias("stratum")
    too_repetitive = 100 * F.col("n_repeat_words") > policy.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < policy.min_words) | too_repetitive
    failing_steps = F.when(
        F.col("n_words") > 0,
        F.array(*(rule.first_failing_step() for rule in policy.rules)),
    )
    base_cols = (
        F.struct("*").alias("row"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        stratum,
    )
    metrics = docs.select(*base_cols).select("*", text_measures(F.col("row.text")))
    return metrics.withColumns(
        {"base_failed": base_failed, "failing_steps": failing_steps}
    )


def _count_labelled_texts(
    metrics: DataFrame, labels: DataFrame, policy: QualityPolicy
) -> DataFrame:
    """Count labelled texts as ``n``, grouped by ``stratum``, ``is_good``, ``in_holdout`` and ``failing_steps``.

    Duplicate texts are not independent trials, so they are counted once and assigned to the same split.
    """
    passed = metrics.filter("NOT base_failed").select(
        "doc_id", "text_hash", "stratum", "failing_steps"
    )
    texts = (
        passed.join(get_valid_labels(labels, "quality"), "doc_id")
        .drop("doc_id")
        .distinct()
    )
    flag_cols = F.expr("label = 1 AS is_good"), F.expr(
        "pmod(text_hash, 3) > 0 AS in_holdout"
    )
    counts = checkpoint_compacted(
        texts.groupBy("stratum", *flag_cols, "failing_steps").agg(
            F.count("*").alias("n")
        )
    )
    sizes = (
        counts.filter("is_good AND in_holdout")
        .groupBy("stratum")
        .agg(F.sum("n").alias("size"))
    )
    with_sizes = build_lookup(
        sizes.filter(F.col("size") >= policy.min_holdout)
    ).attach_to(counts, ["stratum"])
    return with_sizes.withColumn(
        "stratum", F.nvl2("size", "stratum", F.lit(POOLED_STRATUM))
    ).drop("size")


def _propose_thresholds(tuning_counts: DataFrame, n_rules: int) -> DataFrame:
    """Select the step per stratum and rule that maximizes bad minus good rejections, or 0 if no gain is positive.

    Ties resolve to the midpoint of the tied steps, which leaves a margin on both sides.
    """
    rejections = tuning_counts.select(
        "*", F.posexplode("failing_steps").alias("rule", "first")
    ).filter(f"first <= {N_STEPS}")
    gains = (
        rejections.withColumn("step", F.explode(F.sequence("first", F.lit(N_STEPS))))
        .groupBy("stratum", "rule", "step")
        .agg(F.expr("sum(if(is_good, -n, n)) AS gain"))
        .filter("gain > 0")
    )
    midpoint_sql = "int((max_by(step, struct(gain, -step)) + max_by(step, struct(gain, step))) div 2) AS step"
    best_steps = gains.groupBy("stratum", "rule").agg(F.expr(midpoint_sql))
    proposal = F.array(
        *(F.expr(f"max(if(rule = {rule}, step, 0))") for rule in range(n_rules))
    )
    return best_steps.groupBy("stratum").agg(proposal.alias("proposal"))


def calibrate(
    metrics: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return the strictest thresholds per ``stratum`` that satisfy the false rejection limit.

    ``steps`` and ``cutoffs`` hold the thresholds, or null if no rule is both useful and within the limit. They
    reject ``n_rejected`` of the ``n_good`` good holdout texts, which gives ``risk_bound``, an upper confidence
    bound on the true false rejection rate.
    """
    label_counts = _count_labelled_texts(metrics, labels, policy)
    proposals = build_lookup(
        _propose_thresholds(label_counts.filter("NOT in_holdout"), len(policy.rules))
    )
    is_rejected = F.array_contains(
        F.zip_with(
            "failing_steps", "steps", lambda failing_step, step: failing_step <= step
        ),
        True,
    )
    levels = (
        proposals.attach_to(
            label_counts.filter("in_holdout AND is_good"), ["stratum"], "inner"
        )
        .withColumn("level", F.explode(F.sequence(F.lit(1), F.lit(N_STEPS))))
        .withColumn(
            "steps", F.transform("proposal", lambda step: F.least(step, "level"))
        )
        .groupBy("stratum", "level", "steps")
        .agg(
            F.sum("n").alias("n_good"),
            F.sum(F.when(is_rejected, F.col("n")).otherwise(0)).alias("n_rejected"),
        )
    )
    bound = clopper_pearson_upper_bound(
        F.col("n_rejected"),
        F.col("n_good"),
        policy.error_chance / max(1, proposals.table.count()),
    )
    # Rejections never decrease with the level, so this filter is equivalent to stopping at the first failing level.
    valid_levels = levels.withColumn("risk_bound", bound).filter(
        F.col("risk_bound") <= policy.max_false_rejection
    )
    setting = F.max_by(
        F.struct("steps", "n_good", "n_rejected", "risk_bound"), "level"
    ).alias("setting")
    cutoffs = F.struct(
        *(
            rule.cutoff(F.col("steps")[i]).alias(rule.name)
            for i, rule in enumerate(policy.rules)
        )
    )
    settings = (
        label_counts.select("stratum")
        .distinct()
        .join(valid_levels.groupBy("stratum").agg(setting), "stratum", "left")
    )
    return settings.select("stratum", "setting.*").withColumn("cutoffs", cutoffs)


def _apply_rules(
    metrics: DataFrame, calibration: DataFrame, policy: QualityPolicy
) -> DataFrame:
    all_disabled = F.array_repeat(F.lit(0), len(policy.rules))
    settings = build_lookup(
        calibration.select("stratum", F.nvl("steps", all_disabled).alias("steps"))
    )
    pooled = settings.table.filter(F.col("stratum") == POOLED_STRATUM).first()
    steps = F.coalesce("steps", F.lit(pooled.steps) if pooled else all_disabled)
    failed = (
        F.when(F.col("failing_steps")[i] <= steps[i], rule.name)
        for i, rule in enumerate(policy.rules)
    )
    evaluated = settings.attach_to(metrics, ["stratum"]).withColumn(
        "failed_rules", F.array_compact(F.array(*failed))
    )
    return evaluated.selectExpr(
        "* EXCEPT (steps, failing_steps)",
        "NOT base_failed AND size(failed_rules) = 0 AS kept",
    )


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return ``doc_id``, the text metrics, ``base_failed``, ``failed_rules`` and ``kept`` for each row.

    ``labels.quality`` is 1 for good documents and 0 for bad ones. Without valid labels, only the base rules
    apply. A null or empty text has counts of 0 and fails the base rules. Null in a stratum column is treated
    as a regular value, and duplicate rows get identical results. Other input columns are dropped.
    """
    metrics = checkpoint_to_shared_dir(compute_text_metrics(docs, policy).drop("row"))
    return _apply_rules(metrics, calibrate(metrics, labels, policy), policy).drop(
        "text_hash"
    )


def drop_rejected(
    docs: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return the input rows that pass ``evaluate_quality``, unchanged.

    To avoid shuffling text, metrics are computed twice for labelled documents. If there are too many labels
    to broadcast their ids, metrics are computed twice for all documents.
    """
    can_broadcast = labels.count() * _BROADCAST_BYTES_PER_ID <= max_broadcast_bytes(
        docs.sparkSession
    )
    calibration_docs = (
        docs.join(F.broadcast(labels.select("doc_id")), "doc_id", "left_semi")
        if can_broadcast
        else docs
    )
    calibration = calibrate(
        compute_text_metrics(calibration_docs, policy), labels, policy
    )
    return (
        _apply_rules(compute_text_metrics(docs, policy), calibration, policy)
        .filter("kept")
        .select("row.*")
    )
