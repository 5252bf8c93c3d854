"""Convert class probabilities into the decision with the minimum expected cost.

Missing a RED patient costs far more than over-triaging a GREEN one, so the most likely class is not always
the best decision. All transformations here are projections and support both batch and streaming DataFrames.
"""

from pyspark.sql import DataFrame

from redtag.functions.sql import case_when, literal, total
from redtag.functions.values import is_finite, round_half_even
from redtag.operators.frames import with_columns
from redtag.schema import CLASSES, COST_MATRIX, EXPECTED_COSTS, PROBABILITIES

# Expected costs within this tolerance are tied; ties resolve to the earlier class in CLASSES.
TIE_TOLERANCE = 1e-9

HAS_PROBABILITIES = " AND ".join(map(is_finite, PROBABILITIES))


def with_decision(scored_df: DataFrame) -> DataFrame:
    """Add the expected cost of each decision, and the lowest-cost decision as ``predicted_triage``."""
    cost_exprs = {
        name: total(
            f"{cost}D * {prob_col}"
            for cost, prob_col in zip(costs_by_actual, PROBABILITIES)
            if cost
        )
        for name, costs_by_actual in zip(EXPECTED_COSTS, zip(*COST_MATRIX))
    }
    cost_threshold = f"least({', '.join(EXPECTED_COSTS)}) + {literal(TIE_TOLERANCE)}"
    min_cost_class = case_when(
        (f"{cost_col} <= {cost_threshold}", literal(name))
        for cost_col, name in zip(EXPECTED_COSTS, CLASSES)
    )
    return with_columns(
        with_columns(scored_df, **cost_exprs), predicted_triage=min_cost_class
    )


def with_likeliest(scored_df: DataFrame) -> DataFrame:
    """Add the highest-probability class as ``likeliest_triage``; ties resolve to the earlier class."""
    max_prob = f"greatest({', '.join(PROBABILITIES)})"
    likeliest_class = case_when(
        (f"{prob_col} = {max_prob}", literal(name))
        for prob_col, name in zip(PROBABILITIES, CLASSES)
    )
    return with_columns(scored_df, likeliest_triage=likeliest_class)


def round_scores(decisions_df: DataFrame, decimals: int) -> DataFrame:
    """Round probabilities and expected costs for output. Apply only after the decision has been made."""
    return with_columns(
        decisions_df,
        **{
            name: round_half_even(name, decimals)
            for name in (*PROBABILITIES, *EXPECTED_COSTS)
        },
    )


def cost_matrix_document() -> dict[str, dict[str, int]]:
    """Return the cost matrix as a nested dict keyed by actual class, then predicted class."""
    return {
        actual: dict(zip(CLASSES, costs)) for actual, costs in zip(CLASSES, COST_MATRIX)
    }
