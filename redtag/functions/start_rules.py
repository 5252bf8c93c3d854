"""Rule-based field triage using Simple Triage And Rapid Treatment (START)."""

from redtag.functions.sql import case_when
from redtag.functions.values import finite, trimmed


def start_triage() -> str:
    """Classify a field casualty using START. Conditions on missing or unrecognized values are treated as false."""
    resp_rate, coma_score, saturation = map(
        finite, ("respiratory_rate", "gcs_total", "spo2")
    )
    is_pulseless = f"upper({trimmed('radial_pulse_present')}) = 'NO'"
    is_ambulatory = f"upper({trimmed('ambulatory')}) = 'YES'"
    is_expectant = f"{coma_score} <= 8 AND ({resp_rate} > 30 OR {resp_rate} < 6) AND {is_pulseless}"
    return case_when(
        [
            (f"{resp_rate} = 0 OR ({is_expectant})", "'BLACK'"),
            (
                f"{resp_rate} > 30 OR {is_pulseless} OR {coma_score} < 13 OR {saturation} < 90",
                "'RED'",
            ),
            (is_ambulatory, "'GREEN'"),
        ],
        otherwise="'YELLOW'",
    )
