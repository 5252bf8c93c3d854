"""SQL expressions for normalizing and encoding triage labels and AVPU consciousness levels."""

from redtag.functions.sql import literal, map_lookup
from redtag.functions.values import trimmed
from redtag.schema import CLASSES

# AVPU levels, ordered from most to least responsive. Each level's code is its first letter.
AVPU_LEVELS = ("Alert", "Voice", "Pain", "Unresponsive")

_AVPU_CODES = {
    variant: level[0] for level in AVPU_LEVELS for variant in (level, level.lower())
}
_AVPU_ORDINALS = {
    level[0]: float(len(AVPU_LEVELS) - index) for index, level in enumerate(AVPU_LEVELS)
}


def normalize_label(label: str) -> str:
    """Trim and uppercase a label without validating it."""
    return f"upper({trimmed(label)})"


def triage_class(label: str) -> str:
    """Map a raw label to its triage class, or null if unrecognized. Exact matches skip the cost of normalization."""
    return f"if({is_class_name(label)}, {label}, {map_lookup(normalize_label(label), {name: name for name in CLASSES})})"


def class_code(name: str) -> str:
    """Map an exact class name to its code (0 to 3), or null if unrecognized."""
    return map_lookup(name, {value: code for code, value in enumerate(CLASSES)})


def class_name(code: str) -> str:
    """Map a class code to its name."""
    return f"get({literal(CLASSES)}, {code})"


def is_class_name(name: str) -> str:
    """Check whether ``name`` exactly matches a class name. Null input yields null."""
    return f"({name} IN ({', '.join(map(literal, CLASSES))}))"


def avpu_code(text: str) -> str:
    """Map an AVPU level name to its one-letter code. Other values are only trimmed."""
    return f"coalesce({map_lookup(trimmed(text), _AVPU_CODES)}, {trimmed(text)})"


def avpu_ordinal(code: str) -> str:
    """Map an AVPU code to an ordinal from 4 (A) to 1 (U), or null if unrecognized."""
    return map_lookup(code, _AVPU_ORDINALS)
