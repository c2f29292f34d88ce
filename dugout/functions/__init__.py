"""Scalar Column expressions used by the operators; all run inside Spark's codegen."""

from dugout.functions.numeric import (
    div_or_null,
    round_binary_half_even,
    round_scaled_half_even,
    sum0,
)
from dugout.functions.text import (
    NULL_TOKENS,
    clean_position,
    full_name,
    handedness,
    hand_code,
    norm_name,
    null_tokens_to_null,
    strip_id,
    strip_space,
    trunc_id,
)

__all__ = [
    "NULL_TOKENS",
    "clean_position",
    "div_or_null",
    "full_name",
    "hand_code",
    "handedness",
    "norm_name",
    "null_tokens_to_null",
    "round_binary_half_even",
    "round_scaled_half_even",
    "strip_id",
    "strip_space",
    "sum0",
    "trunc_id",
]
