"""Column functions: e-mail masking, local parts, line amounts, user string functions."""

from snapmart.functions.amounts import line_amount
from snapmart.functions.masking import (
    apply_string_function,
    local_part,
    mask_email,
    mask_inner,
    replace_local_part,
)

__all__ = [
    "apply_string_function",
    "line_amount",
    "local_part",
    "mask_email",
    "mask_inner",
    "replace_local_part",
]
