"""Declaration and validation of stage parameters.

A validator takes a Python value or its string form, as found in submitted run settings, and returns
the parsed value or raises ``ValueError``.
"""

from __future__ import annotations

import ast
import math
from collections.abc import Callable, Mapping
from typing import Any

Validator = Callable[[Any], Any]


class Option:
    """A stage parameter with a short ``flag`` for parameter strings, a default and a validator."""

    def __init__(self, flag: str, default: Any, validator: Validator):
        self.flag = flag
        self.default = default
        self.check = validator

    def __set_name__(self, owner: type, name: str) -> None:
        self.name = name

    def __get__(self, stage: Any, owner: type | None = None) -> Any:
        return self if stage is None else stage.given.get(self.name, self.default)


def as_text(value: Any) -> str:
    """Serialise ``value`` to the shortest string that the validators can parse back."""
    if isinstance(value, float):
        return repr(value).removesuffix(".0")
    if isinstance(value, tuple):
        return f"[{','.join(map(as_text, value))}]"
    if isinstance(value, Mapping):
        return (
            "{"
            + ",".join(f"{k!r}:{as_text(v)}" for k, v in sorted(value.items()))
            + "}"
        )
    return str(value)


def _number_validator(
    expected: str, predicate: Callable[[float], bool], cast: type = float
) -> Validator:
    def validate(value: Any) -> Any:
        parsed = float(value)
        if not (math.isfinite(parsed) and predicate(parsed)):
            raise ValueError(f"expected {expected}")
        return cast(parsed)

    return validate


number = _number_validator("a number", lambda v: True)
positive = _number_validator("a number above 0", lambda v: v > 0)
non_negative = _number_validator("a number of at least 0", lambda v: v >= 0)
fraction = _number_validator("a number from 0 to 1", lambda v: 0 <= v <= 1)
positive_fraction = _number_validator(
    "a number above 0 and at most 1", lambda v: 0 < v <= 1
)
fraction_below_one = _number_validator(
    "a number of at least 0 and below 1", lambda v: 0 <= v < 1
)
integer = _number_validator("an integer", float.is_integer, int)
count = _number_validator(
    "an integer of at least 1", lambda v: v.is_integer() and v >= 1, int
)


def integer_between(low: int, high: int) -> Validator:
    """Return a validator for integers from ``low`` to ``high``, inclusive."""
    expected = f"an integer from {low} to {high}"
    return _number_validator(
        expected, lambda v: v.is_integer() and low <= v <= high, int
    )


def one_of(*choices: Any, **aliases: Any) -> Validator:
    """Return a case-insensitive validator for ``choices`` and the names in ``aliases``."""
    lookup = {str(choice).lower(): choice for choice in choices}
    lookup.update((alias.lower(), choice) for alias, choice in aliases.items())

    def validate(value: Any) -> Any:
        if str(value).lower() not in lookup:
            raise ValueError(f"expected {' or '.join(map(str, choices))}")
        return lookup[str(value).lower()]

    return validate


def any_of(*validators: Validator) -> Validator:
    """Return a validator that tries ``validators`` in order and uses the first that succeeds."""

    def validate(value: Any) -> Any:
        errors = []
        for validator in validators:
            try:
                return validator(value)
            except (TypeError, ValueError) as error:
                errors.append(str(error))
        raise ValueError("; or ".join(errors))

    return validate


def optional(validator: Validator) -> Validator:
    """Wrap ``validator`` so that it also accepts ``None``."""
    return any_of(one_of(None), validator)


boolean = one_of(True, False)


def _parse_literal(value: Any) -> Any:
    try:
        return ast.literal_eval(value) if isinstance(value, str) else value
    except SyntaxError as error:
        raise ValueError("expected a list or a mapping") from error


def counts(value: Any) -> tuple[int, ...]:
    """Parse a list of positive integers, such as ``[15,20,10]``."""
    return tuple(count(item) for item in _parse_literal(value))


def weights_by_class(value: Any) -> dict[Any, float]:
    """Parse a mapping from class labels to positive weights, such as ``{0:1,1:3}``."""
    return {
        label: positive(weight) for label, weight in dict(_parse_literal(value)).items()
    }


class_weighting = any_of(one_of(None, "balanced"), weights_by_class)
